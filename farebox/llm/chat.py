"""Conversations to training text: sorted turns, merged speakers, escaped control strings, loss spans.

Layout of one conversation::

    <|turn|>ROLE<|text|>TEXT<|next|>TEXT<|end|><|turn|>...

Adjacent turns of one role share a block, parted by ``<|next|>``. Control
strings inside roles and texts get one more backslash after their first
character, which :func:`read_chats` takes off again. Only Spark expressions are
used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings that chat templates and tokenizers give a meaning to. A run of
# backslashes after the first character belongs to an escaped control string.
CONTROL = r"(\\|(?:turn|text|next|end|im_start|im_end|endoftext|startoftext)\\|>|/?s>|/?INST\\]|/?SYS>>)"
ESCAPE = rf"regexp_replace({{0}}, r'([<\[])(\\*){CONTROL.replace(chr(92) * 2, chr(92))}', r'$1$2\\$3')"
UNESCAPE = rf"regexp_replace({{0}}, r'([<\[])(\\*)\\{CONTROL.replace(chr(92) * 2, chr(92))}', r'$1$2$3')"

# Every step below passes over the turns a fixed number of times, or once for each
# doubling of their number, so long conversations cost in proportion to their length.
# A block starts at each turn whose role differs from that of the turn before.
BLOCK_STARTS = "filter(sequence(0, size(turns) - 1), i -> i = 0 OR get(turns, i).role <> get(turns, i - 1).role)"
MERGED = """
transform(starts, (s, k) -> struct(get(turns, s).role AS role,
  transform(slice(turns, s + 1, coalesce(get(starts, k + 1), size(turns)) - s), t -> t.text) AS texts))
"""
# The text of a conversation as pieces, each inside or outside the loss.
PIECES = """
flatten(transform(blocks, b -> concat(
  array(struct(concat('<|turn|>', b.role, '<|text|>') AS piece, false AS loss)),
  flatten(transform(b.texts, (t, i) -> array(
    struct(if(i = 0, '', '<|next|>') AS piece, false AS loss), struct(t AS piece, b.role = learned AS loss)))),
  array(struct('<|end|>' AS piece, false AS loss)))))
"""
SIZES = "transform(pieces, p -> struct(char_length(p.piece) AS chars, octet_length(p.piece) AS bytes))"
# Where each piece ends: every step adds to each sum the one that lies twice as far back as in the step before.
ENDS = """
aggregate(transform(sequence(0, length(bin(size(sizes))) - 1), k -> shiftleft(1, k)), sizes, (sums, back) ->
  transform(sums, (x, i) -> struct(
    x.chars + if(i < back, 0, get(sums, i - back).chars) AS chars, x.bytes + if(i < back, 0, get(sums, i - back).bytes) AS bytes)))
"""
LOSS_SPANS = """
transform(filter(sequence(0, size(pieces) - 1), i -> get(pieces, i).loss), i -> struct(
  get(ends, i).chars - get(sizes, i).chars AS start, get(sizes, i).chars AS chars,
  get(ends, i).bytes - get(sizes, i).bytes AS start_byte, get(sizes, i).bytes AS bytes))
"""


def bound(name: str, value: str, result: str) -> str:
    """SQL for ``result`` in which ``name`` stands for ``value``, worked out once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def format_chats(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans``.

    Loss spans cover the texts of ``role``; each has its start and length in
    characters (start, chars) and in UTF-8 bytes (start_byte, bytes).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by turn, then role and text where turn numbers tie; repeated
    rows are turns of their own. NULL roles and texts count as empty, and rows
    without conv_id form one conversation.
    """
    escaped = turns.select(
        "conv_id", "turn",
        F.expr(ESCAPE.format("coalesce(role, '')")).alias("role"), F.expr(ESCAPE.format("coalesce(text, '')")).alias("text"),
    )
    collected = escaped.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    pieces = collected.select("conv_id", F.lit(role).alias("learned"), F.expr(bound("starts", BLOCK_STARTS, MERGED)).alias("blocks")).select(
        "conv_id", F.expr(PIECES).alias("pieces"),
    )
    return pieces.select(
        "conv_id", F.expr("array_join(transform(pieces, p -> p.piece), '')").alias("formatted"),
        F.expr(bound("sizes", SIZES, bound("ends", ENDS, LOSS_SPANS))).alias("loss_spans"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Turn :func:`format_chats` output back into ``turns`` (role and text) and ``loss_texts`` per conversation."""
    blocks = bound("parts", r"split(formatted, r'<\|end\|>')", "slice(parts, 1, size(parts) - 1)")
    head = r"substring(substring_index(b, '<|text|>', 1), 9)"
    body = r"substring(b, char_length(substring_index(b, '<|text|>', 1)) + 9)"
    text = UNESCAPE.format("t")
    turns = rf"flatten(transform({blocks}, b -> transform(split({body}, r'<\|next\|>'), t -> struct({UNESCAPE.format(head)} AS role, {text} AS text))))"
    # In bytes, a span is found without a walk through the text before it.
    span = UNESCAPE.format("cast(substring(raw, s.start_byte + 1, s.bytes) AS string)")
    loss = bound("raw", "cast(formatted AS binary)", f"transform(loss_spans, s -> {span})")
    return chats.select("conv_id", "formatted", F.expr(turns).alias("turns"), F.expr(loss).alias("loss_texts"))


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and give counts and digests of what was read.

    NULL roles and texts count as empty; an empty table gives no rows.
    """
    return read_chats(format_chats(turns)).select(
        "conv_id",
        F.expr("cast(size(turns) AS bigint)").alias("n_turns"),
        F.expr(r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256)").alias("turns_sha256"),
        F.expr("cast(char_length(array_join(loss_texts, '')) AS bigint)").alias("loss_chars"),
        F.expr("sha2(array_join(loss_texts, ''), 256)").alias("loss_sha256"),
        F.expr("cast(char_length(formatted) AS bigint)").alias("formatted_chars"),
    )
