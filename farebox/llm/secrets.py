"""Credentials in texts: fixed patterns, and values after credential words that are hard to guess.

A value found after a word such as "password" counts as a secret if even the
cheapest way to guess it is expensive. That way is the least-cost split into
known words, letters that read like a word, dates, repeats, keyboard walks,
numbers and stretches tried by brute force, found by dynamic programming.
Placeholders such as "password" or "qwerty123" stay cheap and are left alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import SLICE_BYTES, read_texts, slices

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?a:(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Values in the context of a credential word, in more wordings and with more characters than ASSIGN. A quoted value
# ends at its quote; others end at a blank, a tag, typographic punctuation, or a quote that no word character follows.
CONTEXT = re.compile(
    r"""(?ai:password|passwd|passphrase|passcode|pwd|secret|token|api[ _-]?key|credentials?)["']?"""
    r"""(?:[ \t]*(?:=>|[:=])[ \t]*|[ \t]+is[ \t]+)(?P<quote>["'])?"""
    r"""(?P<value>(?(quote)(?:\\\S|(?!(?P=quote))\S){6,}|(?!["'<>])(?:[^\s"'<>“”‘’«»…–—、。，；：！？）」]|["'>](?=\w)|<(?![A-Za-z/!])){6,}))"""
)
# Texts without any of these hold no secret; the scan for them runs in native code.
HINT = r"(?i:passw|passphrase|passcode|pwd|secret|token|api[ _-]?key|credential)|AKIA|[0-9a-f]{32}"

# Values that take fewer guesses than 2 to this power are taken for placeholders. Of values of eight random letters
# and digits, at least nine in ten take more; a word, a date or "your_api_key" takes fewer.
MIN_BITS = 30.0
# Words that password lists start with, the most common first; a word's rank is its cost.
COMMON_WORDS = (
    "password pass qwerty admin welcome letmein login master hello secret token key user test guest root dragon monkey "
    "sunshine princess football baseball shadow superman batman iloveyou love trustno access freedom whatever starwars "
    "summer winter spring autumn monday friday january december computer internet server system default changeme change "
    "example sample demo temp private public secure security service database company office home house family flower "
    "orange banana apple cookie coffee cheese pepper ginger tiger eagle falcon phoenix thunder diamond silver golden "
    "purple yellow black white green blue red michael daniel thomas jordan jessica ashley london paris berlin madrid your here none null true false api insert placeholder"
).split()
# The 200 most frequent pairs of letters in English words.
PAIRS = frozenset((
    "in re er te ti es ed at on en ng co le st nt de ar al or se li io me ri ra ec di it ct ne an ta ce si na ns tr ve pr pe "
    "et is ac nd la ic ro ca un pa fi ma lo nc am il as om rs ea ss ex mp ly el to ts su ll he pl th po im ch ge em rt op ni "
    "ou ie ha mi bl ol od ig ef ul ur oc ep sp ut ab ia ad os ap cl no ck mo ir iv va rm pt us ot ai id fo um pp tu sh iz da "
    "if sc ci ze tt ow ke ev pi ub ho rr qu so cu rc ty hi vi cr ds do ib ff ag ip lt up fe rd gn tl bi lu ov sa ee nf be fu "
    "nv ua wi uc eg fr rn du gi ls rg xt gs nu ba mb ue bu fl ry au xp ew oo mu wa fa cc ld nn ob og gu bo sl ms we pu ki gh"
).split())
WORD_RUN = re.compile(r"[A-Z]?[a-z]{4,}|[A-Z]{5,}")
RUN_BITS = 17.0  # a large dictionary
LEET = str.maketrans("@4301$5!7", "aaeoissit")
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(
    r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d"
)


def key_neighbours() -> dict[str, str]:
    """Keys that touch each key: beside it, and up to two on the rows above and below."""
    near: dict[str, str] = {}
    for y, row in enumerate(KEY_ROWS):
        for x, key in enumerate(row):
            above, below = (KEY_ROWS[r] if 0 <= r < len(KEY_ROWS) else "" for r in (y - 1, y + 1))
            near[key] = row[max(0, x - 1) : x] + row[x + 1 : x + 2] + above[x : x + 2] + below[max(0, x - 1) : x + 1]
    return near


NEIGHBOURS = key_neighbours()
WORD_BITS = {word: math.log2(rank + 1) for rank, word in reversed(list(enumerate(COMMON_WORDS, 1)))}
LONGEST_WORD = max(map(len, COMMON_WORDS))


def reads_like_word(letters: str) -> bool:
    """Whether most neighbouring letters are frequent pairs."""
    pairs = [letters[i : i + 2].lower() for i in range(len(letters) - 1)]
    return 10 * sum(p in PAIRS for p in pairs) >= 6 * len(pairs)


def guess_bits(value: str) -> float:
    """Binary logarithm of the guesses that the cheapest split of ``value`` takes; linear in its length."""
    size, lower = len(value), value.lower()
    plain = lower.translate(LEET) if len(lower) == size else value
    lower = lower if len(lower) == size else value
    dates = {}
    for at in range(size):
        if value[at].isdigit() and (m := DATE.match(value, at)):
            dates[at] = m.end()
    runs = {m.start(): m.end() for m in WORD_RUN.finditer(value) if reads_like_word(m[0])}
    best = [0.0] + [math.inf] * size
    number = math.inf  # cost up to here if the latest piece is a number
    same = walk = 0  # where the run of one character, and the walk along the keyboard or alphabet, that hold the current character began
    for at in range(size):
        here = best[at] + (1.0 if at else 0.0)  # each further piece doubles the guesses
        best[at + 1] = min(best[at + 1], best[at] + (math.log2(36) if value[at].isalnum() else 2.0 if value[at] in "_-.{}" else 7.0))
        number = min(number, here) + math.log2(10) if value[at].isdigit() else math.inf
        best[at + 1] = min(best[at + 1], number)
        for stop in range(at + 3, min(size, at + LONGEST_WORD) + 1):
            if (bits := WORD_BITS.get(plain[at:stop])) is not None:
                changed = (value[at:stop] != lower[at:stop]) + (lower[at:stop] != plain[at:stop])
                best[stop] = min(best[stop], here + bits + changed)
        if at in runs:
            best[runs[at]] = min(best[runs[at]], here + RUN_BITS)
        if at in dates:
            best[dates[at]] = min(best[dates[at]], here + math.log2(365 * 60 if dates[at] - at > 4 else 120))
        if at and lower[at] != lower[at - 1]:
            same = at
        if at and lower[at] not in NEIGHBOURS.get(lower[at - 1], "") and abs(ord(lower[at]) - ord(lower[at - 1])) != 1:
            walk = at
        for began, bits in ((same, 6.0), (walk, 8.0)):
            if at - began >= 2:
                best[at + 1] = min(best[at + 1], best[began] + 1.0 + bits + math.log2(at + 1 - began))
    return best[size]


def joined(spans: list[tuple[int, int, str]]) -> list[list[int]]:
    """Start and stop of the stretches that spans cover together, in order."""
    covered: list[list[int]] = []
    for start, stop, _ in sorted(spans):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], stop)
        else:
            covered.append([start, stop])
    return covered


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, stop, kind) in characters, by start and kind.

    Pattern spans cover the whole match. A guess span covers the value alone. It
    is listed where no pattern span overlaps a value that is hard to guess, and
    where pattern spans hold a part of the value but not all.
    """
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    taken, at = joined(found), 0
    for m in CONTEXT.finditer(text):
        start, stop = m.span("value")
        if not m["quote"]:
            stop -= len(m["value"]) - len(m["value"].rstrip(".,;:?)"))
        if stop - start < 6:
            continue
        while at < len(taken) and taken[at][1] <= start:  # values come in order, so each span is passed once
            at += 1
        touched = at < len(taken) and taken[at][0] < stop
        whole = touched and taken[at][0] <= start and taken[at][1] >= stop
        if not whole and (touched or guess_bits(text[start:stop]) >= MIN_BITS):
            found.append((start, stop, "guess"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan(column: pa.Array) -> Iterator[tuple[int, str, list[tuple[int, int, str]]]]:
    """Row number, text and spans of the texts that hold a secret."""
    hinted = pc.match_substring_regex(column, HINT).fill_null(False)
    for row in pc.indices_nonzero(hinted).to_pylist():
        text = column[row].as_py()
        if spans := find_secrets(text):
            yield row, text, spans


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's secrets: doc_id and ``spans`` (start, stop, kind), empty where there are none.

    NULL counts as an empty text; repeated rows are scanned each; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                spans: list[list[dict]] = [[] for _ in range(piece.num_rows)]
                for row, _, found in scan(piece.column(1)):
                    spans[row] = [{"start": a, "stop": b, "kind": k} for a, b, k in found]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id bigint, spans array<struct<start: int, stop: int, kind: string>>",
    )


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all else, columns included, as it was.

    NULL texts stay NULL; repeated rows are masked alike.
    """
    column = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, column, SLICE_BYTES):
                changed = {}
                for row, old, spans in scan(piece.column(column)):
                    kept, at = [], 0
                    for start, stop, _ in spans:
                        if stop > at:
                            kept += [old[at:start], mask] if start >= at else []
                            at = stop
                    changed[row] = "".join([*kept, old[at:]])
                if changed:
                    texts = piece.column(column).to_pylist()
                    for row, new in changed.items():
                        texts[row] = new
                    columns = piece.columns
                    columns[column] = pa.array(texts, piece.schema.field(column).type)
                    piece = pa.RecordBatch.from_arrays(columns, schema=piece.schema)
                yield piece

    return docs.mapInArrow(run, docs.schema)


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every text of ``documents``: counts per pattern, a digest of the pattern spans, and all spans as text."""
    listed = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    count = "cast(size(filter(spans, s -> s.kind = '{0}')) AS bigint)"
    return scan_secrets(read_texts(spark, root, "documents")).select(
        "doc_id", *(F.expr(count.format(kind)).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.expr(f"sha2({listed.format("filter(spans, s -> s.kind <> 'guess')")}, 256)").alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )
