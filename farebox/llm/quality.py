"""Quality rules applied as a short-circuit cascade ordered by rejection per cost.

Every rule is a Spark SQL condition that holds for a text to reject. A small
sample tells what each rule costs and how much it rejects; the cascade then
asks the rules in the order that rejects most per second spent, and stops at
the first that holds. The order changes the speed, never the result. No Python runs on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import read_texts

# Words are runs of anything but space, tab, newline, vertical tab, form feed and carriage return.
# Turning those into spaces and splitting at one plain character is twice as fast as a pattern.
SPACED = "coalesce(text, '')"
for code in ("0009", "000A", "000B", "000C", "000D"):
    SPACED = f"replace({SPACED}, '\\u{code}', ' ')"
WORDS = f"array_remove(split({SPACED}, ' '), '')"
LINES_WITH_WORDS = r"filter(split(coalesce(text, ''), '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"
N_SYMBOLS = "octet_length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]+', ''))"

# ``transform(array(x), v -> f(v))[0]`` evaluates x once and names it v inside f.
DUPLICATE_LINES = f"transform(array({LINES_WITH_WORDS}), found -> size(found) - size(array_distinct(found)))[0]"

# Words inside any three-word window that occurs at least twice. Windows are
# compared by a 64-bit hash; sorting them with their positions puts equal ones
# side by side. Texts whose windows are all different skip the sort.
REPEATED_WORDS = """
transform(array({words}), w ->
  if(size(w) < 4, 0,
    transform(array(transform(slice(w, 1, size(w) - 2), (x, i) -> xxhash64(x, get(w, i + 1), get(w, i + 2)))), h ->
      if(size(array_distinct(h)) = size(h), 0,
        transform(array(sort_array(transform(h, (x, i) -> struct(x AS x, i AS i)))), s ->
          transform(array(filter(s, (p, k) -> coalesce(get(s, k - 1).x = p.x, false) OR coalesce(get(s, k + 1).x = p.x, false))), r ->
            size(array_distinct(concat(transform(r, p -> p.i), transform(r, p -> p.i + 1), transform(r, p -> p.i + 2)))))[0])[0]))[0]))[0]
"""


# Measures of a text, as SQL over ``text`` and its word list ``words``.
MEASURES = {
    "n_words": "size(words)",
    "word_chars": "char_length(array_join(words, ''))",
    "n_symbols": N_SYMBOLS,
    "n_dup_lines": DUPLICATE_LINES,
    "n_repeat_words": REPEATED_WORDS.format(words="words"),
}


# How costs are measured: times each sampled row is asked, runs, and the least time that can be told from none.
REPEATS, RUNS, LEAST_SECONDS = 10, 3, 0.005


@dataclass(frozen=True)
class Rule:
    """``reject`` is SQL over ``text`` and ``words`` that holds for texts to reject; it names measures in braces."""

    name: str
    reject: str

    def sql(self, measured: bool = False) -> str:
        """The condition, with measures worked out in place or, if ``measured``, read from columns of their names."""
        return self.reject.format_map({name: name if measured else f"({sql})" for name, sql in MEASURES.items()})


# Limits commonly used for web text; each compares a count with the text's own size.
RULES = (
    Rule("symbols", "10 * {n_symbols} > {n_words}"),
    Rule("capitals", "10 * size(filter(words, w -> char_length(w) > 1 AND w = upper(w) AND w <> lower(w))) > 3 * {n_words}"),
    Rule("word_length", "{word_chars} NOT BETWEEN 3 * {n_words} AND 10 * {n_words}"),
    Rule("duplicate_lines", f"2 * {{n_dup_lines}} > size({LINES_WITH_WORDS})"),
)
TOO_SHORT = Rule("too_short", "{n_words} < 50")
TOO_REPETITIVE = Rule("repeated_words", "2 * {n_repeat_words} > {n_words}")


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 300) -> list[Rule]:
    """Rules in falling order of (share rejected) / (seconds spent) on at most ``sample_rows`` rows.

    Every rule is asked ``REPEATS`` times of each row, so that its own work
    outweighs a job's start-up; the time of a job that asks nothing is taken
    off, and the least of several runs counts. Ties keep the given order; an
    empty table keeps it whole.
    """
    sample = with_words(docs.select(F.col(text).alias("text")).limit(sample_rows)).persist()
    try:
        if not sample.count():
            return list(rules)
        repeated = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

        def measure(condition: str) -> tuple[float, float]:
            """Share of rows for which a condition holds, and the least seconds that asking took."""
            # Naming the repeat keeps Spark from asking once for all of them.
            asked = repeated.agg(F.avg(F.expr(f"again > 0 AND ({condition})").cast("double")))
            times = []
            for _ in range(RUNS):
                started = time.perf_counter()
                share = asked.first()[0] or 0.0
                times.append(time.perf_counter() - started)
            return share, min(times)

        idle = measure("size(words) < 0")[1]
        scores = []
        for rule in rules:
            share, seconds = measure(rule.sql())
            scores.append(share / max(seconds - idle, LEAST_SECONDS))
    finally:
        sample.unpersist()
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -scores[i])]


def with_words(docs: DataFrame) -> DataFrame:
    """``docs`` (with a ``text`` column) and its word list."""
    return docs.withColumn("words", F.expr(WORDS))


def first_failure(rules: Sequence[Rule], measured: bool = False) -> str:
    """SQL for the name of the first rule, in the given order, that rejects the text; NULL if none does."""
    branches = " ".join(f"WHEN {rule.sql(measured)} THEN '{rule.name}'" for rule in rules)
    return f"CASE {branches} END"


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = (TOO_SHORT, TOO_REPETITIVE, *RULES)) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes every rule.

    NULL and empty texts have no words and fail ``too_short``. Repeated rows
    are judged alike.
    """
    ordered = order_rules(docs, rules, text)
    held = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    # A filter on a ``words`` column would split the text anew for every mention of it.
    return held.where(f"exists(array({WORDS}), words -> {first_failure(ordered)} IS NULL)").select("doc.*")


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and verdict of every text, one row per row of ``docs``.

    ``base_failed`` says that the text has under 50 words or that over half of
    them lie in repeated three-word windows; ``failed_rule`` names the first of
    ``rules``, as given, that rejects it, asked only of texts that pass the base. A NULL
    text counts as empty. Other columns of ``docs`` are ignored, whatever their names.
    """
    ordered = order_rules(docs, rules, text)
    counted = with_words(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).select(
        "doc_id", "text", "words",
        *(F.expr(sql).cast("bigint").alias(name) for name, sql in MEASURES.items()),
    )
    base = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    judged = counted.withColumn("base_failed", base).withColumn(
        "rejected", ~F.col("base_failed") & F.expr(first_failure(ordered, measured=True)).isNotNull(),
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("rejected")).alias("kept"),
        # Only rejected texts are asked again, in the given order, so the name does not hang on measured times.
        F.when(F.col("rejected"), F.expr(first_failure(rules, measured=True))).alias("failed_rule"),
    )


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge every text of ``documents``."""
    return score(read_texts(spark, root, "documents"))
