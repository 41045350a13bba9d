"""Allow or block web addresses by rules for hosts and paths, and by an exact list without a join.

The list becomes a cascade of Bloom filters. The first filter holds the listed
addresses; the second holds the addresses of the corpus that pass the first by
mistake; the third holds the listed ones that pass the second by mistake, and so
on until no mistake is left. For every address of the corpus the answer is then
exact, though each row only tests a few bits.

Filters are arrays of 64-bit words that Spark functions build and test, so no row
leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored

# A task holds the filters of one part of the list; a longer list is cut into more parts.
ADDRESSES_PER_PART = 4_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class Filter(NamedTuple):
    """One Bloom filter: a stored row with its ``words``, and how to find an address in it."""

    words: DataFrame
    level: int
    bits: int
    hashes: int


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is NULL or lacks ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, group), F.lit("")) for group in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, NULL if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # longer rules are asked first
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule.host}")) & F.startswith(path, F.lit(rule.path))
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def _places(level: int, bits: int, hashes: int) -> list[Column]:
    """The bits that stand for ``address`` in a filter; addresses that collide in one filter part in the next."""
    first, step = (F.pmod(F.xxhash64(F.lit(2 * level + i), "address"), F.lit(bits)) for i in (0, 1))
    return [F.pmod(first + step * i, F.lit(bits)) for i in range(hashes)]


def _fill(addresses: DataFrame, level: int, size: int, others: int) -> Filter:
    """A filter of ``size`` addresses that about half as many of the ``others`` pass by mistake, or fewer."""
    hashes = max(2, math.ceil(math.log2(2 * max(others, 1) / size)))
    bits = 64 * math.ceil(size * hashes / math.log(2) / 64)
    spark = addresses.sparkSession
    places = addresses.select(F.explode(F.array(*_places(level, bits, hashes))).alias("place"))
    set_bits = places.select(F.expr("place div 64").alias("word"), F.expr("shiftleft(1L, cast(place % 64 AS int))").alias("bits"))
    words = set_bits.unionByName(spark.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits")))
    words = words.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    packed = words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("words"))
    return Filter(stored(packed, "url_filter"), level, bits, hashes)


def _passes(level: Filter) -> Column:
    """Whether all bits of ``address`` are set in a filter."""
    words = level.words.select("words").scalar()
    tests = [F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1 for p in _places(*level[1:])]
    return reduce(lambda a, b: a & b, tests)


def build_cascade(listed: DataFrame, unlisted: DataFrame) -> list[Filter]:
    """Filters that tell ``listed`` from ``unlisted`` addresses (column ``address``, none in both) without mistakes."""
    filters: list[Filter] = []
    inside, outside = listed, unlisted
    size, others = inside.count(), outside.count()
    while size:
        filters.append(_fill(inside, len(filters), size, others))
        # What passes by mistake goes into the next filter, to be told from what this one holds.
        inside, outside, others = stored(outside.where(_passes(filters[-1])), "url_mistakes"), inside, size
        size = inside.count()
    return filters


def is_listed(filters: Sequence[Filter]) -> Column:
    """Whether ``address`` is listed: it is if the first filter that it fails is the second, the fourth, and so on."""
    return reduce(lambda deeper, level: _passes(level) & ~deeper, reversed(filters), F.lit(False))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every page's address: page_id, host, path, rule, verdict (allow or block).

    The longest rule that fits decides. Where none does, a page is blocked if
    its address, without scheme, query and fragment, is among those of
    ``listed`` (column ``url``; repeats and NULL do not matter). An address that is
    NULL or lacks ``://`` has an empty host and path and is allowed. Repeated rows
    are judged each; other columns are ignored.
    """
    host, path = host_and_path(url)
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    parted = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path")).select(
        "*", rule.alias("rule"), verdict.alias("verdict"), F.concat("host", "path").alias("address"),
    )
    named = listed.select(F.concat(*host_and_path("url")).alias("address"), F.lit(True).alias("listed")).where("address <> ''")
    known = stored(
        parted.select("address", F.lit(False).alias("listed")).unionByName(named).groupBy("address").agg(F.max("listed").alias("listed")), "url_addresses",
    )
    parts = max(1, math.ceil(known.where("listed").count() / ADDRESSES_PER_PART))
    part = F.pmod(F.xxhash64(F.lit(-1), "address"), F.lit(parts))
    judged = []
    for i in range(parts):  # each branch reads the pages whose addresses its filters know
        own = known.where(part == i)
        filters = build_cascade(own.where("listed"), own.where("NOT listed"))
        by_list = F.when(is_listed(filters), "block").otherwise("allow")
        judged.append(parted.where(part == i).select("page_id", "host", "path", "rule", F.coalesce("verdict", by_list).alias("verdict")))
    return reduce(DataFrame.unionByName, judged)
