"""Removal of long byte strings that already occurred earlier in the corpus.

A byte goes if it lies in a string of 100 bytes that also starts earlier: in a
document with a smaller id, or further up in the same one.

Each 100-byte string is filed under the smallest hash among its 37-byte parts,
so equal strings are filed alike wherever they are. Neighbouring strings mostly
share their key; such a run is cut out as one region. Regions that are equal as
a whole are reduced to the first. Where a key is left with different regions,
their text is sorted into shards by key. Each shard's suffix array and common
prefixes show which strings repeat, and a key that fills several shards is
merged by binary search in the sorted strings of the earlier ones.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import read_texts, slices, stored
from farebox.llm.shingles import mix
from farebox.llm.suffixes import common_prefixes, find_rows, suffix_array, words_at
from farebox.session import session_settings

LENGTH = 100
PART = 37  # a string has 64 parts, and their least hash comes from six rounds of halves
SLICE_BYTES = 2 << 20
SHARD_BYTES = 2 << 20
MAX_RUN = 4096  # strings in one region
WIDE_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50000"}
BASE = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse, modulo 2 to the 64th."""
    up, down = np.full(size, BASE), np.full(size, np.uint64(pow(int(BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def cut_texts(texts: list[str | None], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts as bytes in groups of bounded size: row, offset and bytes; pieces of a long text overlap so that each string is in one."""
    rows, offsets, parts, held = [], [], [], 0
    for row, text in enumerate(texts):
        data = (text or "").encode()
        for offset in range(0, len(data) - length + 1, SLICE_BYTES):
            part = data[offset : offset + SLICE_BYTES + length - 1]
            if held and held + len(part) > 2 * SLICE_BYTES:
                yield rows, offsets, parts
                rows, offsets, parts, held = [], [], [], 0
            rows.append(row)
            offsets.append(offset)
            parts.append(part)
            held += len(part)
    if parts:
        yield rows, offsets, parts


def runs_of(parts: list[bytes], length: int = LENGTH, part: int = PART) -> tuple[np.ndarray, ...]:
    """Runs of strings with one key: the part's number, start in it, number of strings, key, and a hash of the region.

    The number is negative if strings of the run may repeat each other: the part with the least hash occurs twice then.
    """
    text = np.frombuffer(b"".join(parts), np.uint8)
    size = len(text)
    up, down = powers(1 << max(22, size.bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[text] * up[:size], out=sums[1:])
    least = mix((sums[part:] - sums[:-part]) * down[: size - part + 1])
    least &= ~np.uint64(1)  # the lowest bit tells whether the least hash occurs twice
    span = 1
    while span < length - part + 1:
        left, right = least[:-span], least[span:]
        least = np.minimum(left, right) | ((left ^ right) <= 1)
        span *= 2
    twice, least = (least & np.uint64(1)).astype(bool), least & ~np.uint64(1)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = np.cumsum(sizes) - sizes
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[starts] = True
    over = starts + sizes - length + 1  # where strings would leave their part
    new[over[over < len(new)]] = True
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(new)))
    if counts.max() > MAX_RUN:
        pieces = -(-counts // MAX_RUN)
        inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(first, pieces) + inner * MAX_RUN
        counts = np.minimum(np.repeat(counts, pieces) - inner * MAX_RUN, MAX_RUN)
    number = np.searchsorted(starts, first, side="right") - 1
    inside = first < over[number]
    first, counts, number = first[inside], counts[inside], number[inside]
    digest = mix((sums[first + counts + length - 1] - sums[first]) * down[first] + counts.astype(np.uint64))
    repeats = np.cumsum(np.append(False, twice))
    repeats = (repeats[first + counts] > repeats[first]) | (counts > length - part + 1)
    return number, first - starts[number], np.where(repeats, -counts, counts), least[first].view(np.int64), digest.view(np.int64)


def find_runs(texts: DataFrame) -> DataFrame:
    """All runs of all texts: key, digest, doc_id, version, start and number of strings ``n`` (negative as in :func:`runs_of`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                ids, versions = (piece.column(c).to_numpy(zero_copy_only=False) for c in (0, 2))
                for rows, offsets, parts in cut_texts(piece.column(1).to_pylist(), LENGTH):
                    number, start, n, key, digest = runs_of(parts)
                    row = np.array(rows)[number]
                    columns = key, digest, ids[row], versions[row], start + np.array(offsets)[number], n
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "digest", "doc_id", "version", "start", "n"])

    return texts.where("doc_id IS NOT NULL").mapInArrow(run, "key bigint, digest bigint, doc_id bigint, version bigint, start bigint, n bigint")


def settle_runs(runs: DataFrame) -> DataFrame:
    """Runs whose region occurred before (``open`` false), and first runs that must be compared (``open`` true).

    Those are the first runs of different regions with one key, and runs that may repeat themselves.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((6, 0), np.int64)  # first run of the current key, and of the current region
        told = False
        for batch in batches:
            rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            fresh = np.arange(rows.shape[1]) >= last.shape[1]
            new_key = np.append(True, rows[0, 1:] != rows[0, :-1])
            new_region = new_key | np.append(True, rows[1, 1:] != rows[1, :-1])
            key_first, region_first = (np.flatnonzero(x)[np.cumsum(x) - 1] for x in (new_key, new_region))
            repeats = np.flatnonzero(fresh & (rows[2:5] != rows[2:5, region_first]).any(axis=0))
            more = np.flatnonzero(fresh & new_region & (~new_key | (rows[5] < 0)))
            several = more[~new_key[more]]
            firsts = np.unique(key_first[several])
            firsts = firsts[1:] if told and len(firsts) and firsts[0] == 0 else firsts
            out = np.concatenate([repeats, firsts, more])
            if len(out):
                open_ = np.arange(len(out)) >= len(repeats)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c) for c in (rows[0, out], *rows[2:5, out], np.abs(rows[5, out]))), pa.array(open_)],
                    ["key", "doc_id", "version", "start", "n", "open"],
                )
            at = int(key_first[-1])
            told = bool((key_first[several] == at).any()) or (told and at == 0)
            last = rows[:, [at, int(region_first[-1])]]

    ordered = runs.repartition("key").sortWithinPartitions("key", "digest", "doc_id", "version", "start")
    with session_settings(runs.sparkSession, WIDE_BATCHES):
        return stored(ordered.mapInArrow(settle, "key bigint, doc_id bigint, version bigint, start bigint, n bigint, open boolean"), "settled_runs")


def cut_regions(texts: DataFrame, open_runs: DataFrame) -> DataFrame:
    """The bytes of runs: key, doc_id, version, start, region."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                rows = []
                for doc_id, text, version, runs in zip(*(c.to_pylist() for c in piece.columns), strict=True):
                    data = text.encode()
                    rows += [(r["key"], doc_id, version, r["start"], data[r["start"] : r["start"] + r["n"] + LENGTH - 1]) for r in runs]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["key", "doc_id", "version", "start", "region"])

    wanted = open_runs.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n", "key")).alias("runs"))
    return texts.dropDuplicates(["doc_id", "version"]).join(wanted, ["doc_id", "version"]).select("doc_id", "text", "version", "runs").mapInArrow(
        cut, "key bigint, doc_id bigint, version bigint, start bigint, region binary",
    )


class Shard:
    """Regions in order of key, document and start; finds the strings that occurred before."""

    def __init__(self, keys: list[int], regions: list[bytes]):
        self.keys = np.array(keys)
        text = np.frombuffer(b"".join([*regions, bytes(LENGTH + 8)]), np.uint8)
        sizes = np.fromiter(map(len, regions), np.int64, len(regions))
        self.starts = np.cumsum(sizes) - sizes
        order = suffix_array(text, LENGTH + 8)
        same = common_prefixes(text, order, LENGTH) >= LENGTH
        region = np.repeat(np.arange(len(sizes)), sizes)
        valid = np.arange(len(region)) <= (self.starts + sizes - LENGTH)[region]  # strings that end inside their region
        group = np.cumsum(~same)[valid[order]]
        strings = order[valid[order]]
        new = np.append(True, group[1:] != group[:-1])
        first = np.minimum.reduceat(strings, np.flatnonzero(new)) if len(strings) else strings
        self.repeated = valid.copy()
        self.repeated[first] = False
        self.region, self.text, self.distinct = region, text, first  # `distinct` is in order of the strings

    def strings(self, at: np.ndarray) -> np.ndarray:
        """Strings at positions as rows of numbers that order as the bytes do."""
        return np.stack([words_at(self.text, at + min(k, LENGTH - 8)) for k in range(0, LENGTH, 8)], axis=1)

    def of_key(self, key: int) -> np.ndarray:
        """Positions of the distinct strings filed under a key, in order."""
        return self.distinct[self.keys[self.region[self.distinct]] == key]


def compare_regions(regions: DataFrame) -> DataFrame:
    """Strings of the regions that occurred in an earlier region: doc_id, version, start and number ``n`` in a row."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier: list[np.ndarray] = []  # sorted strings of the last key from shards before this one
        earlier_key = None
        waiting: list[tuple[int, int, int, int, bytes]] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal earlier, earlier_key, waiting, held
            keys, ids, versions, starts, contents = zip(*waiting, strict=True)
            shard = Shard(list(keys), list(contents))
            if keys[0] == earlier_key:
                mine = shard.of_key(keys[0])
                rows = shard.strings(mine)
                known = functools.reduce(np.logical_or, (find_rows(table, rows) for table in earlier))
                shard.repeated[mine[known]] = True
            if keys[-1] != earlier_key:
                earlier, earlier_key = [], keys[-1]
            earlier.append(shard.strings(shard.of_key(keys[-1])))
            at = np.flatnonzero(shard.repeated)
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1] + 1) | (shard.region[at[1:]] != shard.region[at[:-1]])
            first = at[new]
            region = shard.region[first]
            waiting, held = [], 0
            return pa.RecordBatch.from_arrays([
                *(pa.array(np.array(c)[region], pa.int64()) for c in (ids, versions)), pa.array(np.array(starts)[region] + first - shard.starts[region], pa.int64()),
                pa.array(np.diff(np.append(np.flatnonzero(new), len(at))), pa.int64()),
            ], ["doc_id", "version", "start", "n"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # A shard ends where a key does, unless the key alone is larger than that.
                if held >= 4 * SHARD_BYTES or (held >= SHARD_BYTES and row[0] != waiting[-1][0]):
                    yield flush()
                waiting.append(row)
                held += len(row[4])
        if waiting:
            yield flush()

    return regions.repartition("key").sortWithinPartitions("key", "doc_id", "version", "start").mapInArrow(
        search, "doc_id bigint, version bigint, start bigint, n bigint",
    )


def find_repeats(texts: DataFrame) -> DataFrame:
    """Where strings of ``texts`` (doc_id, text, version) start that occurred earlier: doc_id, version, start and number ``n`` in a row."""
    settled = settle_runs(find_runs(texts))
    compared = compare_regions(cut_regions(texts, settled.where("open")))
    return settled.where("NOT open").select("doc_id", "version", "start", "n").unionByName(compared)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without its repeated bytes: doc_id, n_bytes, n_removed, n_spans and ``kept`` (binary).

    NULL and empty texts keep nothing. Rows that share an id and a text are taken
    for copies of one document, which do not repeat each other. Different texts
    with one id are documents of their own, the order of which is fixed by a hash.
    Documents without an id are kept whole. Other columns are ignored.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                rows = []
                for key, content, spans in zip(*(c.to_pylist() for c in piece.columns), strict=True):
                    data = (content or "").encode()
                    kept, at, removed, n_spans = [], 0, 0, 0
                    for start, n in sorted((s["start"], s["n"]) for s in spans or ()):
                        stop = start + n + LENGTH - 1
                        if start > at or not n_spans:
                            kept.append(data[at:start])
                            n_spans += 1
                            removed += stop - start
                        elif stop > at:
                            removed += stop - at
                        at = max(at, stop)
                    rows.append((key, len(data), removed, n_spans, b"".join([*kept, data[at:]])))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    spans = find_repeats(texts).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    return texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(
        keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary",
    )


def repeated_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated strings from all ``documents``; the remaining text is given as a digest."""
    return remove_repeats(read_texts(spark, root, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
