"""Exact join of documents whose sets of word shingles are similar, and the groups that the links form.

Two sets are similar if their intersection has at least 75 % of the size of
their union. With shingles in one order for all sets, similar sets share a
shingle among the first quarter of each, so an index of those alone finds every
pair. Relations between sets keep the work small:

* Equal sets are one set.
* Each index list is first answered for one member, its hub: the one whose
  shingles are the most frequent, so the most typical of a group of near copies.
  Members similar to the hub are linked through it and need no answers among each other.
* In a large group, most shingles are everybody's. There, members are looked up
  by what they add to their hub: a set that is not similar to the hub can
  be similar to another member only if both add a shingle in common.
* Pairs that remain are found by blocks: a list is cut by how many shingles
  follow the entry in its set, and a set visits only blocks that can hold a match.
* A pair's overlap follows from what both sets share with their hub, and from
  how far they differ from it in the same way. Small counts of those differences
  bound it, which mostly decides. Only undecided pairs are compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import SLICE_BYTES, read_texts, slices, stored
from farebox.llm.components import connected
from farebox.llm.shingles import mix, shingle_sets
from farebox.session import session_settings

# Shingles are counted by hash in a table of this many counters, whatever the
# corpus. It only orders them, rare ones first: errors cost time, not results.
COUNTERS = 1 << 20
COUNTER_ROW = 1 << 12
# Documents to fetch again are named to the workers by a bit for each remainder of their ids, in rows of BITMAP bits.
FETCH_BITS = 1 << 25
BITMAP = 1 << 15
# Hubs compared with more sets than this have their members looked up by what they add to it.
CROWD = 32
# What a set lacks of its hub, and what it has besides, is counted by hash in so many counters each.
DIFFERENCE_COUNTERS = 64
RANK_SHIFT = 40
WIDE_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50000"}
SIMILAR = "7 * {both} >= 3 * ({a} + {b})"  # both / (a + b - both) >= 3 / 4
# Two members of a list, a and set_id, share at most what both share with the hub and what both have besides.
MAY_BE_SIMILAR = SIMILAR.format(both="coalesce(least(a_hub, with_hub) + least(a_n - a_hub, n - with_hub), a_n)", a="a_n", b="n")
PAIR = ["a", "a_n", "a_hub", "set_id", "n", "with_hub", "hub", "hub_n"]


def sets_of(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of all texts in order, the number in each set, and an id that equal sets share (64-bit hash)."""
    shingles, sizes = shingle_sets(piece.column(1).to_pylist())
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles)))
    ends = np.cumsum(sizes)
    return shingles, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def rare_first(shingles: np.ndarray, owner: np.ndarray, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each set's shingles in an order that all sets share, frequent ones last, and how often each shingle's counter was hit."""
    hits = counters[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
    weight = np.where(hits > 2 * int(counters.mean()) + 64, hits, 0)
    if weight.any():
        order = np.lexsort((shingles, weight, owner))
        return shingles[order], hits[order]
    return shingles, hits


def describe_sets(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Size and set id of each document (doc_id, no_id), and the counters of all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "no_id", "n_shingles", "set_id", "row", "counts"]
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                shingles, sizes, ids = sets_of(piece)
                counters += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                none = pa.nulls(len(ids))
                yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(2), pa.array(sizes), pa.array(ids), none.cast(pa.int32()), none.cast(pa.binary())], names)
        rows = [r.astype("<i8").tobytes() for r in counters.reshape(-1, COUNTER_ROW)]
        none = pa.nulls(len(rows)).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([none, none.cast(pa.bool_()), none, none, pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[row] = sums.get(row, 0) + np.frombuffer(counts, "<i8")
        if sums:
            yield pa.RecordBatch.from_pydict({"row": pa.array(list(sums), pa.int32()), "counts": [s.tobytes() for s in sums.values()]})

    found = stored(texts.mapInArrow(run, "doc_id bigint, no_id boolean, n_shingles bigint, set_id bigint, row int, counts binary"), "shingle_sets")
    table = np.zeros((COUNTERS // COUNTER_ROW, COUNTER_ROW), np.int64)
    sums = found.where("row IS NOT NULL").select("row", "counts").repartition("row").mapInArrow(add, "row int, counts binary")
    for row, counts in stored(sums, "shingle_counts").collect():
        table[row] = np.frombuffer(counts, "<i8")
    return found.where("row IS NULL").select("doc_id", "no_id", "n_shingles", "set_id"), table.ravel()


def index_lists(texts: DataFrame, counters: Broadcast[np.ndarray]) -> DataFrame:
    """Entries of all index lists with at least two different sets, without the hub's own.

    One row per shingle and set: the set's size ``n``, and ``rest``, how many of
    its shingles come at or after this one; the same for the list's hub, the set with the most frequent shingles.
    ``more`` is false if the list has surely no third set, so that its hub answers for all of it.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1, SLICE_BYTES):
                shingles, sizes, ids = sets_of(piece)
                owner = np.repeat(np.arange(len(ids)), sizes)
                shingles, hits = rare_first(shingles, owner, counters.value)
                # Lists are sorted by how typical a set is, in steps of a hundredth; its size shares the column.
                typical = np.log2(1 + np.bincount(owner, hits, len(ids)) / np.maximum(sizes, 1))
                rank = ((4095 - np.minimum(64 * typical, 4095).astype(np.int64)) << RANK_SHIFT) + sizes
                place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                n = sizes[owner]
                _, once = np.unique(ids, return_index=True)  # equal sets that lie close together are posted once
                first = np.isin(owner, once) & (place < n - (3 * n + 3) // 4 + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[first].view(np.int64)), pa.array(ids[owner[first]]), pa.array(rank[owner[first]]), pa.array((n - place)[first])],
                    ["shingle", "set_id", "rank", "rest"],
                )

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep lists of several sets; entries come sorted, and a list may span batches."""
        names = ["shingle", "set_id", "n", "rest", "hub", "hub_n", "hub_rest", "more"]
        last = np.zeros((4, 0), np.int64)  # the hub and the latest entry of the list that may go on
        for batch in batches:
            rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            rows[2] &= (1 << RANK_SHIFT) - 1
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)  # not a repeat of the entry before
            fresh = new.copy()
            fresh[: last.shape[1]] = False
            start = np.append(True, rows[0, 1:] != rows[0, :-1])
            hub = np.flatnonzero(start)[np.cumsum(start) - 1]
            out = np.flatnonzero(fresh & (rows[1] != rows[1, hub]))
            more = np.bincount(hub[out], minlength=len(hub)) > 1
            more[[0, hub[-1]]] = True  # the first and the last list may reach into other batches
            if len(out):
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in np.concatenate([rows[:, out], rows[1:, hub[out]]])), pa.array(more[hub[out]])], names)
            last = rows[:, [hub[-1], -1]]

    entries = texts.mapInArrow(post, "shingle bigint, set_id bigint, rank bigint, rest bigint")
    ordered = entries.repartition("shingle").sortWithinPartitions("shingle", "rank", "set_id")
    with session_settings(texts.sparkSession, WIDE_BATCHES):
        return stored(ordered.mapInArrow(shared, "shingle bigint, set_id bigint, n bigint, rest bigint, hub bigint, hub_n bigint, hub_rest bigint, more boolean"), "index_lists")


def id_bits(documents: DataFrame) -> Broadcast[np.ndarray]:
    """A bit for each remainder of the documents' ids (doc_id, not NULL), handed to all workers: FETCH_BITS bits, whatever the corpus."""
    bit = F.pmod("doc_id", F.lit(FETCH_BITS))
    bitmaps = documents.groupBy(F.floor(bit / BITMAP).cast("int").alias("row")).agg(F.bitmap_construct_agg(bit % BITMAP).alias("bits"))
    bits = np.zeros((FETCH_BITS // BITMAP, BITMAP // 8), np.uint8)
    for row, flags in bitmaps.collect():
        bits[row] = np.frombuffer(flags, np.uint8)
    return documents.sparkSession.sparkContext.broadcast(bits.ravel())


def has_bit(ids: pa.Array, bits: np.ndarray) -> pa.Array:
    """Whether the bit of each id is set."""
    at = ids.to_numpy(zero_copy_only=False) % FETCH_BITS
    return pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool))


def compare(texts: DataFrame, sets: DataFrame, pairs: DataFrame, counters: Broadcast[np.ndarray], roughly: bool = False) -> DataFrame:
    """Number of shingles that each pair of sets (a, b) shares: a, b, both, a_n, the sum of their ``sizes``, ``differences`` and ``added``.

    ``differences`` counts the shingles that only one of the two has, if there are few; ``added`` has the
    rarest shingles that only ``a`` has, as many as ``added_first`` asks for, where the pair is marked ``crowded``.
    With ``roughly``, ``both`` is what they can share at best: sets travel as counters, a
    byte for about four shingles, and share at most the lesser count of each. ``b`` may be in very many pairs.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    documents = sets.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    bits = id_bits(documents)  # documents that share a bit with a wanted one are fetched in vain

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(has_bit(batch.column(0), bits.value))
            for piece in slices(batch, 1, SLICE_BYTES):
                shingles, sizes, ids = sets_of(piece)
                ends = np.cumsum(sizes).tolist()
                shingles, _ = rare_first(shingles, np.repeat(np.arange(len(ids)), sizes), counters.value)
                # The upper 48 bits tell two shingles of a pair apart well enough, and travel lighter.
                form, rows = (shingle_counts, shingles) if roughly else (np.ndarray.tobytes, shingles.view(np.uint8).reshape(-1, 8)[:, 2:])
                packed = [form(rows[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sizes), pa.array(packed, pa.binary())], ["set_id", "n", "shingles"])

    def unpacked(data: bytes) -> np.ndarray:
        return np.pad(np.frombuffer(data, np.uint8).reshape(-1, 6), ((0, 0), (2, 0))).view("<u8").ravel()

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, a_n, b_n = (c.to_numpy() for c in batch.columns[:4])
            both, differences, added, crowded = np.zeros(len(a), np.int64), [], [], batch.column(6).to_pylist()
            for i, (x, y) in enumerate(zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True)):
                if roughly:
                    width = min(len(x), len(y))
                    both[i] = np.minimum(*[np.frombuffer(c, np.uint8).reshape(-1, width).sum(axis=0, dtype=np.int64) for c in (x, y)]).sum()
                else:
                    x, y = unpacked(x), unpacked(y)
                    adds, lacks = x[~np.isin(x, y, assume_unique=True)], y[~np.isin(y, x, assume_unique=True)]
                    both[i] = len(x) - len(adds)
                differences.append(None if roughly else difference_counts(lacks, adds))
                added.append(added_first(adds, len(x)).view(np.int64) if crowded[i] else None)
            columns = [*(pa.array(c) for c in (a, b, both, a_n, a_n + b_n)), pa.array(differences, pa.binary()), pa.array(added, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "both", "a_n", "sizes", "differences", "added"])

    contents = texts.mapInArrow(fetched, "set_id bigint, n bigint, shingles binary")
    left = contents.withColumnsRenamed({"set_id": "a", "n": "a_n", "shingles": "in_a"})
    right = contents.withColumnsRenamed({"set_id": "b", "n": "b_n", "shingles": "in_b"})
    crowded = F.col("crowded") if "crowded" in pairs.columns else F.lit(False).alias("crowded")
    return pairs.select("a", "b", crowded).join(left, "a").join(right, "b").select("a", "b", "a_n", "b_n", "in_a", "in_b", "crowded").mapInArrow(
        intersect, "a bigint, b bigint, both bigint, a_n bigint, sizes bigint, differences binary, added array<bigint>",
    )


def shingle_counts(shingles: np.ndarray) -> bytes:
    """Counters of a set's shingles by hash. Their number is a power of two, so that a longer row folds onto a shorter one."""
    counters = 1 << max(5, (len(shingles) // 4).bit_length())
    return np.bincount((mix(shingles) % np.uint64(counters)).astype(np.int64), minlength=counters).astype(np.uint8).tobytes()


def difference_counts(lacks: np.ndarray, adds: np.ndarray) -> bytes | None:
    """Counters of what a set lacks of its hub and of what it adds; None if they could overflow."""
    if max(len(lacks), len(adds)) > 255:
        return None
    return b"".join(np.bincount((mix(d) % np.uint64(DIFFERENCE_COUNTERS)).astype(np.int64), minlength=DIFFERENCE_COUNTERS).astype(np.uint8).tobytes() for d in (lacks, adds))


def added_first(adds: np.ndarray, n: int) -> np.ndarray:
    """The first of the shingles that a set of ``n`` adds to its hub, enough to meet every similar set that adds a shingle of them.

    Similar sets share at least three quarters of ``n``. What the hub cannot account for, both add.
    """
    needed = (3 * n + 3) // 4 - (n - len(adds))
    return adds[: len(adds) - max(needed, 1) + 1]


def differ_alike(pairs: DataFrame, answers: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b, a_n, b_n, hub) that may be similar by how both differ from their hub.

    Two sets share what the hub has, less what either lacks, plus what both lack and what both add.
    """
    told = answers.select("a", F.col("b").alias("hub"), "both", "sizes", "differences")
    sides = [told.withColumnsRenamed({"a": side, **{c: f"{side}_{c}" for c in ("both", "sizes", "differences")}}) for side in ("a", "b")]

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pc.and_(batch.column("a_differences").is_valid(), batch.column("b_differences").is_valid())
            few, keep = batch.filter(known), ~known.to_numpy(zero_copy_only=False)
            a_n, b_n, a_both, b_both, sizes = (few.column(c).to_numpy() for c in ("a_n", "b_n", "a_both", "b_both", "a_sizes"))
            ours, theirs = (np.frombuffer(b"".join(few.column(c).to_pylist()), np.uint8).reshape(-1, 2 * DIFFERENCE_COUNTERS) for c in ("a_differences", "b_differences"))
            hub_n = sizes - a_n
            most = a_both + b_both - hub_n + np.minimum(ours, theirs).sum(axis=1, dtype=np.int64)
            keep[~keep] = 7 * most >= 3 * (a_n + b_n)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(sides[0], ["a", "hub"], "left").join(sides[1], ["b", "hub"], "left").select(
        "a", "b", "a_n", "b_n", "a_both", "b_both", "a_sizes", "a_differences", "b_differences",
    ).mapInArrow(screen, "a bigint, b bigint")


def crowd_pairs(answers: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs in different groups that were both compared with one crowded hub, and can be similar by what they add to it.

    Let x be outside the hub's group and similar to y. Either both add a shingle in common, or
    the hub has all that they must share. The latter needs a y smaller than the hub, whose
    size follows from what x shares with the hub; so sizes are looked up like shingles, as odd numbers (shingles are even).
    """
    root = roots.withColumnsRenamed({"node": "hub", "root": "hub_root"})
    members = (
        answers.where("added IS NOT NULL").select(F.col("a").alias("set_id"), F.col("b").alias("hub"), F.col("a_n").alias("n"), (F.col("sizes") - F.col("a_n")).alias("hub_n"), F.col("both").alias("with_hub"), "added")
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").join(root, "hub", "left")
        .withColumns({"root": F.coalesce("root", "set_id"), "hub_root": F.coalesce("hub_root", "hub")})
    )
    own_size = F.expr("if(n < hub_n, array(2 * n + 1), array())")
    low, high = "(3 * n + 3) DIV 4", "least(hub_n - 1, 7 * with_hub DIV 3 - n)"
    sizes = F.expr(f"if({low} <= {high}, transform(sequence({low}, {high}), b -> 2 * b + 1), array())")
    outside = members.where("root <> hub_root").select(
        "hub", F.col("set_id").alias("a"), F.col("n").alias("a_n"), F.col("root").alias("a_root"), F.col("with_hub").alias("a_hub"),
        F.explode(F.concat("added", sizes)).alias("shingle"),
    )
    inside = members.select("hub", "set_id", "n", "hub_n", "root", "with_hub", F.explode(F.concat("added", own_size)).alias("shingle"))
    return outside.join(inside, ["hub", "shingle"]).where(f"a_root <> root AND {MAY_BE_SIMILAR}").select(*PAIR)


def open_pairs(lists: DataFrame, roots: DataFrame, answers: DataFrame) -> DataFrame:
    """Pairs in one list but different groups that may be similar by what they share with its hub, their sizes, and that hub.

    Pairs with the hub itself are answered already, which settles lists without a third set.
    """
    crowded = answers.where("added IS NOT NULL").select(F.col("b").alias("hub")).distinct()
    root = roots.withColumnsRenamed({"node": "hub", "root": "hub_root"}).join(crowded.withColumn("crowded", F.lit(True)), "hub", "full")
    known = answers.select(F.col("a").alias("set_id"), F.col("b").alias("hub"), F.col("both").alias("with_hub"))
    entries = (
        lists.where("more").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").join(root, "hub", "left").join(known, ["set_id", "hub"], "left")
        .select("shingle", "set_id", "n", "rest", "hub", "hub_n", F.coalesce("root", "set_id").alias("root"),
                F.coalesce("hub_root", "hub").alias("hub_root"), "with_hub", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    )
    # Two sets that were both compared with a crowded hub meet in crowd_pairs; here each meets only those that were not.
    in_crowd = F.expr("crowded AND with_hub IS NOT NULL")
    meets = F.explode(F.expr("if(crowded AND with_hub IS NULL, array(false, true), array(false))")).alias("by_crowd")
    # Of two members in different groups, one at least is outside the hub's.
    step = math.log(4 / 3)
    block = F.floor(F.log("rest") / step)
    visits = F.explode(F.sequence(F.floor(F.log(F.col("n") * 0.749) / step), F.floor(F.log(F.col("n") / 0.749) / step))).alias("block")
    outside = entries.where("root <> hub_root").select(
        "shingle", F.col("set_id").alias("a"), F.col("n").alias("a_n"), F.col("rest").alias("a_rest"),
        F.col("root").alias("a_root"), F.col("with_hub").alias("a_hub"), in_crowd.alias("by_crowd"), visits,
    )
    inside = entries.withColumn("block", block).select("*", meets)
    possible = SIMILAR.format(both="least(a_rest, rest)", a="a_n", b="n")
    listed = outside.join(inside, ["shingle", "block", "by_crowd"]).where(f"a_root <> root AND {possible} AND {MAY_BE_SIMILAR}").select(*PAIR)
    least = "coalesce(a_hub + with_hub - hub_n, 0)"
    return listed.unionByName(crowd_pairs(answers, roots)).groupBy(
        F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b"),
    ).agg(
        F.max(F.expr(SIMILAR.format(both=least, a="a_n", b="n"))).alias("similar"), F.max(F.expr("if(a < set_id, a_n, n)")).alias("a_n"),
        F.max(F.expr("if(a < set_id, n, a_n)")).alias("b_n"), F.min(F.expr("if(a_hub IS NULL OR with_hub IS NULL, NULL, hub)")).alias("hub"),
    )


def group_rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each row's doc_id, no_id and n_shingles, with component_id, the smallest id in its group, and ``spare``, the smallest key of rows without one.

    Rows with ``no_id`` go by a hash of their text as doc_id.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).select(
        F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text", F.col("doc_id").isNull().alias("no_id"),
    )
    sets, counts = describe_sets(texts)
    counters = texts.sparkSession.sparkContext.broadcast(counts)
    lists = index_lists(texts, counters)
    with_hub = lists.where(SIMILAR.format(both="least(rest, hub_rest)", a="n", b="hub_n"))
    pairs = stored(with_hub.select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct(), "hub_pairs")
    crowded = pairs.groupBy(F.col("b").alias("hub")).count().where(F.col("count") > CROWD).select("hub")
    # What sets add to their hub is kept for crowded hubs only.
    marked = pairs.join(crowded, F.col("b") == F.col("hub"), "left").select("a", "b", F.col("hub").isNotNull().alias("crowded"))
    answers = stored(compare(texts, sets, marked, counters).distinct(), "hub_answers")
    roots = connected(answers.where("7 * both >= 3 * sizes"))
    rest = stored(open_pairs(lists, roots, answers), "open_pairs")
    undecided = stored(differ_alike(rest.where("NOT similar"), answers), "undecided_pairs")
    close = stored(compare(texts, sets, undecided, counters, roughly=True).where("7 * both >= 3 * sizes").select("a", "b"), "close_pairs")
    compared = compare(texts, sets, close, counters)
    more = rest.where("similar").select("a", "b").unionByName(compared.where("7 * both >= 3 * sizes").select("a", "b"))
    roots = connected(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    rooted = sets.where("n_shingles > 0").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "no_id", "n_shingles", F.coalesce("root", "set_id").alias("root"),
    )
    named, unnamed = F.expr("if(no_id, NULL, doc_id)"), F.expr("if(no_id, doc_id, NULL)")
    smallest = rooted.groupBy("root").agg(F.min(named).alias("component_id"), F.min(unnamed).alias("spare"))
    alone = sets.where("n_shingles = 0").select("doc_id", "no_id", "n_shingles", named.alias("component_id"), unnamed.alias("spare"))
    return rooted.join(smallest, "root").select("doc_id", "no_id", "n_shingles", "component_id", "spare").unionByName(alone)


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by chains of similar texts: doc_id, n_shingles, component_id.

    Shingles are five words in a row, A-Z in lower case; a shorter text is one
    shingle. ``component_id`` is the smallest id in the group, NULL if no row of
    it has an id. Texts without words, NULL included, form groups of their own.
    Repeated rows are given back as often as they come; other columns are ignored.
    """
    return group_rows(docs, doc_id, text).select(F.expr("if(no_id, NULL, doc_id)").alias("doc_id"), "n_shingles", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose id is the smallest of its group of similar texts.

    Of a group in which no row has an id, one row is kept.
    """
    rows = stored(group_rows(docs, doc_id, text).select(
        F.col("doc_id"), "no_id", (F.col("n_shingles") > 0).alias("has_words"),
        F.expr("if(no_id, component_id IS NULL AND doc_id = spare, doc_id = component_id)").alias("first"),
    ), "first_of_group")
    first = stored(rows.where("first").select(F.col("doc_id").alias("kept_id"), "no_id", "has_words").distinct(), "kept_ids")
    # Most rows stay, and the bits of those that go tell so without moving any text. Only rows that share a bit with one of them are joined.
    dropped = id_bits(rows.where("NOT first AND NOT no_id"))
    may_go = F.arrow_udf(lambda ids: has_bit(ids, dropped.value), "boolean")(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(0)))
    named = docs.where(F.col(doc_id).isNotNull())
    kept = named.where(~may_go).unionByName(named.where(may_go).join(first.where("NOT no_id"), docs[doc_id] == F.col("kept_id"), "left_semi"))
    # Rows without an id that share a text share a key too, so one of them is chosen; texts without words are no copies.
    unnamed, key = docs.where(F.col(doc_id).isNull()), F.xxhash64(text)
    alone = unnamed.join(first.where("no_id AND NOT has_words"), key == F.col("kept_id"), "left_semi")
    copies = unnamed.join(first.where("no_id AND has_words"), key == F.col("kept_id"), "left_semi")
    return kept.unionByName(alone).unionByName(copies.dropDuplicates([text]))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Group all ``documents`` by similar text."""
    return similar_groups(read_texts(spark, root, "documents"))
