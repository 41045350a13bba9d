"""Hard negatives: vectors of other labels that score high against an anchor, but clearly below its positives.

Vectors are packed into trees of bounding boxes: sorted and cut by one coordinate,
each slab again by the next, until a tile holds a leaf's worth of vectors. A
box bounds the inner product that any vector inside can have with an anchor.
Boxes wait in a queue, best bound first, and one is opened only if it can
hold a score inside the wanted window that is at least the worst one kept so far.

Spark deals the trees over its tasks and brings every block of anchors to each
group of trees. Only the best few of each anchor and group come back.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import configure_batches, stored

TREE_ROWS, LEAF_ROWS, FANOUT = 8192, 64, 8
BLOCK_ROWS = 2048  # anchors, or anchors with one positive each, that are searched for together
SORTED_BY = 3  # coordinates that tiles are cut by, those that vary most
LARGEST = 1 << 23  # sums of 128 products of such numbers are exact in double precision


class Wanted(NamedTuple):
    """Which scores count: ``k`` rows with the anchor's label or another, within percentages of the positive's score."""

    k: int
    same_label: bool
    low: int | None = None
    high: int | None = None


def _matrix(column: pa.ListArray, scale: int) -> np.ndarray:
    """Vectors times ``scale``, rounded down, as rows of one width; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(scale * out), -LARGEST, LARGEST).astype("<i4")


def tiled(values: np.ndarray) -> np.ndarray:
    """An order of the rows in which every run of a leaf's size lies close together."""

    def cut(rows: np.ndarray, by: list[int]) -> list[np.ndarray]:
        leaves = math.ceil(len(rows) / LEAF_ROWS)
        if leaves <= 1 or not by:
            return [rows]
        size = LEAF_ROWS * math.ceil(leaves / math.ceil(leaves ** (1 / len(by))))
        rows = rows[np.argsort(values[rows, by[0]], kind="stable")]
        return [tile for at in range(0, len(rows), size) for tile in cut(rows[at : at + size], by[1:])]

    return np.concatenate(cut(np.arange(len(values)), np.argsort(-values.std(axis=0))[:SORTED_BY].tolist()))


def _packed(rows: DataFrame, size: int, scale: int, tile: bool) -> DataFrame:
    """Rows (id, label, vector, positive, score) packed ``size`` at a time, each field as the bytes of an array."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, labels, positives, scores = (table.column(c).to_numpy().astype("<i8") for c in (0, 1, 3, 4))
            values = _matrix(table.column(2).chunk(0), scale)
            order = tiled(values) if tile else np.arange(len(ids))
            fields = [a[order].tobytes() for a in (ids, labels, values, positives, scores)]
            held.clear()
            name = hashlib.blake2b(fields[0] + fields[3], digest_size=8).digest()
            return pa.RecordBatch.from_arrays([pa.array(np.frombuffer(name, "<i8")), *[pa.array([f], pa.binary()) for f in fields]], names)

        for batch in batches:
            while batch.num_rows:
                room = size - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == size:
                    yield packed()
        if held:
            yield packed()

    names = ["name", "ids", "labels", "vectors", "positives", "scores"]
    return rows.select("id", "label", "vector", "positive", "score").mapInArrow(
        pack, "name bigint, ids binary, labels binary, vectors binary, positives binary, scores binary",
    )


class Tree:
    """Boxes around runs of tiled vectors: the first level bounds leaves, each further one ``FANOUT`` boxes below."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        starts = np.arange(0, len(ids), LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            starts = np.arange(0, len(self.levels[-1][0]), FANOUT)
            low, high = self.levels[-1]
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Least and greatest inner product of each anchor with what each box of each level can hold."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]


class Search:
    """The best scores found so far for one block of anchors."""

    def __init__(self, fields: list[bytes], wanted: Wanted):
        self.wanted = wanted
        self.ids, self.labels, self.positives, self.scores = (np.frombuffer(fields[i], "<i8") for i in (0, 1, 3, 4))
        self.anchors = np.frombuffer(fields[2], "<i4").reshape(len(self.ids), -1).astype(np.float64)
        self.low, self.high = (np.full(len(self.ids), end) if share is None else share * self.scores.astype(np.float64) for share, end in ((wanted.low, -np.inf), (wanted.high, np.inf)))
        self.worst_kept = np.full(len(self.ids), -np.inf)
        self.kept = np.zeros((3, 0), np.int64)  # anchor's place, score and id of each row kept
        self.fresh: list[np.ndarray] = []

    def visit(self, tree: Tree) -> None:
        """Open the boxes of a tree, best first, as long as some anchor can gain from one."""
        width = min(self.anchors.shape[1], tree.vectors.shape[1])  # what one side lacks counts as zero
        bounds = tree.bounds(np.pad(self.anchors[:, :width], ((0, 0), (0, tree.vectors.shape[1] - width))))
        top = len(tree.levels) - 1
        queue = [(-np.inf, top, 0)]
        while queue:
            _, level, box = heapq.heappop(queue)
            least, most = (b[:, box] for b in bounds[level])
            open_to = np.flatnonzero((most >= self.worst_kept) & (100 * most >= self.low) & (100 * least <= self.high))
            if not len(open_to):
                continue
            if level == 0:
                self._score(tree, box * LEAF_ROWS, open_to, width)
                continue
            below = range(box * FANOUT, min((box + 1) * FANOUT, len(tree.levels[level - 1][0])))
            for child in below:
                heapq.heappush(queue, (-bounds[level - 1][1][open_to, child].max(), level - 1, child))

    def _score(self, tree: Tree, start: int, places: np.ndarray, width: int) -> None:
        rows = slice(start, start + LEAF_ROWS)
        scores = self.anchors[places, :width] @ tree.vectors[rows, :width].T
        fits = (tree.labels[rows] == self.labels[places, None]) == self.wanted.same_label
        fits &= (scores >= self.worst_kept[places, None]) & (100 * scores >= self.low[places, None]) & (100 * scores <= self.high[places, None])
        fits &= tree.ids[rows] != self.ids[places, None]
        anchor, row = np.nonzero(fits)
        self.fresh.append(np.stack([places[anchor], scores[anchor, row].astype(np.int64), tree.ids[rows][row]]))
        if sum(f.shape[1] for f in self.fresh) > self.wanted.k * len(self.ids):
            self.settle()

    def settle(self) -> None:
        """Keep the best ``k`` of each anchor: higher scores first, then smaller ids."""
        rows = np.concatenate([self.kept, *self.fresh], axis=1)
        self.fresh = []
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        counts = np.bincount(rows[0], minlength=len(self.ids))
        rank = np.arange(rows.shape[1]) - np.repeat(np.cumsum(counts) - counts, counts)
        self.kept = rows[:, rank < self.wanted.k]
        last = rows[:, rank == self.wanted.k - 1]
        self.worst_kept[last[0]] = last[1]


def _search(trees: DataFrame, queries: DataFrame, wanted: Wanted, scale: int) -> DataFrame:
    """The best ``k`` rows for each query (id, label, vector, positive, score): id, positive, score, rank, found, found_score."""
    spark = trees.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _packed(queries.repartition(max(1, math.ceil(queries.count() / BLOCK_ROWS))), BLOCK_ROWS, scale, tile=False)
    dealt = trees.withColumn("group", F.pmod(F.xxhash64("name"), F.lit(groups)).cast("int")).select("group", "ids", "labels", "vectors")
    asked = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.select("group", "name", *[F.col(c).alias(f"q_{c}") for c in ("ids", "labels", "vectors", "positives", "scores")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, search = None, None

        def found() -> pa.RecordBatch:
            search.settle()
            place, score, row = search.kept
            columns = [search.ids[place], search.positives[place], search.scores[place], row, score]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "positive", "score", "found", "found_score"])

        for batch in batches:
            for name, *fields in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if at != name:  # the trees of a group come one after another for each block
                    if search:
                        yield found()
                    at, search = name, Search(fields[:5], wanted)
                ids, labels = (np.frombuffer(f, "<i8") for f in fields[5:7])
                search.visit(Tree(ids, labels, np.frombuffer(fields[7], "<i4").reshape(len(ids), -1)))
        if search:
            yield found()

    pairs = asked.hint("merge").join(dealt, "group").select("name", *[c for c in asked.columns if c.startswith("q_")], "ids", "labels", "vectors")
    best = pairs.mapInArrow(run, "id bigint, positive bigint, score bigint, found bigint, found_score bigint")
    order = Window.partitionBy("id", "positive").orderBy(F.desc("found_score"), "found")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.k)


def mine_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Hard negatives of the rows that ``anchors``, a condition on ``vec_id``, picks.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors. Each anchor's positives are its best other
    rows of the same label. For each, the best rows of other labels are returned
    whose score is between ``low`` and ``high`` percent of the positive's:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    Equal scores go by the smaller id.

    Rows without an id, label or vector, or with a component that is NULL or not
    finite, take no part. Of rows that share an id, the one with the smallest
    label, then vector, counts. A shorter vector goes on as zeros, and scaled
    components beyond 2**23 count as that. Other columns are ignored.
    """
    configure_batches(vectors.sparkSession)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~bad)
    row = F.struct(F.col(label).cast("bigint").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.expr(anchors).alias("asked"), row.alias("row"))
    none = F.lit(0).cast("bigint")
    once = rows.groupBy("id").agg(F.max("asked").alias("asked"), F.min("row").alias("row"))
    once = stored(once.select("id", "asked", "row.label", "row.vector", none.alias("positive"), none.alias("score")), "vectors")
    first = F.coalesce(F.get("vector", F.lit(0)), F.lit(0.0))
    trees = stored(_packed(once.repartitionByRange(first, "id").sortWithinPartitions(first, "id"), TREE_ROWS, scale, tile=True), "vector_trees")
    asked = stored(once.where("asked").drop("asked"), "anchors")
    near = _search(trees, asked, Wanted(positives, same_label=True), scale)
    pairs = asked.drop("positive", "score").join(near.select("id", F.col("found").alias("positive"), F.col("found_score").alias("score")), "id")
    found = _search(trees, stored(pairs, "anchor_positives"), Wanted(negatives, same_label=False, low=low, high=high), scale)
    return found.select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        F.col("score").alias("positive_score"), F.col("found_score").alias("negative_score"),
    )
