"""A prefix trie of conversations: what many of them share at the start, and what sharing it would save.

Conversations become paths: at each turn, a hash of all turns so far. Spark
sorts the distinct paths and deals them out in ranges, so a task holds whole
branches. It inserts them in batches into a z-fast trie. There, an edge
may span many turns and is found by the hash at one depth, the number in its
span that is divisible by the highest power of two. A search over depths
that halves by those numbers finds where a path leaves the trie.

Edges are then expanded into one node per turn. Nodes on the first and last path of
a range may go on in the next one; these few are added up over all ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import configure_batches, stored
from farebox.operators.joins import checked_broadcast

# A task starts a new trie after so many paths, so its memory does not grow with the range.
PATHS_PER_TRIE = 50_000
WIDTH = 16  # bytes of a hash
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
PART = f"{NODE}, node binary, parent binary, chars bigint"
PATH = "conv_id bigint, path binary, chars array<bigint>"
PIECE = "end binary, conv_id bigint, n bigint, ids string"
END = "conv_id bigint, n bigint, ends string"
KINDS = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
NO_ENDS = hashlib.sha256().hexdigest()


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    names, kinds = zip(*[c.split() for c in columns.split(", ")], strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, KINDS[kind]) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def at(path: bytes, depth: int) -> bytes:
    """The hash of a path's first ``depth`` turns; that of no turns is empty."""
    return path[WIDTH * (depth - 1) : WIDTH * depth] if depth else b""


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """Nodes where paths part or end; node 0 is the root. ``reach`` is a node's depth, and ``path`` any path through it."""

    def __init__(self) -> None:
        self.reach, self.parent, self.path = [0], [-1], [b""]
        self.handles: dict[bytes, int] = {}  # a node by the hash at the fattest depth of its edge
        self.below: dict[bytes, int] = {}  # a node by the hash at the first depth of its edge

    def locate(self, path: bytes, node: int = 0) -> int:
        """The deepest node whose turns all start ``path``, at or below ``node``, which has to be one of them."""
        length = len(path) // WIDTH
        low, high = self.reach[node], length
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(at(path, depth))
            if found is None:
                high = depth - 1
            elif self.reach[found] <= length and at(self.path[found], self.reach[found]) == at(path, self.reach[found]):
                node, low = found, self.reach[found]
            else:
                return self.parent[found]  # the path leaves, or ends, inside this edge
        return node

    def _hang(self, node: int, parent: int) -> None:
        """Place a node below ``parent`` and hash its edge."""
        self.parent[node] = parent
        start = self.reach[parent]
        self.below[at(self.path[node], start + 1)] = node
        self.handles[at(self.path[node], fattest(start, self.reach[node]))] = node

    def _new(self, path: bytes, reach: int, parent: int) -> int:
        for values, value in ((self.reach, reach), (self.parent, parent), (self.path, path)):
            values.append(value)
        self._hang(len(self.reach) - 1, parent)
        return len(self.reach) - 1

    def insert(self, path: bytes, node: int = 0) -> int:
        """The node where ``path`` ends, made if there is none; the search starts at ``node``."""
        length, node = len(path) // WIDTH, self.locate(path, node)
        if self.reach[node] == length:
            return node
        edge = self.below.get(at(path, self.reach[node] + 1))
        if edge is None:
            return self._new(path, length, node)
        same, differs = self.reach[node] + 1, min(self.reach[edge], length) + 1
        while differs - same > 1:
            middle = (same + differs) // 2
            same, differs = (middle, differs) if at(path, middle) == at(self.path[edge], middle) else (same, middle)
        fork = self._new(self.path[edge], same, node)  # takes over the edge's upper part
        self._hang(edge, fork)
        return fork if same == length else self._new(path, length, fork)

    def insert_batch(self, paths: list[bytes]) -> list[int]:
        """Locate all paths in the trie as it stands, then insert each from there on."""
        return [self.insert(path, node) for path, node in zip(paths, [self.locate(p) for p in paths], strict=True)]


class Branches:
    """The paths of one range with who ends where, and from them one row per turn of the trie."""

    def __init__(self) -> None:
        self.trie = ZFastTrie()
        self.ends: dict[int, tuple[int, int, str]] = {}
        self.chars: dict[int, list[int]] = {}
        self.first = self.last = 0

    def add(self, rows: list[tuple[bytes, list[int], int, int, str]]) -> None:
        nodes = self.trie.insert_batch([r[0] for r in rows])
        self.first = self.first if self.ends else nodes[0]
        self.last = nodes[-1]
        for node, (_, chars, *end) in zip(nodes, rows, strict=True):
            self.ends[node], self.chars[node] = tuple(end), chars

    def rows(self) -> Iterator[tuple]:
        """Rows of ``PART``. Nodes that other ranges may share have their hash as ``node`` and leave out what
        lies on such nodes below; nodes right below them name them as ``parent``."""
        trie, count = self.trie, len(self.trie.reach)
        shared = {0}
        for node in (self.first, self.last):
            while node not in shared:
                shared.add(node)
                node = trie.parent[node]
        members, least = [0] * count, [None] * count
        children, leaves, saved = [0] * count, [0] * count, [0] * count
        order = sorted(range(count), key=trie.reach.__getitem__, reverse=True)
        for node in order:  # from the deepest up: who passes each node
            if node in self.ends:
                members[node] += self.ends[node][0]
                least[node] = min(x for x in (least[node], self.ends[node][1]) if x is not None)
            up = trie.parent[node]
            if up >= 0:
                members[up] += members[node]
                least[up] = least[node] if least[up] is None else min(least[up], least[node])
                self.chars.setdefault(up, self.chars[node])
        for node in order:
            up, path, chars = trie.parent[node], trie.path[node], self.chars[node]
            top = trie.reach[up] + 1 if node else 0
            kids, leaf, total = children[node], leaves[node], saved[node]
            ends = self.ends[node][2] if node in self.ends else None
            for depth in range(trie.reach[node], top - 1, -1):
                size = chars[depth - 1] if depth else 0
                if node in shared:
                    yield least[node], depth, None, members[node], kids, leaf, total, ends, at(path, depth), at(path, depth - 1) if depth else None, size
                    kids = leaf = total = 0
                else:
                    leaf, total = leaf or 1, total + (members[node] - 1) * size
                    hidden = depth == top and up in shared
                    over = least[node] if depth > top else None if hidden else least[up]
                    yield least[node], depth, over, members[node], kids, leaf, total, ends or NO_ENDS, None, at(path, depth - 1) if hidden else None, size
                    kids = 1
                ends = None
            if node not in shared:
                children[up] += 1
                leaves[up] += leaf
                saved[up] += total


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, path and the characters of each turn."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_id, path, chars = None, [], []
        for batch in batches:
            done: list[tuple] = []
            for conv, key, size in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "key", "size")], strict=True):
                if conv != at_id:
                    if at_id is not None:
                        done.append((at_id, b"".join(path), chars))
                    at_id, path, chars = conv, [], []
                if key is not None:
                    path.append(hashlib.blake2b((path[-1] if path else b"") + key, digest_size=WIDTH).digest())
                    chars.append(size)
            if done:
                yield _batch(done, PATH)
        if at_id is not None:
            yield _batch([(at_id, b"".join(path), chars)], PATH)

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    keyed = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("key"), F.char_length(text).cast("bigint").alias("size"))
    listed = conversations.select("conv_id", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("key", "binary"), ("size", "bigint"))])
    ordered = keyed.unionByName(listed).where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "key")
    return stored(ordered.mapInArrow(chain, PATH), "conversation_paths")


def _ends(paths: DataFrame) -> DataFrame:
    """One row per distinct path: its smallest conv_id, the number of conversations, and the hash of their ids.

    Ids are first joined piece by piece in ranges, so one task only has to hash the pieces of a path that very many share.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[tuple[bytes, int, list[str]]] = []
            for end, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not pieces or pieces[-1][0] != end:
                    pieces.append((end, conv, []))
                pieces[-1][2].append(str(conv))
            if pieces:
                yield _batch([(end, first, len(ids), ",".join(ids)) for end, first, ids in pieces], PIECE)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first_id, count, ids = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for end, conv, n, piece in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if end != last:
                    if last is not None:
                        done.append((first_id, count, ids.hexdigest()))
                    last, first_id, count, ids = end, conv, 0, hashlib.sha256()
                ids.update((f",{piece}" if count else piece).encode())
                count += n
            if done:
                yield _batch(done, END)
        if last is not None:
            yield _batch([(first_id, count, ids.hexdigest())], END)

    members = paths.select(F.expr(f"substring(path, -{WIDTH}, {WIDTH})").alias("end"), "conv_id")
    pieces = members.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(join_ids, PIECE)
    return pieces.repartition("end").sortWithinPartitions("end", "conv_id").mapInArrow(digest, END)


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert sorted paths into tries and give out their nodes."""

    def batches_of(branches: Branches) -> Iterator[pa.RecordBatch]:
        held = []
        for row in branches.rows():
            held.append(row)
            if len(held) == 10_000:
                yield _batch(held, PART)
                held = []
        if held:
            yield _batch(held, PART)

    branches = Branches()
    for batch in batches:
        branches.add(list(zip(*[c.to_pylist() for c in batch.columns], strict=True)))
        if len(branches.ends) >= PATHS_PER_TRIE:
            yield from batches_of(branches)
            branches = Branches()
    if branches.ends:
        yield from batches_of(branches)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up shared nodes from the deepest one to the root."""
    nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(nodes.values(), key=lambda r: -r["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["chars"]
        if row["depth"]:
            above = nodes[row["parent"]]
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
        row["ends_sha256"] = row["ends_sha256"] or NO_ENDS
    if nodes:
        yield _batch([tuple(row[f.split()[0]] for f in PART.split(", ")) for row in nodes.values()], PART)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    ones by conv_id that have no turns. A node at depth d stands for d first turns, equal in
    role and text, of its members; the root has none and all are members. Per node:

    * conv_id, its smallest member; depth; parent_conv_id, that of the node above (root: NULL)
    * n_convs, members; n_children; n_leaves, nodes without children in its subtree, itself included
    * saved_tokens: characters that need no second reading if each node of the subtree is read once
    * ends_sha256: hash of the ids of members that end here, in ascending order, joined by commas

    NULL turns come first, and turns with the same number are put in one order by
    their content. NULL roles and texts are empty; rows without a conv_id are
    ignored, repeated rows are repeated turns, and an empty table gives no
    nodes. A conversation's hashes, 16 bytes a turn, make one row. Only nodes between
    ranges of paths meet in one task: no more than two paths for each trie.
    """
    configure_batches(turns.sparkSession)
    paths = _paths(turns, turns.select("conv_id").distinct() if conversations is None else conversations)
    distinct = stored(paths.join(_ends(paths), "conv_id").select("path", "chars", "n", "conv_id", "ends"), "distinct_paths")
    nodes = stored(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_expand, PART), "trie_nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *sums, *[F.max(c).alias(c) for c in ("depth", "parent_conv_id", "ends_sha256", "parent", "chars")],
    )
    shared = stored(merged.repartition(1).mapInArrow(_finish, PART), "shared_nodes")
    columns = [f.split()[0] for f in NODE.split(", ")]
    above = checked_broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id")))
    below = nodes.where("node IS NULL AND parent IS NOT NULL").join(above, "parent").withColumn("parent_conv_id", F.col("parent_id"))
    inner = nodes.where("node IS NULL AND parent IS NULL")
    return inner.select(columns).unionByName(below.select(columns)).unionByName(shared.select(columns))
