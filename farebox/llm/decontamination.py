"""Benchmark passages in documents, found by multi-pattern search with block shifts.

Every run of ten consecutive words of a benchmark item is a pattern. A table
over eight-byte blocks tells how far the search may jump from any position
without missing a pattern's end (Wu and Manber's method). Where it may not
jump, a hash of the block selects the patterns to test, and comparing the bytes
decides. Many stretches of text are searched in step, so numpy does each jump.

The benchmark may be of any size: Spark tasks turn it into search tables of
bounded size, files in a shared folder. A task loads one of them at a time,
searches the texts it holds, and adds up what each text has from all tables.
"""

from __future__ import annotations

import functools
import pickle
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import SLICE_BYTES, configure_batches, file_store, new_folder, read_texts, slices

WINDOW_WORDS = 10
BLOCK = 8
STRETCH = 4096  # bytes that one of the parallel searches covers
TABLE_BITS = 20
TABLE_WORDS = 200_000  # item words in one file of tables, which takes about 100 MB in memory
HELD_BYTES = 16 << 20  # text that a task searches with one file before it loads the next
MIX = np.uint64(0x9E3779B97F4A7C15)
# Letters in lower case, digits and all bytes of non-ASCII characters form words; the rest parts them.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text; NULL has none."""
    return (text or "").encode().translate(FOLD).split()


def patterns_of(words: list[bytes], window: int) -> list[bytes]:
    """Windows of words, each with a blank before, between and after its words; fewer words are one window."""
    return [b" " + b" ".join(words[i : i + window]) + b" " for i in range(max(1, len(words) - window + 1))] if words else []


class Patterns:
    """Search tables for patterns of at least BLOCK bytes each."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.size = size = min(map(len, patterns))  # the search looks at the first `size` bytes of each
        heads = np.frombuffer(b"".join(p[:size] for p in patterns), np.uint8).reshape(-1, size)
        self.jump = np.full(1 << TABLE_BITS, size - BLOCK + 1, np.int64)
        for end in range(BLOCK, size + 1):
            blocks = np.ascontiguousarray(heads[:, end - BLOCK : end]).view("<u8").ravel()
            np.minimum.at(self.jump, self.slot(blocks), size - end)
        first = np.ascontiguousarray(heads[:, :BLOCK]).view("<u8").ravel()
        self.buckets: dict[int, list[int]] = defaultdict(list)
        for i, key in enumerate(self.key(first, blocks).tolist()):
            self.buckets[key].append(i)
        self.keys = np.sort(np.fromiter(self.buckets, np.uint64, len(self.buckets)))

    @staticmethod
    def slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks * MIX) >> np.uint64(64 - TABLE_BITS)

    @staticmethod
    def key(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (first * MIX) ^ last

    def find(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Start of each occurrence, and the number of its pattern."""
        if len(text) < self.size:
            return
        blocks = np.ndarray(len(text) - BLOCK + 1, "<u8", text, strides=(1,))  # block at every byte
        at = np.arange(self.size - BLOCK, len(blocks), STRETCH)
        stop = np.minimum(at + STRETCH, len(blocks))
        stops = []
        while len(at):
            jump = self.jump[self.slot(blocks[at])]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            if not going.all():
                at, stop = at[going], stop[going]
        last = np.concatenate(stops)
        start = last - (self.size - BLOCK)
        keys = self.key(blocks[start], blocks[last])
        known = self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys
        raw = text.tobytes()
        for begin, key in zip(start[known].tolist(), keys[known].tolist(), strict=True):
            for i in self.buckets[key]:
                if raw.startswith(self.patterns[i], begin):
                    yield begin, i


class Matcher:
    """Finds the windows of a set of items, given as (item id, words)."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        owners: dict[bytes, set[int]] = defaultdict(set)
        for item, words in items:
            for pattern in patterns_of(words, window):
                owners[pattern].add(item)
        self.owners = owners
        # Short patterns would shorten every jump, so patterns are searched by length class.
        limits = [BLOCK, 16, 32, 1 << 62]
        classes = [[p for p in owners if a <= len(p) < b] for a, b in zip(limits, limits[1:], strict=False)]
        self.tables = [Patterns(c) for c in classes if c]
        self.tiny = [p for p in owners if len(p) < BLOCK]

    def find(self, text: np.ndarray) -> Iterator[tuple[int, bytes]]:
        for table in self.tables:
            for begin, i in table.find(text):
                yield begin, table.patterns[i]
        raw = text.tobytes() if self.tiny else b""
        for pattern in self.tiny:
            begin = raw.find(pattern)
            while begin >= 0:
                yield begin, pattern
                begin = raw.find(pattern, begin + 1)


class Texts:
    """Texts to search, with the words that were hit and the items found so far."""

    def __init__(self, texts: list[str | None]):
        # Texts stand apart by a zero byte, which no pattern holds: " a b \0 c d ".
        folded = np.frombuffer(b" " + b" \0 ".join([(t or "").encode().translate(FOLD) for t in texts]) + b" ", np.uint8)
        blank = folded == 32
        self.text = folded[~blank | np.append(True, ~blank[:-1])]
        self.blanks = np.flatnonzero(self.text == 32)
        self.ends = np.append(np.flatnonzero(self.text == 0), len(self.text))  # of each text
        # Word k of all is the one after blank k; each text has one blank more than words.
        after = np.searchsorted(self.blanks, self.ends)
        self.first = np.append(0, after[:-1])
        self.n_words = after - self.first - 1
        self.edges = np.zeros(len(self.blanks) + 1, np.int64)
        self.items: dict[int, set[int]] = defaultdict(set)

    def search(self, matcher: Matcher) -> None:
        for begin, pattern in matcher.find(self.text):
            word = int(np.searchsorted(self.blanks, begin))
            self.edges[word] += 1
            self.edges[word + pattern.count(b" ") - 1] -= 1
            self.items[int(np.searchsorted(self.ends, begin))] |= matcher.owners[pattern]

    def results(self) -> Iterator[tuple[int, int, set[int]]]:
        """Per text: its number of words, how many lie in an occurrence of any window, and the items found."""
        hits = np.append(0, np.cumsum(np.cumsum(self.edges) > 0))
        for i, (words, start) in enumerate(zip(self.n_words.tolist(), self.first.tolist(), strict=True)):
            yield words, int(hits[start + words] - hits[start]), self.items.get(i, set())


def write_tables(benchmark: DataFrame, item_id: str, text: str, window: int) -> list[str]:
    """Turn items into files of search tables in a new shared folder; returns their paths."""
    configure_batches(benchmark.sparkSession)
    folder = new_folder(benchmark.sparkSession, "benchmark_tables")

    def save(items: list[tuple[int, list[bytes]]]) -> pa.RecordBatch:
        path = f"{folder}/{uuid.uuid4().hex}.tables"  # one per attempt; only successful ones are listed
        store, inside = file_store(path)
        with store.open_output_stream(inside, compression=None) as out:
            out.write(pickle.dumps(Matcher(items, window)))
        return pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, held = [], 0
        for batch in batches:
            for item, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = words_of(content)
                # Pieces of a long item overlap so that each window is in one.
                for at in range(0, max(1, len(words) - window + 1) if words else 0, TABLE_WORDS):
                    piece = words[at : at + TABLE_WORDS + window - 1]
                    if items and held + len(piece) > 2 * TABLE_WORDS:
                        yield save(items)
                        items, held = [], 0
                    items.append((item, piece))
                    held += len(piece)
        if items:
            yield save(items)

    items = benchmark.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(text).alias("text"))
    letters = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = items.repartition(letters // (6 * TABLE_WORDS) + 1).mapInArrow(build, "path string")  # words take about six bytes
    return sorted(r.path for r in files.collect())


@functools.lru_cache(maxsize=1)
def load_tables(path: str) -> Matcher:
    store, inside = file_store(path)
    with store.open_input_stream(inside, compression=None) as source:
        return pickle.loads(source.read())


def search_batches(batches: Iterator[pa.RecordBatch], column: int, files: list[str], held_bytes: int) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batches in pieces, each with its searched texts; with several files, about ``held_bytes`` of text are held at once."""
    files, held, size = list(files), [], 0

    def search() -> Iterator[tuple[pa.RecordBatch, Texts]]:
        for path in files:
            tables = load_tables(path)
            for _, texts in held:
                texts.search(tables)
        files.reverse()  # the file in memory comes first the next time
        yield from held

    for batch in batches:
        for piece in slices(batch, column, SLICE_BYTES):
            held.append((piece, Texts(piece.column(column).to_pylist())))
            size += len(held[-1][1].text)
            if size >= held_bytes or len(files) < 2:  # one file stays in memory, so no text has to wait for it
                yield from search()
                held, size = [], 0
    yield from search()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
) -> DataFrame:
    """Words of each document that repeat a benchmark item, one row per row of ``docs``.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window of
    ``window`` item words) and ``items``, the sorted ids of the items found. An
    item with fewer words is one window; items without words, NULL texts and an
    empty benchmark match nothing. Items without an id count for hits but are
    not listed. Other columns are ignored.
    """
    files = write_tables(benchmark, item_id, item_text, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in search_batches(batches, 1, files, HELD_BYTES):
            words, hits, items = zip(*texts.results(), strict=True)
            yield pa.RecordBatch.from_arrays([
                piece.column(0), pa.array(words, pa.int64()), pa.array(hits, pa.int64()),
                pa.array([sorted(i for i in found if i is not None) for found in items], pa.list_(pa.int64())),
            ], ["doc_id", "n_words", "n_hit", "items"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_hit bigint, items array<bigint>",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that share no window with the benchmark.

    NULL and empty texts share none and stay; repeated rows are judged alike.
    """
    files = write_tables(benchmark, "item_id", "text", WINDOW_WORDS)
    column = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in search_batches(batches, column, files, HELD_BYTES):
            yield piece.filter(pa.array([not hits for _, hits, _ in texts.results()]))

    return docs.mapInArrow(run, docs.schema)


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Search every text of ``documents`` for the items of ``benchmark``."""
    found = find_contamination(read_texts(spark, root, "documents"), read_texts(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.expr("sha2(array_join(array_sort(transform(items, i -> cast(i AS string))), ','), 256)").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
