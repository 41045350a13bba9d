"""Token ids in compressed binary files: patched frame-of-reference blocks.

A file holds the ids of whole documents, one after another, in blocks of 1,024
(the last may be shorter). A block stores its smallest id, and the differences
from it packed in as many bits as nine tenths of them need; the rest are
exceptions, stored apart with their positions. After the blocks come three
tables of 64-bit integers: where each block starts, each document's id, and
where its ids start. Any range of ids is read without touching other blocks.

    block:  count u16 | exceptions u16 | minimum u32 | width u8 | packed | positions u16... | values u32...
    footer: block starts | document ids | id starts (one more than documents) | n_blocks u64 | n_docs u64 | n_ids u64
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm import bpe
from farebox.llm.common import file_store, new_folder, read_texts, slices, stored

BLOCK_IDS = 1024
HEAD = struct.Struct("<HHIB")
TAIL = struct.Struct("<QQQ")
PACKED_SHARE = 0.9  # share of a block's differences that its width must hold
GROUP_BLOCKS = 512  # blocks packed or read at a time
SLICE_BYTES = 4 << 20
# Text bytes that one file is made from.
FILE_TEXT_BYTES = 32 << 20


def pack(ids: np.ndarray) -> list[bytes]:
    """Encode ids (unsigned 32-bit) as blocks."""
    blocks = []
    whole = len(ids) // BLOCK_IDS * BLOCK_IDS
    for part in (ids[:whole].reshape(-1, BLOCK_IDS), ids[whole:].reshape(1, -1)):
        if not part.size:
            continue
        low = part.min(axis=1)
        rest = part - low[:, None]
        bits = np.frexp(rest.astype(np.float64))[1]  # bits that each difference needs
        widths = np.sort(bits, axis=1)[:, int(np.ceil(PACKED_SHARE * part.shape[1])) - 1]
        packed: list[bytes] = [b""] * len(part)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            planes = (rest[rows, :, None] >> np.arange(width, dtype=np.uint32) & 1).astype(np.uint8)
            for row, data in zip(rows.tolist(), np.packbits(planes.reshape(len(rows), -1), axis=1), strict=True):
                packed[row] = data.tobytes()
        large = bits > widths[:, None]
        for row in range(len(part)):
            at = np.flatnonzero(large[row])
            blocks.append(
                HEAD.pack(part.shape[1], len(at), int(low[row]), int(widths[row])) + packed[row]
                + at.astype("<u2").tobytes() + rest[row, at].astype("<u4").tobytes()
            )
    return blocks


def unpack(block: bytes) -> np.ndarray:
    """Ids of one block."""
    count, exceptions, low, width = HEAD.unpack_from(block)
    packed = np.frombuffer(block, np.uint8, (count * width + 7) // 8, HEAD.size)
    planes = np.unpackbits(packed, count=count * width).reshape(count, width)
    ids = planes @ (np.float64(2) ** np.arange(width)) if width else np.zeros(count)
    ids = ids.astype(np.uint32)
    end = HEAD.size + len(packed)
    ids[np.frombuffer(block, "<u2", exceptions, end)] = np.frombuffer(block, "<u4", exceptions, end + 2 * exceptions)
    return ids + np.uint32(low)


def write_file(out: pa.NativeFile, docs: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (document id, ids as little-endian u32) to an open file; returns how many documents and ids."""
    offset, starts, doc_ids, id_starts = 0, [], [], [0]
    waiting: list[bytes] = []
    held = 0

    def flush(upto: int) -> None:
        nonlocal offset, waiting, held
        data = b"".join(waiting)
        for block in pack(np.frombuffer(data, "<u4", upto // 4)):
            starts.append(offset)
            offset += out.write(block)
        waiting, held = [data[upto:]], len(data) - upto

    for doc_id, ids in docs:
        doc_ids.append(doc_id)
        id_starts.append(id_starts[-1] + len(ids) // 4)
        waiting.append(ids)
        held += len(ids)
        if held >= 4 * BLOCK_IDS * GROUP_BLOCKS:
            flush(held // (4 * BLOCK_IDS) * 4 * BLOCK_IDS)
    flush(held)
    starts.append(offset)
    for table in (starts, doc_ids, id_starts):
        out.write(np.array(table, "<i8").tobytes())
    out.write(TAIL.pack(len(starts) - 1, len(doc_ids), id_starts[-1]))
    return len(doc_ids), id_starts[-1]


class IdFile:
    """Random access to a file of ids."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        n_blocks, n_docs, self.n_ids = TAIL.unpack(source.read_at(TAIL.size, size - TAIL.size))
        tables = np.frombuffer(source.read_at(8 * (n_blocks + 2 * n_docs + 2), size - TAIL.size - 8 * (n_blocks + 2 * n_docs + 2)), "<i8")
        self.starts, self.doc_ids, self.id_starts = np.split(tables, [n_blocks + 1, n_blocks + 1 + n_docs])

    def read(self, first: int, stop: int) -> np.ndarray:
        """Ids at positions ``first`` to ``stop`` (exclusive) of the file."""
        if first >= stop:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK_IDS, -(-stop // BLOCK_IDS)
        offset = int(self.starts[a])
        data = self.source.read_at(int(self.starts[b]) - offset, offset)
        edges = (self.starts[a : b + 1] - offset).tolist()
        ids = np.concatenate([unpack(data[x:y]) for x, y in zip(edges, edges[1:], strict=False)])
        return ids[first - a * BLOCK_IDS : stop - a * BLOCK_IDS]

    def pieces(self) -> Iterator[np.ndarray]:
        """All ids in order, a bounded number at a time."""
        step = GROUP_BLOCKS * BLOCK_IDS
        for first in range(0, self.n_ids, step):
            yield self.read(first, min(first + step, self.n_ids))


def checksums(file: IdFile) -> Iterator[int]:
    """CRC-32 of each document's ids, in file order."""
    pieces, data, at = file.pieces(), b"", 0
    for size in (np.diff(file.id_starts) * 4).tolist():
        crc = 0
        while size:
            if at == len(data):
                data, at = next(pieces).astype("<u4").tobytes(), 0
            taken = min(size, len(data) - at)
            crc = zlib.crc32(memoryview(data)[at : at + taken], crc)
            at, size = at + taken, size - taken
        yield crc


def write_ids(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Encode ``docs``, end each with ``end_id``, and write the ids to files in order of document id.

    Returns the list of files: part, path, n_docs, n_ids and ``first``, the
    number of ids in the parts before it. NULL and empty texts hold the end id
    alone; rows without an id are stored as id -1, before all others of the first part.
    Rows that share an id are ordered by text. An empty table has no files.
    """
    spark = docs.sparkSession
    shared = bpe.broadcast_tokenizer(spark, tokenizer)
    folder = new_folder(spark, "token_ids")
    end = np.uint32(end_id).tobytes()
    rows = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-1)).alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, size // FILE_TEXT_BYTES + 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value

        def encoded() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for piece in slices(batch, 1, SLICE_BYTES):
                    for key, ids in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1).to_pylist()), strict=True):
                        yield key, ids + end

        # Each attempt writes a file of its own name; only files of attempts that succeed are listed.
        part, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.ids"
        store, inside = file_store(path)
        with store.open_output_stream(inside, compression=None) as out:
            n_docs, n_ids = write_file(out, encoded())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    written = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "part bigint, path string, n_docs bigint, n_ids bigint",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return stored(written, "token_id_files").where("n_docs > 0").withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_ids(files: DataFrame) -> DataFrame:
    """Read the files of :func:`write_ids` back: per document its id, where its ids start, their number and CRC-32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, inside = file_store(row["path"])
                with store.open_input_file(inside) as source:
                    file = IdFile(source)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(file.doc_ids), pa.array(file.id_starts[:-1] + row["first"]),
                        pa.array(np.diff(file.id_starts)), pa.array(list(checksums(file)), pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, files.count())
    return files.select("path", "first", "part").repartitionByRange(tasks, "part").drop("part").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def id_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the token ids of ``documents`` in binary files and read them back."""
    return read_ids(write_ids(read_texts(spark, root, "documents")))
