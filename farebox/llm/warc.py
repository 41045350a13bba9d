"""Web pages to WARC archives with repeats stored once, and a two-level index to find captures.

Records are gzip members, so each can be read on its own. A page whose content
an earlier page already has becomes a ``revisit`` record that refers to it.

The index sorts captures by their URL with the host reversed
(``com,example)/path``), so all captures of a site lie together. It keeps them
in compressed blocks, and a sparse directory with the first key of each block.
A lookup searches the directory by bisection, reads one range of the index, and
from it one range of an archive.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import configure_batches, file_store, new_folder, read_texts, stored

# Shorter contents are stored again each time; a reference would cost as much.
MIN_SHARED_BYTES = 100
INDEX_BLOCK_ENTRIES = 1000
INDEX_PART_ENTRIES = 2_000_000
RECORD_DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time
READ_BYTES = 1 << 20  # most that is read at once, unless one record is larger
BLOCKS_PER_TASK = 200
TASK_BYTES = 16 << 20  # of compressed archive
ENTRY = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then path and query; user names, ports 80 and 443 and a leading www. are dropped."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:  # such as a port that is no number
        return (url or "").strip()
    if not host:
        return (url or "").strip()
    named = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{named}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page: dict) -> bytes:
    """One WARC record of a page, compressed as a gzip member."""
    payload = b"" if page["refers_to"] is not None else page["html"].encode()
    # Header values stay on one line.
    url = " ".join((page["url"] or "").split())
    header = [
        "WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Date: {RECORD_DATE}",
        f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{page['payload_digest']}", f"X-Payload-Length: {page['payload_bytes']}",
        *([f"WARC-Refers-To: <urn:page:{page['refers_to']}>"] if page["refers_to"] is not None else []),
        "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n") + packer.flush()


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of an uncompressed record."""
    head, _, body = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    return fields, body[: int(fields["Content-Length"])]


def find_repeats(pages: DataFrame) -> DataFrame:
    """``pages`` with payload_bytes, payload_digest, record_type and refers_to.

    Of pages with equal contents of at least 100 bytes, the one with the
    smallest page_id is the response and the others revisit it.
    """
    content = F.coalesce("html", F.lit(""))
    sized = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", content.alias("html"),
        F.octet_length(content).cast("bigint").alias("payload_bytes"), F.sha2(content.cast("binary"), 256).alias("payload_digest"),
    )
    # Only contents that repeat are joined back: one row for each, however many pages share it.
    repeated = (
        sized.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    revisits = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    return sized.join(repeated, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), F.when(revisits, F.col("first_id")).alias("refers_to"),
    )


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in a new shared folder.

    Returns one row per record: url_key, page_id, path, offset and length. NULL
    html is an empty payload. Rows that repeat a page_id and its content are all
    responses; pages without an id are never referred to. Other columns are ignored.
    """
    configure_batches(pages.sparkSession)
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"  # one per attempt; only successful ones are listed
        store, inside = file_store(path)
        offset = 0
        with store.open_output_stream(inside, compression=None) as out:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    length = out.write(record(page))
                    rows.append((url_key(page["url"]), page["page_id"], path, offset, length))
                    offset += length
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["url_key", "page_id", "path", "offset", "length"])

    captures = find_repeats(pages).mapInArrow(write, "url_key string, page_id bigint, path string, offset bigint, length bigint")
    return stored(captures, "captures")


def write_index(captures: DataFrame) -> DataFrame:
    """Sort captures by URL key into compressed blocks; returns the sparse directory.

    One directory row per block: first_key, path, offset and length of the block,
    and how many bytes of the archives its captures take (archived_bytes).
    """
    folder = new_folder(captures.sparkSession, "capture_index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.idx"
        store, inside = file_store(path)
        entries: list[dict] = []
        blocks, offset = [], 0
        with store.open_output_stream(inside, compression=None) as out:

            def write_block(block: list[dict]) -> None:
                nonlocal offset
                length = out.write(zlib.compress(json.dumps(block).encode()))
                blocks.append((block[0]["url_key"], path, offset, length, sum(e["length"] for e in block)))
                offset += length

            for batch in batches:
                entries += batch.to_pylist()
                while len(entries) >= INDEX_BLOCK_ENTRIES:
                    write_block(entries[:INDEX_BLOCK_ENTRIES])
                    entries = entries[INDEX_BLOCK_ENTRIES:]
            if entries:
                write_block(entries)
        if blocks:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks, strict=True)], ["first_key", "path", "offset", "length", "archived_bytes"])

    parts = captures.count() // INDEX_PART_ENTRIES + 2
    # The page id parts captures of one URL, so a URL captured very often spreads over several files.
    ordered = captures.repartitionByRange(parts, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return stored(ordered.mapInArrow(write, "first_key string, path string, offset bigint, length bigint, archived_bytes bigint"), "capture_directory")


class CaptureIndex:
    """Look up captures; holds the directory alone, one row per thousand captures."""

    def __init__(self, directory: DataFrame):
        self.blocks = sorted(map(tuple, directory.select("first_key", "path", "offset", "length").collect()))
        self.keys = [b[0] for b in self.blocks]

    def find(self, url: str) -> Iterator[tuple[dict[str, str], bytes]]:
        """Records of every capture of a URL."""
        key = url_key(url)
        for _, path, offset, length in self.blocks[max(0, bisect.bisect_left(self.keys, key) - 1) : bisect.bisect_right(self.keys, key)]:
            entries = json.loads(zlib.decompress(read_range(path, offset, length)))
            keys = [e["url_key"] for e in entries]
            for entry in entries[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]:
                yield parse(zlib.decompress(read_range(entry["path"], entry["offset"], entry["length"]), 31))


def read_range(path: str, offset: int, length: int) -> bytes:
    store, inside = file_store(path)
    with store.open_input_file(inside) as source:
        return source.read_at(length, offset)


def read_blocks(directory: DataFrame) -> DataFrame:
    """The index entries of all blocks that a directory lists: url_key, page_id, path, offset and length of each record."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                entries = json.loads(zlib.decompress(read_range(block["path"], block["offset"], block["length"])))
                yield pa.RecordBatch.from_pylist(entries, ENTRY)

    tasks = directory.count() // BLOCKS_PER_TASK + 1
    return directory.repartition(tasks, "path", "offset").mapInArrow(read, "url_key string, page_id bigint, path string, offset bigint, length bigint")


def touching_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Index entries in order of path and offset, in groups that lie side by side in one archive and can be read at once."""
    group: list[dict] = []
    for batch in batches:
        for entry in batch.to_pylist():
            if group and (
                entry["path"] != group[-1]["path"] or entry["offset"] != group[-1]["offset"] + group[-1]["length"]
                or entry["offset"] + entry["length"] - group[0]["offset"] > READ_BYTES
            ):
                yield group
                group = []
            group.append(entry)
    if group:
        yield group


def read_captures(directory: DataFrame) -> DataFrame:
    """Read every record that the index lists: one row per record with its payload's size and digest.

    Tasks unpack the index blocks, and the entries are dealt by their place in the
    archives, so each archive is read in order and records side by side in one go.
    Size and digest of a response are taken from the payload itself; a revisit
    states those of the record it refers to. An entry that leads to another
    page's record, or to none, is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in touching_ranges(batches):
            first = group[0]["offset"]
            data = memoryview(read_range(group[0]["path"], first, group[-1]["offset"] + group[-1]["length"] - first))
            rows = []
            for entry in group:
                at = entry["offset"] - first
                fields, payload = parse(zlib.decompress(data[at : at + entry["length"]], 31))
                if fields["WARC-Record-ID"] != f"<urn:page:{entry['page_id']}>":
                    raise ValueError(f"index entry of page {entry['page_id']} leads to {fields['WARC-Record-ID']}")
                revisit, refers = fields["WARC-Type"] == "revisit", fields.get("WARC-Refers-To")
                rows.append((
                    entry["page_id"],
                    int(fields["X-Payload-Length"]) if revisit else len(payload),
                    fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                    fields["WARC-Type"], int(refers[10:-1]) if refers else None,
                ))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )

    archived = directory.agg(F.sum("archived_bytes")).first()[0] or 0
    entries = read_blocks(directory).select("page_id", "path", "offset", "length")
    return entries.repartitionByRange(archived // TASK_BYTES + 2, "path", "offset").sortWithinPartitions("path", "offset").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    )


def archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive and index all ``pages``, then read every record back through the index."""
    return read_captures(write_index(write_archives(read_texts(spark, root, "pages"))))
