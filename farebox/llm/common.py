"""Helpers shared by the corpus operators: stored intermediate tables and bounded text batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from farebox.session import run_dir, session_settings
from farebox.sources.tables import read_table

# Text handed to Python workers travels in Arrow batches of at most this many
# rows and bytes, so a worker's memory does not depend on the table or on how
# long its texts are (one text longer than this is a batch of its own).
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}
# Python stages work on a batch in slices of about this much text. What they make of
# a slice takes many times its size, and a worker keeps that memory for later stages.
SLICE_BYTES = 1 << 20


def configure_batches(spark: SparkSession) -> None:
    """Bound the batches that Python workers receive."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)


def read_texts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a text table of a data folder, with bounded batches for Python stages."""
    configure_batches(spark)
    return read_table(spark, root, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs later stages only a reread of
    shared files, never a second run of what produced them. What the write
    shuffled is deleted as soon as it ends, so a job of many steps holds
    the shuffle files of one.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with session_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces whose texts hold about ``max_bytes`` (at least one row each).

    After the last piece, Arrow gives back the memory that it keeps for reuse: the worker may idle or serve other stages next.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and held + size > max_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)
    pa.default_memory_pool().release_unused()


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that serves a shared folder, and the folder's path in it."""
    return fs.FileSystem.from_uri(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """Make a new shared folder that executors can write plain files to."""
    path = run_dir(spark, name)
    store, inside = file_store(path)
    store.create_dir(inside, recursive=True)
    return path
