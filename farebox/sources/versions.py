"""Stored tables that change all at once: new files are written beside the old ones, then one row makes them count.

A warehouse folder holds each table below its name, in a folder per run::

    fact_trips/run=3f2a.../pickup_month=2019-01/...

Files there are never changed. The table ``published`` gets one row per
publication; the newest names, for every part of every table, the run that wrote it.
Readers follow that row, so a job that fails before it publishes changes
nothing for them, and a job that redoes a few parts leaves all others unwritten.
One job at a time may publish to a folder. Runs that no longer count stay on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from farebox.sources.files import read_if_there

Parts = Mapping[str, str]  # "table/column=value/...", or only "table", and the run that wrote it

_PUBLICATIONS = T.StructType([T.StructField("number", T.LongType()), T.StructField("parts", T.MapType(T.StringType(), T.StringType()))])


def _publications(spark: SparkSession, folder: str) -> tuple[int, dict[str, str]]:
    newest = read_if_there(spark, f"{folder}/published", _PUBLICATIONS).agg(F.max("number"), F.max_by("parts", "number")).head()
    return newest[0] or 0, newest[1] or {}


def published(spark: SparkSession, folder: str) -> dict[str, str]:
    """The parts that readers of a warehouse folder see now."""
    return _publications(spark, folder)[1]


def publish(spark: SparkSession, folder: str, parts: Parts) -> None:
    """Make ``parts`` what readers see from now on: one new file, which appears at once."""
    number = _publications(spark, folder)[0] + 1
    spark.createDataFrame([(number, dict(parts))], _PUBLICATIONS).coalesce(1).write.mode("append").parquet(f"{folder}/published")


def new_run() -> str:
    return uuid4().hex


def write_aside(df: DataFrame, folder: str, table: str, run: str, partition_by: Sequence[str] = ()) -> dict[str, str]:
    """Write rows where no reader looks yet; returns the parts written. Partition columns hold text that suits a folder name."""
    path = f"{folder}/{table}/run={run}"
    df.write.partitionBy(*partition_by).parquet(path)
    if not partition_by:
        return {table: run}
    keys = df.sparkSession.read.schema(T.StructType([df.schema[c] for c in partition_by])).parquet(path).distinct().collect()
    return {"/".join([table, *[f"{c}={key[c]}" for c in partition_by]]): run for key in keys}


def part_path(folder: str, part: str, run: str) -> str:
    """Where a part's files are."""
    table, *inside = part.split("/", 1)
    return "/".join([folder, table, f"run={run}", *inside])


def read_parts(spark: SparkSession, folder: str, table: str, parts: Parts, schema: T.StructType, choose: Callable[[str], bool] = lambda part: True) -> DataFrame:
    """Rows of a table as ``parts`` has it, or of those parts that ``choose`` picks by name; others are not opened."""
    paths = sorted(part_path(folder, part, run) for part, run in parts.items() if part.split("/")[0] == table and choose(part))
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).option("basePath", f"{folder}/{table}")
    return rows.parquet(*paths).select(*schema.names)


def without(parts: Parts, gone: Iterable[str]) -> dict[str, str]:
    """``parts`` less those named."""
    names = set(gone)
    return {part: run for part, run in parts.items() if part not in names}


def replace_table(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Replace a whole table of a warehouse folder and return it read back."""
    spark, run = df.sparkSession, new_run()
    parts = write_aside(df, folder, table, run)
    old = published(spark, folder)
    publish(spark, folder, without(old, [p for p in old if p.split("/")[0] == table]) | parts)
    return read_parts(spark, folder, table, parts, df.schema)


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of a warehouse folder as published last, with the columns that its files have."""
    parts = {part: run for part, run in published(spark, folder).items() if part.split("/")[0] == table}
    if not parts:
        raise LookupError(f"no table {table} has been published in {folder}")
    return spark.read.option("basePath", f"{folder}/{table}").parquet(*[part_path(folder, *p) for p in parts.items()]).drop("run")
