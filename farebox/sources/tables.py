"""Reading the raw trip tables of a data folder against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import RAW_TABLES
from farebox.session import configure


def table_path(root: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table of ``root``.

    Known tables are read with their declared schema, which reads zone-less
    trip times as ``timestamp`` and keeps filters pushed into the scan; other
    tables keep the schema stored in their files.
    """
    configure(spark)
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(table_path(root, name))


def green(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "green_trips")


def yellow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_trips")


def fhv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fhv_trips")


def zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zone_lookup")


def yellow_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_csv_rows")


def trip_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_messages")
