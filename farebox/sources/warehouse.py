"""Catalog tables: external tables over the lake, managed copies, partitioned and
clustered tables, appends, contract-checked loads and database loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from farebox.functions.expressions import date_of
from farebox.session import run_dir, session_settings, unique_name


# Different values of a clustering column that a file's Bloom filter is sized for (about 12 KB).
VALUES_PER_FILE = 10_000


def create_external_table(
    spark: SparkSession, name: str, location: str, partitioned: bool = False,
    schema: T.StructType | None = None, partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register Parquet files at ``location`` as a table without copying them.

    ``schema`` declares the columns and ``partition_by`` those kept in
    ``key=value`` folders, so the table does not depend on which file is looked
    at first; without a schema both are discovered from the files. A table already
    registered under ``name`` is kept and refreshed, never dropped, and gains the columns that it lacks. Partitions are then recovered so the table sees every
    folder, including months landed since it was registered.
    """
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        known = {c.lower() for c in spark.table(name).columns}
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in (schema or []) if f.name.lower() not in known]
        if new:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
    elif schema is not None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        folders = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {folders} LOCATION '{location}'")
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def new_database(spark: SparkSession, prefix: str) -> str:
    """Create a catalog database of a new name, kept below the storage root."""
    name = unique_name(prefix)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_dir(spark, 'database')}'")
    return name


def point_table(spark: SparkSession, name: str, location: str, schema: T.StructType) -> DataFrame:
    """Let a catalog table show the Parquet files at ``location`` and return it.

    A table with the same columns is switched over at once. One with other columns is
    defined anew, which takes a moment in the catalog but moves no data.
    """
    if spark.catalog.tableExists(name):
        if spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    return create_external_table(spark, name, location, schema=schema)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace a catalog table with a query's result and return the stored table.

    The result is written to a new folder (below ``path`` if given), and the table is
    pointed there once it is complete: a job that fails leaves the table as it was.
    """
    location = f"{path or run_dir(df.sparkSession, 'tables')}/run={uuid4().hex}"
    df.write.parquet(location)
    return point_table(df.sparkSession, name, location, df.schema)


def with_date(df: DataFrame, ts_col: str, date_col: str) -> DataFrame:
    return df.withColumn(date_col, date_of(ts_col))


def write_partitioned(
    df: DataFrame,
    path: str,
    ts_col: str,
    date_col: str = "pickup_date",
    cluster_by: Sequence[str] = (),
) -> None:
    """Create or replace a table partitioned by the calendar date of ``ts_col``.

    Rows are rebalanced by date before the write (the ``REBALANCE`` hint): one
    shuffle, after which each day is normally written by one task as one file,
    while adaptive execution splits a day whose data is too large for one task
    across several. Within each file rows are sorted by the clustering columns,
    so min/max statistics let filters on them skip pages, and Bloom filters of
    those columns let a lookup of single values skip whole files.
    """
    dated = with_date(df, ts_col, date_col)
    laid_out = dated.hint("rebalance", date_col).sortWithinPartitions(date_col, *cluster_by)
    # The whole table is replaced, also in a session that overwrites single partitions by default.
    writer = laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(date_col)
    for column in cluster_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.expected.ndv#{column}", str(VALUES_PER_FILE))
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, ts_col: str, cluster_by: Sequence[str], date_col: str = "pickup_date") -> None:
    """A date-partitioned table whose files are sorted by ``cluster_by`` (see :func:`write_partitioned`)."""
    write_partitioned(df, path, ts_col, date_col, cluster_by=cluster_by)


def required_null_counts(df: DataFrame, required: Sequence[str]) -> dict[str, int]:
    """NULL count of each required field, in one pass over the data."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    return {c: int(row[c]) for c in required}


class ContractViolation(ValueError):
    """Raised when a load would put NULL into a required field."""

    def __init__(self, nulls: Mapping[str, int]):
        self.nulls = dict(nulls)
        detail = ", ".join(f"{c}: {n}" for c, n in nulls.items())
        super().__init__(f"NULL in required fields ({detail})")


def load_with_contract(df: DataFrame, path: str, required: Sequence[str], columns: Mapping[str, Column] | None = None) -> DataFrame:
    """Bulk-load rows with declared types, refusing the load if a required field is NULL.

    Parquet ignores ``nullable=False`` on read, so the NULLs are counted first;
    on any NULL the load fails with the count per field and nothing is written.
    """
    typed = df.select(*[c.alias(n) for n, c in columns.items()]) if columns else df
    nulls = {c: n for c, n in required_null_counts(typed, required).items() if n}
    if nulls:
        raise ContractViolation(nulls)
    typed.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    batch_size: int = 100_000,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write a frame to a database table over JDBC.

    With ``overwrite`` the table is dropped and created from the frame's
    columns; each task then inserts its rows ``batch_size`` at a time.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def load_database_table(
    df: DataFrame,
    table: str,
    url: str | None = None,
    batch_size: int = 100_000,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recreate a database table from the frame's columns, then insert the rows in batches.

    With a JDBC ``url`` the table is dropped and created from the frame's schema
    and each task inserts its rows ``batch_size`` at a time. Without one, the
    table is one of the session catalog, replaced once all rows are written, in
    files of at most ``batch_size`` rows. Either way a rerun replaces the rows
    instead of doubling them.
    """
    if url is None:
        with session_settings(df.sparkSession, {"spark.sql.files.maxRecordsPerFile": str(batch_size)}):
            return materialize(df, table)
    write_jdbc(df, url, table, batch_size=batch_size, properties=properties)
    return read_jdbc(df.sparkSession, url, table, properties)


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames named in the query as ``{name}``.

    The frames are bound to this one statement, so concurrent jobs cannot
    collide on a temporary view name.
    """
    return spark.sql(query, **frames)
