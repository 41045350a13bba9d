"""CSV and Parquet readers and writers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from farebox.operators.joins import checked_broadcast
from farebox.operators.relational import conform
from farebox.session import session_settings


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV with a header (plain or gzip), column types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_by_name(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """CSV files with headers whose columns may be in another order in each file.

    Spark matches the columns of many CSV files by position, so the header lines
    are read first, as a small table with one row per file, and every value is
    then found by its name. All columns are strings; one that a file lacks is
    NULL. ``source_file`` holds the path of a row's file.
    """
    # Spark would take the number of columns from one file and cut wider ones; no line has more values than parts.
    width = spark.read.text(path).agg(F.max(F.size(F.split("value", ",")))).head()[0] or 1
    lines = spark.read.schema(", ".join(f"_c{i} string" for i in range(width))).csv(path)
    names = F.array(*[F.lit(c) for c in columns])
    values = lines.select(F.col("_metadata.file_path").alias("source_file"), F.array(*lines.columns).alias("values"))
    is_header = F.coalesce(F.arrays_overlap("values", names), F.lit(False))
    headers = checked_broadcast(values.where(is_header).select("source_file", F.col("values").alias("header")))
    places = [F.nullif(F.array_position("header", F.lit(c)), F.lit(0)).cast("int") for c in columns]
    rows = values.where(~is_header).join(headers, "source_file", "left")
    return rows.select(*[F.try_element_at("values", place).alias(c) for place, c in zip(places, columns, strict=True)], "source_file")


def read_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """CSV with a header read against a declared schema."""
    return spark.read.schema(schema).option("timestampFormat", timestamp_format).csv(path, header=True)


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files of ``schema``; no rows if nothing has been written at ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_drifted(spark: SparkSession, paths: Sequence[str], schema: T.StructType, other_columns: bool = False) -> DataFrame:
    """Monthly Parquet files whose columns and types drift, as one conformed frame.

    A column stored as ``int64`` in some months and ``double`` in others cannot
    be read in one scan. Paths are grouped by the schema in their footers; each
    group is read in one scan, conformed to ``schema``, and the groups are
    unioned by name. With ``other_columns``, columns that ``schema`` lacks follow, also
    those that only some files have (see :func:`widened`), and ``source_file`` comes last.
    """
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for path in paths:
        found = spark.read.parquet(path).schema
        groups.setdefault(found.json(), (found, []))[1].append(path)
    if not other_columns:
        frames = [conform(spark.read.parquet(*group), schema) for _, group in groups.values()]
        return reduce(DataFrame.unionByName, frames)
    united = widened(schema, [found for found, _ in groups.values()])
    frames = [
        conform(spark.read.parquet(*group).withColumn("source_file", F.col("_metadata.file_path")), united, keep=["source_file"])
        for _, group in groups.values()
    ]
    return reduce(DataFrame.unionByName, frames)


def widened(schema: T.StructType, found: Sequence[T.StructType]) -> T.StructType:
    """``schema`` and after it all further columns found, each with a type that holds every file's values.

    Numbers become doubles, so that files still to come fit too; columns whose
    other types differ become text. Names are compared without regard to case.
    """
    others: dict[str, T.StructField] = {}
    for field in [f for fields in found for f in fields]:
        dtype = T.DoubleType() if isinstance(field.dataType, T.NumericType) else field.dataType
        known = others.setdefault(field.name.lower(), T.StructField(field.name, dtype))
        if known.dataType != dtype:
            others[field.name.lower()] = T.StructField(known.name, T.StringType())
    declared = {name.lower() for name in schema.names}
    return T.StructType([*schema.fields, *[f for name, f in others.items() if name not in declared]])


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    compression: str | None = None,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> None:
    """Write Parquet; ``dynamic`` overwrites only the partitions present in ``df``."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_parquet_int96(df: DataFrame, path: str, **kwargs) -> None:
    """Write Parquet with timestamps in the legacy INT96 encoding some warehouses expect."""
    with session_settings(df.sparkSession, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        write_parquet(df, path, **kwargs)


def csv_to_parquet(spark: SparkSession, source: str, dest: str, widen_integers: bool = False) -> DataFrame:
    """Convert a CSV file with a header to Parquet, inferring the column types.

    A source whose name does not end in ``.csv`` is refused before anything is
    written. With ``widen_integers`` inferred 32-bit integers are stored as
    64-bit, as a typical dataframe library infers them.
    """
    if not source.rstrip("/").endswith(".csv"):
        raise ValueError(f"not a CSV source: {source}")
    df = read_csv_inferred(spark, source)
    if widen_integers:
        df = df.select(*[
            F.col(f.name).cast(T.LongType()) if isinstance(f.dataType, T.IntegerType) else F.col(f.name)
            for f in df.schema.fields
        ])
    df.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def write_repartitioned(df: DataFrame, path: str, n: int) -> None:
    """Write exactly ``n`` files of similar size (a round-robin shuffle)."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a small result as a single Parquet file.

    ``repartition(1)`` adds a shuffle after the aggregate instead of pulling the
    aggregate itself into one task, as ``coalesce(1)`` would.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)
