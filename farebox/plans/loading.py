"""Loading jobs: monthly files into typed Parquet in the lake, catalog tables over
the lake, warehouse loads by month, backfills, database loads and the
partitioned and clustered tables that ad-hoc questions read.

Every job handles all requested months in one Spark job, so months load in
parallel across tasks, and reruns overwrite by *source month* (the file a row
came in), never by pickup date: a monthly file also holds trips from
neighbouring months, and overwriting by pickup date would erase them.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from farebox.functions.expressions import parse_timestamp, whole_number
from farebox.operators.relational import conform, drop_zero_passengers
from farebox.plans import reports
from farebox.schemas import CONFORMED, DROPOFF, FHV_CSV, MONEY, PICKUP, YELLOW_INGESTED
from farebox.session import configure, run_dir, unique_name
from farebox.sources import tables
from farebox.sources.files import csv_to_parquet, read_csv_by_name, read_csv_typed, read_drifted, widened, write_parquet, write_parquet_int96, write_repartitioned
from farebox.sources.warehouse import (
    create_external_table,
    load_database_table,
    load_with_contract,
    materialize,
    new_database,
    write_clustered,
    write_partitioned,
)

log = logging.getLogger(__name__)

MONTH = "source_month"


# --- Typing CSV text --------------------------------------------------------


def number_from_text(c: str):
    """Numeric text as a double; text that is not a number gives NULL."""
    return F.trim(F.col(c)).try_cast(T.DoubleType())


def type_yellow_csv(rows: DataFrame) -> DataFrame:
    """Yellow CSV text typed: times parsed leniently, codes and counts as bigint
    (``'1.0'`` is 1), amounts and distance as doubles."""
    columns = []
    for field in YELLOW_INGESTED.fields:
        name, dtype = field.name, field.dataType
        if isinstance(dtype, T.TimestampType):
            columns.append(parse_timestamp(name).alias(name))
        elif isinstance(dtype, T.LongType):
            columns.append(whole_number(number_from_text(name)).alias(name))
        elif isinstance(dtype, T.DoubleType):
            columns.append(number_from_text(name).alias(name))
        else:
            columns.append(F.col(name).alias(name))
    return rows.select(*columns)


def month_counts(df: DataFrame) -> DataFrame:
    """Rows per source month (the load report)."""
    return df.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"))


def ingest_csv_rows(rows: DataFrame, lake: str) -> DataFrame:
    """Type yellow CSV rows and write them as gzip Parquet, one folder per source
    month; months present are replaced, others in the lake are kept."""
    typed = type_yellow_csv(rows)
    write_parquet(typed.hint("rebalance", MONTH), lake, compression="gzip", partition_by=[MONTH], dynamic=True)
    landed = rows.sparkSession.read.parquet(lake)
    return landed.select(*[f.name for f in YELLOW_INGESTED.fields])


def ingest_csv_files(spark: SparkSession, paths: str | Sequence[str], lake: str) -> DataFrame:
    """Land monthly yellow CSV files (plain or gzip) whose names hold their month, ``..._YYYY-MM.csv``.

    Columns are matched by the names in each file's header. A month's files
    replace its folder in the lake, and each month's rows are logged.
    """
    text_columns = [f.name for f in YELLOW_INGESTED.fields if f.name != MONTH]
    rows = read_csv_by_name(spark, paths, text_columns).withColumn(MONTH, month_from_file_name("source_file"))
    return _logged(ingest_csv_rows(rows, lake))


def _logged(landed: DataFrame) -> DataFrame:
    for row in month_counts(landed).orderBy(MONTH).collect():
        log.info("ingested %s: %d rows", row[MONTH], row["rows"])
    return landed


def ingest_month_csv_job(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Ingest the monthly yellow CSV rows into the lake and return what landed."""
    configure(spark)
    lake = lake or f"{run_dir(spark, 'lake')}/yellow_csv"
    return _logged(ingest_csv_rows(tables.yellow_csv_rows(spark, root), lake))


def clean_and_load(rows: DataFrame, table: str, url: str | None = None, batch_size: int = 100_000) -> tuple[DataFrame, dict]:
    """Type trip CSV rows, drop zero-passenger trips (keeping unknown counts) and load a database table.

    The zero-passenger counts before and after cleaning ride on the load
    itself as observed metrics, so the data is read once.
    """
    typed = type_yellow_csv(rows)
    before, after = Observation("before"), Observation("after")
    zero = F.count_if(F.col("passenger_count") == 0).alias("zero_passengers")
    cleaned = drop_zero_passengers(typed.observe(before, zero)).observe(after, zero)
    loaded = load_database_table(cleaned, table, url=url, batch_size=batch_size)
    report = {"zero_before": before.get["zero_passengers"], "zero_after": after.get["zero_passengers"]}
    log.info("zero-passenger trips before %d, after %d", report["zero_before"], report["zero_after"])
    return loaded, report


def _database(spark: SparkSession, database: str | None) -> str:
    """A catalog database for loaded tables, created below the storage root when not given."""
    return database or new_database(spark, "trips_db")


def clean_and_load_database_job(spark: SparkSession, root: str, database: str | None = None, url: str | None = None) -> DataFrame:
    """Clean the yellow CSV rows and load them into the ``yellow_taxi_data`` table."""
    configure(spark)
    table = "yellow_taxi_data" if url else f"{_database(spark, database)}.yellow_taxi_data"
    loaded, _ = clean_and_load(tables.yellow_csv_rows(spark, root), table, url=url)
    return loaded


def ingest_parquet_to_database(df: DataFrame, month: str, database: str | None = None, url: str | None = None, batch_size: int = 100_000) -> DataFrame:
    """Load one month of yellow trips into ``yellow_taxi_YYYY_MM``, replacing it, in batches."""
    name = f"yellow_taxi_{month.replace('-', '_')}"
    table = name if url or not database else f"{database}.{name}"
    return load_database_table(df, table, url=url, batch_size=batch_size)


def ingest_parquet_to_database_job(spark: SparkSession, root: str, month: str = "2019-01", database: str | None = None, url: str | None = None) -> DataFrame:
    """Load one source month of yellow trips into its database table."""
    configure(spark)
    rows = tables.yellow(spark, root).where(F.col(MONTH) == month)
    return ingest_parquet_to_database(rows, month, None if url else _database(spark, database), url)


# --- The lake and tables over it --------------------------------------------


def conform_service(raw: DataFrame, service: str) -> DataFrame:
    """Retype one service's rows to its fixed types and tag the service."""
    return conform(raw, CONFORMED[service], keep=[MONTH]).withColumn("service", F.lit(service))


def land(df: DataFrame, lake: str, int96: bool = True) -> None:
    """Write conformed rows into ``lake`` partitioned by service and source month,
    replacing only the months present (a rerun replaces a month's folder)."""
    writer = write_parquet_int96 if int96 else write_parquet
    # One task writes a small month, so it is one file; a large month is split over several.
    writer(df.hint("rebalance", MONTH), lake, partition_by=["service", MONTH], dynamic=True)


def lake_schema(service: str) -> T.StructType:
    """Declared columns of a service's lake rows, with the two that folders hold."""
    return T.StructType([*CONFORMED[service].fields, T.StructField("service", T.StringType()), T.StructField(MONTH, T.StringType())])


def read_lake(spark: SparkSession, lake: str, service: str) -> DataFrame:
    """A service's rows in a lake that may hold others too, with all of its own columns."""
    return spark.read.schema(lake_schema(service)).parquet(lake).where(F.col("service") == service)


def conform_and_register(raw: DataFrame, service: str, lake: str, table: str) -> DataFrame:
    """Retype monthly files of a service, land them in the lake and expose every
    month as one external table, returned."""
    land(conform_service(raw, service), lake)
    return create_external_table(
        raw.sparkSession, table, lake, partitioned=True, schema=lake_schema(service), partition_by=["service", MONTH],
    ).where(F.col("service") == service)


def _conform_register_job(spark: SparkSession, root: str, service: str, lake: str | None, table: str | None) -> DataFrame:
    configure(spark)
    lake = lake or f"{run_dir(spark, 'lake')}/{service}_tripdata"
    table = table or unique_name(f"{service}_tripdata_external")
    raw = tables.read_table(spark, root, f"{service}_trips")
    out = conform_and_register(raw, service, lake, table)
    return out.select(*[f.name for f in CONFORMED[service].fields], "service", MONTH)


def conform_register_green_job(spark: SparkSession, root: str, lake: str | None = None, table: str | None = None) -> DataFrame:
    return _conform_register_job(spark, root, "green", lake, table)


def conform_register_yellow_job(spark: SparkSession, root: str, lake: str | None = None, table: str | None = None) -> DataFrame:
    return _conform_register_job(spark, root, "yellow", lake, table)


def conform_register_fhv_job(spark: SparkSession, root: str, lake: str | None = None, table: str | None = None) -> DataFrame:
    return _conform_register_job(spark, root, "fhv", lake, table)


def month_from_file_name(column: str = "_metadata.file_path"):
    """The month in a monthly file's name, ``..._YYYY-MM.parquet`` (or ``.csv``, ``.csv.gz``)."""
    return F.regexp_extract(F.col(column), r"^.*_(\d{4}-\d{2})[./]", 1)  # the last one: folders above may bear dates too


def monthly_files(spark: SparkSession, raw_glob: str) -> list[str]:
    """The monthly files, or folders of files, that a glob matches."""
    names = {re.match(r".*_\d{4}-\d{2}[^/]*", unquote(path)) for path in spark.read.parquet(raw_glob).inputFiles()}
    return sorted({name.group() for name in names if name})


def promote_raw(spark: SparkSession, raw_glob: str, lake: str, service: str) -> DataFrame:
    """Land raw monthly files of one service in the lake, grouped by service and month.

    Each row's source month comes from its file's name. Every column of every
    file arrives: the service's own with their fixed types, further ones that
    some months have as they are, numbers as doubles. Sources are left where
    they are; the months landed replace their folders in the lake. Returns the lake
    rows of the service, with the columns of all months landed so far.
    """
    raw = read_drifted(spark, monthly_files(spark, raw_glob), CONFORMED[service], other_columns=True)
    dated = raw.withColumn(MONTH, month_from_file_name("source_file")).drop("source_file").withColumn("service", F.lit(service))
    land(dated, lake)
    fixed = lake_schema(service)
    others = widened(fixed, [spark.read.option("mergeSchema", "true").parquet(lake).schema]).fields[len(fixed) :]
    every = T.StructType([*CONFORMED[service].fields, *others, *fixed.fields[-2:]])
    return spark.read.schema(every).parquet(lake).where(F.col("service") == service)


def regroup_raw_files(spark: SparkSession, raw: str, lake: str, database: str) -> DataFrame:
    """Sort a folder that mixes the monthly files of all services into one lake table per service.

    File names start with the service and end with the month
    (``green_tripdata_2019-01.parquet``). Each service keeps all of its own
    columns, and ``database`` shows each as an external table. Returns the
    columns that compare across services, with NULL where a service has none.
    """
    parts = []
    for service in CONFORMED:
        folder = f"{lake}/{service}_tripdata"
        landed = promote_raw(spark, f"{raw}/{service}_tripdata_*", folder, service)
        rows = create_external_table(
            spark, f"{database}.{service}_tripdata", folder, partitioned=True, schema=landed.schema, partition_by=["service", MONTH],
        )
        ends = {name.lower(): name for name in rows.columns}
        own = {"total_amount": T.DoubleType(), "trip_type": T.DoubleType(), "airport_fee": T.DoubleType(), "dispatching_base_num": T.StringType()}
        parts.append(rows.select(
            "service", MONTH, F.col(PICKUP[service]).alias("pickup_datetime"), F.col(DROPOFF[service]).alias("dropoff_datetime"),
            F.col(ends["pulocationid"]).cast("bigint").alias("pickup_locationid"), F.col(ends["dolocationid"]).cast("bigint").alias("dropoff_locationid"),
            *[(F.col(c) if c in rows.columns else F.lit(None).cast(dtype)).alias(c) for c, dtype in own.items()],
        ))
    return reduce(DataFrame.unionByName, parts)


def backfill(raw: DataFrame, service: str, lake: str, months: Sequence[str] | None = None) -> DataFrame:
    """Load many months of one service into the lake as one repeatable job.

    Only the listed months (default: every month present) are replaced; a
    rerun writes the same rows, and months not listed stay as they were.
    """
    rows = raw if months is None else raw.where(F.col(MONTH).isin(list(months)))
    land(conform_service(rows, service), lake)
    return read_lake(raw.sparkSession, lake, service)


def backfill_months_job(spark: SparkSession, root: str, months: Sequence[str] | None = None, lake: str | None = None) -> DataFrame:
    """Backfill the yellow lake with the given source months (default all)."""
    configure(spark)
    lake = lake or f"{run_dir(spark, 'lake')}/yellow_tripdata"
    return backfill(tables.yellow(spark, root), "yellow", lake, months)


def load_warehouse(lake_table: DataFrame, warehouse: str, months: Sequence[str]) -> DataFrame:
    """Load the chosen source months from the lake into a warehouse table.

    The scan is pruned to those month partitions; the write overwrites only
    them, so reloading a month leaves the table unchanged and other months
    stay as they were. Returns rows and passengers per loaded month.
    """
    chosen = lake_table.where(F.col(MONTH).isin(list(months)))
    write_parquet(chosen, warehouse, partition_by=[MONTH], dynamic=True)
    # Months are those the lake has: one that left it but is still in the warehouse was not loaded.
    present = chosen.select(MONTH).distinct()
    loaded = lake_table.sparkSession.read.schema(lake_table.schema).parquet(warehouse).join(present, MONTH, "left_semi")
    return loaded.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("passenger_count"), F.lit(0.0)).cast(T.DoubleType()).alias("passengers"),
    )


def load_warehouse_months_job(
    spark: SparkSession, root: str, months: Sequence[str] = ("2019-02", "2019-03"), lake: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load the chosen months of yellow trips from the lake into the warehouse.

    Months that the lake lacks are conformed and landed first; it is not rewritten otherwise.
    """
    configure(spark)
    base = run_dir(spark, "load")
    lake = lake or f"{base}/lake/yellow_tripdata"
    absent = sorted(set(months) - existing_months(spark, f"{lake}/service=yellow"))
    if absent:
        backfill(tables.yellow(spark, root), "yellow", lake, absent)
    return load_warehouse(read_lake(spark, lake, "yellow"), warehouse or f"{base}/warehouse/yellow_tripdata", months)


def existing_months(spark: SparkSession, lake: str) -> set[str]:
    """Source months that already have a folder in ``lake``.

    Only the partition column is selected, so the scan reads no data columns;
    the distinct months come back to the driver, never the file list.
    """
    try:
        months = spark.read.parquet(lake).select(MONTH).distinct().collect()
    except AnalysisException:
        # No lake folder yet (a first run). Spark's listener bus also logs the
        # missing path; nothing has failed.
        return set()
    return {r[0] for r in months}


def write_months_if_absent(df: DataFrame, lake: str) -> DataFrame:
    """Write each month's rows to its lake folder only if that folder does not exist yet.

    Existing months are skipped without error; the new months are written in
    one job. Returns the lake read back.
    """
    spark = df.sparkSession
    present = existing_months(spark, lake)
    fresh = df.where(~F.col(MONTH).isin(sorted(present))) if present else df
    write_parquet(fresh, lake, partition_by=[MONTH], dynamic=True)
    return spark.read.parquet(lake)


def append_months(df: DataFrame, warehouse: str, service: str) -> None:
    """Append rows to the table for their service and year (taken from the source month).

    Appending is not idempotent: offering a month twice stores it twice.
    """
    years = sorted(r[0] for r in df.select(F.substring(MONTH, 1, 4)).distinct().collect())
    for year in years:
        write_parquet(df.where(F.col(MONTH).startswith(year)), f"{warehouse}/{service}_tripdata_{year}", mode="append")


def read_yearly_tables(spark: SparkSession, warehouse: str, service: str) -> DataFrame:
    """The yearly tables of a service read back as one frame, with the year."""
    return spark.read.parquet(f"{warehouse}/{service}_tripdata_*").withColumn("year", F.substring(MONTH, 1, 4))


def load_with_required_fields(raw: DataFrame, path: str, required: Sequence[str]) -> DataFrame:
    """Bulk-load green trips with declared types; refuse the load on NULL in a required field."""
    columns = {
        "VendorID": F.col("VendorID").cast(T.DoubleType()),
        "lpep_pickup_datetime": F.col("lpep_pickup_datetime").cast(T.TimestampType()),
        "lpep_dropoff_datetime": F.col("lpep_dropoff_datetime").cast(T.TimestampType()),
        "PULocationID": F.col("PULocationID").cast(T.LongType()),
        "DOLocationID": F.col("DOLocationID").cast(T.LongType()),
        "passenger_count": F.col("passenger_count").cast(T.DoubleType()),
        "total_amount": F.col("total_amount").cast(T.DoubleType()),
        MONTH: F.col(MONTH),
    }
    return load_with_contract(raw, path, required, columns)


DEFAULT_REQUIRED = ("lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID")


def load_with_required_fields_job(spark: SparkSession, root: str, required: Sequence[str] = DEFAULT_REQUIRED, path: str | None = None) -> DataFrame:
    """Load every green trip into a table, refusing the load if a required field is NULL."""
    configure(spark)
    return load_with_required_fields(tables.green(spark, root), path or f"{run_dir(spark, 'warehouse')}/green_tripdata", required)


# --- Seeds, format conversion and laid-out tables -----------------------------


def load_seed(df: DataFrame, column_types: dict[str, T.DataType], path: str) -> DataFrame:
    """Store a small lookup as a table, overriding some column types."""
    typed = df.select(*[F.col(c).cast(column_types[c]).alias(c) if c in column_types else F.col(c) for c in df.columns])
    typed.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_zone_seed_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Load the zone lookup as a seed table with a numeric location id."""
    configure(spark)
    return load_seed(tables.zones(spark, root), {"LocationID": MONEY}, path or f"{run_dir(spark, 'seeds')}/taxi_zone_lookup")


def zone_csv_to_parquet(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Convert a zone lookup CSV to Parquet with inferred types, integers widened to bigint."""
    return csv_to_parquet(spark, source, dest, widen_integers=True)


def fhv_csv_to_repartitioned(spark: SparkSession, source: str, dest: str, files: int = 12) -> DataFrame:
    """Read a monthly FHV CSV against the declared schema and rewrite it as ``files`` Parquet files."""
    write_repartitioned(read_csv_typed(spark, source, FHV_CSV), dest, files)
    return spark.read.parquet(dest)


def partition_yellow_by_day(yellow: DataFrame, path: str) -> DataFrame:
    """Create or replace a yellow table partitioned by the pickup date; returns it read back."""
    write_partitioned(yellow, path, "tpep_pickup_datetime", "pickup_date")
    return yellow.sparkSession.read.parquet(path)


def cluster_fhv_by_base(fhv: DataFrame, path: str) -> DataFrame:
    """Create an FHV table partitioned by pickup date, sorted by affiliated base within each file."""
    write_clustered(fhv, path, "pickup_datetime", ["Affiliated_base_number"])
    return fhv.sparkSession.read.parquet(path)


def partition_yellow_by_day_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    configure(spark)
    yellow = tables.yellow(spark, root)
    out = partition_yellow_by_day(yellow, path or f"{run_dir(spark, 'warehouse')}/yellow_tripdata_by_day")
    return out.select(*yellow.columns, "pickup_date")


def cluster_fhv_by_base_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    configure(spark)
    fhv = tables.fhv(spark, root)
    out = cluster_fhv_by_base(fhv, path or f"{run_dir(spark, 'warehouse')}/fhv_tripdata_clustered")
    return out.select(*fhv.columns, "pickup_date")


def daily_pickups_in_range_job(
    spark: SparkSession, root: str, first: str = "2019-03-01", last: str = "2019-03-31", table: str | None = None
) -> DataFrame:
    """Daily pickups over a date range, answered from the day-partitioned yellow
    table at ``table``, which is built first when not given."""
    configure(spark)
    by_day = spark.read.parquet(table) if table else partition_yellow_by_day_job(spark, root)
    return reports.daily_pickups(by_day, first, last)


def fhv_bases_in_range_job(
    spark: SparkSession, root: str, first: str = "2019-03-01", last: str = "2019-03-31", table: str | None = None
) -> DataFrame:
    """Distinct affiliated bases in a date range, answered on the plain FHV table
    and on the date-partitioned, clustered one at ``table`` (built first when
    not given). The two answers are compared without collecting either, and
    the partitioned table's answer, which reads only the dates in range, is
    returned.
    """
    configure(spark)
    clustered = spark.read.parquet(table) if table else cluster_fhv_by_base_job(spark, root)
    pruned = reports.fhv_bases_in_range(clustered, first, last, partition_column="pickup_date")
    plain = reports.fhv_bases_in_range(tables.fhv(spark, root), first, last)
    # Each side counts once, with opposite signs, so one pass over both finds any difference.
    both = plain.withColumn("side", F.lit(1)).union(pruned.withColumn("side", F.lit(-1)))
    if not both.groupBy(*plain.columns).agg(F.sum("side").alias("side")).where("side <> 0").isEmpty():
        raise RuntimeError("the partitioned table answers differently from the plain table")
    return pruned


def fhv_base_count_job(spark: SparkSession, root: str, year: str = "2019") -> DataFrame:
    """Distinct affiliated bases of a year's trips: on the raw rows, the external
    lake table and a managed copy of it."""
    configure(spark)
    raw = tables.fhv(spark, root)
    external = conform_register_fhv_job(spark, root)
    managed = materialize(external, f"{_database(spark, None)}.fhv_tripdata")

    def bases(df: DataFrame):
        return df.where(F.col(MONTH).startswith(year)).agg(F.count_distinct("Affiliated_base_number")).scalar()

    year_rows = raw.where(F.col(MONTH).startswith(year))
    return year_rows.agg(F.count_distinct("Affiliated_base_number").alias("bases")).select(
        "bases", bases(external).alias("external_bases"), bases(managed).alias("managed_bases")
    )


APPENDED_COLUMNS = ["year", MONTH, "VendorID", "lpep_pickup_datetime", "PULocationID", "passenger_count", "total_amount"]


def append_month_table_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append every month of green trips to its yearly table; return the yearly tables."""
    configure(spark)
    wh = warehouse or run_dir(spark, "warehouse")
    green = tables.green(spark, root).select(*APPENDED_COLUMNS[1:])
    append_months(green, wh, "green")
    return read_yearly_tables(spark, wh, "green").select(*APPENDED_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the loading jobs return, over the raw tables.


def _sql_text_number(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def _sql_text_whole(c: str) -> str:
    return f"CAST(round({_sql_text_number(c)}) AS BIGINT)"


def _sql_text_time(c: str) -> str:
    return f"TRY_STRPTIME(replace(trim({c}), 'T', ' '), '%Y-%m-%d %H:%M:%S')"


def _sql_typed_yellow_csv() -> str:
    parts = []
    for field in YELLOW_INGESTED.fields:
        name, dtype = field.name, field.dataType
        if isinstance(dtype, T.TimestampType):
            parts.append(f"{_sql_text_time(name)} AS {name}")
        elif isinstance(dtype, T.LongType):
            parts.append(f"{_sql_text_whole(name)} AS {name}")
        elif isinstance(dtype, T.DoubleType):
            parts.append(f"{_sql_text_number(name)} AS {name}")
        else:
            parts.append(name)
    return "SELECT " + ", ".join(parts) + " FROM yellow_csv_rows"


INGEST_MONTH_CSV_SQL = _sql_typed_yellow_csv()

CLEAN_AND_LOAD_DATABASE_SQL = f"SELECT * FROM ({INGEST_MONTH_CSV_SQL}) WHERE passenger_count IS DISTINCT FROM 0"

CONFORM_REGISTER_GREEN_SQL = """
SELECT CAST(CAST(round(CASE WHEN isnan(VendorID) THEN NULL ELSE VendorID END) AS BIGINT) AS VARCHAR) AS VendorID,
  lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
  CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS RatecodeID,
  CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
  CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
  total_amount, payment_type, trip_type, congestion_surcharge, 'green' AS service, source_month
FROM green_trips"""

_YELLOW_CONFORMED_SELECT = """
SELECT CAST(VendorID AS VARCHAR) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
  CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
  CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, airport_fee, 'yellow' AS service, source_month
FROM yellow_trips"""

CONFORM_REGISTER_YELLOW_SQL = _YELLOW_CONFORMED_SELECT
BACKFILL_MONTHS_SQL = _YELLOW_CONFORMED_SELECT

CONFORM_REGISTER_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
  Affiliated_base_number, 'fhv' AS service, source_month
FROM fhv_trips"""

LOAD_WAREHOUSE_MONTHS_SQL = """
SELECT source_month, count(*) AS rows, CAST(coalesce(sum(passenger_count), 0) AS DOUBLE) AS passengers
FROM yellow_trips WHERE source_month IN ('2019-02', '2019-03') GROUP BY source_month"""

LOAD_ZONE_SEED_SQL = "SELECT CAST(LocationID AS DECIMAL(38,9)) AS LocationID, Borough, Zone, service_zone FROM zone_lookup"

LOAD_WITH_REQUIRED_FIELDS_SQL = """
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count,
  total_amount, source_month
FROM green_trips"""

APPEND_MONTH_TABLE_SQL = """
SELECT substr(source_month, 1, 4) AS year, source_month, VendorID, lpep_pickup_datetime, PULocationID,
  passenger_count, total_amount
FROM green_trips"""

PARTITION_YELLOW_BY_DAY_SQL = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips"

CLUSTER_FHV_BY_BASE_SQL = "SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM fhv_trips"

DAILY_PICKUPS_IN_RANGE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
  CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_amount
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-03-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2019-04-01 00:00:00'
GROUP BY 1"""

INGEST_PARQUET_TO_DATABASE_SQL = "SELECT * FROM yellow_trips WHERE source_month = '2019-01'"

FHV_BASE_COUNT_SQL = """
SELECT count(DISTINCT Affiliated_base_number) AS bases, count(DISTINCT Affiliated_base_number) AS external_bases,
  count(DISTINCT Affiliated_base_number) AS managed_bases
FROM fhv_trips WHERE source_month LIKE '2019%'"""
