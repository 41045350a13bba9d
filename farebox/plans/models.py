"""The trip models: staging, zone dimension, facts and the monthly revenue marts.

``monthly_zone_revenue(fact_trips(stage_green(g), stage_yellow(y), dim_zones(z)), ...)``
is one lazy plan: Catalyst sees the whole dependency graph, and executors meet
at one dedup shuffle per service, the zone broadcast and the aggregate shuffle.
The build job stores each model and reads the next one from storage, which
also cuts the lineage between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from farebox.functions.expressions import (
    key_part_time,
    month_start,
    null_if_sentinel,
    payment_description,
    replace_text,
    surrogate_key,
    to_decimal,
    whole_number,
)
from farebox.operators.aggregates import summarize
from farebox.operators.dedup import dedup_by_key
from farebox.operators.joins import join_known_zones
from farebox.operators.relational import known_zones, select_common, strip_prefixes, union_services
from farebox.schemas import AMOUNT_COLUMNS, MONEY, STAGED_TRIP_COLUMNS
from farebox.sources import tables
from farebox.sources.files import write_report
from farebox.sources.versions import part_path, published, read_published, replace_table
from farebox.sources.warehouse import point_table, sql_over_frames
from farebox.session import configure, run_dir

GREEN_MODEL, YELLOW_MODEL, FHV_MODEL = "stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata"

# Raw columns that reach a staged green or yellow trip, in raw order; the
# dedup keeps one whole row of these per vendor and pickup second.
_GREEN_STAGED_INPUT = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "congestion_surcharge",
]
# Of trips with one vendor, pickup and dropoff, the lowest of these is kept.
_TIES_BY = ["PULocationID", "DOLocationID", "total_amount"]
_YELLOW_STAGED_INPUT = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def _stage_trips(raw: DataFrame, service: str) -> DataFrame:
    prefix = "lpep" if service == "green" else "tpep"
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    inputs = _GREEN_STAGED_INPUT if service == "green" else _YELLOW_STAGED_INPUT
    kept = raw.select(*inputs).where(F.col("VendorID").isNotNull())
    first = dedup_by_key(kept, ["VendorID", pickup], order_by=[dropoff, *_TIES_BY])
    vendor = whole_number("VendorID")
    if service == "green":
        ratecode = to_decimal("RatecodeID")
        ehail = to_decimal("ehail_fee")
    else:
        ratecode = null_if_sentinel("RatecodeID").try_cast(MONEY)
        ehail = F.lit(0).cast(MONEY)
    columns = {
        "trip_id": surrogate_key(vendor, key_part_time(pickup)),
        "vendorid": vendor,
        "ratecodeid": ratecode,
        "pickup_locationid": whole_number("PULocationID"),
        "dropoff_locationid": whole_number("DOLocationID"),
        "pickup_datetime": F.col(pickup),
        "dropoff_datetime": F.col(dropoff),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": whole_number("passenger_count"),
        "trip_distance": to_decimal("trip_distance"),
    }
    for amount in AMOUNT_COLUMNS:
        if amount != "congestion_surcharge":
            columns[amount] = ehail if amount == "ehail_fee" else to_decimal(amount)
    columns["payment_type"] = whole_number("payment_type")
    columns["congestion_surcharge"] = to_decimal("congestion_surcharge")
    columns["payment_type_description"] = payment_description(whole_number("payment_type"))
    return first.select(*[columns[name].alias(name) for name in STAGED_TRIP_COLUMNS])


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips.

    Drops rows without a vendor, keeps one row per vendor and pickup time
    (the earliest dropoff), adds ``trip_id`` (MD5 of vendor and pickup time),
    casts codes to bigint and amounts to exact decimals, and decodes the
    payment type. ``trip_type`` and ``source_month`` are not carried.
    """
    return _stage_trips(raw, "green")


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips: as :func:`stage_green`, with the rate code read from
    text (``'nan'`` is missing) and an e-hail fee of 0 on every row."""
    return _stage_trips(raw, "yellow")


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Staged FHV trips: seven columns renamed and cast; no filter, dedup or key."""
    return raw.select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime").cast(T.TimestampType()).alias("pickup_datetime"),
        F.col("dropOff_datetime").cast(T.TimestampType()).alias("dropoff_datetime"),
        F.col("PUlocationID").cast(T.LongType()).alias("pickup_locationid"),
        F.col("DOlocationID").cast(T.LongType()).alias("dropoff_locationid"),
        F.col("SR_Flag").cast(T.LongType()).alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Zone dimension: the lookup with ``Boro`` replaced by ``Green`` in the service zone."""
    return lookup.select(
        F.col("LocationID").cast(T.LongType()).alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        replace_text("service_zone", "Boro", "Green").alias("service_zone"),
    )


FACT_TRIP_COLUMNS = [
    "trip_id", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow staged trips tagged by service, with borough and zone of
    both ends; trips with a NULL, unmatched or Unknown end are left out."""
    trips = union_services({"Green": green, "Yellow": yellow})
    joined = join_known_zones(trips, known_zones(zones))
    return joined.select(*FACT_TRIP_COLUMNS)


FACT_FHV_COLUMNS = [
    "dispatching_base_num",
    "pickup_datetime", "pickup_locationid", "pickup_borough", "pickup_zone", "pickup_service_zone",
    "dropoff_datetime", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "dropoff_service_zone",
    "sr_flag", "affiliated_base_number",
]


def fact_fhv_trips(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged FHV trips with borough, zone and service zone of both ends, for
    trips whose two ends are known zones; repeats stay repeated."""
    columns = {"borough": "borough", "zone": "zone", "service_zone": "service_zone"}
    joined = join_known_zones(fhv, known_zones(zones), columns=columns)
    return joined.select(*FACT_FHV_COLUMNS)


# Sums of the mart, as (output suffix, fact column).
_REVENUE_SUMS = [
    ("fare", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"), ("ehail_fee", "ehail_fee"),
    ("improvement_surcharge", "improvement_surcharge"), ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
]


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month of pickup and service.

    Sums stay exact decimals (NULL when a group has only NULLs); the trip count
    counts rows; the averages skip NULLs. Ids sharing a zone name share a row.
    """
    aggregates = {f"revenue_monthly_{name}": F.sum(column) for name, column in _REVENUE_SUMS}
    aggregates["total_monthly_trips"] = F.count(F.lit(1))
    aggregates["avg_montly_passenger_count"] = F.avg("passenger_count").cast(T.DoubleType())
    aggregates["avg_montly_trip_distance"] = F.avg("trip_distance").cast(T.DoubleType())
    keys = {"revenue_zone": "pickup_zone", "revenue_month": month_start("pickup_datetime"), "service_type": "service_type"}
    return summarize(fact, keys, aggregates)


_LOCATION_SUMS = [
    ("fare", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"), ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
]


def monthly_location_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Revenue per pickup location id, month and service over raw trips.

    No vendor filter, dedup or zone join; repeated rows count each time. Times
    lose their ``lpep_``/``tpep_`` prefix, the two services keep the columns
    they share, and the tags are lower case. Sums are taken as exact decimals
    and reported as doubles, so the result does not depend on the order in
    which tasks add rows; averages skip NULL and NaN.
    """
    g, y = select_common(strip_prefixes(green, ["lpep_", "tpep_"]), strip_prefixes(yellow, ["lpep_", "tpep_"]))
    trips = union_services({"green": g, "yellow": y})
    sums = ",\n  ".join(
        f"CAST(SUM(CAST(NULLIF({column}, double('NaN')) AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_{name}"
        for name, column in _LOCATION_SUMS
    )
    query = f"""
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
  {sums},
  AVG(NULLIF(passenger_count, double('NaN'))) AS avg_montly_passenger_count,
  AVG(NULLIF(trip_distance, double('NaN'))) AS avg_montly_trip_distance
FROM {{trips}}
GROUP BY 1, 2, 3"""
    return sql_over_frames(green.sparkSession, query, trips=trips)


# ---------------------------------------------------------------------------
# Stored builds


def store(df: DataFrame, warehouse: str, name: str, database: str | None = None) -> DataFrame:
    """Replace the model ``name`` in ``warehouse`` and return it read back.

    Readers keep the version before until the new one is complete. With a
    catalog ``database``, SQL finds the model there by its name.
    """
    out = replace_table(df, warehouse, name)
    if database:
        location = part_path(warehouse, name, published(df.sparkSession, warehouse)[name])
        return point_table(df.sparkSession, f"{database}.{name}", location, df.schema)
    return out


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    configure(spark)
    return warehouse or run_dir(spark, "warehouse")


def stage_green_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stage the green trips of ``root`` and store the staged table."""
    wh = _warehouse(spark, warehouse)
    return store(stage_green(tables.green(spark, root)), wh, GREEN_MODEL)


def stage_yellow_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stage the yellow trips of ``root`` and store the staged table."""
    wh = _warehouse(spark, warehouse)
    return store(stage_yellow(tables.yellow(spark, root)), wh, YELLOW_MODEL)


def stage_fhv_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stage the FHV trips of ``root`` and store the staged table."""
    wh = _warehouse(spark, warehouse)
    return store(stage_fhv(tables.fhv(spark, root)), wh, FHV_MODEL)


def dim_zones_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the zone dimension."""
    wh = _warehouse(spark, warehouse)
    return store(dim_zones(tables.zones(spark, root)), wh, "dim_zones")


def _trip_fact_plan(spark: SparkSession, root: str) -> DataFrame:
    return fact_trips(
        stage_green(tables.green(spark, root)),
        stage_yellow(tables.yellow(spark, root)),
        dim_zones(tables.zones(spark, root)),
    )


def trip_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The trip fact that a build stored in ``warehouse``; without one, its plan over the raw tables."""
    configure(spark)
    return read_published(spark, warehouse, "fact_trips") if warehouse else _trip_fact_plan(spark, root)


def fhv_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The FHV fact that a build stored in ``warehouse``; without one, its plan over the raw tables."""
    configure(spark)
    if warehouse:
        return read_published(spark, warehouse, "fact_fhv_trips")
    return fact_fhv_trips(stage_fhv(tables.fhv(spark, root)), dim_zones(tables.zones(spark, root)))


def fact_trips_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the trip fact from the raw tables as one plan and store it.

    Upstream models are not stored here (the whole build stores every model);
    Catalyst plans staging, the zone joins and the write together.
    """
    wh = _warehouse(spark, warehouse)
    return store(_trip_fact_plan(spark, root), wh, "fact_trips")


def fact_fhv_trips_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the FHV fact from the raw tables as one plan and store it."""
    wh = _warehouse(spark, warehouse)
    return store(fhv_fact(spark, root), wh, "fact_fhv_trips")


def monthly_zone_revenue_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build the monthly zone revenue mart from the raw tables as one plan and store it."""
    wh = _warehouse(spark, warehouse)
    return store(monthly_zone_revenue(_trip_fact_plan(spark, root)), wh, "dim_monthly_zone_revenue")


def monthly_zone_revenue_plan(spark: SparkSession, root: str) -> DataFrame:
    """The monthly zone revenue mart as one lazy plan over the raw tables, nothing stored."""
    configure(spark)
    return monthly_zone_revenue(_trip_fact_plan(spark, root))


def monthly_location_revenue_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the location revenue report as a single Parquet file and read it back."""
    configure(spark)
    path = output or f"{run_dir(spark, 'reports')}/revenue"
    write_report(monthly_location_revenue(tables.green(spark, root), tables.yellow(spark, root)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what each model returns, used by the
# tests. Views named after the raw tables must exist.


def _sql_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _sql_dec(c: str) -> str:
    return f"TRY_CAST({_sql_nan(c)} AS DECIMAL(38,9))"


def _sql_whole(c: str) -> str:
    return f"TRY_CAST(round({_sql_nan(f'TRY_CAST({c} AS DOUBLE)')}) AS BIGINT)"


def _sql_payment(c: str) -> str:
    return (
        f"CASE {c} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
        f"WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' WHEN 0 THEN 'Unknown' END"
    )


def _sql_stage(service: str) -> str:
    prefix = "lpep" if service == "green" else "tpep"
    table = f"{service}_trips"
    inputs = _GREEN_STAGED_INPUT if service == "green" else _YELLOW_STAGED_INPUT
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    tie_break = ", ".join([*[f"{c} NULLS LAST" for c in _TIES_BY], *[f"{c} NULLS FIRST" for c in inputs if c not in ("VendorID", pickup, dropoff, *_TIES_BY)]])
    ratecode = _sql_dec("RatecodeID") if service == "green" else "TRY_CAST(NULLIF(RatecodeID, 'nan') AS DECIMAL(38,9))"
    ehail = _sql_dec("ehail_fee") if service == "green" else "CAST(0 AS DECIMAL(38,9))"
    return f"""
SELECT
  md5(CAST({_sql_whole('VendorID')} AS VARCHAR) || '-' || rtrim(rtrim(strftime({pickup}, '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')) AS trip_id,
  {_sql_whole('VendorID')} AS vendorid,
  {ratecode} AS ratecodeid,
  {_sql_whole('PULocationID')} AS pickup_locationid,
  {_sql_whole('DOLocationID')} AS dropoff_locationid,
  {pickup} AS pickup_datetime,
  {dropoff} AS dropoff_datetime,
  store_and_fwd_flag,
  {_sql_whole('passenger_count')} AS passenger_count,
  {_sql_dec('trip_distance')} AS trip_distance,
  {_sql_dec('fare_amount')} AS fare_amount,
  {_sql_dec('extra')} AS extra,
  {_sql_dec('mta_tax')} AS mta_tax,
  {_sql_dec('tip_amount')} AS tip_amount,
  {_sql_dec('tolls_amount')} AS tolls_amount,
  {ehail} AS ehail_fee,
  {_sql_dec('improvement_surcharge')} AS improvement_surcharge,
  {_sql_dec('total_amount')} AS total_amount,
  {_sql_whole('payment_type')} AS payment_type,
  {_sql_dec('congestion_surcharge')} AS congestion_surcharge,
  {_sql_payment(_sql_whole('payment_type'))} AS payment_type_description
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, {pickup}
    ORDER BY {dropoff} NULLS LAST, {tie_break}) AS rn
  FROM {table}
  WHERE VendorID IS NOT NULL
) WHERE rn = 1"""


STAGE_GREEN_SQL = _sql_stage("green")
STAGE_YELLOW_SQL = _sql_stage("yellow")

STAGE_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
  CAST(PUlocationID AS BIGINT) AS pickup_locationid, CAST(DOlocationID AS BIGINT) AS dropoff_locationid,
  CAST(SR_Flag AS BIGINT) AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips"""

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zone_lookup"""

FACT_TRIPS_SQL = f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_SQL})
  UNION ALL BY NAME
  SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_SQL})
), known AS (
  SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown'
)
SELECT t.trip_id, t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, pu.borough AS pickup_borough, pu.zone AS pickup_zone,
  t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
  t.ehail_fee, t.improvement_surcharge, t.total_amount, t.payment_type,
  t.payment_type_description, t.congestion_surcharge
FROM trips t
JOIN known pu ON t.pickup_locationid = pu.locationid
JOIN known dz ON t.dropoff_locationid = dz.locationid"""

FACT_FHV_TRIPS_SQL = f"""
WITH known AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown')
SELECT f.dispatching_base_num,
  f.pickup_datetime, f.pickup_locationid, pu.borough AS pickup_borough, pu.zone AS pickup_zone,
  pu.service_zone AS pickup_service_zone,
  f.dropoff_datetime, f.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  dz.service_zone AS dropoff_service_zone,
  f.sr_flag, f.affiliated_base_number
FROM ({STAGE_FHV_SQL}) f
JOIN known pu ON f.pickup_locationid = pu.locationid
JOIN known dz ON f.dropoff_locationid = dz.locationid"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
  sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
  sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
  sum(tolls_amount) AS revenue_monthly_tolls_amount, sum(ehail_fee) AS revenue_monthly_ehail_fee,
  sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
  sum(total_amount) AS revenue_monthly_total_amount,
  sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
  count(*) AS total_monthly_trips,
  CAST(avg(passenger_count) AS DOUBLE) AS avg_montly_passenger_count,
  CAST(avg(trip_distance) AS DOUBLE) AS avg_montly_trip_distance
FROM ({FACT_TRIPS_SQL})
GROUP BY 1, 2, 3"""

MONTHLY_LOCATION_REVENUE_SQL = """
WITH trips AS (
  SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, passenger_count, trip_distance,
    'green' AS service_type
  FROM green_trips
  UNION ALL
  SELECT PULocationID, tpep_pickup_datetime, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, passenger_count, trip_distance,
    'yellow'
  FROM yellow_trips
)
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
  CAST(sum(CAST(fare_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_fare,
  CAST(sum(CAST(extra AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_extra,
  CAST(sum(CAST(mta_tax AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_mta_tax,
  CAST(sum(CAST(tip_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_tip_amount,
  CAST(sum(CAST(tolls_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_tolls_amount,
  CAST(sum(CAST(improvement_surcharge AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
  CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_total_amount,
  CAST(sum(CAST(congestion_surcharge AS DECIMAL(38,9))) AS DOUBLE) AS revenue_monthly_congestion_surcharge,
  avg(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END) AS avg_montly_passenger_count,
  avg(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS avg_montly_trip_distance
FROM trips
GROUP BY 1, 2, 3"""
