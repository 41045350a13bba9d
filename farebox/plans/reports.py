"""Ad-hoc questions and recurring analyses over the raw trips, the facts and the lake.

Constants from the original questions (dates, zone names, k) are parameters
with those values as defaults. Every report is a lazy plan; the job functions
read the tables of a data folder, build what the report needs and return it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from farebox.functions.expressions import (
    days_between,
    hours_between,
    month_start,
    period_label,
    to_decimal,
    whole_number,
)
from farebox.operators.aggregates import count_by, count_rows, distinct_values, share_by
from farebox.operators.joins import checked_broadcast, join_all_zones, left_join_zones
from farebox.operators.relational import (
    filter_all_null,
    filter_date_range,
    filter_day_of_month,
    filter_on_date,
    filter_years,
    union_services,
)
from farebox.operators.topk import limit_rows, rows_at_max, top_rows
from farebox.plans import models
from farebox.session import configure
from farebox.sources import tables
from farebox.sources.versions import read_published


def _year_rows(df: DataFrame, year: str) -> DataFrame:
    """Rows of the monthly files of one year (a prefix filter the scan can push down)."""
    return df.where(F.col("source_month").startswith(str(year)))


# --- Green trip questions ---------------------------------------------------


def same_day_trips(green: DataFrame, day: str = "2019-01-15") -> DataFrame:
    """Trips that start and end on ``day``."""
    on_day = filter_on_date(green, ["lpep_pickup_datetime", "lpep_dropoff_datetime"], day)
    return count_rows(on_day, "trips")


def longest_trips(green: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` longest trips by distance with their pickup times, longest first."""
    picked = green.select(F.col("lpep_pickup_datetime").alias("pickup_datetime"), "trip_distance")
    return top_rows(picked, "trip_distance", k, tie_break=["pickup_datetime"])


def trips_by_passengers(green: DataFrame, day: str = "2019-01-01") -> DataFrame:
    """Trips per passenger count among trips picked up on ``day``; NULL and NaN form one group."""
    on_day = filter_on_date(green, ["lpep_pickup_datetime"], day)
    return count_by(on_day.select(whole_number("passenger_count").alias("passenger_count")), "passenger_count", name="trips")


def top_tips_from_zone(green: DataFrame, lookup: DataFrame, zone: str = "Heron Landing", k: int = 2) -> DataFrame:
    """The ``k`` largest tips on trips picked up in ``zone``, with both zone names.

    Trips are narrowed to the zone's ids with a broadcast semi join, the top
    ``k`` are taken, and only those rows are joined for the dropoff name.
    """
    ids = checked_broadcast(lookup.where(F.col("Zone") == F.lit(zone)).select(F.col("LocationID").alias("_id")))
    from_zone = green.join(ids, F.col("PULocationID") == F.col("_id"), "left_semi")
    top = top_rows(from_zone.select("DOLocationID", "tip_amount"), "tip_amount", k, tie_break=["DOLocationID"])
    names = checked_broadcast(lookup.select(F.col("LocationID").alias("_do"), F.col("Zone").alias("dropoff_zone")))
    named = top.join(names, F.col("DOLocationID") == F.col("_do"), "left")
    # A join may reorder rows, depending on how it runs.
    return named.orderBy(F.desc_nulls_last("tip_amount"), F.asc_nulls_last("DOLocationID")).select(F.lit(zone).alias("pickup_zone"), "dropoff_zone", "tip_amount")


def left_join_zone_names(green: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every green trip with the zone names of both ends, NULL where no zone matches."""
    trips = green.select(
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("PULocationID").alias("pickup_locationid"),
        F.col("DOLocationID").alias("dropoff_locationid"),
        "tip_amount",
    )
    return left_join_zones(trips, lookup, key="LocationID", columns={"Zone": "zone"})


# --- FHV questions ----------------------------------------------------------


def fhv_trip_count(fhv: DataFrame, year: str = "2019") -> DataFrame:
    """Rows of a year's FHV files, raw and after staging; the two agree."""
    rows = _year_rows(fhv, year)
    staged = models.stage_fhv(rows)
    return count_rows(rows, "raw_trips").withColumn("staged_trips", staged.agg(F.count(F.lit(1))).scalar())


def fhv_unlocated_count(fhv: DataFrame, year: str = "2019") -> DataFrame:
    """Trips of a year's files with neither a pickup nor a dropoff location."""
    return count_rows(filter_all_null(_year_rows(fhv, year), ["PUlocationID", "DOlocationID"]), "trips")


def fhv_bases_in_range(
    fhv: DataFrame, first: str = "2019-03-01", last: str = "2019-03-31", partition_column: str | None = None
) -> DataFrame:
    """Distinct affiliated bases of trips picked up from ``first`` to ``last``.

    On a table partitioned by pickup date, pass ``partition_column`` so the
    range also prunes partitions.
    """
    in_range = filter_date_range(fhv, "pickup_datetime", first, last, partition_column)
    return distinct_values(in_range, "Affiliated_base_number", "affiliated_base_number")


def fhv_trips_on_day(fhv: DataFrame, n: int = 15) -> DataFrame:
    """Trips picked up on day ``n`` of any month."""
    return count_rows(filter_day_of_month(fhv, "pickup_datetime", n), "trips")


def fhv_trip_durations(fhv: DataFrame) -> DataFrame:
    """Each trip's duration as calendar days crossed and as fractional hours."""
    return fhv.select(
        "dispatching_base_num",
        "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        days_between("dropOff_datetime", "pickup_datetime").cast(T.IntegerType()).alias("days"),
        hours_between("dropOff_datetime", "pickup_datetime").alias("hours"),
    )


def fhv_longest_duration(fhv: DataFrame) -> DataFrame:
    """The longest trip in hours: every distinct (pickup, dropoff) pair reaching the maximum."""
    timed = fhv.where(F.col("pickup_datetime").isNotNull() & F.col("dropOff_datetime").isNotNull()).select(
        "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        hours_between("dropOff_datetime", "pickup_datetime").alias("hours"),
    )
    return rows_at_max(timed, "hours").distinct()


def fhv_top_pickup_zones(fhv: DataFrame, lookup: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` pickup zone names with most trips, among trips whose two ends
    both match a lookup row (Unknown zones included)."""
    matched = join_all_zones(
        fhv.select("PUlocationID", "DOlocationID"), lookup, "PUlocationID", "DOlocationID", columns={"Zone": "zone"}
    )
    counts = count_by(matched, "pickup_zone", name="trips")
    return top_rows(counts, "trips", k, tie_break=["pickup_zone"])


def fhv_base_monthly_trips(fhv: DataFrame) -> DataFrame:
    """Trips, shared trips and located pickups per dispatching base and pickup month.

    One base holds a large share of the rows; the partial aggregate before the
    shuffle reduces it to one row per month and task, so it does not skew.
    """
    return fhv.groupBy("dispatching_base_num", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"),
        F.count(F.col("PUlocationID")).alias("located_trips"),
    )


def approx_fhv_base_count(fhv: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct affiliated bases (HyperLogLog++)."""
    return fhv.agg(F.approx_count_distinct("Affiliated_base_number", relative_error).alias("bases"))


def approx_pickups_by_base_month(fhv: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Distinct pickup zones and estimated median trip minutes per base and month.

    There are a few hundred zones, so each group's set of them is small and
    counts them exactly. The median is a mergeable quantile summary, accurate to
    0.1% of the rank. Tasks summarise their rows and only summaries are shuffled.
    """
    minutes = (F.unix_timestamp("dropOff_datetime") - F.unix_timestamp("pickup_datetime")) / F.lit(60.0)
    return fhv.groupBy("dispatching_base_num", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.size(F.collect_set("PUlocationID")).cast("bigint").alias("zones"),
        F.percentile_approx(minutes, 0.5, accuracy).alias("median_minutes"),
    )


# --- Fact questions ---------------------------------------------------------


def fact_trip_count(fact: DataFrame, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Fact rows picked up in the given years."""
    return count_rows(filter_years(fact, "pickup_datetime", years), "trips")


def service_share(fact: DataFrame, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Rows per service in the given years and each service's percentage of them."""
    return share_by(filter_years(fact, "pickup_datetime", years), ["service_type"], "trips", "share_pct")


def fhv_fact_count(fact_fhv: DataFrame) -> DataFrame:
    """Rows of the FHV fact: trips whose two ends are known zones."""
    return count_rows(fact_fhv, "trips")


def fhv_busiest_month(fact_fhv: DataFrame) -> DataFrame:
    """The pickup month or months with the most FHV fact rows."""
    counts = count_by(fact_fhv.select(month_start("pickup_datetime").alias("pickup_month")), "pickup_month", name="trips")
    return rows_at_max(counts, "trips")


def zone_pair_trip_counts(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per service and pickup and dropoff zone pair."""
    return fact.groupBy("service_type", "pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"), F.avg("trip_distance").cast("double").alias("avg_trip_distance"),
    )


def monthly_service_counts(fact: DataFrame, fact_fhv: DataFrame) -> DataFrame:
    """Trips per service and pickup month over both facts; FHV rows are tagged ``FHV``."""
    both = union_services({"FHV": fact_fhv.select("pickup_datetime")}).unionByName(fact.select("pickup_datetime", "service_type"))
    return both.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month")).agg(F.count(F.lit(1)).alias("trips"))


def preview_rows(staged: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows of a staged model, as in a model's test-run mode."""
    return limit_rows(staged.select("trip_id", "vendorid", "pickup_datetime", "total_amount"), n)


# --- Raw-file analyses ------------------------------------------------------


def duplicate_trip_keys(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Per service and source month: rows with a vendor, distinct (vendor, pickup)
    keys, and exact repeats (rows minus distinct whole rows).

    ``rows - keys`` is what staging drops. Each table is read once: whole rows
    are counted first (a partial aggregate, so copies collapse before the
    shuffle), the distinct rows are rolled up to their keys with a narrow
    shuffle of four columns, and the keys to months.
    """
    frames = []
    for service, raw, pickup in (("green", green, "lpep_pickup_datetime"), ("yellow", yellow, "tpep_pickup_datetime")):
        kept = raw.where(F.col("VendorID").isNotNull())
        whole_rows = kept.groupBy(*kept.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = whole_rows.groupBy("source_month", "VendorID", pickup).agg(
            F.sum("copies").alias("key_rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        frames.append(
            per_key.groupBy("source_month").agg(
                F.sum("key_rows").alias("rows"),
                F.count(F.lit(1)).alias("keys"),
                (F.sum("key_rows") - F.sum("distinct_rows")).alias("exact_repeats"),
            ).select(F.lit(service).alias("service"), "source_month", "rows", "keys", "exact_repeats")
        )
    return frames[0].unionByName(frames[1])


def stray_month_rows(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from the monthly file they came in."""
    sources = (("green", green, "lpep_pickup_datetime"), ("yellow", yellow, "tpep_pickup_datetime"), ("fhv", fhv, "pickup_datetime"))
    frames = []
    for service, raw, pickup in sources:
        labelled = raw.select("source_month", period_label(pickup).alias("pickup_month"))
        frames.append(
            labelled.where(F.col("pickup_month") != F.col("source_month"))
            .groupBy("source_month", "pickup_month")
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.lit(service).alias("service"), "source_month", "pickup_month", "trips")
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def daily_pickups(yellow_by_day: DataFrame, first: str = "2019-03-01", last: str = "2019-03-31") -> DataFrame:
    """Trips and revenue per pickup date from ``first`` to ``last``, on the day-partitioned table.

    The range is applied to the partition column too, so only those days are read.
    """
    in_range = filter_date_range(yellow_by_day, "tpep_pickup_datetime", first, last, partition_column="pickup_date")
    return in_range.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(to_decimal("total_amount")).cast(T.DoubleType()).alias("total_amount")
    )


# --- Jobs over a data folder ------------------------------------------------


def same_day_trips_job(spark: SparkSession, root: str, day: str = "2019-01-15") -> DataFrame:
    return same_day_trips(tables.green(spark, root), day)


def longest_trips_job(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    return longest_trips(tables.green(spark, root), k)


def trips_by_passengers_job(spark: SparkSession, root: str, day: str = "2019-01-01") -> DataFrame:
    return trips_by_passengers(tables.green(spark, root), day)


def top_tips_from_zone_job(spark: SparkSession, root: str, zone: str = "Heron Landing", k: int = 2) -> DataFrame:
    return top_tips_from_zone(tables.green(spark, root), tables.zones(spark, root), zone, k)


def left_join_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return left_join_zone_names(tables.green(spark, root), tables.zones(spark, root))


def fhv_trip_count_job(spark: SparkSession, root: str, year: str = "2019") -> DataFrame:
    return fhv_trip_count(tables.fhv(spark, root), year)


def fhv_unlocated_count_job(spark: SparkSession, root: str, year: str = "2019") -> DataFrame:
    return fhv_unlocated_count(tables.fhv(spark, root), year)


def fhv_trips_on_day_job(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return fhv_trips_on_day(tables.fhv(spark, root), n)


def fhv_trip_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return fhv_trip_durations(tables.fhv(spark, root))


def fhv_longest_duration_job(spark: SparkSession, root: str) -> DataFrame:
    return fhv_longest_duration(tables.fhv(spark, root))


def fhv_top_pickup_zones_job(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return fhv_top_pickup_zones(tables.fhv(spark, root), tables.zones(spark, root), k)


def fhv_base_monthly_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return fhv_base_monthly_trips(tables.fhv(spark, root))


def approx_fhv_base_count_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_fhv_base_count(tables.fhv(spark, root))


def approx_pickups_by_base_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_pickups_by_base_month(tables.fhv(spark, root))


# Given the ``warehouse`` of a build, these read its stored models instead of the raw trips.


def fact_trip_count_job(spark: SparkSession, root: str, years: Sequence[int] = (2019, 2020), warehouse: str | None = None) -> DataFrame:
    return fact_trip_count(models.trip_fact(spark, root, warehouse), years)


def service_share_job(spark: SparkSession, root: str, years: Sequence[int] = (2019, 2020), warehouse: str | None = None) -> DataFrame:
    return service_share(models.trip_fact(spark, root, warehouse), years)


def fhv_fact_count_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fhv_fact_count(models.fhv_fact(spark, root, warehouse))


def fhv_busiest_month_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fhv_busiest_month(models.fhv_fact(spark, root, warehouse))


def zone_pair_trip_counts_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return zone_pair_trip_counts(models.trip_fact(spark, root, warehouse))


def monthly_service_counts_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return monthly_service_counts(models.trip_fact(spark, root, warehouse), models.fhv_fact(spark, root, warehouse))


# Shares of all trip keys that a preview stages in turn, until it has enough rows.
PREVIEW_SHARES = (512, 64, 8, 1)


def stage_some_green(raw: DataFrame, n: int) -> DataFrame:
    """At least ``n`` staged green trips, or all: whole trip keys are staged, so each row is one of the full model."""
    key = F.xxhash64("VendorID", "lpep_pickup_datetime")
    for share in PREVIEW_SHARES:
        staged = models.stage_green(raw.where(F.pmod(key, F.lit(share)) == 0))
        if share == 1 or staged.limit(n).count() >= n:
            return staged


def preview_rows_job(spark: SparkSession, root: str, n: int = 100, warehouse: str | None = None) -> DataFrame:
    """Any ``n`` staged green trips; without a stored build, only a share of the raw trips that suffices is staged."""
    configure(spark)
    staged = read_published(spark, warehouse, models.GREEN_MODEL) if warehouse else stage_some_green(tables.green(spark, root), n)
    return preview_rows(staged, n)


def duplicate_trip_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_trip_keys(tables.green(spark, root), tables.yellow(spark, root))


def stray_month_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return stray_month_rows(tables.green(spark, root), tables.yellow(spark, root), tables.fhv(spark, root))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the reports return with default parameters. Reports
# whose rows are open on ties (top-k) are tested on their tie-free columns.

SAME_DAY_TRIPS_SQL = """
SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-01-15 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2019-01-16 00:00:00'
  AND lpep_dropoff_datetime >= TIMESTAMP '2019-01-15 00:00:00' AND lpep_dropoff_datetime < TIMESTAMP '2019-01-16 00:00:00'"""

LONGEST_TRIPS_SQL = """
SELECT lpep_pickup_datetime AS pickup_datetime, trip_distance FROM green_trips
ORDER BY trip_distance DESC NULLS LAST, lpep_pickup_datetime NULLS LAST LIMIT 2"""

TRIPS_BY_PASSENGERS_SQL = """
SELECT CAST(round(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END) AS BIGINT) AS passenger_count,
  count(*) AS trips
FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-01-01'
GROUP BY 1"""

TOP_TIPS_FROM_ZONE_SQL = """
SELECT pu.Zone AS pickup_zone, dz.Zone AS dropoff_zone, g.tip_amount
FROM green_trips g
JOIN zone_lookup pu ON g.PULocationID = pu.LocationID
LEFT JOIN zone_lookup dz ON g.DOLocationID = dz.LocationID
WHERE pu.Zone = 'Heron Landing'
ORDER BY g.tip_amount DESC NULLS LAST, g.DOLocationID NULLS LAST LIMIT 2"""

LEFT_JOIN_ZONES_SQL = """
SELECT g.lpep_pickup_datetime AS pickup_datetime, g.PULocationID AS pickup_locationid,
  g.DOLocationID AS dropoff_locationid, g.tip_amount, pu.Zone AS pickup_zone, dz.Zone AS dropoff_zone
FROM green_trips g
LEFT JOIN zone_lookup pu ON g.PULocationID = pu.LocationID
LEFT JOIN zone_lookup dz ON g.DOLocationID = dz.LocationID"""

FHV_TRIP_COUNT_SQL = """
SELECT count(*) AS raw_trips, count(*) AS staged_trips FROM fhv_trips WHERE source_month LIKE '2019%'"""

FHV_UNLOCATED_COUNT_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE source_month LIKE '2019%' AND PUlocationID IS NULL AND DOlocationID IS NULL"""

FHV_BASES_IN_RANGE_SQL = """
SELECT DISTINCT Affiliated_base_number AS affiliated_base_number FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'"""

FHV_TRIPS_ON_DAY_SQL = "SELECT count(*) AS trips FROM fhv_trips WHERE day(pickup_datetime) = 15"

FHV_TRIP_DURATIONS_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
  CAST(date_diff('day', CAST(pickup_datetime AS DATE), CAST(dropOff_datetime AS DATE)) AS INTEGER) AS days,
  (epoch(dropOff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT) / 3600.0 AS hours
FROM fhv_trips"""

FHV_LONGEST_DURATION_SQL = """
WITH d AS (
  SELECT pickup_datetime, dropOff_datetime AS dropoff_datetime,
    (epoch(dropOff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT) / 3600.0 AS hours
  FROM fhv_trips WHERE pickup_datetime IS NOT NULL AND dropOff_datetime IS NOT NULL
)
SELECT DISTINCT * FROM d WHERE hours = (SELECT max(hours) FROM d)"""

FHV_TOP_PICKUP_ZONES_SQL = """
SELECT pu.Zone AS pickup_zone, count(*) AS trips
FROM fhv_trips f
JOIN zone_lookup pu ON f.PUlocationID = pu.LocationID
JOIN zone_lookup dz ON f.DOlocationID = dz.LocationID
GROUP BY 1 ORDER BY trips DESC, pickup_zone NULLS LAST LIMIT 3"""

FHV_BASE_MONTHLY_TRIPS_SQL = """
SELECT dispatching_base_num, date_trunc('month', pickup_datetime) AS pickup_month, count(*) AS trips,
  count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips, count(PUlocationID) AS located_trips
FROM fhv_trips GROUP BY 1, 2"""

FACT_TRIP_COUNT_SQL = f"""
SELECT count(*) AS trips FROM ({models.FACT_TRIPS_SQL}) WHERE year(pickup_datetime) IN (2019, 2020)"""

SERVICE_SHARE_SQL = f"""
WITH f AS (SELECT service_type FROM ({models.FACT_TRIPS_SQL}) WHERE year(pickup_datetime) IN (2019, 2020))
SELECT service_type, count(*) AS trips, 100.0 * count(*) / (SELECT count(*) FROM f) AS share_pct
FROM f GROUP BY 1"""

FHV_FACT_COUNT_SQL = f"SELECT count(*) AS trips FROM ({models.FACT_FHV_TRIPS_SQL})"

FHV_BUSIEST_MONTH_SQL = f"""
WITH c AS (SELECT date_trunc('month', pickup_datetime) AS pickup_month, count(*) AS trips
           FROM ({models.FACT_FHV_TRIPS_SQL}) GROUP BY 1)
SELECT * FROM c WHERE trips = (SELECT max(trips) FROM c)"""

ZONE_PAIR_TRIP_COUNTS_SQL = f"""
SELECT service_type, pickup_zone, dropoff_zone, count(*) AS trips, sum(total_amount) AS total_amount, avg(trip_distance) AS avg_trip_distance
FROM ({models.FACT_TRIPS_SQL}) GROUP BY 1, 2, 3"""

MONTHLY_SERVICE_COUNTS_SQL = f"""
WITH both_facts AS (
  SELECT service_type, pickup_datetime FROM ({models.FACT_TRIPS_SQL})
  UNION ALL SELECT 'FHV', pickup_datetime FROM ({models.FACT_FHV_TRIPS_SQL})
)
SELECT service_type, date_trunc('month', pickup_datetime) AS pickup_month, count(*) AS trips
FROM both_facts GROUP BY 1, 2"""

DUPLICATE_TRIP_KEYS_SQL = """
WITH g AS (SELECT * FROM green_trips WHERE VendorID IS NOT NULL),
y AS (SELECT * FROM yellow_trips WHERE VendorID IS NOT NULL)
SELECT 'green' AS service, source_month, count(*) AS rows,
  count(DISTINCT (VendorID, lpep_pickup_datetime)) AS keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM g g2 WHERE g2.source_month = g.source_month)) AS exact_repeats
FROM g GROUP BY source_month
UNION ALL
SELECT 'yellow', source_month, count(*),
  count(DISTINCT (VendorID, tpep_pickup_datetime)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM y y2 WHERE y2.source_month = y.source_month))
FROM y GROUP BY source_month"""

STRAY_MONTH_ROWS_SQL = """
WITH labelled AS (
  SELECT 'green' AS service, source_month, strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month FROM green_trips
  UNION ALL SELECT 'yellow', source_month, strftime(tpep_pickup_datetime, '%Y-%m') FROM yellow_trips
  UNION ALL SELECT 'fhv', source_month, strftime(pickup_datetime, '%Y-%m') FROM fhv_trips
)
SELECT service, source_month, pickup_month, count(*) AS trips FROM labelled
WHERE pickup_month <> source_month GROUP BY 1, 2, 3"""
