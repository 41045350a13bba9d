"""Questions on demand, revenue and losses that compare services, zones and periods.

Jobs take ``warehouse``, a folder where a build has stored its models, and then
read those; without it they build what they need from the raw trips as one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from farebox.functions.expressions import month_start, null_if_nan
from farebox.operators.aggregates import count_by
from farebox.operators.dedup import dedup_by_key
from farebox.operators.joins import checked_broadcast, left_join_zones
from farebox.operators.relational import known_zones
from farebox.plans import build, models
from farebox.schemas import MONEY
from farebox.session import configure, run_dir
from farebox.sources import tables
from farebox.sources.warehouse import new_database


def fhv_base_share_by_borough(fact_fhv: DataFrame) -> DataFrame:
    """Each dispatching base's share of the FHV pickups of a borough and month.

    Bases are told apart exactly as stored. The shares are taken over the counted
    rows, one per base, so no window sees single trips.
    """
    counts = count_by(
        fact_fhv.select("pickup_borough", month_start("pickup_datetime").alias("pickup_month"), "dispatching_base_num"),
        "pickup_borough", "pickup_month", "dispatching_base_num", name="trips",
    )
    total = F.sum("trips").over(Window.partitionBy("pickup_borough", "pickup_month"))
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("trips") / total)


def green_trip_type_mix(green: DataFrame, lookup: DataFrame) -> DataFrame:
    """Street-hail (type 1) and dispatch (type 2) green trips per pickup month and borough.

    Trips are reduced as in staging: no rows without a vendor, one per vendor and
    pickup time. ``trips`` also counts other and missing types; a location that
    the lookup lacks has a NULL borough.
    """
    kept = green.where(F.col("VendorID").isNotNull()).select(
        "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", null_if_nan("trip_type").alias("trip_type"),
    )
    once = dedup_by_key(kept, ["VendorID", "lpep_pickup_datetime"], order_by=["lpep_dropoff_datetime", "PULocationID", "trip_type"])
    per_location = once.groupBy(month_start("lpep_pickup_datetime").alias("pickup_month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("trip_type") == 1).alias("street_hail_trips"),
        F.count_if(F.col("trip_type") == 2).alias("dispatch_trips"),
    )
    boroughs = checked_broadcast(lookup.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("pickup_borough")))
    counts = ["trips", "street_hail_trips", "dispatch_trips"]
    return per_location.join(boroughs, "PULocationID", "left").groupBy("pickup_month", "pickup_borough").agg(
        *[F.sum(c).alias(c) for c in counts],
    )


def revenue_change_on_year(mart: DataFrame, year: int = 2020) -> DataFrame:
    """Trips and revenue of each zone, month and service of ``year`` beside those of a year earlier.

    Rows of the earlier year are moved one year on and meet the later ones in one
    aggregate, so a zone with trips in only one of the years keeps its row, and a
    NULL zone name is a zone of its own. ``change_pct`` is NULL unless there was revenue before.
    """
    now = F.year("revenue_month") == year
    month = F.when(now, F.col("revenue_month")).otherwise(F.col("revenue_month") + F.expr("INTERVAL 1 YEAR"))

    def of(rows, column: str, dtype: T.DataType):
        return F.coalesce(F.max(F.when(rows, F.col(column))), F.lit(0)).cast(dtype)

    both = mart.where(F.year("revenue_month").isin(year - 1, year)).groupBy("revenue_zone", month.alias("revenue_month"), "service_type").agg(
        of(now, "total_monthly_trips", T.LongType()).alias("trips"),
        of(~now, "total_monthly_trips", T.LongType()).alias("trips_before"),
        of(now, "revenue_monthly_total_amount", MONEY).alias("revenue"),
        of(~now, "revenue_monthly_total_amount", MONEY).alias("revenue_before"),
    )
    change = F.lit(100.0) * (F.col("revenue") - F.col("revenue_before")).cast("double") / F.col("revenue_before").cast("double")
    return both.withColumn("change_pct", F.when(F.col("revenue_before") > 0, change))


def trip_loss_by_stage(green: DataFrame, yellow: DataFrame, fhv: DataFrame, lookup: DataFrame) -> DataFrame:
    """What becomes of the raw trips of each service and pickup month on their way to the facts.

    ``raw_trips`` is the sum of the other counts: trips without a vendor, trips
    merged into another with their vendor and pickup time, trips with an end
    outside the known zones, and fact rows.
    """
    known = known_zones(models.dim_zones(lookup))
    sources = {
        "Green": (green, "lpep_pickup_datetime", F.col("VendorID").isNull(), models.stage_green(green)),
        "Yellow": (yellow, "tpep_pickup_datetime", F.col("VendorID").isNull(), models.stage_yellow(yellow)),
        "FHV": (fhv, "pickup_datetime", F.lit(False), models.stage_fhv(fhv)),
    }
    parts = []
    for service, (raw, pickup, no_vendor, staged) in sources.items():
        keys = [F.lit(service).alias("service_type"), month_start(pickup).alias("pickup_month")]
        zero = F.lit(0).cast("bigint")
        parts.append(raw.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("raw_trips"), F.count_if(no_vendor).alias("without_vendor"), zero.alias("staged"), zero.alias("fact_trips"),
        ))
        ends = left_join_zones(staged.select("pickup_datetime", "pickup_locationid", "dropoff_locationid"), known, {"borough": "borough"})
        in_fact = F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull()
        parts.append(ends.groupBy(keys[0], month_start("pickup_datetime").alias("pickup_month")).agg(
            zero.alias("raw_trips"), zero.alias("without_vendor"), F.count(F.lit(1)).alias("staged"), F.count_if(in_fact).alias("fact_trips"),
        ))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    totals = counts.groupBy("service_type", "pickup_month").agg(*[F.sum(c).alias(c) for c in counts.columns[2:]])
    return totals.select(
        "service_type", "pickup_month", "raw_trips", "without_vendor",
        (F.col("raw_trips") - F.col("without_vendor") - F.col("staged")).alias("merged_trips"),
        (F.col("staged") - F.col("fact_trips")).alias("without_zone"),
        "fact_trips",
    )


def zone_hourly_balance(fact: DataFrame, fact_fhv: DataFrame) -> DataFrame:
    """Pickups and dropoffs of all services per zone and clock hour, and arrivals less departures.

    Each trip is read once and counts at both of its ends; without a dropoff time it only departs.
    """
    columns = ["pickup_locationid", "pickup_datetime", "dropoff_locationid", "dropoff_datetime"]
    trips = fact.select(*columns).unionByName(fact_fhv.select(*columns))
    ends = F.explode(F.array(*[
        F.struct(F.col(f"{end}_locationid").alias("locationid"), F.date_trunc("hour", f"{end}_datetime").alias("hour"), F.lit(end == "pickup").alias("left"))
        for end in ("pickup", "dropoff")
    ]))
    counted = trips.select(ends.alias("end")).select("end.*").where(F.col("left") | F.col("hour").isNotNull())
    return counted.groupBy("locationid", "hour").agg(
        F.count_if(F.col("left")).alias("pickups"), F.count_if(~F.col("left")).alias("dropoffs"),
    ).withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))


# Asked of the named tables that a build has stored.
ZONE_DEMAND_QUERY = """
SELECT pickup_locationid, date_trunc('month', pickup_datetime) AS pickup_month,
  max(pickup_borough) AS pickup_borough, max(pickup_zone) AS pickup_zone,
  count_if(service_type = 'Green') AS green_trips, count_if(service_type = 'Yellow') AS yellow_trips,
  count_if(service_type = 'FHV') AS fhv_trips, 100.0D * count_if(service_type = 'FHV') / count(*) AS fhv_share_pct
FROM (
  SELECT pickup_locationid, pickup_datetime, pickup_borough, pickup_zone, service_type FROM {database}.fact_trips
  UNION ALL
  SELECT pickup_locationid, pickup_datetime, pickup_borough, pickup_zone, 'FHV' FROM {database}.fact_fhv_trips
)
GROUP BY 1, 2"""


def zone_demand_by_service(spark: SparkSession, database: str) -> DataFrame:
    """Green, yellow and FHV pickups side by side per zone and month, from the fact tables in ``database``."""
    return spark.sql(ZONE_DEMAND_QUERY.replace("{database}", database))


# --- Jobs over a data folder ------------------------------------------------


def fhv_base_share_by_borough_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return fhv_base_share_by_borough(models.fhv_fact(spark, root, warehouse))


def green_trip_type_mix_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return green_trip_type_mix(tables.green(spark, root), tables.zones(spark, root))


def revenue_change_on_year_job(spark: SparkSession, root: str, year: int = 2020, warehouse: str | None = None) -> DataFrame:
    return revenue_change_on_year(models.monthly_zone_revenue(models.trip_fact(spark, root, warehouse)), year)


def trip_loss_by_stage_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return trip_loss_by_stage(tables.green(spark, root), tables.yellow(spark, root), tables.fhv(spark, root), tables.zones(spark, root))


def zone_hourly_balance_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return zone_hourly_balance(models.trip_fact(spark, root, warehouse), models.fhv_fact(spark, root, warehouse))


def zone_demand_by_service_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Compare the services' demand in the models of ``database``, which are built first when it is not given."""
    configure(spark)
    if database is None:
        database = new_database(spark, "models")
        build.build_trip_models(spark, root, run_dir(spark, "warehouse"), database=database)
    return zone_demand_by_service(spark, database)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs return.

FHV_BASE_SHARE_BY_BOROUGH_SQL = f"""
WITH c AS (
  SELECT pickup_borough, date_trunc('month', pickup_datetime) AS pickup_month, dispatching_base_num, count(*) AS trips
  FROM ({models.FACT_FHV_TRIPS_SQL}) GROUP BY 1, 2, 3
)
SELECT *, 100.0 * trips / sum(trips) OVER (PARTITION BY pickup_borough, pickup_month) AS share_pct FROM c"""

GREEN_TRIP_TYPE_MIX_SQL = """
WITH typed AS (
  SELECT * REPLACE (CASE WHEN isnan(trip_type) THEN NULL ELSE trip_type END AS trip_type) FROM green_trips WHERE VendorID IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, lpep_pickup_datetime
    ORDER BY lpep_dropoff_datetime NULLS LAST, PULocationID NULLS LAST, trip_type NULLS LAST) AS rn
  FROM typed
)
SELECT date_trunc('month', lpep_pickup_datetime) AS pickup_month, Borough AS pickup_borough, count(*) AS trips,
  count(*) FILTER (WHERE trip_type = 1) AS street_hail_trips, count(*) FILTER (WHERE trip_type = 2) AS dispatch_trips
FROM ranked LEFT JOIN zone_lookup ON PULocationID = LocationID
WHERE rn = 1 GROUP BY 1, 2"""

REVENUE_CHANGE_ON_YEAR_SQL = f"""
WITH m AS ({models.MONTHLY_ZONE_REVENUE_SQL}), k AS (
  SELECT revenue_zone, revenue_month, service_type FROM m WHERE year(revenue_month) = 2020
  UNION
  SELECT revenue_zone, revenue_month + INTERVAL 1 YEAR, service_type FROM m WHERE year(revenue_month) = 2019
), j AS (
  SELECT k.revenue_zone, k.revenue_month, k.service_type,
    coalesce(a.total_monthly_trips, 0) AS trips, coalesce(b.total_monthly_trips, 0) AS trips_before,
    coalesce(a.revenue_monthly_total_amount, 0) AS revenue, coalesce(b.revenue_monthly_total_amount, 0) AS revenue_before
  FROM k
  LEFT JOIN m a ON a.revenue_zone IS NOT DISTINCT FROM k.revenue_zone AND a.service_type = k.service_type AND a.revenue_month = k.revenue_month
  LEFT JOIN m b ON b.revenue_zone IS NOT DISTINCT FROM k.revenue_zone AND b.service_type = k.service_type AND b.revenue_month = k.revenue_month - INTERVAL 1 YEAR
)
SELECT *, CASE WHEN revenue_before > 0 THEN 100.0 * CAST(revenue - revenue_before AS DOUBLE) / CAST(revenue_before AS DOUBLE) END AS change_pct FROM j"""

TRIP_LOSS_BY_STAGE_SQL = f"""
WITH raw AS (
  SELECT 'Green' AS service_type, date_trunc('month', lpep_pickup_datetime) AS pickup_month, VendorID IS NULL AS no_vendor FROM green_trips
  UNION ALL SELECT 'Yellow', date_trunc('month', tpep_pickup_datetime), VendorID IS NULL FROM yellow_trips
  UNION ALL SELECT 'FHV', date_trunc('month', pickup_datetime), false FROM fhv_trips
), staged AS (
  SELECT 'Green' AS service_type, date_trunc('month', pickup_datetime) AS pickup_month FROM ({models.STAGE_GREEN_SQL})
  UNION ALL SELECT 'Yellow', date_trunc('month', pickup_datetime) FROM ({models.STAGE_YELLOW_SQL})
  UNION ALL SELECT 'FHV', date_trunc('month', pickup_datetime) FROM ({models.STAGE_FHV_SQL})
), fact AS (
  SELECT service_type, date_trunc('month', pickup_datetime) AS pickup_month FROM ({models.FACT_TRIPS_SQL})
  UNION ALL SELECT 'FHV', date_trunc('month', pickup_datetime) FROM ({models.FACT_FHV_TRIPS_SQL})
), r AS (SELECT service_type, pickup_month, count(*) AS n, count(*) FILTER (WHERE no_vendor) AS lost FROM raw GROUP BY 1, 2),
s AS (SELECT service_type, pickup_month, count(*) AS n FROM staged GROUP BY 1, 2),
f AS (SELECT service_type, pickup_month, count(*) AS n FROM fact GROUP BY 1, 2)
SELECT r.service_type, r.pickup_month, r.n AS raw_trips, r.lost AS without_vendor, r.n - r.lost - coalesce(s.n, 0) AS merged_trips,
  coalesce(s.n, 0) - coalesce(f.n, 0) AS without_zone, coalesce(f.n, 0) AS fact_trips
FROM r LEFT JOIN s USING (service_type, pickup_month) LEFT JOIN f USING (service_type, pickup_month)"""

_BOTH_FACTS_SQL = f"""
SELECT service_type, pickup_locationid, pickup_datetime, pickup_borough, pickup_zone, dropoff_locationid, dropoff_datetime
FROM ({models.FACT_TRIPS_SQL})
UNION ALL
SELECT 'FHV', pickup_locationid, pickup_datetime, pickup_borough, pickup_zone, dropoff_locationid, dropoff_datetime
FROM ({models.FACT_FHV_TRIPS_SQL})"""

ZONE_DEMAND_BY_SERVICE_SQL = f"""
SELECT pickup_locationid, date_trunc('month', pickup_datetime) AS pickup_month, pickup_borough, pickup_zone,
  count(*) FILTER (WHERE service_type = 'Green') AS green_trips, count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_trips,
  count(*) FILTER (WHERE service_type = 'FHV') AS fhv_trips, 100.0 * count(*) FILTER (WHERE service_type = 'FHV') / count(*) AS fhv_share_pct
FROM ({_BOTH_FACTS_SQL}) GROUP BY 1, 2, 3, 4"""

ZONE_HOURLY_BALANCE_SQL = f"""
WITH f AS ({_BOTH_FACTS_SQL}), e AS (
  SELECT pickup_locationid AS locationid, date_trunc('hour', pickup_datetime) AS hour, 1 AS p, 0 AS d FROM f
  UNION ALL SELECT dropoff_locationid, date_trunc('hour', dropoff_datetime), 0, 1 FROM f WHERE dropoff_datetime IS NOT NULL
)
SELECT locationid, hour, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs,
  CAST(sum(d) - sum(p) AS BIGINT) AS net_arrivals
FROM e GROUP BY 1, 2"""
