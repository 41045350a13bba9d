"""What single FHV bases did, and how many of them there were: a base's trip file, and reach over any span of months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from farebox.operators.joins import join_zone_roles
from farebox.plans import loading
from farebox.session import configure, run_dir
from farebox.sources import tables
from farebox.sources.versions import new_run, publish, published, read_parts, write_aside

MONTH = "source_month"
SUMMARIES = "fhv_month_summaries"
SUMMARY = T.StructType([T.StructField("bases", T.BinaryType()), T.StructField("routes", T.BinaryType()), T.StructField(MONTH, T.StringType())])
SKETCH_SIZE = 14  # 2**14 registers: estimates are mostly within 1 %


def base_trip_file(by_base: DataFrame, zones: DataFrame, bases: Sequence[str]) -> DataFrame:
    """Every trip of the given affiliated bases, with the zone names of both ends (NULL where no zone matches).

    ``by_base`` is the table that :func:`farebox.plans.loading.cluster_fhv_by_base` writes:
    its files are sorted by base and list the bases that they hold, so files and pages without them are skipped.
    """
    trips = by_base.where(F.col("Affiliated_base_number").isin(list(bases))).select(
        F.col("Affiliated_base_number").alias("affiliated_base_number"), "dispatching_base_num", "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"), F.col("PUlocationID").alias("pickup_locationid"),
        F.col("DOlocationID").alias("dropoff_locationid"), F.col("SR_Flag").alias("sr_flag"),
    )
    named = join_zone_roles(trips, zones, "left", key="LocationID", columns={"Zone": "zone"})
    return named.select(
        "affiliated_base_number", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
        "pickup_locationid", "pickup_zone", "dropoff_locationid", "dropoff_zone", "sr_flag",
    )


def base_trip_file_job(spark: SparkSession, root: str, bases: Sequence[str] = ("B70390",), table: str | None = None) -> DataFrame:
    """The trip file of ``bases`` over all days, from the clustered table at ``table`` (built first when not given)."""
    configure(spark)
    by_base = spark.read.parquet(table) if table else loading.cluster_fhv_by_base_job(spark, root)
    return base_trip_file(by_base, tables.zones(spark, root), bases)


def summarize_months(fhv: DataFrame, warehouse: str) -> None:
    """Store a small summary of each source month in ``fhv``; summaries of other months are left as they are.

    A summary holds sketches of the affiliated bases and of the routes, which are
    triples of dispatching base, pickup and dropoff location. Sketches of months
    can be put together without counting anything twice.
    """
    # Sketches leave out empty text, which is a value here.
    base = F.concat(F.lit("="), "Affiliated_base_number")
    route = F.concat(*[p for c in ("PUlocationID", "DOlocationID") for p in (F.col(c).cast("string"), F.lit(" "))], "dispatching_base_num")
    months = fhv.groupBy(MONTH).agg(F.hll_sketch_agg(base, SKETCH_SIZE).alias("bases"), F.hll_sketch_agg(route, SKETCH_SIZE).alias("routes"))
    new = write_aside(months.select(*SUMMARY.names), warehouse, SUMMARIES, new_run(), [MONTH])
    publish(fhv.sparkSession, warehouse, published(fhv.sparkSession, warehouse) | new)


def reach_over_months(spark: SparkSession, warehouse: str) -> DataFrame:
    """About how many different bases and routes each span of months had, from the stored summaries alone."""
    months = read_parts(spark, warehouse, SUMMARIES, published(spark, warehouse), SUMMARY)
    every = F.sort_array(F.collect_set(MONTH))
    spans = months.agg(every.alias("last")).select("last", F.explode("last").alias("first_month")).select("first_month", F.explode("last").alias("last_month"))
    covered = spans.where("first_month <= last_month").join(months, F.col(MONTH).between(F.col("first_month"), F.col("last_month")))
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("bases", "routes")]
    return covered.groupBy("first_month", "last_month").agg(*estimates)


def reach_over_months_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Summarize every month of FHV trips, then answer all spans."""
    configure(spark)
    warehouse = warehouse or run_dir(spark, "summaries")
    summarize_months(tables.fhv(spark, root), warehouse)
    return reach_over_months(spark, warehouse)


# DuckDB SQL stating what the trip file holds with default parameters, and the exact numbers that spans estimate.

BASE_TRIP_FILE_SQL = """
SELECT Affiliated_base_number AS affiliated_base_number, dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
  PUlocationID AS pickup_locationid, p.Zone AS pickup_zone, DOlocationID AS dropoff_locationid, d.Zone AS dropoff_zone, SR_Flag AS sr_flag
FROM fhv_trips LEFT JOIN zone_lookup p ON PUlocationID = p.LocationID LEFT JOIN zone_lookup d ON DOlocationID = d.LocationID
WHERE Affiliated_base_number = 'B70390'"""

EXACT_REACH_SQL = """
WITH m AS (SELECT DISTINCT source_month AS month FROM fhv_trips)
SELECT f.month AS first_month, l.month AS last_month, count(DISTINCT Affiliated_base_number) AS bases,
  count(DISTINCT CASE WHEN PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL THEN (dispatching_base_num, PUlocationID, DOlocationID) END) AS routes
FROM m f JOIN m l ON f.month <= l.month JOIN fhv_trips ON source_month BETWEEN f.month AND l.month GROUP BY 1, 2"""
