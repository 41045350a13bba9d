"""Data tests of the raw trips and the staged models.

The staged models are tested for unique, non-NULL keys, location ids that
exist in the raw zone lookup (so Unknown zones pass), accepted payment codes
and declared column types. Each test returns its failing values; an empty
result means it passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.operators.quality import (
    ERROR,
    WARN,
    DataTest,
    check_accepted_values,
    check_unique,
    column_type_report,
    quality_report,
)
from farebox.operators.joins import orphan_key_counts
from farebox.plans.models import (
    GREEN_MODEL,
    STAGE_GREEN_SQL,
    STAGE_YELLOW_SQL,
    YELLOW_MODEL,
    stage_green,
    stage_yellow,
)
from farebox.session import configure
from farebox.sources import tables
from farebox.sources.versions import read_published

ACCEPTED_PAYMENT_TYPES = [0, 1, 2, 3, 4, 5, 6]

# Declared column types each staged trip model must keep.
STAGED_TYPE_EXPECTATIONS = {
    "vendorid": ["integer"],
    "pickup_locationid": ["integer"],
    "dropoff_locationid": ["integer"],
    "passenger_count": ["integer"],
    "payment_type": ["integer"],
    "ratecodeid": ["numeric"],
    "trip_distance": ["numeric"],
    "fare_amount": ["numeric"],
    "total_amount": ["numeric"],
    "pickup_datetime": ["timestamp"],
    "dropoff_datetime": ["timestamp"],
    "store_and_fwd_flag": ["string"],
}


def staging_tests(model: str, lookup: DataFrame) -> list[DataTest]:
    """The declared tests of a staged trip model, with their severities."""
    dropoff_severity = ERROR if model == GREEN_MODEL else WARN
    return [
        DataTest("unique", "trip_id", WARN),
        DataTest("not_null", "trip_id", WARN),
        DataTest("relationships", "pickup_locationid", WARN, parent=lookup, parent_field="LocationID"),
        DataTest("relationships", "dropoff_locationid", dropoff_severity, parent=lookup, parent_field="LocationID"),
        DataTest("accepted_values", "payment_type", WARN, values=tuple(ACCEPTED_PAYMENT_TYPES)),
    ]


def staging_quality(green: DataFrame, yellow: DataFrame, lookup: DataFrame) -> DataFrame:
    """One report row per (model, test, column) over both staged trip models."""
    reports = [
        quality_report(GREEN_MODEL, green, staging_tests(GREEN_MODEL, lookup)),
        quality_report(YELLOW_MODEL, yellow, staging_tests(YELLOW_MODEL, lookup)),
    ]
    return reduce(lambda a, b: a.unionByName(b), reports)


def staging_quality_report_job(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Run the staging data tests.

    With ``staged``, the models a build already stored in that warehouse folder
    are tested as they are. Otherwise the tests run on the staging plans
    themselves: nothing is written, and Spark reuses each model's dedup shuffle
    between the row-level tests and the uniqueness test.
    """
    return staging_quality(*_staged(spark, root, staged).values(), tables.zones(spark, root))


def _staged(spark: SparkSession, root: str, staged: str | None = None) -> dict[str, DataFrame]:
    """The staged trip models, from the warehouse folder ``staged`` if a build has stored them there."""
    configure(spark)
    if staged:
        return {model: read_published(spark, staged, model) for model in (GREEN_MODEL, YELLOW_MODEL)}
    return {GREEN_MODEL: stage_green(tables.green(spark, root)), YELLOW_MODEL: stage_yellow(tables.yellow(spark, root))}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique_trip_id_job(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Trip keys occurring more than once in a staged model: (model, trip_id, occurrences)."""
    frames = [
        check_unique(df, "trip_id").select(F.lit(model).alias("model"), "trip_id", "occurrences")
        for model, df in _staged(spark, root, staged).items()
    ]
    return _union(frames)


def check_null_vendor_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows without a vendor, per service and source month."""
    configure(spark)
    frames = []
    for service, raw in (("green", tables.green(spark, root)), ("yellow", tables.yellow(spark, root))):
        frames.append(
            raw.where(F.col("VendorID").isNull())
            .groupBy("source_month")
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(service).alias("service"), "source_month", "failures")
        )
    return _union(frames)


def check_location_relationship_job(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Staged location ids missing from the raw zone lookup, with the rows holding each."""
    lookup = tables.zones(spark, root)
    frames = []
    for model, df in _staged(spark, root, staged).items():
        ends = {"pickup_locationid": "pickup_locationid", "dropoff_locationid": "dropoff_locationid"}
        frames.append(
            orphan_key_counts(df, ends, lookup, "LocationID", role="column_name", count="failures")
            .select(F.lit(model).alias("model"), "column_name", "locationid", "failures")
        )
    return _union(frames)


def check_accepted_payment_types_job(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Staged payment type codes outside 0..6, with the rows holding each."""
    frames = [
        check_accepted_values(df.select("payment_type"), "payment_type", ACCEPTED_PAYMENT_TYPES)
        .select(F.lit(model).alias("model"), "payment_type", "failures")
        for model, df in _staged(spark, root, staged).items()
    ]
    return _union(frames)


def check_column_types_job(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Declared types of the staged models against the expected type families."""
    schemas = {model: df.schema for model, df in _staged(spark, root, staged).items()}
    return column_type_report(spark, schemas, STAGED_TYPE_EXPECTATIONS)


def orphan_location_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips whose pickup or dropoff id has no zone: (service, side, locationid, trips)."""
    configure(spark)
    lookup = tables.zones(spark, root)
    sources = {
        "green": (tables.green(spark, root), "PULocationID", "DOLocationID"),
        "yellow": (tables.yellow(spark, root), "PULocationID", "DOLocationID"),
        "fhv": (tables.fhv(spark, root), "PUlocationID", "DOlocationID"),
    }
    frames = []
    for service, (raw, pu, do) in sources.items():
        frames.append(
            orphan_key_counts(raw, {"pickup": pu, "dropoff": do}, lookup, "LocationID", count="trips")
            .select(F.lit(service).alias("service"), "side", "locationid", "trips")
        )
    return _union(frames)


# DuckDB SQL stating what the tests above return.

NULL_VENDOR_ROWS_SQL = """
SELECT 'green' AS service, source_month, count(*) AS failures FROM green_trips WHERE VendorID IS NULL GROUP BY source_month
UNION ALL
SELECT 'yellow', source_month, count(*) FROM yellow_trips WHERE VendorID IS NULL GROUP BY source_month"""

ORPHAN_LOCATION_TRIPS_SQL = """
WITH ends AS (
  SELECT 'green' AS service, 'pickup' AS side, PULocationID AS locationid FROM green_trips
  UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_trips
  UNION ALL SELECT 'yellow', 'pickup', PULocationID FROM yellow_trips
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'fhv', 'pickup', PUlocationID FROM fhv_trips
  UNION ALL SELECT 'fhv', 'dropoff', DOlocationID FROM fhv_trips
)
SELECT service, side, CAST(locationid AS BIGINT) AS locationid, count(*) AS trips
FROM ends
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY 1, 2, 3"""


def _per_model(template: str) -> str:
    """A query over each staged model, unioned; ``{model}`` and ``{staged}`` are filled in."""
    parts = [
        template.format(model=GREEN_MODEL, staged=f"({STAGE_GREEN_SQL})"),
        template.format(model=YELLOW_MODEL, staged=f"({STAGE_YELLOW_SQL})"),
    ]
    return "\nUNION ALL\n".join(parts)


UNIQUE_TRIP_ID_SQL = _per_model(
    "SELECT '{model}' AS model, trip_id, count(*) AS occurrences FROM {staged} "
    "WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1"
)

LOCATION_RELATIONSHIP_SQL = _per_model(
    "SELECT '{model}' AS model, 'pickup_locationid' AS column_name, pickup_locationid AS locationid, count(*) AS failures "
    "FROM {staged} WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL) "
    "GROUP BY pickup_locationid "
    "UNION ALL "
    "SELECT '{model}', 'dropoff_locationid', dropoff_locationid, count(*) "
    "FROM {staged} WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL) "
    "GROUP BY dropoff_locationid"
)

ACCEPTED_PAYMENT_TYPES_SQL = _per_model(
    "SELECT '{model}' AS model, payment_type, count(*) AS failures FROM {staged} "
    "WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6) GROUP BY payment_type"
)

STAGING_QUALITY_REPORT_SQL = _per_model("""
SELECT '{model}' AS model, test, column_name, severity, failures,
  CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM (
  SELECT 'unique' AS test, 'trip_id' AS column_name, 'warn' AS severity,
    (SELECT count(*) FROM (SELECT trip_id FROM {staged} WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'not_null', 'trip_id', 'warn', (SELECT count(*) FROM {staged} WHERE trip_id IS NULL)
  UNION ALL
  SELECT 'relationships', 'pickup_locationid', 'warn',
    (SELECT count(*) FROM {staged} WHERE pickup_locationid IS NOT NULL
       AND pickup_locationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL))
  UNION ALL
  SELECT 'relationships', 'dropoff_locationid', CASE WHEN '{model}' = 'stg_green_tripdata' THEN 'error' ELSE 'warn' END,
    (SELECT count(*) FROM {staged} WHERE dropoff_locationid IS NOT NULL
       AND dropoff_locationid NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL))
  UNION ALL
  SELECT 'accepted_values', 'payment_type', 'warn',
    (SELECT count(DISTINCT payment_type) FROM {staged} WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6))
)""")
