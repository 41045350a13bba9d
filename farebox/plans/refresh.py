"""Keep the stored trip fact and revenue mart up to date as monthly files arrive, or arrive again corrected.

Trips that staging merges share a pickup time, so everything about a pickup month
follows from the rows picked up in it, whatever file they came in. A delivery
touches the pickup months that its old and its new version have rows of; only
those are staged again and written. All tables change together, once the last
one is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from farebox.plans import models
from farebox.schemas import PICKUP, RAW_TABLES
from farebox.session import configure
from farebox.sources.versions import Parts, new_run, publish, published, read_parts, without, write_aside

FACT, MART = "fact_trips", "dim_monthly_zone_revenue"
MONTH, PICKED_UP = "source_month", "pickup_month"
STAGED = {"green": models.stage_green, "yellow": models.stage_yellow}


def month_name(c: str):
    """A time's month as text that can name a folder."""
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit("none"))


def _keys(part: str) -> dict[str, str]:
    return dict(level.split("=", 1) for level in part.split("/")[1:])


def _of(parts: Parts, table: str, column: str, values: set[str]) -> list[str]:
    """Names of a table's parts in which ``column`` has one of ``values``."""
    return [p for p in parts if p.split("/")[0] == table and _keys(p)[column] in values]


def _with(schema: T.StructType, column: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(column, T.StringType())])


def refresh_revenue(
    spark: SparkSession, warehouse: str, zones: DataFrame, deliveries: Mapping[str, DataFrame], emptied: Sequence[str] = (),
) -> DataFrame:
    """Take in monthly files and return the revenue mart that follows from all months held now.

    ``deliveries`` has raw rows by service, ``green`` or ``yellow``; each source month
    among them replaces the version delivered before. ``emptied`` names further
    source months, whose newest version has no rows. ``zones`` is the zone lookup;
    if it has changed, build the warehouse anew. A run that fails changes nothing and can be repeated.
    """
    configure(spark)
    held, run = published(spark, warehouse), new_run()
    touched: set[str] = set()
    for service, rows in deliveries.items():
        table = f"{service}_trips"
        dated = rows.withColumn(PICKED_UP, month_name(PICKUP[service])).hint("rebalance", MONTH, PICKED_UP)
        new = write_aside(dated, warehouse, table, run, [MONTH, PICKED_UP])
        old = _of(held, table, MONTH, {_keys(p)[MONTH] for p in new} | set(emptied))
        touched |= {_keys(p)[PICKED_UP] for p in [*old, *new]}
        held = without(held, old) | new

    staged = {}
    for service, stage in STAGED.items():
        table = f"{service}_trips"
        chosen = set(_of(held, table, PICKED_UP, touched))
        staged[service] = stage(read_parts(spark, warehouse, table, held, _with(RAW_TABLES[table], PICKED_UP), chosen.__contains__))
    fact = models.fact_trips(staged["green"], staged["yellow"], models.dim_zones(zones))
    held = _replace_months(fact.withColumn(PICKED_UP, month_name("pickup_datetime")), warehouse, FACT, run, held, touched)

    chosen = set(_of(held, FACT, PICKED_UP, touched))
    mart = models.monthly_zone_revenue(read_parts(spark, warehouse, FACT, held, fact.schema, chosen.__contains__))
    held = _replace_months(mart.withColumn(PICKED_UP, month_name("revenue_month")), warehouse, MART, run, held, touched)
    publish(spark, warehouse, held)
    return read_parts(spark, warehouse, MART, held, mart.schema)


def _replace_months(rows: DataFrame, warehouse: str, table: str, run: str, held: Parts, months: set[str]) -> dict[str, str]:
    """Write a table's rows of ``months`` aside and let them stand for those months."""
    new = write_aside(rows.hint("rebalance", PICKED_UP), warehouse, table, run, [PICKED_UP])
    return without(held, _of(held, table, PICKED_UP, months)) | new
