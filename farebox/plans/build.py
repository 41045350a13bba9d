"""The whole model build: staging, data tests, dimension, facts and the mart.

Each model is stored in the warehouse folder, replacing what was there, and
the next model reads the stored table; a rerun on the same inputs replaces
every table and returns the same mart. The staging data tests run right after
staging and are stored as a table too.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.plans import checks, models
from farebox.session import configure, run_dir
from farebox.sources import tables

log = logging.getLogger(__name__)


class DataTestFailure(RuntimeError):
    """Raised when a staging test of severity error fails and the build is asked to stop."""


def build_trip_models(spark: SparkSession, root: str, warehouse: str, fail_on_error: bool = False, database: str | None = None) -> DataFrame:
    """Build and store every model from the raw tables of ``root``; return the mart.

    Failing tests of severity ``warn`` are logged and the build goes on. A
    failing ``error`` test is logged as an error; with ``fail_on_error`` it stops
    the build before the facts are built. With a catalog ``database``, each model
    is also a table there under its own name.
    """
    configure(spark)
    green = models.store(models.stage_green(tables.green(spark, root)), warehouse, models.GREEN_MODEL, database)
    yellow = models.store(models.stage_yellow(tables.yellow(spark, root)), warehouse, models.YELLOW_MODEL, database)
    fhv = models.store(models.stage_fhv(tables.fhv(spark, root)), warehouse, models.FHV_MODEL, database)
    lookup = tables.zones(spark, root)

    results = models.store(checks.staging_quality(green, yellow, lookup), warehouse, "staging_test_results", database)
    failing = results.where(F.col("status") != "pass").collect()
    for row in failing:
        level = logging.ERROR if row.status == "fail" else logging.WARNING
        log.log(level, "%s %s(%s): %d failures", row.model, row.test, row.column_name, row.failures)
    if fail_on_error and any(row.status == "fail" for row in failing):
        raise DataTestFailure("staging tests of severity error failed")

    zones = models.store(models.dim_zones(lookup), warehouse, "dim_zones", database)
    fact = models.store(models.fact_trips(green, yellow, zones), warehouse, "fact_trips", database)
    models.store(models.fact_fhv_trips(fhv, zones), warehouse, "fact_fhv_trips", database)
    return models.store(models.monthly_zone_revenue(fact), warehouse, "dim_monthly_zone_revenue", database)


def build_trip_models_job(spark: SparkSession, root: str, warehouse: str | None = None, database: str | None = None) -> DataFrame:
    """Run the whole model build into ``warehouse`` (a new folder by default)."""
    configure(spark)
    return build_trip_models(spark, root, warehouse or run_dir(spark, "warehouse"), database=database)
