"""Publish a table's new build only once it is complete and has passed its tests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from farebox.sources.files import read_if_there
from farebox.sources.versions import new_run, part_path, publish, published, without, write_aside

log = logging.getLogger(__name__)

BUILDS = "builds"
_BUILD = T.StructType([T.StructField(name, T.StringType()) for name in ("table", "run", "status", "detail")] + [T.StructField("ended", T.TimestampType())])


def publish_tested(spark: SparkSession, warehouse: str, table: str, build: Callable[[], DataFrame], tests: Mapping[str, Column]) -> str:
    """Build ``table`` beside its published version and switch readers to it if it passes.

    ``tests`` name conditions that no row may meet. Returns the outcome, which :func:`build_report`
    also keeps: ``published``, ``stopped`` if Spark failed to finish the build, or ``rejected`` by a test.
    Other errors, such as a fault in ``build`` itself, are raised.
    """
    run = new_run()
    status, detail = "published", ""
    try:
        rows = build()
        parts = write_aside(rows, warehouse, table, run)
        written = spark.read.schema(rows.schema).parquet(part_path(warehouse, table, run))
        failures = written.agg(*[F.count_if(condition).alias(name) for name, condition in tests.items()]).head().asDict() if tests else {}
    except PySparkException as error:
        status, detail = "stopped", str(error).split("\n")[0]
    else:
        failing = {name: count for name, count in failures.items() if count}
        if failing:
            status, detail = "rejected", ", ".join(f"{name}: {count} rows" for name, count in failing.items())
        else:
            publish(spark, warehouse, without(published(spark, warehouse), [table]) | parts)
    log.log(logging.INFO if status == "published" else logging.ERROR, "build of %s %s %s", table, status, detail)
    entry = spark.createDataFrame([(table, run, status, detail, None)], _BUILD).withColumn("ended", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{warehouse}/{BUILDS}")
    return status


def build_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every build so far: table, run, status, detail and when it ended."""
    return read_if_there(spark, f"{warehouse}/{BUILDS}", _BUILD)
