"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from farebox.plans import checks, models, reports
from farebox.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filters_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_of(reports.same_day_trips_job(spark, sf0001))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in plan and "LessThan(lpep_dropoff_datetime" in plan


def test_only_needed_columns_are_read(spark, sf0001):
    plan = plan_of(reports.fhv_unlocated_count_job(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(part.split(":")[0] for part in schema.split(",")) == {"PUlocationID", "DOlocationID", "source_month"}
    assert "StringStartsWith(source_month,2019)" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf0001):
    for df in (reports.fhv_base_monthly_trips_job(spark, sf0001), models.monthly_zone_revenue_plan(spark, sf0001)):
        plan = plan_of(df)
        exchange = plan.index("Exchange hashpartitioning")
        assert "HashAggregate" in plan[exchange:], "a partial aggregate must feed the exchange"


def test_top_k_keeps_k_rows_per_task(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(reports.longest_trips_job(spark, sf0001))


def test_orphan_checks_read_each_source_once(spark, sf0001):
    plan = plan_of(checks.orphan_location_trips_job(spark, sf0001))
    for table in ("green_trips", "yellow_trips", "fhv_trips"):
        assert len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan)) == 1, table
    plan = plan_of(reports.duplicate_trip_keys_job(spark, sf0001))
    for table in ("green_trips", "yellow_trips"):
        assert len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan)) == 1, table


def test_no_python_evaluation_in_models(spark, sf0001):
    fact = models.fact_fhv_trips(models.stage_fhv(tables.fhv(spark, sf0001)), models.dim_zones(tables.zones(spark, sf0001)))
    for df in (fact, models.monthly_zone_revenue_plan(spark, sf0001)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_quality_report_reuses_the_dedup_shuffle(spark, sf0001):
    report = checks.staging_quality_report_job(spark, sf0001)
    report.collect()
    assert "ReusedExchange" in plan_of(report)


def test_preview_stages_a_small_share_of_the_trips(spark, sf0001):
    # Copies of the trips at other times, so that a small share is enough.
    green = tables.green(spark, sf0001)
    more = green.withColumn("lpep_pickup_datetime", F.explode(F.expr("transform(sequence(0, 200), i -> timestampadd(SECOND, i * 7, lpep_pickup_datetime))")))
    some = reports.stage_some_green(more, 100)
    assert 100 <= some.count() < more.count() / 50
    assert some.exceptAll(models.stage_green(more)).count() == 0
    every = models.stage_green(green).count()
    assert reports.preview_rows(reports.stage_some_green(green, every + 5), every + 5).count() == every
