"""The whole model build: stored tables equal their models, and a rerun replaces them."""

from __future__ import annotations

import os
import uuid

import pytest

from farebox.plans import build, models
from farebox.sources.versions import read_published
from tests.compare import assert_matches_sql, rows_equal
from tests.conftest import duck


def test_build_stores_every_model_and_reruns_cleanly(spark, odd):
    wh = os.path.join(spark.conf.get("spark.checkpoint.dir"), "build-" + uuid.uuid4().hex)
    con = duck(odd)
    mart = build.build_trip_models(spark, odd, wh)
    assert_matches_sql(mart, con, models.MONTHLY_ZONE_REVENUE_SQL)
    stored = {
        models.GREEN_MODEL: models.STAGE_GREEN_SQL,
        models.YELLOW_MODEL: models.STAGE_YELLOW_SQL,
        models.FHV_MODEL: models.STAGE_FHV_SQL,
        "dim_zones": models.DIM_ZONES_SQL,
        "fact_trips": models.FACT_TRIPS_SQL,
        "fact_fhv_trips": models.FACT_FHV_TRIPS_SQL,
    }
    for name, sql in stored.items():
        assert_matches_sql(read_published(spark, wh, name), con, sql)
    first = mart.collect()
    again = build.build_trip_models(spark, odd, wh)
    rows_equal(again.collect(), first)
    assert read_published(spark, wh, "fact_trips").count() == con.sql(f"SELECT count(*) FROM ({models.FACT_TRIPS_SQL})").fetchall()[0][0]


def test_build_can_stop_on_error_tests(spark, odd):
    wh = os.path.join(spark.conf.get("spark.checkpoint.dir"), "build-" + uuid.uuid4().hex)
    with pytest.raises(build.DataTestFailure):
        build.build_trip_models(spark, odd, wh, fail_on_error=True)
    results = read_published(spark, wh, "staging_test_results")
    assert results.where("status = 'fail'").count() >= 1


def test_quality_report_on_a_built_warehouse(spark, sf0001):
    from farebox.plans import checks

    wh = os.path.join(spark.conf.get("spark.checkpoint.dir"), "build-" + uuid.uuid4().hex)
    build.build_trip_models(spark, sf0001, wh)
    report = checks.staging_quality_report_job(spark, sf0001, staged=wh)
    assert_matches_sql(report, duck(sf0001), checks.STAGING_QUALITY_REPORT_SQL)
    stored = read_published(spark, wh, "staging_test_results")
    rows_equal(stored.collect(), report.collect())
