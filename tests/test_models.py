"""Models against DuckDB SQL stating their results, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans import models
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    ("stage_green", models.stage_green_job, models.STAGE_GREEN_SQL),
    ("stage_yellow", models.stage_yellow_job, models.STAGE_YELLOW_SQL),
    ("stage_fhv", models.stage_fhv_job, models.STAGE_FHV_SQL),
    ("dim_zones", models.dim_zones_job, models.DIM_ZONES_SQL),
    ("fact_trips", models.fact_trips_job, models.FACT_TRIPS_SQL),
    ("fact_fhv_trips", models.fact_fhv_trips_job, models.FACT_FHV_TRIPS_SQL),
    ("monthly_zone_revenue", models.monthly_zone_revenue_job, models.MONTHLY_ZONE_REVENUE_SQL),
    ("monthly_location_revenue", models.monthly_location_revenue_job, models.MONTHLY_LOCATION_REVENUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_model_matches_sql(spark, request, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), duck(root), sql)


def test_trip_id_unique_and_mart_totals(spark, odd):
    wh = spark.conf.get("spark.checkpoint.dir") + "/models-law"
    fact = models.fact_trips_job(spark, odd, wh)
    staged = models.stage_green_job(spark, odd, wh)
    assert staged.count() == staged.select("trip_id").distinct().count()
    mart = models.monthly_zone_revenue(fact)
    f = fact.agg(F.sum("total_amount"), F.count(F.lit(1))).first()
    m = mart.agg(F.sum("revenue_monthly_total_amount"), F.sum("total_monthly_trips")).first()
    assert f[0] == m[0] and f[1] == m[1]


def test_dedup_keeps_earliest_dropoff(spark):
    from farebox.operators.dedup import dedup_by_key

    rows = [(1, "a", 3, "x"), (1, "a", 2, "y"), (1, "a", None, "z"), (2, "b", None, "w")]
    df = spark.createDataFrame(rows, "k long, p string, d long, v string")
    out = sorted(dedup_by_key(df, ["k", "p"], ["d"]).collect())
    assert [tuple(r) for r in out] == [(1, "a", 2, "y"), (2, "b", None, "w")]
    # The surviving row does not depend on how the input is partitioned.
    again = sorted(dedup_by_key(df.repartition(3), ["k", "p"], ["d"]).collect())
    assert out == again


def test_dedup_limits_rows_before_the_shuffle(spark, sf0001):
    from farebox.sources import tables

    plan = models.stage_green(tables.green(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # No Python evaluation anywhere in the staging plan.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_zone_dimension_is_broadcast(spark, sf0001):
    from farebox.sources import tables

    fact = models.fact_trips(
        models.stage_green(tables.green(spark, sf0001)),
        models.stage_yellow(tables.yellow(spark, sf0001)),
        models.dim_zones(tables.zones(spark, sf0001)),
    )
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
