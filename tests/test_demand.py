"""Demand, revenue and loss questions against DuckDB SQL, and on a stored build."""

from __future__ import annotations

import uuid

import pytest

from farebox.plans import build, checks, demand, reports
from farebox.session import run_dir
from farebox.sources.warehouse import new_database
from tests.compare import assert_matches_sql, rows_equal
from tests.conftest import duck

CASES = [
    ("fhv_base_share_by_borough", demand.fhv_base_share_by_borough_job, demand.FHV_BASE_SHARE_BY_BOROUGH_SQL),
    ("green_trip_type_mix", demand.green_trip_type_mix_job, demand.GREEN_TRIP_TYPE_MIX_SQL),
    ("revenue_change_on_year", demand.revenue_change_on_year_job, demand.REVENUE_CHANGE_ON_YEAR_SQL),
    ("trip_loss_by_stage", demand.trip_loss_by_stage_job, demand.TRIP_LOSS_BY_STAGE_SQL),
    ("zone_demand_by_service", demand.zone_demand_by_service_job, demand.ZONE_DEMAND_BY_SERVICE_SQL),
    ("zone_hourly_balance", demand.zone_hourly_balance_job, demand.ZONE_HOURLY_BALANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), duck(root), sql)


def test_questions_read_stored_models(spark, odd):
    warehouse, database = run_dir(spark, f"built-{uuid.uuid4().hex}"), new_database(spark, "built")
    for _ in range(2):  # a rerun replaces the tables
        build.build_trip_models(spark, odd, warehouse, database=database)
    assert {"fact_trips", "fact_fhv_trips", "dim_zones", "stg_green_tripdata"} <= {t.name for t in spark.catalog.listTables(database)}
    for job in (reports.fact_trip_count_job, reports.zone_pair_trip_counts_job, reports.monthly_service_counts_job, demand.zone_hourly_balance_job):
        stored = job(spark, odd, warehouse=warehouse)
        assert all(f.startswith(warehouse.removeprefix("file:")) or warehouse in f for f in stored.inputFiles())
        rows_equal(stored.collect(), job(spark, odd).collect())
    unique = checks.check_unique_trip_id_job(spark, odd, staged=warehouse)
    rows_equal(unique.collect(), checks.check_unique_trip_id_job(spark, odd).collect())
