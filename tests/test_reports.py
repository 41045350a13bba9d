"""Reports and data tests against DuckDB SQL stating their results."""

from __future__ import annotations

import pytest

from farebox.plans import checks, reports
from tests.compare import assert_matches_sql, rows_equal
from tests.conftest import duck

CASES = [
    ("same_day_trips", reports.same_day_trips_job, reports.SAME_DAY_TRIPS_SQL),
    ("trips_by_passengers", reports.trips_by_passengers_job, reports.TRIPS_BY_PASSENGERS_SQL),
    ("left_join_zones", reports.left_join_zones_job, reports.LEFT_JOIN_ZONES_SQL),
    ("fhv_trip_count", reports.fhv_trip_count_job, reports.FHV_TRIP_COUNT_SQL),
    ("fhv_unlocated_count", reports.fhv_unlocated_count_job, reports.FHV_UNLOCATED_COUNT_SQL),
    ("fhv_trips_on_day", reports.fhv_trips_on_day_job, reports.FHV_TRIPS_ON_DAY_SQL),
    ("fhv_trip_durations", reports.fhv_trip_durations_job, reports.FHV_TRIP_DURATIONS_SQL),
    ("fhv_longest_duration", reports.fhv_longest_duration_job, reports.FHV_LONGEST_DURATION_SQL),
    ("fhv_base_monthly_trips", reports.fhv_base_monthly_trips_job, reports.FHV_BASE_MONTHLY_TRIPS_SQL),
    ("fact_trip_count", reports.fact_trip_count_job, reports.FACT_TRIP_COUNT_SQL),
    ("service_share", reports.service_share_job, reports.SERVICE_SHARE_SQL),
    ("fhv_fact_count", reports.fhv_fact_count_job, reports.FHV_FACT_COUNT_SQL),
    ("fhv_busiest_month", reports.fhv_busiest_month_job, reports.FHV_BUSIEST_MONTH_SQL),
    ("zone_pair_trip_counts", reports.zone_pair_trip_counts_job, reports.ZONE_PAIR_TRIP_COUNTS_SQL),
    ("monthly_service_counts", reports.monthly_service_counts_job, reports.MONTHLY_SERVICE_COUNTS_SQL),
    ("duplicate_trip_keys", reports.duplicate_trip_keys_job, reports.DUPLICATE_TRIP_KEYS_SQL),
    ("stray_month_rows", reports.stray_month_rows_job, reports.STRAY_MONTH_ROWS_SQL),
    ("check_null_vendor_rows", checks.check_null_vendor_rows_job, checks.NULL_VENDOR_ROWS_SQL),
    ("orphan_location_trips", checks.orphan_location_trips_job, checks.ORPHAN_LOCATION_TRIPS_SQL),
    ("check_unique_trip_id", checks.check_unique_trip_id_job, checks.UNIQUE_TRIP_ID_SQL),
    ("check_location_relationship", checks.check_location_relationship_job, checks.LOCATION_RELATIONSHIP_SQL),
    ("check_accepted_payment_types", checks.check_accepted_payment_types_job, checks.ACCEPTED_PAYMENT_TYPES_SQL),
    ("staging_quality_report", checks.staging_quality_report_job, checks.STAGING_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), duck(root), sql)


# Top-k reports: rows at tied ranks are open, so compare the ranked values only.
TOPK = [
    ("longest_trips", reports.longest_trips_job, reports.LONGEST_TRIPS_SQL, "trip_distance"),
    ("top_tips_from_zone", reports.top_tips_from_zone_job, reports.TOP_TIPS_FROM_ZONE_SQL, "tip_amount"),
    ("fhv_top_pickup_zones", reports.fhv_top_pickup_zones_job, reports.FHV_TOP_PICKUP_ZONES_SQL, "trips"),
]


@pytest.mark.parametrize("name,job,sql,ranked", TOPK, ids=[c[0] for c in TOPK])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_topk_values_match_sql(spark, request, scale, name, job, sql, ranked):
    root = request.getfixturevalue(scale)
    df = job(spark, root)
    expected = duck(root).sql(f"SELECT {ranked} FROM ({sql})").fetchall()
    assert len(expected) > 0
    rows_equal(df.select(ranked).collect(), expected)


def test_column_types(spark, sf0001):
    rows = {(r.model, r.column_name): (r.actual_type, r.passed) for r in checks.check_column_types_job(spark, sf0001).collect()}
    assert rows[("stg_green_tripdata", "vendorid")] == ("BIGINT", True)
    assert rows[("stg_yellow_tripdata", "ratecodeid")] == ("DECIMAL(38,9)", True)
    assert rows[("stg_green_tripdata", "pickup_datetime")] == ("TIMESTAMP", True)
    assert all(passed for _, passed in rows.values())


def test_type_check_missing_column_passes_unless_strict(spark):
    from pyspark.sql import types as T

    from farebox.operators.quality import check_type_in

    schema = T.StructType([T.StructField("a", T.IntegerType())])
    assert check_type_in(schema, "missing", ["integer"]) == (None, True)
    assert check_type_in(schema, "missing", ["integer"], strict=True) == (None, False)
    assert check_type_in(schema, "A", ["numeric", "INTEGER"]) == ("INT", True)
    assert check_type_in(schema, "a", ["string"]) == ("INT", False)


def test_approximate_counts_within_error(spark, sf001, odd):
    for root in (sf001, odd):
        exact = duck(root).sql(
            "SELECT count(DISTINCT Affiliated_base_number) FROM fhv_trips"
        ).fetchall()[0][0]
        approx = reports.approx_fhv_base_count_job(spark, root).first().bases
        assert abs(approx - exact) <= 0.05 * exact


def test_approx_pickups_by_base_month(spark, sf001):
    con = duck(sf001)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in con.sql(
            "SELECT dispatching_base_num, date_trunc('month', pickup_datetime), count(DISTINCT PUlocationID),"
            " count(epoch(dropOff_datetime) - epoch(pickup_datetime)) FROM fhv_trips GROUP BY 1, 2"
        ).fetchall()
    }
    got = reports.approx_pickups_by_base_month_job(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        zones, n = exact[(r.dispatching_base_num, r.pickup_month)]
        assert r.zones == zones
        assert (r.median_minutes is None) == (n == 0)


def test_preview_rows_are_distinct_staged_rows(spark, odd):
    from farebox.plans import models
    from farebox.sources import tables

    preview = reports.preview_rows_job(spark, odd, n=100)
    staged = models.stage_green(tables.green(spark, odd)).select(*preview.columns)
    assert preview.count() == 100
    assert preview.distinct().count() == 100
    assert preview.exceptAll(staged).count() == 0
    small = reports.preview_rows_job(spark, odd, n=10**9)
    assert small.count() == staged.count()


def test_approx_median_rank_within_one_percent(spark, sf001):
    import bisect

    con = duck(sf001)
    groups = {}
    for base, month, minutes in con.sql(
        "SELECT dispatching_base_num, date_trunc('month', pickup_datetime), "
        "(epoch(dropOff_datetime) - epoch(pickup_datetime)) / 60.0 FROM fhv_trips WHERE dropOff_datetime IS NOT NULL"
    ).fetchall():
        groups.setdefault((base, month), []).append(minutes)
    for r in reports.approx_pickups_by_base_month_job(spark, sf001).collect():
        values = sorted(groups.get((r.dispatching_base_num, r.pickup_month), []))
        if not values:
            assert r.median_minutes is None
            continue
        n = len(values)
        lo = bisect.bisect_left(values, r.median_minutes - 1e-9) + 1
        hi = bisect.bisect_right(values, r.median_minutes + 1e-9)
        assert lo <= hi, "estimate is not one of the group's values"
        middle = (n + 1) / 2
        distance = 0 if lo <= middle <= hi else min(abs(lo - middle), abs(hi - middle))
        assert distance <= max(1.0, 0.01 * n), (r, n, lo, hi)
