"""Trip files of single bases, and reach over spans of months against exact counts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.plans import fhv_bases, loading
from farebox.sources import tables
from farebox.sources.versions import published
from tests.compare import assert_matches_sql, rows_equal
from tests.conftest import duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_trip_file_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_matches_sql(fhv_bases.base_trip_file_job(spark, root), duck(root), fhv_bases.BASE_TRIP_FILE_SQL)


def test_trip_file_reads_few_rows(spark, sf0001):
    """Of a base that only some days have, other days' files are skipped."""
    table = loading.cluster_fhv_by_base(tables.fhv(spark, sf0001), os.path.join(spark.conf.get("spark.checkpoint.dir"), uuid.uuid4().hex))
    base = table.groupBy("Affiliated_base_number").count().where("count = 1 AND length(Affiliated_base_number) > 0").first()[0]
    found = table.where(F.col("Affiliated_base_number").isin([base]))
    assert len(found.collect()) == 1
    read = found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    assert read < table.count() / 10
    both = fhv_bases.base_trip_file(table, tables.zones(spark, sf0001), [base, base, "none", "B70390"])
    one = [fhv_bases.base_trip_file(table, tables.zones(spark, sf0001), [b]).collect() for b in (base, "B70390")]
    rows_equal(both.collect(), one[0] + one[1])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reach_is_close_to_exact_counts(spark, request, scale):
    root = request.getfixturevalue(scale)
    exact = {row[:2]: row[2:] for row in duck(root).sql(fhv_bases.EXACT_REACH_SQL).fetchall()}
    got = {(r.first_month, r.last_month): (r.bases, r.routes) for r in fhv_bases.reach_over_months_job(spark, root).collect()}
    assert got.keys() == exact.keys()
    errors = sorted(abs(a - b) / b for span in exact for a, b in zip(got[span], exact[span], strict=True))
    assert errors[-1] < 0.05


def test_a_month_delivered_again_replaces_its_own_summary(spark, sf0001):
    warehouse = os.path.join(spark.conf.get("spark.checkpoint.dir"), uuid.uuid4().hex)
    before = fhv_bases.reach_over_months_job(spark, sf0001, warehouse).collect()
    old = published(spark, warehouse)
    fhv_bases.summarize_months(tables.fhv(spark, sf0001).where("source_month = '2019-03'"), warehouse)
    new = published(spark, warehouse)
    assert [part for part in new if new[part] != old[part]] == ["fhv_month_summaries/source_month=2019-03"]
    rows_equal(fhv_bases.reach_over_months(spark, warehouse).collect(), before)
