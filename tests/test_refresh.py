"""Stored tables that change all at once: refreshed months, tested builds and replaced tables."""

from __future__ import annotations

import hashlib
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farebox.plans import models, publishing, refresh
from farebox.session import unique_name
from farebox.sources import tables
from farebox.sources.versions import published, read_published, replace_table
from farebox.sources.warehouse import materialize
from tests.compare import rows_equal


@pytest.fixture
def warehouse(spark):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), "refresh-" + uuid.uuid4().hex)


def full_build(spark, root, green, yellow):
    return models.monthly_zone_revenue(models.fact_trips(models.stage_green(green), models.stage_yellow(yellow), models.dim_zones(tables.zones(spark, root))))


def test_each_delivery_leaves_what_a_full_build_gives(spark, odd, warehouse):
    green, yellow, zones = tables.green(spark, odd), tables.yellow(spark, odd), tables.zones(spark, odd)
    of = F.col("source_month").isin
    first = refresh.refresh_revenue(spark, warehouse, zones, {"green": green.where(of("2019-01", "2019-02")), "yellow": yellow.where(of("2019-01"))})
    rows_equal(first.collect(), full_build(spark, odd, green.where(of("2019-01", "2019-02")), yellow.where(of("2019-01"))).collect())
    # The month comes again without its trips after the tenth, and shares some pickup times with another file.
    corrected = green.where(of("2019-02")).where(F.dayofmonth("lpep_pickup_datetime") <= 10)
    moved = green.where(of("2019-01")).limit(20).withColumn("source_month", F.lit("2019-02")).withColumn("total_amount", F.lit(-1.0))
    again = refresh.refresh_revenue(spark, warehouse, zones, {"green": corrected.unionByName(moved)})
    held = green.where(of("2019-01")).unionByName(corrected).unionByName(moved)
    rows_equal(again.collect(), full_build(spark, odd, held, yellow.where(of("2019-01"))).collect())
    rows_equal(read_published(spark, warehouse, refresh.MART).drop("pickup_month").select(*again.columns).collect(), again.collect())
    # A delivery without rows takes the month away.
    last = refresh.refresh_revenue(spark, warehouse, zones, {"green": green.limit(0)}, emptied=["2019-02"])
    rows_equal(last.collect(), full_build(spark, odd, green.where(of("2019-01")), yellow.where(of("2019-01"))).collect())


def test_untouched_pickup_months_are_not_written(spark, sf0001, warehouse):
    yellow, zones = tables.yellow(spark, sf0001), tables.zones(spark, sf0001)
    before = refresh.refresh_revenue(spark, warehouse, zones, {"yellow": yellow.where(F.col("source_month") < "2019-07")}).collect()
    old = published(spark, warehouse)
    march = yellow.where(F.col("source_month") == "2019-03")
    after = refresh.refresh_revenue(spark, warehouse, zones, {"yellow": march})
    rows_equal(after.collect(), before)  # the same rows delivered again change nothing
    new = published(spark, warehouse)
    months = {r[0] for r in march.select(refresh.month_name("tpep_pickup_datetime")).distinct().collect()}
    changed = {part for part in new if new[part] != old.get(part)}
    assert set(new) == set(old)
    assert {p.rsplit("=")[-1] for p in changed} == months and len(months) < len({p.rsplit("=")[-1] for p in new})


def test_a_refresh_that_fails_changes_nothing(spark, sf0001, warehouse, monkeypatch):
    green, zones = tables.green(spark, sf0001), tables.zones(spark, sf0001)
    one, two = (green.where(F.col("source_month") == m) for m in ("2019-01", "2019-02"))
    refresh.refresh_revenue(spark, warehouse, zones, {"green": one})
    before, rows = published(spark, warehouse), read_published(spark, warehouse, refresh.FACT).collect()
    with monkeypatch.context() as broken:
        broken.setattr(models, "monthly_zone_revenue", lambda fact: fact.select(F.raise_error(F.lit("stop"))))
        with pytest.raises(PySparkException):
            refresh.refresh_revenue(spark, warehouse, zones, {"green": two})
    assert published(spark, warehouse) == before
    rows_equal(read_published(spark, warehouse, refresh.FACT).collect(), rows)
    repeated = refresh.refresh_revenue(spark, warehouse, zones, {"green": two})
    rows_equal(repeated.collect(), full_build(spark, sf0001, one.unionByName(two), tables.yellow(spark, sf0001).limit(0)).collect())


def test_only_tested_builds_are_published(spark, warehouse):
    good, more = spark.range(3).selectExpr("id AS n"), spark.range(5).selectExpr("id AS n")
    tests = {"negative": F.col("n") < 0, "large": F.col("n") > 100}
    assert publishing.build_report(spark, warehouse).count() == 0
    assert publishing.publish_tested(spark, warehouse, "numbers", lambda: good, tests) == "published"
    half = spark.range(100, numPartitions=4).select(F.when(F.col("id") > 90, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("n"))
    assert publishing.publish_tested(spark, warehouse, "numbers", lambda: half, tests) == "stopped"
    assert publishing.publish_tested(spark, warehouse, "numbers", lambda: spark.range(-1, 1).selectExpr("id AS n"), tests) == "rejected"
    assert read_published(spark, warehouse, "numbers").count() == 3
    assert publishing.publish_tested(spark, warehouse, "numbers", lambda: more, tests) == "published"
    assert read_published(spark, warehouse, "numbers").count() == 5
    report = publishing.build_report(spark, warehouse).orderBy("ended").collect()
    assert [r.status for r in report] == ["published", "stopped", "rejected", "published"]
    assert report[2].detail == "negative: 1 rows"
    with pytest.raises(ZeroDivisionError):
        publishing.publish_tested(spark, warehouse, "numbers", lambda: 1 / 0, tests)


def test_tables_stay_readable_while_they_are_replaced(spark, warehouse):
    name = unique_name("replaced")
    rows = materialize(spark.range(4).toDF("n"), name)
    # The new version is computed from the old one, and fails at first.
    broken = rows.select(F.when(F.col("n") > 2, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("n")).alias("n"))
    with pytest.raises(PySparkException):
        materialize(broken, name)
    assert spark.table(name).count() == 4
    materialize(rows.where("n < 3"), name)
    assert spark.table(name).count() == 3
    assert materialize(spark.createDataFrame([("x",)], "other string"), name).first().other == "x"
    replace_table(spark.range(4).toDF("n"), warehouse, "t")
    replace_table(read_published(spark, warehouse, "t").where("n > 0"), warehouse, "t")
    assert read_published(spark, warehouse, "t").count() == 3
    with pytest.raises(LookupError):
        read_published(spark, warehouse, "none")


def test_trips_within_one_second_get_keys_of_their_own(spark, sf0001):
    one = tables.green(spark, sf0001).where("VendorID IS NOT NULL").limit(1)
    times = [F.lit(f"2019-01-01 10:00:00{fraction}").cast("timestamp") for fraction in ("", ".25", ".5")]
    trips = one.withColumn("lpep_pickup_datetime", F.explode(F.array(*times))).withColumn("VendorID", F.lit(2.0))
    expected = {hashlib.md5(f"2-2019-01-01 10:00:00{fraction}".encode()).hexdigest() for fraction in ("", ".25", ".5")}
    assert {r.trip_id for r in models.stage_green(trips).collect()} == expected
