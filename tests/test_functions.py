"""Edge rows for the column expressions and operators, on small frames built here."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import expressions as E
from farebox.operators import relational as R
from farebox.operators.joins import join_known_zones, left_join_zones, orphan_rows
from farebox.operators.quality import check_accepted_values
from farebox.operators.topk import top_rows


def test_payment_description_codes(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (6,), (7,), (None,)], "p long")
    got = {r.p: r.d for r in df.select("p", E.payment_description("p").alias("d")).collect()}
    assert got == {0: "Unknown", 1: "Credit card", 5: "Unknown", 6: "Voided trip", 7: None, None: None}


def test_whole_number_from_text_and_doubles(spark):
    df = spark.createDataFrame([("1.0", 1.0), ("1", float("nan")), (None, 2.5), ("2", None)], "t string, d double")
    rows = df.select(E.whole_number("t").alias("t"), E.whole_number("d").alias("d")).collect()
    assert [(r.t, r.d) for r in rows] == [(1, 1), (1, None), (None, 3), (2, None)]
    assert [r[0] for r in df.select(E.whole_number_text("d")).collect()] == ["1", None, "3", None]


def test_rate_code_text_sentinel(spark):
    df = spark.createDataFrame([("1.0",), ("1",), ("nan",), (None,)], "r string")
    got = [r[0] for r in df.select(E.null_if_sentinel("r").cast("decimal(38,9)")).collect()]
    assert got == [decimal.Decimal("1.000000000"), decimal.Decimal("1.000000000"), None, None]


def test_surrogate_key_null_parts_differ(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(E.surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1]
    assert len(keys[0]) == 32 and keys[0] == keys[0].lower()


def test_trip_key_text(spark):
    import hashlib

    df = spark.createDataFrame([(1.0, "2019-01-01 00:00:05")], "v double, t string").select(
        "v", F.col("t").cast("timestamp").alias("t")
    )
    key = df.select(E.surrogate_key(E.whole_number("v"), E.key_part_time("t"))).first()[0]
    assert key == hashlib.md5(b"1-2019-01-01 00:00:05").hexdigest()


def test_durations_across_midnight(spark):
    df = spark.createDataFrame([("2019-01-15 23:59:00", "2019-01-16 00:01:00")], "a string, b string").select(
        F.col("a").cast("timestamp").alias("a"), F.col("b").cast("timestamp").alias("b")
    )
    r = df.select(E.days_between("b", "a").alias("d"), E.hours_between("b", "a").alias("h")).first()
    assert r.d == 1 and abs(r.h - 1 / 30) < 1e-12
    assert R.filter_on_date(df, ["a", "b"], "2019-01-15").count() == 0


def test_parse_timestamp_lenient(spark):
    df = spark.createDataFrame([("2019-02-03 17:30:00",), ("2019-02-03T17:30:00",), ("2019-02-30 10:00:00",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(E.parse_timestamp("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2019, 2, 3, 17, 30)
    assert got[2:] == [None, None, None]


def test_year_3019_survives_parquet(spark, tmp_path):
    df = spark.createDataFrame([("3019-02-03 17:30:00",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    from farebox.sources.files import write_parquet_int96

    write_parquet_int96(df, str(tmp_path / "int96"))
    df.write.parquet(str(tmp_path / "plain"))
    for sub in ("int96", "plain"):
        assert spark.read.parquet(str(tmp_path / sub)).first().t == dt.datetime(3019, 2, 3, 17, 30)


def test_drop_zero_passengers_keeps_unknown(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "passenger_count long")
    assert sorted(r[0] is None and -1 or r[0] for r in R.drop_zero_passengers(df).collect()) == [-1, 1]


def test_date_range_inclusive_edges(spark):
    df = spark.createDataFrame([("2019-03-31 23:59:59",), ("2019-04-01 00:00:00",), ("2019-02-28 23:59:59",), ("2019-03-01 00:00:00",)], "t string").select(
        F.col("t").cast("timestamp").alias("t")
    )
    got = sorted(str(r.t) for r in R.filter_date_range(df, "t", "2019-03-01", "2019-03-31").collect())
    assert got == ["2019-03-01 00:00:00", "2019-03-31 23:59:59"]


def test_conform_drifted_types(spark):
    a = spark.createDataFrame([(1, "x")], "VendorID long, f string")
    b = spark.createDataFrame([(2.0, "y"), (float("nan"), "z")], "VendorID double, f string")
    schema = T.StructType([T.StructField("VendorID", T.LongType()), T.StructField("f", T.StringType())])
    got = sorted((r.VendorID or -1, r.f) for r in R.conform(a, schema).unionByName(R.conform(b, schema)).collect())
    assert got == [(-1, "z"), (1, "x"), (2, "y")]


def test_zone_joins(spark):
    # Zones and trips made up for the test: a known zone, an Unknown one, one
    # with no borough, and trips ending in each, in none, and off the map.
    zones = spark.createDataFrame(
        [(1, "Queens", "Astoria"), (2, "Unknown", "NV"), (3, None, "Nowhere")], "locationid long, borough string, zone string"
    )
    trips = spark.createDataFrame(
        [(1, 1), (1, 2), (1, None), (1, 9), (1, 3)], "pickup_locationid long, dropoff_locationid long"
    )
    assert join_known_zones(trips, R.known_zones(zones)).count() == 1
    left = left_join_zones(trips, zones)
    assert left.count() == 5
    assert left.where(F.col("dropoff_zone").isNull()).count() == 2
    orphans = orphan_rows(trips, "dropoff_locationid", zones, "locationid").collect()
    assert [r.dropoff_locationid for r in orphans] == [9]


def test_accepted_values_flags_only_outside_codes(spark):
    df = spark.createDataFrame([(0,), (5,), (7,), (7,), (None,)], "payment_type long")
    rows = check_accepted_values(df, "payment_type", range(7)).collect()
    assert [(r.payment_type, r.failures) for r in rows] == [(7, 2)]


def test_top_rows_nulls_last_and_stable(spark):
    # Made-up distances with a tie and a NULL.
    df = spark.createDataFrame([(None, "a"), (3.0, "b"), (3.0, "a"), (1.0, "c")], "d double, k string")
    got = [(r.d, r.k) for r in top_rows(df, "d", 3, tie_break=["k"]).collect()]
    assert got == [(3.0, "a"), (3.0, "b"), (1.0, "c")]
    assert "TakeOrderedAndProject" in top_rows(df, "d", 3)._jdf.queryExecution().executedPlan().toString()


def test_casts_do_not_fail_on_values_they_cannot_hold(spark):
    df = spark.createDataFrame([(float("inf"), "abc"), (1e300, "1.0")], "d double, t string")
    rows = df.select(E.whole_number("d"), E.to_decimal("d"), E.whole_number("t"), E.to_decimal("t")).collect()
    assert tuple(rows[0]) == (None, None, None, None)
    assert rows[1][0] is None and rows[1][1] is None and rows[1][2] == 1


def test_sql_over_named_frames(spark):
    from farebox.sources.warehouse import sql_over_frames

    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "2019-01"), (2, "2019-02")], "n long, source_month string")
    total = sql_over_frames(spark, "SELECT sum(n) AS s FROM {t} WHERE source_month = '2019-02'", t=df)
    assert total.first().s == 2
