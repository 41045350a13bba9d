"""Loading jobs against DuckDB SQL stating their results, plus reruns, pruning and refusals."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.plans import loading, reports
from farebox.sources import tables
from farebox.sources.warehouse import ContractViolation
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    ("ingest_month_csv", loading.ingest_month_csv_job, loading.INGEST_MONTH_CSV_SQL),
    ("clean_and_load_database", loading.clean_and_load_database_job, loading.CLEAN_AND_LOAD_DATABASE_SQL),
    ("conform_register_green", loading.conform_register_green_job, loading.CONFORM_REGISTER_GREEN_SQL),
    ("conform_register_yellow", loading.conform_register_yellow_job, loading.CONFORM_REGISTER_YELLOW_SQL),
    ("conform_register_fhv", loading.conform_register_fhv_job, loading.CONFORM_REGISTER_FHV_SQL),
    ("backfill_months", loading.backfill_months_job, loading.BACKFILL_MONTHS_SQL),
    ("load_warehouse_months", loading.load_warehouse_months_job, loading.LOAD_WAREHOUSE_MONTHS_SQL),
    ("load_zone_seed", loading.load_zone_seed_job, loading.LOAD_ZONE_SEED_SQL),
    ("load_with_required_fields", loading.load_with_required_fields_job, loading.LOAD_WITH_REQUIRED_FIELDS_SQL),
    ("append_month_table", loading.append_month_table_job, loading.APPEND_MONTH_TABLE_SQL),
    ("partition_yellow_by_day", loading.partition_yellow_by_day_job, loading.PARTITION_YELLOW_BY_DAY_SQL),
    ("cluster_fhv_by_base", loading.cluster_fhv_by_base_job, loading.CLUSTER_FHV_BY_BASE_SQL),
    ("daily_pickups_in_range", loading.daily_pickups_in_range_job, loading.DAILY_PICKUPS_IN_RANGE_SQL),
    ("fhv_bases_in_range", loading.fhv_bases_in_range_job, reports.FHV_BASES_IN_RANGE_SQL),
    ("ingest_parquet_to_database", loading.ingest_parquet_to_database_job, loading.INGEST_PARQUET_TO_DATABASE_SQL),
    ("fhv_base_count", loading.fhv_base_count_job, loading.FHV_BASE_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_loading_matches_sql(spark, request, scale, name, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), duck(root), sql)


def _scratch(spark, name):
    """A new folder path below the session's storage root."""
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{name}-{uuid.uuid4().hex}")


def test_backfill_rerun_changes_nothing(spark, sf0001):
    lake = _scratch(spark, "backfill")
    first = loading.backfill_months_job(spark, sf0001, lake=lake).collect()
    loading.backfill_months_job(spark, sf0001, months=["2019-01"], lake=lake)
    again = loading.backfill_months_job(spark, sf0001, lake=lake).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_warehouse_reload_keeps_other_months(spark, sf0001):
    base = _scratch(spark, "warehouse")
    lake, wh = f"{base}/lake", f"{base}/wh"
    first = loading.load_warehouse_months_job(spark, sf0001, months=["2019-02", "2019-03"], lake=lake, warehouse=wh).collect()
    loading.load_warehouse_months_job(spark, sf0001, months=["2019-03"], lake=lake, warehouse=wh)
    table = spark.read.parquet(wh).groupBy("source_month").count().collect()
    assert {r.source_month: r["count"] for r in table} == {r.source_month: r.rows for r in first}


def test_required_field_refusal_leaves_table(spark, sf0001):
    path = _scratch(spark, "required")
    before = loading.load_with_required_fields_job(spark, sf0001, path=path).count()
    with pytest.raises(ContractViolation) as err:
        loading.load_with_required_fields_job(spark, sf0001, required=["VendorID", "PULocationID"], path=path)
    assert err.value.nulls["VendorID"] > 0 and "PULocationID" not in err.value.nulls
    assert spark.read.parquet(path).count() == before


def test_day_partitions_are_pruned(spark, sf0001):
    table = loading.partition_yellow_by_day_job(spark, sf0001)
    plan = reports.daily_pickups(table)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    clustered = loading.cluster_fhv_by_base_job(spark, sf0001)
    bases = reports.fhv_bases_in_range(clustered, partition_column="pickup_date")
    assert "PartitionFilters: [isnotnull(pickup_date" in bases._jdf.queryExecution().executedPlan().toString()


def test_clean_and_load_reports_zero_counts(spark, sf0001):
    from farebox.sources import tables

    db = loading._database(spark, None)
    loaded, report = loading.clean_and_load(tables.yellow_csv_rows(spark, sf0001), f"{db}.trips")
    assert report["zero_before"] > 0 and report["zero_after"] == 0
    assert loaded.where(F.col("passenger_count").isNull()).count() > 0
    rows = loaded.count()
    again, _ = loading.clean_and_load(tables.yellow_csv_rows(spark, sf0001), f"{db}.trips")
    assert again.count() == rows


def test_conformed_lake_is_int96_and_partitioned(spark, sf0001):
    lake = _scratch(spark, "lake")
    loading.conform_register_green_job(spark, sf0001, lake=lake)
    months = loading.existing_months(spark, lake)
    assert "2019-01" in months
    import pyarrow.parquet as pq

    some_file = next(f for f in spark.read.parquet(lake).inputFiles())
    schema = pq.read_schema(some_file.replace("file://", ""))
    assert str(schema.field("lpep_pickup_datetime").type) == "timestamp[ns]" or "int96" in str(pq.ParquetFile(some_file.replace("file://", "")).schema).lower()


def test_promote_raw_takes_month_from_file_name(spark, odd):
    from farebox.sources import tables

    raw_dir = _scratch(spark, "raw")
    green = tables.green(spark, odd)
    for month in ("2019-01", "2020-02"):
        green.where(F.col("source_month") == month).drop("source_month").write.parquet(f"{raw_dir}/green_tripdata_{month}.parquet")
    lake = _scratch(spark, "promoted")
    landed = loading.promote_raw(spark, f"{raw_dir}/green_tripdata_*.parquet", lake, "green")
    got = {r.source_month: r["count"] for r in landed.groupBy("source_month").count().collect()}
    want = {r.source_month: r["count"] for r in green.where(F.col("source_month").isin("2019-01", "2020-02")).groupBy("source_month").count().collect()}
    assert got == want


def test_every_column_of_every_raw_file_arrives(spark, odd):
    """Later months gain a fee, have another type or case for known columns, and lie below a folder with a date."""
    folder, lake = _scratch(spark, "export_2024-05/raw"), _scratch(spark, "promoted")
    green = tables.green(spark, odd).drop("source_month").limit(20).cache()
    green.write.parquet(f"{folder}/green_tripdata_2019-01.parquet")
    later = green.withColumn("VendorID", F.col("VendorID").cast("bigint")).withColumnRenamed("trip_type", "Trip_Type")
    later.withColumn("cbd_fee", F.lit(3)).withColumn("note", F.lit("x")).write.parquet(f"{folder}/green_tripdata_2021-02.parquet")
    landed = loading.promote_raw(spark, f"{folder}/green_tripdata_*", lake, "green")
    totals = landed.groupBy("source_month").agg(F.sum("cbd_fee"), F.max("note"), F.count("VendorID"), F.count("trip_type")).orderBy("source_month").collect()
    known = green.agg(F.count("VendorID"), F.count(F.nanvl("trip_type", F.lit(None)))).first()
    assert [tuple(r) for r in totals] == [("2019-01", None, None, *known), ("2021-02", 60.0, "x", *known)]
    # A file that comes later may lack the fee, or have it as a fraction.
    green.withColumn("cbd_fee", F.lit(0.5)).write.parquet(f"{folder}/later/green_tripdata_2021-03.parquet")
    landed = loading.promote_raw(spark, f"{folder}/later/*", lake, "green")
    assert landed.count() == 60 and landed.agg(F.sum("cbd_fee")).first()[0] == 70.0


def test_external_table_gains_new_columns(spark):
    from farebox.session import unique_name

    path, name = _scratch(spark, "external"), unique_name("external")
    spark.range(2).toDF("n").write.parquet(path)
    loading.create_external_table(spark, name, path, schema=spark.range(0).toDF("n").schema)
    wider = spark.range(2).selectExpr("id AS n", "'x' AS extra")
    wider.write.mode("append").parquet(path)
    assert loading.create_external_table(spark, name, path, schema=wider.schema).where("extra = 'x'").count() == 2


def test_ingest_monthly_csv_files(spark, odd):
    from farebox.sources import tables

    src = _scratch(spark, "csv")
    rows = tables.yellow_csv_rows(spark, odd)
    for month in ("2019-02", "2020-03"):
        (rows.where(F.col("source_month") == month).drop("source_month")
         .write.option("header", "true").option("compression", "gzip").csv(f"{src}/yellow_tripdata_{month}.csv.gz"))
    lake = _scratch(spark, "csv-lake")
    landed = loading.ingest_csv_files(spark, [f"{src}/yellow_tripdata_2019-02.csv.gz", f"{src}/yellow_tripdata_2020-03.csv.gz"], lake)
    expected = loading.type_yellow_csv(rows.where(F.col("source_month").isin("2019-02", "2020-03")))
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    assert loading.existing_months(spark, lake) == {"2019-02", "2020-03"}


def test_clustered_files_sorted_by_base(spark, sf0001):
    import pyarrow.parquet as pq

    table = loading.cluster_fhv_by_base_job(spark, sf0001)
    for path in table.inputFiles():
        values = pq.read_table(path.replace("file://", "").replace("file:", ""), columns=["Affiliated_base_number"]).column(0).to_pylist()
        present = [v for v in values if v is not None]
        assert present == sorted(present)


def test_range_questions_reuse_a_built_table(spark, sf0001):
    path = _scratch(spark, "by-day")
    loading.partition_yellow_by_day_job(spark, sf0001, path=path)
    reused = loading.daily_pickups_in_range_job(spark, sf0001, table=path)
    assert_matches_sql(reused, duck(sf0001), loading.DAILY_PICKUPS_IN_RANGE_SQL)
    clustered = _scratch(spark, "clustered")
    loading.cluster_fhv_by_base_job(spark, sf0001, path=clustered)
    bases = loading.fhv_bases_in_range_job(spark, sf0001, table=clustered)
    assert_matches_sql(bases, duck(sf0001), reports.FHV_BASES_IN_RANGE_SQL)


def test_backfill_month_by_month_in_any_order(spark, odd):
    from farebox.sources import tables

    months = sorted(r[0] for r in tables.yellow(spark, odd).select("source_month").distinct().collect())
    at_once = loading.backfill_months_job(spark, odd, lake=_scratch(spark, "all"))
    lake = _scratch(spark, "each")
    for month in reversed(months[:6]):
        loading.backfill_months_job(spark, odd, months=[month], lake=lake)
    loading.backfill_months_job(spark, odd, months=months[6:], lake=lake)
    one_by_one = spark.read.parquet(lake).select(*at_once.columns)
    assert at_once.exceptAll(one_by_one).count() == 0 and one_by_one.exceptAll(at_once).count() == 0


def test_external_table_sees_months_landed_later(spark, odd):
    from farebox.session import unique_name

    lake, table = _scratch(spark, "ext"), unique_name("green_external")
    first = loading.conform_register_green_job(spark, odd, lake=lake, table=table).count()
    from farebox.sources import tables

    # A made-up later month: January's rows relabelled as a month not yet landed.
    extra = tables.green(spark, odd).where("source_month = '2019-01'").withColumn("source_month", F.lit("2031-01"))
    loading.land(loading.conform_service(extra, "green"), lake)
    again = loading.create_external_table(spark, table, lake, partitioned=True)
    assert again.count() == first + extra.count()


def test_database_load_appends_in_bounded_batches(spark, odd):
    import pyarrow.parquet as pq

    from farebox.sources import tables
    from farebox.sources.warehouse import load_database_table

    db = loading._database(spark, None)
    rows = tables.yellow(spark, odd).where(F.col("source_month") == "2019-01")
    loaded = load_database_table(rows, f"{db}.yellow_taxi_2019_01", batch_size=50)
    assert loaded.count() == rows.count()
    for path in loaded.inputFiles():
        assert pq.ParquetFile(path.replace("file://", "").replace("file:", "")).metadata.num_rows <= 50
    again = load_database_table(rows, f"{db}.yellow_taxi_2019_01", batch_size=50)
    assert again.count() == rows.count()


def test_services_share_a_lake(spark, odd):
    from farebox.schemas import CONFORMED
    from farebox.session import run_dir, unique_name

    lake = run_dir(spark, "shared-lake")
    for service in ("green", "yellow", "fhv"):
        raw = tables.read_table(spark, odd, f"{service}_trips")
        expected = loading.conform_service(raw, service)
        for load in (lambda: loading.conform_and_register(raw, service, lake, unique_name(service)), lambda: loading.backfill(raw, service, lake)):
            landed = load()
            landed = landed.select(expected.columns)
            assert set(CONFORMED[service].fieldNames()) <= set(landed.columns)
            assert landed.exceptAll(expected).isEmpty() and expected.exceptAll(landed).isEmpty()


def test_absent_months_load_nothing(spark, odd):
    from farebox.session import run_dir

    lake, warehouse = run_dir(spark, "month-lake"), run_dir(spark, "month-warehouse")
    rows = loading.backfill(tables.yellow(spark, odd), "yellow", lake, months=["1999-01"])
    assert rows.count() == 0
    assert loading.load_warehouse(rows, warehouse, ["1999-01"]).count() == 0


def test_small_months_are_one_file(spark, odd):
    from farebox.session import run_dir

    lake = run_dir(spark, "few-files")
    loading.backfill(tables.yellow(spark, odd).repartition(16), "yellow", lake)
    files = spark.read.parquet(lake).select("source_month", "_metadata.file_path").distinct().groupBy("source_month").count()
    assert files.where("count > 1").isEmpty()


def test_csv_columns_are_matched_by_name(spark):
    """Two files made up for the test, with their columns in different orders."""
    folder = _scratch(spark, "orders")
    one = spark.createDataFrame([("1", "7.5")], "VendorID string, total_amount string")
    one.write.csv(f"{folder}/yellow_tripdata_2019-01.csv", header=True)
    one.select("total_amount", "VendorID").write.csv(f"{folder}/yellow_tripdata_2019-02.csv", header=True)
    landed = loading.ingest_csv_files(spark, f"{folder}/*", _scratch(spark, "orders-lake"))
    rows = sorted(landed.select("source_month", "VendorID", "total_amount", "fare_amount").collect())
    assert [tuple(r) for r in rows] == [("2019-01", 1, 7.5, None), ("2019-02", 1, 7.5, None)]


def test_csv_columns_that_later_months_gain_are_read(spark):
    """A long narrow file and a short wide one, made up for the test."""
    folder = _scratch(spark, "widths")
    narrow = spark.createDataFrame([("1", "7.5")] * 50, "VendorID string, total_amount string")
    narrow.coalesce(1).write.csv(f"{folder}/yellow_tripdata_2019-01.csv", header=True)
    wide = spark.createDataFrame([("2", "8.5", "2.5")], "VendorID string, total_amount string, congestion_surcharge string")
    wide.coalesce(1).write.csv(f"{folder}/yellow_tripdata_2019-02.csv", header=True)
    landed = loading.ingest_csv_files(spark, f"{folder}/*", _scratch(spark, "widths-lake"))
    rows = landed.select("source_month", "VendorID", "total_amount", "congestion_surcharge").distinct().collect()
    assert sorted(map(tuple, rows)) == [("2019-01", 1, 7.5, None), ("2019-02", 2, 8.5, 2.5)]


def test_raw_files_are_regrouped_by_service(spark, odd):
    from farebox.sources import tables
    from farebox.sources.warehouse import new_database

    raw, database = _scratch(spark, "mixed"), new_database(spark, "regrouped")
    counts = {}
    for service in ("green", "yellow", "fhv"):
        rows = tables.read_table(spark, odd, f"{service}_trips")
        for month in ("2019-01", "2020-02"):
            month_rows = rows.where(F.col("source_month") == month).drop("source_month")
            month_rows.write.parquet(f"{raw}/{service}_tripdata_{month}.parquet")
            counts[service, month] = month_rows.count()
    got = loading.regroup_raw_files(spark, raw, _scratch(spark, "regrouped"), database)
    assert {(r.service, r.source_month): r["count"] for r in got.groupBy("service", "source_month").count().collect()} == {k: n for k, n in counts.items() if n}
    assert "tpep_pickup_datetime" in spark.table(f"{database}.yellow_tripdata").columns
