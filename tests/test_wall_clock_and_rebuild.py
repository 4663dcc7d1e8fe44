"""Times without zone don't shift with the session's zone; jobs see a replaced export."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplystar.functions.calendar import start_of_hour, wall_micros
from supplystar.jobs import quality, reports, warehouse
from supplystar.plans.staging import STAGING_SCHEMA
from supplystar.quality.details import render
from supplystar.sources import extract


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_times_on_the_day_clocks_change(spark, new_york):
    rows = [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 2, 30, 5, 250))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    row = df.select(
        (wall_micros(F.col("b")) - wall_micros(F.col("a"))).alias("gap"),
        start_of_hour(F.col("b")).alias("hour"),
        render(F.col("b"), T.TimestampNTZType()).alias("text"),
    ).first()
    assert tuple(row) == (3_605_000_250, dt.datetime(2024, 3, 10, 2), "2024-03-10 02:30:05")


def test_reports_follow_a_replaced_export(spark, data_root, tmp_path):
    path, folder = tmp_path / "order_lines.parquet", f"file://{tmp_path}"
    shutil.copy(f"{data_root}/sf0.001/order_lines.parquet", path)
    before = sum(r["items"] for r in reports.profit_by_discount_rate(spark, folder).collect())
    path.unlink()
    shutil.copy(f"{data_root}/odd/order_lines.parquet", path)
    spark.catalog.refreshByPath(folder)
    assert sum(r["items"] for r in reports.profit_by_discount_rate(spark, folder).collect()) > before


def test_one_impossible_date_fails_the_typed_table(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/order_lines.parquet")
    # made-up fault: a day that doesn't exist
    raw.withColumn("order_date", F.lit("2/30/2024 1:00")).write.parquet(f"{tmp_path}/order_lines.parquet")
    with pytest.raises(Exception, match="cannot convert"):
        warehouse.retype_staging_job(spark, str(tmp_path)).count()


def test_staging_gate_reports_stored_results(spark, data_root):
    verdict = quality.validate_staging(spark, f"{data_root}/sf0.001").collect()
    checks = quality.validate_suite(spark, f"{data_root}/sf0.001").collect()
    assert [(v["checks"], v["failed"]) for v in verdict] == [(len(checks), sum(not c["success"] for c in checks))]


def test_merging_a_record_without_item_id_twice(spark):
    schema = T.StructType([*STAGING_SCHEMA.fields, T.StructField("source_file", T.StringType()), T.StructField("source_line", T.LongType())])
    record = tuple({"order_status": "NEW", "source_file": "a.csv", "source_line": 2}.get(f.name) for f in schema.fields)
    parsed = spark.createDataFrame([record], schema)
    once = extract.upsert_staging(spark.createDataFrame([], STAGING_SCHEMA), parsed)
    assert once.count() == 1 and extract.upsert_staging(once, parsed).count() == 1
