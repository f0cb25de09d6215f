"""Delivered CSV files round-trip into the raw row shape, whatever their header layout."""

import datetime as dt

from pyspark.sql import functions as F

from platewise.plans import jobs
from platewise.sources import csv_feed
from platewise.sources.raw import ITEM_CSV_COLUMNS, OPTION_CSV_COLUMNS
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


def test_round_trip_of_recent_batches(spark, tmp_path):
    source = data_dir("sf0.001")
    tables = jobs.OrderTables(spark, source)
    recent = F.col("ingest_dt") >= F.lit(dt.date(2024, 12, 1))
    root = str(tmp_path / "bronze")
    for feed, rows, cols in (
        ("order_items", tables.item_rows.where(recent), ITEM_CSV_COLUMNS),
        ("order_item_options", tables.option_rows.where(recent), OPTION_CSV_COLUMNS),
    ):
        manifest = csv_feed.write_batch(rows, tables.feed_files.where(recent), root, feed)
        back = csv_feed.read_batch(spark, root, feed, manifest)
        assert_same_rows(spark_rows(back.select("ingest_dt", *cols)), spark_rows(rows.select("ingest_dt", *cols)))


def test_missing_feed_is_typed_empty(spark, tmp_path):
    manifest = spark.createDataFrame([], "file_path string, feed string, ingest_dt date, header string")
    empty = csv_feed.read_optional_batch(spark, str(tmp_path), "order_item_options", manifest)
    assert empty.count() == 0 and "option_price" in empty.columns
