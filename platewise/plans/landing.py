"""Jobs on a landing folder of delivered CSV files, ``<feed>/ingest_dt=YYYY-MM-DD/<name>.csv``.

Each takes the folder and, where it compares with data already loaded, the folder of raw
tables. What is read from a landing folder is stored as raw tables first, so that each
file is parsed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.headers import feed_header_check
from platewise.operators.orders import FCT_ORDER_COLUMNS
from platewise.plans.build import OrderTables
from platewise.schemas import FCT_ORDER, ITEMS_FEED, OPTIONS_FEED
from platewise.sources import csv_feed
from platewise.sources.lake import read_table, source_area, write_partitions
from platewise.sources.raw import FEED_FILES, ITEM_ROWS, OPTION_ROWS, read_raw

ROW_TABLES = {ITEMS_FEED: ITEM_ROWS, OPTIONS_FEED: OPTION_ROWS}


class LandedFiles:
    """The files of a landing folder as raw tables: their manifest and the rows of both feeds."""

    def __init__(self, spark: SparkSession, folder: str):
        area = source_area(spark, folder, "landed")
        csv_feed.delivered_files(spark, folder).write.mode("overwrite").parquet(f"{area}/{FEED_FILES}.parquet")
        self.spark, self.area = spark, area
        for feed, table in ROW_TABLES.items():
            rows = csv_feed.read_optional_batch(spark, folder, feed, self.manifest)
            rows.write.mode("overwrite").parquet(f"{area}/{table}.parquet")

    @property
    def manifest(self) -> DataFrame:
        return read_raw(self.spark, self.area, FEED_FILES)

    def rows(self, feed: str) -> DataFrame:
        return read_raw(self.spark, self.area, ROW_TABLES[feed])

    def header_check(self) -> DataFrame:
        return feed_header_check(self.manifest)

    def rejected(self) -> DataFrame:
        """Files that fail the header check, with the columns they lack or name twice."""
        return self.header_check().where("not file_ok").select("file_path", "feed", "ingest_dt", "missing_columns", "duplicate_columns")


def csv_feed_roundtrip(spark: SparkSession, folder: str, source_dir: str) -> DataFrame:
    """Compare every file of a landing folder with the rows loaded from it.

    Rows are paired one to one where all their CSV columns are equal, so repeated rows count
    as often as they occur. A file whose header names a column twice can't be read; its
    counts are NULL.
    """
    landed = LandedFiles(spark, folder)
    files = landed.manifest
    pairs = []
    for feed, columns in csv_feed.FEED_COLUMNS.items():
        read = landed.rows(feed).select("file_path", *columns, F.lit(1).alias("_read"), F.lit(0).alias("_loaded"))
        loaded = read_raw(spark, source_dir, ROW_TABLES[feed]).join(files.where(F.col("feed") == feed).select("file_path"), "file_path", "left_semi")
        both = read.unionByName(loaded.select("file_path", *columns, F.lit(0).alias("_read"), F.lit(1).alias("_loaded")))
        same = both.groupBy("file_path", *columns).agg(F.sum("_read").alias("_read"), F.sum("_loaded").alias("_loaded"))
        pairs.append(same.select("file_path", "_read", "_loaded", F.least("_read", "_loaded").alias("_matched")))
    counts = reduce(DataFrame.union, pairs).groupBy("file_path").agg(*[F.sum(c).alias(c) for c in ("_read", "_loaded", "_matched")])
    readable = csv_feed.names_differ(csv_feed.header_names(F.col("header")))

    def count(value):
        return F.when(F.col("header_ok"), F.coalesce(value, F.lit(0))).cast("bigint")

    return files.select("file_path", "feed", "ingest_dt", readable.alias("header_ok")).join(counts, "file_path", "left").select(
        "file_path",
        "feed",
        "ingest_dt",
        "header_ok",
        count(F.col("_read")).alias("rows_read"),
        count(F.col("_matched")).alias("rows_matched"),
        count(F.col("_read") - F.col("_matched")).alias("rows_not_loaded"),
        count(F.col("_loaded") - F.col("_matched")).alias("rows_not_in_file"),
    )


def fct_order_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact of all files in a landing folder, stored by dt.

    An order-items file with missing or colliding columns keeps out all lines of its ingest
    date; such an options file is left out alone. ``LandedFiles.rejected`` lists them.
    """
    landed = LandedFiles(spark, folder)
    tables = OrderTables(spark, landed.area)
    path = source_area(spark, folder, "from_csv", "fct_order")
    write_partitions(tables.fct_order.select(*FCT_ORDER_COLUMNS), path, dynamic=False)
    return read_table(spark, path, FCT_ORDER)


def landing_decisions(landed: LandedFiles, source_dir: str) -> DataFrame:
    """What becomes of each landing file: ``replaced``, ``added`` or ``refused``.

    A file is refused if its header fails the check. One refused order-items file refuses
    all of its ingest date, so that a bad file never removes good data.
    """
    loaded = read_raw(landed.spark, source_dir, FEED_FILES).select("file_path", F.lit(True).alias("_loaded"))
    decision = F.when(~F.col("batch_accepted"), "refused").when(F.col("_loaded"), "replaced").otherwise("added")
    return landed.header_check().join(loaded, "file_path", "left").select("file_path", "feed", "ingest_dt", decision.alias("decision"))


def restate_fct_order_from_landing(spark: SparkSession, folder: str, source_dir: str) -> DataFrame:
    """The order fact after corrected and late files of a landing folder took the place of what was loaded.

    Loaded files that the folder lacks, or whose landing file is refused, stay as they are.
    The restated raw tables and fact are stored beside each other; running again gives the same.
    """
    landed = LandedFiles(spark, folder)
    taken = landing_decisions(landed, source_dir).where("decision != 'refused'").select("file_path")
    area = source_area(spark, source_dir, "restated")
    for table, fresh in ((FEED_FILES, landed.manifest), (ITEM_ROWS, landed.rows(ITEMS_FEED)), (OPTION_ROWS, landed.rows(OPTIONS_FEED))):
        kept = read_raw(spark, source_dir, table).join(taken, "file_path", "left_anti")
        kept.unionByName(fresh.join(taken, "file_path", "left_semi")).write.mode("overwrite").parquet(f"{area}/{table}.parquet")
    write_partitions(OrderTables(spark, area).fct_order.select(*FCT_ORDER_COLUMNS), f"{area}/fct_order", dynamic=False)
    return read_table(spark, f"{area}/fct_order", FCT_ORDER)
