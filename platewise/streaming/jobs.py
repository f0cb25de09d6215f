"""The streaming jobs. Each takes the landing folders it reads and returns its final result.

Landing folders hold Parquet files of the raw tables as they are delivered
(the manifest ``feed_files`` and the row tables), one or more files per
ingest date, arriving in ingest-date order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from platewise.functions.money import line_amount
from platewise.operators.conform import accepted_item_rows, conform_items
from platewise.operators.diagnostics import QUARANTINE_COLUMNS, item_row_flags
from platewise.operators.headers import feed_header_check
from platewise.plans.incremental import IncrementalLake
from platewise.sources.lake import checkpointed, table_exists, write_partitions
from platewise.sources.raw import ITEM_CSV_COLUMNS
from platewise.streaming.feeds import landing_stream, run_to_end

FEED_FILES_SCHEMA = StructType(
    [
        StructField("file_path", StringType(), True),
        StructField("feed", StringType(), True),
        StructField("ingest_dt", DateType(), True),
        StructField("header", StringType(), True),
    ]
)

ITEM_ROWS_SCHEMA = StructType(
    [StructField("ingest_dt", DateType(), True), StructField("file_path", StringType(), True)]
    + [StructField(c, StringType(), True) for c in ITEM_CSV_COLUMNS]
)

HEADER_CHECK_COLUMNS = [
    "file_path",
    "feed",
    "ingest_dt",
    "normalized_columns",
    "missing_columns",
    "duplicate_columns",
    "file_ok",
    "batch_accepted",
]

# A line counts toward its day only if it arrives at most this many days after it.
LATENESS_DAYS = 7


def _dates(batch: DataFrame) -> list:
    return sorted(r["ingest_dt"] for r in batch.select("ingest_dt").distinct().collect())


def _landed_check(spark: SparkSession, manifest_landing: str, dates) -> DataFrame:
    """Header checks of the files landed so far for ``dates``."""
    landed = spark.read.schema(FEED_FILES_SCHEMA).parquet(manifest_landing)
    return feed_header_check(landed.where(F.col("ingest_dt").isin(dates)))


def stream_fct_order(
    spark: SparkSession,
    source_dir: str,
    manifest_landing: str,
    root: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Maintain the order fact as files land; returns the maintained fact.

    The manifest of delivered files is the stream: each micro-batch names the
    ingest dates whose files arrived, and the incremental loader upserts those
    dates into silver and rewrites the fact partitions of every order date
    they touch, replacing changed orders rather than adding to them. Rejected
    item batches load nothing. The loader's commit log and the stream
    checkpoint make a stop and restart at any point give the same final fact.
    """
    lake = IncrementalLake(spark, source_dir, area="stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = _dates(batch)
        if dates:
            lake.load(dates)

    manifest = landing_stream(spark, manifest_landing, FEED_FILES_SCHEMA, files_per_trigger)
    run_to_end(manifest, f"{root}/_checkpoints/fct_order", handle, "stream_fct_order")
    return lake.fact()


def stream_feed_header_check(
    spark: SparkSession, manifest_landing: str, root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Check each delivered file's header as it lands; returns the checks of every file.

    An item batch's acceptance is recomputed from all files of its ingest date
    seen so far, and that date's partition of the result is replaced, so the
    flag is final once the date's last file has landed.
    """
    path = f"{root}/feed_header_check"

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = _dates(batch)
        if not dates:
            return
        files = batch.select(*FEED_FILES_SCHEMA.fieldNames())
        if table_exists(spark, path):
            seen = spark.read.parquet(path).where(F.col("ingest_dt").isin(dates))
            files = files.unionByName(seen.select(*FEED_FILES_SCHEMA.fieldNames()))
        files = checkpointed(files.dropDuplicates(["file_path"]))
        checked = feed_header_check(files).join(files.select("file_path", "header"), "file_path")
        write_partitions(checked, path, by=("ingest_dt",), dynamic=True)

    manifest = landing_stream(spark, manifest_landing, FEED_FILES_SCHEMA, files_per_trigger)
    run_to_end(manifest, f"{root}/_checkpoints/feed_header_check", handle, "stream_feed_header_check")
    return spark.read.parquet(path).select(*HEADER_CHECK_COLUMNS)


def stream_quarantine_bad_rows(
    spark: SparkSession,
    item_landing: str,
    manifest_landing: str,
    root: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Quarantine malformed raw lines as files land; returns the quarantine table.

    Rows are flagged against the headers of the files landed for their
    ingest date. Each micro-batch writes its own (ingest date, batch id)
    partitions, so a replayed batch replaces its earlier output exactly.
    """
    path = f"{root}/quarantine_order_items"

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = _dates(batch)
        if not dates:
            return
        flagged = item_row_flags(batch, _landed_check(spark, manifest_landing, dates))
        bad = flagged.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)
        write_partitions(
            bad.withColumn("batch_id", F.lit(batch_id)), path, by=("ingest_dt", "batch_id"), dynamic=True
        )

    rows = landing_stream(spark, item_landing, ITEM_ROWS_SCHEMA, files_per_trigger)
    run_to_end(rows, f"{root}/_checkpoints/quarantine", handle, "stream_quarantine_bad_rows")
    if not table_exists(spark, path):
        return spark.createDataFrame([], _quarantine_schema())
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def _quarantine_schema() -> StructType:
    fields = [StructField("ingest_dt", DateType(), True)]
    fields += [StructField(c, StringType(), True) for c in QUARANTINE_COLUMNS[1:-1]]
    fields.append(StructField("reasons", ArrayType(StringType()), True))
    return StructType(fields)


def _gross_per_day(staged: DataFrame) -> DataFrame:
    return staged.groupBy("restaurant_id", "order_date").agg(
        F.sum("lines").cast(LongType()).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("gross").cast(DoubleType()).alias("gross"),
    )


def stream_daily_location_gross(
    spark: SparkSession,
    item_landing: str,
    manifest_landing: str,
    root: str,
    files_per_trigger: int = 1,
    lateness_days: int = LATENESS_DAYS,
) -> DataFrame:
    """Daily gross per location from silver lines as they land, each day closed after the lateness bound.

    A line counts only if it arrives at most ``lateness_days`` after its order
    date. Each micro-batch stages its counted lines, pre-aggregated per
    (location, day, order), under its own batch id; then every day that the
    batch's ingest dates closed (no later line can count for it) is emitted
    to the result table, once and for good. Returns the final result: closed
    days as emitted plus the days still open at the end of the input.
    """
    staging, closed_path = f"{root}/staging", f"{root}/daily_location_gross"

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = _dates(batch)
        if not dates:
            return
        accepted = accepted_item_rows(batch, _landed_check(spark, manifest_landing, dates))
        lines = conform_items(accepted)
        counted = lines.where(
            F.col("order_date").isNotNull()
            & (F.datediff("ingest_dt", "order_date") <= lateness_days)
        )
        partial = counted.groupBy("restaurant_id", "order_date", "order_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_amount("item_price", "item_quantity")).alias("gross"),
        )
        write_partitions(partial.withColumn("batch_id", F.lit(batch_id)), staging, by=("batch_id",))
        newly_closed = (
            (F.col("order_date") > F.lit(dates[0] - _dt.timedelta(days=lateness_days + 1)))
            & (F.col("order_date") <= F.lit(dates[-1] - _dt.timedelta(days=lateness_days + 1)))
        )
        done = _gross_per_day(spark.read.parquet(staging).where(newly_closed))
        write_partitions(done, closed_path, by=("order_date",), dynamic=True)

    rows = landing_stream(spark, item_landing, ITEM_ROWS_SCHEMA, files_per_trigger)
    run_to_end(rows, f"{root}/_checkpoints/daily_location_gross", handle, "stream_daily_location_gross")
    if not table_exists(spark, staging):
        return spark.createDataFrame(
            [], "restaurant_id string, order_date date, lines bigint, orders bigint, gross double"
        )
    return _gross_per_day(spark.read.parquet(staging)).select(
        "restaurant_id", "order_date", "lines", "orders", "gross"
    )
