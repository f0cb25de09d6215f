"""The raw inputs, stored as Parquet tables in one folder.

``order_item_rows`` and ``order_option_rows`` hold one row per CSV data line of
the two bronze feeds (text exactly as delivered, under the normalised header,
with ``ingest_dt`` and ``file_path`` of the file it came from). ``feed_files``
is the manifest of delivered files with their raw header lines. The other
tables are small lookup data: the shipped calendar, the holiday list and
stored expectation suites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ITEM_ROWS = "order_item_rows"
OPTION_ROWS = "order_option_rows"
FEED_FILES = "feed_files"
CALENDAR_DAYS = "calendar_days"
HOLIDAY_DATES = "holiday_dates"
QUALITY_SUITES = "quality_suites"

RAW_TABLES = (ITEM_ROWS, OPTION_ROWS, FEED_FILES, CALENDAR_DAYS, HOLIDAY_DATES, QUALITY_SUITES)

# The thirteen CSV columns of a delivered order line and the six of an option.
ITEM_CSV_COLUMNS = [
    "order_id",
    "lineitem_id",
    "restaurant_id",
    "user_id",
    "creation_time_utc",
    "item_price",
    "item_quantity",
    "is_loyalty_member",
    "is_loyalty",
    "item_category",
    "item_name",
    "app_name",
    "currency",
]
OPTION_CSV_COLUMNS = [
    "order_id",
    "lineitem_id",
    "option_price",
    "option_quantity",
    "option_name",
    "option_group_name",
]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table of ``source_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(source_dir, name))
