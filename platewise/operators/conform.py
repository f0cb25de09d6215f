"""Bronze text to typed silver lines and options.

Silver keeps one row per delivered CSV line (repeats included), typed under
the lenient rules of ``platewise.functions.parsing``. Lines load only from
accepted item batches; options are skipped file by file. An option carries no
time of its own, so it is dated by the earliest order date of its order's
lines, from any batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.parsing import (
    parse_decimal,
    parse_flag,
    parse_quantity,
    parse_timestamp,
    parse_timestamp_strict,
    utc_date,
)
from platewise.operators.headers import file_rules
from platewise.schemas import (
    ITEMS_FEED,
    LOYALTY_ALIAS,
    LOYALTY_COLUMN,
    OPTIONS_FEED,
    SILVER_ORDER_ITEMS,
    SILVER_ORDER_OPTIONS,
)
from pyspark.sql.types import DoubleType

SILVER_ITEM_COLUMNS = [f.name for f in SILVER_ORDER_ITEMS.fields]
SILVER_OPTION_COLUMNS = [f.name for f in SILVER_ORDER_OPTIONS.fields]


def _text(df: DataFrame, name: str):
    """A raw text column, typed as string; NULL when the frame lacks it."""
    return F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")


def loyalty_text(df: DataFrame):
    """The loyalty flag text: the full-name column when the file's header has it, else the alias."""
    full, alias = _text(df, LOYALTY_COLUMN), _text(df, LOYALTY_ALIAS)
    if "has_loyalty_column" not in df.columns:
        return F.coalesce(full, alias)
    has_full = F.col("has_loyalty_column")
    return F.when(has_full, full).when(~has_full, alias).otherwise(F.coalesce(full, alias))


def accepted_item_rows(rows: DataFrame, check: DataFrame) -> DataFrame:
    """Raw item rows of accepted batches, each tagged with its file's loyalty header."""
    rules = file_rules(check).where(F.col("feed") == ITEMS_FEED)
    rules = rules.select("file_path", "batch_accepted", "has_loyalty_column")
    return rows.join(rules, "file_path", "left").where(F.col("batch_accepted"))


def usable_option_rows(rows: DataFrame, check: DataFrame) -> DataFrame:
    """Raw option rows, less those of files whose header failed the check."""
    rules = file_rules(check).where(F.col("feed") == OPTIONS_FEED).select("file_path", "file_ok")
    return rows.join(rules, "file_path", "left").where(F.coalesce("file_ok", F.lit(True)))


def rest_of_row(columns):
    """A hash ``_rest`` that tells apart rows which differ in these columns alone, NULLs included."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).alias("_rest")


def without_repeats(rows: DataFrame, keys, rest, tag: str) -> DataFrame:
    """``keys`` and the boolean ``tag`` of raw rows, once for all rows equal in ``keys`` and ``rest``."""
    rows = rows.select(*keys, rest_of_row(rest), tag)
    # Almost no row repeats, so rows are dealt out first: comparing before that would only fill memory.
    return rows.repartition(*keys, "_rest").groupBy(*keys, "_rest").agg(F.bool_or(tag).alias(tag)).drop("_rest")


def conform_items(rows: DataFrame, strict_time: bool = False) -> DataFrame:
    """Type raw item text: silver's fourteen columns, plus ``ingest_dt`` when present.

    ``strict_time`` applies the second job version's timestamp rule (three
    fraction digits, offset +hh or +hhmm) instead of the silver rule.
    """
    parse_ts = parse_timestamp_strict if strict_time else parse_timestamp
    order_ts = parse_ts(F.col("creation_time_utc"))
    typed = rows.select(
        F.col("order_id"),
        F.col("lineitem_id"),
        F.col("restaurant_id"),
        F.col("user_id").alias("customer_id"),
        order_ts.alias("order_ts"),
        utc_date(order_ts).alias("order_date"),
        parse_decimal("item_price").cast(DoubleType()).alias("item_price"),
        parse_quantity("item_quantity").alias("item_quantity"),
        parse_flag(loyalty_text(rows)).alias("is_loyalty_member"),
        _text(rows, "item_category").alias("item_category"),
        _text(rows, "item_name").alias("item_name"),
        _text(rows, "app_name").alias("app_name"),
        _text(rows, "currency").alias("currency"),
        *([F.col("ingest_dt")] if "ingest_dt" in rows.columns else []),
    )
    return typed.withColumn("dt", F.col("order_date"))


def conform_options(rows: DataFrame) -> DataFrame:
    """Type raw option text: keys, price, quantity and names, plus ``ingest_dt`` when present."""
    return rows.select(
        F.col("order_id"),
        F.col("lineitem_id"),
        parse_decimal(_text(rows, "option_price")).cast(DoubleType()).alias("option_price"),
        parse_quantity(_text(rows, "option_quantity")).alias("option_quantity"),
        _text(rows, "option_name").alias("option_name"),
        _text(rows, "option_group_name").alias("option_group_name"),
        *([F.col("ingest_dt")] if "ingest_dt" in rows.columns else []),
    )


def silver_order_items(rows: DataFrame, check: DataFrame, strict_time: bool = False) -> DataFrame:
    """Typed silver lines of accepted batches, one per raw row, with ``ingest_dt`` kept."""
    return conform_items(accepted_item_rows(rows, check), strict_time=strict_time)


def order_dates(silver_items: DataFrame) -> DataFrame:
    """Earliest non-NULL order date per order id, over silver lines of any batch."""
    return (
        silver_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_date").alias("dt"))
    )


def silver_order_options(
    rows: DataFrame, check: DataFrame, silver_items: DataFrame
) -> DataFrame:
    """Typed silver options of usable files, dated by their order's earliest line date."""
    typed = conform_options(usable_option_rows(rows, check))
    return typed.join(order_dates(silver_items), "order_id", "left")


def silver_items_table(silver: DataFrame) -> DataFrame:
    """The fourteen declared silver item columns, in order."""
    return silver.select(*SILVER_ITEM_COLUMNS)


def silver_options_table(silver: DataFrame) -> DataFrame:
    """The seven declared silver option columns, in order."""
    return silver.select(*SILVER_OPTION_COLUMNS)
