"""Ingestion diagnostics: quarantined lines, repeated deliveries, lateness, orphans, reconciliation.

Each diagnostic is a side output of the same lineage that loads silver, so it
explains exactly what loading kept, dropped or double counted. Row-level
flags are computed in one projection and counted in one aggregate per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from platewise.functions.money import line_amount
from platewise.functions.parsing import parse_decimal, parse_flag, parse_quantity, parse_timestamp
from platewise.operators.conform import loyalty_text, rest_of_row
from platewise.operators.headers import file_rules
from platewise.schemas import ITEMS_FEED, OPTIONS_FEED
from platewise.sources.raw import ITEM_CSV_COLUMNS

# Quarantine reasons, in the order they are listed on a row.
REASONS = (
    "rejected_batch",
    "missing_order_id",
    "missing_timestamp",
    "bad_timestamp",
    "bad_price",
    "bad_quantity",
    "bad_loyalty",
)

QUARANTINE_COLUMNS = [
    "ingest_dt",
    "file_path",
    "order_id",
    "lineitem_id",
    "creation_time_utc",
    "item_price",
    "item_quantity",
    "reasons",
]


def _item_rules(check: DataFrame) -> DataFrame:
    return (
        file_rules(check)
        .where(F.col("feed") == ITEMS_FEED)
        .select("file_path", "batch_accepted", "has_loyalty_column")
    )


def item_row_flags(rows: DataFrame, check: DataFrame) -> DataFrame:
    """Raw item rows with ``accepted`` and the list of every reason the row cannot load cleanly."""
    tagged = rows.join(_item_rules(check), "file_path", "left")
    flag_text = loyalty_text(tagged)
    ts_text = F.col("creation_time_utc")
    checks = [
        ~F.coalesce(F.col("batch_accepted"), F.lit(False)),
        F.col("order_id").isNull(),
        ts_text.isNull(),
        ts_text.isNotNull() & parse_timestamp(ts_text).isNull(),
        F.col("item_price").isNotNull() & parse_decimal("item_price").isNull(),
        F.col("item_quantity").isNotNull() & parse_quantity("item_quantity").isNull(),
        flag_text.isNotNull() & parse_flag(flag_text).isNull(),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)]), lambda x: x.isNotNull()
    )
    return tagged.withColumns(
        {"accepted": F.coalesce(F.col("batch_accepted"), F.lit(False)), "reasons": reasons}
    )


def quarantine_bad_item_rows(rows: DataFrame, check: DataFrame) -> DataFrame:
    """Every raw item row with at least one reason, repeats kept, reasons in listed order."""
    flagged = item_row_flags(rows, check)
    return flagged.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)


def duplicate_bronze_rows(rows: DataFrame) -> DataFrame:
    """Groups of raw item rows equal in all thirteen CSV columns that occur more than once."""
    keys = ITEM_CSV_COLUMNS[:7]
    rows = rows.select(*keys, rest_of_row(ITEM_CSV_COLUMNS[7:]), F.xxhash64("file_path").alias("_file"), "ingest_dt")
    return (
        # Almost no row repeats, so rows are dealt out first: counting before that would only fill memory.
        rows.repartition(*keys, "_rest")
        .groupBy(*keys, "_rest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("_file").alias("files"),
            F.min("ingest_dt").alias("first_ingest_dt"),
            F.max("ingest_dt").alias("last_ingest_dt"),
        )
        .where(F.col("copies") > 1)
        .select(
            "order_id",
            "lineitem_id",
            "restaurant_id",
            "user_id",
            "creation_time_utc",
            "item_price",
            "item_quantity",
            "copies",
            "files",
            "first_ingest_dt",
            "last_ingest_dt",
        )
    )


def accepted_item_dates(check: DataFrame) -> DataFrame:
    """Item ingest dates whose batch is accepted."""
    return (
        check.where((F.col("feed") == ITEMS_FEED) & F.col("batch_accepted"))
        .select("ingest_dt")
        .distinct()
    )


def late_arrivals_by_batch(silver_items: DataFrame, check: DataFrame) -> DataFrame:
    """Per accepted item ingest date: lines on time, days late, weeks late, or undated."""
    lag = F.datediff("ingest_dt", "order_date")
    per_batch = silver_items.groupBy("ingest_dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag <= 1).alias("on_time"),
        F.count_if((lag >= 2) & (lag <= 7)).alias("late_2_7"),
        F.count_if((lag >= 8) & (lag <= 30)).alias("late_8_30"),
        F.count_if(lag > 30).alias("late_over_30"),
        F.count_if(F.col("order_date").isNull()).alias("undated"),
        F.max(lag).cast(IntegerType()).alias("max_lag_days"),
    )
    counts = ["lines", "on_time", "late_2_7", "late_8_30", "late_over_30", "undated"]
    return (
        accepted_item_dates(check)
        .join(per_batch, "ingest_dt", "left")
        .select(
            "ingest_dt",
            *[F.coalesce(F.col(c), F.lit(0)).cast(LongType()).alias(c) for c in counts],
            "max_lag_days",
        )
    )


def orphan_options(silver_options: DataFrame, silver_items: DataFrame) -> DataFrame:
    """Options whose order never appears in any accepted item batch, and the amount dropped."""
    known = silver_items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (
        silver_options.join(known, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("option_rows"),
            F.sum(line_amount("option_price", "option_quantity")).cast(DoubleType()).alias("option_net"),
            F.min("ingest_dt").alias("first_ingest_dt"),
            F.max("ingest_dt").alias("last_ingest_dt"),
        )
    )


def cross_batch_options(silver_options: DataFrame, silver_items: DataFrame) -> DataFrame:
    """Per options ingest date: options that came with their lines, in another batch, or with none."""
    line_batches = (
        silver_items.where(F.col("order_id").isNotNull())
        .select("order_id", "ingest_dt")
        .distinct()
    )
    same = line_batches.withColumn("_same", F.lit(True))
    anywhere = line_batches.select("order_id").distinct().withColumn("_any", F.lit(True))
    tagged = silver_options.join(same, ["order_id", "ingest_dt"], "left").join(
        anywhere, "order_id", "left"
    )
    is_same = F.coalesce(F.col("_same"), F.lit(False))
    has_any = F.coalesce(F.col("_any"), F.lit(False))
    return tagged.groupBy("ingest_dt").agg(
        F.count(F.lit(1)).alias("option_rows"),
        F.count_if(is_same).alias("same_batch"),
        F.count_if(~is_same & has_any).alias("other_batch"),
        F.count_if(~has_any).alias("no_lines"),
    )


def batch_reconciliation(
    item_rows: DataFrame, option_rows: DataFrame, check: DataFrame
) -> DataFrame:
    """Per feed and ingest date: files, raw rows, loaded rows, problem rows, orders and amount."""
    items = item_row_flags(item_rows, check)
    item_amount = line_amount(
        parse_decimal("item_price").cast(DoubleType()), parse_quantity("item_quantity")
    )
    item_counts = items.groupBy("ingest_dt").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("accepted").alias("loaded_rows"),
        F.count_if(F.size("reasons") > 0).alias("problem_rows"),
        F.count_distinct(F.when(F.col("accepted"), F.col("order_id"))).alias("orders"),
        F.sum(F.when(F.col("accepted"), item_amount)).cast(DoubleType()).alias("amount"),
    ).withColumn("feed", F.lit(ITEMS_FEED))

    rules = file_rules(check).where(F.col("feed") == OPTIONS_FEED).select("file_path", "file_ok")
    options = option_rows.join(rules, "file_path", "left").withColumn(
        "loaded", F.coalesce(F.col("file_ok"), F.lit(True))
    )
    price, quantity = parse_decimal("option_price"), parse_quantity("option_quantity")
    problem = (
        ~F.col("loaded")
        | (F.col("option_price").isNotNull() & price.isNull())
        | (F.col("option_quantity").isNotNull() & quantity.isNull())
    )
    option_amount = line_amount(price.cast(DoubleType()), quantity)
    option_counts = options.groupBy("ingest_dt").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("loaded").alias("loaded_rows"),
        F.count_if(problem).alias("problem_rows"),
        F.count_distinct(F.when(F.col("loaded"), F.col("order_id"))).alias("orders"),
        F.sum(F.when(F.col("loaded"), option_amount)).cast(DoubleType()).alias("amount"),
    ).withColumn("feed", F.lit(OPTIONS_FEED))

    batches = check.groupBy("feed", "ingest_dt").agg(
        F.count(F.lit(1)).alias("files"), F.bool_or("batch_accepted").alias("accepted")
    )
    counts = item_counts.unionByName(option_counts)
    zero = F.lit(0).cast(LongType())
    return batches.join(counts, ["feed", "ingest_dt"], "left").select(
        "feed",
        "ingest_dt",
        "files",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("raw_rows", "loaded_rows", "problem_rows", "orders")],
        "amount",
        "accepted",
    )
