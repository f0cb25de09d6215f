"""Calendar dimension: typing the shipped calendar file and generating one for any range."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from platewise.functions.money import money, safe_ratio
from platewise.functions.parsing import strip_space
from platewise.schemas import CALENDAR

CALENDAR_COLUMNS = [f.name for f in CALENDAR.fields]


def _true_false(c: str):
    text = F.upper(strip_space(F.col(c)))
    return F.when(text == "TRUE", F.lit(True)).when(text == "FALSE", F.lit(False))


def typed_calendar(calendar_days: DataFrame) -> DataFrame:
    """Type the shipped calendar text: day-first date keys, integer parts, TRUE/FALSE flags.

    Nothing is recomputed from the date; the file's own week and flags are kept.
    """
    return calendar_days.select(
        F.try_to_date(F.col("date_key"), "dd-MM-yyyy").alias("date_key"),
        F.col("year").try_cast(IntegerType()).alias("year"),
        F.col("month").try_cast(IntegerType()).alias("month"),
        F.col("week").try_cast(IntegerType()).alias("week"),
        F.col("day_of_week"),
        _true_false("is_weekend").alias("is_weekend"),
        _true_false("is_holiday").alias("is_holiday"),
        F.col("holiday_name"),
    )


def date_dim(
    spark: SparkSession,
    start: _dt.date,
    end: _dt.date,
    holidays: DataFrame,
) -> DataFrame:
    """One row per date from ``start`` to ``end`` in the shipped calendar's columns.

    ``week`` is the ISO-8601 week (so 2023-01-01 is week 52 of year 2023);
    holidays come from the ``holidays`` list (``holiday_date, holiday_name``).
    """
    days = (end - start).days + 1
    dates = spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast(IntegerType())).alias("date_key")
    )
    names = holidays.select(F.col("holiday_date").alias("date_key"), "holiday_name")
    weekday = F.dayofweek("date_key")
    return dates.join(names, "date_key", "left").select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.weekofyear("date_key").alias("week"),
        F.date_format("date_key", "EEEE").alias("day_of_week"),
        weekday.isin(1, 7).alias("is_weekend"),
        F.col("holiday_name").isNotNull().alias("is_holiday"),
        "holiday_name",
    )


def day_type(calendar: DataFrame) -> DataFrame:
    """Each calendar date as 'holiday', else 'weekend', else 'weekday'."""
    kind = (
        F.when(F.col("is_holiday"), F.lit("holiday"))
        .when(F.col("is_weekend"), F.lit("weekend"))
        .otherwise(F.lit("weekday"))
    )
    return calendar.select(F.col("date_key").alias("order_date"), kind.alias("day_type"))


def sales_by_day_type(fct: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders and net revenue per calendar day on holidays, weekends and weekdays."""
    daily = (
        fct.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(money("revenue_net")).alias("revenue"))
    )
    return (
        day_type(calendar)
        .join(daily, "order_date", "left")
        .groupBy("day_type")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.sum("revenue").cast("double").alias("revenue_net"),
        )
        .select(
            "day_type",
            "days",
            "orders",
            "revenue_net",
            safe_ratio("orders", "days").alias("orders_per_day"),
            safe_ratio("revenue_net", "days").alias("revenue_per_day"),
        )
    )
