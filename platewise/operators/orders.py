"""The order fact: line totals left-joined to option totals on ``order_id``.

Both sides are aggregated before the join, so lines never multiply with
options. Lines group by five attributes (order, location, customer, order
date, loyalty flag); an order whose lines disagree on any of them becomes
several fact rows, each carrying the order's full option total. Options
attach by ``order_id`` alone; options whose order has no lines vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from platewise.functions.money import line_amount
from platewise.schemas import FCT_ORDER

FCT_ORDER_COLUMNS = [f.name for f in FCT_ORDER.fields]
ITEM_KEYS = ["order_id", "restaurant_id", "customer_id", "order_date", "is_loyalty_member"]


def item_totals(silver_items: DataFrame) -> DataFrame:
    """Per order and its four other grouping attributes: gross, item count, latest line time."""
    return silver_items.groupBy(*ITEM_KEYS).agg(
        F.sum(line_amount("item_price", "item_quantity")).cast(DoubleType()).alias("revenue_gross"),
        F.sum("item_quantity").cast(IntegerType()).alias("total_items"),
        F.max("order_ts").alias("order_ts"),
    )


def option_totals(silver_options: DataFrame) -> DataFrame:
    """Per order id: net option amount and whether any option price is negative."""
    return silver_options.groupBy("order_id").agg(
        F.sum(line_amount("option_price", "option_quantity"))
        .cast(DoubleType())
        .alias("option_net"),
        F.bool_or(F.coalesce(F.col("option_price") < 0, F.lit(False))).alias("has_discount"),
    )


def fct_order(items: DataFrame, options: DataFrame | None = None) -> DataFrame:
    """Build the order fact from line totals and (optionally) option totals.

    Missing options give ``option_net`` 0.0 and ``has_discount`` false;
    ``revenue_net`` is gross plus options and ``dt`` is the order date.
    """
    if options is None:
        joined = items.withColumns(
            {"option_net": F.lit(None).cast(DoubleType()), "has_discount": F.lit(None).cast("boolean")}
        )
    else:
        joined = items.join(options, "order_id", "left")
    return fact_rows(joined)


def fact_rows(joined: DataFrame, *more) -> DataFrame:
    """Fact columns of line totals that carry their option totals, followed by ``more`` columns."""
    option_net = F.coalesce(F.col("option_net"), F.lit(0.0))
    return joined.select(
        "order_id",
        "customer_id",
        "restaurant_id",
        "order_ts",
        "order_date",
        "revenue_gross",
        option_net.alias("option_net"),
        (F.col("revenue_gross") + option_net).alias("revenue_net"),
        F.col("total_items").cast(IntegerType()).alias("total_items"),
        F.coalesce(F.col("has_discount"), F.lit(False)).alias("has_discount"),
        "is_loyalty_member",
        F.col("order_date").alias("dt"),
        *more,
    )
