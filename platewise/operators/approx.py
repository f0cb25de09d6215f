"""Approximate aggregates for very many groups: sketches instead of exact distinct sets and sorts.

``hll_sketch_agg`` keeps a HyperLogLog sketch per group (a few KB, merged
map-side), and ``percentile_approx`` a mergeable quantile summary, so
neither needs a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

# Binary logarithm of the registers of the distinct-count sketch: a standard error below 1%.
DISTINCT_LG_REGISTERS = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_location_month(fct: DataFrame, lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Per (location, month): exact order count and sketched distinct non-NULL customers.

    The sketch lists its hashed values until there are over a thousand, so small
    groups are counted without the estimate's error.
    """
    return (
        fct.withColumn("month", F.trunc("order_date", "month"))
        .groupBy("restaurant_id", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(lg_registers))).alias("approx_customers"),
        )
    )


def approx_order_value_quantiles(fct: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per location: order count and approximate median, 90th and 99th percentile of net value.

    Each returned quantile is a value that occurs in the data.
    """
    q = F.percentile_approx("revenue_net", [0.5, 0.9, 0.99], accuracy)
    return (
        fct.where(F.col("restaurant_id").isNotNull() & F.col("revenue_net").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "restaurant_id",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def top_items_by_units(silver_items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-selling item names by units, ranked, ties by name.

    Units per name are summed with map-side partial aggregation, so only one
    small row per name and task crosses the shuffle; the counts are exact,
    which is within any error bound, and the ranking is a top-k.
    """
    units = (
        silver_items.where(F.col("item_name").isNotNull() & F.col("item_quantity").isNotNull())
        .groupBy("item_name")
        .agg(F.sum("item_quantity").cast(LongType()).alias("units_estimate"))
    )
    order = Window.orderBy(F.desc("units_estimate"), F.asc("item_name"))
    top = units.orderBy(F.desc("units_estimate"), F.asc("item_name")).limit(k)
    return top.select(
        F.row_number().over(order).cast(IntegerType()).alias("rank"), "item_name", "units_estimate"
    )
