"""Churn views for the dashboard: severity labels, the capped watchlist and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Severity thresholds: mean order gap in days, and 30-day spend change as a fraction.
GAP_HIGH_DAYS, GAP_MEDIUM_DAYS = 30, 15
SPEND_HIGH_DROP, SPEND_MEDIUM_DROP = -0.5, -0.2


def _severities():
    gap, change = F.col("avg_days_between_orders"), F.col("spend_change_pct")
    gap_severity = (
        F.when(gap > GAP_HIGH_DAYS, F.lit("high"))
        .when(gap > GAP_MEDIUM_DAYS, F.lit("medium"))
        .otherwise(F.lit("none"))
    )
    spend_severity = (
        F.when(change < SPEND_HIGH_DROP, F.lit("high"))
        .when(change < SPEND_MEDIUM_DROP, F.lit("medium"))
        .otherwise(F.lit("none"))
    )
    return gap_severity.alias("gap_severity"), spend_severity.alias("spend_severity")


def churn_severity(churn: DataFrame) -> DataFrame:
    """Label each churn row's order gap and spend change high, medium or none (strict bounds)."""
    return churn.select(
        "customer_id", "avg_days_between_orders", "spend_change_pct", *_severities()
    )


def at_risk_customers(churn: DataFrame) -> DataFrame:
    """Churn rows flagged at risk; a NULL flag is not at risk. No cap and no order."""
    return churn.where(F.coalesce(F.col("at_risk"), F.lit(False)))


def at_risk_count(churn: DataFrame) -> DataFrame:
    """One row: snapshot date, at-risk customers (before any display cap) and all customers."""
    return churn.agg(
        F.max("dt").alias("dt"),
        F.count_if(F.coalesce(F.col("at_risk"), F.lit(False))).alias("at_risk_customers"),
        F.count(F.lit(1)).alias("customers"),
    )


def churn_watchlist(churn: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` most lapsed at-risk customers with severity labels and display text.

    Ordered by recency descending then customer id, so the cap is
    deterministic; Spark plans the sort and limit as one top-k.
    """
    change, gap = F.col("spend_change_pct"), F.col("avg_days_between_orders")
    spend_text = F.when(change.isNotNull(), F.format_string("%.1f%%", change * 100))
    gap_text = F.when(gap.isNotNull(), F.format_string("%.1f", gap))
    top = at_risk_customers(churn).orderBy(
        F.desc_nulls_last("days_since_last_order"), F.asc("customer_id")
    ).limit(n)
    return top.select(
        *churn.columns,
        *_severities(),
        spend_text.alias("spend_change_display"),
        gap_text.alias("avg_gap_display"),
    ).orderBy(F.desc_nulls_last("days_since_last_order"), F.asc("customer_id"))


def segment_totals(segmentation: DataFrame) -> DataFrame:
    """Segmentation counts re-totalled by (band, loyalty), by (segment, loyalty) and overall.

    One grouping-sets aggregate computes all three levels in a single pass.
    """
    totals = segmentation.groupingSets(
        [["clv_band", "is_loyalty_member"], ["rfm_segment", "is_loyalty_member"], []],
        "clv_band",
        "rfm_segment",
        "is_loyalty_member",
    ).agg(
        F.sum("customer_count").cast("bigint").alias("customer_count"),
        F.grouping_id("clv_band", "rfm_segment", "is_loyalty_member").alias("_gid"),
    )
    # grouping_id bits (band, segment, loyalty): 1 marks a column rolled up.
    level = (
        F.when(F.col("_gid") == 0b010, F.lit("band"))
        .when(F.col("_gid") == 0b100, F.lit("segment"))
        .otherwise(F.lit("all"))
    )
    return totals.select(
        level.alias("level"), "clv_band", "rfm_segment", "is_loyalty_member", "customer_count"
    )
