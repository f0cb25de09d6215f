"""The customer-day snapshot and the measures built on it.

For each customer and snapshot date ``dt`` the snapshot holds lifetime
measures through ``dt``, trailing 30- and 90-day activity, recency, and RFM
scores ranked among all customers present on ``dt``.

Two strategies build it:

- ``customer_day_for_dates`` for a handful of dates (the reports need two):
  each (customer, order date) aggregate is fanned out to the requested dates
  on or after it with a generator over a literal array (no join), then
  conditional sums give every measure in one aggregate.
- ``customer_day_range`` for every day of a range, idle days included: a
  customer's measures only change on order days and when an order leaves a
  trailing window. Running sums over these changes give spans of days with
  equal measures; the days are filled in last.

Both return identical rows for the same dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from platewise.functions.money import money, safe_ratio
from platewise.functions.ranking import cutoffs, narrowed, score
from platewise.schemas import FCT_CUSTOMER_DAY
from platewise.sources.lake import checkpointed

CUSTOMER_DAY_COLUMNS = [f.name for f in FCT_CUSTOMER_DAY.fields]

# Segment and band labels, and the score bounds that assign them.
_SPANS_PER_TASK = 40_000
VIP, NEW, CHURN_RISK, REGULAR = "VIP", "New", "Churn Risk", "Regular"
HIGH, MEDIUM, LOW = "High", "Medium", "Low"


def daily_customer_orders(fct: DataFrame) -> DataFrame:
    """Orders and exact net revenue per (customer, order date), for known customers and dates."""
    return (
        fct.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(money("revenue_net")).alias("revenue"))
    )


def _finish(measures: DataFrame) -> DataFrame:
    """Add AOV, RFM scores, segments and bands to per-(customer, dt) measures.

    Scores come from cut-offs, joined as one row a day, so no day is sorted in one task.
    The measures are read several times, so they should be cheap to read.
    """
    recency = -F.col("days_since_last_order")
    worth = F.coalesce("ltv_to_date", F.lit(float("-inf")))
    limits = cutoffs(measures, "dt", recency, "_r").join(cutoffs(measures, "dt", F.col("orders_to_date"), "_f"), "dt")
    worths = narrowed(measures.select("dt", worth.alias("_worth")), "dt", "_worth")
    limits = limits.join(cutoffs(worths, "dt", F.col("_worth"), "_m"), "dt")
    scored = measures.join(F.broadcast(limits), "dt").withColumns(
        {"R": score(recency, "_r"), "F": score(F.col("orders_to_date"), "_f"), "M": score(worth, "_m")}
    )
    r, f, m = F.col("R"), F.col("F"), F.col("M")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(VIP))
        .when((r >= 4) & (f <= 2), F.lit(NEW))
        .when((r <= 2) & (f <= 2), F.lit(CHURN_RISK))
        .otherwise(F.lit(REGULAR))
    )
    band = F.when(m == 5, F.lit(HIGH)).when(m == 1, F.lit(LOW)).otherwise(F.lit(MEDIUM))
    return scored.withColumns(
        {
            "aov_to_date": safe_ratio("ltv_to_date", "orders_to_date"),
            "rfm_segment": segment,
            "clv_band": band,
        }
    ).select(*CUSTOMER_DAY_COLUMNS)


def customer_day_for_dates(fct: DataFrame, dates) -> DataFrame:
    """Snapshot rows for each date in ``dates`` and every customer who ordered by then."""
    dates = sorted({d for d in dates})
    if not dates:
        raise ValueError("at least one snapshot date is required")
    daily = daily_customer_orders(fct)
    wanted = F.array(*[F.lit(d) for d in dates])
    fanned = daily.select(
        "customer_id",
        "order_date",
        "orders",
        "revenue",
        F.explode(F.filter(wanted, lambda d: d >= F.col("order_date"))).alias("dt"),
    )
    age = F.datediff("dt", "order_date")

    def within(days: int, c: str):
        return F.sum(F.when(age < days, F.col(c)))

    measures = fanned.groupBy("customer_id", "dt").agg(
        F.sum("orders").cast(IntegerType()).alias("orders_to_date"),
        F.sum("revenue").cast(DoubleType()).alias("ltv_to_date"),
        F.coalesce(within(30, "orders"), F.lit(0)).cast(IntegerType()).alias("orders_30d"),
        F.coalesce(within(30, "revenue").cast(DoubleType()), F.lit(0.0)).alias("revenue_30d"),
        F.coalesce(within(90, "orders"), F.lit(0)).cast(IntegerType()).alias("orders_90d"),
        F.coalesce(within(90, "revenue").cast(DoubleType()), F.lit(0.0)).alias("revenue_90d"),
        F.datediff(F.col("dt"), F.max("order_date")).cast(IntegerType()).alias(
            "days_since_last_order"
        ),
    )
    # A reliable checkpoint computes the measures once and keeps the plan small.
    return _finish(checkpointed(measures))


def _spans(daily: DataFrame, start: _dt.date | None, end: _dt.date) -> DataFrame:
    """Spans of days, each within a month, in which all measures of a customer but recency stay the same."""
    age = F.explode(F.array(F.lit(0), F.lit(30), F.lit(90))).alias("_age")
    changes = daily.where(F.col("order_date") <= F.lit(end)).select("*", age)

    def within(days: int, c: str):
        return F.sum(F.when(F.col("_age") == 0, F.col(c)).when(F.col("_age") == days, -F.col(c)))

    new = F.col("_age") == 0
    changes = changes.groupBy("customer_id", F.date_add("order_date", F.col("_age")).alias("_from")).agg(
        F.sum(F.when(new, F.col("orders"))).alias("orders"),
        F.sum(F.when(new, F.col("revenue"))).alias("revenue"),
        within(30, "orders").alias("_orders_30"),
        within(30, "revenue").alias("_revenue_30"),
        within(90, "orders").alias("_orders_90"),
        within(90, "revenue").alias("_revenue_90"),
        F.max(F.when(new, F.col("order_date"))).alias("_last"),
    )
    changes = changes.where(F.col("_from") <= F.lit(end))
    by_day = Window.partitionBy("customer_id").orderBy("_from")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)

    def total(c: str, kind):
        return F.sum(c).over(running).cast(kind)

    spans = changes.select(
        "customer_id",
        "_from",
        F.coalesce(F.date_sub(F.lead("_from").over(by_day), 1), F.lit(end)).alias("_until"),
        F.max("_last").over(running).alias("last_order_date"),
        total("orders", IntegerType()).alias("orders_to_date"),
        total("revenue", DoubleType()).alias("ltv_to_date"),
        total("_orders_30", IntegerType()).alias("orders_30d"),
        F.coalesce(total("_revenue_30", DoubleType()), F.lit(0.0)).alias("revenue_30d"),
        total("_orders_90", IntegerType()).alias("orders_90d"),
        F.coalesce(total("_revenue_90", DoubleType()), F.lit(0.0)).alias("revenue_90d"),
    )
    if start is not None:
        spans = spans.where(F.col("_until") >= F.lit(start)).withColumn("_from", F.greatest("_from", F.lit(start)))
    months = F.sequence(F.trunc("_from", "MM"), F.col("_until"), F.expr("interval 1 month"))
    spans = spans.select("*", F.explode(months).alias("_month"))
    return spans.withColumns({"_from": F.greatest("_from", "_month"), "_until": F.least("_until", F.last_day("_month"))})


def customer_day_range(fct: DataFrame, start=None, end=None) -> DataFrame:
    """Snapshot rows for every day from ``start`` to ``end``, idle days included.

    ``end`` defaults to the latest order date of any fact row (guest orders
    included); ``start`` to the earliest. Each
    customer appears from their first order day.
    """
    if end is None:
        end = fct.agg(F.max("order_date")).first()[0]
    if end is None:
        return fct.sparkSession.createDataFrame([], FCT_CUSTOMER_DAY)
    spans = checkpointed(_spans(daily_customer_orders(fct), start, end))
    # A task fills in days of few months, so it meets few days and sums up much of what the scores count.
    tasks = max(fct.sparkSession.sparkContext.defaultParallelism, spans.count() // _SPANS_PER_TASK)
    days = spans.repartitionByRange(tasks, "_month", F.xxhash64("customer_id")).select("*", F.explode(F.sequence("_from", "_until")).alias("dt"))
    recency = F.datediff("dt", "last_order_date").cast(IntegerType()).alias("days_since_last_order")
    return _finish(days.select("*", recency).drop("_from", "_until", "_month", "last_order_date"))


def default_snapshot_dates(latest: _dt.date, compare_days: int = 30):
    """The two dates the reports need: the latest order date and ``compare_days`` before it."""
    return [latest - _dt.timedelta(days=compare_days), latest]


def latest_snapshot(snapshot: DataFrame, as_of=None) -> DataFrame:
    """Rows at the latest ``dt``: ``as_of`` when the caller knows it, else a scalar subquery.

    On a stored table partitioned by ``dt`` a known date prunes every other
    partition at planning time; the subquery form still prunes at run time.
    """
    if as_of is not None:
        return snapshot.where(F.col("dt") == F.lit(as_of))
    return snapshot.where(F.col("dt") == snapshot.agg(F.max("dt")).scalar())


def lagged_snapshot(snapshot: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Rows at exactly the latest ``dt`` (or ``as_of``) minus ``days``."""
    if as_of is not None:
        return snapshot.where(F.col("dt") == F.lit(as_of - _dt.timedelta(days=days)))
    return snapshot.where(F.col("dt") == snapshot.agg(F.date_sub(F.max("dt"), days)).scalar())


def churn_indicators(
    snapshot: DataFrame,
    order_gaps: DataFrame,
    risk_days: int = 45,
    compare_days: int = 30,
    as_of=None,
) -> DataFrame:
    """Per customer on the latest snapshot day: recency, activity, at-risk flag, gap, spend change."""
    now = latest_snapshot(snapshot, as_of)
    prior = lagged_snapshot(snapshot, compare_days, as_of).select(
        "customer_id", F.col("revenue_30d").alias("_prior")
    )
    change = F.try_divide(F.col("revenue_30d") - F.col("_prior"), F.col("_prior"))
    return (
        now.join(prior, "customer_id", "left")
        .join(order_gaps, "customer_id", "left")
        .select(
            "customer_id",
            "dt",
            "days_since_last_order",
            "orders_30d",
            "revenue_30d",
            "orders_90d",
            "revenue_90d",
            (F.col("days_since_last_order") >= risk_days).alias("at_risk"),
            "avg_days_between_orders",
            F.when(F.col("_prior") != 0, change).alias("spend_change_pct"),
        )
    )


def customer_segmentation(snapshot: DataFrame, loyal: DataFrame, as_of=None) -> DataFrame:
    """Customers on the latest snapshot day by value band, RFM segment and ever-loyal flag."""
    now = latest_snapshot(snapshot, as_of)
    return (
        now.join(loyal, "customer_id", "left")
        .withColumn("is_loyalty_member", F.coalesce(F.col("is_loyalty_member"), F.lit(False)))
        .groupBy("clv_band", "rfm_segment", "is_loyalty_member")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def rfm_transitions(snapshot: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """How customers present on the latest day moved between RFM segments over ``days``."""
    now = latest_snapshot(snapshot, as_of).select(
        "customer_id", F.col("rfm_segment").alias("segment_after")
    )
    before = lagged_snapshot(snapshot, days, as_of).select(
        "customer_id", F.col("rfm_segment").alias("segment_before")
    )
    return (
        now.join(before, "customer_id", "left")
        .withColumn("segment_before", F.coalesce(F.col("segment_before"), F.lit("none")))
        .groupBy("segment_before", "segment_after")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def winback(fct: DataFrame, as_of, risk_days: int = 45, window_days: int = 30) -> DataFrame:
    """Customers at risk on ``as_of`` and the share of them who ordered within ``window_days`` after.

    At risk means ``risk_days`` or more since the last order on or before
    ``as_of``, exactly as the snapshot measures recency on that date.
    """
    spark = fct.sparkSession
    if as_of is None:
        return spark.createDataFrame(
            [], "as_of date, at_risk_customers bigint, won_back bigint, winback_rate double"
        )
    known = fct.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    last = (
        known.where(F.col("order_date") <= F.lit(as_of))
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    at_risk = last.where(F.datediff(F.lit(as_of), "last_order_date") >= risk_days)
    later = (
        known.where(
            (F.col("order_date") > F.lit(as_of))
            & (F.col("order_date") <= F.date_add(F.lit(as_of), window_days))
        )
        .select("customer_id")
        .distinct()
        .withColumn("_back", F.lit(True))
    )
    counted = at_risk.join(later, "customer_id", "left").agg(
        F.count(F.lit(1)).alias("at_risk_customers"),
        F.count_if(F.coalesce(F.col("_back"), F.lit(False))).alias("won_back"),
    )
    return counted.select(
        F.lit(as_of).cast("date").alias("as_of"),
        "at_risk_customers",
        "won_back",
        safe_ratio("won_back", "at_risk_customers").alias("winback_rate"),
    )
