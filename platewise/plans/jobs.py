"""Jobs over a folder of raw tables: ``job(spark, source_dir) -> DataFrame``.

Each job reads the raw tables of ``source_dir`` (see ``platewise.sources.raw``),
runs the lineage it needs through ``OrderTables`` and returns its result. Jobs
that store a table write it under the lake root (``platewise.sources.lake``)
and return the table as read back, so the result is what a later reader sees.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from platewise.operators import churn as churn_ops
from platewise.operators import customers as cust
from platewise.operators import approx, dates, diagnostics, history, models, quality, reports
from platewise.operators.conform import (
    SILVER_ITEM_COLUMNS,
    SILVER_OPTION_COLUMNS,
    accepted_item_rows,
    conform_items,
    conform_options,
    loyalty_text,
    usable_option_rows,
    without_repeats,
)
from platewise.operators.orders import FCT_ORDER_COLUMNS
from platewise.operators.orders import fct_order as _fct_order, item_totals as _item_totals, option_totals as _option_totals
from platewise.plans.build import OrderTables
from platewise.plans.stored import StoredTables
from platewise.schemas import FCT_CUSTOMER_DAY, FCT_ORDER, SILVER_ORDER_ITEMS, SILVER_ORDER_OPTIONS
from platewise.sources.lake import read_table, source_area, write_partitions
from platewise.sources.raw import ITEM_CSV_COLUMNS, OPTION_CSV_COLUMNS

INGEST_DT = StructField("ingest_dt", DateType(), True)


def _store(df: DataFrame, path: str, schema, by=("dt",), extra=()) -> DataFrame:
    write_partitions(df, path, by=by, dynamic=False)
    spark = df.sparkSession
    return read_table(spark, path, schema, extra_partitions=extra).select(
        *[f.name for f in schema.fields]
    )


# Header check and silver.


def feed_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised headers, missing and colliding names, and acceptance of every delivered file."""
    return OrderTables(spark, source_dir).header_check


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed silver lines of accepted batches, stored by (dt, ingest_dt)."""
    silver = OrderTables(spark, source_dir).silver_items
    path = source_area(spark, source_dir, "rebuild", "silver_order_items")
    return _store(
        silver.select(*SILVER_ITEM_COLUMNS, "ingest_dt"),
        path,
        SILVER_ORDER_ITEMS,
        by=("dt", "ingest_dt"),
        extra=(INGEST_DT,),
    )


def silver_order_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed silver options of usable files, dated by their order, stored by (dt, ingest_dt)."""
    silver = OrderTables(spark, source_dir).silver_options
    path = source_area(spark, source_dir, "rebuild", "silver_order_options")
    return _store(
        silver.select(*SILVER_OPTION_COLUMNS, "ingest_dt"),
        path,
        SILVER_ORDER_OPTIONS,
        by=("dt", "ingest_dt"),
        extra=(INGEST_DT,),
    )


def conform_items_v2_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines under the stricter timestamp rule, to compare how many lines each rule loses."""
    tables = OrderTables(spark, source_dir, strict_time=True)
    return tables.silver_items.select(*SILVER_ITEM_COLUMNS)


# Order fact and its parts.


def item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order and grouping attributes: exact gross, item count and latest line time."""
    return OrderTables(spark, source_dir).item_totals


def option_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id: exact net option amount and whether a discount applied."""
    return OrderTables(spark, source_dir).option_totals


def option_totals_fill_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Option totals with every options file used, absent columns read as NULL."""
    return _option_totals(OrderTables(spark, source_dir).all_options)


def fct_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold order fact over all accepted batches, stored by dt."""
    fct = OrderTables(spark, source_dir).fct_order
    path = source_area(spark, source_dir, "rebuild", "fct_order")
    return _store(fct.select(*FCT_ORDER_COLUMNS), path, FCT_ORDER)


def fct_order_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact with raw rows repeated within files or by re-sent files counted once."""
    tables = OrderTables(spark, source_dir)
    check = tables.header_check
    items = accepted_item_rows(tables.item_rows, check)
    items = without_repeats(items, ITEM_CSV_COLUMNS[:9], ITEM_CSV_COLUMNS[9:], "has_loyalty_column")
    options = usable_option_rows(tables.option_rows, check)
    options = without_repeats(options, OPTION_CSV_COLUMNS[:4], OPTION_CSV_COLUMNS[4:], "file_ok")
    return _fct_order(_item_totals(conform_items(items)), _option_totals(conform_options(options)))


# Reports on the fact.


def sales_trends_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, orders and AOV per calendar month of order date."""
    return reports.sales_trends_monthly(StoredTables(spark, source_dir).fct_order)


def recent_monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last 24 rows of the monthly series, in ascending month order."""
    return reports.recent_months(sales_trends_monthly(spark, source_dir), 24)


def loyalty_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders, AOV and repeat rate for loyal, not loyal and unflagged orders."""
    return reports.loyalty_impact(StoredTables(spark, source_dir).fct_order)


def location_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, orders and AOV per location, highest revenue first."""
    return reports.location_performance(StoredTables(spark, source_dir).fct_order)


def discount_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, net, orders and net-to-gross ratio for discounted versus other orders."""
    return reports.discount_effectiveness(StoredTables(spark, source_dir).fct_order)


def location_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location: share of repeat customers and orders per complete week."""
    return reports.location_retention(StoredTables(spark, source_dir).fct_order)


def location_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location performance joined with retention rates, highest revenue first."""
    return reports.location_scorecard(StoredTables(spark, source_dir).fct_order)


def location_order_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location: orders, first and last order date, orders per complete week."""
    return reports.location_order_frequency(StoredTables(spark, source_dir).fct_order)


def daily_location_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location and order date: net revenue, orders, AOV and distinct customers."""
    return reports.daily_location_sales(StoredTables(spark, source_dir).fct_order)


def discount_share_by_location_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location and month: discounted share of orders and gross-to-net movement."""
    return reports.discount_share_by_location_month(StoredTables(spark, source_dir).fct_order)


def ever_loyal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: whether any order was flagged as a loyalty member."""
    return reports.ever_loyal(StoredTables(spark, source_dir).fct_order)


def loyalty_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean lifetime net revenue and orders per customer, ever-loyal versus never flagged."""
    return reports.loyalty_lifetime_value(StoredTables(spark, source_dir).fct_order)


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer: first and last order, orders, LTV, AOV, loyalty and home location."""
    return reports.customer_lifetime_summary(StoredTables(spark, source_dir).fct_order)


def top_customers_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest net revenue at each location."""
    return reports.top_customers_by_location(StoredTables(spark, source_dir).fct_order, 10)


def customer_monthly_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of each first-order cohort."""
    return reports.customer_monthly_cohorts(StoredTables(spark, source_dir).fct_order)


def split_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that became several fact rows, and the option amount counted repeatedly."""
    return reports.split_orders(StoredTables(spark, source_dir).fct_order)


def previous_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with the customer's previous order date."""
    return reports.previous_order_date(StoredTables(spark, source_dir).fct_order)


def avg_order_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: mean days between consecutive orders over all history."""
    return reports.avg_order_gap(StoredTables(spark, source_dir).fct_order)


# Reports on silver.


def channel_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and gross revenue per ordering channel and month."""
    return reports.channel_monthly_sales(OrderTables(spark, source_dir).silver_items)


def item_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location: units, gross and share of gross by menu category."""
    return reports.item_category_mix(OrderTables(spark, source_dir).silver_items)


def option_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage and revenue of each add-on, modifier and discount option."""
    return reports.option_popularity(OrderTables(spark, source_dir).silver_options)


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of menu items ordered together, with confidence and lift, for bundles."""
    return reports.items_bought_together(OrderTables(spark, source_dir).silver_items)


def loyalty_before_after(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """The same customers' orders and revenue before and after they joined the loyalty programme."""
    return reports.loyalty_before_after(StoredTables(spark, source_dir).fct_order, days)


def customer_return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers stay away before ordering again, after a first and after later visits."""
    return reports.customer_return_curve(StoredTables(spark, source_dir).fct_order)


def discount_return_effect(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Per kind of discount: customers who order again within 30 days, and what they then spend."""
    tables = StoredTables(spark, source_dir)
    return reports.discount_return_effect(tables.fct_order, tables.usable_options, days)


def same_store_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly growth over the year before at locations already open then."""
    return reports.same_store_sales_growth(StoredTables(spark, source_dir).fct_order)


# How the fact changed as batches arrived.


def fct_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each fact row, with the ingest dates between which it held."""
    tables = StoredTables(spark, source_dir)
    return history.fct_order_history(tables.silver_items, tables.usable_options)


def monthly_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's orders and revenue as they stood at every month end since."""
    tables = StoredTables(spark, source_dir)
    ingest_dates = tables.item_rows.select("ingest_dt").union(tables.option_rows.select("ingest_dt"))
    last = ingest_dates.agg(F.max("ingest_dt")).first()[0]
    return history.monthly_revenue_restatements(fct_order_history(spark, source_dir), last)


def partition_overwrite_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date, what the original daily job's overwrites lost against the full fact."""
    strict = OrderTables(spark, source_dir, strict_time=True)
    kept = history.last_written_fact(strict.silver_items, strict.usable_options)
    return history.partition_overwrite_audit(kept, OrderTables(spark, source_dir).fct_order)


# Customer snapshot and the reports on it.


def _default_dates(tables: OrderTables):
    latest = tables.latest_order_date()
    if latest is None:
        return []
    return cust.default_snapshot_dates(latest)


def _snapshot(tables: OrderTables, dates=None) -> DataFrame:
    dates = _default_dates(tables) if dates is None else dates
    if not dates:
        return tables.spark.createDataFrame([], FCT_CUSTOMER_DAY)
    return cust.customer_day_for_dates(tables.fct_order, dates)


def fct_customer_day_dates(spark: SparkSession, source_dir: str, dates=None) -> DataFrame:
    """Customer-day snapshot for the requested dates (default: latest order date and 30 days before)."""
    tables = StoredTables(spark, source_dir)
    path = source_area(spark, source_dir, "rebuild", "fct_customer_day_dates")
    return _store(_snapshot(tables, dates), path, FCT_CUSTOMER_DAY)


def fct_customer_day_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-day snapshot for every day from the first to the last order date."""
    tables = StoredTables(spark, source_dir)
    snapshot = cust.customer_day_range(tables.fct_order)
    path = source_area(spark, source_dir, "rebuild", "fct_customer_day")
    return _store(snapshot, path, FCT_CUSTOMER_DAY)


def _churn(tables: OrderTables) -> DataFrame:
    fct = tables.fct_order
    latest = tables.latest_order_date()
    return cust.churn_indicators(_snapshot(tables), reports.avg_order_gap(fct), as_of=latest)


def churn_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer on the latest snapshot day: recency, activity, at-risk flag, gap and spend change."""
    return _churn(StoredTables(spark, source_dir))


def churn_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity labels for every churn row's order gap and spend change."""
    return churn_ops.churn_severity(_churn(StoredTables(spark, source_dir)))


def churn_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 200 most lapsed at-risk customers, labelled and formatted for display."""
    return churn_ops.churn_watchlist(_churn(StoredTables(spark, source_dir)), 200)


def at_risk_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer at risk on the latest snapshot day, uncapped."""
    return churn_ops.at_risk_customers(_churn(StoredTables(spark, source_dir)))


def at_risk_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers are at risk on the latest snapshot day, before any display cap."""
    return churn_ops.at_risk_count(_churn(StoredTables(spark, source_dir)))


def _segmentation(tables: OrderTables) -> DataFrame:
    latest = tables.latest_order_date()
    return cust.customer_segmentation(
        _snapshot(tables), reports.ever_loyal(tables.fct_order), as_of=latest
    )


def customer_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers on the latest snapshot day by value band, RFM segment and ever-loyal flag."""
    return _segmentation(StoredTables(spark, source_dir))


def segment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segmentation counts re-totalled by band, by segment and overall."""
    return churn_ops.segment_totals(_segmentation(StoredTables(spark, source_dir)))


def rfm_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How customers moved between RFM segments over the last 30 days."""
    tables = StoredTables(spark, source_dir)
    return cust.rfm_transitions(_snapshot(tables), 30, as_of=tables.latest_order_date())


def winback_rate(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Of customers at risk on a date, the share who ordered again within the next 30 days."""
    tables = StoredTables(spark, source_dir)
    if as_of is None:
        latest = tables.latest_order_date()
        as_of = latest - _dt.timedelta(days=30) if latest is not None else None
    fct = tables.fct_order
    return cust.winback(fct, as_of)


# Quality.


def _suite_result(tables: OrderTables, df: DataFrame, suite: str, revenue_rule: bool) -> DataFrame:
    return quality.run_suite(df, tables.quality_suites, suite, revenue_rule=revenue_rule)


def validate_fct_order_suite(spark: SparkSession, source_dir: str, suite: str = "gold_fct_order") -> DataFrame:
    """The order fact against a stored suite plus the revenue rule, in one pass."""
    tables = StoredTables(spark, source_dir)
    return _suite_result(tables, tables.fct_order, suite, revenue_rule=True)


def validate_raw_items_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of accepted batches, as text, against the raw suite."""
    tables = OrderTables(spark, source_dir)
    rows = accepted_item_rows(tables.item_rows, tables.header_check)
    raw = rows.select(
        "order_id",
        "lineitem_id",
        "restaurant_id",
        "user_id",
        "creation_time_utc",
        "item_price",
        "item_quantity",
        loyalty_text(rows).alias("is_loyalty_member"),
    )
    return _suite_result(tables, raw, "raw_order_items", revenue_rule=False)


def validate_silver_items_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines against the silver suite."""
    tables = OrderTables(spark, source_dir)
    silver = tables.silver_items.select(*SILVER_ITEM_COLUMNS)
    return _suite_result(tables, silver, "silver_order_items", revenue_rule=False)


def profile_fct_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, NULL share per column and numeric ranges of the order fact."""
    return quality.profile(StoredTables(spark, source_dir).fct_order)


def _month_and_baseline(fct: DataFrame, month) -> tuple[DataFrame, DataFrame]:
    """Fact rows of a month (default: the latest with orders) and of the month before."""
    if month is None:
        month = fct.agg(F.max(F.trunc("order_date", "month"))).first()[0]
    month_start = F.lit(month).cast("date")
    in_month = F.trunc("order_date", "month") == month_start
    in_prior = F.trunc("order_date", "month") == F.add_months(month_start, -1)
    return fct.where(in_month), fct.where(in_prior)


def validate_batch_against_baseline(spark: SparkSession, source_dir: str, month=None) -> DataFrame:
    """One month of the fact against rules from the previous month's profile, then the revenue rule."""
    return quality.validate_against_baseline(*_month_and_baseline(StoredTables(spark, source_dir).fct_order, month))


def release_check_fct_order(
    spark: SparkSession, source_dir: str, suite: str = "gold_fct_order", month=None, raise_on_failure: bool = False
) -> DataFrame:
    """One month of the fact against a stored suite, the previous month and the revenue rule.

    With ``raise_on_failure`` an error names all failed checks.
    """
    tables = StoredTables(spark, source_dir)
    rows, baseline = _month_and_baseline(tables.fct_order, month)
    return quality.release_check(rows, tables.quality_suites, suite, baseline, raise_on_failure)


# Calendar.


def typed_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipped calendar file, typed."""
    return dates.typed_calendar(OrderTables(spark, source_dir).calendar_days)


def date_dim(
    spark: SparkSession,
    source_dir: str,
    start: _dt.date = _dt.date(2023, 1, 1),
    end: _dt.date = _dt.date(2024, 12, 31),
) -> DataFrame:
    """The calendar dimension generated for a date range from the holiday list."""
    return dates.date_dim(spark, start, end, OrderTables(spark, source_dir).holiday_dates)


def sales_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per calendar day on holidays, weekends and weekdays."""
    tables = StoredTables(spark, source_dir)
    fct = tables.fct_order
    bounds = fct.agg(F.min("order_date"), F.max("order_date")).first()
    if bounds[0] is None:
        return spark.createDataFrame(
            [],
            "day_type string, days bigint, orders bigint, revenue_net double, "
            "orders_per_day double, revenue_per_day double",
        )
    calendar = dates.date_dim(spark, bounds[0], bounds[1], tables.holiday_dates)
    return dates.sales_by_day_type(fct, calendar)


# Ingestion diagnostics.


def quarantine_bad_item_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines that cannot load cleanly, with every reason, stored by ingest date."""
    tables = OrderTables(spark, source_dir)
    bad = diagnostics.quarantine_bad_item_rows(tables.item_rows, tables.header_check)
    path = source_area(spark, source_dir, "rebuild", "quarantine_order_items")
    write_partitions(bad, path, by=("ingest_dt",), dynamic=False)
    return spark.read.parquet(path).select(*diagnostics.QUARANTINE_COLUMNS)


def duplicate_bronze_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines delivered more than once, within a file or through re-sent files."""
    return diagnostics.duplicate_bronze_rows(OrderTables(spark, source_dir).item_rows)


def late_arrivals_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted ingest date: lines on time, days late, weeks late or undated."""
    tables = OrderTables(spark, source_dir)
    return diagnostics.late_arrivals_by_batch(tables.silver_items, tables.header_check)


def orphan_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Options whose order never arrives, and the option amount the fact drops."""
    tables = OrderTables(spark, source_dir)
    return diagnostics.orphan_options(tables.silver_options, tables.silver_items)


def cross_batch_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per options ingest date: options with their lines, in another batch, or with none."""
    tables = OrderTables(spark, source_dir)
    return diagnostics.cross_batch_options(tables.silver_options, tables.silver_items)


def batch_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and ingest date: raw rows against rows loaded, problem rows and amount."""
    tables = OrderTables(spark, source_dir)
    return diagnostics.batch_reconciliation(tables.item_rows, tables.option_rows, tables.header_check)


# Approximate aggregates.


def approx_distinct_customers_by_location_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location and month: exact orders and sketched distinct customers."""
    return approx.approx_distinct_customers_by_location_month(StoredTables(spark, source_dir).fct_order)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location: approximate median, 90th and 99th percentile of net order value."""
    return approx.approx_order_value_quantiles(StoredTables(spark, source_dir).fct_order)


def approx_top_items(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The twenty best-selling menu items by units."""
    return approx.top_items_by_units(OrderTables(spark, source_dir).silver_items, k)


# Models.


def _model_dir(spark: SparkSession, source_dir: str, name: str, trained_on: _dt.date) -> str:
    return source_area(spark, source_dir, "models", f"{name}_trained_{trained_on.isoformat()}")


def _save_evaluation(spark, path: str, metric: str, value: float, trained_on, scored_on) -> None:
    spark.createDataFrame(
        [(metric, float(value), trained_on, scored_on)],
        "metric string, value double, trained_on date, scored_on date",
    ).write.mode("overwrite").parquet(path + "/evaluation")


def churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train at L - 135 on who did not order in the next 45 days; score every customer at L - 45.

    The fitted pipeline is stored with its training date, next to its
    evaluation (ROC AUC against the true outcome after the scoring date).
    """
    fct = StoredTables(spark, source_dir).fct_order.persist()
    latest = fct.agg(F.max("order_date")).first()[0]
    train_on, score_on = latest - _dt.timedelta(days=135), latest - _dt.timedelta(days=45)
    model = models.train_churn_model(models.churn_training_set(fct, train_on))
    path = _model_dir(spark, source_dir, "churn", train_on)
    model.write().overwrite().save(path + "/model")
    scores = models.score_churn(model, models._snapshot_at(fct, score_on)).persist()
    truth = models.churn_training_set(fct, score_on)
    _save_evaluation(spark, path, "area_under_roc", models.churn_auc(scores, truth), train_on, score_on)
    return scores


def clv_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train at L - 180 on the next 90 days' net revenue; forecast every customer at L - 90."""
    fct = StoredTables(spark, source_dir).fct_order.persist()
    latest = fct.agg(F.max("order_date")).first()[0]
    train_on, score_on = latest - _dt.timedelta(days=180), latest - _dt.timedelta(days=90)
    model = models.train_clv_model(models.clv_training_set(fct, train_on))
    path = _model_dir(spark, source_dir, "clv", train_on)
    model.write().overwrite().save(path + "/model")
    return models.score_clv(model, models._snapshot_at(fct, score_on))


def daily_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders per location for the last 28 days, from rows dated before them."""
    fct = StoredTables(spark, source_dir).fct_order
    latest = fct.agg(F.max("order_date")).first()[0]
    return models.forecast_daily_orders(fct, latest - _dt.timedelta(days=27), horizon_days=28)


def rfm_kmeans_segments(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Customers on the latest snapshot day clustered on recency, frequency and monetary value."""
    tables = StoredTables(spark, source_dir)
    latest = tables.latest_order_date()
    snapshot = cust.customer_day_for_dates(tables.fct_order, [latest])
    return models.rfm_clusters(snapshot, k=k)
