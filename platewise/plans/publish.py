"""Publishing stored tables to the catalog, the dashboard refresh and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from platewise.operators import churn as churn_ops
from platewise.operators import customers as cust
from platewise.operators import reports
from platewise.plans.incremental import DATABASE, IncrementalLake, backfill_orders
from platewise.plans.stored import stored_fact
from platewise.schemas import FCT_CUSTOMER_DAY, FCT_ORDER, SILVER_ORDER_ITEMS, SILVER_ORDER_OPTIONS
from platewise.sources.catalog import recover_partitions, register_table, register_views
from platewise.sources.lake import checkpointed, write_partitions

DT = StructField("dt", DateType(), True)


def report_views(fct: DataFrame, snapshot: DataFrame) -> dict[str, DataFrame]:
    """The seven named reports over a stored fact and customer-day snapshot."""
    return {
        "customer_segmentation": cust.customer_segmentation(snapshot, reports.ever_loyal(fct)),
        "churn_indicators": cust.churn_indicators(snapshot, reports.avg_order_gap(fct)),
        "sales_trends_monthly": reports.sales_trends_monthly(fct),
        "loyalty_impact": reports.loyalty_impact(fct),
        "location_performance": reports.location_performance(fct),
        "discount_effectiveness": reports.discount_effectiveness(fct),
        "location_retention": reports.location_retention(fct),
    }


def publish_tables(spark: SparkSession, source_dir: str, database: str = DATABASE) -> DataFrame:
    """Register the four tables and seven views; one row per visible (table, dt) partition.

    Builds what is missing first (replaying ingest dates, storing the
    two-date snapshot). Running it again changes nothing.
    """
    backfill_orders(spark, source_dir)
    lake = IncrementalLake(spark, source_dir)
    snapshot_path = lake.path("fct_customer_day")
    fact = lake.fact()
    latest = fact.agg(F.max("order_date")).first()[0]
    if latest is not None:
        snapshot = cust.customer_day_for_dates(fact, cust.default_snapshot_dates(latest))
        write_partitions(snapshot, snapshot_path, by=("dt",), dynamic=False)

    write_partitions(lake.silver_items().drop("ingest_dt"), lake.path("silver_order_items"), by=("dt",), dynamic=False)
    write_partitions(lake.silver_options().drop("ingest_dt"), lake.path("silver_order_options"), by=("dt",), dynamic=False)
    tables = {
        "silver_order_items": (lake.path("silver_order_items"), SILVER_ORDER_ITEMS, [DT]),
        "silver_order_options": (lake.path("silver_order_options"), SILVER_ORDER_OPTIONS, [DT]),
        "fct_order": (lake.path("fct_order"), FCT_ORDER, [DT]),
        "fct_customer_day": (snapshot_path, FCT_CUSTOMER_DAY, [DT]),
    }
    counts = []
    for name, (path, schema, parts) in tables.items():
        data_schema = schema.__class__([f for f in schema.fields if f.name not in {p.name for p in parts}])
        register_table(spark, database, name, path, data_schema, parts)
        recover_partitions(spark, f"{database}.{name}")
        visible = spark.sql(f"SHOW PARTITIONS `{database}`.`{name}`").select(
            F.regexp_extract("partition", r"dt=([^/]*)", 1).alias("_dt")
        )
        visible = visible.select(
            F.when(F.col("_dt") == "__HIVE_DEFAULT_PARTITION__", F.lit(None))
            .otherwise(F.col("_dt"))
            .cast("date")
            .alias("dt")
        ).distinct()
        rows = spark.table(f"{database}.{name}").groupBy("dt").agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(
            visible.join(rows, visible["dt"].eqNullSafe(rows["dt"]), "left").select(
                F.lit(name).alias("table_name"),
                visible["dt"],
                F.coalesce(rows["row_count"], F.lit(0)).cast("bigint").alias("row_count"),
            )
        )
    fct_table = spark.table(f"{database}.fct_order")
    snap_table = spark.table(f"{database}.fct_customer_day")
    register_views(spark, report_views(fct_table, snap_table))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all six dashboard tabs in one run; one row per tab with its row count.

    The six reports share the stored fact and one two-date snapshot.
    """
    fct = stored_fact(spark, source_dir)
    latest = fct.agg(F.max("order_date")).first()[0]
    snapshot = checkpointed(cust.customer_day_for_dates(fct, cust.default_snapshot_dates(latest)))
    churn = cust.churn_indicators(snapshot, reports.avg_order_gap(fct))
    tabs = {
        "segmentation": cust.customer_segmentation(snapshot, reports.ever_loyal(fct)),
        "churn_watchlist": churn_ops.churn_watchlist(churn, 200),
        "monthly_trends": reports.recent_months(reports.sales_trends_monthly(fct), 24),
        "loyalty": reports.loyalty_impact(fct),
        "location_scorecard": reports.location_scorecard(fct),
        "discounts": reports.discount_effectiveness(fct),
    }
    register_views(spark, {f"dashboard_{k}": v for k, v in tabs.items()})
    rows = [(name, df.count()) for name, df in tabs.items()]
    return spark.createDataFrame(rows, "tab string, rows bigint")


def ad_hoc_sql(spark: SparkSession, source_dir: str, sql: str | None = None) -> DataFrame:
    """Run a user's SQL over the published tables and report views (default: a revenue summary)."""
    publish_tables(spark, source_dir)
    sql = sql or (
        f"SELECT p.restaurant_id, p.revenue_net, p.orders, r.repeat_customer_rate "
        f"FROM location_performance p LEFT JOIN location_retention r USING (restaurant_id) "
        f"WHERE p.restaurant_id IN (SELECT DISTINCT restaurant_id FROM `{DATABASE}`.fct_order)"
    )
    return spark.sql(sql)
