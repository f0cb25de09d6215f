"""Reports on the order fact and on silver lines.

Each report is one declarative plan: aggregates are partial (map-side) then
final, two-level reports share one aggregate by (key, customer), and money is
summed exactly as decimal and converted to double once. Sorted reports state
their NULL order and a tie-breaker, so every run gives the same rows in the
same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from platewise.functions.money import exact_sum, line_amount, money, safe_ratio


def _month(c: str = "order_date"):
    return F.trunc(F.col(c), "month")


def revenue_by(fct: DataFrame, *keys) -> DataFrame:
    """Net revenue (exact), order count and average order value per key."""
    return (
        fct.groupBy(*keys)
        .agg(exact_sum("revenue_net").alias("revenue_net"), F.count(F.lit(1)).alias("orders"))
        .withColumn("aov", safe_ratio("revenue_net", "orders"))
    )


def sales_trends_monthly(fct: DataFrame) -> DataFrame:
    """month, revenue_net, orders, aov per calendar month of order date, NULL month last."""
    monthly = revenue_by(fct.withColumn("month", _month()), "month")
    return monthly.select("month", "revenue_net", "orders", "aov").orderBy(
        F.asc_nulls_last("month")
    )


def recent_months(trends: DataFrame, n: int = 24) -> DataFrame:
    """The last ``n`` rows of the monthly series, kept in ascending month order."""
    last = trends.orderBy(F.desc_nulls_first("month")).limit(n)
    return last.orderBy(F.asc_nulls_last("month"))


def location_performance(fct: DataFrame) -> DataFrame:
    """restaurant_id, revenue_net, orders, aov; highest revenue first, NULL revenue last."""
    return (
        revenue_by(fct, "restaurant_id")
        .select("restaurant_id", "revenue_net", "orders", "aov")
        .orderBy(F.desc_nulls_last("revenue_net"), F.asc("restaurant_id"))
    )


def discount_effectiveness(fct: DataFrame) -> DataFrame:
    """Gross, net, orders and net-to-gross ratio for discounted versus other orders."""
    return (
        fct.groupBy("has_discount")
        .agg(
            exact_sum("revenue_gross").alias("revenue_gross"),
            exact_sum("revenue_net").alias("revenue_net"),
            F.count(F.lit(1)).alias("orders"),
        )
        .withColumn("net_to_gross_ratio", safe_ratio("revenue_net", "revenue_gross"))
        .orderBy("has_discount")
    )


def _per_customer(fct: DataFrame, *keys) -> DataFrame:
    """First level of the two-level reports: rows, exact revenue and dates per (keys, customer)."""
    return fct.groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(money("revenue_net")).alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def repeat_rate(fct: DataFrame, *keys, min_orders: int = 2) -> DataFrame:
    """Share of customers (all NULL customers as one) with ``min_orders`` or more rows per key."""
    per = _per_customer(fct, *keys)
    return per.groupBy(*keys).agg(
        safe_ratio(F.count_if(F.col("n") >= min_orders), F.count(F.lit(1))).alias("repeat_rate")
    )


def loyalty_impact(fct: DataFrame) -> DataFrame:
    """Revenue, orders, AOV and repeat rate for loyal, not loyal and unflagged orders."""
    per = _per_customer(fct, "is_loyalty_member")
    return (
        per.groupBy("is_loyalty_member")
        .agg(
            F.sum("revenue").cast(DoubleType()).alias("revenue_net"),
            F.sum("n").cast(LongType()).alias("orders"),
            safe_ratio(F.count_if(F.col("n") >= 2), F.count(F.lit(1))).alias("repeat_rate"),
        )
        .select(
            "is_loyalty_member",
            "revenue_net",
            "orders",
            safe_ratio("revenue_net", "orders").alias("aov"),
            "repeat_rate",
        )
        .orderBy(F.desc_nulls_last("is_loyalty_member"))
    )


def _orders_per_week(orders, first, last):
    weeks = F.floor(F.datediff(last, first) / F.lit(7)) + F.lit(1)
    return safe_ratio(orders, weeks)


def order_frequency(fct: DataFrame, *keys) -> DataFrame:
    """Order count, first and last order date, and orders per complete week between them."""
    return (
        fct.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn(
            "orders_per_week",
            _orders_per_week(F.col("orders"), F.col("first_order_date"), F.col("last_order_date")),
        )
    )


def location_order_frequency(fct: DataFrame) -> DataFrame:
    """Per location (NULL as its own row): orders, first and last date, orders per week."""
    return order_frequency(fct, "restaurant_id").select(
        "restaurant_id", "orders", "first_order_date", "last_order_date", "orders_per_week"
    )


def location_retention(fct: DataFrame) -> DataFrame:
    """Per non-NULL location: share of its customers with two or more orders there, and orders per week.

    One aggregate by (location, customer), then one by location, gives both
    columns, so the fact is read once.
    """
    per = _per_customer(fct.where(F.col("restaurant_id").isNotNull()), "restaurant_id")
    return per.groupBy("restaurant_id").agg(
        safe_ratio(F.count_if(F.col("n") >= 2), F.count(F.lit(1))).alias("repeat_customer_rate"),
        _orders_per_week(F.sum("n"), F.min("first_date"), F.max("last_date")).alias(
            "orders_per_week"
        ),
    )


def location_scorecard(fct: DataFrame) -> DataFrame:
    """Location performance with retention rates; the NULL location gets NULL rates."""
    performance = revenue_by(fct, "restaurant_id")
    retention = location_retention(fct)
    return (
        performance.join(retention, "restaurant_id", "left")
        .select(
            "restaurant_id",
            "revenue_net",
            "orders",
            "aov",
            "repeat_customer_rate",
            "orders_per_week",
        )
        .orderBy(F.desc_nulls_last("revenue_net"), F.asc("restaurant_id"))
    )


def daily_location_sales(fct: DataFrame) -> DataFrame:
    """Per (location, order date): net revenue, orders, AOV and distinct non-NULL customers."""
    return (
        fct.groupBy("restaurant_id", "order_date")
        .agg(
            exact_sum("revenue_net").alias("revenue_net"),
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            "restaurant_id",
            "order_date",
            "revenue_net",
            "orders",
            safe_ratio("revenue_net", "orders").alias("aov"),
            "customers",
        )
    )


def discount_share_by_location_month(fct: DataFrame) -> DataFrame:
    """Per (location, month): discounted share of orders and how options moved gross to net."""
    return (
        fct.withColumn("month", _month())
        .groupBy("restaurant_id", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("has_discount")).alias("discounted_orders"),
            exact_sum("revenue_gross").alias("revenue_gross"),
            exact_sum("revenue_net").alias("revenue_net"),
        )
        .select(
            "restaurant_id",
            "month",
            "orders",
            "discounted_orders",
            safe_ratio("discounted_orders", "orders").alias("discount_share"),
            "revenue_gross",
            "revenue_net",
            safe_ratio("revenue_net", "revenue_gross").alias("net_to_gross_ratio"),
        )
    )


def ever_loyal(fct: DataFrame) -> DataFrame:
    """Per customer (NULL customers as one row): true if any order was flagged loyal; never NULL."""
    return fct.groupBy("customer_id").agg(
        F.bool_or(F.coalesce(F.col("is_loyalty_member"), F.lit(False))).alias("is_loyalty_member")
    )


def loyalty_lifetime_value(fct: DataFrame) -> DataFrame:
    """Mean lifetime net revenue and mean orders per customer, ever-loyal versus never flagged."""
    per_customer = (
        fct.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum(money("revenue_net")), money(F.lit(0.0))).alias("lifetime"),
            F.count(F.lit(1)).alias("n"),
            F.bool_or(F.coalesce(F.col("is_loyalty_member"), F.lit(False))).alias("loyal"),
        )
    )
    return (
        per_customer.groupBy(F.col("loyal").alias("is_loyalty_member"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("lifetime").cast(DoubleType()).alias("avg_lifetime_revenue"),
            F.avg("n").cast(DoubleType()).alias("avg_orders"),
        )
        .orderBy(F.desc("is_loyalty_member"))
    )


def customer_lifetime_summary(fct: DataFrame) -> DataFrame:
    """One row per customer: first and last order, orders, LTV, AOV, ever loyal, home location.

    The home location is the non-NULL location with most rows, ties to the
    smallest id; it is found with a struct minimum in the same two-level
    aggregate, without a window.
    """
    per = (
        fct.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(money("revenue_net")).alias("revenue"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.bool_or(F.coalesce(F.col("is_loyalty_member"), F.lit(False))).alias("loyal"),
        )
    )
    home_key = F.when(
        F.col("restaurant_id").isNotNull(),
        F.struct((-F.col("n")).alias("k"), F.col("restaurant_id").alias("r")),
    )
    return per.groupBy("customer_id").agg(
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
        F.sum("n").cast(LongType()).alias("orders"),
        F.sum("revenue").cast(DoubleType()).alias("ltv"),
        F.bool_or("loyal").alias("ever_loyal"),
        F.min(home_key)["r"].alias("home_restaurant_id"),
    ).select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        "orders",
        "ltv",
        safe_ratio("ltv", "orders").alias("aov"),
        "ever_loyal",
        "home_restaurant_id",
    )


def top_customers_by_location(fct: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net revenue at each location.

    The rank filter lets Spark keep only each location's top ``k`` per task
    before the shuffle, so a very large location stays cheap.
    """
    per = (
        fct.where(F.col("restaurant_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("restaurant_id", "customer_id")
        .agg(exact_sum("revenue_net").alias("revenue_net"), F.count(F.lit(1)).alias("orders"))
    )
    order = Window.partitionBy("restaurant_id").orderBy(
        F.desc_nulls_last("revenue_net"), F.desc("orders"), F.asc("customer_id")
    )
    ranked = per.withColumn("rank", F.row_number().over(order).cast(IntegerType()))
    return ranked.where(F.col("rank") <= k).select(
        "restaurant_id", "rank", "customer_id", "revenue_net", "orders"
    )


def customer_monthly_cohorts(fct: DataFrame) -> DataFrame:
    """Per (first-order month, months since): cohort size, active customers and retention."""
    active = (
        fct.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", _month().alias("month"))
        .distinct()
    )
    first = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(first))
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast(IntegerType())
    counts = with_cohort.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(cohort)
    return counts.select(
        "cohort_month",
        "month_offset",
        size.alias("cohort_size"),
        "active_customers",
        safe_ratio("active_customers", size).alias("retention"),
    )


def split_orders(fct: DataFrame) -> DataFrame:
    """Orders that became several fact rows, why, and the option amount counted repeatedly."""
    return (
        fct.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_distinct("order_date").alias("distinct_dates"),
            F.max("option_net").alias("option_net"),
        )
        .where(F.col("fact_rows") >= 2)
        .select(
            "order_id",
            "fact_rows",
            "distinct_dates",
            F.when(F.col("distinct_dates") > 1, F.lit("crosses_midnight"))
            .otherwise(F.lit("attribute_conflict"))
            .alias("reason"),
            (F.col("option_net") * (F.col("fact_rows") - 1)).alias("option_net_repeated"),
        )
    )


def previous_order_date(fct: DataFrame) -> DataFrame:
    """Every fact row with the customer's previous order date (NULL dates first, then order id).

    Only the first row of a customer's day looks back to another day; the rest follow
    a row of the same day. So rows are sorted within a day only, and days by themselves,
    which splits the guests, who share the NULL customer.
    """
    within_day = Window.partitionBy("customer_id", "order_date").orderBy(F.asc_nulls_first("order_id"))
    over_days = Window.partitionBy("_customer").orderBy(F.asc_nulls_first("_date"))
    days = (
        fct.select(F.col("customer_id").alias("_customer"), F.col("order_date").alias("_date"))
        .distinct()
        .withColumn("_before", F.lag("_date").over(over_days))
    )
    rows = fct.select("order_id", "customer_id", "order_date", F.row_number().over(within_day).alias("_row"))
    same_day = F.col("customer_id").eqNullSafe(F.col("_customer")) & F.col("order_date").eqNullSafe(F.col("_date"))
    return rows.join(days, same_day).select(
        "order_id",
        "customer_id",
        "order_date",
        F.when(F.col("_row") == 1, F.col("_before")).otherwise(F.col("order_date")).alias("previous_order_date"),
    )


def avg_order_gap(fct: DataFrame) -> DataFrame:
    """Per customer with two or more dated rows: mean days between consecutive orders.

    The mean of consecutive gaps telescopes to (last - first) / (rows - 1), so
    it needs one aggregate and no sort.
    """
    return (
        fct.where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .where(F.col("n") >= 2)
        .select(
            "customer_id",
            safe_ratio(F.datediff("last_date", "first_date"), F.col("n") - 1).alias(
                "avg_days_between_orders"
            ),
        )
    )


def channel_monthly_sales(silver_items: DataFrame) -> DataFrame:
    """Per (channel, month): distinct orders, lines and exact gross revenue."""
    return (
        silver_items.withColumn("month", _month())
        .groupBy("app_name", "month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_amount("item_price", "item_quantity")).cast(DoubleType()).alias("gross"),
        )
    )


def item_category_mix(silver_items: DataFrame) -> DataFrame:
    """Per (location, category): lines, units, gross and the category's share of the location."""
    per = silver_items.groupBy("restaurant_id", "item_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_quantity").cast(LongType()).alias("units"),
        F.sum(line_amount("item_price", "item_quantity")).alias("gross_exact"),
    )
    total = F.sum("gross_exact").over(Window.partitionBy("restaurant_id"))
    return per.select(
        "restaurant_id",
        "item_category",
        "lines",
        "units",
        F.col("gross_exact").cast(DoubleType()).alias("gross"),
        safe_ratio(F.col("gross_exact"), total).alias("share_of_location"),
    )


def option_popularity(silver_options: DataFrame) -> DataFrame:
    """Per (option group, option name): rows, units, exact amount, orders and discount rows."""
    return silver_options.groupBy("option_group_name", "option_name").agg(
        F.count(F.lit(1)).alias("option_rows"),
        F.sum("option_quantity").cast(LongType()).alias("units"),
        F.sum(line_amount("option_price", "option_quantity")).cast(DoubleType()).alias("amount"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if(F.col("option_price") < 0).alias("discount_rows"),
    )


def items_bought_together(silver_items: DataFrame) -> DataFrame:
    """Per pair of menu items found in one order: how often, and how much more often than chance.

    An item counts once per order, whatever its lines and units. Orders are first
    reduced to their distinct items, so a pair join never sees repeated lines.
    """
    baskets = silver_items.where("order_id IS NOT NULL AND item_name IS NOT NULL").select("order_id", "item_name").distinct()
    orders = baskets.select(F.count_distinct("order_id")).scalar()
    pairs = (
        baskets.withColumnRenamed("item_name", "item_a")
        .join(baskets.withColumnRenamed("item_name", "item_b"), "order_id")
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    items = baskets.groupBy("item_name").agg(F.count(F.lit(1)).alias("orders"))
    together = F.col("orders_together")
    return (
        pairs.join(items.toDF("item_a", "orders_a"), "item_a")
        .join(items.toDF("item_b", "orders_b"), "item_b")
        .select(
            "item_a",
            "item_b",
            "orders_together",
            "orders_a",
            "orders_b",
            safe_ratio(together, "orders_a").alias("confidence_a_b"),
            safe_ratio(together, "orders_b").alias("confidence_b_a"),
            safe_ratio(together * orders, F.col("orders_a") * F.col("orders_b")).alias("lift"),
        )
    )


def loyalty_before_after(fct: DataFrame, days: int = 90) -> DataFrame:
    """Per month of joining the loyalty programme: orders and revenue in the days before and after.

    Customers count if their orders reach back ``days`` days before the day they
    joined, and the data ``days`` days beyond it. That day itself counts on neither
    side. Rows are summed per customer and day before customers are joined to them.
    """
    daily = (
        fct.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(money("revenue_net")).alias("revenue"),
            F.max(F.coalesce("is_loyalty_member", F.lit(False))).alias("loyal"),
        )
    )
    latest = daily.select(F.max("order_date")).scalar()
    joined = (
        daily.groupBy("customer_id")
        .agg(F.min("order_date").alias("first_date"), F.min(F.when(F.col("loyal"), F.col("order_date"))).alias("join_date"))
        .where((F.col("first_date") <= F.date_sub("join_date", days)) & (F.date_add("join_date", days) <= latest))
        .select("customer_id", "join_date")
    )
    offset = F.datediff("order_date", "join_date")
    before, after = offset.between(-days, -1), offset.between(1, days)

    def total(column: str, window):
        return F.coalesce(F.sum(F.when(window, F.col(column))), F.lit(0))

    return (
        daily.join(joined, "customer_id")
        .groupBy(_month("join_date").alias("join_month"))
        .agg(
            F.count_if(offset == 0).alias("customers"),
            total("orders", before).cast(LongType()).alias("orders_before"),
            total("orders", after).cast(LongType()).alias("orders_after"),
            total("revenue", before).cast(DoubleType()).alias("revenue_before"),
            total("revenue", after).cast(DoubleType()).alias("revenue_after"),
        )
        .withColumn("revenue_change", safe_ratio(F.col("revenue_after") - F.col("revenue_before"), "revenue_before"))
    )


def customer_return_curve(fct: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long customers stay away, after first and after later visits.

    A visit is a day on which a customer ordered. The wait after a customer's last visit is
    still open at the latest order date; it counts as long as it is known to have lasted.
    """
    visits = fct.where("customer_id is not null and order_date is not null").select("customer_id", "order_date").distinct()
    latest = visits.agg(F.max("order_date").alias("latest"))
    own = Window.partitionBy("customer_id").orderBy("order_date")
    following = F.lead("order_date").over(own)
    visits = visits.select("order_date", following.alias("following"), F.lag("order_date").over(own).isNull().alias("first_visit"))
    # A single row, so this join sends one date to every task.
    waits = visits.join(F.broadcast(latest)).select(
        "first_visit", F.datediff(F.coalesce("following", "latest"), "order_date").alias("gap_days"), F.col("following").isNotNull().alias("ended")
    )
    gaps = waits.groupBy("first_visit", "gap_days").agg(F.count(F.lit(1)).alias("_waits"), F.count_if("ended").alias("returned"))
    by_gap = Window.partitionBy("first_visit").orderBy("gap_days")
    gaps = gaps.withColumn("waiting", F.sum("_waits").over(by_gap.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    gaps = gaps.where("gap_days >= 1 and returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("waiting")).over(by_gap.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return gaps.select("first_visit", "gap_days", "waiting", "returned", stayed.alias("still_away"))


def discount_return_effect(fct: DataFrame, silver_options: DataFrame, days: int = 30) -> DataFrame:
    """Per kind of discount: how many customers order again within ``days``, and what they then spend.

    Orders whose ``days`` are not over yet at the latest order date are left out. An order with
    several discounts counts for each; undiscounted orders form one group without a name.
    """
    known = fct.where("customer_id is not null and order_date is not null")
    own_days = known.groupBy("customer_id", "order_date").agg(F.sum(money("revenue_net")).alias("_revenue"))
    later = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date")).rangeBetween(1, days)
    after = own_days.select(
        "customer_id", "order_date", (F.count(F.lit(1)).over(later) > 0).alias("_returned"), F.coalesce(F.sum("_revenue").over(later), F.lit(0)).alias("_after")
    )
    latest = fct.agg(F.max("order_date").alias("latest"))
    counted = known.join(F.broadcast(latest), F.date_add("order_date", days) <= F.col("latest")).join(after, ["customer_id", "order_date"])
    names = silver_options.where("option_price < 0").select("order_id", F.col("option_name").alias("discount_name")).distinct()
    discounted = counted.where("has_discount").join(names, "order_id")
    rows = counted.where("not has_discount").withColumn("discount_name", F.lit(None).cast("string")).unionByName(discounted)
    return rows.groupBy("has_discount", "discount_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        safe_ratio(exact_sum("revenue_net"), F.count(F.lit(1))).alias("aov"),
        F.count_if("_returned").alias("returned"),
        safe_ratio(F.count_if("_returned"), F.count(F.lit(1))).alias("return_rate"),
        safe_ratio(F.sum("_after"), F.count(F.lit(1))).alias("revenue_after"),
    )


def same_store_sales_growth(fct: DataFrame) -> DataFrame:
    """Monthly growth over the year before, at locations that were open before that year's month."""
    months = fct.where("restaurant_id is not null and order_date is not null").groupBy("restaurant_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(money("revenue_net")).alias("revenue"), F.min("order_date").alias("_first")
    )
    opened = months.groupBy("restaurant_id").agg(F.min("_first").alias("opened"))
    base = months.select("restaurant_id", F.add_months("month", 12).alias("month"), F.col("orders").alias("orders_base"), F.col("revenue").alias("revenue_base"))
    comparable = months.join(base, ["restaurant_id", "month"]).join(opened, "restaurant_id").where(F.col("opened") < F.add_months("month", -12))
    totals = comparable.groupBy("month").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(DoubleType()).alias("revenue_net"),
        F.sum("orders_base").alias("orders_base"),
        F.sum("revenue_base").cast(DoubleType()).alias("revenue_base"),
    )

    def growth(now, before):
        return safe_ratio(now - before, before)

    aov, aov_base = safe_ratio("revenue_net", "orders"), safe_ratio("revenue_base", "orders_base")
    return totals.select(
        "*",
        growth(F.col("revenue_net"), F.col("revenue_base")).alias("revenue_growth"),
        growth(F.col("orders"), F.col("orders_base")).alias("orders_growth"),
        growth(aov, aov_base).alias("aov_growth"),
    )
