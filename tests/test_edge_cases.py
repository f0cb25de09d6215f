"""One test per semantic rule: splitting, parsing, options, gaps, windows and severities."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.functions import ranking
from platewise.operators import churn, customers
from platewise.plans import jobs
from tests.rawdata import RawFolder

D = dt.date
ITEM_HEADER = "order_id,lineitem_id,restaurant_id,user_id,creation_time_utc,item_price,item_quantity,is_loyalty_member"
OPTION_HEADER = "order_id,lineitem_id,option_price,option_quantity"


def folder(items, options=None, day=D(2023, 3, 10), option_header=OPTION_HEADER, item_header=ITEM_HEADER):
    raw = RawFolder().deliver("order_items", day, item_header + "\n" + items)
    if options is not None:
        raw.deliver("order_item_options", day, option_header + "\n" + options)
    return raw.write()


def test_order_crossing_midnight_becomes_two_rows_each_with_full_options(spark):
    src = folder(
        "o1,l1,r1,c1,2023-03-08T23:59:00.000Z,10.0,1,true\no1,l2,r1,c1,2023-03-09T00:01:00.000Z,10.0,1,true",
        "o1,l1,5.0,1",
    )
    fct = jobs.fct_order(spark, src).orderBy("order_date").collect()
    assert [(r["order_date"], r["option_net"], r["revenue_net"]) for r in fct] == [
        (D(2023, 3, 8), 5.0, 15.0),
        (D(2023, 3, 9), 5.0, 15.0),
    ]
    split = jobs.split_orders(spark, src).collect()
    assert [(r["reason"], r["option_net_repeated"]) for r in split] == [("crosses_midnight", 5.0)]


def test_options_attach_by_order_and_discount_flag_ignores_quantity(spark):
    src = folder(
        "o1,l1,r1,c1,2023-03-08T10:00:00.000Z,10.0,1,true",
        "o1,unknown,-1.0,0\no9,l1,3.0,1",
    )
    row = jobs.fct_order(spark, src).first()
    assert (row["has_discount"], row["option_net"]) == (True, 0.0)
    assert jobs.orphan_options(spark, src).select("order_id").collect()[0][0] == "o9"


def test_unparseable_price_keeps_order_with_null_revenue(spark):
    src = folder("o1,l1,r1,c1,2023-03-08T10:00:00.000Z,abc,2,true")
    row = jobs.fct_order(spark, src).first()
    assert (row["revenue_gross"], row["revenue_net"], row["total_items"]) == (None, None, 2)
    assert jobs.sales_trends_monthly(spark, src).first()["orders"] == 1


def test_time_and_quantity_parsing_rules(spark):
    src = folder(
        "o1,l1,r1,c1,2023-03-08T11:03:32Z,1.0,2.7,true\n"
        "o2,l1,r1,c1,junk,1.0,1,true\n"
        "o3,l1,r1,c1,2023-03-08T11:03:32.123-0500,1.0,1,yes\n"
        "o4,l1,r1,c1,2023-03-08T23:30:00.000-05:00,$9.99,two,maybe"
    )
    silver = {r["order_id"]: r for r in jobs.OrderTables(spark, src).silver_items.collect()}
    strict = {r["order_id"]: r for r in jobs.conform_items_v2_pattern(spark, src).collect()}
    assert silver["o1"]["order_ts"] == dt.datetime(2023, 3, 8, 11, 3, 32) and strict["o1"]["order_ts"] is None
    assert silver["o1"]["item_quantity"] == 2
    assert silver["o2"]["order_date"] is None
    assert silver["o3"]["order_ts"] is None and strict["o3"]["order_ts"] == dt.datetime(2023, 3, 8, 16, 3, 32, 123000)
    assert silver["o4"]["order_date"] == D(2023, 3, 9)
    assert (silver["o4"]["item_price"], silver["o4"]["item_quantity"], silver["o4"]["is_loyalty_member"]) == (
        None, None, None)
    reasons = {r["order_id"]: r["reasons"] for r in jobs.quarantine_bad_item_rows(spark, src).collect()}
    assert reasons["o2"] == ["bad_timestamp"]
    assert reasons["o3"] == ["bad_timestamp"]
    assert reasons["o4"] == ["bad_price", "bad_quantity", "bad_loyalty"]


def test_gaps_frequency_and_trailing_windows(spark):
    src = folder(
        "a,l1,r1,c1,2023-01-01T10:00:00.000Z,1.0,1,true\n"
        "b,l1,r1,c1,2023-01-01T11:00:00.000Z,1.0,1,true\n"
        "c,l1,r1,c1,2023-01-11T10:00:00.000Z,1.0,1,true\n"
        "d,l1,r2,c2,2023-01-01T10:00:00.000Z,1.0,1,true\n"
        "e,l1,r2,c2,2023-01-07T10:00:00.000Z,1.0,1,true\n"
        "f,l1,r3,c3,2023-01-01T10:00:00.000Z,1.0,1,true\n"
        "g,l1,r3,c3,2023-01-08T10:00:00.000Z,1.0,1,true"
    )
    gaps = {r[0]: r[1] for r in jobs.avg_order_gap(spark, src).collect()}
    assert gaps["c1"] == 5.0
    per_week = {r["restaurant_id"]: r["orders_per_week"] for r in jobs.location_order_frequency(spark, src).collect()}
    assert (per_week["r2"], per_week["r3"]) == (2.0, 1.0)
    fct = jobs.OrderTables(spark, src).fct_order
    snap = customers.customer_day_for_dates(fct, [D(2023, 1, 30), D(2023, 1, 31)])
    c2 = {r["dt"]: (r["orders_30d"], r["orders_90d"]) for r in snap.where("customer_id = 'c2'").collect()}
    assert c2[D(2023, 1, 30)] == (2, 2)
    assert c2[D(2023, 1, 31)] == (1, 2)
    dense = customers.customer_day_range(fct, end=D(2023, 1, 31))
    c2_dense = {r["dt"]: r["orders_30d"] for r in dense.where("customer_id = 'c2'").collect()}
    assert (c2_dense[D(2023, 1, 30)], c2_dense[D(2023, 1, 31)]) == (2, 1)


def test_severity_boundaries_are_strict(spark):
    rows = spark.createDataFrame(
        [("a", 15.0, -0.2), ("b", 30.0, -0.5), ("c", 30.5, -0.51), ("d", None, None)],
        "customer_id string, avg_days_between_orders double, spend_change_pct double",
    )
    got = {r[0]: (r[3], r[4]) for r in churn.churn_severity(rows).collect()}
    assert got == {"a": ("none", "none"), "b": ("medium", "medium"), "c": ("high", "high"), "d": ("none", "none")}


def test_watchlist_cap_is_ordered_and_formatted(spark):
    rows = spark.createDataFrame(
        [(f"c{i:03d}", dt.date(2023, 1, 1), 50, 0, 0.0, 0, 0.0, True, 26.5, -0.235) for i in range(201)],
        "customer_id string, dt date, days_since_last_order int, orders_30d int, revenue_30d double, "
        "orders_90d int, revenue_90d double, at_risk boolean, avg_days_between_orders double, "
        "spend_change_pct double",
    )
    top = churn.churn_watchlist(rows, 200).collect()
    assert len(top) == 200 and top[0]["customer_id"] == "c000" and top[-1]["customer_id"] == "c199"
    assert (top[0]["spend_change_display"], top[0]["avg_gap_display"]) == ("-23.5%", "26.5")


@pytest.mark.parametrize("narrow", [False, True])
def test_scores_by_cutoffs_equal_scores_by_rank(spark, narrow):
    # Groups of made-up values: few and many rows, ties, missing values, all equal, a heavy tail.
    rng = random.Random(2)
    groups = {
        "few": [None, 3.0, 1.0, 1.0, 2.0, 5.0, 5.0, 4.0, None, 0.5], "one": [7.0], "equal": [2.0] * 9, "missing": [None] * 4,
        "tail": [rng.random() ** -3 for _ in range(9000)], "ties": [float(rng.randrange(7)) for _ in range(5003)], "near": [-1.5, 1.5, 1.5, 2.5, 3.0, 9.0],
    }
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    df = df.withColumn("key", F.coalesce("v", F.lit(float("-inf")))).cache()
    source = ranking.narrowed(df, "g", "key") if narrow else df
    scored = df.join(ranking.cutoffs(source, "g", F.col("key"), "limits"), "g").select("g", "v", ranking.score(F.col("key"), "limits").alias("score"))
    rank, rows = F.rank().over(Window.partitionBy("g").orderBy(F.asc_nulls_first("v"))), F.count(F.lit(1)).over(Window.partitionBy("g"))
    ranked = df.withColumn("_rank", rank).withColumn("_rows", rows).select("g", "v", F.expr("1 + (5 * (_rank - 1)) div _rows").alias("score"))
    assert sorted(map(tuple, scored.collect()), key=str) == sorted(map(tuple, ranked.collect()), key=str)


def test_ever_loyal_never_null_and_repeat_rate_is_double(spark):
    src = folder(
        "a,l1,r1,,2023-01-01T10:00:00.000Z,1.0,1,\n"
        "b,l1,r1,,2023-01-02T10:00:00.000Z,1.0,1,\n"
        "c,l1,r1,c1,2023-01-03T10:00:00.000Z,1.0,1,\n"
        "d,l1,r1,c2,2023-01-03T10:00:00.000Z,1.0,1,false"
    )
    loyal = {r[0]: r[1] for r in jobs.ever_loyal(spark, src).collect()}
    assert loyal == {None: False, "c1": False, "c2": False}
    rate = jobs.location_retention(spark, src).first()["repeat_customer_rate"]
    assert rate == pytest.approx(1 / 3) and isinstance(rate, float)
