"""The six-order worked example: fact, snapshot and reports, against hand-computed values."""

import datetime as dt

import pytest

from platewise.plans import jobs
from tests.rawdata import RawFolder

D = dt.date

# Made-up order lines and options for the example.
ITEMS = """
ORDER_ID,LINEITEM_ID,RESTAURANT_ID,USER_ID,Creation Time UTC,ITEM_PRICE,ITEM_QUANTITY,IS_LOYALTY
o1,l1,r1,c1,2023-01-07T10:00:00.000Z,50.0,1,TRUE
o1,l2,r1,c1,2023-01-07T10:05:00.000Z,25.0,2,TRUE
o2,l1,r1,c1,2023-02-10T12:00:00.000Z,100.0,2,TRUE
o3,l1,r2,c2,2023-01-15T09:00:00.000Z,50.0,3,FALSE
o4,l1,r1,c1,2023-03-01T18:00:00.000Z,40.0,1,FALSE
o5,l1,r2,,2023-03-01T19:00:00.000Z,20.0,1,
o6,l1,r1,c3,2023-02-20T08:00:00.000Z,30.0,2,FALSE
"""
OPTIONS = """
ORDER_ID,LINEITEM_ID,OPTION_PRICE,OPTION_QUANTITY
o1,l1,5.0,2
o2,l1,25.0,1
o2,l1,-5.0,1
o3,l1,5.0,1
o6,l1,-10.0,1
o9,l1,3.0,1
"""


@pytest.fixture(scope="module")
def example():
    raw = RawFolder()
    raw.deliver("order_items", D(2023, 3, 2), ITEMS)
    raw.deliver("order_item_options", D(2023, 3, 2), OPTIONS)
    return raw.write()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fact(spark, example):
    fct = jobs.fct_order(spark, example)
    got = rows(fct, "order_id", "customer_id", "restaurant_id", "revenue_gross", "option_net",
               "revenue_net", "total_items", "has_discount", "is_loyalty_member")
    assert got == [
        ("o1", "c1", "r1", 100.0, 10.0, 110.0, 3, False, True),
        ("o2", "c1", "r1", 200.0, 20.0, 220.0, 2, True, True),
        ("o3", "c2", "r2", 150.0, 5.0, 155.0, 3, False, False),
        ("o4", "c1", "r1", 40.0, 0.0, 40.0, 1, False, False),
        ("o5", None, "r2", 20.0, 0.0, 20.0, 1, False, None),
        ("o6", "c3", "r1", 60.0, -10.0, 50.0, 2, True, False),
    ]
    o1 = fct.where("order_id = 'o1'").first()
    assert o1["order_ts"] == dt.datetime(2023, 1, 7, 10, 5) and o1["dt"] == D(2023, 1, 7)


def test_snapshot(spark, example):
    snap = jobs.fct_customer_day_dates(spark, example)
    got = rows(snap, "dt", "customer_id", "orders_to_date", "ltv_to_date", "orders_30d", "revenue_30d",
               "orders_90d", "revenue_90d", "days_since_last_order", "R", "F", "M", "rfm_segment", "clv_band")
    assert got == [
        (D(2023, 1, 30), "c1", 1, 110.0, 1, 110.0, 1, 110.0, 23, 1, 1, 1, "Churn Risk", "Low"),
        (D(2023, 1, 30), "c2", 1, 155.0, 1, 155.0, 1, 155.0, 15, 3, 1, 3, "Regular", "Medium"),
        (D(2023, 3, 1), "c1", 3, 370.0, 2, 260.0, 3, 370.0, 0, 4, 4, 4, "VIP", "Medium"),
        (D(2023, 3, 1), "c2", 1, 155.0, 0, 0.0, 1, 155.0, 45, 1, 1, 2, "Churn Risk", "Medium"),
        (D(2023, 3, 1), "c3", 1, 50.0, 1, 50.0, 1, 50.0, 9, 2, 1, 1, "Churn Risk", "Low"),
    ]


def test_range_snapshot_agrees_on_those_dates(spark, example):
    full = jobs.fct_customer_day_range(spark, example)
    picked = full.where("dt in (date'2023-01-30', date'2023-03-01')")
    cols = [c for c in full.columns]
    assert rows(picked, *cols) == rows(jobs.fct_customer_day_dates(spark, example), *cols)
    c2 = full.where("customer_id = 'c2'")
    assert c2.count() == (D(2023, 3, 1) - D(2023, 1, 15)).days + 1


def test_reports(spark, example):
    assert rows(jobs.customer_segmentation(spark, example), "clv_band", "rfm_segment", "is_loyalty_member",
                "customer_count") == sorted([("Medium", "VIP", True, 1), ("Medium", "Churn Risk", False, 1),
                                             ("Low", "Churn Risk", False, 1)])
    churn = {r["customer_id"]: r for r in jobs.churn_indicators(spark, example).collect()}
    assert (churn["c1"]["at_risk"], churn["c1"]["avg_days_between_orders"]) == (False, 26.5)
    assert churn["c1"]["spend_change_pct"] == pytest.approx(150 / 110)
    assert (churn["c2"]["at_risk"], churn["c2"]["avg_days_between_orders"], churn["c2"]["spend_change_pct"]) == (
        True, None, -1.0)
    assert (churn["c3"]["at_risk"], churn["c3"]["spend_change_pct"]) == (False, None)
    monthly = [tuple(r) for r in jobs.sales_trends_monthly(spark, example).collect()]
    assert monthly == [(D(2023, 1, 1), 265.0, 2, 132.5), (D(2023, 2, 1), 270.0, 2, 135.0),
                       (D(2023, 3, 1), 60.0, 2, 30.0)]
    loyalty = {r[0]: tuple(r)[1:] for r in jobs.loyalty_impact(spark, example).collect()}
    assert loyalty[True] == (330.0, 2, 165.0, 1.0)
    assert loyalty[False][:2] == (245.0, 3) and loyalty[False][3] == 0.0
    assert loyalty[None] == (20.0, 1, 20.0, 0.0)
    assert [tuple(r) for r in jobs.location_performance(spark, example).collect()] == [
        ("r1", 420.0, 4, 105.0), ("r2", 175.0, 2, 87.5)]
    discounts = {r[0]: tuple(r)[1:] for r in jobs.discount_effectiveness(spark, example).collect()}
    assert discounts[False][:3] == (310.0, 325.0, 4) and discounts[False][3] == pytest.approx(325 / 310)
    assert discounts[True][:3] == (260.0, 270.0, 2) and discounts[True][3] == pytest.approx(270 / 260)
    retention = {r[0]: tuple(r)[1:] for r in jobs.location_retention(spark, example).collect()}
    assert retention["r1"] == (0.5, pytest.approx(4 / 8)) and retention["r2"] == (0.0, pytest.approx(2 / 7))


def test_reports_agree_on_totals(spark, example):
    total = sum(r["revenue_net"] for r in jobs.sales_trends_monthly(spark, example).collect())
    assert total == sum(r["revenue_net"] for r in jobs.location_performance(spark, example).collect())
    assert total == sum(r["revenue_net"] for r in jobs.discount_effectiveness(spark, example).collect())
    assert total == sum(r["revenue_net"] for r in jobs.loyalty_impact(spark, example).collect())
