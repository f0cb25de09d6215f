"""Item pairs, loyalty before and after joining, and previous orders, against hand-computed values."""

import datetime as dt

import pytest

from platewise.operators.reports import previous_order_date
from platewise.plans import jobs
from tests.rawdata import RawFolder

D = dt.date

# Made-up order lines for the tests.
BASKETS = """
ORDER_ID,LINEITEM_ID,RESTAURANT_ID,USER_ID,Creation Time UTC,ITEM_PRICE,ITEM_QUANTITY,IS_LOYALTY,ITEM_NAME
o1,l1,r1,c1,2023-01-01T10:00:00.000Z,5.0,1,FALSE,soup
o1,l2,r1,c1,2023-01-01T10:00:00.000Z,5.0,3,FALSE,bread
o1,l3,r1,c1,2023-01-01T10:00:00.000Z,5.0,1,FALSE,soup
o2,l1,r1,c2,2023-01-02T10:00:00.000Z,5.0,1,FALSE,soup
o2,l2,r2,c3,2023-01-03T10:00:00.000Z,5.0,1,FALSE,bread
o3,l1,r1,c1,2023-01-04T10:00:00.000Z,5.0,1,FALSE,soup
o4,l1,r1,c1,2023-01-04T10:00:00.000Z,5.0,1,FALSE,tea
o4,l2,r1,c1,2023-01-04T10:00:00.000Z,5.0,1,FALSE,
,l1,r1,c1,2023-01-04T10:00:00.000Z,5.0,1,FALSE,tea
,l2,r1,c1,2023-01-04T10:00:00.000Z,5.0,1,FALSE,soup
"""
JOINERS = """
ORDER_ID,LINEITEM_ID,RESTAURANT_ID,USER_ID,Creation Time UTC,ITEM_PRICE,ITEM_QUANTITY,IS_LOYALTY
a1,l1,r1,c1,2023-01-01T10:00:00.000Z,7.0,1,FALSE
a2,l1,r1,c1,2023-01-05T10:00:00.000Z,10.0,1,FALSE
a3,l1,r1,c1,2023-01-14T10:00:00.000Z,10.0,1,FALSE
a4,l1,r1,c1,2023-01-15T10:00:00.000Z,99.0,1,TRUE
a5,l1,r1,c1,2023-01-25T10:00:00.000Z,30.0,1,FALSE
a6,l1,r1,c1,2023-01-26T10:00:00.000Z,50.0,1,TRUE
b1,l1,r1,c2,2023-01-01T10:00:00.000Z,7.0,1,FALSE
b2,l1,r1,c2,2023-02-19T10:00:00.000Z,7.0,1,TRUE
d1,l1,r1,c3,2023-01-10T10:00:00.000Z,7.0,1,TRUE
e1,l1,r1,c4,2023-01-01T10:00:00.000Z,7.0,1,FALSE
e2,l1,r1,c4,2023-03-01T10:00:00.000Z,7.0,1,TRUE
g1,l1,r1,,2023-05-01T10:00:00.000Z,7.0,1,TRUE
"""


def folder(lines: str) -> str:
    return RawFolder().deliver("order_items", D(2023, 5, 2), lines).write()


def test_item_pairs_count_orders_once(spark):
    rows = jobs.items_bought_together(spark, folder(BASKETS)).collect()
    assert [tuple(r) for r in rows] == [("bread", "soup", 2, 2, 3, 1.0, pytest.approx(2 / 3), pytest.approx(2 * 4 / 6))]


def test_loyalty_windows_leave_out_the_joining_day(spark):
    rows = jobs.loyalty_before_after(spark, folder(JOINERS), days=10).orderBy("join_month").collect()
    assert [tuple(r) for r in rows] == [
        (D(2023, 1, 1), 1, 2, 1, 20.0, 30.0, 0.5),
        (D(2023, 2, 1), 1, 0, 0, 0.0, 0.0, None),
    ]


def test_previous_order_date_with_guests_and_missing_dates(spark):
    rows = [
        ("o2", "c1", D(2023, 1, 5), D(2023, 1, 1)),
        ("o3", "c1", D(2023, 1, 5), D(2023, 1, 5)),
        ("o1", "c1", D(2023, 1, 1), None),
        ("o9", "c1", None, None),
        ("o8", "c1", None, None),
        ("g2", None, D(2023, 1, 2), D(2023, 1, 1)),
        ("g1", None, D(2023, 1, 1), None),
        (None, "c2", D(2023, 1, 3), None),
        ("o7", "c2", D(2023, 1, 3), D(2023, 1, 3)),
    ]
    given = spark.createDataFrame([r[:3] for r in rows], "order_id string, customer_id string, order_date date")
    assert sorted(map(str, map(tuple, previous_order_date(given).collect()))) == sorted(map(str, rows))
