"""Refreshing a stored customer-day snapshot equals building it anew."""

import datetime as dt
import os

from platewise.operators import customers

D = dt.date
ITEMS = "order_id,lineitem_id,restaurant_id,user_id,creation_time_utc,item_price,item_quantity,is_loyalty_member\n"


def line(order, customer, day, price="10.0"):
    return f"{order},l1,r1,{customer},{day.isoformat()}T10:00:00.000Z,{price},1,true\n"


def test_days_are_filled_in_from_few_spans(spark):
    """Measures change on order days and 30 and 90 days later; all days equal a snapshot of that date."""
    first, end = D(2022, 1, 31), D(2022, 8, 5)
    orders = [("a", 0, 10.0), ("a", 0, None), ("a", 29, 5.5), ("a", 30, 1.0), ("b", 60, None), ("b", 150, 2.25), (None, 3, 1.0), ("c", 186, 4.0)]
    rows = [(customer, first + dt.timedelta(days=day), revenue) for customer, day, revenue in orders]
    fct = spark.createDataFrame(rows, "customer_id string, order_date date, revenue_net double")
    assert customers._spans(customers.daily_customer_orders(fct), None, end).count() < 40
    dates = [first + dt.timedelta(days=day) for day in range((end - first).days + 1)]
    expected = sorted(map(tuple, customers.customer_day_for_dates(fct, dates).collect()), key=str)
    assert sorted(map(tuple, customers.customer_day_range(fct).collect()), key=str) == expected
    late = dates[100]
    day_column = customers.CUSTOMER_DAY_COLUMNS.index("dt")
    assert sorted(map(tuple, customers.customer_day_range(fct, start=late).collect()), key=str) == [r for r in expected if r[day_column] >= late]
