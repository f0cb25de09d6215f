"""Distinct-customer estimates of many small groups, and option files with colliding names."""

import datetime as dt

from pyspark.sql import functions as F

from platewise.operators.approx import approx_distinct_customers_by_location_month

D = dt.date

# Made-up order line and options for the test.
ITEM = """
ORDER_ID,LINEITEM_ID,RESTAURANT_ID,USER_ID,Creation Time UTC,ITEM_PRICE,ITEM_QUANTITY,IS_LOYALTY
o1,l1,r1,c1,2023-01-01T10:00:00.000Z,50.0,1,FALSE
"""
OPTIONS = """
ORDER_ID,LINEITEM_ID,OPTION_PRICE,OPTION_QUANTITY
o1,l1,2.0,1
"""
COLLIDING = """
ORDER_ID,LINEITEM_ID,OPTION_PRICE,OPTION_QUANTITY,option_price
o1,l1,5.0,1,5.0
"""


def test_estimates_stay_within_five_percent_in_every_group(spark):
    sizes = spark.range(3000).selectExpr("id", "CASE WHEN id = 7 THEN 60000 ELSE id % 40 END AS n")
    rows = sizes.selectExpr("id", "explode(sequence(0, n)) AS k").selectExpr(
        "CAST(id AS string) AS restaurant_id",
        "DATE'2023-01-05' AS order_date",
        "IF(k = 0, NULL, concat(id, '-', k)) AS customer_id",
    )
    exact = rows.groupBy("restaurant_id").agg(F.count_distinct("customer_id").alias("exact"))
    both = approx_distinct_customers_by_location_month(rows).join(exact, "restaurant_id")
    assert both.count() == 3000
    assert both.where("abs(approx_customers - exact) > 0.05 * exact").count() == 0
