"""Declared schemas of the silver, gold and calendar tables.

Writers project onto these schemas before storing, and readers scan with them,
so a stored table always reads back with the declared types.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SILVER_ORDER_ITEMS = _struct(
    ("order_id", StringType()),
    ("lineitem_id", StringType()),
    ("restaurant_id", StringType()),
    ("customer_id", StringType()),
    ("order_ts", TimestampType()),
    ("order_date", DateType()),
    ("item_price", DoubleType()),
    ("item_quantity", IntegerType()),
    ("is_loyalty_member", BooleanType()),
    ("item_category", StringType()),
    ("item_name", StringType()),
    ("app_name", StringType()),
    ("currency", StringType()),
    ("dt", DateType()),
)

SILVER_ORDER_OPTIONS = _struct(
    ("order_id", StringType()),
    ("lineitem_id", StringType()),
    ("option_price", DoubleType()),
    ("option_quantity", IntegerType()),
    ("option_name", StringType()),
    ("option_group_name", StringType()),
    ("dt", DateType()),
)

FCT_ORDER = _struct(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("restaurant_id", StringType()),
    ("order_ts", TimestampType()),
    ("order_date", DateType()),
    ("revenue_gross", DoubleType()),
    ("option_net", DoubleType()),
    ("revenue_net", DoubleType()),
    ("total_items", IntegerType()),
    ("has_discount", BooleanType()),
    ("is_loyalty_member", BooleanType()),
    ("dt", DateType()),
)

FCT_CUSTOMER_DAY = _struct(
    ("customer_id", StringType()),
    ("orders_to_date", IntegerType()),
    ("ltv_to_date", DoubleType()),
    ("aov_to_date", DoubleType()),
    ("orders_30d", IntegerType()),
    ("revenue_30d", DoubleType()),
    ("orders_90d", IntegerType()),
    ("revenue_90d", DoubleType()),
    ("days_since_last_order", IntegerType()),
    ("R", IntegerType()),
    ("F", IntegerType()),
    ("M", IntegerType()),
    ("rfm_segment", StringType()),
    ("clv_band", StringType()),
    ("dt", DateType()),
)

CALENDAR = _struct(
    ("date_key", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("week", IntegerType()),
    ("day_of_week", StringType()),
    ("is_weekend", BooleanType()),
    ("is_holiday", BooleanType()),
    ("holiday_name", StringType()),
)

# Bronze feeds: every column is text as delivered in the CSV files.
BRONZE_ORDER_ITEMS = _struct(
    ("order_id", StringType()),
    ("lineitem_id", StringType()),
    ("restaurant_id", StringType()),
    ("user_id", StringType()),
    ("creation_time_utc", StringType()),
    ("item_price", StringType()),
    ("item_quantity", StringType()),
    ("is_loyalty_member", StringType()),
    ("is_loyalty", StringType()),
    ("item_category", StringType()),
    ("item_name", StringType()),
    ("app_name", StringType()),
    ("currency", StringType()),
)

BRONZE_ORDER_OPTIONS = _struct(
    ("order_id", StringType()),
    ("lineitem_id", StringType()),
    ("option_price", StringType()),
    ("option_quantity", StringType()),
    ("option_name", StringType()),
    ("option_group_name", StringType()),
)

# Feed names and the header names each feed must carry.
ITEMS_FEED = "order_items"
OPTIONS_FEED = "order_item_options"
REQUIRED_COLUMNS = {
    ITEMS_FEED: (
        "order_id",
        "lineitem_id",
        "restaurant_id",
        "user_id",
        "creation_time_utc",
        "item_price",
        "item_quantity",
    ),
    OPTIONS_FEED: ("order_id", "lineitem_id", "option_price", "option_quantity"),
}
# Header alias: a file may name the loyalty flag by its short form.
LOYALTY_COLUMN = "is_loyalty_member"
LOYALTY_ALIAS = "is_loyalty"
