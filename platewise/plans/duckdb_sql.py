"""The jobs restated as DuckDB SQL over the raw tables, as an independent check.

Each constant is one complete query over views named like the raw tables
(``order_item_rows``, ``order_option_rows``, ``feed_files``, ...). The SQL is
written from the same definitions as the Spark jobs but shares no code with
them, so agreement between the two is evidence that both follow the rules.
The test suite runs both and compares the rows.
"""

# Stages shared by every order query: header check, silver lines and options,
# line totals, option totals and the order fact.
LINEAGE_CTES = r"""
hdr AS (
    SELECT file_path, feed, ingest_dt,
           list_transform(string_split(header, ','),
               lambda x: replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), ' ', '_'))
               AS normalized_columns
    FROM feed_files
),
hdr_aliased AS (
    SELECT *,
           CASE WHEN list_contains(normalized_columns, 'is_loyalty_member') THEN normalized_columns
                ELSE list_transform(normalized_columns,
                        lambda x: CASE WHEN x = 'is_loyalty' THEN 'is_loyalty_member' ELSE x END)
           END AS aliased
    FROM hdr
),
hdr_checked AS (
    SELECT file_path, feed, ingest_dt, normalized_columns,
           list_filter(
               CASE WHEN feed = 'order_items'
                        THEN ['order_id', 'lineitem_id', 'restaurant_id', 'user_id',
                              'creation_time_utc', 'item_price', 'item_quantity']
                    WHEN feed = 'order_item_options'
                        THEN ['order_id', 'lineitem_id', 'option_price', 'option_quantity']
                    ELSE CAST([] AS VARCHAR[]) END,
               lambda r: NOT list_contains(aliased, r)) AS missing_columns,
           list_sort(list_distinct(list_filter(normalized_columns,
               lambda x: len(list_filter(normalized_columns, lambda y: y = x)) > 1)))
               AS duplicate_columns
    FROM hdr_aliased
),
hdr_ok AS (
    SELECT *, len(missing_columns) = 0 AND len(duplicate_columns) = 0 AS file_ok FROM hdr_checked
),
header_check AS (
    SELECT file_path, feed, ingest_dt, normalized_columns, missing_columns, duplicate_columns,
           file_ok,
           CASE WHEN feed = 'order_items'
                THEN bool_and(file_ok) OVER (PARTITION BY feed, ingest_dt)
                ELSE file_ok END AS batch_accepted
    FROM hdr_ok
),
item_src AS (
    SELECT r.*,
           CASE WHEN list_contains(h.normalized_columns, 'is_loyalty_member')
                THEN r.is_loyalty_member ELSE r.is_loyalty END AS loyalty_text,
           regexp_replace(r.item_price, '^\s+|\s+$', '', 'g') AS price_text,
           regexp_replace(r.item_quantity, '^\s+|\s+$', '', 'g') AS quantity_text
    FROM order_item_rows r
    JOIN header_check h ON h.file_path = r.file_path AND h.feed = 'order_items'
    WHERE h.batch_accepted
),
item_typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(creation_time_utc,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(creation_time_utc AS TIMESTAMPTZ) END AS ts
    FROM item_src
),
silver_items AS (
    SELECT order_id, lineitem_id, restaurant_id, user_id AS customer_id,
           ts AS order_ts,
           CAST(timezone('UTC', ts) AS DATE) AS order_date,
           CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(TRY_CAST(price_text AS DECIMAL(18, 6)) AS DOUBLE) END AS item_price,
           CASE WHEN regexp_full_match(quantity_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trunc(TRY_CAST(quantity_text AS DECIMAL(18, 6))) AS INTEGER) END
               AS item_quantity,
           CASE WHEN lower(regexp_replace(loyalty_text, '^\s+|\s+$', '', 'g'))
                     IN ('true', 't', 'yes', 'y', '1') THEN TRUE
                WHEN lower(regexp_replace(loyalty_text, '^\s+|\s+$', '', 'g'))
                     IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS is_loyalty_member,
           item_category, item_name, app_name, currency,
           CAST(timezone('UTC', ts) AS DATE) AS dt,
           ingest_dt
    FROM item_typed
),
option_src AS (
    SELECT r.*,
           regexp_replace(r.option_price, '^\s+|\s+$', '', 'g') AS price_text,
           regexp_replace(r.option_quantity, '^\s+|\s+$', '', 'g') AS quantity_text
    FROM order_option_rows r
    LEFT JOIN header_check h ON h.file_path = r.file_path AND h.feed = 'order_item_options'
    WHERE coalesce(h.file_ok, TRUE)
),
options_typed AS (
    SELECT order_id, lineitem_id,
           CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(TRY_CAST(price_text AS DECIMAL(18, 6)) AS DOUBLE) END AS option_price,
           CASE WHEN regexp_full_match(quantity_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trunc(TRY_CAST(quantity_text AS DECIMAL(18, 6))) AS INTEGER) END
               AS option_quantity,
           option_name, option_group_name, ingest_dt
    FROM option_src
),
order_first_date AS (
    SELECT order_id, min(order_date) AS dt FROM silver_items
    WHERE order_id IS NOT NULL GROUP BY order_id
),
silver_options AS (
    SELECT o.order_id, o.lineitem_id, o.option_price, o.option_quantity,
           o.option_name, o.option_group_name, d.dt, o.ingest_dt
    FROM options_typed o LEFT JOIN order_first_date d ON d.order_id = o.order_id
),
item_totals AS (
    SELECT order_id, restaurant_id, customer_id, order_date, is_loyalty_member,
           CAST(sum(CAST(item_price AS DECIMAL(18, 6)) * item_quantity) AS DOUBLE) AS revenue_gross,
           CAST(sum(item_quantity) AS INTEGER) AS total_items,
           max(order_ts) AS order_ts
    FROM silver_items
    GROUP BY order_id, restaurant_id, customer_id, order_date, is_loyalty_member
),
option_totals AS (
    SELECT order_id,
           CAST(sum(CAST(option_price AS DECIMAL(18, 6)) * option_quantity) AS DOUBLE) AS option_net,
           bool_or(coalesce(option_price < 0, FALSE)) AS has_discount
    FROM options_typed
    GROUP BY order_id
),
fct_order AS (
    SELECT i.order_id, i.customer_id, i.restaurant_id, i.order_ts, i.order_date,
           i.revenue_gross,
           coalesce(o.option_net, 0.0) AS option_net,
           i.revenue_gross + coalesce(o.option_net, 0.0) AS revenue_net,
           i.total_items,
           coalesce(o.has_discount, FALSE) AS has_discount,
           i.is_loyalty_member,
           i.order_date AS dt
    FROM item_totals i LEFT JOIN option_totals o ON o.order_id = i.order_id
)
"""


def _with(body: str, extra: str = "") -> str:
    ctes = LINEAGE_CTES + ("," + extra if extra else "")
    return "WITH " + ctes + "\n" + body


FEED_HEADER_CHECK_SQL = _with("SELECT * FROM header_check")

SILVER_ORDER_ITEMS_SQL = _with(
    "SELECT * EXCLUDE (ingest_dt) FROM silver_items"
)

SILVER_ORDER_OPTIONS_SQL = _with(
    "SELECT * EXCLUDE (ingest_dt) FROM silver_options"
)

ITEM_TOTALS_SQL = _with("SELECT * FROM item_totals")

OPTION_TOTALS_SQL = _with("SELECT * FROM option_totals")

FCT_ORDER_SQL = _with("SELECT * FROM fct_order")

SALES_TRENDS_MONTHLY_SQL = _with(
    """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_net,
       count(*) AS orders,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS aov
FROM fct_order GROUP BY 1 ORDER BY 1 NULLS LAST
"""
)

LOCATION_PERFORMANCE_SQL = _with(
    """
SELECT restaurant_id,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_net,
       count(*) AS orders,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS aov
FROM fct_order GROUP BY 1 ORDER BY revenue_net DESC NULLS LAST, restaurant_id
"""
)

DISCOUNT_EFFECTIVENESS_SQL = _with(
    """
SELECT has_discount,
       CAST(sum(CAST(revenue_gross AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_gross,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_net,
       count(*) AS orders,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE)
           / nullif(CAST(sum(CAST(revenue_gross AS DECIMAL(38, 6))) AS DOUBLE), 0)
           AS net_to_gross_ratio
FROM fct_order GROUP BY 1
"""
)

LOYALTY_IMPACT_SQL = _with(
    """
SELECT is_loyalty_member,
       CAST(sum(revenue) AS DOUBLE) AS revenue_net,
       CAST(sum(n) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DOUBLE) / nullif(sum(n), 0) AS aov,
       count(*) FILTER (WHERE n >= 2) * 1.0 / count(*) AS repeat_rate
FROM (
    SELECT is_loyalty_member, customer_id, count(*) AS n,
           sum(CAST(revenue_net AS DECIMAL(38, 6))) AS revenue
    FROM fct_order GROUP BY 1, 2
) GROUP BY 1
"""
)

LOCATION_RETENTION_SQL = _with(
    """
SELECT restaurant_id,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_customer_rate,
       CAST(sum(n) AS DOUBLE)
           / (datediff('day', min(first_date), max(last_date)) // 7 + 1) AS orders_per_week
FROM (
    SELECT restaurant_id, customer_id, count(*) AS n,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM fct_order WHERE restaurant_id IS NOT NULL GROUP BY 1, 2
) GROUP BY 1
"""
)

LOCATION_ORDER_FREQUENCY_SQL = _with(
    """
SELECT restaurant_id, count(*) AS orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(count(*) AS DOUBLE)
           / (datediff('day', min(order_date), max(order_date)) // 7 + 1) AS orders_per_week
FROM fct_order GROUP BY 1
"""
)

DAILY_LOCATION_SALES_SQL = _with(
    """
SELECT restaurant_id, order_date,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_net,
       count(*) AS orders,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS aov,
       count(DISTINCT customer_id) AS customers
FROM fct_order GROUP BY 1, 2
"""
)

EVER_LOYAL_SQL = _with(
    """
SELECT customer_id, bool_or(coalesce(is_loyalty_member, FALSE)) AS is_loyalty_member
FROM fct_order GROUP BY 1
"""
)

AVG_ORDER_GAP_SQL = _with(
    """
SELECT customer_id,
       CAST(datediff('day', min(order_date), max(order_date)) AS DOUBLE) / (count(*) - 1)
           AS avg_days_between_orders
FROM fct_order WHERE order_date IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""
)

SPLIT_ORDERS_SQL = _with(
    """
SELECT order_id, count(*) AS fact_rows, count(DISTINCT order_date) AS distinct_dates,
       CASE WHEN count(DISTINCT order_date) > 1 THEN 'crosses_midnight'
            ELSE 'attribute_conflict' END AS reason,
       max(option_net) * (count(*) - 1) AS option_net_repeated
FROM fct_order WHERE order_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""
)

CHANNEL_MONTHLY_SALES_SQL = _with(
    """
SELECT app_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(CAST(item_price AS DECIMAL(18, 6)) * item_quantity) AS DOUBLE) AS gross
FROM silver_items GROUP BY 1, 2
"""
)

OPTION_POPULARITY_SQL = _with(
    """
SELECT option_group_name, option_name, count(*) AS option_rows,
       CAST(sum(option_quantity) AS BIGINT) AS units,
       CAST(sum(CAST(option_price AS DECIMAL(18, 6)) * option_quantity) AS DOUBLE) AS amount,
       count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE option_price < 0) AS discount_rows
FROM silver_options GROUP BY 1, 2
"""
)

CUSTOMER_LIFETIME_SUMMARY_SQL = _with(
    """
SELECT customer_id,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS orders,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) AS ltv,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS aov,
       bool_or(coalesce(is_loyalty_member, FALSE)) AS ever_loyal,
       (SELECT h.restaurant_id FROM fct_order h
        WHERE h.customer_id = f.customer_id AND h.restaurant_id IS NOT NULL
        GROUP BY h.restaurant_id ORDER BY count(*) DESC, h.restaurant_id LIMIT 1)
           AS home_restaurant_id
FROM fct_order f WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)

# The customer-day snapshot at the two default dates (latest order date L and
# L - 30), the base of the churn and segmentation reports.
SNAPSHOT_CTES = r"""
latest AS (SELECT max(order_date) AS l FROM fct_order),
snap_dates AS (
    SELECT l AS dt FROM latest UNION ALL SELECT CAST(l - INTERVAL 30 DAY AS DATE) FROM latest
),
known AS (
    SELECT * FROM fct_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
measures AS (
    SELECT k.customer_id, d.dt,
           CAST(count(*) AS INTEGER) AS orders_to_date,
           CAST(sum(CAST(k.revenue_net AS DECIMAL(38, 6))) AS DOUBLE) AS ltv_to_date,
           CAST(count(*) FILTER (WHERE k.order_date > d.dt - 30) AS INTEGER) AS orders_30d,
           coalesce(CAST(sum(CAST(k.revenue_net AS DECIMAL(38, 6)))
                FILTER (WHERE k.order_date > d.dt - 30) AS DOUBLE), 0.0) AS revenue_30d,
           CAST(count(*) FILTER (WHERE k.order_date > d.dt - 90) AS INTEGER) AS orders_90d,
           coalesce(CAST(sum(CAST(k.revenue_net AS DECIMAL(38, 6)))
                FILTER (WHERE k.order_date > d.dt - 90) AS DOUBLE), 0.0) AS revenue_90d,
           CAST(datediff('day', max(k.order_date), d.dt) AS INTEGER) AS days_since_last_order
    FROM known k JOIN snap_dates d ON k.order_date <= d.dt
    GROUP BY k.customer_id, d.dt
),
ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY dt) AS n,
           rank() OVER (PARTITION BY dt ORDER BY days_since_last_order DESC) AS r_rank,
           rank() OVER (PARTITION BY dt ORDER BY orders_to_date ASC) AS f_rank,
           rank() OVER (PARTITION BY dt ORDER BY ltv_to_date ASC NULLS FIRST) AS m_rank
    FROM measures
),
scored AS (
    SELECT *,
           CAST(1 + (5 * (r_rank - 1)) // n AS INTEGER) AS R,
           CAST(1 + (5 * (f_rank - 1)) // n AS INTEGER) AS F,
           CAST(1 + (5 * (m_rank - 1)) // n AS INTEGER) AS M
    FROM ranked
),
snapshot AS (
    SELECT customer_id, orders_to_date, ltv_to_date,
           ltv_to_date / orders_to_date AS aov_to_date,
           orders_30d, revenue_30d, orders_90d, revenue_90d, days_since_last_order, R, F, M,
           CASE WHEN R >= 4 AND F >= 4 AND M >= 4 THEN 'VIP'
                WHEN R >= 4 AND F <= 2 THEN 'New'
                WHEN R <= 2 AND F <= 2 THEN 'Churn Risk'
                ELSE 'Regular' END AS rfm_segment,
           CASE WHEN M = 5 THEN 'High' WHEN M = 1 THEN 'Low' ELSE 'Medium' END AS clv_band,
           dt
    FROM scored
),
gaps AS (
    SELECT customer_id,
           CAST(datediff('day', min(order_date), max(order_date)) AS DOUBLE) / (count(*) - 1)
               AS avg_days_between_orders
    FROM fct_order WHERE order_date IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
),
churn AS (
    SELECT s.customer_id, s.dt, s.days_since_last_order, s.orders_30d, s.revenue_30d,
           s.orders_90d, s.revenue_90d, s.days_since_last_order >= 45 AS at_risk,
           g.avg_days_between_orders,
           (s.revenue_30d - p.revenue_30d) / nullif(p.revenue_30d, 0) AS spend_change_pct
    FROM snapshot s
    LEFT JOIN snapshot p ON p.customer_id = s.customer_id AND p.dt = s.dt - 30
    LEFT JOIN gaps g ON g.customer_id = s.customer_id
    WHERE s.dt = (SELECT l FROM latest)
)
"""

FCT_CUSTOMER_DAY_DATES_SQL = _with("SELECT * FROM snapshot", SNAPSHOT_CTES)

CHURN_INDICATORS_SQL = _with("SELECT * FROM churn", SNAPSHOT_CTES)

AT_RISK_COUNT_SQL = _with(
    """
SELECT max(dt) AS dt, count(*) FILTER (WHERE at_risk) AS at_risk_customers, count(*) AS customers
FROM churn
""",
    SNAPSHOT_CTES,
)

CUSTOMER_SEGMENTATION_SQL = _with(
    """
SELECT s.clv_band, s.rfm_segment, coalesce(l.loyal, FALSE) AS is_loyalty_member,
       count(*) AS customer_count
FROM snapshot s
LEFT JOIN (SELECT customer_id, bool_or(coalesce(is_loyalty_member, FALSE)) AS loyal
           FROM fct_order GROUP BY 1) l ON l.customer_id = s.customer_id
WHERE s.dt = (SELECT l FROM latest)
GROUP BY 1, 2, 3
""",
    SNAPSHOT_CTES,
)


LOYALTY_LIFETIME_VALUE_SQL = _with(
    """
SELECT loyal AS is_loyalty_member, count(*) AS customers,
       CAST(avg(lifetime) AS DOUBLE) AS avg_lifetime_revenue, avg(n) AS avg_orders
FROM (
    SELECT customer_id,
           coalesce(sum(CAST(revenue_net AS DECIMAL(38, 6))), 0) AS lifetime,
           count(*) AS n,
           bool_or(coalesce(is_loyalty_member, FALSE)) AS loyal
    FROM fct_order WHERE customer_id IS NOT NULL GROUP BY 1
) GROUP BY 1
"""
)

DISCOUNT_SHARE_BY_LOCATION_MONTH_SQL = _with(
    """
SELECT restaurant_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) AS orders,
       count(*) FILTER (WHERE has_discount) AS discounted_orders,
       CAST(count(*) FILTER (WHERE has_discount) AS DOUBLE) / count(*) AS discount_share,
       CAST(sum(CAST(revenue_gross AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_gross,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_net,
       CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE)
           / nullif(CAST(sum(CAST(revenue_gross AS DECIMAL(38, 6))) AS DOUBLE), 0)
           AS net_to_gross_ratio
FROM fct_order GROUP BY 1, 2
"""
)

TOP_CUSTOMERS_BY_LOCATION_SQL = _with(
    """
SELECT restaurant_id, CAST(rank AS INTEGER) AS rank, customer_id, revenue_net, orders FROM (
    SELECT restaurant_id, customer_id, revenue_net, orders,
           row_number() OVER (PARTITION BY restaurant_id
                              ORDER BY revenue_net DESC NULLS LAST, orders DESC, customer_id) AS rank
    FROM (
        SELECT restaurant_id, customer_id,
               CAST(sum(CAST(revenue_net AS DECIMAL(38, 6))) AS DOUBLE) AS revenue_net,
               count(*) AS orders
        FROM fct_order WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY 1, 2
    )
) WHERE rank <= 10
"""
)

CUSTOMER_MONTHLY_COHORTS_SQL = _with(
    """
SELECT k.cohort_month, k.month_offset, s.cohort_size, k.active_customers,
       CAST(k.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM cohort_counts k JOIN cohort_sizes s USING (cohort_month)
""",
    """
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM fct_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1
), cohort_counts AS (
    SELECT c.cohort_month,
           CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
           count(*) AS active_customers
    FROM active a JOIN cohorts c USING (customer_id) GROUP BY 1, 2
), cohort_sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
""",
)

ITEM_CATEGORY_MIX_SQL = _with(
    """
SELECT restaurant_id, item_category, lines, units, CAST(gross AS DOUBLE) AS gross,
       CAST(gross AS DOUBLE) / nullif(CAST(sum(gross) OVER (PARTITION BY restaurant_id) AS DOUBLE), 0)
           AS share_of_location
FROM (
    SELECT restaurant_id, item_category, count(*) AS lines,
           CAST(sum(item_quantity) AS BIGINT) AS units,
           sum(CAST(item_price AS DECIMAL(18, 6)) * item_quantity) AS gross
    FROM silver_items GROUP BY 1, 2
)
"""
)

LATE_ARRIVALS_BY_BATCH_SQL = _with(
    """
SELECT d.ingest_dt,
       coalesce(count(s.ingest_dt), 0) AS lines,
       count(*) FILTER (WHERE datediff('day', s.order_date, s.ingest_dt) <= 1) AS on_time,
       count(*) FILTER (WHERE datediff('day', s.order_date, s.ingest_dt) BETWEEN 2 AND 7) AS late_2_7,
       count(*) FILTER (WHERE datediff('day', s.order_date, s.ingest_dt) BETWEEN 8 AND 30) AS late_8_30,
       count(*) FILTER (WHERE datediff('day', s.order_date, s.ingest_dt) > 30) AS late_over_30,
       count(*) FILTER (WHERE s.ingest_dt IS NOT NULL AND s.order_date IS NULL) AS undated,
       CAST(max(datediff('day', s.order_date, s.ingest_dt)) AS INTEGER) AS max_lag_days
FROM (SELECT DISTINCT ingest_dt FROM header_check WHERE feed = 'order_items' AND batch_accepted) d
LEFT JOIN silver_items s ON s.ingest_dt = d.ingest_dt
GROUP BY 1
"""
)

ORPHAN_OPTIONS_SQL = _with(
    """
SELECT o.order_id, count(*) AS option_rows,
       CAST(sum(CAST(o.option_price AS DECIMAL(18, 6)) * o.option_quantity) AS DOUBLE) AS option_net,
       min(o.ingest_dt) AS first_ingest_dt, max(o.ingest_dt) AS last_ingest_dt
FROM silver_options o
WHERE o.order_id IS NULL OR o.order_id NOT IN (
    SELECT order_id FROM silver_items WHERE order_id IS NOT NULL)
GROUP BY 1
"""
)

CROSS_BATCH_OPTIONS_SQL = _with(
    """
SELECT o.ingest_dt, count(*) AS option_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver_items i
                        WHERE i.order_id = o.order_id AND i.ingest_dt = o.ingest_dt)) AS same_batch,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_items i
                        WHERE i.order_id = o.order_id AND i.ingest_dt = o.ingest_dt)
                        AND EXISTS (SELECT 1 FROM silver_items i WHERE i.order_id = o.order_id))
           AS other_batch,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_items i WHERE i.order_id = o.order_id))
           AS no_lines
FROM silver_options o GROUP BY 1
"""
)

DUPLICATE_BRONZE_ROWS_SQL = """
SELECT order_id, lineitem_id, restaurant_id, user_id, creation_time_utc, item_price, item_quantity,
       count(*) AS copies, count(DISTINCT file_path) AS files,
       min(ingest_dt) AS first_ingest_dt, max(ingest_dt) AS last_ingest_dt
FROM order_item_rows
GROUP BY order_id, lineitem_id, restaurant_id, user_id, creation_time_utc, item_price, item_quantity,
         is_loyalty_member, is_loyalty, item_category, item_name, app_name, currency
HAVING count(*) > 1
"""

TYPED_CALENDAR_SQL = r"""
SELECT try_strptime(date_key, '%d-%m-%Y')::DATE AS date_key,
       TRY_CAST(year AS INTEGER) AS year, TRY_CAST(month AS INTEGER) AS month,
       TRY_CAST(week AS INTEGER) AS week, day_of_week,
       CASE upper(trim(is_weekend)) WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS is_weekend,
       CASE upper(trim(is_holiday)) WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS is_holiday,
       holiday_name
FROM calendar_days
"""

SALES_BY_DAY_TYPE_SQL = _with(
    """
SELECT c.day_type, count(*) AS days, CAST(coalesce(sum(d.orders), 0) AS BIGINT) AS orders,
       CAST(sum(d.revenue) AS DOUBLE) AS revenue_net,
       CAST(coalesce(sum(d.orders), 0) AS DOUBLE) / count(*) AS orders_per_day,
       CAST(sum(d.revenue) AS DOUBLE) / count(*) AS revenue_per_day
FROM cal c LEFT JOIN daily d ON d.order_date = c.day
GROUP BY 1
""",
    """
bounds AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM fct_order),
cal AS (
    SELECT CAST(t.d AS DATE) AS day,
           CASE WHEN h.holiday_date IS NOT NULL THEN 'holiday'
                WHEN dayofweek(CAST(t.d AS DATE)) IN (0, 6) THEN 'weekend'
                ELSE 'weekday' END AS day_type
    FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
    LEFT JOIN holiday_dates h ON h.holiday_date = CAST(t.d AS DATE)
),
daily AS (
    SELECT order_date, count(*) AS orders, sum(CAST(revenue_net AS DECIMAL(38, 6))) AS revenue
    FROM fct_order WHERE order_date IS NOT NULL GROUP BY 1
)
""",
)

ORACLE_SQL = {
    "feed_header_check": FEED_HEADER_CHECK_SQL,
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "silver_order_options": SILVER_ORDER_OPTIONS_SQL,
    "item_totals": ITEM_TOTALS_SQL,
    "option_totals": OPTION_TOTALS_SQL,
    "fct_order": FCT_ORDER_SQL,
    "sales_trends_monthly": SALES_TRENDS_MONTHLY_SQL,
    "location_performance": LOCATION_PERFORMANCE_SQL,
    "discount_effectiveness": DISCOUNT_EFFECTIVENESS_SQL,
    "loyalty_impact": LOYALTY_IMPACT_SQL,
    "location_retention": LOCATION_RETENTION_SQL,
    "location_order_frequency": LOCATION_ORDER_FREQUENCY_SQL,
    "daily_location_sales": DAILY_LOCATION_SALES_SQL,
    "ever_loyal": EVER_LOYAL_SQL,
    "avg_order_gap": AVG_ORDER_GAP_SQL,
    "split_orders": SPLIT_ORDERS_SQL,
    "channel_monthly_sales": CHANNEL_MONTHLY_SALES_SQL,
    "option_popularity": OPTION_POPULARITY_SQL,
    "customer_lifetime_summary": CUSTOMER_LIFETIME_SUMMARY_SQL,
    "fct_customer_day_dates": FCT_CUSTOMER_DAY_DATES_SQL,
    "churn_indicators": CHURN_INDICATORS_SQL,
    "at_risk_count": AT_RISK_COUNT_SQL,
    "customer_segmentation": CUSTOMER_SEGMENTATION_SQL,
    "loyalty_lifetime_value": LOYALTY_LIFETIME_VALUE_SQL,
    "discount_share_by_location_month": DISCOUNT_SHARE_BY_LOCATION_MONTH_SQL,
    "top_customers_by_location": TOP_CUSTOMERS_BY_LOCATION_SQL,
    "customer_monthly_cohorts": CUSTOMER_MONTHLY_COHORTS_SQL,
    "item_category_mix": ITEM_CATEGORY_MIX_SQL,
    "late_arrivals_by_batch": LATE_ARRIVALS_BY_BATCH_SQL,
    "orphan_options": ORPHAN_OPTIONS_SQL,
    "cross_batch_options": CROSS_BATCH_OPTIONS_SQL,
    "duplicate_bronze_rows": DUPLICATE_BRONZE_ROWS_SQL,
    "typed_calendar": TYPED_CALENDAR_SQL,
    "sales_by_day_type": SALES_BY_DAY_TYPE_SQL,
}
