"""DuckDB SQL queries that compute the streaming jobs' expected final results from the static input tables."""

from martwright.plans.mart.sql import LIST_PRICES, SALES_MEASURES
from martwright.plans.reports.sql import SESSIONS

ITEM_SALES = f"""
SELECT strftime(date_time, '%Y%m%d')::INT AS date_id, item_id, count(*) AS order_rows, {SALES_MEASURES}
FROM user_order_log WHERE date_time IS NOT NULL GROUP BY ALL
"""

PRICED_ORDERS = f"""
WITH {LIST_PRICES}
SELECT id, item_id, date_time, quantity, payment_amount, list_price,
    (quantity * list_price - payment_amount)::DECIMAL(38, 2) AS shortfall
FROM user_order_log ASOF LEFT JOIN list_prices USING (item_id, date_time)
"""

ACTIVITY_WINDOWS = """
WITH covered AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, date_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM user_activity_log WHERE date_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, action_id,
    count(*) AS event_count, coalesce(sum(quantity), 0)::BIGINT AS click_count
FROM covered GROUP BY ALL
"""

DISTINCT_EVENTS = """
SELECT uniq_id, date_time, action_id, customer_id, quantity FROM user_activity_log
QUALIFY uniq_id IS NULL OR row_number() OVER (PARTITION BY uniq_id, date_time, action_id, customer_id, quantity) = 1
"""

VISITOR_SESSIONS = f"SELECT customer_id, session_start, session_end, event_count, click_count FROM ({SESSIONS})"

ABANDONED_CARTS = """
SELECT id, customer_id, date_time FROM user_activity_log cart
WHERE action_id = 3 AND customer_id IS NOT NULL AND date_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM user_order_log line
    WHERE line.customer_id = cart.customer_id
        AND line.date_time BETWEEN cart.date_time AND cart.date_time + INTERVAL 24 HOURS
)
"""
