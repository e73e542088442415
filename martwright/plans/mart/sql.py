"""DuckDB reference SQL that computes the expected mart query results from the input tables."""

from martwright.plans.staging.sql import RECORDS, validated_records_sql
from martwright.sources.feeds import ORDERS

# DuckDB divides decimals as doubles, so the mean is computed with integers, in units of 1e-18 cents.
_SCALED_PRICE = (
    "(payment_amount * 100)::HUGEINT * 1000000000000000000 // nullif(quantity, 0)"
)
_SCALED_MEAN = f"(sum({_SCALED_PRICE}) // count({_SCALED_PRICE}))"

SALES_MEASURES = f"""
    (sign({_SCALED_MEAN}) * ((abs({_SCALED_MEAN}) + 500000000000000002) // 1000000000000000000)::BIGINT * 0.01)
        ::DECIMAL(14, 2) AS price,
    sum(quantity)::BIGINT AS quantity,
    sum(payment_amount)::DECIMAL(24, 2) AS payment_amount"""

ITEM_CATEGORIES = """
item_categories AS (
    SELECT DISTINCT ON (item_id) item_id, category_id FROM price_log WHERE item_id IS NOT NULL
    ORDER BY datetime DESC NULLS LAST, category_id DESC NULLS LAST
)"""

LIST_PRICES = """
list_prices AS (
    SELECT item_id, datetime AS date_time, max(price) AS list_price FROM price_log
    WHERE item_id IS NOT NULL AND datetime IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)"""

ORDER_CALENDAR = """
SELECT (rank() OVER (ORDER BY fact_date NULLS LAST))::INT AS date_id, fact_date, day(fact_date)::INT AS day_num,
    month(fact_date)::INT AS month_num, rpad(monthname(fact_date), 9, ' ') AS month_name,
    year(fact_date)::INT AS year_num
FROM (SELECT CAST(date_time AS DATE) AS fact_date FROM user_order_log GROUP BY ALL)
"""

GAP_FREE_CALENDAR = """
WITH days AS (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2022-01-01', INTERVAL 1 DAY))::DATE AS fact_date)
SELECT (rank() OVER (ORDER BY fact_date))::INT AS date_id, fact_date, day(fact_date)::INT AS day_num,
    month(fact_date)::INT AS month_num, strftime(fact_date, '%b') AS month_name, year(fact_date)::INT AS year_num,
    (SELECT count(*) FROM user_order_log WHERE date_time::DATE = fact_date) AS order_rows
FROM days
"""

CUSTOMERS = """
SELECT customer_id, first_name, last_name,
    if(customer_id IS NULL, NULL, max(max(city_id)) OVER (PARTITION BY customer_id)) AS city_id
FROM user_order_log GROUP BY customer_id, first_name, last_name
"""

ITEMS = "SELECT item_id, item_name FROM user_order_log GROUP BY ALL"

CITIES = "SELECT city_id, city_name FROM user_order_log WHERE COLUMNS('^city_') IS NOT NULL GROUP BY ALL"

CATEGORIES = "SELECT category_id, category_name FROM price_log WHERE COLUMNS('^category_') IS NOT NULL GROUP BY ALL"

CATEGORISED_ITEMS = f"WITH {ITEM_CATEGORIES} SELECT * FROM ({ITEMS}) LEFT JOIN item_categories USING (item_id)"

CUSTOMER_VERSIONS = """
WITH states AS (
    SELECT DISTINCT ON (customer_id, date_time) customer_id, date_time, first_name, last_name, city_id
    FROM user_order_log WHERE customer_id IS NOT NULL AND date_time IS NOT NULL ORDER BY id DESC
),
changes AS (
    FROM states WINDOW history AS (PARTITION BY customer_id ORDER BY date_time)
    QUALIFY row_number() OVER history = 1
        OR first_name IS DISTINCT FROM lag(first_name) OVER history
        OR last_name IS DISTINCT FROM lag(last_name) OVER history
        OR city_id IS DISTINCT FROM lag(city_id) OVER history
)
SELECT customer_id, (row_number() OVER history)::INT AS version_no, first_name, last_name, city_id,
    date_time AS valid_from, lead(date_time) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY customer_id ORDER BY date_time)
"""

_CALENDAR_JOIN = f"JOIN ({ORDER_CALENDAR}) ON fact_date = date_time::DATE GROUP BY ALL"

ACTIVITY_COUNTS = f"""
SELECT action_id AS activity_id, date_id, count(id) AS click_number FROM user_activity_log {_CALENDAR_JOIN}
"""

ACTIVITY_CLICKS = f"""
SELECT action_id AS activity_id, date_id, sum(quantity)::BIGINT AS click_number FROM user_activity_log {_CALENDAR_JOIN}
"""

DAILY_SALES = f"SELECT date_id, item_id, customer_id, {SALES_MEASURES} FROM user_order_log {_CALENDAR_JOIN}"

DAILY_SALES_AT_LIST_PRICE = f"""
WITH {LIST_PRICES},
sales AS (
    SELECT strftime(date_time, '%Y%m%d')::INT AS date_id, item_id, customer_id, max(date_time) AS date_time,
        {SALES_MEASURES}
    FROM user_order_log WHERE date_time IS NOT NULL GROUP BY ALL
)
SELECT date_id, item_id, customer_id, list_price::DECIMAL(14, 2) AS price, quantity, payment_amount
FROM sales ASOF LEFT JOIN list_prices USING (item_id, date_time)
"""

MARKET_RESEARCH = """
SELECT strftime(date_id, '%Y%m%d')::INT AS date_id, category_id, geo_id,
    sum(sales_qty)::BIGINT AS quantity, sum(sales_amt)::DECIMAL(24, 2) AS amount
FROM customer_research GROUP BY ALL
"""

PRICE_PERIODS = f"""
WITH {LIST_PRICES},
starts AS (
    SELECT *, lag(list_price) OVER (PARTITION BY item_id ORDER BY date_time) AS previous_price
    FROM list_prices QUALIFY list_price IS DISTINCT FROM previous_price
)
SELECT item_id, date_time AS valid_from, lead(date_time) OVER (PARTITION BY item_id ORDER BY date_time) AS valid_to,
    list_price AS price, previous_price
FROM starts
"""

DAILY_SALES_AFTER_LOAD = f"""
WITH {RECORDS},
staged AS (
    SELECT date_time::DATE AS fact_date, item_id, customer_id, quantity, payment_amount FROM user_order_log
    UNION ALL
    SELECT date_time::DATE, item_id, customer_id, quantity, payment_amount FROM {validated_records_sql(ORDERS)} WHERE sound
)
SELECT (dense_rank() OVER (ORDER BY fact_date))::INT AS date_id, fact_date, item_id, customer_id, {SALES_MEASURES}
FROM staged WHERE fact_date IS NOT NULL GROUP BY fact_date, item_id, customer_id
"""

DAILY_TOTALS = f"""
WITH sales AS (
    SELECT date_id, count(*) AS sales_rows, sum(quantity)::BIGINT AS quantity,
        sum(payment_amount)::DECIMAL(24, 2) AS payment_amount
    FROM ({DAILY_SALES}) GROUP BY ALL
),
activity AS (SELECT date_id, count(*) AS actions, sum(click_number) AS clicks FROM ({ACTIVITY_COUNTS}) GROUP BY ALL)
SELECT date_id, fact_date, coalesce(sales_rows, 0) AS sales_rows, quantity, payment_amount,
    coalesce(actions, 0) AS activity_rows, coalesce(clicks, 0)::BIGINT AS click_number
FROM ({ORDER_CALENDAR}) LEFT JOIN sales USING (date_id) LEFT JOIN activity USING (date_id)
"""

DIMENSION_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_ids,
        count(DISTINCT {key}) FILTER (alike > 1) AS repeated_ids, count(*) - count({key}) AS null_id_rows
    FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS alike FROM ({query}))
    """
    for name, key, query in (
        ("d_calendar", "date_id", ORDER_CALENDAR),
        ("d_customer", "customer_id", CUSTOMERS),
        ("d_item", "item_id", ITEMS),
    )
)

FACTS_ON_GAP_FREE_CALENDAR = f"""
WITH stacked AS (
    SELECT 'f_activity' AS table_name, date_time::DATE AS day, action_id AS activity_id, count(id) AS click_number
    FROM user_activity_log GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'f_daily_sales' AS table_name, date_time::DATE AS day, item_id, customer_id, {SALES_MEASURES}
    FROM user_order_log GROUP BY ALL
)
SELECT table_name, (day - DATE '2019-12-31')::INT AS date_id, activity_id, item_id, customer_id,
    click_number, price, quantity, payment_amount
FROM stacked WHERE date_id BETWEEN 1 AND 732
"""

FULL_MODEL_TOTALS = f"""
WITH fact_rows AS (
    SELECT 'f_daily_sales' AS table_name, date_id, quantity, payment_amount AS amount FROM ({DAILY_SALES_AT_LIST_PRICE})
    UNION ALL SELECT 'f_research', date_id, quantity, amount FROM ({MARKET_RESEARCH}) WHERE date_id IS NOT NULL
    UNION ALL SELECT 'f_activity', strftime(date_time, '%Y%m%d')::INT AS date_id, sum(quantity), NULL
        FROM user_activity_log WHERE date_time IS NOT NULL GROUP BY date_id, action_id
),
all_rows AS (
    FROM fact_rows
    UNION ALL BY NAME SELECT DISTINCT 'd_calendar' AS table_name, date_id FROM fact_rows
    UNION ALL BY NAME SELECT 'd_customer' AS table_name FROM ({CUSTOMERS})
    UNION ALL BY NAME SELECT 'd_city' AS table_name FROM ({CITIES})
    UNION ALL BY NAME SELECT 'd_item' AS table_name FROM ({ITEMS})
    UNION ALL BY NAME SELECT 'd_category' AS table_name FROM ({CATEGORIES})
),
tables AS (
    SELECT unnest([
        'd_calendar', 'd_customer', 'd_city', 'd_item', 'd_category', 'f_activity', 'f_daily_sales', 'f_research'
    ]) AS table_name
)
SELECT table_name, count(all_rows.table_name) AS row_count, min(date_id) AS min_date_id, max(date_id) AS max_date_id,
    sum(quantity)::BIGINT AS quantity, sum(amount)::DECIMAL(24, 2) AS amount
FROM tables LEFT JOIN all_rows USING (table_name) GROUP BY ALL
"""

CURRENT_ORDERS = """
SELECT *, min(report_date) OVER line AS first_report_date FROM user_order_log WHERE uniq_id IS NOT NULL
WINDOW line AS (PARTITION BY uniq_id) QUALIFY id = max(id) OVER line
UNION ALL
SELECT *, report_date FROM user_order_log WHERE uniq_id IS NULL
"""

CURRENT_CUSTOMERS = """
SELECT customer_id, first_name, last_name, city_id, city_name,
    min(date_time) OVER buyer AS first_order_time, max(date_time) OVER buyer AS last_order_time
FROM user_order_log WHERE customer_id IS NOT NULL
WINDOW buyer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (buyer ORDER BY date_time DESC NULLS LAST, id DESC) = 1
"""

MERGED_SALES = f"""
SELECT strftime(date_time, '%Y%m%d')::INT AS date_id, item_id, customer_id, {SALES_MEASURES},
    max(report_date) AS last_report_date
FROM user_order_log WHERE date_time IS NOT NULL GROUP BY ALL
"""
