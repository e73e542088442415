"""DuckDB SQL reference queries that define each report's expected output from the input tables."""

from martwright.plans.mart.sql import ITEM_CATEGORIES, LIST_PRICES, PRICE_PERIODS

LOGS = """
purchases AS (
    SELECT *, date_time::DATE AS day, date_trunc('month', date_time)::DATE AS month_start
    FROM user_order_log WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
),
site_events AS (
    SELECT *, date_time::DATE AS day FROM user_activity_log WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
)"""

_CATEGORISED = f"""{ITEM_CATEGORIES},
categorised AS (
    SELECT *, date_trunc('month', date_time)::DATE AS month_start
    FROM user_order_log LEFT JOIN item_categories USING (item_id) WHERE date_time IS NOT NULL
)"""

SALES_CUBE = f"""
WITH {_CATEGORISED}
SELECT grouping(month_start, city_id, category_id)::INT AS rolled_up, month_start, city_id, category_id,
    count(*) AS order_rows, count(DISTINCT customer_id) AS customers,
    sum(quantity)::BIGINT AS quantity, sum(payment_amount)::DECIMAL(24, 2) AS payment_amount
FROM categorised GROUP BY CUBE (month_start, city_id, category_id) HAVING count(*) > 0
"""

BEST_SELLERS = f"""
WITH {LOGS},
homes AS (SELECT customer_id, max(city_id) AS home FROM user_order_log GROUP BY ALL),
names AS (SELECT item_id, min(item_name) AS item_name FROM user_order_log GROUP BY ALL),
revenues AS (
    SELECT month_start, home AS city_id, item_id, sum(payment_amount)::DECIMAL(24, 2) AS revenue
    FROM purchases JOIN homes USING (customer_id) WHERE home IS NOT NULL AND payment_amount IS NOT NULL GROUP BY ALL
)
SELECT month_start, city_id,
    (row_number() OVER (PARTITION BY month_start, city_id ORDER BY revenue DESC, item_id))::INT AS item_rank,
    item_id, item_name, revenue
FROM revenues JOIN names USING (item_id) QUALIFY item_rank <= 10
"""

CATEGORY_GROWTH = f"""
WITH {_CATEGORISED},
revenues AS (
    SELECT category_id, month_start, sum(payment_amount)::DECIMAL(24, 2) AS revenue
    FROM categorised WHERE payment_amount IS NOT NULL GROUP BY ALL
)
SELECT this.*, monthly.revenue AS previous_month, yearly.revenue AS previous_year,
    if(monthly.revenue > 0, this.revenue / monthly.revenue, NULL) AS month_ratio,
    if(yearly.revenue > 0, this.revenue / yearly.revenue, NULL) AS year_ratio
FROM revenues this
LEFT JOIN revenues monthly ON monthly.category_id IS NOT DISTINCT FROM this.category_id
    AND monthly.month_start + INTERVAL 1 MONTH = this.month_start
LEFT JOIN revenues yearly ON yearly.category_id IS NOT DISTINCT FROM this.category_id
    AND yearly.month_start + INTERVAL 1 YEAR = this.month_start
"""

ROLLING_CITY_REVENUE = """
WITH grid AS (
    SELECT city_id, DATE '2020-01-01' + unnest(range(732))::INT AS fact_date
    FROM (SELECT DISTINCT city_id FROM user_order_log WHERE city_id IS NOT NULL)
),
daily AS (
    SELECT grid.city_id, fact_date, coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
    FROM grid LEFT JOIN user_order_log sold ON sold.city_id = grid.city_id AND date_time::DATE = fact_date GROUP BY ALL
)
SELECT *,
    (sum(revenue) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(24, 2) AS revenue_7d,
    (sum(revenue) OVER (days RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(24, 2) AS revenue_28d,
    (sum(revenue) OVER (days ROWS dayofyear(fact_date) - 1 PRECEDING))::DECIMAL(24, 2) AS revenue_ytd
FROM daily WINDOW days AS (PARTITION BY city_id ORDER BY fact_date)
"""

ABC_CLASSES = """
WITH revenues AS (
    SELECT item_id, sum(payment_amount)::DECIMAL(24, 2) AS revenue
    FROM user_order_log WHERE item_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
)
SELECT *, rank() OVER ranking AS item_rank, (sum(revenue) OVER ranking)::DECIMAL(24, 2) AS cumulative_revenue,
    CASE
        WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM revenues WINDOW ranking AS (ORDER BY revenue DESC, item_id)
"""

MARKET_SHARES = f"""
WITH {_CATEGORISED},
own AS (
    SELECT month_start, category_id, city_id,
        sum(quantity)::BIGINT AS own_quantity, sum(payment_amount)::DECIMAL(24, 2) AS own_amount
    FROM categorised GROUP BY ALL
),
market AS (
    SELECT date_trunc('month', date_id)::DATE AS month_start, category_id, geo_id AS city_id,
        sum(sales_qty)::BIGINT AS market_quantity, sum(sales_amt)::DECIMAL(24, 2) AS market_amount
    FROM customer_research GROUP BY ALL
)
SELECT *, if(market_amount > 0, coalesce(own_amount, 0) / market_amount, NULL) AS amount_share
FROM own FULL JOIN market USING (month_start, category_id, city_id)
WHERE month_start IS NOT NULL AND category_id IS NOT NULL AND city_id IS NOT NULL
"""

PRICE_INDEX = f"""
WITH {LIST_PRICES}, {ITEM_CATEGORIES},
grid AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH)) AS date_time
    FROM item_categories
),
priced AS (
    SELECT *, lag(list_price) OVER (PARTITION BY item_id ORDER BY date_time) AS earlier
    FROM grid ASOF LEFT JOIN list_prices USING (item_id, date_time)
),
links AS (
    SELECT category_id, date_time::DATE AS month_start, count(*) AS item_count,
        geomean(list_price / earlier) AS monthly_ratio
    FROM priced WHERE list_price > 0 AND earlier > 0 GROUP BY ALL
)
SELECT *, 100 * product(monthly_ratio) OVER (PARTITION BY category_id ORDER BY month_start) AS price_index FROM links
"""

DISCOUNTS = f"""
WITH {LIST_PRICES}
SELECT item_id, date_trunc('month', date_time)::DATE AS month_start, count(*) AS order_rows,
    count(*) - count(list_price) AS unpriced_rows,
    count(*) FILTER (payment_amount < quantity * list_price) AS discounted_rows,
    sum(quantity * list_price) AS list_amount,
    (sum(payment_amount) FILTER (list_price IS NOT NULL))::DECIMAL(24, 2) AS paid_amount,
    sum(quantity * list_price - payment_amount) AS discount_amount
FROM user_order_log ASOF LEFT JOIN list_prices USING (item_id, date_time)
WHERE item_id IS NOT NULL AND date_time IS NOT NULL AND payment_amount IS NOT NULL AND quantity > 0 GROUP BY ALL
"""

UNITS_AROUND_PRICE_CHANGES = f"""
SELECT changes.item_id, valid_from AS changed_at, previous_price AS old_price, price AS new_price,
    coalesce(sum(quantity) FILTER (date_time < valid_from), 0)::BIGINT AS units_before,
    coalesce(sum(quantity) FILTER (date_time >= valid_from), 0)::BIGINT AS units_after
FROM ({PRICE_PERIODS}) changes
LEFT JOIN user_order_log sold ON sold.item_id = changes.item_id AND quantity > 0
    AND date_time >= valid_from - INTERVAL 14 DAYS AND date_time < valid_from + INTERVAL 14 DAYS
WHERE previous_price IS NOT NULL GROUP BY ALL
"""

UNIT_PRICE_OUTLIERS = """
WITH lines AS (
    SELECT id, item_id,
        (((abs(payment_amount * 200)::HUGEINT + quantity) // (2::HUGEINT * quantity))::BIGINT
            * sign(payment_amount) * 0.01)::DECIMAL(14, 2) AS unit_price
    FROM user_order_log WHERE payment_amount IS NOT NULL AND quantity > 0
),
medians AS (
    SELECT item_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM lines GROUP BY item_id HAVING count(*) >= 5 AND median_price > 0
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM lines JOIN medians USING (item_id) WHERE unit_price NOT BETWEEN median_price * 0.2 AND median_price * 5
"""

ELASTICITIES = f"""
WITH {LIST_PRICES}, {ITEM_CATEGORIES},
centred AS (
    SELECT item_id, ln(list_price) - avg(ln(list_price)) OVER item AS x,
        ln(quantity) - avg(ln(quantity)) OVER item AS y,
        count(DISTINCT list_price) OVER item AS prices
    FROM user_order_log ASOF JOIN list_prices USING (item_id, date_time)
    WHERE quantity > 0 AND list_price > 0 WINDOW item AS (PARTITION BY item_id)
)
SELECT category_id, count(*) AS order_rows, count(DISTINCT item_id) AS item_count,
    CASE WHEN max(prices) < 2 THEN NULL WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0 ELSE sum(x * y) / sum(x * x) END
        AS elasticity
FROM centred JOIN item_categories USING (item_id) WHERE category_id IS NOT NULL GROUP BY ALL
"""

RFM_METRICS = f"""
WITH {LOGS}
SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS recency_days, count(DISTINCT day) AS order_days,
    coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS spend
FROM purchases GROUP BY customer_id
"""

RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS money_score
FROM ({RFM_METRICS})
"""

COHORTS = f"""
WITH {LOGS},
members AS (
    SELECT customer_id, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM purchases GROUP BY customer_id
),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS month_offset, cohort_size,
        count(DISTINCT customer_id) AS active_customers, coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
    FROM purchases JOIN members USING (customer_id) GROUP BY ALL
)
SELECT * EXCLUDE (revenue), active_customers / cohort_size AS retention, revenue,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DECIMAL(24, 2) AS cumulative_revenue
FROM cells
"""

REPURCHASE_INTERVALS = f"""
WITH {LOGS},
gaps AS (
    SELECT customer_id, item_id, (day - lag(day) OVER (PARTITION BY customer_id, item_id ORDER BY day))::INT AS gap
    FROM purchases WHERE item_id IS NOT NULL AND quantity > 0 QUALIFY gap > 0
)
SELECT item_id, count(DISTINCT customer_id) AS repeat_customers, count(*) AS interval_count, avg(gap) AS mean_days,
    list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_days,
    list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_days
FROM gaps GROUP BY item_id
"""

DAILY_CONVERSION = f"""
WITH {LOGS},
visits AS (SELECT DISTINCT customer_id, day, true AS visited FROM site_events),
buys AS (SELECT DISTINCT customer_id, day, day = min(day) OVER (PARTITION BY customer_id) AS is_new FROM purchases)
SELECT day AS fact_date, count(visited) AS visitors, count(is_new) AS buyers,
    count(is_new) FILTER (visited) AS converted, count(*) FILTER (is_new) AS new_buyers,
    converted / nullif(visitors, 0) AS conversion
FROM visits FULL JOIN buys USING (customer_id, day) GROUP BY day
"""

FUNNEL = f"""
WITH {LOGS},
viewers AS (SELECT customer_id, day, min(date_time) AS since FROM site_events WHERE action_id = 2 GROUP BY ALL),
carters AS (
    SELECT customer_id, day, min(date_time) AS since FROM viewers JOIN site_events USING (customer_id, day)
    WHERE action_id = 3 AND date_time >= viewers.since GROUP BY ALL
),
checkers AS (
    SELECT customer_id, day, min(date_time) AS since FROM carters JOIN site_events USING (customer_id, day)
    WHERE action_id = 4 AND date_time >= carters.since GROUP BY ALL
),
buyers AS (
    SELECT DISTINCT customer_id, day FROM checkers JOIN purchases USING (customer_id, day) WHERE date_time >= since
)
SELECT day AS fact_date, count(*) AS viewed, count(carters.day) AS carted, count(checkers.day) AS checked_out,
    count(buyers.day) AS ordered
FROM viewers
LEFT JOIN carters USING (customer_id, day)
LEFT JOIN checkers USING (customer_id, day)
LEFT JOIN buyers USING (customer_id, day)
GROUP BY day
"""


def _sessions_sql(event_filter: str) -> str:
    return f"""{LOGS},
paused AS (
    SELECT *, coalesce(date_time > lag(date_time) OVER history + INTERVAL 30 MINUTES, true) AS opens
    FROM site_events WHERE {event_filter} WINDOW history AS (PARTITION BY customer_id ORDER BY date_time, id)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY date_time, id) AS visit FROM paused),
steps AS (
    SELECT *, lead(action_id) OVER visit AS next_action, epoch(lead(date_time) OVER visit - date_time) AS seconds
    FROM numbered WINDOW visit AS (PARTITION BY customer_id, visit ORDER BY date_time, id)
),
visits AS (
    SELECT customer_id, visit, min(date_time) AS session_start, max(date_time) AS session_end,
        first(action_id ORDER BY date_time, id) AS entry_action, last(action_id ORDER BY date_time, id) AS exit_action,
        count(*) AS event_count, coalesce(sum(quantity), 0)::BIGINT AS click_count
    FROM numbered GROUP BY ALL
),
sessions AS (
    SELECT visits.*, count(id) AS order_rows, coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS revenue
    FROM visits LEFT JOIN purchases ON purchases.customer_id = visits.customer_id
        AND date_time BETWEEN session_start AND session_end + INTERVAL 30 MINUTES
    GROUP BY ALL
)"""


SESSIONS = f"WITH {_sessions_sql('true')} SELECT * EXCLUDE (visit) FROM sessions"

TRANSITIONS = f"""
WITH {_sessions_sql("action_id IS NOT NULL")},
moves AS (
    SELECT action_id AS from_action, next_action AS to_action, seconds FROM steps
    UNION ALL SELECT NULL, action_id, NULL FROM steps WHERE opens
)
SELECT from_action, to_action, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS probability, avg(seconds) AS mean_seconds
FROM moves GROUP BY from_action, to_action
"""

# Sum the probabilities of ordering after exactly 1, 2, ... transitions until the terms become negligible.
CONVERSION_PROBABILITIES = f"""
WITH RECURSIVE {_sessions_sql("action_id IS NOT NULL")},
actions AS MATERIALIZED (
    SELECT action_id, count(*) AS event_count, avg((next_action IS NULL AND order_rows > 0)::INT) AS direct_chance
    FROM steps JOIN sessions USING (customer_id, visit) GROUP BY action_id
),
moves AS MATERIALIZED (
    SELECT action_id, next_action, count(*) / max(event_count) AS probability
    FROM steps JOIN actions USING (action_id) GROUP BY ALL
),
terms AS (
    SELECT action_id, direct_chance AS chance FROM actions
    UNION ALL
    SELECT moves.action_id, sum(probability * chance) FROM moves JOIN terms ON terms.action_id = next_action
    GROUP BY moves.action_id HAVING sum(probability * chance) > 1e-16
)
SELECT actions.*, sum(chance) AS order_chance FROM actions JOIN terms USING (action_id) GROUP BY ALL
"""

LAST_TOUCH_ATTRIBUTION = """
SELECT DISTINCT ON (line.id) line.id, line.customer_id, payment_amount,
    touch.id AS touch_id, touch.date_time AS touch_time, action_id
FROM user_order_log line LEFT JOIN user_activity_log touch ON touch.customer_id = line.customer_id
    AND touch.date_time BETWEEN line.date_time - INTERVAL 24 HOURS AND line.date_time
ORDER BY touch_time DESC, touch_id DESC
"""
