"""DuckDB reference queries that compute the expected audit results from the input tables."""

from martwright.sources.feeds import ACTIVITY, ALL_FEEDS, DAILY_FEEDS, ORDERS

KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS table_name, '{key}' AS key_column, {key}::VARCHAR AS key_value,
        if({key} IS NULL, 'null', 'repeated') AS problem, count(*) AS row_count,
        count(DISTINCT ({", ".join(feed.field_names)})) AS variants
    FROM {feed.name} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1
    """ for feed in (ORDERS, ACTIVITY) for key in ("id", "uniq_id"))

UNMATCHED_IDS = " UNION ALL ".join(
    f"""
    SELECT '{check}' AS check_name, {column}::BIGINT AS key_value, count(*) AS row_count
    FROM {table} ANTI JOIN {ref_table} ON {table}.{column} = {ref_table}.{ref_column}
    WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for check, table, column, ref_table, ref_column in (
        ("item_without_price", "user_order_log", "item_id", "price_log", "item_id"),
        ("price_without_order", "price_log", "item_id", "user_order_log", "item_id"),
        (
            "visitor_without_order",
            "user_activity_log",
            "customer_id",
            "user_order_log",
            "customer_id",
        ),
        ("unknown_city", "customer_research", "geo_id", "user_order_log", "city_id"),
        (
            "unknown_category",
            "customer_research",
            "category_id",
            "price_log",
            "category_id",
        ),
    )
)

NAME_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, key_value, count(*) AS name_count, sum(uses)::BIGINT AS row_count,
        first(name ORDER BY uses DESC, name) AS preferred_name, max(uses) AS preferred_rows
    FROM (SELECT {dimension}_id AS key_value, {dimension}_name AS name, count(*) AS uses FROM {table} GROUP BY ALL)
    WHERE key_value IS NOT NULL AND name IS NOT NULL GROUP BY key_value HAVING count(*) > 1
    """
    for dimension, table in (
        ("item", "user_order_log"),
        ("city", "user_order_log"),
        ("category", "price_log"),
    )
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        coalesce(list_max(map_values(histogram({column}))), 0)::BIGINT AS top_count,
        (max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR'))::INT AS max_length
    FROM {feed.name}
    """
    for feed in ALL_FEEDS
    for column in [
        *feed.column_names,
        *(["report_date"] if feed in DAILY_FEEDS else []),
    ]
)

DELAYS_BY_REPORT = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS table_name, report_date, count(*) AS row_count, count(*) - count(day) AS undated_rows,
        count(*) FILTER (day > report_date) AS early_rows, count(*) FILTER (day < report_date) AS late_rows,
        count(DISTINCT day) FILTER (day < report_date) AS days_reopened,
        (max(report_date - day) FILTER (day < report_date))::INT AS max_delay_days
    FROM (SELECT report_date, {feed.time_column}::DATE AS day FROM {feed.name}) GROUP BY report_date
    """ for feed in DAILY_FEEDS)

RESTATED_SALES = """
WITH closed AS (SELECT *, date_time::DATE AS fact_date FROM user_order_log WHERE date_time < '2022-01-01'),
earlier AS (
    SELECT fact_date, item_id, customer_id, sum(quantity) AS units, sum(payment_amount) AS amount
    FROM closed WHERE report_date < '2022-01-01' GROUP BY ALL
),
later AS (
    SELECT fact_date, item_id, customer_id, sum(quantity) AS units, sum(payment_amount) AS amount
    FROM closed GROUP BY ALL
)
SELECT later.fact_date, later.item_id, later.customer_id,
    if(earlier.fact_date IS NULL, 'insert', 'update') AS change_type,
    earlier.units::BIGINT AS old_quantity, later.units::BIGINT AS new_quantity,
    earlier.amount::DECIMAL(24, 2) AS old_amount, later.amount::DECIMAL(24, 2) AS new_amount
FROM later LEFT JOIN earlier ON earlier.fact_date = later.fact_date
    AND earlier.item_id IS NOT DISTINCT FROM later.item_id
    AND earlier.customer_id IS NOT DISTINCT FROM later.customer_id
WHERE change_type = 'insert' OR old_quantity IS DISTINCT FROM new_quantity OR old_amount IS DISTINCT FROM new_amount
"""

SHIFTED_DATE_KEYS = """
WITH dated AS (SELECT *, date_time::DATE AS fact_date FROM user_order_log WHERE date_time IS NOT NULL),
earlier AS (
    SELECT fact_date, (rank() OVER (ORDER BY fact_date))::INT AS old_date_id,
        count(DISTINCT (item_id, customer_id)) AS sales_rows
    FROM dated WHERE report_date < '2022-01-01' GROUP BY fact_date
),
later AS (SELECT fact_date, (rank() OVER (ORDER BY fact_date))::INT AS new_date_id FROM dated GROUP BY fact_date)
SELECT fact_date, old_date_id, new_date_id, if(old_date_id <> new_date_id, sales_rows, 0) AS stale_sales_rows
FROM later LEFT JOIN earlier USING (fact_date)
"""

RECONCILED_DAYS = """
WITH staged AS (
    SELECT 'user_order_log' AS table_name, date_time::DATE AS fact_date, coalesce(payment_amount, 0) AS value
    FROM user_order_log
    UNION ALL SELECT 'user_activity_log', date_time::DATE, 1 FROM user_activity_log
),
judged AS (
    SELECT *,
        CASE
            WHEN fact_date IS NULL THEN 'no_time'
            WHEN fact_date IN (SELECT date_time::DATE FROM user_order_log) THEN 'matched'
            ELSE 'no_order_day'
        END AS status
    FROM staged
)
SELECT table_name, fact_date, count(*) AS stage_rows, sum(value)::DECIMAL(24, 2) AS stage_total,
    sum(if(status = 'matched', value, 0))::DECIMAL(24, 2) AS mart_total, status
FROM judged GROUP BY ALL
"""

DUPLICATE_LOADS = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS table_name, report_date, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
        min(copies) AS times_loaded
    FROM (
        SELECT report_date, ({", ".join(feed.field_names)}) AS content,
            count(*) OVER (PARTITION BY report_date, content) AS copies
        FROM {feed.name}
    )
    GROUP BY report_date HAVING times_loaded > 1
    """ for feed in DAILY_FEEDS)

SUPERSEDED_SALES = """
WITH lines AS (
    SELECT *, EXISTS (FROM user_order_log later WHERE later.uniq_id = line.uniq_id AND later.id > line.id) AS superseded
    FROM user_order_log line WHERE date_time IS NOT NULL
)
SELECT date_time::DATE AS fact_date, count(*) AS order_rows, count(*) FILTER (superseded) AS superseded_rows,
    coalesce(sum(payment_amount), 0)::DECIMAL(24, 2) AS amount,
    coalesce(sum(payment_amount) FILTER (superseded), 0)::DECIMAL(24, 2) AS superseded_amount,
    if(amount > 0, superseded_amount / amount, NULL) AS superseded_share
FROM lines GROUP BY fact_date
"""

FEED_DAYS = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS table_name, {feed.time_column}::DATE AS day FROM {feed.name}"
    for feed in DAILY_FEEDS
)

VOLUME_ANOMALIES = f"""
WITH counted AS (SELECT table_name, day, count(*) AS found FROM ({FEED_DAYS}) GROUP BY ALL),
series AS (
    SELECT table_name, unnest(generate_series(min(day), (SELECT max(day) FROM counted), INTERVAL 1 DAY))::DATE AS day
    FROM counted GROUP BY table_name
),
days AS (SELECT table_name, day, coalesce(found, 0) AS found FROM series LEFT JOIN counted USING (table_name, day)),
compared AS (SELECT table_name, day AS fact_date, found AS row_count, day - 7 * unnest([1, 2, 3, 4, 5]) AS day
    FROM days)
SELECT table_name, fact_date, row_count, -quantile_disc(-found, 0.5) AS usual_rows,
    if(row_count < usual_rows, 'low', 'high') AS direction, greatest(row_count, usual_rows) < 10 AS low_volume
FROM compared JOIN days USING (table_name, day)
GROUP BY table_name, fact_date, row_count
HAVING row_count <> usual_rows AND (row_count * 2 <= usual_rows OR row_count >= usual_rows * 2)
"""
