"""DuckDB SQL that defines the expected results of the staging queries over the input tables."""

from martwright.sources.feeds import (
    ACTIVITY,
    ALL_FEEDS,
    DAILY_FEEDS,
    ORDERS,
    PRICES,
    RESEARCH,
    Feed,
    Field,
    FieldType,
)

RECORDS = r"""
files AS (
    SELECT *,
        string_split(translate(header, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ',') AS names
    FROM report_files
),
records AS (
    SELECT files.*, line,
        [
            nullif(CASE WHEN starts_with(piece, '"') THEN replace(piece[2:-2], '""', '"') ELSE piece END, '')
            FOR piece IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS fields,
        regexp_full_match(line || ',', '(("([^"\r\n]|"")*"|[^,"\r\n]*),)+')
            AND len(fields) = len(names) AS well_formed
    FROM files JOIN report_lines USING (file_id)
    WHERE trim(line, ' ') <> ''
)"""


def _cast_sql(field: Field, text_expr: str) -> str:
    if field.kind is FieldType.TEXT:
        return (
            f"CASE WHEN length({text_expr}) <= {field.max_length} THEN {text_expr} END"
        )
    value = f"trim({text_expr}, ' ')"
    pattern, cast_expr = {
        FieldType.INTEGER: (
            r"[-+]?\d+(\.0+)?",
            f"TRY_CAST(split_part({value}, '.', 1) AS {field.sql_type})",
        ),
        FieldType.MONEY: (
            r"[-+]?\d+(\.\d+)?",
            f"TRY_CAST({value} AS {field.sql_type})",
        ),
        FieldType.UUID: (
            r"(?i)[\da-f]{8}(-[\da-f]{4}){3}-[\da-f]{12}",
            f"lower({value})",
        ),
        FieldType.TIME: (
            r"\d{8}|\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?",
            f"CASE WHEN {value} NOT LIKE '0000%'"
            f" THEN coalesce(TRY_CAST({value} AS TIMESTAMP), try_strptime({value}, '%Y%m%d')) END",
        ),
    }[field.kind]
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN {cast_expr} END"


def _field_text_sql(name: str, first: int = 1) -> str:
    return f"fields[{first}:][list_position(names[{first}:], '{name}')]"


def _is_ready_sql(feed: Feed) -> str:
    return f"status = 'SUCCESS' AND file_name = '{feed.file_name}'"


def _has_valid_header_sql(feed: Feed, first: int = 1) -> str:
    return f"len(list_intersect(names[{first}:], {feed.column_names})) = len(names[{first}:])"


def validated_records_sql(feed: Feed, first: int = 1) -> str:
    """Build a subquery of typed records from a feed's ready files with valid headers. ``sound`` flags valid records."""
    casts = ", ".join(
        f"{_cast_sql(field, _field_text_sql(field.name, first))} AS {field.name}"
        for field in feed.fields
    )
    is_valid = " AND ".join(
        f"({name} IS NULL) = ({_field_text_sql(name, first)} IS NULL)"
        for name in feed.field_names
    )
    return f"""(
        SELECT *, {casts}, well_formed AND {is_valid} AS sound
        FROM records WHERE {_is_ready_sql(feed)} AND {_has_valid_header_sql(feed, first)}
    )"""


def _loadable_records_sql(
    feed: Feed, row_filter: str = "WHERE sound", first: int = 1
) -> str:
    return f"WITH {RECORDS} SELECT report_id, {', '.join(feed.field_names)} FROM {validated_records_sql(feed, first)} {row_filter}"


def _validation_errors_sql(feed: Feed) -> str:
    error_structs = ", ".join(
        f"CASE WHEN {field.name} IS NULL"
        f" THEN {{'name': '{field.name}', 'text': {_field_text_sql(field.name)}, 'kind': '{field.kind}'}} END"
        for field in feed.fields
    )
    return f"""
    SELECT report_id, file_name, line, bad.name AS column_name, bad.text AS bad_value, bad.kind AS reason
    FROM (SELECT *, unnest([{error_structs}]) AS bad FROM {validated_records_sql(feed)} WHERE well_formed)
    WHERE bad.text IS NOT NULL
    UNION ALL
    SELECT report_id, file_name, line, NULL, NULL, 'malformed' FROM {validated_records_sql(feed)} WHERE NOT well_formed
    UNION ALL
    SELECT report_id, file_name, header, NULL, NULL, 'header' FROM files WHERE {_is_ready_sql(feed)} AND NOT {_has_valid_header_sql(feed)}
    """


LOADABLE_ORDERS = _loadable_records_sql(ORDERS)
LOADABLE_ACTIVITY = _loadable_records_sql(ACTIVITY)
LOADABLE_RESEARCH = _loadable_records_sql(RESEARCH)
LOADABLE_PRICES = _loadable_records_sql(PRICES)

VALID_FILES_FILTER = "QUALIFY bool_and(sound) OVER (PARTITION BY file_id)"
RESEARCH_FROM_VALID_FILES = _loadable_records_sql(RESEARCH, VALID_FILES_FILTER)
ACTIVITY_WITHOUT_FIRST_COLUMN = _loadable_records_sql(
    ACTIVITY, VALID_FILES_FILTER, first=2
)

FEED_VALIDATION_ERRORS = (
    f"WITH {RECORDS} {' UNION ALL '.join(map(_validation_errors_sql, ALL_FEEDS))}"
)

FILE_OUTCOMES = f"""
WITH {RECORDS},
checked AS ({" UNION ALL ".join(f"SELECT file_id, sound FROM {validated_records_sql(feed)}" for feed in DAILY_FEEDS)})
SELECT file_id, report_id, file_name,
    CASE
        WHEN status <> 'SUCCESS' THEN 'not_ready'
        WHEN file_name NOT IN {[feed.file_name for feed in DAILY_FEEDS]} THEN 'ignored'
        WHEN {" OR ".join(f"{_is_ready_sql(feed)} AND {_has_valid_header_sql(feed)}" for feed in DAILY_FEEDS)} THEN 'loaded'
        ELSE 'refused'
    END AS outcome,
    (SELECT count(*) FROM records WHERE records.file_id = files.file_id) AS records,
    (SELECT count(*) FROM checked WHERE checked.file_id = files.file_id AND sound) AS rows_loaded,
    (SELECT count(*) FROM checked WHERE checked.file_id = files.file_id AND NOT sound) AS rows_rejected
FROM files
"""

LANDED_FILES = f"""
WITH {RECORDS},
totals AS (
    SELECT file_id, bool_or(NOT well_formed) AS failed, count(*) AS records,
        sum(len(fields) - list_count(fields)) AS empty_fields,
        sum(list_sum([length(text) FOR text IN fields])) AS characters
    FROM records GROUP BY file_id
)
SELECT file_id, report_id, file_name, if(failed, 'failed', 'landed') AS outcome,
    if(failed, NULL, coalesce(records, 0)) AS records,
    if(failed, NULL, coalesce(empty_fields, 0))::BIGINT AS empty_fields,
    if(failed, NULL, coalesce(characters, 0))::BIGINT AS characters
FROM files LEFT JOIN totals USING (file_id)
WHERE {" OR ".join(map(_is_ready_sql, DAILY_FEEDS))}
"""

ORDER_TEXT = f"""
WITH {RECORDS}
SELECT report_id, {", ".join(f"{_field_text_sql(name)} AS {name}" for name in ORDERS.column_names)}
FROM records WHERE {_is_ready_sql(ORDERS)} AND well_formed
"""

INFERRED_TYPES = rf"""
WITH {RECORDS},
headers AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(string_split(header, ',')) AS column_name
    FROM files WHERE status = 'SUCCESS'
),
cells AS (
    SELECT headers.*, well_formed, trim(fields[column_no], ' ') AS text
    FROM headers LEFT JOIN records ON headers.file_id = records.file_id AND well_formed
)
SELECT file_id, column_no, column_name,
    CASE count(text)
        WHEN 0 THEN 'empty'
        WHEN count(TRY_CAST(text AS BIGINT)) FILTER (regexp_full_match(text, '[-+]?\d+')) THEN 'integer'
        WHEN count(*) FILTER (regexp_full_match(text, '[-+]?\d+(\.\d+)?')) THEN 'number'
        WHEN count({_cast_sql(Field("text", FieldType.TIME, "timestamp"), "text")}) THEN 'time'
        ELSE 'text'
    END AS inferred_type,
    count(text) AS value_count,
    count(well_formed) - count(text) AS empty_count
FROM cells GROUP BY file_id, column_no, column_name
"""

DUPLICATE_FILES = f"""
WITH {RECORDS},
contents AS (
    SELECT file_id, report_id, report_date, file_name, header, list(line ORDER BY line) AS lines
    FROM records WHERE status = 'SUCCESS' GROUP BY ALL
)
SELECT file_id, report_id, file_name,
    first(file_id) OVER (PARTITION BY file_name, header, lines ORDER BY report_date, file_id) AS original_file_id,
    len(lines) AS records
FROM contents QUALIFY file_id <> original_file_id
"""

REDELIVERED_ORDERS = f"""
WITH {RECORDS},
marked AS (
    SELECT file_id, report_id, file_name,
        EXISTS (SELECT 1 FROM user_order_log staged WHERE staged.uniq_id = waiting.uniq_id) AS known,
        uniq_id IS NOT NULL AND EXISTS (
            SELECT 1 FROM user_order_log staged
            WHERE {" AND ".join(f"staged.{name} IS NOT DISTINCT FROM waiting.{name}" for name in ORDERS.field_names)}
        ) AS same
    FROM {validated_records_sql(ORDERS)} waiting WHERE sound
)
SELECT file_id, report_id, file_name, count(*) AS sound_rows,
    count(*) FILTER (same) AS resent_rows, count(*) FILTER (known AND NOT same) AS corrected_rows
FROM marked GROUP BY ALL
"""

DELIVERY_GAPS = f"""
WITH {RECORDS},
days AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date FROM files
),
expected AS (SELECT report_date, unnest({[feed.file_name for feed in DAILY_FEEDS]}) AS file_name FROM days),
gaps AS (FROM expected EXCEPT SELECT report_date, file_name FROM records WHERE status = 'SUCCESS')
SELECT report_date, file_name,
    CASE WHEN count(status) = 0 THEN 'missing' WHEN bool_or(status = 'SUCCESS') THEN 'empty' ELSE 'not_ready' END
        AS problem
FROM gaps LEFT JOIN files USING (report_date, file_name) GROUP BY ALL
"""

SERIAL_IDS = """
SELECT id, date_time, max(id) OVER () + row_number() OVER (ORDER BY date_time NULLS LAST, id) AS new_id
FROM user_activity_log
"""

ROW_COUNTS_BY_STEP = """
WITH tables AS (
    SELECT 'user_order_log' AS table_name, [0, count(*), 0, count(*)] AS counts FROM user_order_log
    UNION ALL SELECT 'user_activity_log', [0, count(*), 0, count(*)] FROM user_activity_log
    UNION ALL SELECT 'customer_research', [0, count(*), count(*), 2 * count(*)] FROM customer_research
)
SELECT table_name, generate_subscripts(counts, 1)::INT AS step, unnest(counts) AS row_count FROM tables
"""

PRODUCTION_ROWS = """
SELECT 'user_order_log' AS table_name, date_time, customer_id, quantity, payment_amount FROM user_order_log
UNION ALL BY NAME
SELECT 'user_activity_log' AS table_name, date_time, customer_id FROM user_activity_log
UNION ALL BY NAME
SELECT 'customer_research' AS table_name, * EXCLUDE (report_date) FROM customer_research
"""

DATABASE_ORDERS = "SELECT * EXCLUDE (report_date) FROM user_order_log"

DATABASE_RESEARCH = f"""
SELECT * EXCLUDE (report_date) FROM customer_research UNION ALL SELECT * EXCLUDE (report_id) FROM ({LOADABLE_RESEARCH})
"""

DAILY_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{feed.name}' AS table_name, * FROM ({_loadable_records_sql(feed)})"
    for feed in DAILY_FEEDS
)

BUSINESS_DATE_ROWS = f"""
SELECT table_name, report_id, uniq_id, date_time, city_id, city_name, customer_id, first_name, last_name, item_id,
    item_name, action_id, quantity, payment_amount, date_id, category_id, geo_id, sales_qty, sales_amt
FROM ({DAILY_ROWS})
WHERE report_id IN (SELECT report_id FROM report_files WHERE report_date = '2022-05-06')
"""

REPAIRED_DATES = " UNION ALL ".join(f"""(
    WITH sets AS (
        SELECT *, count(*) OVER equal AS copies, row_number() OVER (equal {"ORDER BY id" * feed.numbered}) AS copy
        FROM {feed.name} WINDOW equal AS (PARTITION BY report_date, {", ".join(feed.field_names)})
    ),
    judged AS (SELECT *, copy <= ceil(copies / min(copies) OVER (PARTITION BY report_date)) AS stays FROM sets)
    SELECT '{feed.name}' AS table_name, report_date, count(*) FILTER (NOT stays) AS rows_removed,
        count(*) FILTER (stays) AS rows_kept,
        max({"id" if feed.numbered else "NULL::BIGINT"}) FILTER (stays) AS last_id,
        coalesce(sum({"quantity" if feed.numbered else "sales_qty"}) FILTER (stays), 0)::BIGINT AS quantity
    FROM judged GROUP BY report_date
    )""" for feed in DAILY_FEEDS)
