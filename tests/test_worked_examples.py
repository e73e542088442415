"""Test audit and report queries on small boundary-case datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from martwright.plans.quality import queries as audits
from martwright.plans.reports import queries as reports
from tests.support import assert_rows, write_inputs

ORDERS = "user_order_log"
ACTIVITY = "user_activity_log"
NOON = datetime(2021, 3, 10, 12)
MARCH = date(2021, 3, 1)
APRIL = date(2021, 4, 1)
TODAY, LATE = NOON.date(), date(2022, 1, 1)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


def rows(columns: str, *values) -> list[dict]:
    return [
        dict(zip(columns.split(), row if isinstance(row, tuple) else [row]))
        for row in values
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, orders=(), activity=(), research=(), prices=()):
        tables = {
            ORDERS: orders,
            ACTIVITY: activity,
            "customer_research": research,
            "price_log": prices,
        }
        return query(spark, write_inputs(tmp_path, **tables))

    return run_query


def test_detects_double_loaded_report_regardless_of_size(run):
    orders = rows(
        "report_date item_id",
        *[(MARCH, 1), (MARCH, None)] * 2,
        (APRIL, 1),
        (APRIL, 1),
        (APRIL, 2)
    )
    assert_rows(run(audits.double_loaded_reports, orders), [(ORDERS, MARCH, 4, 2, 2)])


def test_volume_anomalies_flag_small_feed_outage_and_stopped_feed(run):
    daily_counts = [4] * 40 + [0, 2, 3, 7, 8, 4]
    orders = rows(
        "date_time",
        *(
            NOON + day * DAY
            for day, count in enumerate(daily_counts)
            for _ in range(count)
        )
    )
    activity = rows(
        "date_time", *(NOON + day * DAY for day in range(44) for _ in range(10))
    )
    anomalies = [
        (ORDERS, 40, 0, 4, "low", True),
        (ORDERS, 41, 2, 4, "low", True),
        (ORDERS, 44, 8, 4, "high", True),
    ]
    anomalies += [(ACTIVITY, day, 0, 10, "low", False) for day in (44, 45)]
    expected = [
        (table_name, TODAY + day * DAY, *rest) for table_name, day, *rest in anomalies
    ]
    assert_rows(run(audits.volume_anomalies, orders, activity), expected)


def test_sales_overstatement_treats_all_but_latest_row_per_uuid_as_superseded(run):
    orders = rows(
        "uniq_id date_time payment_amount",
        ("a", NOON, 10),
        ("a", NOON, 20),
        *[(None, NOON, 5)] * 2
    )
    assert_rows(run(audits.sales_overstatement, orders), [(TODAY, 4, 1, 40, 10, 0.25)])


def test_key_violations_include_single_null_key_and_conflicting_duplicates(run):
    orders = rows(
        "uniq_id quantity", ("a", 1), ("a", 1), ("a", None), ("A", 1), (None, 1)
    )
    expected = [
        (ORDERS, "uniq_id", "a", "repeated", 3, 2),
        (ORDERS, "uniq_id", None, "null", 1, 1),
    ]
    assert_rows(run(audits.key_violations, orders), expected)


def test_orphan_key_check_ignores_nulls_on_both_sides(run):
    orders = rows("item_id", 1, 2, 2, None)
    prices = rows("item_id", 1, None)
    result = run(audits.orphan_keys, orders, rows("customer_id", 7), prices=prices)
    assert_rows(result, [("item_without_price", 2, 2), ("visitor_without_order", 7, 1)])


def test_name_conflicts_break_ties_by_smallest_code_point(run):
    orders = rows(
        "item_id item_name",
        *[(1, "tea"), (1, "Tea")] * 2,
        (1, "Chai"),
        (1, None),
        (2, "Mug")
    )
    assert_rows(
        run(audits.dimension_name_conflicts, orders), [("item", 1, 3, 5, "Tea", 2)]
    )


def test_stage_profile_distinguishes_empty_string_from_null(run):
    profile = run(
        audits.stage_profile, rows("item_name", "", "", "🍵é", None, None, None)
    )
    assert_rows(
        profile.where("column_name = 'item_name'"),
        [(ORDERS, "item_name", 6, 3, 2, 2, 2)],
    )


def test_late_arrivals_use_midnight_cutoff(run):
    midnight = datetime(2021, 1, 1)
    orders = rows(
        "date_time",
        midnight,
        midnight - TICK,
        midnight - DAY,
        midnight - 5 * DAY,
        midnight + DAY,
        None,
    )
    assert_rows(
        run(audits.late_arrivals, orders), [(ORDERS, midnight.date(), 6, 1, 1, 3, 2, 5)]
    )


def test_late_zero_quantity_updates_existing_sum_only_if_null(run):
    closed = [(NOON, 1, 2, MARCH), (NOON, None, None, MARCH)]
    late = [(NOON, item, 0, LATE) for item in (1, None, 3)]
    result = run(
        audits.sales_restatements,
        rows("date_time item_id quantity report_date", *closed, *late),
    )
    changes = result.select("item_id", "change_type", "old_quantity", "new_quantity")
    assert_rows(changes, [(None, "update", None, 0), (3, "insert", None, 0)])


def test_late_arriving_date_shifts_only_subsequent_calendar_keys(run):
    lines = [
        (NOON - DAY, 1, MARCH),
        (NOON, 1, LATE),
        *((NOON + DAY, item, MARCH) for item in (1, 1, None)),
    ]
    result = run(
        audits.calendar_key_shift, rows("date_time item_id report_date", *lines)
    )
    assert_rows(
        result, [(TODAY - DAY, 1, 1, 0), (TODAY, None, 2, 0), (TODAY + DAY, 2, 3, 2)]
    )


def test_reconciliation_reports_rows_dropped_by_calendar_join(run):
    orders = rows("date_time payment_amount", (NOON, 7), (None, 3))
    activity = rows("date_time", NOON, NOON + DAY)
    expected = [(ORDERS, TODAY, 1, 7, 7, "matched"), (ORDERS, None, 1, 3, 0, "no_time")]
    expected += [
        (ACTIVITY, TODAY, 1, 1, 1, "matched"),
        (ACTIVITY, TODAY + DAY, 1, 1, 0, "no_order_day"),
    ]
    assert_rows(run(audits.reconcile_stage_to_mart, orders, activity), expected)


def test_sales_cube_distinguishes_null_city_from_grand_total(run):
    cube = run(
        reports.sales_cube,
        rows(
            "date_time city_id customer_id quantity",
            (NOON, 1, 9, 2),
            (NOON, None, 9, 3),
        ),
    )
    by_city = cube.where("rolled_up IN (5, 7)").select(
        "rolled_up", "city_id", "customers", "quantity"
    )
    assert_rows(by_city, [(5, 1, 1, 2), (5, None, 1, 3), (7, None, 1, 5)])


def test_top_ten_items_break_ties_by_item_id_and_use_max_city_id_per_customer(run):
    lines = [(NOON, 9, item, item, 5) for item in range(1, 12)]
    top_items = run(
        reports.top_items_by_city,
        rows("date_time customer_id city_id item_id payment_amount", *lines),
    )
    assert_rows(top_items, [(MARCH, 11, item, item, None, 5) for item in range(1, 11)])


def test_growth_compares_calendar_months_with_positive_revenue(run):
    lines = [
        (NOON + days * DAY, amount)
        for days, amount in ((-365, 4), (-28, 0), (0, 6), (61, 1))
    ]
    orders = rows("date_time payment_amount", *lines)
    growth = run(reports.category_growth, orders).where("month_start >= '2021-03-01'")
    assert_rows(
        growth,
        [
            (None, MARCH, 6, 0, 4, None, 1.5),
            (None, date(2021, 5, 1), 1, None, None, None, None),
        ],
    )


def test_rolling_sums_use_7_day_28_day_and_year_to_date_windows(run):
    result = run(
        reports.rolling_city_sales,
        rows("city_id date_time payment_amount", (1, datetime(2020, 12, 30), 1)),
    )
    totals = result.selectExpr(
        "count(*)",
        "sum(revenue)",
        "sum(revenue_7d)",
        "sum(revenue_28d)",
        "sum(revenue_ytd)",
    )
    assert_rows(totals, [(732, 1, 7, 28, 2)])


def test_abc_classes_change_at_exactly_80_and_95_percent(run):
    classes = run(
        reports.item_abc_classes,
        rows("item_id payment_amount", (1, 80), (2, 15), (3, 5), (4, 0)),
    )
    assert_rows(
        classes, [(1, 80, 1, 80, "A"), (2, 15, 2, 95, "B"), (3, 5, 3, 100, "C")]
    )


def test_market_share_preserves_unmatched_sales_and_research_rows(run):
    orders = rows(
        "date_time item_id city_id payment_amount", (NOON, 1, 1, 5), (NOON, 1, 2, 5)
    )
    research = rows(
        "date_id category_id geo_id sales_amt", (NOON, 7, 1, 20), (NOON, 7, 3, 20)
    )
    shares = run(
        reports.market_share,
        orders,
        research=research,
        prices=rows("item_id category_id", (1, 7)),
    )
    assert_rows(
        shares.select("city_id", "amount_share"), [(1, 0.25), (2, None), (3, 0.0)]
    )


def test_price_index_is_chained_geometric_mean(run):
    november = datetime(2021, 11, 1)
    december = datetime(2021, 12, 1)
    january = datetime(2022, 1, 1)
    changes = [
        (1, november, 1),
        (2, november, 1),
        (1, december, 4),
        (2, january, 9),
        (1, january + TICK, 99),
    ]
    index = run(
        reports.category_price_index, prices=rows("item_id datetime price", *changes)
    )
    assert_rows(
        index,
        [(None, december.date(), 2, 2.0, 200.0), (None, january.date(), 2, 3.0, 600.0)],
    )


def test_no_discount_when_unit_price_equals_max_list_price_at_same_timestamp(run):
    lines = [(1, NOON - TICK, 1, 1), (1, NOON, 2, 20), (1, NOON, 2, 19)]
    orders = rows("item_id date_time quantity payment_amount", *lines)
    prices = rows("item_id datetime price", (1, NOON, 10), (1, NOON, 8))
    result = run(reports.discounts_against_list, orders, prices=prices)
    assert_rows(result, [(1, MARCH, 3, 1, 1, 40, 39, 1)])


def test_price_change_windows_span_exactly_14_days(run):
    offsets = [-14 * DAY - TICK, -14 * DAY, -TICK, 0 * DAY, 14 * DAY - TICK, 14 * DAY]
    orders = rows(
        "item_id date_time quantity",
        *((1, NOON + offset, 2**index) for index, offset in enumerate(offsets))
    )
    prices = rows(
        "item_id datetime price", (1, NOON - DAY, 5), (1, NOON, 6), (1, NOON + DAY, 6)
    )
    assert_rows(
        run(reports.price_change_effect, orders, prices=prices),
        [(1, NOON, 5, 6, 2 + 4, 8 + 16)],
    )


def test_unit_price_outliers_use_strict_thresholds_based_on_lower_median(run):
    low, high = Decimal("1.99"), Decimal("50.01")
    lines = [(1, 1, price) for price in (low, 2, 10, 20, 50, high)] + [
        (2, 1, price) for price in (1, 1, 1, 99)
    ]
    outliers = run(
        reports.unit_price_outliers, rows("item_id quantity payment_amount", *lines)
    )
    assert_rows(outliers, [(1, 1, low, 10, "low"), (6, 1, high, 10, "high")])


def test_elasticity_is_minus_two_when_price_doubles_and_quantity_drops_75_percent(run):
    orders = rows(
        "item_id date_time quantity", (1, NOON, 8), (1, NOON + DAY, 2), (2, NOON, 1)
    )
    prices = rows(
        "item_id category_id datetime price",
        (1, 7, NOON, 3),
        (1, 7, NOON + DAY, 6),
        (2, 8, NOON, 1),
    )
    assert_rows(
        run(reports.price_elasticity, orders, prices=prices),
        [(7, 2, 1, -2.0), (8, 1, 1, None)],
    )


def test_tied_customers_get_equal_rfm_scores(run):
    lines = [
        (1, NOON, 10),
        (2, NOON, 10),
        (3, NOON - DAY, None),
        (4, NOON - 2 * DAY, 20),
        (4, NOON - 3 * DAY, 20),
    ]
    scores = run(
        reports.customer_rfm, rows("customer_id date_time payment_amount", *lines)
    )
    expected = [
        (1, 0, 1, 10, 3, 1, 2),
        (2, 0, 1, 10, 3, 1, 2),
        (3, 1, 1, 0, 2, 1, 1),
        (4, 2, 2, 40, 1, 4, 4),
    ]
    assert_rows(scores, expected)


def test_cohort_retention_skips_months_without_orders(run):
    orders = rows(
        "customer_id date_time payment_amount",
        (1, NOON, 3),
        (2, NOON, None),
        (1, datetime(2021, 5, 1), 4),
    )
    assert_rows(
        run(reports.cohort_retention, orders),
        [(MARCH, 0, 2, 2, 1.0, 3, 3), (MARCH, 2, 2, 1, 0.5, 4, 7)],
    )


def test_repurchase_quantiles_are_not_interpolated(run):
    lines = [(1, 5, 1, NOON + day * DAY) for day in (0, 0, 1, 3, 7, 16)]
    intervals = run(
        reports.repurchase_intervals,
        rows("customer_id item_id quantity date_time", *lines),
    )
    assert_rows(intervals, [(5, 1, 4, 4.0, 2, 9)])


def test_conversion_counts_distinct_customers_per_day(run):
    orders = rows(
        "customer_id date_time", (1, NOON - DAY), (1, NOON), (1, NOON), (3, NOON)
    )
    activity = rows(
        "customer_id date_time", (1, NOON + MINUTE), (2, NOON), (None, NOON)
    )
    expected = [(TODAY - DAY, 0, 1, 0, 1, None), (TODAY, 2, 2, 1, 1, 0.5)]
    assert_rows(run(reports.daily_conversion, orders, activity), expected)


@pytest.fixture
def two_visits() -> tuple[list[dict], list[dict]]:
    """Return order and activity rows for two sessions at the 30-minute timeout boundary.

    The first session has two events exactly 30 minutes apart and an order exactly 30 minutes later.
    The second session starts one microsecond after that order.
    """
    events = [
        (1, NOON, 2),
        (1, NOON + 30 * MINUTE, 3),
        (1, NOON + 60 * MINUTE + TICK, 2),
    ]
    orders = rows("customer_id date_time payment_amount", (1, NOON + 60 * MINUTE, 9))
    return orders, rows("customer_id date_time action_id", *events)


def test_session_continues_after_gap_of_exactly_30_minutes(run, two_visits):
    sessions = run(reports.activity_sessions, *two_visits)[
        "entry_action", "exit_action", "event_count", "revenue"
    ]
    assert_rows(sessions, [(2, 3, 2, 9), (2, 2, 1, 0)])


def test_transitions_include_session_entry_and_exit(run, two_visits):
    expected = [
        (None, 2, 2, 1.0, None),
        (2, 3, 1, 0.5, 1800.0),
        (2, None, 1, 0.5, None),
        (3, None, 1, 1.0, None),
    ]
    assert_rows(run(reports.action_transitions, *two_visits), expected)


def test_conversion_probability_propagates_from_next_action(run, two_visits):
    assert_rows(
        run(reports.action_conversion_chance, *two_visits),
        [(2, 2, 0.0, 0.5), (3, 1, 1.0, 1.0)],
    )


def test_funnel_allows_equal_timestamps_but_excludes_out_of_order_steps(run):
    events = [
        (1, NOON, 2),
        (1, NOON, 3),
        (1, NOON, 4),
        (2, NOON, 2),
        (2, NOON - TICK, 3),
        (2, NOON, 4),
    ]
    orders = rows("customer_id date_time", (1, NOON), (2, NOON))
    activity = rows("customer_id date_time action_id", *events)
    assert_rows(run(reports.activity_funnel, orders, activity), [(TODAY, 2, 1, 1, 1)])


def test_last_touch_attribution_uses_inclusive_24_hour_lookback(run):
    orders = rows(
        "customer_id date_time",
        *((1, NOON + offset) for offset in (-TICK, 0 * DAY, DAY, DAY + TICK))
    )
    attribution = run(
        reports.last_touch_attribution,
        orders,
        rows("customer_id date_time", (1, NOON), (1, NOON)),
    )
    assert_rows(
        attribution.select("id", "touch_id"), [(1, None), (2, 2), (3, 2), (4, None)]
    )
