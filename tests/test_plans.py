"""Check that query plans for large inputs return the same results and use only scalable operators."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from martwright.catalog import all_queries
from martwright.plans.mart import calendars, dimensions, facts
from martwright.plans.reports.queries import top_items_by_city
from martwright.plans.staging.validation import validate_feed
from martwright.sources import deliveries
from martwright.sources.feeds import ORDERS
from martwright.sources.inputs import read_orders
from tests.support import assert_rows

QUERIES = all_queries()
FORBIDDEN_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "collect_list",
    "collect_set",
]

# HotSpot does not JIT-compile methods above this bytecode size, and interpreting them is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "name",
    ["item_recommendations", "item_category_from_name", "approx_audience_overlap"],
)
def test_model_results_match_with_salted_and_broadcast_joins(
    spark, request, awkward_inputs, name
):
    expected = QUERIES[name](spark, awkward_inputs).collect()
    request.getfixturevalue("without_shortcuts")
    assert_rows(QUERIES[name](spark, awkward_inputs), expected)


def test_sales_fact_reads_five_columns_and_shuffles_once(spark, sample_inputs, capsys):
    sales_df = facts.build_daily_sales(
        read_orders(spark, sample_inputs), calendars.build_continuous_calendar(spark)
    )
    sales_df.explain("formatted")
    read_schema = "date_time:timestamp_ntz,customer_id:bigint,item_id:int,quantity:bigint,payment_amount:decimal(14,2)"
    assert f"ReadSchema: struct<{read_schema}>" in capsys.readouterr().out
    assert get_executed_plan(sales_df).count("Exchange hashpartitioning") == 1


def test_customer_dimension_scans_once_and_shuffles_only_names(spark, sample_inputs):
    plan = get_executed_plan(dimensions.customers(read_orders(spark, sample_inputs)))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_ranking_limit_is_applied_before_shuffle(spark, sample_inputs):
    assert "row_number(), 10, Partial" in get_executed_plan(
        top_items_by_city(spark, sample_inputs)
    )


def test_feed_validation_avoids_shuffles_and_oversized_codegen_methods(
    spark, sample_inputs, capsys
):
    errors_df = validate_feed(
        deliveries.read_archive(spark, sample_inputs).ready(ORDERS.file_name), ORDERS
    ).faults()
    assert "hashpartitioning" not in get_executed_plan(errors_df)
    errors_df.collect()
    errors_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(
        0 < int(size) <= MAX_COMPILED_METHOD_BYTES for size in method_sizes
    ), method_sizes
