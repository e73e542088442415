"""Compare queries that have exact results with their reference SQL on typical, edge-case and empty inputs."""

import pytest
from martwright.plans.mart import queries as mart
from martwright.plans.reports import queries as reports
from martwright.plans.staging import queries as staging
from martwright.plans.staging import sql as staging_sql
from tests.support import assert_matches_sql, run_duckdb_query


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def inputs(request) -> str:
    return request.getfixturevalue(f"{request.param}_inputs")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            staging.load_user_order_log, staging_sql.LOADABLE_ORDERS, id="orders"
        ),
        pytest.param(
            staging.load_user_activity_log, staging_sql.LOADABLE_ACTIVITY, id="activity"
        ),
    ],
)
def test_log_loads_match_sql_and_assign_unique_ids(spark, inputs, query, sql):
    loaded_df = query(spark, inputs)
    assert_matches_sql(loaded_df.drop("id"), inputs, sql)
    assert loaded_df.dtypes[0] == ("id", "bigint")
    assert (
        loaded_df.where("id > 0").select("id").distinct().count() == loaded_df.count()
    )


def test_load_report_by_id_matches_sql_and_assigns_ids_above_existing_max(
    spark, inputs
):
    loaded_df = staging.load_report_by_id(spark, inputs)
    assert_matches_sql(loaded_df.drop("id"), inputs, staging_sql.BUSINESS_DATE_ROWS)
    for table_name, min_id in (
        loaded_df.dropna(subset="id").groupBy("table_name").min("id").collect()
    ):
        assert (
            min_id
            > run_duckdb_query(inputs, f"SELECT max(id) FROM {table_name}").fetchall()[
                0
            ][0]
        )
