"""End-to-end CLI tests that run the commands in typical workflow order."""

import pytest

from martwright.cli import COMMANDS, main
from martwright.sources.database import DatabaseTable, open_session_database
from tests.support import assert_rows, write_report_file


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"martwright {command}" in capsys.readouterr().out


def test_end_to_end_from_landing_to_sql(spark, tmp_path, stage, mart, capsys):
    reports_dir = tmp_path / "reports"
    landing_dir = str(tmp_path / "landing")
    prod_dir = str(tmp_path / "prod")
    write_report_file(
        reports_dir,
        "r1",
        "user_order_log.csv",
        "date_time,item_id,quantity,payment_amount",
        "2020-01-03,5,4,10",
    )
    write_report_file(
        reports_dir,
        "r1",
        "user_activity_log.csv",
        "date_time,action_id",
        "2020-01-02,1",
        "2020-01-03,1",
    )
    write_report_file(
        reports_dir, "r1", "price_log.csv", "datetime,item_id,price", "2020-01-01,5,3"
    )

    def run_command(*args: str):
        output_path = str(tmp_path / f"result{len(list(tmp_path.iterdir()))}")
        main(["--output", output_path, *args])
        return spark.read.parquet(output_path)

    assert run_command("land", str(reports_dir), landing_dir).isEmpty()
    main(["daily", landing_dir, stage.path, mart.path, "--strict"])
    assert run_command(
        "load-file", str(reports_dir), "price_log.csv", "price_log", stage.path
    ).isEmpty()
    assert_rows(
        run_command(
            "sql", "SELECT date_id, price FROM mart_f_daily_sales", f"mart={mart.path}"
        ),
        [(1, 2.5)],
    )
    assert_rows(
        run_command("query", "discounts_against_list", stage.path).select(
            "discount_amount"
        ),
        [(2,)],
    )

    main(["calendar", stage.path, mart.path])
    assert_rows(mart.read("f_activity"), [(1, 2, 1), (1, 3, 1)])
    main(["merge", "merged_sales", stage.path, mart.path])
    assert_rows(
        mart.read("merged_sales").select("date_id", "quantity"), [(20200103, 4)]
    )
    main(["replicate", stage.path, prod_dir])
    assert_rows(
        run_command("count", prod_dir),
        [("customer_research", 0), ("user_activity_log", 2), ("user_order_log", 1)],
    )

    main(["reset", stage.path, "--logs-only"])
    assert run_command("query", "d_item", stage.path).isEmpty()
    main(["unused", stage.path])
    assert "user_order_log/data/" in capsys.readouterr().out


def test_exports_adopted_history_to_configured_database(spark, awkward_inputs, stage):
    main(["adopt", awkward_inputs, stage.path, "--feeds", "user_activity_log"])
    with open_session_database(spark) as database:
        spark.conf.set("spark.martwright.jdbc.url", database.url)
        try:
            main(["export", stage.path, "user_activity_log", "site_events", "--create"])
        finally:
            spark.conf.unset("spark.martwright.jdbc.url")
        exported_df = DatabaseTable(spark, database, "site_events").read(
            ["id", "date_time"]
        )
        assert_rows(
            exported_df,
            stage.read("user_activity_log").select("id", "date_time").collect(),
        )


def test_keyless_table_rows_are_exported_exactly_once(spark, tmp_path, stage, mart):
    reports_dir = tmp_path / "reports"
    export_args = [
        "export",
        stage.path,
        "customer_research",
        "studies",
        "--batch-size",
        "2",
    ]
    for report_id in ("r1", "r2"):
        write_report_file(
            reports_dir,
            report_id,
            "customer_research.csv",
            "category_id,geo_id",
            "1,2",
            "1,2",
            ",",
        )
    with open_session_database(spark) as database:
        spark.conf.set("spark.martwright.jdbc.url", database.url)
        try:
            main(["load", str(reports_dir), stage.path, "--report", "r2"])
            main([*export_args, "--create"])
            main(
                [
                    "land-and-load",
                    str(reports_dir),
                    str(tmp_path / "landing"),
                    stage.path,
                ]
            )
            main(export_args)
        finally:
            spark.conf.unset("spark.martwright.jdbc.url")
        exported_df = DatabaseTable(spark, database, "studies", key=None).read(
            ["category_id", "geo_id"]
        )
        assert_rows(exported_df, [(1, 2), (1, 2), (None, None)] * 2)
