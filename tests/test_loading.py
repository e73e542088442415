"""Tests for loading CSV files from report directories into the staging layer. Malformed lines are intentional."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from martwright.plans.staging import (
    inspection,
    landing,
    loading,
    queries,
    repair,
    upkeep,
)
from martwright.sources.deliveries import read_archive
from martwright.sources.feeds import (
    ACTIVITY,
    ALL_FEEDS,
    ORDERS,
    RESEARCH,
    get_file_names,
)
from martwright.sources.report_folders import read_report_folders, write_report_folders
from martwright.sources.tables import Table
from martwright.streaming.reports import ingest_landed_files
from tests.support import (
    assert_rows,
    write_report_file,
    make_feed_df,
    capture_stage_metrics,
    corrupt_source_files,
    write_inputs,
)

FILE_NAMES = get_file_names(ALL_FEEDS)


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "reports"


def read_deliveries(spark, root):
    return read_report_folders(spark, str(root), [*FILE_NAMES, "extra.csv"])


def test_loads_format_variants_and_quarantines_errors_with_reasons(spark, root, stage):
    lines = [
        '1.005,20220301,"2.0"',
        "   ",
        ",,",
        "-1.005,2022-03-01T10:00:00.5, -3 ",
        "1e2,2022-02-30,1",
        "1,2",
    ]
    write_report_file(
        root, "r1", RESEARCH.file_name, "Sales_Amt,date_id,sales_qty", *lines
    )
    write_report_file(root, "r2", RESEARCH.file_name, "geo_id,promo_code", "1,x")
    loading.load_feed(read_deliveries(spark, root), RESEARCH, stage)
    assert_rows(
        stage.read(RESEARCH.name).select(
            "report_id", "date_id", "geo_id", "sales_qty", "sales_amt"
        ),
        [
            ("r1", datetime(2022, 3, 1), None, 2, Decimal("1.01")),
            ("r1", datetime(2022, 3, 1, 10, 0, 0, 500_000), None, -3, Decimal("-1.01")),
            ("r1", None, None, None, None),
        ],
    )
    assert_rows(
        loading.get_or_create_quarantine_table(stage, RESEARCH)
        .read()
        .select("line", "column_name", "bad_value", "reason", "detail"),
        [
            ("1e2,2022-02-30,1", "sales_amt", "1e2", "money", None),
            ("1e2,2022-02-30,1", "date_id", "2022-02-30", "time", None),
            ("1,2", None, None, "malformed", None),
            ("geo_id,promo_code", None, None, "header", "unknown column: promo_code"),
        ],
    )


def test_incremental_load_appends_only_new_files_with_higher_ids(spark, root, stage):
    for report_id in ("r1", "r2"):
        write_report_file(
            root,
            report_id,
            ACTIVITY.file_name,
            "id,action_id",
            "junk,1",
            "junk,1",
            "9,x",
        )
        loading.load_reports(read_deliveries(spark, root), stage)
    rows = sorted(stage.read(ACTIVITY.name).select("id", "report_id").collect())
    assert [row.report_id for row in rows] == ["r1", "r1", "r2", "r2"]
    assert len({row.id for row in rows}) == 4 and rows[0].id > 0
    assert_rows(
        loading.get_or_create_quarantine_table(stage, ACTIVITY)
        .read()
        .select("report_id"),
        [("r1",), ("r2",)],
    )


def test_skips_already_loaded_files(spark, root, stage):
    write_report_file(root, "r1", ACTIVITY.file_name, "action_id", "1")
    loading.load_feed(read_deliveries(spark, root), ACTIVITY, stage)
    assert loading.open_new_deliveries(str(root), stage).lines.isEmpty()
    write_report_file(root, "r[2]", ACTIVITY.file_name, "action_id", "2")
    assert_rows(
        loading.open_new_deliveries(str(root), stage).lines.select("line"), [("2",)]
    )


def test_load_interrupted_between_appends_resumes_without_duplicates(
    spark, root, stage, monkeypatch
):
    write_report_file(root, "r1", ACTIVITY.file_name, "action_id", "1", "x")
    original_attach, calls = Table.attach, []

    def fail_on_second_call(table, *args):
        calls.append(table)
        if len(calls) == 2:
            raise InterruptedError
        original_attach(table, *args)

    monkeypatch.setattr(Table, "attach", fail_on_second_call)
    with pytest.raises(InterruptedError):
        loading.load_feed(read_deliveries(spark, root), ACTIVITY, stage)
    loading.load_feed(read_deliveries(spark, root), ACTIVITY, stage)
    assert (
        stage.read(ACTIVITY.name).count()
        == loading.get_or_create_quarantine_table(stage, ACTIVITY).read().count()
        == 1
    )


def test_reloads_files_after_log_tables_are_truncated(spark, root, stage):
    write_report_file(root, "r1", ACTIVITY.file_name, "action_id", "1")
    upkeep.recreate_tables(stage)
    loading.load_feed(read_deliveries(spark, root), ACTIVITY, stage)
    upkeep.truncate_logs(stage)
    loading.load_feed(read_deliveries(spark, root), ACTIVITY, stage)
    assert_rows(stage.read(ACTIVITY.name).select("action_id"), [(1,)])


def test_strict_mode_fails_before_loading_any_rows(spark, root, stage):
    write_report_file(root, "r1", ACTIVITY.file_name, "action_id", "1", "2.5")
    with pytest.raises(loading.DeliveryValidationError, match="r1.*integer.*action_id"):
        loading.load_feed(read_deliveries(spark, root), ACTIVITY, stage, strict=True)
    assert stage.read(ACTIVITY.name).isEmpty()
    with pytest.raises(loading.DeliveryValidationError):
        loading.validate_deliveries(
            read_deliveries(spark, root), stage.table("faults"), strict=True
        )
    assert stage.read("faults").count() == 1


def test_whole_file_load_reports_rejected_files(spark, root, stage):
    write_report_file(root, "sound", "extra.csv", ",geo_id", "any,5")
    write_report_file(root, "value", "extra.csv", ",geo_id", "0,6", "1,six")
    write_report_file(root, "short", "extra.csv", ",geo_id", "0,7", "1")
    write_report_file(root, "twice", "extra.csv", "geo_id,geo_id,GEO_ID", "0,8,8")
    rejected_df = loading.load_whole_files(
        read_deliveries(spark, root), "extra.csv", RESEARCH, stage, skip_index=True
    )
    assert_rows(stage.read(RESEARCH.name).select("report_id", "geo_id"), [("sound", 5)])
    assert_rows(
        rejected_df.select("report_id", "reason"),
        [
            ("value", "bad integer in geo_id: six"),
            ("short", "malformed record: 1"),
            ("twice", "repeated column: geo_id"),
        ],
    )


def test_scan_reads_only_requested_reports(spark, root):
    for report_id in ("a b+%20", "other"):
        write_report_file(
            root, report_id, ACTIVITY.file_name, "ID,promo,id", "NA,x,2", "ID,promo,id"
        )
    scanned_df = inspection.scan_reports(
        spark, str(root), ACTIVITY, ["a b+%20", "absent"]
    )
    assert_rows(
        scanned_df.select("report_id", "id", "quantity"),
        [("a b+%20", "NA", None), ("a b+%20", "ID", None)],
    )


def test_large_file_is_read_in_splits_and_written_as_part_files(spark, root, tmp_path):
    write_report_file(
        root, "r1", ACTIVITY.file_name, "quantity", *map(str, range(5000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        write_report_folders(
            read_deliveries(spark, root), str(tmp_path / "copy"), lines_per_part=1000
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    parts = [part.read_text().split() for part in (tmp_path / "copy").rglob("part-*")]
    assert [part[0] for part in parts] == ["quantity"] * 5
    scanned_df = inspection.scan_reports(spark, str(tmp_path / "copy"), ACTIVITY)
    assert_rows(scanned_df.select("quantity"), [(str(i),) for i in range(5000)])


def test_landing_rerun_overwrites_landed_files(spark, root, tmp_path):
    landing_dir = str(tmp_path / "landing")
    write_report_file(
        root, "r1", RESEARCH.file_name, "a,b", '" x ","y,""z"""', "", "3,4"
    )
    write_report_file(root, "r2", RESEARCH.file_name, "a,b", "1,2")
    landing.land_files(read_deliveries(spark, root), FILE_NAMES, landing_dir)
    write_report_file(root, "r2", RESEARCH.file_name, "a,b", '1,"2')
    outcomes_df = landing.land_files(
        read_deliveries(spark, root), FILE_NAMES, landing_dir
    )
    assert_rows(
        outcomes_df.select("report_id", "outcome"), [("r1", "landed"), ("r2", "failed")]
    )
    landed_files = Path(landing.resolve_landing_root(spark, landing_dir)).rglob(
        "part-*"
    )
    assert [path.read_text() for path in landed_files] == [
        'a,b\n" x ","y,""z"""\n3,4\n'
    ]


def test_report_is_skipped_until_success_marker_exists(root, stage, tmp_path):
    def run_load():
        outcomes_df = loading.land_and_load(str(root), str(tmp_path / "landing"), stage)
        return outcomes_df.select(
            "report_id", "outcome", "rows_loaded", "rows_rejected"
        )

    with pytest.raises(FileNotFoundError):
        run_load()
    write_report_file(root, "early", ACTIVITY.file_name, "action_id", "9")
    write_report_file(
        root, "slow", ACTIVITY.file_name, "action_id", "1", finished=False
    )
    assert_rows(run_load(), [("early", "loaded", 1, 0), ("slow", "not_ready", 0, 0)])
    write_report_file(
        root, "slow", ACTIVITY.file_name, "action_id", "1", "2", "action_id", "3"
    )
    assert_rows(run_load(), [("slow", "loaded", 3, 1)])
    assert_rows(stage.read(ACTIVITY.name).select("action_id"), [(1,), (2,), (3,), (9,)])


def test_loads_single_report_by_id(root, stage):
    for report_id in ("r1", "r10"):
        write_report_file(root, report_id, ACTIVITY.file_name, "action_id", "1")
    write_report_file(
        root, "slow", ACTIVITY.file_name, "action_id", "1", finished=False
    )
    with pytest.raises(FileNotFoundError):
        loading.load_report(str(root), "r*", stage)
    with pytest.raises(loading.ReportNotReadyError):
        loading.load_report(str(root), "slow", stage)
    for _ in range(2):
        loading.load_report(str(root), "r1", stage, [ACTIVITY])
    assert_rows(stage.read(ACTIVITY.name).select("report_id"), [("r1",)])


def test_rejected_file_is_skipped_until_corrected_then_quarantine_rows_are_replaced(
    root, stage
):
    def read_new_deliveries():
        return loading.open_new_deliveries(str(root), stage, [ACTIVITY])

    write_report_file(root, "r1", ACTIVITY.file_name, "actoin_id", "1", "x")
    write_report_file(root, "r2", ACTIVITY.file_name, "promo")
    loading.load_feed(read_new_deliveries(), ACTIVITY, stage)
    assert read_new_deliveries().files.isEmpty()
    write_report_file(root, "r1", ACTIVITY.file_name, "action_id", "1", "x")
    loading.load_feed(read_new_deliveries(), ACTIVITY, stage)
    assert_rows(stage.read(ACTIVITY.name).select("action_id"), [(1,)])
    quarantine_df = loading.get_or_create_quarantine_table(stage, ACTIVITY).read()
    assert_rows(
        quarantine_df.select("report_id", "line"), [("r1", "x"), ("r2", "promo")]
    )


def test_load_does_not_scan_existing_rows(root, stage):
    write_report_file(root, "r1", ACTIVITY.file_name, "action_id", "1", "2")
    loading.load_feed(loading.open_new_deliveries(str(root), stage), ACTIVITY, stage)
    write_report_file(root, "r2", ACTIVITY.file_name, "action_id", "3")
    with corrupt_source_files(stage.read(ACTIVITY.name)):
        loading.load_feed(
            loading.open_new_deliveries(str(root), stage), ACTIVITY, stage
        )
    assert [
        row.action_id for row in stage.read(ACTIVITY.name).orderBy("id").collect()
    ] == [1, 2, 3]


def test_archive_and_folders_handle_bom_and_line_breaks_consistently(
    spark, root, stage, tmp_path
):
    headers = {"marked": "\ufeffitem_id", "returned": "item_id\r", "plain": "item_id"}
    files = [
        dict(
            file_id=file_id,
            report_id=report_id,
            status="SUCCESS",
            file_name=ORDERS.file_name,
            header=header,
        )
        for file_id, (report_id, header) in enumerate(headers.items())
    ]
    lines = [
        dict(line_id=i, file_id=min(i, 2), line=line)
        for i, line in enumerate(["1", "2", "3", "4\n5"])
    ]
    input_dir = write_inputs(tmp_path / "in", report_files=files, report_lines=lines)
    landing_dir = str(tmp_path / "copies")
    scanned_df = queries.report_scan(spark, input_dir).select("report_id", "item_id")
    assert_rows(scanned_df, [("marked", None), ("returned", None), ("plain", "3")])
    write_report_folders(read_archive(spark, input_dir), landing_dir)
    ingest_landed_files(
        landing_dir, ORDERS, stage.table("orders"), stage.table("faults")
    )
    assert_rows(stage.read("orders").select("item_id"), [(3,)])
    expected = [
        (headers["marked"], "header"),
        (headers["returned"], "header"),
        ("4\n5", "malformed"),
    ]
    assert_rows(stage.read("faults").select("line", "reason"), expected)
    write_report_file(root, "marked", ORDERS.file_name, headers["marked"], "1")
    assert_rows(
        inspection.scan_reports(spark, str(root), ORDERS).select("item_id"), [(None,)]
    )


def test_repair_keeps_first_occurrences_and_recovers_from_interruption(
    spark, stage, monkeypatch
):
    duplicated_rows = [{"action_id": action} for action in (1, 1, None, 1, 1, None, 1)]
    clean_rows = [
        {"action_id": action, "report_date": date(2021, 1, 2)} for action in (1, 1, 2)
    ]
    table = loading.get_or_create_stage_table(stage, ACTIVITY)
    table.append(make_feed_df(spark, ACTIVITY, duplicated_rows + clean_rows))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", raise_interrupted)
        repair.remove_surplus_rows(stage, ACTIVITY)
    assert table.read().count() == 10
    for _ in range(2):
        repair.remove_surplus_rows(stage, ACTIVITY)
    assert_rows(table.read().select("id"), [(1,), (2,), (3,), (4,), (8,), (9,), (10,)])
    assert_rows(
        repair.get_or_create_surplus_table(stage, ACTIVITY)
        .read()
        .select("id", "action_id"),
        [(5, 1), (6, None), (7, 1)],
    )


def test_repair_scans_clean_days_only_twice_with_minimal_shuffle(spark, stage):
    clean_rows = [
        {"action_id": action, "report_date": date(2021, 1, 2)}
        for action in range(5_000)
    ]
    table = loading.get_or_create_stage_table(stage, ACTIVITY)
    table.append(make_feed_df(spark, ACTIVITY, clean_rows))
    table.append(make_feed_df(spark, ACTIVITY, [{"id": 6_000}, {"id": 6_001}]))
    with capture_stage_metrics(spark) as stage_metrics:
        repair.remove_surplus_rows(stage, ACTIVITY)
    assert (
        2 * len(clean_rows)
        <= sum(metrics.inputRecords() for metrics in stage_metrics)
        < 2.1 * len(clean_rows)
    )
    assert (
        sum(metrics.shuffleWriteRecords() for metrics in stage_metrics)
        < len(clean_rows) / 5
    )
    assert_rows(
        repair.get_or_create_surplus_table(stage, ACTIVITY).read().select("id"),
        [(6_001,)],
    )


def test_repair_totals_use_one_shuffle_and_include_only_days_with_remaining_rows(
    spark, stage, capsys
):
    null_date_row = {"report_date": None}
    surplus_only_row = {"report_date": date(2021, 1, 2)}
    loading.get_or_create_stage_table(stage, ACTIVITY).append(
        make_feed_df(spark, ACTIVITY, [{"quantity": 2}, {}, null_date_row])
    )
    repair.get_or_create_surplus_table(stage, ACTIVITY).append(
        make_feed_df(
            spark, ACTIVITY, [{"id": 9, "quantity": 5}, null_date_row, surplus_only_row]
        )
    )
    totals_df = repair.compute_repair_totals(stage, ACTIVITY, "quantity")
    totals_df.explain()
    assert_rows(totals_df, [(date(2021, 1, 1), 1, 2, 2, 2), (None, 0, 1, 3, 0)])
    assert capsys.readouterr().out.count("Exchange") == 1
