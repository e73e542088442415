"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.catalog import all_queries
from martwright.plans.mart import calendars, incremental, refresh
from martwright.plans.staging import landing, loading, upkeep
from martwright.plans.staging.landing import open_deliveries
from martwright.runtime import build_session
from martwright.sources.database import DEFAULT_BATCH_SIZE, Database, DatabaseTable
from martwright.sources.feeds import ALL_FEEDS, DAILY_FEEDS, ORDERS, get_file_names
from martwright.sources.tables import Layer
from martwright.streaming.reports import ingest_landed_files

FEEDS = {feed.name: feed for feed in ALL_FEEDS}

REBUILDS = {
    "mart": refresh.rebuild_mart,
    "dimensions": refresh.rebuild_dimensions,
    "facts": refresh.rebuild_facts,
    "cities": refresh.rebuild_cities,
    "full-model": refresh.rebuild_full_model,
}

MERGES = {
    "current_orders": incremental.merge_current_orders,
    "current_customers": incremental.merge_current_customers,
    "merged_sales": incremental.merge_sales,
}

ARGUMENTS = {
    "reports": {
        "help": "root of the report folders, a landing area, or a folder with an archive of raw lines"
    },
    "landing": {"help": "folder for the copies"},
    "inputs": {"help": "a stage layer, or a folder of <table>.parquet"},
    "stage": {"help": "folder of the stage layer"},
    "mart": {"help": "folder of the mart layer"},
    "prod": {"help": "folder of the production layer"},
    "layer": {"help": "folder of a layer"},
    "feed": {"choices": FEEDS},
    "file_name": {"help": "name of the file in each report"},
    "table": {"help": "name of the table in the database"},
    "target": {"choices": MERGES},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "Spark SQL, in which a table is called <layer name>_<table>"},
    "layers": {"nargs": "+", "metavar": "NAME=FOLDER"},
    "--feeds": {"nargs": "+", "choices": FEEDS, "default": list(FEEDS)},
    "--strict": {
        "action": "store_true",
        "help": "fail on any fault instead of only setting it aside",
    },
    "--report": {
        "metavar": "ID",
        "help": "load only this report, and fail if it is unknown or not ready",
    },
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "rows per insert",
    },
    "--skip-index": {"action": "store_true", "help": "drop each file's first column"},
    "--logs-only": {"action": "store_true", "help": "only empty the two logs"},
    "--create": {"action": "store_true", "help": "create the table first"},
    "--part": {"choices": REBUILDS, "default": "mart"},
    "--first": {"type": date.fromisoformat, "default": calendars.FIRST_DAY},
    "--last": {"type": date.fromisoformat, "default": calendars.LAST_DAY},
    "--since": {
        "type": date.fromisoformat,
        "help": "look only at reports from this date on",
    },
}


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Load new report files into stage, then rebuild the mart."""
    refresh.run_daily_job(
        args.reports,
        Layer(spark, args.stage),
        Layer(spark, args.mart),
        args.strict,
        args.report,
    )


def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the daily feeds' files into a landing area, and list those that failed."""
    file_names = get_file_names(DAILY_FEEDS)
    outcomes = landing.land_files(
        open_deliveries(spark, args.reports, file_names), file_names, args.landing
    )
    return outcomes.where(col("outcome") == "failed")


def _land_and_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land new files from completed reports, load them into stage, and list each file's outcome."""
    return loading.land_and_load(
        args.reports, args.landing, Layer(spark, args.stage), args.strict
    )


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """List validation errors in all pending files without loading them."""
    deliveries = open_deliveries(spark, args.reports, get_file_names(ALL_FEEDS))
    return loading.validate_deliveries(
        deliveries, Layer(spark, args.stage).table("waiting_faults"), args.strict
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new report files into stage, and list each file's outcome."""
    feeds = [FEEDS[name] for name in args.feeds]
    stage = Layer(spark, args.stage)
    if args.report is not None:
        return loading.load_report(args.reports, args.report, stage, feeds, args.strict)
    deliveries = loading.open_new_deliveries(args.reports, stage, feeds)
    loading.load_reports(deliveries, stage, feeds, args.strict)
    return loading.summarise_file_outcomes(deliveries, stage, feeds)


def _load_file(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load files with the given name into a stage table, all-or-nothing per file, and list the rejected files."""
    deliveries = open_deliveries(spark, args.reports, [args.file_name])
    stage = Layer(spark, args.stage)
    return loading.load_whole_files(
        deliveries, args.file_name, FEEDS[args.feed], stage, args.skip_index
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load a feed's files that have landed since the last run, without rereading older ones."""
    layer = Layer(spark, args.layer)
    name = f"landed_{args.feed}"
    ingest_landed_files(
        args.reports,
        FEEDS[args.feed],
        layer.table(name),
        layer.table(f"{name}_rejects"),
    )


def _register_tables(spark: SparkSession, args: Namespace) -> None:
    """Register existing typed tables in stage without copying them."""
    upkeep.register_history_tables(
        Layer(spark, args.stage), args.inputs, [FEEDS[name] for name in args.feeds]
    )


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the stage tables and recreate them empty."""
    (upkeep.truncate_logs if args.logs_only else upkeep.recreate_tables)(
        Layer(spark, args.stage)
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Quarantine duplicate rows that repeated loads added to stage, then rebuild the mart."""
    refresh.repair_duplicate_loads(Layer(spark, args.stage), Layer(spark, args.mart))


def _replicate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the production layer with selected columns from stage."""
    upkeep.replicate(Layer(spark, args.stage), Layer(spark, args.prod))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Append a stage table's new rows to a table in the database that spark.martwright.jdbc.url names."""
    feed = FEEDS[args.feed]
    stage_df = Layer(spark, args.stage).read(feed.name).select(feed.column_names)
    key, partition_column = ("id", None) if feed.numbered else (None, "category_id")
    table = DatabaseTable(
        spark,
        Database.of_session(spark),
        args.table,
        key,
        args.batch_size,
        partition_column,
    )
    if args.create:
        table.create(stage_df.schema)
    table.append(stage_df if key else stage_df.exceptAll(table.read(stage_df.columns)))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the mart, or a part of it, from stage."""
    REBUILDS[args.part](Layer(spark, args.stage), Layer(spark, args.mart))


def _rebuild_calendar(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the calendar as a contiguous date range, then rebuild the fact tables against it."""
    stage = Layer(spark, args.stage)
    mart = Layer(spark, args.mart)
    refresh.rebuild_gap_free_calendar(stage, mart, args.first, args.last)
    refresh.rebuild_facts(stage, mart)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge staged orders into an incremental mart table."""
    orders = Layer(spark, args.stage).read(ORDERS.name)
    recent_orders = (
        orders.where(col("report_date") >= args.since) if args.since else orders
    )
    MERGES[args.target](Layer(spark, args.mart).table(args.target), recent_orders)


def _count_rows(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Count the rows of every table in a layer."""
    layer = Layer(spark, args.layer)
    table_names = layer.table_names()
    return upkeep.count_table_rows(layer, table_names) if table_names else None


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """Print a layer's folders that are no longer referenced by any table, for a retention job to remove."""
    for folder in Layer(spark, args.layer).unused_folders():
        print(folder)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the tables of one or more layers."""
    for name, _, folder in (layer.partition("=") for layer in args.layers):
        Layer(spark, folder).register_views(prefix=f"{name}_")
    return spark.sql(args.statement)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query."""
    return all_queries()[args.name](spark, args.inputs)


COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], list[str]]
] = {
    "daily": (_run_daily, ["reports", "stage", "mart", "--strict", "--report"]),
    "land": (_land, ["reports", "landing"]),
    "land-and-load": (_land_and_load, ["reports", "landing", "stage", "--strict"]),
    "check": (_check, ["reports", "stage", "--strict"]),
    "load": (_load, ["reports", "stage", "--feeds", "--strict", "--report"]),
    "load-file": (
        _load_file,
        ["reports", "file_name", "feed", "stage", "--skip-index"],
    ),
    "ingest": (_ingest, ["reports", "feed", "layer"]),
    "adopt": (_register_tables, ["inputs", "stage", "--feeds"]),
    "reset": (_reset, ["stage", "--logs-only"]),
    "repair": (_repair, ["stage", "mart"]),
    "replicate": (_replicate, ["stage", "prod"]),
    "export": (_export, ["stage", "feed", "table", "--create", "--batch-size"]),
    "refresh": (_refresh, ["stage", "mart", "--part"]),
    "calendar": (_rebuild_calendar, ["stage", "mart", "--first", "--last"]),
    "merge": (_merge, ["target", "stage", "mart", "--since"]),
    "count": (_count_rows, ["layer"]),
    "unused": (_list_unused_folders, ["layer"]),
    "sql": (_run_sql, ["statement", "layers"]),
    "query": (_run_query, ["name", "inputs"]),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="martwright", description="Turn daily CSV reports into a retail data mart."
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of a result to show",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, creating a session if needed."""
    args = build_parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
