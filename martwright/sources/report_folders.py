"""Read and write CSV files stored in one folder per report.

Source layout: ``<root>/<report id>/<file name>``, with an empty ``_SUCCESS`` marker added once all files are complete.

Copy layout: Spark can't write a large file from one task, so copies are split into parts that each start with the
header: ``<root>/report_id=<report id>/file_name=<file name>/part=<file id>_<n>/``. A manifest, written last, records
each copy's status, date and exact header. The readers support both layouts. File listings are processed on the
driver, like Spark's own listing; data lines never are.
"""

import hashlib
import json
import re
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    substring_index,
    translate,
    xxhash64,
)

from martwright.functions.csv_text import has_line_break
from martwright.operators.frames import replicate_rows
from martwright.runtime import create_literal_df, parallelism
from martwright.sources.deliveries import (
    FILES_SCHEMA,
    LINES_SCHEMA,
    MAX_BROADCAST_FILES,
    READY_STATUS,
    Deliveries,
    FileKey,
)
from martwright.sources.filesystem import FileSystem, escape_glob

LINES_PER_PART = 250_000
MAX_CONCURRENT_FILE_READS = 16
SUCCESS_MARKER = "_SUCCESS"
IN_PROGRESS_STATUS = "RUNNING"
MANIFEST = "_manifest"
# Records containing a line break would be split when read back from CSV, so they are stored separately here.
UNWRITABLE_RECORDS = f"{MANIFEST}/unwritable"
PART_PATH_PATTERN = re.compile(
    r"/(?P<folder>report_id=[^/]+)/file_name=(?P<name>[^/]+)/part=(?P<file_id>-?[0-9]+)_(?P<part>[0-9]+)/[^/]+\Z"
)
# Spark's placeholder for an empty partition value in a folder name.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ReportFile:
    """Metadata for a delivered file. ``version`` changes with the file; ``count_file_records`` populates the counts."""

    file_id: int
    report_id: str
    report_date: date
    status: str
    file_name: str
    header: str
    version: str | None = None
    records: int = 0
    header_copies: int = 0
    unwritable: int = 0
    malformed: int = 0

    @property
    def key(self) -> FileKey:
        return self.report_id, self.file_name


def files_to_dataframe(spark: SparkSession, files: Collection[ReportFile]) -> DataFrame:
    """Return a DataFrame of file metadata, including record counts."""
    schema = f"{FILES_SCHEMA}, version string, records long, header_copies long, unwritable long, malformed long"
    return create_literal_df(
        spark, [tuple(vars(file).values()) for file in files], schema
    )


def count_file_records(deliveries: Deliveries) -> list[ReportFile]:
    """Count each file's total, repeated-header, unwritable and malformed records in a single pass."""
    line = col("line")
    counts_df = (
        deliveries.with_files(_with_first_line(deliveries.files))
        .records()
        .groupBy("file_id")
        .agg(
            count("*").alias("records"),
            count_if(line == col("first_line")).alias("header_copies"),
            count_if(has_line_break(line)).alias("unwritable"),
            count_if(~col("well_formed")).alias("malformed"),
        )
    )
    files = (
        ReportFile(**row.asDict())
        for row in deliveries.files.join(counts_df, "file_id", "left")
        .fillna(0)
        .collect()
    )
    return [replace(file, version=deliveries.versions.get(file.key)) for file in files]


def write_report_folders(
    deliveries: Deliveries,
    root: str,
    files: Sequence[ReportFile] | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write headers and records verbatim under ``root``, for all files or only the already counted ``files``."""
    spark = deliveries.files.sparkSession
    files = count_file_records(deliveries) if files is None else files
    num_parts = greatest(ceil(col("records") / lines_per_part), lit(1))
    selected = deliveries.with_files(
        files_to_dataframe(spark, files).withColumn("parts", num_parts)
    )
    file_cols = ["report_id", "file_name", "file_id"]
    partition_cols = ["report_id", "file_name", "part"]
    headers_df = selected.files.select(
        *file_cols,
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        _header_line().alias("line"),
    )
    records_df = selected.records()
    is_unwritable = has_line_break(col("line"))
    part = pmod(xxhash64("line_id"), col("parts")).alias("part")
    (
        headers_df.unionByName(
            records_df.where(~is_unwritable).select(
                *file_cols, part, "line", "line_id"
            ),
            True,
        )
        .withColumn("part", concat_ws("_", "file_id", "part"))
        .repartition(parallelism(spark), "part")
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_id"))
        .select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
        .text(root)
    )
    if any(file.unwritable for file in files):
        records_df.where(is_unwritable).select(
            "line_id", "file_id", "line"
        ).write.parquet(f"{root}/{UNWRITABLE_RECORDS}")
    write_manifest(spark, root, files)


def write_manifest(spark: SparkSession, root: str, files: Sequence[ReportFile]) -> None:
    """Write a manifest of the copied files under ``root`` and their status, superseding any earlier manifest."""
    storage = FileSystem(spark, root)
    version = len(storage.list_names(f"{root}/{MANIFEST}"))
    storage.write_text(
        f"{root}/{MANIFEST}/{version:06d}.json",
        json.dumps(list(map(asdict, files)), default=str),
    )


def read_manifest(spark: SparkSession, root: str) -> list[ReportFile]:
    """Return the latest manifest's entries, or an empty list if ``root`` holds source files or an unfinished copy."""
    storage = FileSystem(spark, root)
    latest_path = storage.last_match(f"{escape_glob(root)}/{MANIFEST}/[0-9]*.json")
    entries = json.loads(storage.read_text(latest_path)) if latest_path else []
    return [
        ReportFile(**entry | {"report_date": date.fromisoformat(entry["report_date"])})
        for entry in entries
    ]


def split_by_readiness(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split the file or part paths under ``root`` into ready and pending lists."""
    storage = _get_filesystem(spark, root)
    ready_ids = {
        file.file_id
        for file in read_manifest(spark, root)
        if file.status == READY_STATUS
    }
    ready_paths, pending_paths = [], []
    for path in paths:
        part_match = PART_PATH_PATTERN.search(path)
        is_ready = (
            int(part_match["file_id"]) in ready_ids
            if part_match
            else _has_success_marker(storage, path)
        )
        (ready_paths if is_ready else pending_paths).append(path)
    return ready_paths, pending_paths


def file_pattern(
    root: str, file_names: Collection[str], folder: str | None = None
) -> str:
    """Build a glob matching ``file_names`` in one report folder or all of them, in either layout."""
    names = ",".join(
        f"{prefix}{escape_glob(name)}"
        for name in file_names
        for prefix in ("", "file_name=")
    )
    return (
        f"{escape_glob(root)}/{escape_glob(folder) if folder else '[^_.]*'}/{{{names}}}"
    )


def read_report_folders(
    spark: SparkSession,
    root: str,
    file_names: Collection[str],
    report_ids: Collection[str] | None = None,
    skip: Mapping[FileKey, str | None] | None = None,
) -> Deliveries:
    """Read the named files from all report folders, or only from those of ``report_ids``.

    A file isn't opened if ``skip`` maps it to its current version or to None (any version). A folder isn't listed if
    all its requested files map to None, so a daily load scans only new data. Raises if ``root`` does not exist.
    """
    skip, folders = skip or {}, {
        _parse_report_id(name): name
        for name in _get_filesystem(spark, root).list_names(root)
    }
    selected_folders = [
        folder
        for report_id, folder in folders.items()
        if (report_ids is None or report_id in report_ids)
        and any(skip.get((report_id, name), "") is not None for name in file_names)
    ]
    patterns = (
        file_pattern(root, file_names, folder)
        for folder in (
            selected_folders if len(selected_folders) < len(folders) else [None]
        )
    )
    return read_report_files(
        spark, root, list(filter(FileSystem(spark, root).last_match, patterns)), skip
    )


def read_report_files(
    spark: SparkSession,
    root: str,
    patterns: Sequence[str],
    skip: Mapping[FileKey, str | None] | None = None,
) -> Deliveries:
    """Read the files under ``root`` that match ``patterns``. Headers and lines are loaded only for ready files."""
    if not patterns:
        return Deliveries(
            create_literal_df(spark, [], FILES_SCHEMA),
            create_literal_df(spark, [], LINES_SCHEMA),
        )
    text_df = spark.read.text(list(patterns), recursiveFileLookup=True)
    copies = {file.file_id: file for file in read_manifest(spark, root)}
    with ThreadPoolExecutor(MAX_CONCURRENT_FILE_READS) as pool:
        uris = text_df.inputFiles()
        resolved_files = pool.map(
            partial(_resolve_report_file, FileSystem(spark, root), copies, skip or {}),
            uris,
        )
    files = {uri: file for uri, file in zip(uris, resolved_files) if file}
    ready_files = {
        uri: file for uri, file in files.items() if file.status == READY_STATUS
    }
    files_df = files_to_dataframe(spark, set(files.values())).select(
        [column.split()[0] for column in FILES_SCHEMA.split(",")]
    )
    versions = {file.key: file.version for file in ready_files.values() if file.version}
    return Deliveries(
        files_df,
        _extract_data_lines(text_df, root, ready_files),
        len(files) <= MAX_BROADCAST_FILES,
        versions,
    )


def _get_filesystem(spark: SparkSession, root: str) -> FileSystem:
    storage = FileSystem(spark, root)
    if not storage.exists(root):
        raise FileNotFoundError(f"There are no reports at {root}.")
    return storage


def _has_success_marker(storage: FileSystem, path: str) -> bool:
    return storage.exists(f"{path.rpartition('/')[0]}/{SUCCESS_MARKER}")


def _resolve_report_file(
    storage: FileSystem,
    copies: Mapping[int, ReportFile],
    skip: Mapping[FileKey, str | None],
    uri: str,
) -> ReportFile | None:
    """Resolve a file or part URI to its ``ReportFile``, or return None if the file should be skipped."""
    path = unquote(uri)
    if part_match := PART_PATH_PATTERN.search(path):
        file_id = int(part_match["file_id"])
        report_id = _parse_report_id(part_match["folder"])
        placeholder = ReportFile(
            file_id,
            report_id,
            date.min,
            IN_PROGRESS_STATUS,
            unquote(part_match["name"]),
            "",
        )
        file = replace(copies.get(file_id, placeholder), report_id=report_id)
    else:
        (report_id, name), (size, mtime_ms) = path.split("/")[
            -2:
        ], storage.size_and_time(path)
        file_id = int.from_bytes(
            hashlib.sha256(f"{report_id}/{name}".encode()).digest()[:8], signed=True
        )
        status = (
            READY_STATUS if _has_success_marker(storage, path) else IN_PROGRESS_STATUS
        )
        report_date = datetime.fromtimestamp(mtime_ms / 1000, UTC).date()
        file = ReportFile(
            file_id, report_id, report_date, status, name, "", f"{size}@{mtime_ms}"
        )
    if skip.get(file.key, "") in (None, file.version):
        return None
    return (
        replace(file, header=storage.first_line(path))
        if not part_match and file.status == READY_STATUS
        else file
    )


def _extract_data_lines(
    text_df: DataFrame, root: str, files: Mapping[str, ReportFile]
) -> DataFrame:
    """Return the data lines of ``files``, excluding their headers.

    An input split can't tell whether it contains a file's first line, so all lines equal to the header are dropped
    and those that were records are added back. Their count is in the manifest for copies and computed for source files.
    """
    spark = text_df.sparkSession
    lookup_rows = [
        ("/".join(uri.split("/")[-2:]), file.file_id, file.header)
        for uri, file in files.items()
    ]
    lookup_df = _with_first_line(
        create_literal_df(
            spark, lookup_rows, "place string, file_id long, header string"
        )
    )
    lines_df = text_df.select(
        substring_index("_metadata.file_path", "/", -2).alias("place"),
        col("value").alias("line"),
    )
    if len(lookup_rows) < len(text_df.inputFiles()):
        lines_df = lines_df.where(
            col("place").isin([path_suffix for path_suffix, *_ in lookup_rows])
        )
    lines_df = lines_df.withColumn("line_id", monotonically_increasing_id())
    lines_df = lines_df.join(
        broadcast(lookup_df) if len(lookup_rows) <= MAX_BROADCAST_FILES else lookup_df,
        "place",
    )
    is_header = col("line") == col("first_line")
    records_df = lines_df.where(~is_header).select("line_id", "file_id", "line")

    part_matches = {uri: PART_PATH_PATTERN.search(unquote(uri)) for uri in files}
    first_part_files = [
        files[uri]
        for uri, part_match in part_matches.items()
        if part_match and part_match["part"] == "0"
    ]
    if multiline_file_ids := [
        file.file_id for file in first_part_files if file.unwritable
    ]:
        multiline_df = spark.read.schema(LINES_SCHEMA).parquet(
            escape_glob(f"{root}/{UNWRITABLE_RECORDS}")
        )
        records_df = records_df.union(
            multiline_df.where(col("file_id").isin(multiline_file_ids))
        )
    if not all(part_matches.values()):
        grouped_headers = lines_df.where(is_header).groupBy(
            "place", "file_id", "first_line"
        )
        header_counts_df = grouped_headers.agg((count("*") - 1).alias("header_copies"))
    elif repeated_header_files := [
        file for file in first_part_files if file.header_copies
    ]:
        header_counts_df = _with_first_line(
            files_to_dataframe(spark, repeated_header_files)
        )
    else:
        return records_df
    header_copies_df = replicate_rows(header_counts_df, col("header_copies"), "copy")
    return records_df.union(
        header_copies_df.select(-col("copy"), "file_id", "first_line")
    )


def _header_line() -> Column:
    return translate("header", "\r\n", "  ")


def _with_first_line(files_df: DataFrame) -> DataFrame:
    """Add ``first_line``: the header as Spark's text reader returns it, without a byte-order mark."""
    return files_df.withColumn(
        "first_line", regexp_replace(_header_line(), "^\ufeff", "")
    )


def _parse_report_id(folder: str) -> str:
    if not folder.startswith("report_id="):
        return folder
    return unquote(folder.removeprefix("report_id=").replace(EMPTY_PARTITION, ""))
