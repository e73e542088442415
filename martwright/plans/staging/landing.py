"""Copy delivered files unchanged into a landing area before any further processing."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    length,
    lit,
    posexplode,
    when,
)

from martwright.functions.csv_text import unquote
from martwright.sources.deliveries import (
    FILE_KEY,
    FILES_TABLE,
    Deliveries,
    FileKey,
    read_archive,
)
from martwright.sources.filesystem import FileSystem, escape_glob
from martwright.sources.inputs import input_path
from martwright.sources.report_folders import (
    MANIFEST,
    files_to_dataframe,
    read_report_folders,
    count_file_records,
    write_report_folders,
)


def land_files(
    deliveries: Deliveries, file_names: Collection[str], landing_dir: str
) -> DataFrame:
    """Copy the ready files with the given names and return each file's ``outcome``: landed or failed.

    A file with any malformed record fails and is not copied; other files are unaffected. Each run writes
    to a new numbered folder, which ``resolve_landing_root`` returns only once the run is complete.
    """
    spark = deliveries.files.sparkSession
    files = count_file_records(deliveries.ready(*file_names))
    run_names = FileSystem(spark, landing_dir).list_names(landing_dir)
    run_dir = f"{landing_dir}/{max(map(int, filter(str.isdigit, run_names)), default=0) + 1:06d}"
    write_report_folders(
        deliveries, run_dir, [file for file in files if not file.malformed]
    )
    outcome = when(col("malformed") > 0, "failed").otherwise("landed").alias("outcome")
    return files_to_dataframe(spark, files).select("file_id", *FILE_KEY, outcome)


def resolve_landing_root(spark: SparkSession, location: str) -> str:
    """Return the root folder of the latest completed run, or ``location`` itself if it is not a landing area."""
    manifest = FileSystem(spark, location).last_match(
        f"{escape_glob(location)}/[0-9]*/{MANIFEST}/[0-9]*.json"
    )
    return f"{location}/{manifest.split('/')[-3]}" if manifest else location


def open_deliveries(
    spark: SparkSession,
    location: str,
    file_names: Collection[str],
    skip: Mapping[FileKey, str | None] | None = None,
    report_id: str | None = None,
) -> Deliveries:
    """Read deliveries from report folders, a landing area or a raw line archive, optionally for a single report."""
    if FileSystem(spark, location).exists(input_path(location, FILES_TABLE)):
        archive = read_archive(spark, location).without(skip or {})
        return (
            archive
            if report_id is None
            else archive.where(col("report_id") == report_id)
        )
    report_ids = None if report_id is None else [report_id]
    return read_report_folders(
        spark, resolve_landing_root(spark, location), file_names, report_ids, skip
    )


def add_landing_totals(
    spark: SparkSession,
    outcomes: DataFrame,
    file_names: Collection[str],
    landing_dir: str,
) -> DataFrame:
    """Add control totals to the landing outcomes by reading back the landed files."""
    fields = (
        read_report_folders(spark, resolve_landing_root(spark, landing_dir), file_names)
        .records()
        .select("file_id", posexplode("fields").alias("position", "field"))
        .withColumn("text", unquote(col("field")))
    )
    measures = {
        "records": count_if(col("position") == 0),
        "empty_fields": count_if(isnull("text")),
        "characters": F.sum(length("text")),
    }
    totals = fields.groupBy("file_id").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    is_landed = col("outcome") == "landed"
    return outcomes.join(totals, "file_id", "left").withColumns(
        {name: when(is_landed, coalesce(name, lit(0))) for name in measures}
    )
