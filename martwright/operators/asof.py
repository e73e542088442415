"""As-of (point-in-time) join: match each row to the version of its key in effect at its timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from martwright.operators.frames import union_by_name
from martwright.operators.windows import PreviousNonNull, SlicedWindow


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    time: str,
    valid_from: str,
    precedence: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add a column ``name`` with the ``value`` of the latest version of each row's key at or before its ``time``.

    Among versions with the same timestamp, the highest integer ``precedence`` wins. Versions with a null key, time
    or value are ignored, and unmatched rows get null. No rows are dropped or duplicated.

    The two sides are unioned into one timeline rather than joined, so the cost stays linear when a key has many
    rows on both sides.
    """
    changes = (
        versions.select(
            key,
            col(valid_from).alias(time),
            lit(False).alias("_asks"),
            precedence.cast("bigint").alias("_tie"),
            value.alias("_value"),
        )
    ).dropna(subset=[key, time, "_value"])
    # Row order within a timestamp doesn't matter, but a tiebreaker lets a skewed timestamp be split across slices.
    probe_rows = rows.withColumns({"_asks": lit(True), "_tie": xxhash64(*rows.columns)})
    timeline = union_by_name([probe_rows, changes])
    window = SlicedWindow(timeline, key, [time, "_asks", "_tie"])
    return (
        window.add(timeline, **{name: PreviousNonNull(col("_value"))})
        .where("_asks")
        .select(*rows.columns, name)
    )
