"""Exact quantiles for groups of any size."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.operators.windows import RunningSum, SlicedWindow, PartitionSum
from martwright.runtime import materialize


def histogram_quantile(
    value: str, probability: Fraction, running_count_col: str, total_count_col: str
) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative fraction of the total reaches ``probability``."""
    reaches_quantile = (
        col(running_count_col) * probability.denominator
        >= col(total_count_col) * probability.numerator
    )
    return F.min(when(reaches_quantile, col(value)))


def exact_quantiles(
    rows: DataFrame, key: str, value: str, **probabilities: Fraction
) -> DataFrame:
    """Compute ``value_count`` and one exact, non-interpolated quantile per named probability for each key.

    Spark's exact percentile holds all values of a group in one task's memory. This builds a histogram first
    and then computes cumulative counts with a ``SlicedWindow``. Values must not be null.
    """
    histogram = materialize(rows.groupBy(key, value).count())
    count = col("count")
    cumulative = SlicedWindow(histogram, key, [value]).add(
        histogram, so_far=RunningSum(count), total=PartitionSum(count)
    )
    quantiles = (
        histogram_quantile(value, probability, "so_far", "total").alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative.groupBy(key).agg(F.max("total").alias("value_count"), *quantiles)
