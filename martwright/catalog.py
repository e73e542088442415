"""Registry of queries that can be run by name on a folder of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.estimates import queries as estimates
from martwright.plans.graphs import queries as graphs
from martwright.plans.mart import queries as mart
from martwright.plans.models import queries as models
from martwright.plans.quality import queries as quality
from martwright.plans.reports import queries as reports
from martwright.plans.staging import queries as staging
from martwright.streaming import queries as streaming

QueryFunction = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (staging, mart, quality, reports, graphs, estimates, models, streaming)


def all_queries() -> dict[str, QueryFunction]:
    """Return every function with the signature ``(spark, sf_dir)`` in the ``queries`` modules, keyed by name."""
    return {
        name: member
        for module in QUERY_PACKAGES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "sf_dir"]
    }
