"""Absorption probabilities of a Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, least, lit

from martwright.operators.frames import union_by_name
from martwright.runtime import materialize

TOLERANCE = 1e-13
MAX_SQUARINGS = 64


def absorption_probabilities(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the probability (``chance``) of absorption in the success state from each starting ``state``.

    ``states`` holds the one-step success probability in ``direct``. ``transitions`` holds the ``probability`` of
    moving from ``state`` to ``next_state``. The remaining probability mass is failure, and the chain must eventually
    be absorbed from every state. The transition matrix is squared with a self-join, so n joins cover 2^n steps.
    The matrix represents success as a null ``next_state``.
    """
    success_transitions = states.select("state", col("direct").alias("probability"))
    matrix = materialize(
        union_by_name(
            [
                transitions.select("state", "next_state", "probability"),
                success_transitions,
            ]
        )
    )
    for _ in range(MAX_SQUARINGS):
        absorbed = matrix.where(isnull("next_state"))
        transient = matrix.where(isnotnull("next_state"))
        # The unabsorbed probability mass is an upper bound on the error.
        if (transient.agg(F.sum("probability")).first()[0] or 0) <= TOLERANCE:
            return absorbed.select(
                "state", least("probability", lit(1.0)).alias("chance")
            )
        joined = transient.toDF("state", "via", "first").join(
            matrix.toDF("via", "next_state", "second"), "via"
        )
        paths = joined.select("state", "next_state", col("first") * col("second"))
        squared = (
            absorbed.union(paths)
            .groupBy("state", "next_state")
            .agg(F.sum("probability").alias("probability"))
        )
        matrix = materialize(squared)
    raise ValueError("From some state the chain never ends.")
