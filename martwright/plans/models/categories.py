"""Item category prediction from item names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    array_union,
    col,
    explode,
    lit,
    log1p,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    struct,
    upper,
)

from martwright.operators.joins import salted_join
from martwright.plans.mart.dimensions import item_categories
from martwright.runtime import materialize

NUM_FOLDS = 5
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Scripts without spaces between words are also tokenised into single characters.
UNSPACED_SCRIPT_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
# Smoothing term added to each word's item count, so rare words don't produce overconfident predictions.
PRIOR_ITEMS = 2


def predict_categories(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each named item with its latest name, its listed category and the category predicted from its name.

    Predictions are out-of-fold: each fold is scored by a model trained on the other folds. This prevents label
    leakage, so accuracy on labelled items is a fair estimate of accuracy on unlabelled ones.
    """
    items = materialize(
        orders.dropna(subset=["item_id", "item_name"])
        .groupBy("item_id")
        .agg(max_by("item_name", "id").alias("item_name"))
        .join(item_categories(prices), "item_id", "left")
    )
    normalized_name = lower(upper("item_name"))
    token_arrays = (
        regexp_extract_all(normalized_name, lit(pattern), 0)
        for pattern in (WORD_PATTERN, UNSPACED_SCRIPT_PATTERN)
    )
    # Append an empty token to every name, so names with no known words fall back to the most frequent category.
    words = items.select(
        "item_id",
        "category_id",
        pmod(F.hash("item_id"), lit(NUM_FOLDS)).alias("fold"),
        explode(array_append(array_union(*token_arrays), "")).alias("word"),
    )
    predictions = (
        salted_join(
            words.drop("category_id"),
            _compute_word_weights_by_fold(words.dropna()),
            ["word", "fold"],
        )
        .groupBy("item_id", "category_id")
        .agg(F.round(F.sum("evidence"), 9).alias("evidence"))
        .groupBy("item_id")
        .agg(
            F.max(struct("evidence", "category_id"))["category_id"].alias(
                "predicted_category_id"
            )
        )
    )
    return items.join(predictions, "item_id", "left")


def _compute_word_weights_by_fold(labelled_words: DataFrame) -> DataFrame:
    """Compute out-of-fold weights per word and category. Summing the weights combines words by noisy-OR."""
    other_folds = array_remove(lit(list(range(NUM_FOLDS))), col("fold"))
    probability = col("items") / (
        F.sum("items").over(Window.partitionBy("word", "fold")) + PRIOR_ITEMS
    )
    return (
        labelled_words.groupBy("word", "category_id", "fold")
        .count()
        .withColumn("fold", explode(other_folds))
        .groupBy("word", "fold", "category_id")
        .agg(F.sum("count").alias("items"))
        .select("word", "fold", "category_id", (-log1p(-probability)).alias("evidence"))
    )
