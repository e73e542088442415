"""URL filtering with class association rules (Liu, Hsu and Ma, 1998) and a list of manual overrides.

FP-growth mines frequent token itemsets from unwanted URLs. Itemsets with enough support and confidence across all
labelled URLs become rules, which are matched through an inverted index on each rule's rarest token.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_remove,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from martwright.llm.workers import materialize_and_free_shuffle, text_or_empty
from martwright.operators.frames import union_by_name
from martwright.runtime import create_literal_df, parallelism

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
RULES_SCHEMA = (
    "anchor string, combination array<string>, support long, confidence double"
)
MAX_BROADCAST_ROWS = 500_000
MAX_TOKEN_LENGTH = 40
MAX_TREE_DEPTH = 10


class Override(NamedTuple):
    """A manual verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    return translate(
        regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Return the URL's distinct lowercase alphanumeric tokens, prefixed as in ``host:shop`` or ``path:en``."""

    def tokenize(prefix: str, component: Column) -> Column:
        tokens = regexp_extract_all(
            lower(component), lit(rf"[\p{{L}}\p{{N}}]{{1,{MAX_TOKEN_LENGTH}}}"), 0
        )
        return transform(tokens, lambda token: concat(lit(prefix), token))

    return array_union(
        tokenize("host:", url_host(url)), tokenize("path:", url_path(url))
    )


def label_by_content(pages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Label each ``url`` as ``unwanted`` if its ``html`` contains any of ``terms`` as a word; null if ``html`` is null.

    Rules learned from these labels block similar URLs before they are fetched.
    """
    is_unwanted = col("html").rlike(
        rf"(?i)\b(?:{'|'.join(map(re.escape, terms)) or '(?!)'})\b"
    )
    return pages.select("url", is_unwanted.alias("unwanted"))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_count: int = 3,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine blocking rules (``anchor``, ``combination``, ``support``, ``confidence``) from ``url`` and ``unwanted``.

    A rule is a token itemset of any length that matches at least ``min_count`` and a ``min_support`` fraction of the
    unwanted rows, reaches ``min_confidence``, and contains no shorter rule. Rows with a null label are ignored, and
    duplicate rows are counted individually. The result is empty if there are no unwanted rows.
    """
    urls = materialize_and_free_shuffle(
        labelled.where(col("unwanted").isNotNull()).select(
            url_tokens(text_or_empty("url")).alias("tokens"), "unwanted"
        )
    )
    unwanted_urls = urls.where("unwanted")
    num_unwanted = unwanted_urls.count()
    min_support_count = max(min_count, min_support * num_unwanted, 1)
    if num_unwanted < min_support_count:
        return create_literal_df(labelled.sparkSession, [], RULES_SCHEMA)
    metrics = count_if("unwanted").alias("support"), avg(
        col("unwanted").cast("int")
    ).alias("confidence")
    by_token = urls.select(explode("tokens").alias("token"), "unwanted").groupBy(
        "token"
    )
    frequent_tokens = _materialize_lookup(
        by_token.agg(*metrics, count("*").alias("urls")).where(
            col("support") >= min_support_count
        )
    )

    # A token that is a rule by itself can't be part of a longer rule.
    transactions = _build_transactions(
        unwanted_urls, frequent_tokens.where(col("confidence") < min_confidence)
    )
    itemsets = _mine_frequent_itemsets(
        transactions, urls, (min_support_count - 0.5) / num_unwanted, min_confidence
    )
    candidates = (
        union_by_name([frequent_tokens.select(array("token").alias("items")), itemsets])
        .select(
            sort_array("items").alias("combination"), explode("items").alias("token")
        )
        .join(frequent_tokens, "token")
        .groupBy("combination")
        .agg(F.min(struct("urls", "token")).token.alias("anchor"))
    )
    scored = (
        _match_rules(urls, candidates).groupBy("anchor", "combination").agg(*metrics)
    )
    strong_rules = materialize_and_free_shuffle(
        scored.where(
            (col("support") >= min_support_count)
            & (col("confidence") >= min_confidence)
        )
    )
    subset_matches = _match_rules(
        strong_rules.selectExpr("combination AS tokens"), strong_rules
    )
    redundant_rules = subset_matches.where(
        "size(combination) < size(tokens)"
    ).selectExpr("tokens AS combination")
    return strong_rules.join(redundant_rules, "combination", "left_anti").select(
        strong_rules.columns
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, overrides: Sequence[Override] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``override`` and mined ``combination``, and the ``verdict``.

    The longest matching override takes precedence, with ties going to the first listed. Otherwise, a URL is blocked
    if a mined rule matches, and the highest-confidence rule is reported. A URL that is null or lacks ``://`` has an
    empty host and path and is allowed. Rows are deduplicated on ``page_id`` and ``url``; other columns are ignored.
    """
    url = col("url")
    tokenized = pages.select("page_id", text_or_empty("url").alias("url")).withColumn(
        "tokens", url_tokens(url)
    )
    best_rule = F.max(struct("confidence", "support", "combination")).combination.alias(
        "combination"
    )
    matched = (
        _match_rules(tokenized, rules, "left").groupBy("page_id", "url").agg(best_rule)
    )
    parsed = matched.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "combination",
    )
    rule_verdict = when(col("combination").isNull(), ALLOW).otherwise(BLOCK)
    override = _match_override(overrides)
    return parsed.withColumns(
        {
            "override": override["name"],
            "verdict": coalesce(override["verdict"], rule_verdict),
        }
    )


def _materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if small. Otherwise Spark splits skewed token partitions."""
    rows = materialize_and_free_shuffle(rows)
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def _build_transactions(
    unwanted_urls: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Build one transaction per unwanted URL, with its sorted frequent tokens as ``items``."""
    frequent_items = sort_array(collect_list(when(isnotnull("support"), col("token"))))
    exploded = (
        unwanted_urls.select("tokens")
        .distinct()
        .withColumn("token", explode_outer("tokens"))
    )
    items = (
        exploded.join(frequent_tokens, "token", "left")
        .groupBy("tokens")
        .agg(frequent_items.alias("items"))
    )
    return materialize_and_free_shuffle(
        unwanted_urls.join(materialize_and_free_shuffle(items), "tokens").select(
            "items"
        )
    )


def _mine_frequent_itemsets(
    transactions: DataFrame, urls: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    """Mine candidate itemsets of two or more ``items``, including all minimal rules that reach ``min_support``.

    FP-growth enumerates every subset of a frequent transaction regardless of its size, so long transactions are mined
    level-wise, pruning itemsets that can't lead to a rule. An itemset that is frequent overall is frequent in the
    short or the long transactions (Savasere, Omiecinski and Navathe, 1995), so none is missed.
    """
    is_short = size("items") <= MAX_TREE_DEPTH
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=parallelism(transactions.sparkSession)
    )
    itemset_dfs = [
        fp_growth.fit(transactions.where(is_short)).freqItemsets.select("items")
    ]
    if num_long := transactions.where(~is_short).count():
        itemset_dfs += _mine_rules_levelwise(
            transactions.where(~is_short), urls, min_support * num_long, min_confidence
        )
    return union_by_name(itemset_dfs).where(size("items") >= 2)


def _mine_rules_levelwise(
    transactions: DataFrame,
    urls: DataFrame,
    min_support_count: float,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield the itemsets that reach ``min_support_count`` and ``min_confidence``, one token longer at each level.

    Each token in a minimal rule excludes a benign URL that the other tokens match; otherwise they alone would be as
    confident. This also holds for all its subsets, so itemsets with a redundant token are pruned, as are those that
    are already rules.
    """
    items = col("items")
    benign_count = count_if(~col("unwanted")).alias("harmless")
    is_confident = (avg(col("unwanted").cast("int")) >= min_confidence).alias(
        "confident"
    )
    subsets = (
        transactions.groupBy(items.alias("rest"))
        .count()
        .withColumn("items", array().cast("array<string>"))
    )
    token_counts = _materialize_lookup(
        urls.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frontier = None
    while not subsets.isEmpty():
        subsets = _extend_itemsets(subsets)
        itemsets = (
            subsets.groupBy("items")
            .agg(F.sum("count").alias("support"))
            .where(col("support") >= min_support_count)
        )
        if frontier is None:
            itemsets = itemsets.select("items", lit(math.inf).alias("fewest"))
        else:
            parents = itemsets.select("items", explode("items").alias("token"))
            parents = parents.withColumn(
                "combination", array_remove("items", col("token"))
            )
            itemsets = parents.join(frontier, "combination").groupBy("items")
            itemsets = itemsets.agg(
                F.min("harmless").alias("fewest"), count("*").alias("parts")
            ).where("parts = size(items)")
        tokens = itemsets.select(
            items.alias("combination"), "fewest", explode("items").alias("token")
        )
        anchor = F.min(struct("count", "token")).token.alias("anchor")
        candidates = (
            tokens.join(token_counts, "token")
            .groupBy("combination", "fewest")
            .agg(anchor)
        )
        scored = materialize_and_free_shuffle(
            _match_rules(urls, candidates)
            .groupBy("combination", "fewest")
            .agg(benign_count, is_confident)
        )
        yield scored.where("confident").selectExpr("combination AS items")
        frontier = _materialize_lookup(
            scored.where("NOT confident AND harmless < fewest").select(
                "combination", "harmless"
            )
        )
        subsets = materialize_and_free_shuffle(
            subsets.where("size(rest) > 0").join(
                frontier, items == col("combination"), "left_semi"
            )
        )


def _extend_itemsets(subsets: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``items`` and keeping only the later items in ``rest``."""
    return subsets.select("*", posexplode("rest").alias("place", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "count",
    )


def _match_rules(rows: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to the rules whose ``combination`` is a subset of its ``tokens``, with ``anchor`` as join key."""
    is_subset = size(array_except("combination", "tokens")) == 0
    postings = rows.withColumn("token", explode_outer("tokens"))
    return postings.join(
        _materialize_lookup(rules), (col("token") == col("anchor")) & is_subset, how
    )


def _match_override(overrides: Sequence[Override]) -> Column:
    def prepend_case(fallback: Column, override: Override) -> Column:
        host_matches = (col("host") == override.host) | col("host").endswith(
            f".{override.host}"
        )
        result = struct(
            lit(override.host + override.path).alias("name"),
            lit(override.verdict).alias("verdict"),
        )
        return when(
            host_matches & col("path").startswith(override.path), result
        ).otherwise(fallback)

    lowest_priority_first = sorted(
        reversed(overrides), key=lambda override: len(override.host + override.path)
    )
    return reduce(
        prepend_case,
        lowest_priority_first,
        lit(None).cast("struct<name: string, verdict: string>"),
    )
