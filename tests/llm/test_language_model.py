import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from martwright.llm.language_model import score_documents
from martwright.runtime import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows, capture_stage_metrics


def brute_force(rows, order, prior_strength):
    """Compute reference scores by interpolating each token's probability directly, without automaton state."""
    ngram_counts = Counter()
    context_counts = Counter()
    padded_docs = [
        (doc_id, [" start"] * (order - 1) + split_words(text) + [" end"])
        for doc_id, text in rows
    ]
    doc_ngrams = [
        (doc_id, [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)])
        for doc_id, tokens in padded_docs
    ]
    for ngram in (
        ngram[start:]
        for doc_id, ngrams in doc_ngrams
        if doc_id % 4
        for ngram in ngrams
        for start in range(order)
    ):
        ngram_counts[ngram] += 1
        context_counts[ngram[:-1]] += 1
    unigram_denominator = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / unigram_denominator
        prior = prior_strength * math.sqrt(context_counts[ngram[:-1]] or 1)
        return (ngram_counts[ngram] + prior * compute_probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    for doc_id, ngrams in doc_ngrams:
        scores = (
            sum(math.log10(compute_probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, order)
        )
        yield doc_id, doc_id % 4 > 0, len(ngrams), sum(
            ngram[-1:] in ngram_counts for ngram in ngrams
        ), *scores, context_counts[()]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_matches_direct_interpolation(spark, small_blocks, order):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s>",
        generate_text(rng, 30_000, 50),
        *(generate_text(rng, n % 90, 12) for n in range(200)),
    ]
    rows = [*enumerate(texts), (7, texts[7])]
    docs_df = make_documents_df(
        spark,
        [*(text for _, text in rows), "no id"],
        [*(doc_id for doc_id, _ in rows), None],
    )
    assert_rows(
        score_documents(docs_df, col("doc_id") % 4 > 0, order, 2.0),
        brute_force(rows, order, 2.0),
    )


def test_texts_are_shuffled_only_once(spark, small_blocks):
    rng = random.Random(0)
    # Each text is one long random word, so it compresses poorly and produces few n-grams.
    texts = [rng.randbytes(2_000).hex() for _ in range(50)]
    with capture_stage_metrics(spark) as stages:
        assert len(
            score_documents(make_documents_df(spark, texts), lit(True)).collect()
        ) == len(texts)
    total_bytes = sum(map(len, texts))
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * total_bytes
    assert 0 < sum(stage.shuffleReadBytes() for stage in stages) < 1.5 * total_bytes
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_scores_edge_case_rows_when_block_count_exceeds_max_buckets(
    spark, small_blocks
):
    rng = random.Random(0)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng, 50, 12) for _ in range(40))]
        ),
        (1, None),
        (1, "x"),
        (1, "x"),
    ]
    docs_df = make_documents_df(
        spark,
        [*(text for _, text in rows), None],
        [*(doc_id for doc_id, _ in rows), None],
    )
    with configured(spark, {"spark.sql.sources.bucketing.maxBuckets": "2"}):
        assert_rows(
            score_documents(docs_df, col("doc_id") % 4 > 0, 3, 2.0),
            brute_force(rows, 3, 2.0),
        )


def test_word_order_affects_score(spark):
    docs_df = make_documents_df(
        spark, ["the cat sat down", "down sat cat the", *["the cat sat down"] * 20]
    )
    fluent, garbled = (
        score_documents(docs_df, col("doc_id") > 1).orderBy("doc_id").take(2)
    )
    assert fluent.score > fluent.unigram_score == pytest.approx(garbled.unigram_score)
    assert garbled.score < garbled.unigram_score


def test_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_documents(
        make_documents_df(spark, ["a b", None]), lit(None).cast("boolean")
    )
    assert_rows(
        untrained_scores_df,
        [(0, False, 3, 0, 0.0, 0.0, 0), (1, False, 1, 0, 0.0, 0.0, 0)],
    )
    assert score_documents(make_documents_df(spark, []), lit(True)).collect() == []
