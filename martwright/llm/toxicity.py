"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Moderators confirm toxic texts but rarely label clean ones. The loss on clean text is therefore estimated as the loss
on unlabelled text minus the contribution of toxic text. A negative estimate indicates overfitting and is clamped
to zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
)

from martwright.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    parent_indices,
    find_runs,
)
from martwright.llm.training import Adam, bounded_sample
from martwright.llm.words import split_words
from martwright.llm.workers import (
    apply_to_texts,
    materialize_and_free_shuffle,
    distribute_package,
    iter_text_slices,
    text_or_empty,
)

THRESHOLD = 0.5
STEM_LENGTHS = (4, 5, 6)
MIN_EXAMPLES_PER_TERM = 2
MIN_PURITY = 0.6
MIN_EVIDENCE = 5.0
# Variance of the prior on the weights; the resulting L2 regularization weakens as the sample grows.
WEIGHT_VARIANCE = 3.0
COUNT_BATCH_BYTES = 4 << 20
# ASCII punctuation and control characters separate words.
WORD_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms (distinct words, then their stems by length), and each token's word index and text index."""
    data, sizes = flatten_bytes(texts)
    words = split_words(binary_array(WORD_BYTE_TABLE[data], sizes).view(pa.string()))
    lowercased = pc.utf8_lower(words.distinct)
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(lowercased, 0, n), "-", "")
        for n in STEM_LENGTHS
    )
    return (
        pa.concat_arrays([lowercased, *stems]),
        words.indexes,
        parent_indices(words.sizes),
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_runs(sorted_values)[0]]


def _encode_occurrences(
    term_ids: np.ndarray, word_indices: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Pack text index and term ID into one integer, once per distinct word with that term. Skip negative term IDs."""
    term_ids = term_ids.reshape(1 + len(STEM_LENGTHS), -1)
    in_vocabulary = (term_ids >= 0).any(axis=0)[word_indices]
    rows, words = np.divmod(
        _distinct(text_indices[in_vocabulary] << 32 | word_indices[in_vocabulary]),
        1 << 32,
    )
    word_term_ids = term_ids[:, words]
    return (rows << 32 | word_term_ids)[word_term_ids >= 0]


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    terms, word_indices, text_indices = _extract_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    return np.divmod(
        np.sort(_encode_occurrences(term_ids, word_indices, text_indices)), 1 << 32
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass
class ToxicityModel:
    """A logistic regression model that sums the weights of each distinct word in a text and of its stems."""

    vocabulary: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score between 0 and 1 for each text."""
        rows, term_ids = _extract_features(texts, self.vocabulary)
        return pa.array(
            _sigmoid(np.bincount(rows, self.weights[term_ids], len(texts)) + self.bias)
        )


def minimise_pu_risk(
    rows: np.ndarray,
    term_ids: np.ndarray,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    decay: float,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the non-negative PU risk under logistic loss.

    ``rows`` and ``term_ids`` are the sorted coordinates of the ones in a sparse matrix; ``is_positive`` and
    ``is_unlabelled`` are row masks for the two samples. The risk is clamped per stratum (rows with the same first
    term, or with no terms), so a negative estimate in one stratum can't offset errors in another. Weights are
    constrained to be non-negative, so surrounding toxic content with benign text can't lower its score.
    """
    toxic_weights = prior * is_positive / is_positive.sum()
    unlabelled_weights = is_unlabelled / max(is_unlabelled.sum(), 1)
    clean_weights = unlabelled_weights - toxic_weights
    weights = np.zeros(term_ids.max(initial=-1) + 1)
    bias = np.array([np.log(prior / (1 - prior))])
    optimizer = Adam([weights, bias])
    strata = np.zeros(len(is_positive), np.int64)
    row_starts = find_runs(rows)[0]
    strata[rows[row_starts]] = term_ids[row_starts] + 1
    for step in range(steps):
        logits = np.bincount(rows, weights[term_ids], len(is_positive)) + bias
        probabilities = _sigmoid(logits)
        clean_risks = np.bincount(strata, clean_weights * np.logaddexp(0, logits))
        logit_grads = (
            toxic_weights * (probabilities - 1)
            + (clean_risks[strata] > 0) * clean_weights * probabilities
        )
        weight_grads = (
            np.bincount(term_ids, logit_grads[rows], len(weights)) + decay * weights
        )
        optimizer.step(
            [weight_grads, logit_grads.sum(keepdims=True)],
            rate=0.2 * (1 - step / steps),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def estimate_class_prior(labels: DataFrame) -> float:
    """Return the smoothed fraction of rows with ``toxic`` = 1. Rows must be sampled independently of their content."""
    num_toxic, num_labelled = labels.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    return (num_toxic + 0.5) / (num_labelled + 2)


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = 10_000,
    max_unlabelled: int = 50_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train with documents whose ``doc_id`` is in ``confirmed`` as positives and the whole corpus as unlabelled data.

    ``prior`` is the fraction of toxic documents in the corpus. Fitting uses only the terms, not the raw texts, of at
    most ``max_positives`` and ``max_unlabelled`` documents. Rows with a null ID are not sampled, and texts are
    deduplicated. With no confirmed documents, every text scores the prior, capped below ``THRESHOLD``.
    """
    if not 0 < prior < 1:
        raise ValueError("The class prior must lie between 0 and 1.")
    distribute_package(docs.sparkSession)
    sample = _build_training_sample(docs, confirmed, max_positives, max_unlabelled)
    vocabulary = _select_discriminative_terms(sample, prior, max_terms)
    if not len(vocabulary):
        return ToxicityModel(
            vocabulary, np.zeros(0), min(np.log(prior / (1 - prior)), -0.1)
        )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batches):
            rows, term_ids = _extract_features(chunk["text"], vocabulary)
            term_lists = list_array(term_ids, np.bincount(rows, minlength=len(chunk)))
            yield chunk.drop_columns("text").append_column("terms", term_lists)

    schema = "doc_id long, positive boolean, unlabelled boolean, terms array<long>"
    table = sample.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")
    rows = pc.list_parent_indices(table["terms"]).to_numpy()
    term_ids = pc.list_flatten(table["terms"]).to_numpy()
    is_positive = table["positive"].to_numpy()
    is_unlabelled = table["unlabelled"].to_numpy()
    decay = 1 / (WEIGHT_VARIANCE * is_unlabelled.sum())
    return ToxicityModel(
        vocabulary,
        *minimise_pu_risk(rows, term_ids, is_positive, is_unlabelled, prior, decay),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add the toxicity score of each full ``text`` as the column ``output_col``, without a shuffle.

    Null and empty texts get the model's minimum score. All rows and other columns are preserved; an existing
    ``output_col`` column is replaced.
    """
    return docs.withColumn(output_col, _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged."""
    return docs.where(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_to_texts(docs.sparkSession, model, ToxicityModel.score, "double")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], COUNT_BATCH_BYTES)
    )


def _build_training_sample(
    docs: DataFrame, confirmed: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    ids = docs.select("doc_id").dropna().distinct()
    positives = bounded_sample(
        ids.join(confirmed.select("doc_id"), "doc_id", "left_semi"),
        max_positives,
        "doc_id",
    )
    sampled_ids = positives.withColumn("positive", lit(True)).unionByName(
        bounded_sample(ids, max_unlabelled, "doc_id").withColumn("positive", lit(False))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    label_flags = bool_or("positive").alias("positive"), bool_or(
        ~col("positive")
    ).alias("unlabelled")
    return materialize_and_free_shuffle(
        texts.groupBy("text").agg(
            F.min(col("doc_id").cast("long")).alias("doc_id"), *label_flags
        )
    )


def _select_discriminative_terms(
    sample: DataFrame, prior: float, max_terms: int
) -> pa.Array:
    """Select terms found mostly in toxic texts, ranked by log-likelihood ratio of positive vs. unlabelled frequency."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batches):
            terms, word_indices, text_indices = _extract_terms(chunk["text"])
            encoded = pc.dictionary_encode(terms)
            rows, term_ids = np.divmod(
                _distinct(
                    _encode_occurrences(
                        encoded.indices.to_numpy(), word_indices, text_indices
                    )
                ),
                1 << 32,
            )
            masks = {
                label: chunk[label].to_numpy(zero_copy_only=False)[rows]
                for label in ("positive", "unlabelled")
            }
            counts = {
                label: np.bincount(term_ids[mask], None, len(encoded.dictionary))
                for label, mask in masks.items()
            }
            yield pa.record_batch({"term": encoded.dictionary, **counts})

    num_positive, num_unlabelled = sample.agg(
        count_if("positive"), count_if("unlabelled")
    ).first()
    if not num_positive or not num_unlabelled:
        return pa.array([], pa.string())
    positive = col("positive")
    unlabelled = col("unlabelled")
    pooled_rate = (positive + unlabelled) / (num_positive + num_unlabelled)
    evidence = positive * log(positive / num_positive / pooled_rate) + unlabelled * log(
        greatest(unlabelled, lit(1)) / num_unlabelled / pooled_rate
    )
    top_terms = (
        sample.mapInArrow(count_terms, "term string, positive long, unlabelled long")
        .groupBy("term")
        .agg(F.sum(positive).alias("positive"), F.sum(unlabelled).alias("unlabelled"))
        .where(positive >= MIN_EXAMPLES_PER_TERM)
        .where(
            (
                prior * positive / num_positive
                >= MIN_PURITY * unlabelled / num_unlabelled
            )
            & (evidence >= MIN_EVIDENCE)
        )
        .orderBy(evidence.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())
