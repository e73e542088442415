"""Score texts with an n-gram model of the corpus, compiled to a backoff automaton (Allauzen, Mohri and Roark, 2003).

All training n-grams are counted without pruning, so the full automaton grows with the corpus and does not fit on one
machine. Each block of documents therefore fetches the counts for its own n-grams, builds only the states and arcs
reachable from its texts, and traverses them from left to right.

A context with count ``c`` is interpolated with the next lower-order context using a pseudocount of
``strength * sqrt(c)``, since the number of distinct continuations grows at roughly that rate. Unigrams use add-one
smoothing, with one extra vocabulary entry for all unknown words. The probabilities from each state sum to 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from martwright.llm.arrays import sizes_to_offsets
from martwright.llm.blocks import Blocks, read_counts, get_texts
from martwright.llm.words import extend_hashes, split_words
from martwright.operators.frames import union_by_name

# Words never contain spaces, so these markers cannot appear as words in a text.
START, END = (
    np.uint64(xxhash.xxh3_64_intdigest(marker)) for marker in (b" start", b" end")
)
ROOT = 0
LANE_TOKENS = 64
SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_documents(
    docs: DataFrame, learn_from: Column, order: int = 3, strength: float = 50.0
) -> DataFrame:
    """Compute each text's log10 probability under a model trained on the rows where ``learn_from`` is true.

    Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. Null and blank
    texts have only the end token. Each row produces ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``unigram_score``, ``score`` and the corpus-wide ``train_tokens``. With no training rows, both
    scores are 0. Duplicate rows are each counted, rows with a null ID are dropped, and other columns are ignored.
    """
    if order < 1 or strength <= 0:
        raise ValueError("The order and the strength of smoothing must be positive.")
    blocks = Blocks.of(
        docs, coalesce(learn_from, lit(False)).alias("trained")
    ).gathered()
    counts = [
        blocks.count_keys(
            partial(_count_training_ngrams, n), key_bytes=8 if n == 1 else 6
        ).withColumn("n", lit(n))
        for n in range(1, order + 1)
    ]
    n_tokens, vocab_size = (
        total or 0 for total in counts[0].agg(F.sum("weight"), F.sum("known")).first()
    )
    score_fn = partial(_score_block, order, strength, n_tokens + vocab_size + 1)
    all_counts = union_by_name(counts).drop("known", "weight")
    return blocks.combine(all_counts, score_fn, SCORES_SCHEMA).withColumn(
        "train_tokens", lit(n_tokens).cast("long")
    )


@dataclass(frozen=True)
class BackoffAutomaton:
    """Weighted automaton whose states are n-gram contexts and whose weights are log10 probabilities.

    Regular arcs are keyed by ``state * labels + label`` and consume one token; failure arcs consume none. A token
    with no arc from the root is out of vocabulary and resets the state to the root.
    """

    labels: int
    memory: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray
    unknown_weight: float

    def read(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance a batch of states by one token each, returning the next states and the transition weights."""
        weights = np.zeros(len(states))
        targets = np.full(len(states), ROOT)
        active = np.arange(len(states))
        while len(active):
            arc_indices = self.arcs.get_indexer(states * self.labels + labels[active])
            has_arc = arc_indices >= 0
            weights[active[has_arc]] += self.arc_weights[arc_indices[has_arc]]
            targets[active[has_arc]] = self.arc_targets[arc_indices[has_arc]]
            weights[active[~has_arc & (states == ROOT)]] += self.unknown_weight
            needs_backoff = ~has_arc & (states != ROOT)
            active = active[needs_backoff]
            states = states[needs_backoff]
            weights[active] += self.failure_weights[states]
            states = self.failure_targets[states]
        return targets, weights

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the weight of each token in concatenated texts, each terminated by the end token.

        Tokens are split into lanes for vectorized processing. A state depends only on the last ``memory`` tokens, so
        warming up each lane on that many preceding tokens gives the same result as a sequential traversal.
        """
        padded = np.pad(
            labels,
            (self.memory, -len(labels) % LANE_TOKENS),
            constant_values=labels[-1],
        )
        lane_offsets = np.arange(0, len(labels), LANE_TOKENS)
        states = np.full(len(lane_offsets), ROOT)
        weights = np.empty((self.memory + LANE_TOKENS, len(lane_offsets)))
        for step in range(len(weights)):
            states, weights[step] = self.read(states, padded[lane_offsets + step])
        return weights[self.memory :].T.reshape(-1)[: len(labels)]


def _tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    words = split_words(get_texts(block))
    return np.insert(words.hashes(), np.cumsum(words.sizes), END), words.sizes + 1


def _hash_ngrams(tokens: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token for n = 1, 2, ..., left-padding with start markers."""
    ngrams = tokens
    while True:
        yield ngrams
        contexts = np.roll(ngrams, 1)
        contexts[sizes_to_offsets(sizes)[:-1]] = START
        ngrams = extend_hashes(contexts, tokens)


def _count_training_ngrams(n: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tokens, sizes = _tokens(block)
    ngrams = next(islice(_hash_ngrams(tokens, sizes), n - 1, None))
    distinct, counts = np.unique(ngrams, return_counts=True)
    held_out, held_out_counts = np.unique(
        ngrams[np.repeat(~block["trained"].to_numpy(), sizes)], return_counts=True
    )
    counts[np.searchsorted(distinct, held_out)] -= held_out_counts
    return distinct, counts


def _build_automaton(
    ngram_ids: list[np.ndarray],
    counts: list[np.ndarray],
    doc_offsets: np.ndarray,
    strength: float,
    slots: int,
) -> BackoffAutomaton:
    """Build a backoff automaton from the n-grams with positive ``counts``.

    ``ngram_ids`` holds, for each order, the ID of the n-gram ending at each token. States are numbered with the root
    first, then the contexts of 1, 2, ... start markers, then the n-grams grouped by order.
    """
    order = len(ngram_ids)
    labels = ngram_ids[0]
    end_label = ngram_ids[0][-1]
    state_offsets = order + sizes_to_offsets(
        [len(level_counts) for level_counts in counts]
    )
    state_counts = np.concatenate([np.full(order, counts[0][end_label]), *counts])
    prior = strength * np.sqrt(np.maximum(state_counts, 1))
    probs = np.zeros(len(state_counts))
    failures = np.maximum(np.arange(len(state_counts)) - 1, ROOT)
    lower_order_states = np.full(len(labels), ROOT)
    arcs = []
    for level in range(order):
        positions = np.empty(len(counts[level]), np.int64)
        positions[ngram_ids[level]] = np.arange(len(labels))
        positions = positions[counts[level] > 0]
        contexts = np.roll(lower_order_states, 1)
        contexts[doc_offsets] = level
        current_states = state_offsets[level] + ngram_ids[level]
        ngrams = current_states[positions]
        sources = contexts[positions]
        suffixes = lower_order_states[positions]
        smoothed = (state_counts[ngrams] + prior[sources] * probs[suffixes]) / (
            state_counts[sources] + prior[sources]
        )
        probs[ngrams], failures[ngrams] = (
            smoothed if level else (state_counts[ngrams] + 1) / slots
        ), suffixes
        targets = np.where(
            labels[positions] == end_label,
            order - 1,
            ngrams if level < order - 1 else suffixes,
        )
        arcs.append(
            (
                sources * len(counts[0]) + labels[positions],
                np.log10(probs[ngrams]),
                targets,
            )
        )
        lower_order_states = current_states
    keys, weights, targets = map(np.concatenate, zip(*arcs))
    states = slice(state_offsets[-2])
    backoffs = np.log10(prior[states] / (state_counts[states] + prior[states]))
    return BackoffAutomaton(
        len(counts[0]),
        order - 1,
        pd.Index(keys),
        weights,
        targets,
        backoffs,
        failures[states],
        -np.log10(slots),
    )


def _score_block(
    order: int, strength: float, slots: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    tokens, sizes = _tokens(block)
    doc_offsets = sizes_to_offsets(sizes)[:-1]
    ngram_ids = [
        np.unique(ngrams, return_inverse=True)[1]
        for ngrams in islice(_hash_ngrams(tokens, sizes), order)
    ]
    counts = [
        read_counts(answers.filter(pc.equal(answers["n"], n)))
        for n in range(1, order + 1)
    ]
    weights = _build_automaton(
        ngram_ids, counts, doc_offsets, strength, slots
    ).traverse(ngram_ids[0])
    frequencies = counts[0][ngram_ids[0]]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": sizes,
            "n_known": np.add.reduceat(frequencies > 0, doc_offsets, dtype=np.int64),
            "unigram_score": np.add.reduceat(
                np.log10((frequencies + 1) / slots), doc_offsets
            ),
            "score": np.add.reduceat(weights, doc_offsets),
        }
    )
