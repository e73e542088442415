"""Language identification with a small byte-level convolutional network (based on Kim, 2014).

The network embeds bytes, applies filters of several widths over a fixed-length window, max-pools each filter's
activations, and predicts the language with a softmax layer. Longer texts are split into multiple windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    length,
    lit,
    row_number,
    sequence,
    substring,
    transform,
)

from martwright.llm.arrays import flatten_bytes, sizes_to_offsets, concat_ranges
from martwright.llm.training import Adam, hash_fraction
from martwright.llm.workers import apply_to_texts
from martwright.runtime import create_literal_df

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_SIZE = 128
PAD_ID = 256
EMBEDDING_SIZE = 8
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
WINDOWS_PER_BATCH = 64
MAX_LANGUAGES = 10_000


def split_into_windows(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded windows of ``WINDOW_SIZE`` byte IDs, and the window count per text (at least 1)."""
    data, sizes = flatten_bytes(texts)
    counts = np.maximum(-(-sizes // WINDOW_SIZE), 1)
    byte_ids = np.full(counts.sum() * WINDOW_SIZE, PAD_ID, np.int16)
    byte_ids[concat_ranges(sizes_to_offsets(counts)[:-1] * WINDOW_SIZE, sizes)] = data
    return byte_ids.reshape(-1, WINDOW_SIZE), counts


@dataclass
class ByteNetwork:
    """Byte-level CNN classifier. Narrow filters are stored zero-padded to the maximum width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> "ByteNetwork":
        """Train the network by minimising cross-entropy loss on class-balanced batches."""
        rng = np.random.default_rng(seed)
        languages, classes, class_counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        mask = (
            np.arange(max(WIDTHS) * EMBEDDING_SIZE)[:, None]
            < np.repeat(WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_SIZE
        )
        initial_weights = (
            rng.normal(0, 0.5, (PAD_ID + 1, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, mask.shape) * mask,
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], len(languages))),
            np.zeros(len(languages)),
        )
        weights = [values.astype(np.float32) for values in initial_weights]
        network = cls(languages.tolist(), *weights)
        optimiser = Adam(weights)
        indices_by_class = np.argsort(classes, kind="stable")
        class_offsets = sizes_to_offsets(class_counts)
        for step in range(steps if len(languages) > 1 else 0):
            targets = rng.integers(len(languages), size=WINDOWS_PER_BATCH)
            batch = windows[
                indices_by_class[
                    class_offsets[targets] + rng.integers(class_counts[targets])
                ]
            ]
            # Randomly truncate about a third of the windows so that the network also learns from short texts.
            batch[
                np.arange(WINDOW_SIZE)
                >= rng.integers(4, 3 * WINDOW_SIZE, (len(batch), 1))
            ] = PAD_ID
            gradients = network.gradients(batch, targets)
            gradients[1] *= mask
            optimiser.step(gradients, rate=0.02 * (1 - step / steps))
        return network

    def forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams and activations (indexed by position and window), pooled features and probabilities."""
        padded = np.full((WINDOW_SIZE + max(WIDTHS) - 1, len(windows)), PAD_ID, np.intp)
        padded[1 : WINDOW_SIZE + 1] = windows.T
        ngrams = sliding_window_view(padded, max(WIDTHS), axis=0)
        embedded = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        activations = (embedded @ self.filters).reshape(WINDOW_SIZE, len(windows), -1)
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            ngrams,
            activations,
            pooled,
            exp_logits / exp_logits.sum(axis=1, keepdims=True),
        )

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each weight array.

        For each filter, the gradient flows only through the n-gram selected by max pooling.
        """
        ngrams, activations, pooled, d_logits = self.forward(windows)
        d_logits[np.arange(len(windows)), targets] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (pooled > 0)
        max_ngrams = ngrams[
            activations.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        d_filters = np.einsum(
            "wf,wft->tf",
            d_pooled,
            self.embedding[max_ngrams].reshape(*d_pooled.shape, -1),
        )
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(
            d_embedding,
            max_ngrams.ravel(),
            (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE),
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, averaged over windows weighted by length."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        )
        if self.languages and len(valid_indices):
            windows, counts = split_into_windows(texts.take(valid_indices))
            batches = np.split(
                windows, range(WINDOWS_PER_BATCH, len(windows), WINDOWS_PER_BATCH)
            )
            probs = np.concatenate([self.forward(batch)[-1] for batch in batches])
            prob_sums = np.add.reduceat(
                probs * (windows != PAD_ID).sum(axis=1)[:, None],
                sizes_to_offsets(counts)[:-1],
            )
            labels[valid_indices] = np.array(self.languages, object)[
                prob_sums.argmax(axis=1)
            ]
            scores[valid_indices] = prob_sums.max(axis=1) / prob_sums.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def train_language_network(
    docs: DataFrame,
    max_documents: int = 20_000,
    windows_per_document: int = 8,
    steps: int = 1_000,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on the ``text`` and ``lang`` of a stratified sample with an equal quota per language.

    Samples at most ``max_documents`` distinct texts and takes up to ``windows_per_document`` evenly spaced windows
    from each. Rows with a null language or no letters are ignored. If no rows remain, the network is untrained.
    """
    labelled = docs.select("text", "lang").where(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > min(MAX_LANGUAGES, max_documents):
        raise ValueError(
            "There are more languages than the sample or the network can hold."
        )
    quota = max_documents // max(len(lang_counts), 1)
    sample_rates = create_literal_df(
        docs.sparkSession,
        [(lang, quota / count) for lang, count in lang_counts],
        "lang string, rate double",
    )
    text_bytes = col("text").cast("binary")
    n_windows = least(
        ceil(length(text_bytes) / WINDOW_SIZE), lit(windows_per_document)
    ).cast("int")
    windows = transform(
        sequence(lit(0), n_windows - 1),
        lambda i: substring(
            text_bytes,
            (length(text_bytes) / n_windows * i).cast("int") + 1,
            WINDOW_SIZE,
        ),
    )
    sample = (
        labelled.join(broadcast(sample_rates), "lang")
        .withColumn("lot", hash_fraction("text"))
        .where(col("lot") < 2 * col("rate"))
        .select("lang", "lot", windows.alias("windows"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .where(col("place") <= quota)
        .select("lang", explode("windows").alias("window"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("window", "ascending")])
    )
    return ByteNetwork.fit(
        split_into_windows(sample["window"])[0], sample["lang"].to_numpy(), steps, seed
    )


def identify_languages(
    docs: DataFrame, network: ByteNetwork, output: str = "language"
) -> DataFrame:
    """Add the column ``output``, a struct of ``lang`` and ``score`` predicted from all windows of each ``text``.

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if there was no training data.
    Ties go to the language that sorts first. All rows and other columns are preserved; an existing ``output`` column
    is overwritten.
    """
    return_type = "struct<lang: string, score: double>"
    return docs.withColumn(
        output,
        apply_to_texts(docs.sparkSession, network, ByteNetwork.predict, return_type),
    )
