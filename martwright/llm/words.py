"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, with the word count of each text."""

    distinct: pa.Array
    indexes: np.ndarray
    sizes: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word, stable across processes."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.indexes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(token_lists.flatten())
    indices = encoded.indices.to_numpy()
    is_word = indices != encoded.dictionary.index("").as_py()
    sizes = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )
    return TokenizedTexts(encoded.dictionary, indices[is_word], sizes)


def extend_hashes(prefix_hashes: np.ndarray, element_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next element's hash to get the hash of the extended sequence."""
    mixed = prefix_hashes * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += element_hashes
    mixed *= HASH_MULTIPLIER
    return mixed
