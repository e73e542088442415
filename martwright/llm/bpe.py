"""Byte-pair encoding by backtracking (van Antwerpen and Neubeck, 2024), and decoding with an offset table.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that it re-encodes
to the same two tokens. The encoder therefore never applies merges. It tries the longest token at each position, falls
back to shorter ones until one is compatible with the previous token, and backtracks if none is. Dead-end positions
are never revisited, so the running time is linear in the word length.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import binary_array, list_array
from martwright.llm.workers import distribute_package, iter_text_slices, text_or_empty

NO_TOKEN = -1
# Single-symbol sentinel for the end-of-word suffix, so that a literal suffix in the input is treated as ordinary text.
WORD_END = "\0"
REMEMBERED = 1_000_000
# The characters with Unicode's White_Space property.
WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Split before whitespace, and between a Latin word and ASCII punctuation, to keep the number of distinct chunks low.
LATIN_WORD_PATTERN = rf"[A-Za-zÀ-ÖØ-öø-ÿ]++(?:(?=[ -/:-@])|[^{WHITESPACE_CHARS}]*+)"
CHUNK_PATTERN = re.compile(
    f"[{WHITESPACE_CHARS}]*+(?:{LATIN_WORD_PATTERN}|[^{WHITESPACE_CHARS}]++)|[{WHITESPACE_CHARS}]++"
)


class BoundedCache(dict):
    """A memoization cache that evicts the newest half of its entries when full, since frequent keys appear early."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            for _ in range(len(self) // 2):
                self.popitem()
        value = self._compute(key)
        if not isinstance(key, str) or len(key) <= 64:
            self[key] = value
        return value


class BacktrackingEncoder:
    """Encodes single words with the vocabulary and merges of a trained BPE model."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        suffix: str = "",
    ):
        self._ending = WORD_END if suffix else ""
        self._size = max(vocabulary.values()) + 1
        self._merge_rank = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._rank, self._parts = [-1] * self._size, [None] * self._size
        id_to_text = {
            token: text
            for text, token in vocabulary.items()
            if len(text.removesuffix(suffix)) == 1
        }
        for rank, (left, right) in enumerate(merges):
            parts, token = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            # Skip unreachable merges, which earlier merges always pre-empt.
            if (
                token not in id_to_text
                and all(part in id_to_text for part in parts)
                and self._stay_apart(*parts, rank)
            ):
                id_to_text[token], self._rank[token], self._parts[token] = (
                    left + right,
                    rank,
                    parts,
                )
        if suffix:
            id_to_text = {
                token: self._marked(text, suffix) for token, text in id_to_text.items()
            }
        self._index_tokens(id_to_text)
        self._compatible = BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, self._size), len(merges))
        )

    def encode(self, word: str) -> list[int]:
        """Encode a word into the same token ids that applying the merges in rank order would produce."""
        lengths = self._lengths
        next_prefix = self._shorter
        compatible = self._compatible
        symbols = word + self._ending
        longest_match = [NO_TOKEN] * (len(symbols) + 1)
        for last_index, token in self._automaton.iter(symbols):
            longest_match[last_index + 1 - lengths[token]] = token
        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < len(symbols):
            if token == NO_TOKEN:
                if not tokens:
                    raise ValueError("The vocabulary lacks a symbol of the text.")
                dead_ends.add(position)
                position -= lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
            elif (end := position + lengths[token]) in dead_ends or (
                tokens and not compatible[tokens[-1] * self._size + token]
            ):
                token = next_prefix[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return tokens

    @staticmethod
    def _marked(text: str, suffix: str) -> str:
        return text.removesuffix(suffix) + WORD_END if text.endswith(suffix) else text

    def _index_tokens(self, id_to_text: dict[int, str]) -> None:
        text_to_id = {text: token for token, text in id_to_text.items()}
        self._lengths, self._shorter = [0] * self._size, [NO_TOKEN] * self._size
        self._automaton = ahocorasick.Automaton()
        for token, text in id_to_text.items():
            self._automaton.add_word(text, token)
            self._lengths[token] = len(text)
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (text_to_id[prefix] for prefix in prefixes if prefix in text_to_id),
                NO_TOKEN,
            )
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return whether both tokens can be built without a merge of rank below ``until`` crossing their boundary.

        Undo their merges in reverse order, checking whether each pair at the boundary would have merged first.
        Ties in rank go to the leftmost merge.
        """
        while self._merge_rank.get((left, right), until) >= until:
            if self._rank[left] > self._rank[right]:
                until = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                until = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class Tokenizer:
    """A byte-level BPE tokenizer loaded from the JSON format of the ``tokenizers`` library.

    The library is used only to normalize and pre-tokenize distinct text chunks, so that its Unicode tables define
    what counts as a letter. Like the standard ones, the pre-tokenizer must not join a word to trailing whitespace
    or punctuation.
    """

    def __init__(self, definition: str):
        self._definition = json.loads(definition)
        model = self._definition["model"]
        added_tokens = self._definition["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        decoder_type = (self._definition["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or decoder_type not in (None, "ByteLevel")
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError("Added tokens must match literally.")

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a tokenizer from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids. Added tokens are recognized, but no special tokens are inserted."""
        packed = [self._encode_text(text) for text in texts.to_pylist()]
        return list_array(
            np.frombuffer(b"".join(packed), np.int32),
            np.array([len(ids) // 4 for ids in packed]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into text. If the definition has no decoder, join the tokens with spaces."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        pieces = list_array(self._offset_table.take(ids.flatten()), lengths)
        if not self._definition["decoder"]:
            return pc.binary_join(pieces, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(pieces, b"").to_pylist()
            ],
            "string",
        )

    @property
    def size(self) -> int:
        """The vocabulary size, including added tokens."""
        return max(self._tokens.values()) + 1

    def __getstate__(self) -> dict:
        # Pickle only the definition; each worker builds its own lookup tables once.
        return {"_definition": self._definition}

    def _encode_text(self, text: str) -> bytes:
        parts = self._added_pattern.split(text)
        parts[1::2] = [
            array("i", [self._tokens[token]]).tobytes() for token in parts[1::2]
        ]
        parts[::2] = [
            b"".join(map(self._chunk_ids.__getitem__, CHUNK_PATTERN.findall(part)))
            for part in parts[::2]
        ]
        return b"".join(parts)

    @cached_property
    def _chunk_ids(self) -> BoundedCache:
        model = self._definition["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        encoder = BacktrackingEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        without_model = self._definition | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = tokenizers.Tokenizer.from_str(json.dumps(without_model))
        normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str

        def encode_chunk(chunk: str) -> bytes:
            ids = [
                token
                for word, _ in pre_tokenize(normalize(chunk))
                for token in encoder.encode(word)
            ]
            return array("i", ids).tobytes()

        return BoundedCache(encode_chunk)

    @cached_property
    def _tokens(self) -> dict[str, int]:
        added_tokens = {
            token["content"]: token["id"] for token in self._definition["added_tokens"]
        }
        return self._definition["model"]["vocab"] | added_tokens

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        contents = sorted(
            (token["content"] for token in self._definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        return re.compile(f"({'|'.join(map(re.escape, contents)) or '(?!)'})")

    @cached_property
    def _offset_table(self) -> pa.Array:
        """The concatenated bytes of all tokens, with offsets indexed by token id."""
        byte_decoder = _build_byte_decoder() if self._definition["decoder"] else {}
        pieces = [b""] * self.size
        for text, token in self._tokens.items():
            pieces[token] = (
                bytes(map(byte_decoder.get, text))
                if byte_decoder.keys() >= set(text)
                else text.encode()
            )
        return binary_array(
            np.frombuffer(b"".join(pieces), np.uint8),
            np.array([len(piece) for piece in pieces]),
        )


def _build_byte_decoder() -> dict[str, int]:
    """Map symbols to bytes. Visible Latin-1 characters map to themselves; other bytes use symbols from U+0100 up."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` without a shuffle, returning ``doc_id`` and token ``ids``.

    ``with_decoded`` adds the ``decoded`` text of those ids in the same pass. Null and empty texts produce no ids.
    Each input row yields one output row, even with a duplicate or null ``doc_id``. Other columns are ignored.
    """

    def encode(model: Tokenizer, texts: pa.Array) -> dict[str, pa.Array]:
        ids = model.encode(texts)
        return (
            {"ids": ids, "decoded": model.decode(ids)} if with_decoded else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return _apply_tokenizer(
        docs.select("doc_id", text_or_empty()),
        tokenizer,
        encode,
        iter_text_slices,
        schema,
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``decoded``. Null lists count as empty; unknown ids are skipped."""
    valid_ids = F.filter("ids", lambda token: token.between(0, tokenizer.size - 1))
    return _apply_tokenizer(
        encoded.select("doc_id", valid_ids),
        tokenizer,
        lambda model, ids: {"decoded": model.decode(ids)},
        lambda ids: (slice(start, start + 256) for start in range(0, len(ids), 256)),
        "decoded string",
    )


def _apply_tokenizer(
    rows: DataFrame,
    tokenizer: Tokenizer,
    convert: Callable,
    iter_slices: Callable,
    schema: str,
) -> DataFrame:
    """Replace the column after ``doc_id`` with the output of ``convert`` on each slice from ``iter_slices``."""
    distribute_package(rows.sparkSession)
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[1]):
                yield pa.record_batch(
                    {
                        "doc_id": batch[0][row_slice],
                        **convert(tokenizer_bc.value, batch[1][row_slice]),
                    }
                )

    return rows.toDF("doc_id", "given").mapInArrow(
        convert_batches, f"doc_id {rows.dtypes[0][1]}, {schema}"
    )
