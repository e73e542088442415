import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from martwright.llm import repeats
from martwright.llm.repeats import remove_repeats
from martwright.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows


def assert_sorts_suffixes(texts: list[bytes]):
    expected = []
    for text in texts:
        expected += [
            len(expected) + start
            for start in sorted(range(len(text)), key=lambda start: text[start:])
        ]
    lengths = np.array([len(text) for text in texts])
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


REPETITIVE_BYTES = strategies.lists(
    strategies.sampled_from([0, 1, 255]), max_size=80
).map(bytes)


@settings(max_examples=200, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.binary(max_size=60) | REPETITIVE_BYTES, min_size=1, max_size=5
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    assert_sorts_suffixes(texts)


def test_suffix_arrays_of_periodic_and_longer_texts():
    previous_word, fibonacci_word = b"a", b"ab"
    while len(fibonacci_word) < 500:
        previous_word, fibonacci_word = fibonacci_word, fibonacci_word + previous_word
    repeated_text = generate_text(random.Random(0), 400).encode() * 2
    assert_sorts_suffixes(
        [
            b"a" * 300,
            b"ba" * 200,
            b"abb" * 70 + b"abbb" * 70,
            fibonacci_word,
            repeated_text,
        ]
    )


def brute_force(doc_ids, texts, min_length):
    seen = set()
    for doc_id, data in sorted(
        (i, (text or "").encode()) for i, text in zip(doc_ids, texts) if i is not None
    ):
        removed_offsets = set()
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_offsets.update(range(start, start + min_length))
            seen.add(data[start : start + min_length])
        shifted_offsets = {offset + 1 for offset in removed_offsets}
        spans = zip(
            sorted(removed_offsets - shifted_offsets),
            sorted(shifted_offsets - removed_offsets),
        )
        yield doc_id, len(data), list(spans), bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )


@pytest.mark.parametrize("length, hot_anchor", [(100, 10_000), (100, 3), (23, 6)])
def test_remove_repeats_matches_brute_force(
    spark, small_blocks, monkeypatch, length, hot_anchor
):
    monkeypatch.setattr(repeats, "HOT_ANCHOR", hot_anchor)
    rng = random.Random(length + hot_anchor)
    source = generate_text(rng, 400).replace("w1", "é")
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 200,
        "\0" * 150,
        source,
        source,
        generate_text(rng, 20_000) + source * 3,
    ]
    for _ in range(120):
        slices = [
            (rng.randrange(len(source)), rng.choice([60, 99, 100, 101, 130, 400]))
            for _ in range(3)
        ]
        texts.append(
            "".join(
                generate_text(rng, rng.randrange(20)) + source[start : start + size]
                for start, size in slices
            )
        )
    doc_ids = [*rng.sample(range(-50, 500), len(texts) - 3), 1000, 1000, None]
    assert_rows(
        remove_repeats(make_documents_df(spark, texts, doc_ids), length),
        brute_force(doc_ids, texts, length),
    )


def test_min_length_is_inclusive_and_matches_do_not_span_documents(spark):
    text = generate_text(random.Random(1), 100)
    texts = [
        text[:50],
        text[50:100],
        text[:100],
        text[:99],
        text[:100],
        f"<{text[:100]}>",
    ]
    deduplicated_texts = {
        row.doc_id: row.kept.decode()
        for row in remove_repeats(make_documents_df(spark, texts)).collect()
    }
    assert deduplicated_texts == dict(enumerate([*texts[:4], "", "<>"]))


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_empty_and_null_inputs(spark, texts):
    assert_rows(
        remove_repeats(make_documents_df(spark, texts)),
        [(doc_id, 0, [], b"") for doc_id in range(len(texts))],
    )
