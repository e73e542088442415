import random
from itertools import combinations

import pytest

from martwright.llm import jaccard
from martwright.llm.jaccard import find_similar_pairs, similarity_components
from martwright.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def make_shingles(text, width):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def links(shingle_sets, threshold_percent):
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= threshold_percent * (
            union_size := len(shingle_sets[left_id])
            + len(shingle_sets[right_id])
            - overlap
        ):
            yield left_id, right_id, overlap / union_size


def generate_near_duplicates(seed):
    """Generate chains of near-duplicates around the similarity threshold, many sharing a boilerplate footer."""
    rng = random.Random(seed)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\tTwo",
        long_text,
        long_text + " end",
    ]
    for size in (4, 12, 25, 60, 60, 200):
        variants = [generate_text(rng, size, 300).split()]
        for _ in range(45):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng, rng.randrange(3), 4
            ).split()
            variants.append(words)
        texts += [
            " ".join(words) + rng.choice(["", " all rights are reserved"])
            for words in variants
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, small_blocks, width, percent):
    texts = generate_near_duplicates(width)
    shingle_sets = {
        doc_id: make_shingles(text, width) for doc_id, text in enumerate(texts)
    }
    component_ids = list(shingle_sets)
    for left_id, right_id, _ in links(shingle_sets, percent):
        min_label, max_label = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    expected = [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_rows(
        similarity_components(make_documents_df(spark, texts), width, percent), expected
    )


@pytest.mark.parametrize("boundary, percent", [(0, 80), (4, 80), (64, 45)])
def test_finds_all_similar_pairs_regardless_of_boundary(
    spark, monkeypatch, boundary, percent
):
    monkeypatch.setattr(jaccard, "_cheapest_boundary", lambda prefixes: boundary)
    texts = generate_near_duplicates(boundary)
    shingle_sets = [make_shingles(text, 3) for text in texts]
    representative_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts), 3, percent
    )
    assert_rows(
        pairs_df,
        links({doc_id: shingle_sets[doc_id] for doc_id in representative_ids}, percent),
    )
    assert_rows(members_df, enumerate(representative_ids))


def test_selects_lowest_cost_boundary(spark):
    # Subset keys separate small sets that share only one shingle, but not large near-duplicates.
    unrelated = [(2, [7, 100 + i, 500 + i]) for i in range(50)]
    near_duplicates = [(10, list(range(20, 31)))] * 50
    assert (
        jaccard._cheapest_boundary(
            create_literal_df(
                spark, unrelated + near_duplicates, "reach int, prefix array<long>"
            )
        )
        == 9
    )


def test_exact_threshold_and_edge_case_ids(spark):
    words = [f"w{i}" for i in range(14)]
    nine_shingles, ten_shingles, twelve_shingles = (
        " ".join(words[: size + 2]) for size in (9, 10, 12)
    )
    docs_df = make_documents_df(
        spark,
        [ten_shingles, nine_shingles, twelve_shingles, nine_shingles, "x", "x", "x"],
        [5, -1, 2, None, 8, 8, 9],
    )
    expected = [(5, 10, -1), (-1, 9, -1), (2, 12, 2), (8, 1, 8), (8, 1, 8), (9, 1, 8)]
    assert_rows(similarity_components(docs_df, 3, 90), expected)


def test_empty_table(spark):
    assert similarity_components(make_documents_df(spark, [])).collect() == []
