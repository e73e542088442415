import math
from dataclasses import replace

import numpy as np
import pytest

from martwright.llm import neighbours
from martwright.llm.neighbours import build_graph, search_graph
from tests.llm.corpus import make_df
from tests.support import assert_rows


def make_embeddings_df(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<float>")


def test_recall_against_brute_force_with_duplicate_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "HOT_VISITS", 10)
    vectors = np.random.default_rng(0).normal(size=(3000, 32)).astype(np.float32)
    vectors[:600], vectors[600:1200] = vectors[0], vectors[1] + 0.1 * vectors[600:1200]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    unindexed_df = make_embeddings_df(
        spark, [(5000 + i, (-vectors[2000 + i]).tolist()) for i in range(20)]
    )
    results = search_graph(
        build_graph(embeddings_df),
        embeddings_df.where("vec_id % 50 = 0").union(unindexed_df),
    ).collect()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    hits = []
    for row in results:
        scores = (
            unit_vectors
            * (
                unit_vectors[row.query_id]
                if row.query_id < 5000
                else -unit_vectors[row.query_id - 3000]
            )
        ).sum(axis=1)
        assert row.score == pytest.approx(scores[row.vec_id], abs=1e-12)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != row.query_id
        ]
        hits.append(row.vec_id in nearest_ids[:5])
    assert len(results) == 80 * 5 and np.mean(hits) >= 0.95


@pytest.mark.parametrize(
    "kind, copies, spread", [("float", 2000, 1e-2), ("double", 200, 1e-4)]
)
def test_distinguishes_near_duplicate_vectors(spark, kind, copies, spread):
    vectors = np.random.default_rng(2).normal(size=(copies + 200, 64))
    vectors[:copies] = vectors[0] + spread * vectors[:copies]
    vectors = vectors.astype(np.float32).astype(float) if kind == "float" else vectors
    embeddings_df = make_df(
        spark, enumerate(vectors.tolist()), f"vec_id long, embedding array<{kind}>"
    )
    results = search_graph(
        build_graph(embeddings_df), embeddings_df.where("vec_id % 20 = 0")
    ).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = np.argsort(-unit_vectors[::20] @ unit_vectors.T)[:, 1:6]
    recall = (
        sum(row.vec_id in nearest_ids[row.query_id // 20] for row in results)
        / nearest_ids.size
    )
    assert recall >= 0.94 and results[0].recall == pytest.approx(recall)


def test_increases_beam_width_when_too_narrow(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 32))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    results = search_graph(
        build_graph(embeddings_df, degree=6, tolerance=1),
        embeddings_df.where("vec_id < 20"),
        beam=40,
    ).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = np.argsort(-unit_vectors[:20] @ unit_vectors.T)[:, 1:6]
    recall = np.mean([row.vec_id in nearest_ids[row.query_id] for row in results])
    assert recall >= 0.94 and results[0].recall == pytest.approx(recall, abs=0.011)


def test_finds_unreachable_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(40, 8))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    partial_graph = build_graph(embeddings_df.where("vec_id < 10"), tolerance=1)
    graph = replace(
        build_graph(embeddings_df, tolerance=1), adjacency=partial_graph.adjacency
    )
    result_df = search_graph(graph, embeddings_df.where("vec_id < 3"))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = np.argsort(-unit_vectors[:3] @ unit_vectors.T)[:, 1:6].tolist()
    expected = [
        (query_id, vec_id, 1.0)
        for query_id, vec_ids in enumerate(nearest_ids)
        for vec_id in vec_ids
    ]
    assert_rows(result_df.select("query_id", "vec_id", "recall"), expected)


def test_visits_are_scored_in_small_batches(spark, monkeypatch):
    original_score_visits = neighbours._score_visits

    def score_with_size_check(dimensions, batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"A batch holds {batch.nbytes} bytes.")
            yield from original_score_visits(dimensions, [batch])

    monkeypatch.setattr(neighbours, "_score_visits", score_with_size_check)
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(60, 2048)).tolist())
    )
    results = search_graph(
        build_graph(embeddings_df, tolerance=1), embeddings_df
    ).collect()
    assert len(results) == 60 * 5 and results[0].recall == 1.0
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_edge_case_vectors_ties_and_few_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 0.0]),
        (3, [1.0]),
        (3, [1.0]),
        (4, [0.0, 1e-30]),
        (5, [-3e38, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    result_df = search_graph(
        build_graph(embeddings_df), embeddings_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows(
        result_df.drop("recall"),
        [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 4, 0.0), (0, 4, 5, -1.0)],
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(0, [1.0]), (1, [1.0])], [(0, 1, 1, 1.0), (1, 1, 0, 1.0)])],
)
def test_graphs_without_edges(spark, rows, expected):
    embeddings_df = make_embeddings_df(spark, rows)
    assert_rows(
        search_graph(build_graph(embeddings_df), embeddings_df).drop("recall"), expected
    )
