"""Tests for the corpus queries and pipeline, using the sample tables and synthetic cases."""

import hashlib
import os
import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql.functions import length

import corpus_pipeline
from martwright.llm import queries, sql
from martwright.llm.tables import read_table
from martwright.runtime import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df, generate_text
from tests.support import assert_rows


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.jaccard_components, sql.JACCARD_COMPONENTS, id="components"
        ),
        pytest.param(queries.benchmark_overlap, sql.BENCHMARK_OVERLAP, id="overlap"),
    ],
)
def test_query_matches_reference_sql(spark, sample_inputs, query, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.register(
            table_name, pq.read_table(f"{sample_inputs}/{table_name}.parquet")
        )
    result_df = query(spark, sample_inputs)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def test_token_digests_match_reference_tokenizer(spark, sample_inputs, library):
    docs = pq.read_table(f"{sample_inputs}/documents.parquet").to_pydict()
    token_ids = [
        encoding.ids
        for encoding in library.encode_batch(docs["text"], add_special_tokens=False)
    ]
    expected = (
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(docs["doc_id"], token_ids)
    )
    assert_rows(queries.bpe_round_trip(spark, sample_inputs), expected)


def test_additional_secret_types_do_not_change_base_digest(spark, tmp_path):
    # The credentials are fake.
    make_documents_df(spark, ["a://b:c@ token=" + "0f" * 16, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:9:47,hex:15:47"
    expected = [
        (0, 1, 0, 1, digest(base_spans), f"url_password:1:8,{base_spans}"),
        (1, 0, 0, 0, digest(""), ""),
    ]
    assert_rows(queries.secret_spans(spark, str(tmp_path)), expected)


def test_context_improves_held_out_likelihood(spark, sample_inputs):
    rows = queries.language_model_scores(spark, sample_inputs).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8


def test_held_out_language_accuracy(spark, sample_inputs):
    labels_df = read_table(spark, sample_inputs, "documents").select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, sample_inputs)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.97


def test_held_out_toxicity_precision_and_recall(spark, tables):
    input_dir = str(tables / "sf0.1")
    labels_df = read_table(spark, input_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, input_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, actual = np.array(
        predictions_df.select("predicted", "toxic").collect(), bool
    ).T
    assert actual[predicted].mean() >= 0.95 and predicted[actual].mean() >= 0.8


def write_side_tables(spark, input_dir, labels, benchmark_items) -> str:
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(input_dir / "labels.parquet")
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return str(input_dir)


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path, library):
    # The insult and the credential are made up for the test.
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 12)
    original_text = generate_text(rng, 300)
    texts = dict(
        enumerate(generate_text(rng, 30) + " grobnik" * (i < 20) for i in range(200))
    )
    texts |= {
        200: original_text,
        201: original_text,
        202: f"{original_text} more",
        203: f"so {benchmark_text}?",
        204: "a token=madeup123 b",
    }
    texts |= dict(
        enumerate([*EDGE_CASE_TEXTS[:-1], None, generate_text(rng, 50_000)], start=300)
    )
    docs_df = make_documents_df(
        spark, [*texts.values(), texts[50], "no id"], [*texts, 50, None]
    )
    docs_df = docs_df.withColumn("n_chars", length("text"))
    labels = [(i, int(i < 20)) for i in range(0, 200, 2)] + [(None, 1), (51, None)]
    input_dir = write_side_tables(spark, tmp_path, labels, [(1, benchmark_text)])
    expected_dtypes = docs_df.dtypes
    remaining_ids = [*texts, 50, None]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(20), [201, 202, 50, None], [203], []]
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_rows(docs_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids])
    texts[204] = "a [REDACTED] b"
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()
    expected = [
        (doc_id, library.encode(texts[doc_id] or "", add_special_tokens=False).ids)
        for doc_id in remaining_ids
    ]
    assert_rows(
        corpus_pipeline.tokenize(spark, docs_df, input_dir).select("doc_id", "ids"),
        expected,
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_documents_df(spark, []).withColumn("n_chars", length("text")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        corpus_pipeline.run(spark, write_side_tables(spark, tmp_path, [], [])).collect()
        == []
    )
