import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings, strategies

from martwright.llm import bpe
from martwright.llm.bpe import (
    BacktrackingEncoder,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df, generate_text
from tests.support import assert_rows

TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    "It's they'RE  we'll\n\n x \n y   ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> the</w>",
    "!" * 333 + "-=" * 100 + " " + "ab" * 501,
    "".join(random.Random(1).choices("aeinrst", k=20_000)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Tokenizer.from_file(request.param), reference


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == expected
    assert tokenizer.decode(token_ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_match_reference_tokenizer(pair):
    assert_matches_reference_tokenizer(pair, TEXTS)


@settings(max_examples=200, deadline=None, database=None)
@given(text=strategies.text() | strategies.text("ab' \n\u2003\x1c\u0301s1."))
def test_arbitrary_text_matches_reference_tokenizer(pair, text):
    assert_matches_reference_tokenizer(pair, [text])


def test_full_cache_does_not_change_output(pair, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    assert_matches_reference_tokenizer(pair, [generate_text(random.Random(2), 300)])


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_merging_by_rank(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 15:
        left, right = rng.choices(list(vocabulary), k=2)
        if left + right not in vocabulary and len(left + right) < 7:
            merges.append((left, right))
            vocabulary[left + right] = len(vocabulary)
    encoder = BacktrackingEncoder(vocabulary, merges)
    for _ in range(100):
        tokens = rng.choices("ab", k=rng.randint(1, 30))
        while candidates := [
            (merges.index(bigram), pos)
            for pos, bigram in enumerate(zip(tokens, tokens[1:]))
            if bigram in merges
        ]:
            pos = min(candidates)[1]
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        assert encoder.encode("".join(tokens)) == [
            vocabulary[token] for token in tokens
        ]


def test_encoding_returns_one_row_per_input_row(spark, pair):
    tokenizer, reference = pair
    texts = [*EDGE_CASE_TEXTS, "x", generate_text(random.Random(3), 200_000)]
    doc_ids = [None, 1, 1, 3, 4, 5, 6, 7, 3, 9]
    token_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = zip(
        doc_ids, token_ids, reference.decode_batch(token_ids, skip_special_tokens=False)
    )
    assert_rows(
        encode_documents(
            make_documents_df(spark, texts, doc_ids).coalesce(1),
            tokenizer,
            with_decoded=True,
        ),
        expected,
    )
    assert encode_documents(make_documents_df(spark, []), tokenizer).collect() == []


def test_decoding_skips_nulls_and_unknown_ids(spark, pair):
    tokenizer, reference = pair
    encoded_df = make_df(
        spark,
        [(1, None), (2, [500, None, -1, 10**6, 600])],
        "doc_id long, ids array<int>",
    )
    assert_rows(
        decode_documents(encoded_df, tokenizer),
        [(1, ""), (2, reference.decode([500, 600]))],
    )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError):
        Tokenizer(json.dumps(config))
