import random
import re

import pytest

from martwright.llm import decontamination
from martwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    lower_ascii,
    generate_text,
)
from tests.support import assert_rows, capture_stage_metrics


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def brute_force(doc_ids, texts, items):
    def tokenize(text):
        return tuple(re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text)))

    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, words in zip(doc_ids, map(tokenize, texts)):
        spans = (
            (start, end)
            for start in range(len(words))
            for end in range(start + 1, min(start + 10, len(words)) + 1)
        )
        matched_spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        matched_item_ids = {
            item_id
            for start, end in matched_spans
            for item_id in ngram_index[words[start:end]]
        } - {None}
        yield doc_id, len(words), sorted(
            {pos for span in matched_spans for pos in range(*span)}
        ), sorted(matched_item_ids)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(broadcast_bytes)
    passages = [generate_text(rng, size, 6) for size in (4, 9, 10, 11, 30, 30)] + [
        "la " * 12,
        "x",
        "One, TWO!",
        "École",
    ]
    items = [
        *enumerate(passages),
        (4, passages[4]),
        (20, passages[5]),
        (21, None),
        (22, "?!"),
        (None, "12 34"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 9,
        "la-" * 25,
        "école",
        generate_text(rng, 60_000, 6) + " " + passages[4],
    ]
    for _ in range(80):
        words = rng.choice(passages[:6]).split()
        excerpt = words[rng.randrange(3) : len(words) - rng.randrange(2)]
        texts.append(
            f"{generate_text(rng, rng.randrange(3), 6)} {'; '.join(excerpt).upper()} {generate_text(rng, 2, 6)}"
        )
    doc_ids = [*range(len(texts) - 4), 0, 0, None, None]
    result_df = find_contamination(
        make_documents_df(spark, texts, doc_ids), make_benchmark_df(spark, items)
    )
    assert_rows(result_df, brute_force(doc_ids, texts, items))


def test_splits_words_on_non_alphanumeric_ascii(spark, capsys):
    chars = [*map(chr, range(130)), "\u00a0", "\u2028", "😀"]
    texts = [None, "", *chars, *(f"{char}a{char}{char}B{char}" for char in chars)]
    items = [(1, " a, b.")]
    result_df = find_contamination(
        make_documents_df(spark, texts).repartition(2), make_benchmark_df(spark, items)
    )
    assert_rows(result_df, brute_force(range(len(texts)), texts, items))
    result_df.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out


def test_small_benchmark_is_broadcast_without_shuffling_texts(
    spark, without_shortcuts, capsys
):
    rng = random.Random(0)
    texts = [generate_text(rng, 2_000, 10**6) for _ in range(50)]
    items = [
        (1, " ".join(texts[3].split()[5:20])),
        (2, " ".join(texts[4].split()[-2:])),
    ]
    with capture_stage_metrics(spark) as stages:
        result_df = find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
        assert_rows(result_df, brute_force(range(len(texts)), texts, items))
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, texts)) / 10
    )
    result_df.explain()
    # These operators must share one whole-stage codegen stage, or a row's word array is copied for every position.
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    codegen_markers = re.findall(
        r"(\S+) (?:Generate|BroadcastHashJoin|Filter \(\(coalesce)", plan
    )
    assert (
        len(codegen_markers) == 4
        and len(set(codegen_markers)) == 1
        and codegen_markers[0].startswith("*")
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_preserves_duplicates_and_rows_with_null_id_or_text(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (doc_id, text)
        for doc_id in (1, 1, None, None)
        for text in (None, "", "a b c d e", "a b c x", "b c d")
    ]
    doc_ids, texts = zip(*rows)
    items = [(1, "a b c d"), (None, "a b c d e")]
    docs_df = make_documents_df(spark, texts, doc_ids)
    assert_rows(
        find_contamination(docs_df, make_benchmark_df(spark, items)),
        brute_force(doc_ids, texts, items),
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[1] != "a b c d e"],
    )


def test_drop_contaminated_preserves_clean_rows_without_python_udfs(spark, capsys):
    docs_df = make_documents_df(
        spark, ["a b c d e f g h i j", "a b c d e f g h i", None]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "a b c d e f g h i j k")])
    )
    assert_rows(clean_df, docs_df.where("doc_id > 0").collect())
    clean_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_tables(spark):
    assert_rows(
        find_contamination(
            make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
        ),
        [(0, 2, [], [])],
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
