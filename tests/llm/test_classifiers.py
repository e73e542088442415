import random

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.language_id import (
    ByteNetwork,
    split_into_windows,
    identify_languages,
    train_language_network,
)
from martwright.llm.toxicity import (
    estimate_class_prior,
    drop_toxic,
    minimise_pu_risk,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df, generate_text
from tests.support import assert_rows

# Two synthetic languages that use the same letters and differ only in letter order.
SYLLABLES = {"one": ["abc", "dé", "fgh"], "two": ["cba", "éd", "hgf"]}
# Made-up insults.
INSULTS = ["grobnik", "snarfle", "blörp"]


def generate_language_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def test_identifies_dominant_language_and_handles_edge_cases(spark):
    rng = random.Random(0)
    examples = [
        (generate_language_text(rng, lang, 30), lang)
        for lang in ["one"] * 90 + ["two"] * 10
    ]
    train_df = make_df(
        spark,
        [*examples, (None, "none"), ("123", "digits"), ("abc", None)],
        "text string, lang string",
    )
    network = train_language_network(train_df, max_documents=40, steps=120)
    assert network.languages == ["one", "two"]
    mixed_text = (
        generate_language_text(rng, "one", 2000)
        + " "
        + generate_language_text(rng, "two", 100_000)
    )
    cases = {
        None: "und",
        "": "und",
        "12 ?!": "und",
        generate_language_text(rng, "one", 3): "one",
        mixed_text: "two",
    }
    predictions_df = identify_languages(
        make_documents_df(spark, [*cases, *cases], [None, 1, 2, 3, 4] * 2), network
    )
    assert_rows(predictions_df.select("text", "language.lang"), [*cases.items()] * 2)
    assert all(
        0.9 < score <= 1 or (lang, score) == ("und", 0)
        for lang, score in predictions_df.select("language.*").collect()
    )
    assert identify_languages(make_documents_df(spark, []), network).collect() == []


def test_language_is_undetermined_without_training_labels(spark):
    network = train_language_network(make_df(spark, [], "text string, lang string"))
    assert tuple(
        identify_languages(make_documents_df(spark, ["words"]), network)
        .first()
        .language
    ) == ("und", 0)


def test_gradients_match_finite_differences():
    windows = split_into_windows(pa.array(["some text", "other words here"]))[0]
    classes = np.array([0, 1])
    initial_params = vars(
        ByteNetwork.fit(windows, np.array(["a", "b"]), steps=0, seed=1)
    )
    weights = [
        param.astype(float)
        for name, param in initial_params.items()
        if name != "languages"
    ]
    network = ByteNetwork(["a", "b"], *weights)

    def compute_loss():
        return -np.log(network.forward(windows)[-1][[0, 1], classes]).mean()

    for param, gradient in zip(weights, network.gradients(windows, classes)):
        # Mask the unused weights of narrow filters so they stay zero, as they do in training.
        trainable_mask = param != 0 if param is network.filters else True
        perturbation = (
            np.random.default_rng(0).normal(0, 1e-8, param.shape) * trainable_mask
        )
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_learns_toxicity_from_partially_labelled_positives(spark):
    rng = random.Random(0)

    def make_text(is_toxic, num_words=40):
        return generate_text(rng, num_words, 300) + (
            f", {rng.choice(INSULTS).title()}!" if is_toxic else ""
        )

    docs_df = make_documents_df(
        spark, [make_text(doc_id % 10 == 0) for doc_id in range(1000)] + EDGE_CASE_TEXTS
    )
    positives_df = make_df(
        spark,
        [(doc_id,) for doc_id in [*range(0, 500, 10), 0, None, 5000]],
        "doc_id long",
    )
    model = train_toxicity_model(docs_df, positives_df, prior=0.1, max_unlabelled=800)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "x",
        make_text(False, 200_000),
        *(make_text(False) for _ in range(50)),
    ]
    toxic_texts = [
        make_text(True, 200_000),
        "BLÖRP###",
        *(make_text(True) for _ in range(50)),
    ]
    assert_rows(
        drop_toxic(make_documents_df(spark, clean_texts + toxic_texts), model),
        make_documents_df(spark, clean_texts).collect(),
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_non_negative_risk_correction_keeps_logits_bounded():
    # Each positive has a unique term, so the unbiased risk estimate would keep decreasing at every step.
    is_positive = np.arange(100) < 10
    weights, bias = minimise_pu_risk(
        np.arange(10),
        np.arange(10),
        is_positive,
        ~is_positive,
        0.1,
        decay=5e-5,
        steps=4000,
    )
    assert bias < 0 < (weights + bias).min() and (weights + bias).max() < 5


@pytest.mark.parametrize("texts", [[], [None, "words"]])
def test_predicts_non_toxic_without_positive_labels(spark, texts):
    docs_df = make_documents_df(spark, texts)
    labels_df = make_df(spark, [], "doc_id long, toxic int")
    scored_df = score_toxicity(
        docs_df,
        train_toxicity_model(docs_df, labels_df, estimate_class_prior(labels_df)),
    )
    assert_rows(scored_df.select("toxicity"), [(0.25,)] * len(texts))
