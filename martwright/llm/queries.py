"""Queries that run each corpus operator on a directory's full tables, reducing long outputs to counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from martwright.llm.bpe import Tokenizer, encode_documents
from martwright.llm.decontamination import find_contamination
from martwright.llm.jaccard import similarity_components
from martwright.llm.language_id import identify_languages, train_language_network
from martwright.llm.language_model import score_documents
from martwright.llm.neighbours import build_graph, search_graph
from martwright.llm.repeats import remove_repeats
from martwright.llm.secret_ledger import BASE_RULES, scan_secrets
from martwright.llm.tables import read_table
from martwright.llm.toxicity import (
    THRESHOLD,
    estimate_class_prior,
    score_toxicity,
    train_toxicity_model,
)
from martwright.llm.url_rules import (
    ALLOW,
    BLOCK,
    Override,
    classify_urls,
    label_by_content,
    mine_rules,
)
from martwright.sources.tables import Layer

TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_ID_STRIDE = 50
URL_OVERRIDES = (
    Override("net", "/", BLOCK),
    Override("example.net", "/en/", ALLOW),
    Override("example.com", "/de/", BLOCK),
    Override("org", "/fr/", ALLOW),
)
# Words that mark a fetched page as gambling, drug selling, pornography or advertising.
UNWANTED_TERMS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "spam",
    "ads",
)


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values.cast("array<string>"), separator), 256)


def _array_length(values: Column | str) -> Column:
    return size(values).cast("long")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, sf_dir, "documents"),
        Tokenizer.from_file(TOKENIZER_FILE),
        True,
    )
    return encoded.select(
        "doc_id",
        _array_length("ids").alias("n_tokens"),
        _digest(col("ids"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using the overrides, falling back to rules mined from fetched page content."""
    pages = read_table(spark, sf_dir, "pages")
    classified = classify_urls(
        pages, mine_rules(label_by_content(pages, UNWANTED_TERMS)), URL_OVERRIDES
    )
    mined_rule = array_join("combination", " ").alias("mined_rule")
    return classified.select(
        "page_id", "host", "path", col("override").alias("rule"), "verdict", mined_rule
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets with a new ledger; return counts and a digest of the base kinds, and all spans."""
    findings = scan_secrets(
        read_table(spark, sf_dir, "documents"),
        Layer.scratch(spark, "secrets").table("ledger"),
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return findings.select(
        "doc_id",
        *(_array_length(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _digest(format_spans(filter_spans(*base_kinds)), ",").alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return connected components of documents linked by at least 90% Jaccard similarity of three-word shingles."""
    return similarity_components(
        read_table(spark, sf_dir, "documents"), shingle_words=3, min_percent=90
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 100 or more bytes; return per-document counts and a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, sf_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_length("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 6/7 of the corpus."""
    scores = score_documents(
        read_table(spark, sf_dir, "documents"), learn_from=~_in_fold(7, 2)
    )
    held_out = (~col("trained")).alias("held_out")
    base_score = col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search the full table for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return search_graph(
        build_graph(embeddings),
        embeddings.where(col("vec_id") % QUERY_ID_STRIDE == 0),
        k=5,
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on 2/3 of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(3, 1)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_network(docs.where(~held_out))
    )
    predicted_lang = col("language.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), predicted_lang, "language.score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the confirmed positives in 4/5 of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(5, 0)
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    model = train_toxicity_model(
        docs.where(~held_out),
        labels.where(col("toxic") == 1),
        estimate_class_prior(labels),
    )
    predicted_label = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", predicted_label
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    matches = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        _array_length("hits").alias("n_hit"),
        _array_length("item_ids").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (size("hits") > 0).alias("contaminated"),
    )
