"""Pipeline that cleans raw documents and tokenizes them for training.

Toxic documents, near-duplicates, benchmark contamination and secrets are removed before tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every
stage but the last preserves its input columns, including extra ones. Null and empty texts pass all filters, never
match as duplicates, and produce no tokens. The near-duplicate stage also drops rows with a null id and deduplicates
by id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from martwright.llm.bpe import Tokenizer, encode_documents
from martwright.llm.decontamination import drop_contaminated
from martwright.llm.jaccard import drop_near_duplicates
from martwright.llm.queries import TOKENIZER_FILE
from martwright.llm.secret_ledger import REDACTED, redact_secrets
from martwright.llm.tables import read_table
from martwright.llm.toxicity import (
    estimate_class_prior,
    drop_toxic,
    train_toxicity_model,
)
from martwright.llm.workers import materialize_and_free_shuffle
from martwright.sources.tables import Layer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the toxic labels. Keep all if none is labeled toxic."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(
        docs,
        train_toxicity_model(
            docs, labels.where(col("toxic") == 1), estimate_class_prior(labels)
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``, without dropping any documents."""
    redacted = redact_secrets(docs, Layer.scratch(spark, "secrets").table("ledger"))
    text = col("text")
    return redacted.withColumn(
        "n_chars", when(text.contains(REDACTED), length(text)).otherwise(col("n_chars"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each full document, returning ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens``."""
    encoded = encode_documents(
        docs, Tokenizer.from_file(TOKENIZER_FILE), with_decoded=True
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
