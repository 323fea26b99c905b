"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and tokenise.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Each result is
checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, length, lit

from gridclime.llm import mixing, pieces, pii, quality
from gridclime.llm.near_duplicates import drop_near_duplicates
from gridclime.llm.queries import (
    SOURCE_WEIGHTS,
    load_default_vocabulary,
    read_corpus_table,
)
from gridclime.session import materialize_parquet


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier fitted on the `labels` table in `sf_dir`."""
    return quality.filter_by_quality(
        docs, quality.fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return pii.redact(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled documents keep their ID and appear at most three times."""
    source_sizes = mixing.measure(docs, mixing.word_count("text"))
    return mixing.mix(
        docs,
        mixing.plan_mix(
            source_sizes, mixing.assign_cyclic_weights(source_sizes, SOURCE_WEIGHTS)
        ),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return SentencePiece `token_ids` and `n_tokens` for each row. Null text yields null IDs and 0 tokens."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        pieces.encode("text", load_default_vocabulary()).alias("token_ids"),
    )
    return encoded_df.withColumn(
        "n_tokens", coalesce(array_size("token_ids"), lit(0)).cast("long")
    )


STAGES = [
    ("quality", keep_good),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
