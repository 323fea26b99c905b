"""Predefined queries that run the corpus operators on a data directory. Each takes `(spark, data_dir)`.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html). Classifiers train on a subset of folds and score all documents,
so the `held_out` rows can be used to measure accuracy.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    isnull,
    lit,
    raise_error,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from gridclime.llm import language, mixing, pieces, pii, quality, top_k, toxicity, warc
from gridclime.llm.near_duplicates import near_duplicate_groups
from gridclime.llm.odd_sketch import Sketcher
from gridclime.llm.piece_vocabulary import PieceVocabulary
from gridclime.session import configure, new_workspace_path
from gridclime.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
_BASE_PII_KINDS = ["email", "ip", "card", "phone"]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table from the data directory."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def load_default_vocabulary(model_dir: str | None = None) -> PieceVocabulary:
    """Load the 32,000-piece model from `model_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    return PieceVocabulary.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability after deobfuscation, classified at a threshold of 0.7."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs, labels.filter(~_is_in_fold(1, of=3)))
    return _select_predictions(toxicity.with_toxicity(docs, model, name="score"), 0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's compression-based probability of being good, classified at a threshold of 0.5."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality(docs, labels.filter(~_is_in_fold(1, of=3)))
    return _select_predictions(quality.with_quality(docs, model, name="score"), 0.5)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, with the fraction of words in that language as `score`."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(2, of=4)
    predictions_df = language.with_language(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions_df.withColumn("held_out", held_out).selectExpr(
        "doc_id", "held_out", "language AS lang_pred", "language_share AS score"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = pieces.encode_with_round_trip_check(
        "text", load_default_vocabulary()
    ).alias("encoded")
    tokens_df = (
        read_corpus_table(spark, data_dir)
        .select("doc_id", encoded)
        .select("doc_id", "encoded.*")
    )
    return tokens_df.withColumn(
        "n_tokens", coalesce(array_size("token_ids"), lit(0)).cast("long")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 0.8 similarity threshold on four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), Sketcher(width=4, percent=80)
    ).drop("n_rows")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = top_k.quantise_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.search(
        top_k.build_index(vectors), vectors.filter(col("id") % 100 == 0), k=10
    )


BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, listing all `spans` as `kind:start:end`.

    The counts and the digest cover the four base kinds: email, IP address, card and phone number.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.with_pii_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*_BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back the record metadata. Invalid records raise an error."""
    archive_dir = new_workspace_path(spark)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir, payloads=False)
    validation_error = raise_error(
        concat_ws(" ", "problem", lit("in"), "archive", lit("at"), "offset")
    )
    return records.select(
        when(isnull("problem"), col("page_id"))
        .otherwise(validation_error)
        .alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `taken` from each document for a corpus-sized mix, capped at three epochs per source."""
    sizes = mixing.measure(
        read_corpus_table(spark, data_dir), mixing.word_count("text")
    )
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixing.with_copies(sizes, plan, "id").select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        expr("size * copies AS taken"),
        "copies",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_in_fold(1, of=3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
