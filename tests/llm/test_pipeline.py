"""Test each pipeline stage on the corpus, edge-case rows and empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from gridclime.llm.queries import load_default_vocabulary, read_corpus_table
from gridclime.session import materialize_parquet
from gridclime.sources.tables import table_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    brute_force_duplicate_groups,
)


@pytest.fixture(scope="module")
def outputs(spark, small_dir) -> dict[str, list[dict]]:
    docs = read_corpus_table(spark, small_dir)
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize_parquet(stage(spark, docs, small_dir))
    return {name: df.toArrow().to_pylist() for name, df in results.items()}


def _texts_by_id(rows: list[dict]) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in rows}


def test_all_stages_except_last_preserve_columns(outputs):
    assert len({tuple(rows[0]) for rows in list(outputs.values())[:-1]}) == 1


def test_quality_stage_agrees_with_labels(outputs, small_dir):
    retained_texts = _texts_by_id(outputs["quality"])
    labels = pq.read_table(table_path(small_dir, "labels")).to_pylist()
    assert sum(
        (label["doc_id"] in retained_texts) == label["quality"] for label in labels
    ) > 0.97 * len(labels)


def test_near_dedup_stage_keeps_first_document_per_group(outputs):
    expected_ids = [
        doc_id
        for doc_id, *_, is_first in brute_force_duplicate_groups(
            _texts_by_id(outputs["quality"]), 5
        )
        if is_first
    ]
    assert sorted(row["doc_id"] for row in outputs["near_dedup"]) == sorted(
        expected_ids
    )
    assert len(expected_ids) < len(outputs["quality"])


def test_pii_stage_redacts_pii_and_preserves_other_texts(outputs):
    before = _texts_by_id(outputs["near_dedup"])
    after = _texts_by_id(outputs["pii"])
    assert before.keys() == after.keys()
    assert any("@" in text for text in before.values()) and not any(
        "@" in text for text in after.values()
    )
    assert all(
        text == before[doc_id] for doc_id, text in after.items() if "[" not in text
    )
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["pii"])


def test_mixing_stage_resamples_documents_and_preserves_total_word_count(outputs):
    copies = Counter(row["doc_id"] for row in outputs["mixing"])
    assert len(copies) < len(outputs["pii"]) and 2 <= max(copies.values()) <= 3
    before, after = (
        sum(len(row["text"].split()) for row in outputs[name])
        for name in ("pii", "mixing")
    )
    assert after == pytest.approx(before, rel=0.02)


def test_sentencepiece_stage_tokenizes_every_row(outputs):
    tokenizer = SentencePieceProcessor(model_proto=load_default_vocabulary().serialized)
    expected = sorted(
        (row["doc_id"], tokenizer.encode(row["text"])) for row in outputs["mixing"]
    )
    assert (
        sorted((row["doc_id"], row["token_ids"]) for row in outputs["sentencepiece"])
        == expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, tiny_dir, name, stage
):
    base_table = pq.read_table(table_path(tiny_dir, "documents"))
    edge_case_rows = [
        {"doc_id": -1 - index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ] + [{}, {"text": "no id"}]
    table = pa.concat_tables(
        [
            base_table,
            base_table[:5],
            pa.Table.from_pylist(edge_case_rows, base_table.schema),
        ]
    )
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(column, pa.repeat("mine", len(table)))
    result = stage(spark, spark.createDataFrame(table), tiny_dir).toArrow()
    assert (
        len(result) == len(table)
        if name in ("pii", "sentencepiece")
        else len(result) > len(table) / 2
    )
    assert name == "sentencepiece" or result.column_names == table.column_names


def test_pipeline_returns_no_rows_for_empty_tables(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(table_path(tiny_dir, name))[:0], table_path(tmp_path, name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
