"""Test that training samples are bounded, balanced and deterministic, and that kernel input slices are bounded."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gridclime.llm.frames import bounded_slices
from gridclime.llm.sampling import sample_labelled_texts
from tests.llm.corpus import documents, replace_words, generate_text


def _sample(docs, max_rows=1_000, max_bytes=1 << 20):
    return sample_labelled_texts(
        docs, docs, "kind", max_rows, max_bytes, "doc_id", "text"
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    return documents(
        spark,
        [generate_text(20, seed) for seed in range(1_000)],
        kind=["rare"] * 100 + ["common"] * 900,
    )


def test_sample_balances_classes_and_weights_restore_class_proportions(lopsided):
    sample = _sample(lopsided, max_rows=100)
    assert len(sample.texts) == 100 and 35 <= Counter(sample.labels)["rare"] <= 65
    assert sample.weights[sample.labels == "rare"].sum() == pytest.approx(10)
    assert _sample(lopsided.repartition(7), max_rows=100).texts == sample.texts


def test_sample_respects_max_bytes_without_truncating_texts(lopsided):
    texts = _sample(lopsided, max_bytes=3_000).texts.to_pylist()
    assert 2_500 < sum(map(len, texts)) <= 3_000
    assert all(len(text.split()) == 20 for text in texts)


def test_sample_deduplicates_texts_and_excludes_rows_with_nulls(spark):
    text = generate_text(200, 0)
    docs = documents(
        spark,
        [text, text, replace_words(text, 2, 1), generate_text(200, 1), None, "", "x"],
        kind=["a"] * 6 + [None],
    )
    sample = _sample(docs.union(docs).union(docs.withColumn("doc_id", lit(None))))
    assert (len(sample.texts), len(sample.without_near_copies().texts)) == (3, 2)


def test_slices_are_bounded_and_preserve_all_values():
    values = pa.array(["abc", None, "x" * 50, "", *["defg"] * 20])
    slices = list(bounded_slices(values, 10))
    assert pa.concat_arrays(slices) == values
    assert all(
        sum(len(text or "") for text in chunk.to_pylist()[1:]) <= 10 for chunk in slices
    )
    assert list(bounded_slices(values[:0])) == []
