"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from gridclime.llm.frames import bounded_slices
from gridclime.llm.words import shingle_sets
from gridclime.session import create_local_df, materialize_parquet

_PROBES = 32


@dataclass(frozen=True)
class Sample:
    """Distinct labelled texts in a deterministic pseudorandom order.

    Rare labels are overrepresented in the sample. `weights` have mean 1 and restore the original label distribution.
    """

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def without_near_copies(self) -> Sample:
        """Drop near duplicates of earlier texts, so that heavily duplicated text counts as one training example."""
        first_doc_by_probe, keep_mask = {}, []
        for texts in bounded_slices(self.texts):
            hashes, offsets = shingle_sets(texts, 3)
            for start, end in pairwise(offsets):
                probes = hashes[start:end][:_PROBES].tolist()
                overlap_counts = Counter(
                    first_doc_by_probe[probe]
                    for probe in probes
                    if probe in first_doc_by_probe
                )
                first_doc_by_probe |= {
                    probe: len(keep_mask)
                    for probe in probes
                    if probe not in first_doc_by_probe
                }
                keep_mask.append(
                    2 * max(overlap_counts.values(), default=0) <= len(probes)
                )
        keep_indices = np.flatnonzero(keep_mask)
        return Sample(
            self.texts.take(keep_indices),
            self.labels[keep_indices],
            self.weights[keep_indices],
        )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> Sample:
    """Return a roughly class-balanced sample of full texts, limited to `max_rows` documents and `max_bytes` of text.

    `labels` must contain `id_col` and a low-cardinality `label_col`. Rows with a null id, null label or empty text
    are excluded. Sampling is done on ids, so only the sampled texts are shuffled, and the result does not depend
    on partitioning.
    """
    spark = docs.sparkSession
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    labels = labels.select(
        col(id_col).alias("id"), col(label_col).alias("label")
    ).dropna()
    labels = materialize_parquet(
        labels.distinct().join(texts.select("id"), "id", "left_semi")
    )
    counts_df = labels.groupBy("label").count()
    label_counts = dict(counts_df.collect())

    expected_rank = (xxhash64("id") / 2.0**64 + 0.5) * col("count")
    broadcast_counts_df = broadcast(
        create_local_df(spark, list(label_counts.items()), counts_df.schema)
    )
    sampled_df = (
        labels.join(broadcast_counts_df, "label")
        .orderBy(expected_rank, "id", "label")
        .limit(max_rows)
    )
    examples = materialize_parquet(
        texts.join(broadcast(sampled_df), "id")
        .select("text", "label")
        .filter(col("text") != "")
    )
    examples = examples.withColumn("key", xxhash64("text", "label"))

    sizes = (
        examples.select("key", "label", octet_length("text"))
        .distinct()
        .orderBy("key")
        .limit(max_rows)
    )
    keys = create_local_df(
        spark,
        _select_within_budget(sizes.collect(), max_bytes // max(len(label_counts), 1)),
        "key long",
    )
    table = (
        examples.join(broadcast(keys), "key", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("key")
    )

    sampled_labels = table["label"].to_pylist()
    sampled_counts = Counter(sampled_labels)
    weights = np.array(
        [label_counts[label] / sampled_counts[label] for label in sampled_labels]
    )
    return Sample(
        table["text"].combine_chunks(),
        np.array(sampled_labels),
        weights * len(sampled_labels) / max(weights.sum(), 1),
    )


def _select_within_budget(sizes: list[tuple], bytes_per_label: int) -> list[tuple[int]]:
    bytes_used, keys = Counter(), []
    for key, label, size in sizes:
        if bytes_used[label] + size <= bytes_per_label:
            bytes_used[label] += size
            keys.append((key,))
    return keys
