"""Small synthetic test corpora and reference implementations of the text operators."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridclime.session import create_local_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo an en in on st th".split()

# Names that collide with the operators' intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "row",
    "doc",
    "size",
    "hash",
    "group",
    "label",
    "count",
    "content",
    "_salt",
    "a.b",
]


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "1234 ?!",
    "x",
    "\0",
    "é 漢字 😀",
    "same text",
    "same text",
    generate_text(450_000, 0),
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and optional extra string columns."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in columns)]
    )
    return create_local_df(
        spark,
        list(zip(range(len(texts)), texts, *columns.values(), strict=True)),
        schema,
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the edge-case texts, a duplicate row and a null row, with conflicting column names."""
    extra_df = create_local_df(
        spark, [(8, "same text"), (None, None)], "doc_id long, text string"
    )
    return with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS).union(extra_df).coalesce(2)
    )


def check_edge_case_output(result_df: DataFrame, *added_cols: str) -> list:
    """Assert that all input rows and columns are preserved, and return the added values in `EDGE_CASE_TEXTS` order."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, *added_cols]
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert [
        rows_by_id[index]["text"] for index in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    values = [
        tuple(rows_by_id[index][name] for name in added_cols)
        for index in range(len(EDGE_CASE_TEXTS))
    ]
    return values if len(added_cols) > 1 else [value for (value,) in values]


def in_order(df: DataFrame, column: str) -> list:
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    lowercase_text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    """Group near-duplicates (Jaccard similarity >= 0.8) by comparing all document pairs that share a shingle.

    Return (document ID, shingle count, minimum ID in its group, whether it has that ID) for each document.
    """
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 80 * len(shingle_sets[a] | shingle_sets[b]):
            groups |= dict.fromkeys(merged_group := groups[a] | groups[b], merged_group)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in texts
    ]
