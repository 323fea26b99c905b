"""Test salted joins, ordinals, connected components, quantiles and regressions against plain Python and NumPy."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id

from gridclime.operators import ordering
from gridclime.operators.components import with_component
from gridclime.operators.evaluation import ensure_parallelism
from gridclime.operators.joins import BROADCAST_BYTES, skew_aware_join, fits_broadcast
from gridclime.operators.quantiles import summary_statistics
from gridclime.operators.regression import fit_ridge
from gridclime.plans.explore import QUARTILES
from gridclime.session import create_local_df
from tests.builders import NAN, parse_date, explain_plan, session_settings
from tests.compare import assert_same_rows


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_keys = [1] * 200 + [2] * 3 + [3] * 40 + [4] * 50 + [None] * 30 + [5, 6]
    right_keys = [1] * 2 + [2] * 150 + [3] * 40 + [7] * 50 + [None] * 30 + [5]
    left_df = create_local_df(
        spark,
        [(key, index % 9) for index, key in enumerate(left_keys)],
        "key int, a int",
    )
    right_df = create_local_df(
        spark, [(key, index) for index, key in enumerate(right_keys)], "key int, b int"
    )
    assert_same_rows(
        skew_aware_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("id DIV 3000 AS key", f"id AS n{size}")
        for size in (3_000, 10)
    )
    partition_sizes = (
        skew_aware_join(left_df, right_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_sizes) == 30_000
    assert max(row["count"] for row in partition_sizes) < 10_000


@pytest.mark.usefixtures("no_broadcast")
def test_join_redistributes_duplicate_rows_from_single_partition(spark):
    duplicates_df = spark.range(0, 3_000, 1, 1).selectExpr(
        "id DIV 3000 AS key", "map(1, 2) AS unhashable"
    )
    right_df = spark.range(10).selectExpr("id DIV 10 AS key", "id")
    partition_sizes = (
        skew_aware_join(duplicates_df, right_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_sizes) == 30_000
    assert max(row["count"] for row in partition_sizes) < 6_000


@pytest.mark.usefixtures("no_broadcast")
def test_join_salts_least_frequent_of_many_hot_keys(spark):
    num_keys = 25_000
    left_df = spark.range(12 * num_keys - 1).selectExpr("id DIV 12 AS key")
    right_df = spark.range(12 * num_keys).selectExpr("id DIV 12 AS key")
    key_partitions_df = (
        skew_aware_join(left_df, right_df, ["key"])
        .select("key", spark_partition_id())
        .distinct()
    )
    assert key_partitions_df.where(col("key") == num_keys - 1).count() > 1


@pytest.mark.usefixtures("no_broadcast")
def test_left_join_distributes_null_keys_across_partitions(spark):
    left_df = spark.range(3_000).selectExpr("nullif(id DIV 3000, 0) AS key", "id")
    right_df = spark.range(10).toDF("key")
    partition_sizes = (
        skew_aware_join(left_df, right_df, ["key"], "left")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_sizes) == 3_000
    assert max(row["count"] for row in partition_sizes) < 1_000


def test_join_prevents_auto_broadcast_when_measured_size_exceeds_threshold(spark):
    right_df = spark.range(1).selectExpr("explode(sequence(id, 5000)) AS id")
    with session_settings(spark, {BROADCAST_BYTES: 10_000}):
        assert "Broadcast" not in explain_plan(
            skew_aware_join(spark.range(1_000), right_df, ["id"])
        )


def test_broadcast_join_repartitions_only_when_output_would_be_skewed(spark):
    right_df = spark.range(100).selectExpr("id DIV 100 AS key")
    df = spark.range(0, 640_000, 1, 64 * spark.sparkContext.defaultParallelism)
    balanced_df = df.selectExpr("id % 2 AS key")
    skewed_df = df.selectExpr("id % 2 AS key").coalesce(1)
    assert "RoundRobin" not in explain_plan(
        skew_aware_join(balanced_df, right_df, ["key"], multiplies=True)
    )
    partition_sizes_df = (
        skew_aware_join(skewed_df, right_df, ["key"], multiplies=True)
        .groupBy(spark_partition_id())
        .count()
    )
    max_rows, total_rows = partition_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert (
        total_rows == 32_000_000
        and max_rows <= 2.5 * total_rows / spark.sparkContext.defaultParallelism
    )


def test_fits_broadcast_accounts_for_byte_size_and_exploded_rows(spark):
    with session_settings(spark, {BROADCAST_BYTES: 10_000}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(2).selectExpr("repeat('x', 6000) AS text")
        )
        assert not fits_broadcast(
            spark.range(1).selectExpr("sequence(1, 5000) AS numbers")
        )
        assert not fits_broadcast(
            spark.range(1).selectExpr("explode(sequence(1, 5000))")
        )


def test_ensure_parallelism_repartitions_only_small_inputs(spark):
    assert (
        ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    large_df = spark.range(10**12)
    assert ensure_parallelism(large_df) is large_df


@pytest.fixture
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.usefixtures("many_partitions")
def test_ordinals_are_contiguous_with_skewed_sort_key(spark):
    df = spark.range(0, 3_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 500, nullif(id * 7919 % 1000, 1)) AS key"
    )
    numbered_df = ordering.with_ordinal(df, ["key"], "n")
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: row.n)
    assert [row.n for row in sorted_rows] == list(range(3_000))
    expected_keys = sorted(
        (row.key for row in df.collect()), key=lambda key: -1 if key is None else key
    )
    assert [row.key for row in sorted_rows] == expected_keys
    assert (
        numbered_df.where("key = 500").select(spark_partition_id()).distinct().count()
        > 1
    )
    assert "SinglePartition" not in explain_plan(numbered_df)


@pytest.mark.usefixtures("many_partitions")
def test_ordinals_survive_source_overwrite_and_cache_eviction(spark, tmp_path):
    spark.range(1_000).write.parquet(str(tmp_path / "source"))
    numbered_df = ordering.with_ordinal(
        spark.read.parquet(str(tmp_path / "source")), [desc("id")], "n"
    )
    spark.range(0).write.parquet(str(tmp_path / "source"), "overwrite")
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(numbered_df, [(id, 999 - id) for id in range(1_000)])


@pytest.mark.usefixtures("many_partitions")
def test_running_total(spark):
    totals_df = ordering.with_running_total(
        spark.range(500), [desc("id")], "id", "total"
    )
    assert_same_rows(totals_df, [(id, sum(range(id, 500))) for id in range(500)])


def test_top_per_group_limits_before_the_shuffle(spark):
    top_df = ordering.top_per_group(
        spark.range(1_000).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], 2
    )
    assert_same_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "Partial" in explain_plan(top_df)


def test_consecutive_runs(spark):
    rows = [
        ("a", parse_date(day)) for day in ("2023-12-31", "2024-01-01", "2024-01-03")
    ] + [("b", parse_date("2024-01-02"))]
    assert_same_rows(
        ordering.consecutive_runs(
            create_local_df(spark, rows, "key string, day date"), ["key"], "day"
        ),
        [
            ("a", parse_date("2023-12-31"), parse_date("2024-01-01"), 2),
            ("a", parse_date("2024-01-03"), parse_date("2024-01-03"), 1),
            ("b", parse_date("2024-01-02"), parse_date("2024-01-02"), 1),
        ],
    )


def _find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }


@pytest.mark.parametrize("edges_per_task", [150, 1_000_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(2_000)]
    path_nodes = nodes[:800]
    star_nodes = nodes[800:1_400]
    random_nodes = nodes[1_400:]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((star_nodes[0], node) for node in star_nodes),
    ]
    edges += [
        (rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(350)
    ] + edges[:20]
    labelled_df = with_component(
        create_local_df(spark, [(node,) for node in nodes], "node long"),
        "node",
        create_local_df(spark, [*edges, (None, nodes[0])], "a long, b long"),
        edges_per_task=edges_per_task,
    )
    components = {
        frozenset(row[1])
        for row in labelled_df.groupBy("component").agg(collect_list("node")).collect()
    }
    assert components == _find_connected_components(nodes, edges)
    assert labelled_df.count() == len(nodes)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("size", [1, 2, 4, 4_002, 50_001])
def test_summary_statistics_match_pandas(spark, size):
    rng = np.random.default_rng(size)
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=size),
            "a.third zero": np.where(
                rng.random(size) < 1 / 3, 0.0, rng.exponential(size=size)
            ),
            "two_values": np.arange(size) % 2 * 10.0,
            "sorted": np.arange(size, dtype=float),
            "heavy_tail": np.exp(rng.normal(0, 20, size)) * rng.choice([-1, 1], size),
            "gappy": np.where(rng.random(size) < 0.5, NAN, rng.integers(0, 5, size)),
            "empty": NAN,
        }
    )
    df = create_local_df(
        spark,
        list(pdf.itertuples(index=False)),
        ", ".join(f"`{name}` double" for name in pdf),
    )
    expected = [
        (
            name,
            int(count),
            *(None if np.isnan(value) else float(value) for value in stats),
        )
        for name, count, *stats in pdf.describe().T.itertuples()
    ]
    assert_same_rows(summary_statistics(df, list(pdf), QUARTILES), expected)


def test_ridge_per_group_matches_closed_form_solution(spark):
    rng = np.random.default_rng(3)
    groups = {"many": rng.normal(size=(200, 3)), "single": rng.normal(size=(1, 3))}
    rows = [
        (name, *row) for name, values in groups.items() for row in values.tolist()
    ] + [("many", 9.0, 9.0, None)]
    rows = create_local_df(spark, rows, "name string, u double, v double, y double")
    weights_df = fit_ridge(rows, ["name"], ["u", "v"], "y", 2.0)
    for name, weights in weights_df.collect():
        design = np.column_stack([np.ones(len(groups[name])), groups[name][:, :2]])
        expected = np.linalg.solve(
            design.T @ design + np.diag([0, 2, 2]), design.T @ groups[name][:, 2]
        )
        assert weights == pytest.approx(expected, abs=1e-9)
