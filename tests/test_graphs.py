"""Tests for basket statistics, PageRank and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tallyhouse.analytics.products import product_copurchase_rank
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.components import component_roots
from tests.compare import get_physical_plan, collect_rows
from tests.shops import line, write_bronze


def random_baskets():
    rng = random.Random(5)
    items = [f"p{i}" for i in range(70)]
    sizes = [1] * 10 + [2] * 25 + [3] * 10 + [9, 9, 25, 40]
    return [rng.sample(items, size) for size in sizes]


def count_cooccurrences(baskets):
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


@pytest.mark.parametrize("tile", [4, 128])
def test_pair_and_neighbour_counts_are_independent_of_tile_size(spark, tile):
    orders = random_baskets()
    rows = [
        (str(order_id), item) for order_id, items in enumerate(orders) for item in items
    ]
    rows += [*rows[::5], (None, "p1"), (None, "p2"), ("0", None)]
    baskets = Baskets(spark.createDataFrame(rows, "o string, p string"), "o", "p", tile)

    pair_counts = count_cooccurrences(orders)
    support = Counter(item for items in orders for item in items)
    repeated_pairs = [
        (a, b, n, support[a], support[b]) for (a, b), n in pair_counts.items() if n > 1
    ]
    neighbour_counts = Counter(item for pair in pair_counts for item in pair)
    assert collect_rows(baskets.repeated_pairs()) == sorted(repeated_pairs)
    assert collect_rows(baskets.neighbour_counts()) == sorted(neighbour_counts.items())


def test_bulk_order_does_not_materialize_all_pairs(spark):
    bulk_df = spark.range(100_000).select(
        lit("bulk").alias("o"), col("id").cast("string")
    )
    small_df = spark.createDataFrame(
        [("x", "1"), ("x", "2"), ("x", "new")], "o string, id string"
    )
    baskets = Baskets(bulk_df.union(small_df), "o", "id")
    assert collect_rows(baskets.repeated_pairs()) == [("1", "2", 2, 2, 2)]
    degree_distribution_df = baskets.neighbour_counts().groupBy("neighbours").count()
    assert collect_rows(degree_distribution_df) == [
        (2, 1),
        (99_999, 99_998),
        (100_000, 2),
    ]


def test_copurchase_scores_are_within_one_percent_of_exact_solution(spark, tmp_path):
    star = [["hub", f"spoke{i}"] for i in range(30)]
    chain = [[f"link{i}", f"link{i + 1}"] for i in range(12)]
    orders = random_baskets() + star + chain + [["link0", "link1"]] * 40 + [["alone"]]
    lines = [
        line(str(n), product_id=item)
        for n, items in enumerate(orders)
        for item in items
    ]
    lines += [
        *lines[::7],
        line(None),
        line("0", product_id=None),
        line("0", "0", "free"),
    ]
    result_df = product_copurchase_rank(
        spark, write_bronze(tmp_path, raw_order_items=lines)
    )

    pair_counts = count_cooccurrences(orders)
    nodes = sorted({item for pair in pair_counts for item in pair})
    weights = np.array(
        [[pair_counts[min(a, b), max(a, b)] for a in nodes] for b in nodes]
    )
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    assert collect_rows(result_df) == [
        (
            node,
            np.count_nonzero(edge_weights),
            edge_weights.sum(),
            pytest.approx(score, rel=0.01),
        )
        for node, edge_weights, score in zip(nodes, weights, scores)
    ]


def test_pagerank_iterations_avoid_string_ids_and_member_broadcasts(
    spark, tmp_path, monkeypatch
):
    def capture_plan_and_write(writer, path):
        if "residual" in writer._df.columns:
            iteration_plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    lines = [line("o1", product_id="a"), line("o1", product_id="b")]
    iteration_plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = product_copurchase_rank(
        spark, write_bronze(tmp_path, raw_order_items=lines)
    )
    assert collect_rows(result_df) == [
        (node, 1, 1, pytest.approx(0.5)) for node in "ab"
    ]
    assert iteration_plans and not any(":string" in plan for plan in iteration_plans)
    assert all(plan.count("SortMergeJoin") >= 2 for plan in iteration_plans)


def test_ranking_is_empty_without_copurchases(spark, tmp_path):
    bronze_dir = write_bronze(
        tmp_path, raw_order_items=[line("o1"), line("o1"), line("o2")]
    )
    assert product_copurchase_rank(spark, bronze_dir).count() == 0


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = [f"c{i:03d}" for i in range(300)]
    random.Random(2).shuffle(chain)
    star = [("s9", f"s{i}") for i in range(9)]
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("z", "x"), ("self", "self")]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, *cycle], "one string, other string"
    )
    components = [chain, [f"s{i}" for i in range(10)], ["x", "y", "z"]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert collect_rows(component_roots(edges_df)) == sorted(expected)
