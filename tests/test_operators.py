"""Test quantile, raster, graph, set similarity and effect operators against brute-force results."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, floor, lit, when

from tests.events import shuffled_rows, task_metrics
from tests.events import shuffled_rows, task_metrics
from tests.rows import make_df, collect_sorted
from tests.settings import configured
from wakeline.operators import similar_sets
from wakeline.operators.components import connected_components
from wakeline.operators.effects import fit_effects
from wakeline.operators.pagerank import pagerank
from wakeline.operators.quantiles import interpolated_quantiles, nearest_quantiles
from wakeline.operators.raster import rasterize, build_scanlines
from wakeline.operators.similar_sets import (
    fold_identical,
    find_overlapping_pairs,
    find_similar_pairs,
)
from wakeline.operators.skew import HotKeys
from wakeline.operators.totals import with_exclusive_prefix_sums


def test_nearest_quantiles_return_observed_values_and_round_half_up(spark):
    values = make_df(spark, "value int", [(1,), (2,), (3,), (4,), (None,)])
    assert collect_sorted(
        nearest_quantiles(values, "value", {"low": 0, "middle": 0.5, "high": 1})
    ) == [(4, 1, 3, 4)]


def test_interpolated_quantiles_match_numpy(spark):
    rng = random.Random(1)
    quantiles = {"a": 0.0, "b": 0.333, "c": 0.5, "d": 0.95, "e": 1.0}
    groups = {
        size: [rng.randrange(-5, 30) for _ in range(size)]
        for size in (1, 2, 3, 20, 501)
    }
    df = make_df(
        spark,
        "size int, minutes int",
        [(size, value) for size, values in groups.items() for value in values],
    )
    for size, count, *actual in interpolated_quantiles(
        df, "minutes", quantiles, ["size"]
    ).collect():
        assert count == size
        assert actual == pytest.approx(
            np.quantile(groups[size], list(quantiles.values()))
        )


def test_rasters_fill_missing_cells_and_ignore_out_of_bounds_cells(spark):
    cells = [
        (0, 0, "#FF0000"),
        (2, 0, "#0000FF"),
        (3, 0, "#000000"),
        (-1, 1, "#000000"),
        (1, 2, "#000000"),
    ]
    df = make_df(spark, "x int, y int, pixel_color string", cells)
    assert collect_sorted(build_scanlines(df, 3, 2, "#FFFFFF")) == [
        (0, 2, "FF0000FFFFFF0000FF"),
        (1, 0, "F" * 18),
    ]
    colors = {
        (x, y): tuple(rgb) for x, y, *rgb in rasterize(df, 3, 2, "#FFFFFF").collect()
    }
    assert colors == {(x, y): (1, 1, 1) for x in range(3) for y in range(2)} | {
        (0, 0): (1, 0, 0),
        (2, 0): (0, 0, 1),
    }


@pytest.mark.parametrize("edges_per_contraction", [1, 25, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, edges_per_contraction
):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(-150, 150), 300)))
    edges += [(2**63 - 1, leaf) for leaf in range(1000, 1100)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ] * 2 + [(5000, 5000)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_sorted(
            connected_components(
                make_df(spark, "a long, b long", edges), edges_per_contraction
            )
        )
        == expected
    )


@pytest.mark.parametrize(("damping", "tolerance"), [(0.85, 1e-12), (0.4, 1e-6)])
def test_pagerank_matches_linear_system_solution(spark, damping, tolerance):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 2), (2, 2, 5), (2, 3, 1), (4, 0, 1)]
    adjacency = np.zeros((6, 6))
    for source, target, weight in edges:
        adjacency[target, source] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(6) - damping * adjacency / adjacency.sum(axis=0),
        np.full(6, (1 - damping) / 6),
    )
    graph = spark.range(6).toDF("node"), make_df(
        spark, "source long, target long, weight long", edges
    )
    ranks = pagerank(*graph, damping, tolerance)
    assert [rank for _, rank in collect_sorted(ranks)] == pytest.approx(
        expected, abs=tolerance
    )


@pytest.fixture(scope="module")
def sets(spark):
    """Build noisy variants of a few template sets, add two exact duplicates, and deduplicate them."""
    rng = random.Random(4)
    items_by_owner = {
        owner: set(rng.sample(range(owner % 6 * 25, owner % 6 * 25 + 30), 21))
        for owner in range(120)
    }
    items_by_owner |= {-1: items_by_owner[7], 500: items_by_owner[7], 501: {1, 2}}
    members = make_df(
        spark,
        "owner long, item int",
        [(owner, item) for owner, items in items_by_owner.items() for item in items],
    )
    return {
        owner: items
        for owner, items in items_by_owner.items()
        if owner not in (7, 500, 501)
    }, fold_identical(members, 3)


def test_identical_sets_deduplicate_to_min_owner(sets):
    representatives, deduplicated = sets
    assert {row.owner: row.leader for row in deduplicated.owners.collect()} == {
        o: o for o in representatives
    } | {7: -1, 500: -1}


@pytest.mark.parametrize("max_uncrowded", [0, 16])
@pytest.mark.parametrize("min_shared", [1, 5, 17])
def test_overlapping_pairs_are_exact(sets, monkeypatch, min_shared, max_uncrowded):
    monkeypatch.setattr(similar_sets, "MAX_UNCROWDED", max_uncrowded)
    monkeypatch.setattr(similar_sets, "OWNERS_PER_BLOCK", 4)
    items_by_owner, deduplicated = sets
    overlaps = [
        (a, b, len(items_by_owner[a] & items_by_owner[b]))
        for a, b in combinations(sorted(items_by_owner), 2)
    ]
    assert collect_sorted(find_overlapping_pairs(deduplicated.members, min_shared)) == [
        pair for pair in overlaps if pair[2] >= min_shared
    ]


def test_items_in_every_set_generate_no_candidate_pairs(spark):
    """Pairing the owners of the four common items would generate five billion candidate pairs."""
    pair_item = col("id") - col("id") % 2
    members = spark.range(100_000).select(
        col("id").alias("owner"),
        explode(array(*map(lit, range(-4, 0)), pair_item)).alias("item"),
        lit(5).alias("size"),
    )
    assert find_overlapping_pairs(members, 5).count() == 50_000


def test_similar_pairs_have_no_false_positives_and_high_recall(sets):
    items_by_owner, deduplicated = sets
    pair_sizes = [
        (
            a,
            b,
            len(items_by_owner[a] & items_by_owner[b]),
            len(items_by_owner[a] | items_by_owner[b]),
        )
        for a, b in combinations(sorted(items_by_owner), 2)
    ]
    expected = {
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pair_sizes
        if 2 * overlap >= union_size
    }
    actual = set(collect_sorted(find_similar_pairs(deduplicated.members, 0.5)))
    assert len(expected) > 500
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_sets_spanning_partitions_are_not_shuffled_once_per_band(spark, tmp_path):
    """Each of 32 partitions holds one item from each of 200 sets. Only the first two sets overlap."""
    owner = col("id") % 200
    position = floor(col("id") / 200)
    item = when(owner == 1, position + 2).otherwise(100 * owner + position)
    members = spark.range(200 * 32, numPartitions=32).withColumns(
        {"owner": owner, "item": item, "size": lit(32)}
    )
    with task_metrics(spark, tmp_path) as tasks:
        assert collect_sorted(find_similar_pairs(members.drop("id"), 0.5)) == [
            (0, 1, 30, 30 / 34)
        ]
    assert sum(shuffled_rows(tasks)) < 15 * members.count()


@pytest.mark.parametrize("kinds", [1, 3])
def test_effects_match_ridge_solution_even_with_constant_factor(spark, kinds):
    rng = random.Random(6)
    rows = [
        (
            i % 5,
            "abc"[i % kinds],
            rng.gauss(0, 2),
            rng.gauss(i % 5, 1),
            float(1 + i % 4),
        )
        for i in range(60)
    ]
    design = np.array(
        [
            [x, *np.eye(5)[place], *np.eye(kinds)["abc".index(kind)]]
            for place, kind, x, _, _ in rows
        ]
    )
    outcomes, weights = np.array([row[3:] for row in rows]).T
    expected = np.linalg.solve(
        design.T * weights @ design + 10 * np.eye(6 + kinds),
        design.T * weights @ outcomes,
    )

    df = make_df(
        spark, "place long, kind string, x double, outcome double, weight double", rows
    )
    effects = fit_effects(df, ["place", "kind"], 10.0, ["x"])
    level_effects = [
        effect
        for factor in ("place", "kind")
        for _, effect in collect_sorted(effects.of(factor))
    ]
    assert [effects.slopes["x"], *level_effects] == pytest.approx(expected, abs=1e-10)


def test_prefix_sums_carry_across_range_partitions(spark):
    rows = [
        (["hot", "hot", None, f"k{step % 7}"][step % 4], step, step % 5)
        for step in range(300)
    ]
    preceding_amounts = {
        row: [other[2] for other in rows if other[0] == row[0] and other[1] > row[1]]
        for row in rows
    }
    df = make_df(spark, "key string, step int, amount int", rows)
    actual = with_exclusive_prefix_sums(
        df, ["key"], [desc("step")], place=lit(1), ahead=col("amount")
    )
    assert set(actual.collect()) == {
        (*row, len(amounts), sum(amounts)) for row, amounts in preceding_amounts.items()
    }


def test_detects_all_hot_keys_relative_to_partition_size(spark):
    """With 1,500 keys of a million rows and 50,000 keys of 20,000 rows, partitions average 625,000 rows."""
    keys = spark.range(51_500).withColumn(
        "rows", when(col("id") < 1500, 1_000_000).otherwise(20_000)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "4000"}):
        hot_keys = HotKeys.find(keys, ["id"], "rows")
        salts = collect_sorted(
            keys.groupBy(hot_keys.matches(), hot_keys.salts(4000)).agg(
                F.count("*"), F.max("id")
            )
        )
    assert salts == [(False, 1, 50_000, 51_499), (True, 3, 1500, 1499)]


@pytest.mark.parametrize("hot_rows", [0, 100_000])
def test_hot_keys_are_counted_exactly_without_shuffling_other_keys(
    spark, tmp_path, hot_rows
):
    keys = spark.range(300_000, numPartitions=4).select(
        when(col("id") >= hot_rows, col("id")).alias("key")
    )
    with task_metrics(spark, tmp_path) as tasks:
        hot_keys = HotKeys.find(keys, ["key"])
    assert list(hot_keys.rows.values()) == ([hot_rows] if hot_rows else [])
    assert sum(shuffled_rows(tasks)) < 10_000
