"""Test skew-resistant and iterative operators against brute force, with limits low enough to cover every code path."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import make_conversion, values
from touchmark.operators.components import connected_components
from touchmark.operators.filters import build_batch_predicates
from touchmark.operators.itemsets import frequent_itemsets
from touchmark.operators.merges import read_merge_candidates
from touchmark.operators.ordering import add_row_numbers
from touchmark.operators.propagation import propagate
from touchmark.operators.skew import salted_join
from touchmark.operators.windows import (
    cumulative_histogram,
    exact_percentile,
    sliced_running_sums,
)
from touchmark.session import get_shared_dir
from touchmark.sources.files import HadoopDirectory
from touchmark.sources.store import StoredTable
from touchmark.sources.tables import read_conversions


def get_max_partition_size(df) -> int:
    return max(Counter(values(df, F.spark_partition_id())).values())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_and_null_keys(
    spark, like_a_cluster, how
):
    id_col = F.col("id")
    join_key = F.when(id_col % 5 < 2, 7).when(id_col % 5 == 2, id_col)
    skewed_df = spark.range(3000, numPartitions=24).withColumn("key", join_key)
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (12, "c"), (None, "d")], "key bigint, name string"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, rows_per_task=50)
    assert values(joined_df, "id", "key", "name") == values(
        skewed_df.join(lookup_df, "key", how), "id", "key", "name"
    )
    assert get_max_partition_size(joined_df) < 1200


def test_sliced_running_sums_match_sequential_sums(spark, like_a_cluster):
    rng = Random(0)
    rows = [
        (rng.choice([None, 1, 1, 1, 2]), position, rng.randrange(-5, 9))
        for position in range(300)
    ]
    df = spark.createDataFrame(rows, "key int, place int, n int")
    result_df = sliced_running_sums(
        df, ["key"], ["place"], F.floor(F.col("place") / 17), ["n"]
    )
    expected = []
    for key in (None, 1, 2):
        group = [row for row in rows if row[0] == key]
        running_sums = list(accumulate(n for _, _, n in group))
        expected += [
            (position, running_sum, running_sums[-1])
            for (_, position, _), running_sum in zip(group, running_sums)
        ]
    assert values(result_df, "place", "n_cum", "n_total") == sorted(expected)


def test_percentiles_are_exact_at_integer_ranks(spark):
    rows = [("wide", 100_000 * n) for n in range(1, 101)] + [
        ("wide", None),
        ("tied", 3),
        ("tied", 3),
        (None, None),
    ]
    histogram_df = cumulative_histogram(
        spark.createDataFrame(rows, "key string, v bigint"), ["key"], "v"
    )
    percentiles_df = histogram_df.groupBy("key").agg(
        *(exact_percentile("v", p).alias(f"p{p}") for p in (7, 50, 99))
    )
    assert values(percentiles_df, "key", "p7", "p50", "p99") == [
        (None, None, None, None),
        ("tied", 3, 3, 3),
        ("wide", 700_000, 5_000_000, 9_900_000),
    ]


def test_add_row_numbers_splits_duplicate_sort_keys_across_partitions(
    spark, like_a_cluster
):
    id_col = F.col("id")
    skewed_df = spark.range(2000, numPartitions=16).select(
        F.when(id_col % 4 > 0, 1000).otherwise(id_col).alias("v")
    )
    numbered_df = add_row_numbers(skewed_df, ["v"])
    assert values(numbered_df, "row_no", "v") == list(
        enumerate(values(skewed_df, "v"), start=1)
    )
    assert get_max_partition_size(numbered_df) < 750


@pytest.mark.parametrize("edges_per_task", [5, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = Random(0)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(80)] + [
        ("hub", f"spoke{n}") for n in range(60)
    ]
    edges += [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(45)] + [
        ("loop", "loop")
    ] * 2
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected.update(
            dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
        )

    labels = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_task
    ).collect()
    actual = defaultdict(set)
    for node, component in labels:
        actual[component].add(node)
    assert len(labels) == len(expected)
    assert actual == {component: expected[component] for component in actual}


@pytest.mark.parametrize(
    ("kind", "bits", "edges_per_task"), [("bigint", 64, 25), ("int", 32, 10_000)]
)
def test_connected_components_with_integer_ids_span_blocks_and_arrow_batches(
    spark, settings, kind, bits, edges_per_task
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(0)
    groups = [
        [rng.getrandbits(bits) - 2 ** (bits - 1) for _ in range(size)]
        for size in (400, 90, 30, 9, 3, 2)
    ]
    edges = [edge for group in groups for edge in zip(group, group[1:])]
    edges += [tuple(rng.choices(groups[1], k=2)) for _ in range(40)]

    labels = connected_components(
        spark.createDataFrame(edges, f"a {kind}, b {kind}"), edges_per_task
    ).collect()
    actual = defaultdict(list)
    for node, component in labels:
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, groups))
    assert all(component in members for component, members in actual.items())


def test_connected_components_keep_size_estimate_bounded_and_clean_up_temp_tables(
    spark,
):
    chain_df = spark.range(20).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    labels_df = connected_components(chain_df)
    estimated_bytes = (
        labels_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert estimated_bytes.bit_length() <= 20
    assert not any(
        name.startswith("scratch")
        for name in HadoopDirectory(spark, get_shared_dir(spark)).names()
    )
    assert values(labels_df, "node") == list(range(21))
    assert len(set(values(labels_df, "component"))) == 1


@pytest.mark.parametrize(("origin", "conserve"), [(None, True), ("n0", False)])
def test_propagation_with_split_hubs_matches_power_iteration(spark, origin, conserve):
    rng = Random(0)
    graph_sizes = {None: 7, 1: 6, 2: 2}
    edges, expected = [], []
    for key, size in graph_sizes.items():
        matrix = np.zeros((size, size))
        for source in range(size - 1):
            for target in {source + 1, rng.randrange(size)}:
                matrix[target, source] = rng.random() / 2
                edges.append(
                    (key, f"n{source}", f"n{target}", float(matrix[target, source]))
                )
        scores = np.full(size, 1 / size) if origin is None else np.eye(size)[0]
        for _ in range(7):
            scores = matrix @ scores
            scores += conserve * (1 - scores.sum()) / size
        expected += [
            (key, f"n{node}", pytest.approx(scores[node])) for node in range(size)
        ]

    edges_df = spark.createDataFrame(
        edges, "key bigint, source string, target string, weight double"
    )
    assert (
        values(
            propagate(edges_df, "key", 7, origin, edges_per_task=1),
            "key",
            "node",
            "value",
        )
        == expected
    )


@pytest.mark.parametrize("items_per_pass", [3, 10])
def test_frequent_itemsets_match_brute_force_counts(spark, items_per_pass):
    rng = Random(0)
    baskets = [
        (rng.sample("abcdefgh", rng.randrange(7)), rng.randrange(1, 4), n % 2)
        for n in range(60)
    ]
    baskets.append(([f"rare{n}" for n in range(70)], 1, 1))
    user_counts, payer_counts = Counter(), Counter()
    for basket, num_users, num_payers in baskets[:-1]:
        for size in range(1, len(basket) + 1):
            for subset in combinations(sorted(basket), size):
                user_counts[subset] += num_users
                payer_counts[subset] += num_payers
    baskets_df = spark.createDataFrame(
        baskets, "basket array<string>, users bigint, payers bigint"
    )
    itemsets_df = frequent_itemsets(baskets_df, ["users", "payers"], 9, items_per_pass)
    expected = sorted(
        (list(subset), n, payer_counts[subset])
        for subset, n in user_counts.items()
        if n >= 9
    )
    assert values(itemsets_df, "items", "users", "payers") == expected


def test_every_row_is_in_exactly_one_time_batch(spark, source_of):
    timestamps = [None, "2015-10-31 23:59:59.999999", "2015-11-01", "2015-12-01"]
    df = read_conversions(
        spark,
        source_of(
            [
                make_conversion(at=timestamp, log_id=n)
                for n, timestamp in enumerate(timestamps)
            ]
        ),
    )
    predicates = build_batch_predicates("log_created", ["2015-12-01", "2015-11-01"])
    assert [values(df.filter(predicate), "log_id") for predicate in predicates] == [
        [0, 1],
        [2],
        [3],
    ]


@pytest.mark.parametrize(
    ("max_keys", "found"), [(0, [1, 2, 3, 4]), (1, [1, 3, 4]), (3, [1, 3])]
)
def test_merge_candidate_filtering_respects_max_keys(spark, tmp_path, max_keys, found):
    table = StoredTable(spark, tmp_path, partition_by="part")
    table.replace(
        spark.createDataFrame(
            [(None, 1), (None, 2), (8, 3), (8, 4), (9, 5)], "part int, key int"
        )
    )
    batch_df = spark.createDataFrame([(None, 1), (8, 3), (8, 5)], "part int, key int")
    assert (
        values(read_merge_candidates(table, batch_df, "key", max_keys), "key") == found
    )
