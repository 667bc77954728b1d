"""Test SimHash fingerprints and near-duplicate groups against bit-by-bit and all-pairs reference implementations."""

import re
from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import create_df, prose, add_conflicting_columns
from tests.rows import values
from touchmark.llm import simhash
from touchmark.llm.corpus import read_table
from touchmark.llm.queries import near_duplicates
from touchmark.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from touchmark.operators import components


def compute_reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges) -> dict:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return {node: min(group) for node, group in groups.items()}


@pytest.mark.parametrize("start", [0x0123456789ABCDEF, 0xF123456789ABCDEE])
def test_fingerprints_at_hamming_distance_three_share_a_variant(start):
    ball = simhash._HammingBall(3)
    start_variants, start_indices = ball.variants(np.array([start], np.uint64))
    core_variants = set(start_variants[start_indices < ball.core_size].tolist())
    all_variants = set(start_variants.tolist())
    for bits in combinations(range(0, 64, 2), 3):
        variants, indices = ball.variants(
            np.array([start ^ sum(1 << bit for bit in bits)], np.uint64)
        )
        assert all_variants.intersection(
            variants[indices < ball.core_size].tolist()
        ) or core_variants.intersection(variants.tolist())


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_reference(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "VARIANTS_PER_BLOCK", 20_000)
    rng = Random(distance)
    random_walk = [rng.getrandbits(64) for _ in range(12)]
    while len(random_walk) < 400:
        random_walk.append(
            rng.choice(random_walk)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = sorted({value - (1 << 63) for value in random_walk})
    reference_edges = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= distance
    }
    edges = values(
        link_fingerprints(
            create_df(spark, zip(fingerprints), "fingerprint bigint"), distance
        ),
        "a",
        "b",
    )
    assert set(edges) <= reference_edges and len(edges) == len(set(edges))
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(fingerprints, reference_edges)


def test_near_duplicate_groups_match_all_pairs_reference(
    spark, sample, docs_of, tmp_path
):
    texts = values(read_table(spark, sample, "documents"), "doc_id", "text")
    texts += [(10_000 + n, prose(0, 1000 + 10 * n)) for n in range(60)]
    docs_of(texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts
    }
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = compute_reference_components(fingerprints, reference_edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        values(
            near_duplicates(spark, tmp_path), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 3
        for doc_id, component_id in component_ids.items()
    )


def test_plan_size_estimate_stays_bounded_for_near_duplicate_chain(
    docs_of, monkeypatch
):
    # Each synthetic text is its own fingerprint in decimal, at Hamming distance 3 from the previous one.
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, _: F.col(text).cast("bigint")
    )
    groups_df = near_duplicate_groups(docs_of([(n, str(8**n - 1)) for n in range(22)]))
    estimated_bytes = (
        groups_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert estimated_bytes.bit_length() < 256
    assert values(groups_df, "doc_id", "component_id") == [(n, 0) for n in range(22)]


def test_near_duplicate_chain_is_grouped_in_two_passes(docs_of, monkeypatch):
    # Each synthetic text is its own fingerprint in decimal, at Hamming distance 2 from the previous one.
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, _: F.col(text).cast("bigint")
    )
    monkeypatch.setattr(
        components,
        "_representatives",
        representatives_spy := Mock(wraps=components._representatives),
    )
    groups_df = near_duplicate_groups(docs_of([(n, str(4**n - 1)) for n in range(32)]))
    assert values(groups_df, "doc_id", "component_id") == [(n, 0) for n in range(32)]
    assert representatives_spy.call_count == 2


def test_variant_buckets_share_partitions_and_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_PER_BLOCK", 1)
    rng = Random(0)
    pairs = sorted(
        (value, value + 7) for value in (rng.getrandbits(60) << 3 for _ in range(80))
    )
    edges_df = link_fingerprints(
        create_df(
            spark, [(value,) for pair in pairs for value in pair], "fingerprint bigint"
        )
    )
    plan = edges_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange \S*bucket\S*, (\d+)\)", plan) == ["20"]
    assert values(edges_df, "a", "b") == pairs


def test_handles_edge_case_inputs(docs_of, like_a_cluster):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, " \t"),
        (3, "Two É"),
        (3, "Two É"),
        (None, "two\nÉ"),
        (4, "two é"),
        (None, "alone"),
    ]
    rows += [
        (6, long_text),
        (5, long_text + " more"),
        *((n, prose(2)) for n in range(10, 500)),
    ]
    docs_df = add_conflicting_columns(
        docs_of(rows), "key", "leader", "fingerprint", "count", "salt"
    )
    groups = values(
        near_duplicate_groups(docs_df), "doc_id", "component_id", "fingerprint"
    )
    expected = [
        (None, None),
        (None, 3),
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
    ]
    assert [row[:2] for row in groups] == expected + [(n, 10) for n in range(10, 500)]
    assert [row[2] % (1 << 64) for row in groups[2:5]] == [
        0,
        0,
        compute_reference_fingerprint("two É"),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "leader") == [
        (doc_id, "mine") for doc_id in (None, 1, 3, 4, 5, 10)
    ]


def test_handles_empty_input(docs_of):
    assert near_duplicate_groups(docs_of([])).collect() == []
