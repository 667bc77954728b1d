"""Test the containment search against a brute-force comparison of every document with every benchmark item."""

import re
from random import Random

import pytest

from tests.llm.texts import create_df, prose, runs_python, add_conflicting_columns
from tests.rows import values
from touchmark.llm.contamination import drop_contaminated, find_contamination
from touchmark.llm.corpus import read_table
from touchmark.llm.queries import benchmark_leaks

ITEMS_SCHEMA = "item_id bigint, text string"
PAIR_COLUMNS = ("doc_id", "item_id", "shared_shingles", "item_shingles")


def brute_force_contamination(docs, items, threshold: float = 0.8) -> list[tuple]:
    def build_shingle_sets(rows) -> list[tuple[int, set]]:
        tokenized = [(key, re.findall(r"[^\W_]+", text.lower())) for key, text in rows]
        return [
            (key, set(zip(*(words[i:] for i in range(5))))) for key, words in tokenized
        ]

    items = build_shingle_sets(items)
    pairs = [
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in build_shingle_sets(docs)
        for item_id, item_shingles in items
    ]
    return [pair for pair in pairs if pair[2] / pair[3] >= threshold]


@pytest.mark.parametrize(
    ("threshold", "max_broadcast_rows"),
    [(0.8, 10**6), (0.8, 0), (0.3, 10**6), (1, 10**6)],
)
def test_finds_all_pairs_near_threshold(
    spark, docs_of, like_a_cluster, threshold, max_broadcast_rows
):
    rng = Random(0)
    items = [
        (n, "Which of these is the " * (n % 2) + prose(n, 5 + n * n // 6))
        for n in range(40)
    ]
    docs = []
    for n in range(300):
        words = rng.choice(items)[1].upper().split()
        excerpt = ",\n".join(words[: rng.randint(len(words) * 3 // 4, len(words))])
        docs.append(
            (
                n,
                f"{prose(1000 + n, rng.randrange(200))} {excerpt} {prose(2000 + n, 20)}",
            )
        )
    matches = find_contamination(
        docs_of(docs),
        create_df(spark, items, ITEMS_SCHEMA),
        5,
        threshold,
        max_broadcast_rows,
    )
    assert (
        values(matches, *PAIR_COLUMNS)
        == brute_force_contamination(docs, items, threshold)
        != []
    )


def test_finds_benchmark_leaks_without_python_udfs(spark, sample, monkeypatch):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    docs = values(read_table(spark, sample, "documents"), "doc_id", "text")
    items = values(read_table(spark, sample, "benchmark"), "item_id", "text")
    leaks = benchmark_leaks(spark, sample)
    assert values(leaks, *PAIR_COLUMNS) == brute_force_contamination(docs, items) != []
    assert not any(map(runs_python, [*checkpointed_dfs, leaks]))


def test_handles_edge_case_rows(spark, docs_of):
    item = "one two three four five six seven eight nine"
    items = [(1, item), (1, item), (None, "Short item"), (2, None), (3, "?!")]
    rows = [
        (1, None),
        (2, ""),
        (3, item[:-5]),
        (3, item[:-5]),
        (4, item[:-11]),
        (5, f"{prose(1, 100_000)} {item}"),
    ]
    rows += [(None, "a SHORT, item"), (None, "short of an item")]
    column_names = ("key", "item", "size", "words", "wanted")
    docs = add_conflicting_columns(docs_of(rows), *column_names)
    benchmark = add_conflicting_columns(
        create_df(spark, items, ITEMS_SCHEMA), *column_names
    )
    assert values(find_contamination(docs, benchmark), *PAIR_COLUMNS) == [
        (None, None, 1, 1),
        (3, 1, 4, 5),
        (5, 1, 5, 5),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and values(
        clean_docs, "doc_id", "key"
    ) == [(n, "mine") for n in (None, 1, 2, 4)]


def test_handles_empty_tables(spark, docs_of):
    assert (
        find_contamination(
            docs_of([]), create_df(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert values(
        drop_contaminated(
            docs_of([(1, "a b c d e")]), create_df(spark, [], ITEMS_SCHEMA)
        ),
        "doc_id",
    ) == [1]


def test_document_containing_entire_benchmark_matches_every_item(spark, docs_of):
    items = [(n, prose(n, 30)) for n in range(3000)]
    matches = find_contamination(
        docs_of([(1, " ".join(text for _, text in items))]),
        create_df(spark, items, ITEMS_SCHEMA),
    )
    assert values(matches, "item_id", "containment") == [(n, 1) for n in range(3000)]
