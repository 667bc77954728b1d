"""Tests that sketch estimates match exact results within their documented error bounds."""

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tests.rows import make_conversion, make_attribution_link, values
from touchmark.definitions import load_sql_definition
from touchmark.functions.traffic import USER_KEY
from touchmark.sketches import overlap, users
from touchmark.sources.store import StoredTable
from touchmark.sources.tables import open_tables


@pytest.fixture(params=["large_sample", "hostile"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, num_key_columns: int) -> dict[tuple, tuple]:
    rows = [tuple(row.values()) for row in table.to_pylist()]
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(by_key) == len(rows) > 0
    return by_key


def pair_estimates_with_exact(estimates_df, folder, sql, num_key_columns):
    """Return the (estimated, exact) values for each key, asserting that both results have the same keys."""
    estimated = index_by_key(estimates_df.toArrow(), num_key_columns)
    exact = index_by_key(run_sql(folder, sql), num_key_columns)
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_active_users_are_estimated_from_bounded_size_daily_sketches(
    spark, folder, tmp_path
):
    exact_sql = load_sql_definition("exact_active_users")
    estimates_df = users.approx_active_users(spark, folder, tmp_path)
    for (row_count, estimate), (
        exact_row_count,
        exact_users,
    ) in pair_estimates_with_exact(estimates_df, folder, exact_sql, 4):
        assert row_count == exact_row_count and is_close(estimate, exact_users)
    assert all(str(tmp_path) in path for path in estimates_df.inputFiles())
    assert values(
        StoredTable(spark, tmp_path).read(), F.max(F.length("user_sketch"))
    ) < [17_000]


def test_rolling_users_and_payers(spark, folder):
    exact_sql = load_sql_definition("exact_rolling_users")
    for estimated, exact in pair_estimates_with_exact(
        users.approx_rolling_users(spark, folder), folder, exact_sql, 3
    ):
        assert (
            is_close(estimated[0], exact[0])
            and is_close(estimated[1], exact[1])
            and (estimated[1] == 0) == (exact[1] == 0)
        )
        assert estimated[2] == pytest.approx(exact[2], rel=1e-12)


def test_value_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = load_sql_definition("exact_user_values")
    for (n, *quantiles), (sorted_values,) in pair_estimates_with_exact(
        users.approx_user_value_quantiles(spark, folder), folder, exact_sql, 2
    ):
        assert n == len(sorted_values) and quantiles == sorted(quantiles)
        for p, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(floor((p - 0.005) * n), 1)
            max_rank = min(ceil((p + 0.005) * n), n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_detects_all_heavy_hitters_and_excludes_infrequent_users(spark, folder):
    exact_sql = load_sql_definition("exact_user_rows")
    estimated = index_by_key(users.approx_heavy_users(spark, folder).toArrow(), 2)
    exact = index_by_key(run_sql(folder, exact_sql), 2)
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.01 * total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        row_count, exact_total = exact[key]
        assert (
            total == exact_total
            and row_count >= 0.005 * total
            and abs(estimate - row_count) <= 0.005 * total
        )


def test_publisher_overlap(spark, folder):
    exact_sql = load_sql_definition("exact_publisher_overlap")
    for (approx_union, approx_intersection), (
        union,
        intersection,
    ) in pair_estimates_with_exact(
        overlap.approx_publisher_overlap(spark, folder), folder, exact_sql, 3
    ):
        assert (
            0 <= approx_intersection <= approx_union
            and is_close(approx_union, union)
            and is_close(approx_intersection, intersection, scale=union)
        )


def test_sketches_stay_accurate_at_high_cardinality(spark, source_of):
    row = make_conversion()
    tables = open_tables(
        spark, source_of([row], log_attributions=[make_attribution_link(row, 1)])
    )
    n = F.col("n")
    exploded_tables = {
        name: tables[name].withColumn(
            "n", F.explode(F.sequence(F.lit(1), F.lit(300_000)))
        )
        for name in tables
    }
    user_col = (
        F.when(n % 100 == 0, "bot")
        .when(n % 250 == 1, "busy")
        .otherwise(n.cast("string"))
    )
    source = {
        "log_conversions": exploded_tables["log_conversions"]
        .repartition(6)
        .withColumn(USER_KEY, user_col),
        "log_attributions": exploded_tables["log_attributions"]
        .repartition(6)
        .withColumns(
            {
                "publisher_id": F.ceil(n / 150_000),
                "conversion_id": (n % 200_000).cast("bigint"),
            }
        ),
    }
    assert values(users.approx_heavy_users(spark, source), USER_KEY) == ["bot"]
    assert all(
        is_close(estimate, 295_802)
        for estimate in values(users.approx_active_users(spark, source), "approx_users")
    )
    [(approx_union, approx_intersection)] = values(
        overlap.approx_publisher_overlap(spark, source), "approx_either", "approx_both"
    )
    assert is_close(approx_union, 200_000) and is_close(
        approx_intersection, 100_000, scale=200_000
    )
