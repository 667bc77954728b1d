"""Test the Spark SQL expression helpers against their Python equivalents."""

from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.texts import create_df
from touchmark.llm.expressions import gaps_between, running_totals, substrings

SPANS_SCHEMA = "spans array<struct<start: bigint, end: bigint>>"


def test_running_totals_at_and_around_block_boundaries(spark):
    arrays = create_df(
        spark,
        [(list(range(1, n + 1)),) for n in (0, 1, 255, 256, 257, 70_000)],
        "xs array<int>",
    )
    for xs, totals in arrays.select("xs", running_totals(F.col("xs"))).collect():
        assert totals == list(accumulate(xs, initial=0))


def test_substrings_index_by_code_point_and_preserve_byte_order_marks(spark):
    text = "\ufeffa😀\ufeffé z"
    spans = [(0, 2), (2, 3), (3, 7), (5, 5), (4, 1)]
    result_df = create_df(
        spark, [(text, spans)], f"text string, {SPANS_SCHEMA}"
    ).select(substrings(F.col("text"), F.col("spans")))
    assert result_df.first()[0] == [text[start:end] for start, end in spans]


def test_gaps_exclude_nested_and_overlapping_spans(spark):
    spans = create_df(spark, [([(2, 9), (3, 4), (8, 11), (13, 14)],)], SPANS_SCHEMA)
    [gaps] = spans.select(gaps_between(F.col("spans"), F.lit(20))).first()
    assert [tuple(gap) for gap in gaps if gap.start < gap.end] == [
        (0, 2),
        (11, 13),
        (14, 20),
    ]
