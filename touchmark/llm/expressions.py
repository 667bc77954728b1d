"""SQL expression helpers designed to avoid quadratic cost on long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so running totals are built in blocks of this many values.
_BLOCK_SIZE = 256

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often lambdas in ``body`` reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _prefix_sums_from(offset: Column, values: Column) -> Column:
    initial = F.array(offset).cast("array<bigint>")
    return F.aggregate(
        values,
        initial,
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )


def running_totals(values: Column) -> Column:
    """Return the n + 1 prefix sums of an array of n integers, starting with 0."""

    def split_into_blocks(padded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(padded), F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(padded, start, _BLOCK_SIZE))

    def compute_prefix_sums(blocks: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, zero, lambda acc, x: acc + x)
        )
        return bind(
            _prefix_sums_from(zero, block_sums),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(
                    _prefix_sums_from(offsets[i], block), 1, F.size(block)
                ),
            ),
        )

    return F.flatten(
        bind(
            bind(F.concat(values, F.array(F.lit(0))), split_into_blocks),
            compute_prefix_sums,
        )
    )


def substrings(text: Column, spans: Column) -> Column:
    """Extract a substring of ``text`` for each span (``start`` and exclusive ``end``, in zero-based code points).

    A reversed span yields an empty string. ``substring`` scans UTF-8 text from the beginning on every call, so this
    slices a fixed-width UTF-32 copy instead.
    """

    def extract_span(utf32: Column, s: Column) -> Column:
        span_bytes = F.substring(
            utf32,
            (4 * s["start"] + 1).cast("int"),
            (4 * (s["end"] - s["start"])).cast("int"),
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )


def span(start: Column, end: Column) -> Column:
    """Build a text span struct from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.struct(
        start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps before, between and after n spans, ordered by start.

    Spans may overlap. With starts and ends sorted independently, no span covers the gap from end i - 1 to start i,
    and that gap is reversed if and only if span i starts inside an earlier span.
    """
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.sort_array(spans["end"]))
    starts = F.concat(F.sort_array(spans["start"]), F.array(length.cast("bigint")))
    return F.zip_with(ends, starts, span)
