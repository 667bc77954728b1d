"""Sequence packing using the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is computed from a corpus-wide length histogram, whose
size is bounded by the sequence capacity. Packing is therefore as efficient for a billion pieces as for a thousand,
with no space wasted at partition boundaries. Spark then ranks the pieces by length and maps each rank to a position.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.operators.ordering import add_row_numbers
from touchmark.session import checkpoint


def _find_best_fit_combination(
    lengths: Sequence[int], available_counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the piece counts per length that minimize unused ``capacity``. ``lengths`` must be sorted ascending.

    Solves a subset sum bounded by ``available_counts``: bit s of ``reachable_sums`` is set if a subset of the pieces
    seen so far sums to s. Longer pieces are tried first and the search stops at an exact fit, leaving shorter pieces
    for bins that need them.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        # Binary decomposition: groups of 1, 2, 4, ... pieces can form any count up to their total.
        remaining = min(available_counts[length], capacity // length)
        group_size = 1
        while remaining and not reachable_sums >> capacity:
            count = min(group_size, remaining)
            steps.append((reachable_sums, length, count))
            reachable_sums |= (reachable_sums << length * count) & capacity_mask
            remaining = remaining - count
            group_size = 2 * group_size
        if reachable_sums >> capacity:
            break

    total = reachable_sums.bit_length() - 1
    combination = Counter()
    for previous_sums, length, count in reversed(steps):
        if not previous_sums >> total & 1:
            combination[length] += count
            total -= length * count
    return combination


def _total_length(combination: Mapping[int, int]) -> int:
    return sum(length * count for length, count in combination.items())


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield the best-fit combination of the remaining lengths and its bin count until all pieces are assigned.

    Ties favor a combination containing the longest piece, since long pieces are the hardest to place later.
    Removing pieces cannot produce a better fit, so each combination is reused while enough pieces remain.
    """
    available_counts = +Counter(histogram)
    lengths = sorted(available_counts)
    if lengths and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    best_fill = capacity
    while lengths:
        longest_piece = Counter(lengths[-1:])
        available_counts.subtract(longest_piece)
        combination = longest_piece + _find_best_fit_combination(
            lengths, available_counts, best_fill - lengths[-1]
        )
        available_counts.update(longest_piece)
        if _total_length(combination) < best_fill:
            combination = max(
                combination,
                _find_best_fit_combination(lengths, available_counts, best_fill),
                key=_total_length,
            )
            best_fill = _total_length(combination)
        num_bins = min(
            available_counts[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            available_counts[length] -= num_bins * count
            if not available_counts[length]:
                lengths.remove(length)
        yield combination, num_bins


def _plan_to_runs(plan: Iterator[tuple[Counter[int], int]]) -> np.ndarray:
    """Convert the plan to sorted rows of (length, first sequence, first offset, pieces per sequence, total pieces)."""
    runs, sequence_id = [], 0
    for combination, num_bins in plan:
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            runs.append((length, sequence_id, offset, count, count * num_bins))
            offset += length * count
        sequence_id += num_bins
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces into sequences of at most ``capacity`` tokens, heuristically minimizing the number of sequences.

    Args:
        pieces: DataFrame with ``doc_id``, ``piece`` and ``length`` columns. Other columns are carried through a sort,
            so drop any that are not needed.
        capacity: Maximum number of tokens per sequence. A longer piece raises an error.

    Returns:
        The input rows with ``sequence_id`` and ``offset`` columns, both zero-based and without gaps, overwriting any
        existing columns with those names. Pieces of equal length are assigned in ``doc_id``, ``piece`` order, nulls
        first, and duplicate rows are packed separately. Pieces with a null or non-positive length use no capacity and
        get null in both columns. Empty input produces empty output.
    """
    has_tokens = F.col("length") > 0
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        pieces.filter(has_tokens)
        .groupBy(F.least("length", F.lit(capacity + 1)))
        .count()
        .collect()
    )
    length, first_sequence, first_offset, pieces_per_sequence, run_size = _plan_to_runs(
        plan_bins(histogram, capacity)
    ).T
    first_rank = 1 + np.cumsum(run_size) - run_size

    def assign_positions(ranks: pa.Array) -> pa.Array:
        run_idx = np.searchsorted(first_rank, ranks.to_numpy(), side="right") - 1
        sequence_idx, slot = np.divmod(
            ranks.to_numpy() - first_rank[run_idx], pieces_per_sequence[run_idx]
        )
        columns = [
            first_sequence[run_idx] + sequence_idx,
            first_offset[run_idx] + slot * length[run_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    sort_cols = ["length", "doc_id", "piece"]
    ranked_df = add_row_numbers(
        pieces.filter(has_tokens).select(*sort_cols, F.struct("*").alias("row")),
        sort_cols,
        "rank",
    )
    assigned_df = ranked_df.withColumn(
        "place",
        F.arrow_udf(assign_positions, "sequence_id bigint, offset bigint")("rank"),
    )
    unassigned_df = pieces.filter(~has_tokens | F.isnull("length"))
    return assigned_df.select("row.*", "place.*").unionByName(
        unassigned_df, allowMissingColumns=True
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id``, concatenating their ``ids`` and listing positions in ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(
            F.aggregate(
                sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )
