"""Detect benchmark contamination with size-partitioned MinHash containment search, using only SQL expressions.

A short item has near-zero Jaccard similarity with a long document that contains it, so their signatures cannot be
compared. Instead, each of an item's MinHash values is looked up among all of a document's shingles, where the match
probability equals the containment. Items are partitioned by size, and each partition uses sketches just long enough
to guarantee no false negatives. Candidates are then verified against the actual shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.llm.corpus import (
    MAX_BROADCAST_ROWS,
    WORD_PATTERN,
    broadcast_if_small,
    document_key,
    or_empty,
    unique_column_name,
)
from touchmark.llm.expressions import bind, indexes
from touchmark.operators.skew import salted_join
from touchmark.session import checkpoint

# Hashes per sketch beyond the number of allowed misses. Chance matches rarely reach this count.
_EXTRA_HASHES = 4


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(or_empty("text")), F.lit(WORD_PATTERN), 0)


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _build_shingles(widths: Sequence[int], combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to every word n-gram of ``text``, for each n in ``widths``."""

    def build_ngrams(words: Column, width: int) -> Column:
        starts = indexes(F.size(words) - (width - 1))
        return F.transform(
            starts, lambda start: combine(*(words[start + i] for i in range(width)))
        )

    return bind(
        _extract_words(),
        lambda words: F.concat(*(build_ngrams(words, width) for width in widths)),
    )


def _shingle_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct ``item`` that has words, with its distinct ``shingles``, their ``width`` and ``size``."""
    width = F.least(F.size("words"), F.lit(shingle_words))
    starts = indexes(F.size("words") - width + 1)
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start + 1, width), " ")
    )
    return (
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .select(
            F.struct("item_id", F.xxhash64("words").alias("text_hash")).alias("item"),
            width.alias("width"),
            F.array_distinct(shingles).alias("shingles"),
        )
        .withColumn("size", F.size("shingles"))
    )


def _build_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``item`` and sketch ``hash``; ``at_least`` is the number of matches a candidate needs.

    Any choice of shingles guarantees no false negatives, so those shared by the fewest items are selected first. This
    stops boilerplate from a question template from making every item a candidate wherever it occurs.
    """

    def get_max_misses(size: Column) -> Column:
        return F.floor(size * (1 - threshold) + 1e-9)

    # Spark hashes an array the same as its elements passed as separate arguments, which is how documents are hashed.
    hashes = items.select(
        "item", "size", F.explode("shingles").alias("shingle")
    ).select("item", "size", F.xxhash64(F.split("shingle", " ")).alias("hash"))
    size_upper_bound = F.pow(2, F.ceil(F.log2("size")))
    sketch_length = F.least("size", get_max_misses(size_upper_bound) + _EXTRA_HASHES)
    hash_counts = hashes.groupBy("hash").count()
    return (
        salted_join(hashes, hash_counts, ["hash"], sizes=hash_counts)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("item").orderBy("count", "hash")),
        )
        .filter(F.col("place") <= sketch_length)
        .select(
            "item",
            "hash",
            (sketch_length - get_max_misses(F.col("size"))).alias("at_least"),
        )
    )


def _join_sketches(
    probes: DataFrame, sketches: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    """Join document hashes to the sketches, broadcasting the sketches if they fit in ``max_broadcast_rows``.

    Otherwise, a bitmap of the sketch hashes (at most that many 64-bit rows) filters out most probes before the shuffle.
    """
    if sketches.count() <= max_broadcast_rows:
        return probes.join(F.broadcast(sketches), "hash")
    word = F.pmod(F.shiftright("hash", 6), F.lit(max(max_broadcast_rows, 1))).alias(
        "word"
    )
    mask = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = sketches.groupBy(word).agg(F.bit_or(mask).alias("bits"))
    filtered = (
        probes.select("*", word)
        .join(F.broadcast(bitmap), "word")
        .filter(F.col("bits").bitwiseAND(mask) != 0)
    )
    return salted_join(checkpoint(filtered.select(*probes.columns)), sketches, ["hash"])


def _find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    max_broadcast_rows: int,
) -> DataFrame:
    """Return verified document ``key`` and ``item`` pairs, with the ``shared`` shingle count and item ``size``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    items = checkpoint(_shingle_benchmark_items(benchmark, shingle_words))
    widths = sorted(items.agg(F.collect_set("width")).first()[0] or [shingle_words])
    docs = docs.select(document_key().alias("key"), "text")

    probes = docs.select(
        "key",
        F.explode(F.array_distinct(_build_shingles(widths, F.xxhash64))).alias("hash"),
    )
    candidates = checkpoint(
        _join_sketches(
            probes, checkpoint(_build_sketches(items, threshold)), max_broadcast_rows
        )
        .groupBy("key", "item", "at_least")
        .count()
        .filter(F.col("count") >= F.col("at_least"))
        .select("key", "item")
    )

    # Scan each document once for the shingles of all its candidates, even if it contains an entire benchmark.
    candidate_shingles = checkpoint(
        salted_join(candidates, items, ["item"]).select(
            "key", "item", "size", F.explode("shingles").alias("shingle")
        )
    )
    candidate_keys = broadcast_if_small(
        candidates.select("key"), candidates.count(), max_broadcast_rows
    )
    matched_shingles = (
        docs.join(candidate_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .join(
            candidate_shingles.groupBy("key").agg(
                F.collect_set("shingle").alias("wanted")
            ),
            "key",
        )
        .select(
            "key",
            F.explode(
                F.array_intersect(_build_shingles(widths, _join_words), "wanted")
            ).alias("shingle"),
        )
    )
    return (
        candidate_shingles.join(matched_shingles, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "size")
        .agg(F.count("*").cast("int").alias("shared"))
        .filter(F.col("shared") / F.col("size") >= threshold)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find all (document, benchmark item) pairs whose shingle containment is at least ``threshold``.

    Words are lowercased sequences of letters and digits. The result is exact, with no false negatives.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. Other columns are ignored.
        benchmark: DataFrame with ``item_id`` and ``text``. Other columns are ignored.
        shingle_words: Number of words per shingle. A shorter item forms a single shingle and must match in full.
        threshold: Minimum fraction (inclusive) of an item's distinct shingles that a document must contain.
        max_broadcast_rows: Maximum number of hashes, shingles or ids to broadcast. Larger inputs use a shuffle join.

    Returns:
        ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio ``containment``. Texts are
        searched in full; those that are null or have no words never match. Duplicate rows in either input count once,
        and null ids are preserved. The result is empty if either input is empty.
    """
    return _find_contained_items(
        docs, benchmark, shingle_words, threshold, max_broadcast_rows
    ).select(
        "key.doc_id",
        "item.item_id",
        F.col("shared").alias("shared_shingles"),
        F.col("size").alias("item_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, preserving all columns, duplicates and nulls in the rest."""
    key_column = unique_column_name(docs, "key")
    pairs = _find_contained_items(
        docs, benchmark, shingle_words, threshold, max_broadcast_rows
    )
    contaminated_keys = checkpoint(
        pairs.select(F.col("key").alias(key_column)).distinct()
    )
    contaminated_keys = broadcast_if_small(
        contaminated_keys, contaminated_keys.count(), max_broadcast_rows
    )
    return (
        docs.withColumn(key_column, document_key())
        .join(contaminated_keys, key_column, "left_anti")
        .drop(key_column)
    )
