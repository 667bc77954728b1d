"""Substring deduplication by hashing units of text: lines or paragraphs, and the sentences and passages within them.

Units are normalised and hashed once, and the occurrences of each digest are ranked: first within a batch of documents,
then across the corpus. Only duplicate spans are joined back to their documents. The digest is never a join key, and
even a line shared by a third of the corpus leaves just one row per batch to rank after the shuffle, which limits skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from touchmark.llm.corpus import document_key, or_empty
from touchmark.llm.units import LINE_SEPARATOR, SENTENCE_SEPARATOR, TextUnitSplitter

_OCCURRENCE_SCHEMA = "start int, end int, high bigint, low int, is_repeat boolean"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed": pa.list_(_SPAN_TYPE), "removed_chars": pa.int64()}
)

# Process texts in groups of about this size so that intermediate arrays fit in the CPU cache.
_GROUP_BYTES = 64_000


def _extract_occurrences(
    docs: pa.RecordBatch, splitter: TextUnitSplitter
) -> pa.RecordBatch:
    """Extract the units of a batch's distinct documents. ``is_repeat`` flags units seen earlier in the same batch."""
    row_by_key = {
        key: row
        for row, key in enumerate(
            zip(*(field.to_pylist() for field in docs["key"].flatten()))
        )
    }
    sorted_rows = np.array([row_by_key[key] for key in sorted(row_by_key)])
    texts, parts = docs["text"], []
    group_ids = pc.binary_length(texts).to_numpy()[sorted_rows].cumsum() // _GROUP_BYTES
    for rows in np.split(sorted_rows, np.flatnonzero(np.diff(group_ids)) + 1):
        parts.append(splitter.cut(texts.take(rows).to_pylist()))
        parts[-1]["text"] = rows[parts[-1]["text"]]

    units = np.concatenate(parts)
    order = np.argsort(units["high"], kind="stable")
    is_repeat = np.zeros(len(units), bool)
    is_repeat[order[1:]] = (np.diff(units["high"][order]) == 0) & (
        np.diff(units["low"][order]) == 0
    )
    fields = {name: units[name] for name in ("start", "end", "high", "low")}
    return pa.record_batch(
        {"key": docs["key"].take(units["text"]), **fields, "is_repeat": is_repeat}
    )


def _find_duplicate_spans(docs: DataFrame, splitter: TextUnitSplitter) -> DataFrame:
    """Return the ``spans`` of previously seen units for each document ``key``, as ``[start, end]`` arrays."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_occurrences(batch, splitter) for batch in batches if batch.num_rows
        )

    # Preserve the join key's exact type, including nullability: a cast in the join would shuffle all texts again.
    schema = StructType([docs.schema["key"], *StructType.fromDDL(_OCCURRENCE_SCHEMA)])
    # Known duplicates need no ranking, so spread them across partitions to avoid skew on frequent digests.
    partition_hash = F.when(F.col("is_repeat"), F.xxhash64("key", "start")).otherwise(
        F.col("high")
    )
    digest_window = Window.partitionBy("high", "low").orderBy("key", "start")
    return (
        docs.mapInArrow(split_batches, schema)
        .withColumn("high", partition_hash)
        .withColumn("rank", F.rank().over(digest_window))
        .where(F.col("is_repeat") | (F.col("rank") > 1))
        .groupBy("key")
        .agg(F.collect_set(F.array("start", "end")).alias("spans"))
    )


def _remove_spans(
    text: str, spans: list[list[int]]
) -> tuple[str, list[tuple[int, int]], int]:
    """Return the remaining text, the sorted spans (merged if adjacent or overlapping) and the total length removed."""
    kept_parts, merged, cursor = [], [], 0
    for start, end in sorted(spans):
        if merged and start <= cursor:
            start = merged.pop()[0]
        else:
            kept_parts.append(text[cursor:start])
        cursor = max(cursor, end)
        merged.append((start, cursor))
    remaining_text = "".join(kept_parts) + text[cursor:]
    return remaining_text, merged, len(text) - len(remaining_text)


def remove_duplicate_spans(
    docs: DataFrame,
    units: Sequence[str] = (LINE_SEPARATOR, SENTENCE_SEPARATOR),
    min_chars: int = 25,
    passage_words: int | None = 50,
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence by ``doc_id`` and then offset.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``; other columns are ignored.
        units: Separator regexes, one per unit type. Each type is deduplicated independently.
        min_chars: Minimum normalised length for part of a line to count as a duplicate on its own, since shorter
            fragments recur by chance. Whole lines and paragraphs count at any length if they contain a word.
        passage_words: Duplicate passages of this many words are always detected, regardless of position or
            punctuation. Each is removed as one span, leaving at most two fifths of this many words at either end.
            Duplicates as short as three fifths of this length may also be removed. None matches whole ``units`` only.

    Returns:
        One row per distinct ``doc_id`` and text, with the remaining ``text``, the ``removed`` spans (``start`` and
        exclusive ``end`` in code points of the original, adjacent spans merged) and the total ``removed_chars``.
        Null text is treated as empty, invalid UTF-8 becomes U+FFFD, and long texts are not truncated. Null ids sort
        last, and different texts with the same id are ordered by hash. Empty input yields empty output.
    """
    splitter = TextUnitSplitter(units, min_chars, passage_words)

    def remove_row_spans(text: pa.Scalar, spans: pa.Scalar) -> tuple:
        pairs = (
            spans.values.flatten().to_numpy().reshape(-1, 2).tolist()
            if spans.is_valid
            else []
        )
        return _remove_spans(text.as_py(), pairs)

    @F.arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_row_spans, texts, spans), _DEDUP_RESULT_TYPE, size=len(texts)
        )

    docs = docs.select(
        document_key().alias("key"), F.make_valid_utf8(or_empty("text")).alias("text")
    )
    return (
        docs.dropDuplicates(["key"])
        .join(_find_duplicate_spans(docs, splitter), "key", "left")
        .select("key.doc_id", remove_spans_udf("text", "spans").alias("remainder"))
        .select("doc_id", "remainder.*")
    )
