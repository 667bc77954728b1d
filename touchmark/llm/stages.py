"""Pipeline stages that turn a raw corpus into training sequences. Each takes ``(spark, docs, source)``.

``source`` is the directory containing the ``labels`` and ``benchmark`` tables. All stages except packing preserve the
input columns, whatever their names. Empty input yields empty output, and texts are never truncated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.llm.contamination import drop_contaminated
from touchmark.llm.corpus import read_table, unique_column_name
from touchmark.llm.packing import pack_pieces
from touchmark.llm.pii import redact_pii
from touchmark.llm.quality import is_held_out, score_quality
from touchmark.llm.simhash import drop_near_duplicates
from touchmark.llm.tokens import tokenize_pieces

MIN_QUALITY = 0.5
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"


def training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the classifier's training labels, excluding the holdout set used for evaluation."""
    return read_table(spark, source, "labels").filter(~is_held_out())


def keep_good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents with a quality score of at least ``MIN_QUALITY``.

    The score depends only on the text, with null treated as empty, so duplicate rows are kept or dropped together.
    If there are no labels, all rows are kept.
    """
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, training_labels(spark, source), score_col)
        .filter(F.col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id (nulls last) in each group.

    Duplicate rows collapse to one row, as do all null and blank texts.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop rows that contain a benchmark item, including rows with a null id. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, source, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for changed texts. All rows and nulls are preserved."""
    original_col = unique_column_name(docs, "original")
    redacted = redact_pii(docs.withColumn(original_col, F.col("text")))
    if "n_chars" in docs.columns:
        changed = F.col("text") != F.col(original_col)
        redacted = redacted.withColumn(
            "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        )
    return redacted.drop(original_col)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each row, treating null text as empty, and pack the pieces into sequences of ``SEQUENCE_TOKENS``.

    The result is a manifest with a checksum in place of each piece's token ids, which avoids shuffling tokens. Duplicate
    rows and null ids are packed like any other row. The tokenizer defaults to ``TOKENIZER_NAME`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
