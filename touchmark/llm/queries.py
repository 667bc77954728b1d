"""Queries that run each operator on a full table in a source directory and return auditable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.llm import chat, stages
from touchmark.llm.contamination import find_contamination
from touchmark.llm.corpus import broadcast_if_small, read_table
from touchmark.llm.html import extract_main_text
from touchmark.llm.license_templates import MENTION
from touchmark.llm.licenses import scan_licenses
from touchmark.llm.neighbours import quantize, top_k_inner_products
from touchmark.llm.pii import find_pii
from touchmark.llm.quality import is_held_out, score_quality
from touchmark.llm.repeats import remove_duplicate_spans
from touchmark.llm.simhash import near_duplicate_groups
from touchmark.session import checkpoint

# PII types that each get their own count column.
_BASE_KINDS = ("email", "ip", "card", "phone")


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document's license mentions (the base matches), all matched ``labels`` and highest score."""
    matches = F.col("licenses")
    mentions = F.filter(matches, lambda match: match["score"] == MENTION)
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("bigint").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        _format_labels(mentions).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being good, from a model trained without the ``held_out`` third."""
    scored = score_quality(
        read_table(spark, source, "documents"), stages.training_labels(spark, source)
    )
    predicted = (F.col("score") >= stages.MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the email, IP, card and phone spans."""
    spans = F.col("pii")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return find_pii(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def deduplicated_texts(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines and sentences seen earlier in the corpus, returning each document's text and removed spans."""
    return remove_duplicate_spans(read_table(spark, source, "documents"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return stages.pack_sequences(spark, read_table(spark, source, "documents"), source)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_table(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain ``text`` conversations, then hash the turns parsed from the output and the text under its loss mask.

    Comparing these digests with those of the input verifies that formatting neither dropped nor added content.
    Single-segment conversations are hashed in the task that formats them. SHA-256 is sequential, so multi-segment
    conversations must be collected into one row.
    """
    conversation = F.struct("conv_id").alias("conversation")
    segment_counts = (
        turns.select(conversation, chat.get_segment_index("turn"))
        .distinct()
        .groupBy("conversation")
        .count()
    )
    multi_segment = checkpoint(segment_counts.filter(F.col("count") > 1))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["content"], F.lit("\n")),
    )

    def compute_digest(text_col: str) -> Column:
        is_single_segment = F.isnull("count")
        parts = F.collect_list(
            F.when(
                ~is_single_segment, F.struct(F.isnull("segment"), "segment", text_col)
            )
        )
        joined = F.array_join(F.sort_array(parts)[text_col], "")
        return F.coalesce(
            F.max(F.when(is_single_segment, F.sha2(text_col, 256))), F.sha2(joined, 256)
        )

    return (
        chat.format_conversations(turns.withColumn("parts", chat.text_parts("text")))
        .select(
            "*",
            conversation,
            chat.parse_turns().alias("turns"),
            chat.extract_trained_text().alias("trained"),
        )
        .withColumn("transcript", F.array_join(lines, ""))
        .join(
            broadcast_if_small(multi_segment, multi_segment.count()),
            "conversation",
            "left",
        )
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            compute_digest("transcript").alias("turns_sha256"),
            F.sum(F.length("trained")).alias("loss_chars"),
            compute_digest("trained").alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )


def nearest_embeddings(
    spark: SparkSession,
    source: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Return the exact top ``k`` matches, excluding self, of embeddings whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize("embedding", scale).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    return find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
