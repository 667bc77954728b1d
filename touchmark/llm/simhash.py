"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some bit-flipped variant lies about halfway between them.
Each distinct fingerprint emits its variants within half the radius, the variants are shuffled, and fingerprints that
share a variant are linked. The number of fingerprints per variant is bounded, so there are no hot shuffle keys however
many exact or near duplicates the corpus contains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.corpus import document_key, map_texts, unique_column_name
from touchmark.operators.components import connected_components
from touchmark.operators.skew import salted_join
from touchmark.session import checkpoint

BITS = 64
HASH_SEED = 42

# Number of variants held in memory at once during both generation and matching (about 10 MB).
VARIANTS_PER_BLOCK = 1_000_000

# Maximum buckets processed sequentially per task. Limits overhead, as the scheduler tracks each task and shuffle block.
BUCKETS_PER_TASK = 8


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the full text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than ``shingle_words`` words forms a single
    shingle. Null or blank text has fingerprint 0.
    """

    def compute_simhash(content: str) -> int:
        words = content.encode().lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])

    return map_texts(compute_simhash, text, "bigint")


class _HammingBall:
    """XOR masks that give any two fingerprints within Hamming distance ``radius`` a shared variant.

    Core masks flip up to ``radius // 2`` bits. For an odd radius, one of two fingerprints at the maximum distance needs
    a shell mask, which flips one more bit. Such a pair differs in parity, so only the even-parity one uses the shell.
    A majority of their differing bits fall in the same 32-bit half, so each shell mask only flips bits within one half.
    This finds every pair with a quarter of the variants.
    """

    def __init__(self, radius: int) -> None:
        core = [
            bits
            for size in range(radius // 2 + 1)
            for bits in combinations(range(BITS), size)
        ]
        halves = (range(BITS // 2), range(BITS // 2, BITS)) if radius % 2 else ()
        shell = [
            bits for half in halves for bits in combinations(half, radius // 2 + 1)
        ]
        self.flips = np.array(
            [sum(1 << bit for bit in bits) for bits in core + shell], np.uint64
        )
        self.numbers = np.arange(
            len(self.flips), dtype=np.min_scalar_type(len(self.flips))
        )
        self.core_size = len(core)
        self.mean_size = len(core) + len(shell) // 2

    def variants(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints' variants and the index of the mask that produced each one."""
        has_even_parity = np.bitwise_count(fingerprints) % 2 == 0
        emitted = has_even_parity[:, None] | (self.numbers < self.core_size)
        return (fingerprints[:, None] ^ self.flips)[emitted], np.broadcast_to(
            self.numbers, emitted.shape
        )[emitted]

    def links(self, variants: np.ndarray, mask_indices: np.ndarray) -> np.ndarray:
        """Return distinct edges connecting the fingerprints that share a variant.

        A fingerprint that produces a variant with a core mask is within the radius of all others sharing that variant.
        Linking each to the one nearest the variant therefore gives the same connected components as linking all pairs.
        """
        order = np.argsort(variants)
        equals_next = np.diff(variants[order]) == 0
        collisions = order[
            np.append(equals_next, False) | np.append(False, equals_next)
        ]
        collisions = collisions[
            np.lexsort((mask_indices[collisions], variants[collisions]))
        ]
        fingerprints = variants[collisions] ^ self.flips[mask_indices[collisions]]
        nearest = np.searchsorted(variants[collisions], variants[collisions])
        is_edge = (mask_indices[collisions][nearest] < self.core_size) & (
            fingerprints != fingerprints[nearest]
        )
        return np.unique(
            np.sort(
                np.column_stack([fingerprints, fingerprints[nearest]])[is_edge].view(
                    np.int64
                )
            ),
            axis=0,
        )


def _assign_buckets(variants: np.ndarray, n_buckets: int) -> np.ndarray:
    """Distribute variants evenly across buckets using Fibonacci hashing, since fingerprint bits are biased."""
    mixed = (variants ^ (variants >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (((mixed >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)).astype(
        np.min_scalar_type(n_buckets)
    )


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array, starting a new element at each index in ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges ``(a, b)`` within ``max_distance`` bits that give the same connected components as all such pairs.

    The ``fingerprint`` values must be distinct and are read twice. Each shuffled row holds all of a block's variants
    for one bucket, at ten bytes per variant for the default distance.
    """
    ball = _HammingBall(max_distance)
    block_size = max(VARIANTS_PER_BLOCK // ball.mean_size, 1)
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = max(n_partitions, math.ceil(fingerprints.count() / block_size))
    n_tasks = max(n_partitions, math.ceil(n_buckets / BUCKETS_PER_TASK))

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for offset in range(0, len(values), block_size):
                variants, mask_indices = ball.variants(
                    values[offset : offset + block_size]
                )
                bucket_ids = _assign_buckets(variants, n_buckets)
                order = np.argsort(bucket_ids, kind="stable")
                unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
                packed = [
                    _to_binary_array(column[order], starts)
                    for column in (variants, mask_indices)
                ]
                yield pa.record_batch(
                    [unique_buckets.astype(np.int32), *packed],
                    ["bucket", "variants", "numbers"],
                )

    def find_candidate_pairs(bucket: pa.Table) -> pa.Table:
        variants = np.frombuffer(b"".join(bucket["variants"].to_pylist()), np.uint64)
        mask_indices = np.frombuffer(
            b"".join(bucket["numbers"].to_pylist()), ball.numbers.dtype
        )
        pairs = ball.links(variants, mask_indices)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (
        # Each fingerprint expands into hundreds of variants, so size tasks by their output.
        fingerprints.select("fingerprint")
        .repartition(n_partitions, "fingerprint")
        .mapInArrow(emit_variants, "bucket int, variants binary, numbers binary")
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_candidate_pairs, "a bigint, b bigint")
        .distinct()
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def _find_group_representatives(
    doc_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``leader``, the smallest ``key`` in its connected component."""
    distinct = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    linked = checkpoint(
        components.withColumnRenamed("node", "fingerprint").join(
            distinct, "fingerprint"
        )
    )
    min_keys = linked.groupBy("component").agg(F.min("key").alias("leader"))
    representatives = salted_join(
        linked, min_keys, ["component"], spread_by=["fingerprint"]
    ).select("fingerprint", "leader")
    return distinct.join(representatives, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "key").alias("leader")
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns:
        One row per input row, including duplicates, with ``doc_id``, ``fingerprint`` and ``component_id`` (the
        smallest id in the group, null only if all its ids are null). Null and blank texts have fingerprint 0 and so
        form one group. Long texts are not truncated. Columns other than ``doc_id`` and ``text`` are ignored. Empty
        input yields empty output.
    """
    doc_fingerprints = checkpoint(_fingerprint_documents(docs, shingle_words))
    return salted_join(
        doc_fingerprints,
        _find_group_representatives(doc_fingerprints, max_distance),
        ["fingerprint"],
    ).select("key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``, preserving all columns.

    Null ids sort last, and different texts with the same id are ordered by hash. Remaining ties are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "leader")
    representatives = (
        _find_group_representatives(
            _fingerprint_documents(docs, shingle_words), max_distance
        )
        .select(F.col("leader").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(representatives, key_col, "left_semi")
        .drop(key_col)
    )
