"""Test that pieces match the tokenizer's token IDs and that each bin is as full as the remaining pieces allow."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import create_df, prose, add_conflicting_columns
from tests.rows import values
from touchmark.llm import tokens
from touchmark.llm.corpus import read_table
from touchmark.llm.packing import assemble_sequences, pack_pieces, plan_bins
from touchmark.llm.queries import packed_documents
from touchmark.llm.tokens import BatchEncoder, tokenize_pieces

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(
    tokenizer_file, monkeypatch, name
):
    path = os.path.join(os.path.dirname(tokenizer_file), name)
    tokenizer = Tokenizer.from_file(path)
    rng = Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301\u030c\x00.,'sJİΣé7😀字",
        "'ll",
        "Word",
        "<|endoftext|>",
    ]
    fragments += [*"!?-:<|>_S", "<|ENDOFTEXT|>"]
    encoder = BatchEncoder(tokenizer.to_str())
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 3000)
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1000)
        ]
        encoded = [
            ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_each_bin_is_maximally_filled_from_remaining_pieces():
    rng = Random(0)
    for _ in range(200):
        remaining = Counter(rng.choices(range(1, 31), k=rng.randrange(11)))
        for combination, num_bins in plan_bins(dict(remaining), 30):
            for _ in range(num_bins):
                pieces = list(remaining.elements())
                subset_sums = {
                    sum(subset)
                    for size in range(len(pieces) + 1)
                    for subset in combinations(pieces, size)
                }
                assert combination <= remaining and sum(combination.elements()) == max(
                    s for s in subset_sums if s <= 30
                )
                remaining -= combination
        assert not remaining


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert (
        sum(num_bins for _, num_bins in plan_bins(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2
    )


def test_sample_is_chunked_exactly_and_packed_near_lower_bound(
    spark, sample, tokenizer_file, like_a_cluster
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in values(
        read_table(spark, sample, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, piece_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    rows = packed_documents(spark, sample).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert (
        count_gapless_sequences(rows, 4096)
        <= ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(docs_of, tokenizer_file):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a b"),
        (3, "a b"),
        (4, "a " * 63),
        (5, prose(1, 30_000)),
    ]
    pieces = tokenize_pieces(
        add_conflicting_columns(docs_of(rows), "ids", "length"), tokenizer_file, 64, 1
    )
    packed = pack_pieces(
        add_conflicting_columns(pieces, "offset", "rank", "row", "place", "origin"), 64
    )
    assert values(pieces.filter("doc_id < 5"), "doc_id", "length") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 64),
    ]
    sequences = assemble_sequences(packed).collect()
    assert len(sequences) == count_gapless_sequences(packed.collect(), 64)
    unpacked_pieces = [
        (
            piece.doc_id,
            piece.piece,
            row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in sequences
        for piece in row.pieces
    ]
    assert Counter(unpacked_pieces) == Counter(values(pieces, "doc_id", "piece", "ids"))


def test_leaves_empty_pieces_unassigned_and_rejects_oversized_pieces(
    spark, docs_of, tokenizer_file
):
    packed = pack_pieces(
        create_df(spark, [(1, 0, None), (2, 0, 0), (3, None, 8)], PIECES_SCHEMA), 8
    )
    assert values(packed, "doc_id", "sequence_id", "offset") == [
        (1, None, None),
        (2, None, None),
        (3, 0, 0),
    ]
    assert (
        pack_pieces(tokenize_pieces(docs_of([]), tokenizer_file, 8, 1), 8).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(create_df(spark, [(1, 0, 9)], PIECES_SCHEMA), 8)
