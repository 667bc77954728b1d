"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import AddedToken, Tokenizer

from touchmark.llm.corpus import or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

# The encoder's cache is cleared once it exceeds this many words (about 60 MB including token ids).
MAX_KNOWN_WORDS = 1_500_000

_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PIECES_PER_BATCH = 256
_WORDS_PER_CALL = 500

# Matches an ASCII letter or digit followed by ASCII punctuation. Excludes apostrophes, which may begin a contraction.
_BEFORE_PUNCTUATION = r"([A-Za-z0-9])([!-&(-/:;=?])"
_PROBE_TEXT = " One  two,\tTHREE.\n\nIt's 4.5!?"


def _pretokenize(chunks: pa.Array) -> pa.ListArray:
    """Split punctuation from words in whitespace-free chunks and lowercase A-Z to reduce the number of distinct words.

    Case is preserved in chunks that may contain special tokens and in those with combining marks, which compose
    differently with capitals.
    """
    lowered = pc.if_else(
        pc.match_substring_regex(chunks, r"[\pM<]"), chunks, pc.ascii_lower(chunks)
    )
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(lowered, _BEFORE_PUNCTUATION, r"\1 \2")
    )


class BatchEncoder:
    """Encodes batches of texts exactly as the tokenizer would encode each one, without adding special tokens.

    If the tokenizer ignores case and whitespace and splits words from punctuation, a word's token ids are independent
    of context. Each word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        words = _pretokenize(pa.array(probe.split())).flatten().to_pylist()
        self._by_word = np.array_equal(self._ids([probe]), self._ids(words))
        if self._by_word:
            # Words never contain a newline, so a newline token can delimit many words in one tokenizer call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._forget()

    def __del__(self) -> None:
        # Workers are reused across jobs, and Arrow's pool would otherwise retain hundreds of MB of freed buffers.
        self._forget()
        pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _ids(self, texts: Iterable[str]) -> np.ndarray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        if len(self._known_words) > MAX_KNOWN_WORDS:
            self._forget()
        # Dictionary encoding orders values by first appearance, so cached words keep their indices.
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays(
            [self._known_words, words.cast(pa.string())]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        groups = (
            new_words[i : i + _WORDS_PER_CALL].to_numpy(False)
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = self._ids("\n".join(group) + "\n" for group in groups)
        is_separator = ids == self._tokenizer.token_to_id("\n")
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(new_words)))
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                pa.LargeListArray.from_arrays(offsets, ids[~is_separator]),
            ]
        )
        self._known_words = dict_encoded.dictionary
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        words = _pretokenize(chunks)
        ids = self._encode_words(words.flatten())
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(words.offsets), ids.values
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text."""
        if not self._by_word:
            return (self._ids([text.as_py()]) for text in texts)
        chunks = pc.ascii_split_whitespace(texts)
        offsets = chunks.offsets.to_pylist()
        chunks = chunks.flatten().dictionary_encode()
        ids = self._encode_chunks(chunks.dictionary)
        indices = chunks.indices
        return (
            ids.take(indices[start:end]).values.to_numpy()
            for start, end in pairwise(offsets)
        )


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split results longer than ``max_length``, without a shuffle.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``; other columns are ignored.
        tokenizer_file: Path to a ``tokenizers`` JSON file, read on the driver and broadcast to the executors.
        max_length: Number of tokens per piece. A document's last piece may be shorter.
        end_id: The end-of-document token id.

    Returns:
        One row per piece, with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
        and ``ids`` (little-endian uint32). Null or empty text yields the single token ``end_id``. Duplicate rows and
        null ids are tokenized like any other row. Empty input yields empty output.
    """
    # Python workers keep broadcast values between tasks, so the encoder and its word cache are reused.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    end_token = np.array([end_id], TOKEN_ID_DTYPE)

    def generate_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = BatchEncoder(
                worker_state.value["definition"]
            )
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(),
            worker_state.value["encoder"].encode(batch["text"]),
        ):
            ids = np.concatenate([text_ids, end_token])
            for piece_index, start in enumerate(range(0, len(ids), max_length)):
                piece_ids = ids[start : start + max_length]
                yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in generate_pieces(batch))
        while rows := list(islice(pieces, _PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _PIECE_TYPE))

    texts = docs.select(
        docs["doc_id"].cast("bigint"), F.make_valid_utf8(or_empty("text")).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(pa.schema(_PIECE_TYPE)))
