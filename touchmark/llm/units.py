"""Split texts into normalised units for deduplication: paragraphs, lines, sentences and sliding windows."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# Separator regexes. Each unit includes its trailing separator.
PARAGRAPH_SEPARATOR = r"\n(?:[ \t\r]*\n)+"
LINE_SEPARATOR = r"\n"
SENTENCE_SEPARATOR = r"[.!?\n](?:(?<=\n)|[ \t]+\n?)"

# A unit's text index, span within that text and 96-bit digest. A 64-bit digest would collide in a large corpus.
UNIT_DTYPE = np.dtype(
    [("text", "i4"), ("start", "i4"), ("end", "i4"), ("high", "i8"), ("low", "i4")]
)

_SPACE = ord(" ")
_NEWLINE = ord("\n")
# Variation selectors only affect rendering. Treating them as words would make lines of different emoji compare equal.
_PRESENTATION_SELECTORS = [0xFE0E, 0xFE0F]
# Exclusive upper bound on the code points of letters and digits.
_LETTER_CODE_POINT_LIMIT = 0x34000
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


def _folding() -> np.ndarray:
    """Build a code point lookup table that lowercases Unicode letters, digits and marks and maps the rest to spaces."""
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LNM" else _SPACE
        for char in characters
    )
    table = np.fromiter(folded, np.uint32)
    table[_PRESENTATION_SELECTORS] = _SPACE
    return table


def _split_into_spans(
    pattern: re.Pattern, joined: str, text_offsets: np.ndarray
) -> np.ndarray:
    """Split each of the concatenated texts after every match of ``pattern`` and return the span starts and ends."""
    split_points = []
    for start, next_start in pairwise(text_offsets.tolist()):
        split_points += [
            start,
            *map(re.Match.end, pattern.finditer(joined, start, next_start - 1)),
        ]
    return sliding_window_view(np.array([*split_points, len(joined)]), 2).T


def _are_whole_lines(
    spans: np.ndarray, code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the spans that both start and end after a newline or at a text boundary."""
    is_line_start = np.append(False, code_points == _NEWLINE)
    is_line_start[text_offsets] = True
    return is_line_start[spans].all(axis=0)


def _select_winnowing_windows(
    prefix_sums: np.ndarray, word_to_text: np.ndarray, passage_words: int
) -> np.ndarray:
    """Return ``[start, end)`` word indices of overlapping windows, at least one in each run of ``passage_words`` words.

    Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the window with the minimum hash in each such passage. The
    selection depends only on the passage's content, so it is the same wherever the passage appears.
    ``prefix_sums`` holds the cumulative sum of code points before each word and after the last.
    """
    if len(word_to_text) < passage_words:
        return np.empty((2, 0), int)
    width = passage_words - 2 * passage_words // 5
    hashes = (prefix_sums[width:] - prefix_sums[:-width]) * _GOLDEN_RATIO
    min_hash_offsets = sliding_window_view(hashes, passage_words - width + 1).argmin(
        axis=1
    )
    passage_starts = np.flatnonzero(
        word_to_text[: len(min_hash_offsets)] == word_to_text[passage_words - 1 :]
    )
    window_starts = np.flatnonzero(
        np.bincount(passage_starts + min_hash_offsets[passage_starts])
    )
    return np.array([window_starts, window_starts + width])


class TextUnitSplitter:
    """Splits texts into units: whole lines containing a word, and other spans of at least ``min_chars`` once normalised.

    Normalisation lowercases words and joins them with single spaces. Each regex in ``separators`` defines one unit
    type, and the windows selected from passages of ``passage_words`` words form another. Units of different types
    never share a digest.
    """

    def __init__(
        self, separators: Sequence[str], min_chars: int, passage_words: int | None
    ) -> None:
        if (
            min_chars < 0
            or (passage_words is not None and passage_words < 1)
            or not (separators or passage_words)
        ):
            raise ValueError(
                "min_chars must not be negative, passage_words must be positive, and some unit is needed"
            )
        self._breaks = [re.compile(pattern) for pattern in separators]
        self._min_chars = min_chars
        self._passage_words = passage_words
        self._folding = _folding()

    def cut(self, texts: Sequence[str]) -> np.ndarray:
        """Return all units as a ``UNIT_DTYPE`` array, ordered by unit type, text index and start offset.

        Batching short texts is much faster than splitting them one at a time.
        """
        joined = " ".join(["", *texts, ""])
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        folded = self._folding.take(code_points, mode="clip")
        in_word = folded != _SPACE
        normalised_chars = folded[1:][in_word[1:] | in_word[:-1]]
        # Word start offsets plus a final end offset, in both the concatenated text and its normalised form.
        word_offsets = np.append(
            np.flatnonzero(in_word[1:] > in_word[:-1]) + 1, len(joined)
        )
        normalised_offsets = np.append(
            0, np.flatnonzero(normalised_chars == _SPACE) + 1
        )

        spans_by_type = [
            _split_into_spans(pattern, joined, text_offsets) for pattern in self._breaks
        ]
        if self._passage_words:
            prefix_sums = np.append(np.uint32(0), normalised_chars).cumsum(
                dtype=np.uint32
            )[normalised_offsets]
            word_to_text = np.arange(len(texts)).repeat(
                np.diff(word_offsets.searchsorted(text_offsets))
            )
            spans_by_type.append(
                word_offsets[
                    _select_winnowing_windows(
                        prefix_sums, word_to_text, self._passage_words
                    )
                ]
            )
        spans = np.concatenate(spans_by_type, axis=1)
        unit_types = np.arange(len(spans_by_type)).repeat(
            [type_spans.shape[1] for type_spans in spans_by_type]
        )
        ranges = normalised_offsets[word_offsets.searchsorted(spans)]
        min_chars = np.where(
            _are_whole_lines(spans, code_points, text_offsets), 0, self._min_chars
        )
        long_enough = ranges[1] - ranges[0] > min_chars

        normalised_units = map(
            memoryview(normalised_chars).__getitem__,
            map(slice, *ranges[:, long_enough].tolist()),
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, normalised_units)), "<i8"
        )
        # The unit type cannot be the hash seed: with consecutive seeds, short units like "aab" and "aac" collide.
        high = digests[::2] ^ unit_types[long_enough]
        low = digests[1::2]
        starts, ends = spans[:, long_enough]
        text_idx = text_offsets.searchsorted(starts, side="right") - 1
        starts = starts - text_offsets[text_idx]
        ends = np.minimum(ends, text_offsets[text_idx + 1] - 1) - text_offsets[text_idx]
        return np.rec.fromarrays([text_idx, starts, ends, high, low], UNIT_DTYPE)
