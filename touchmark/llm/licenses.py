"""License detection by template matching.

Each template is compiled into a word-level position (Glushkov) automaton: one state per template word, with
transitions that skip optional regions and wildcard states for placeholders. A span matches only if all of the
required text appears in order and unchanged, so a license with an inserted "not" is not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from touchmark.llm.corpus import map_texts
from touchmark.llm.license_templates import TEMPLATES, LicenseTemplate

_SCAN_SCHEMA = "n_words bigint, licenses array<struct<start: bigint, end: bigint, label: string, score: double>>"

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
_MARKUP_PATTERN = re.compile(r"\{[^{}\[\]]*\}|[{}\[\]]|[^{}\[\]]+")
_WILDCARD_PATTERN = re.compile(r"\{\w+:(\d+)\}")
_ANY_WORD = None


def _extract_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class TokenAutomaton:
    """An automaton that accepts the word sequences matching one template. State 0 is the initial state."""

    def __init__(self, markup: str) -> None:
        self.edges: list[dict[bytes | None, set[int]]] = [{}]
        self.mandatory: set[bytes] = set()
        end_states, optional_stack = {0}, []
        for token in _MARKUP_PATTERN.findall(markup):
            if token == "[":
                optional_stack.append(end_states)
            elif token == "]" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif token in ("]", "{", "}"):
                raise ValueError(f"unmatched {token!r} in the template {markup!r}")
            elif wildcard := _WILDCARD_PATTERN.fullmatch(token):
                last_states = end_states
                for _ in range(int(wildcard[1])):
                    last_states = self._append(last_states, [_ANY_WORD])
                    end_states = end_states | last_states
            elif token.startswith("{"):
                end_states = set().union(
                    *(
                        self._append(end_states, _extract_words(choice))
                        for choice in token[1:-1].split("|")
                    )
                )
            else:
                end_states = self._append(end_states, _extract_words(token))
                self.mandatory.update(() if optional_stack else _extract_words(token))
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"the template {markup!r} leaves a region open or has no mandatory wording"
            )
        self.accepting = end_states

    def _append(self, end_states: set[int], words: Sequence[bytes | None]) -> set[int]:
        """Append a chain of states reachable from any of ``end_states`` and return the new end states."""
        for word in words:
            for state in end_states:
                self.edges[state].setdefault(word, set()).add(len(self.edges))
            end_states = {len(self.edges)}
            self.edges.append({})
        return end_states

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end of the longest match at each matching start position."""
        initial_edges = self.edges[0]
        for start in (
            i
            for i, word in enumerate(words)
            if word in initial_edges or _ANY_WORD in initial_edges
        ):
            states, position, end = {0}, start, None
            while states and position < len(words):
                symbols = (words[position], _ANY_WORD)
                states = {
                    target
                    for state in states
                    for symbol in symbols
                    for target in self.edges[state].get(symbol, ())
                }
                position += 1
                if not states.isdisjoint(self.accepting):
                    end = position
            if end is not None:
                yield start, end


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find all spans in the ``text`` column that match a license template. No shuffle is required.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Returns:
        All input rows, including duplicates, with ``n_words`` and ``licenses`` columns added. Each match in
        ``licenses`` has a ``start`` and exclusive ``end`` (zero-based word offsets), a ``label`` and a ``score``, and
        matches are sorted by those fields. Matches may overlap. Null or empty text has no words and no matches, and
        long text is not truncated. Existing ``n_words`` and ``licenses`` columns are overwritten; other columns pass
        through unchanged, including nulls. Empty input produces empty output.
    """
    automata = [
        (template.label, template.score, TokenAutomaton(template.markup))
        for template in templates
    ]

    def scan_text(text: str) -> tuple[int, list[tuple]]:
        words = _extract_words(text)
        vocabulary = set(words)
        return len(words), sorted(
            (start, end, label, score)
            for label, score, automaton in automata
            if automaton.mandatory <= vocabulary
            for start, end in automaton.matches(words)
        )

    scan_result = map_texts(scan_text, "text", _SCAN_SCHEMA)
    return docs.withColumns(
        {"n_words": scan_result["n_words"], "licenses": scan_result["licenses"]}
    )
