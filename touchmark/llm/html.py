"""Main-text extraction by tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

The text blocks of an article share a root-to-leaf tag path with a high amount of text and punctuation. These counts
are aggregated per path and combined into one score. Scores are smoothed over the path tree, so that headings, lists
and tables inherit the score of the surrounding text, and paths close to the highest score are classified as content.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from touchmark.llm.corpus import map_texts

# HTML tags grouped by how their text is handled. All other tags start a new block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset(["", "html", "body", "div", "main", "article", "center"])

# Open elements that each start tag closes implicitly. Any new block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Tags and class, id or role keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset(["header", "head"])
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises when parsing integers with thousands of digits, which are not valid code points anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_PUNCTUATION = ".,;:!?。，、；：！？،।"

# Fraction of a score that propagates from a layout container to its parent.
_DAMPING = 0.2
# Weight of paths outside the article container, when the markup or headline identifies one.
_OUTSIDE_WEIGHT = 0.02
# Minimum body text alongside the headline for a container without article markup to count as the article.
_MIN_ARTICLE_CHARS = 150


@dataclass(eq=False)
class _TagPath:
    """A root-to-leaf tag path, with aggregate counts for the text blocks at its leaf."""

    parent: _TagPath | None
    tag: str
    words: frozenset[str] = frozenset()
    children: dict[tuple, _TagPath] = field(default_factory=dict)
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    @property
    def is_article(self) -> bool:
        return self.tag in ("article", "main") or not self.words.isdisjoint(
            _ARTICLE_WORDS
        )

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars

    @property
    def fused_ratio(self) -> float:
        """Geometric mean of the path's total and per-block text and punctuation counts. Link text is excluded."""
        return (self.prose * (self.marks + 1) / max(self.blocks, 1)) ** 0.5


class _Page(HTMLParser):
    """Parses a page into ordered (path, text, link character count) blocks and a parent-first list of tag paths."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.paths = [_TagPath(None, "")]
        self.blocks: list[tuple[_TagPath, str, int]] = []
        self._path = self.paths[0]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._skipped_tag, self._skipped_depth = "", 0
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()
        self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped_depth and (
            tag in _INLINE_TAGS or tag == "br" or self._skipped_tag not in _INLINE_TAGS
        ):
            self._skipped_depth += tag == self._skipped_tag
            return
        self._skipped_depth = 0
        attributes = dict(attrs)
        words = (
            _extract_name_words(tag, attributes)
            if attrs and tag not in ("html", "body")
            else frozenset()
        )
        if tag in _NON_CONTENT_TAGS or (
            tag in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and self._is_inline_furniture(words)
        ):
            self._skipped_tag, self._skipped_depth = tag, 1
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
        else:
            self._end_block()
            if tag not in _VOID_TAGS:
                self._enter(tag, words, attributes.get("class"))

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_depth and tag == self._skipped_tag:
            self._skipped_depth -= 1
        elif self._skipped_depth and self._skipped_tag not in _INLINE_TAGS:
            return
        elif tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS:
            self._skipped_depth = 0
            self._end_block()
            while self._open[tag] and self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skipped_depth:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def _is_inline_furniture(self, words: frozenset[str]) -> bool:
        # Ignore boilerplate keywords inside <pre>: syntax highlighters emit spans with the class "comment".
        return "hidden" in words or not (
            self._open["pre"] or words.isdisjoint(_BOILERPLATE_WORDS)
        )

    def _enter(self, tag: str, words: frozenset[str], classes: str | None) -> None:
        while self._path.tag == "p" or self._path.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._leave()
        # Key layout containers by class, falling back to their position.
        parent = self._path
        child_key = (
            tag,
            words,
            (
                (classes or len(parent.children))
                if tag in _LAYOUT_TAGS or tag == "td"
                else None
            ),
        )
        if child_key not in parent.children:
            self.paths.append(_TagPath(parent, tag, words))
            parent.children[child_key] = self.paths[-1]
        self._path = parent.children[child_key]
        self._path.elements += 1
        self._open[tag] += 1

    def _leave(self) -> str:
        closed_path, self._path = self._path, self._path.parent
        self._open[closed_path.tag] -= 1
        return closed_path.tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append((self._path, text, self._link_chars))
            self._path.blocks += 1
            self._path.chars += len(text)
            self._path.link_chars += min(self._link_chars, len(text))
            self._path.marks += sum(map(text.count, _PUNCTUATION))
        self._parts, self._link_chars = [], 0


def _extract_name_words(tag: str, attrs: dict[str, str | None]) -> frozenset[str]:
    """Return the words in an element's class, role, itemprop and id, plus "hidden" if the element is hidden."""
    # Heading and anchor ids repeat the element's text (e.g. "related-work") and do not indicate its role.
    name_attrs = (
        "class",
        "role",
        "itemprop",
        *([] if tag in _HEADING_TAGS or tag in _INLINE_TAGS else ["id"]),
    )
    names = _STATE_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(attr) or "" for attr in name_attrs)
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)} - {"hidden"}
    return frozenset(
        words | {"hidden"} if is_hidden or "hidden" in names.split() else words
    )


def _compute_subtree_sums(
    paths: list[_TagPath], values: dict[_TagPath, float]
) -> Counter[_TagPath]:
    """Sum the values of each path and all of its descendants."""
    totals = Counter(values)
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path]
    return totals


def _remove_boilerplate(paths: list[_TagPath]) -> list[_TagPath]:
    """Filter out paths that pass through a hidden or boilerplate element.

    Headers inside the article are kept because they contain its headline. Wrappers, such as a form around the whole
    page, are also kept if they contain the headline and most of the text.
    """
    subtree_chars = _compute_subtree_sums(
        paths, {path: path.prose for path in paths if path.tag not in _HEADING_TAGS}
    )
    headline_counts = _compute_subtree_sums(
        paths, {path: 1 for path in paths if path.tag in ("h1", "main")}
    )
    in_article = {paths[0]: False}
    for path in paths[1:]:
        if path.parent not in in_article or "hidden" in path.words:
            continue
        is_header = (
            path.tag == "header" or not path.words.isdisjoint(_HEADER_WORDS)
        ) and not in_article[path.parent]
        is_boilerplate = (
            is_header
            or path.tag in _BOILERPLATE_TAGS
            or not path.words.isdisjoint(_BOILERPLATE_WORDS)
        )
        if not is_boilerplate or (
            headline_counts[path]
            and not is_header
            and subtree_chars[path] > subtree_chars[paths[0]] / 2
        ):
            in_article[path] = in_article[path.parent] or path.is_article
    return list(in_article)


def _find_article_container(paths: list[_TagPath]) -> _TagPath | None:
    """Find the article container by its headline, falling back to semantic tags. Return None if there is none."""
    subtree_chars = _compute_subtree_sums(
        paths, {path: path.prose for path in paths if path.tag not in _HEADING_TAGS}
    )
    container_by_path: dict[_TagPath, _TagPath | None] = {paths[0]: None}
    for path in paths[1:]:
        min_chars = (
            1
            if path.tag in ("article", "main")
            else min(_MIN_ARTICLE_CHARS, subtree_chars[paths[0]] / 2)
        )
        has_enough_text = subtree_chars[path] >= min_chars
        is_container = (
            has_enough_text
            and path.tag not in ("html", "body", "header")
            and path.words.isdisjoint(_HEADER_WORDS)
        )
        container_by_path[path] = (
            path
            if is_container and subtree_chars[path]
            else container_by_path[path.parent]
        )
    headline_containers = [
        container_by_path[path]
        for path in paths
        if path.tag == "h1" and container_by_path[path]
    ]
    semantic_containers = [
        path
        for path in paths
        if path.tag in ("article", "main") and subtree_chars[path]
    ]
    return max(
        headline_containers or semantic_containers, key=subtree_chars.get, default=None
    )


def _smoothed_scores(paths: list[_TagPath]) -> dict[_TagPath, float]:
    """Score each path by propagating the highest fused ratio within a layout container, damped across containers."""
    article = _find_article_container(paths)
    in_article: dict[_TagPath | None, bool] = {None: False}
    for path in paths:
        in_article[path] = path is article or in_article[path.parent]

    def get_edge_weight(path: _TagPath) -> float:
        is_container = path.tag in _LAYOUT_TAGS or (
            path.tag == "td" and bool(path.children)
        )
        is_paragraph = (
            not path.children
            and path.blocks <= path.elements
            and (path.elements > 1 or not path.words)
        )
        return (
            _DAMPING
            if path is article
            or (is_container and not is_paragraph and not in_article[path])
            else 1.0
        )

    scores = {
        path: path.fused_ratio
        * (1 if in_article[path] or not article else _OUTSIDE_WEIGHT)
        for path in paths
    }
    for path in reversed(paths[1:]):
        scores[path.parent] = max(
            scores[path.parent], scores[path] * get_edge_weight(path)
        )
    for path in paths[1:]:
        scores[path] = max(scores[path], scores[path.parent] * get_edge_weight(path))
    return scores


def extract_article_text(
    html: str, threshold: float = 0.5, max_link_density: float = 0.6
) -> str:
    """Extract the article text from a single page, one block per line. See ``extract_main_text``."""
    page = _Page(html)
    scores = _smoothed_scores(_remove_boilerplate(page.paths))
    cutoff = threshold * max(scores.values())
    content_blocks, precedes_content = [], False
    for path, text, link_chars in reversed(page.blocks):
        link_density = min(link_chars / len(text), path.link_chars / path.chars)
        if path in scores and (
            path.tag in _HEADING_TAGS or link_density <= max_link_density
        ):
            is_content = scores[path] >= cutoff > 0
            if is_content or (precedes_content and path.tag in _HEADING_TAGS):
                content_blocks.append(text)
            precedes_content = is_content and path.tag not in _HEADING_TAGS
    return "\n".join(reversed(content_blocks))


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, max_link_density: float = 0.6
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, ads, comments and other boilerplate.

    Each page is parsed in full. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines in document order. No shuffle is required. Null or empty pages and pages with no article
    produce an empty string, and malformed HTML is parsed leniently. Paths with tied scores are all kept.
    All rows are preserved, including duplicates, and empty input produces empty output. Other columns pass through
    unchanged, including nulls, but an existing ``text`` column is overwritten.

    Args:
        pages: DataFrame with an ``html`` column.
        threshold: Minimum score of a content path, as a fraction of the page's highest smoothed score.
        max_link_density: Maximum fraction of text inside links. A block is treated as navigation, regardless of its
            position, if both the block and its path exceed this value.
    """
    text = map_texts(
        lambda html: extract_article_text(html, threshold, max_link_density),
        "html",
        "string",
    )
    return pages.withColumn("text", text)
