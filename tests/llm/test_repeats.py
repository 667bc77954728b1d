"""Test hash-based span deduplication against a single-pass, set-based reference implementation."""

import re
from itertools import product
from random import Random

import pytest

from tests.llm.texts import prose, add_conflicting_columns
from tests.rows import values
from touchmark.llm.corpus import read_table
from touchmark.llm.queries import deduplicated_texts
from touchmark.llm.repeats import remove_duplicate_spans
from touchmark.llm.units import LINE_SEPARATOR, PARAGRAPH_SEPARATOR

LINE = "This line is long enough to count."


def remove_spans(text: str, spans: list) -> str:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


@pytest.mark.parametrize(
    ("pattern", "separator"), [(LINE_SEPARATOR, "\n"), (PARAGRAPH_SEPARATOR, "\n\n")]
)
def test_keeps_first_occurrence_and_reports_offsets_in_original_text(
    docs_of, like_a_cluster, pattern, separator
):
    rng = Random(0)
    unit_pool = [prose(n, rng.randrange(1, 9)) + " 😀" for n in range(60)]
    unit_pool += [unit.upper().replace(" ", ",  ") for unit in unit_pool[:20]]
    units_by_doc = [
        [unit + separator for unit in rng.choices(unit_pool, k=rng.randrange(6))]
        for _ in range(50)
    ]
    seen, expected = set(), []
    for doc_units in units_by_doc:
        expected.append("")
        for unit in doc_units:
            normalized = " ".join(re.findall(r"\w+", unit.lower()))
            expected[-1] += "" if normalized in seen else unit
            seen.add(normalized)

    rows = sorted(
        remove_duplicate_spans(
            docs_of(enumerate(map("".join, units_by_doc))), [pattern]
        ).collect()
    )
    assert [row.text for row in rows] == expected
    for row, original in zip(rows, map("".join, units_by_doc)):
        assert remove_spans(
            original, row.removed
        ) == row.text and row.removed_chars == len(original) - len(row.text)


def test_keeps_short_boilerplate_line_only_in_first_document(docs_of, like_a_cluster):
    # The notice and surrounding text are synthetic.
    layouts = [
        ("{}\n", "All rights reserved.\n", "{}"),
        ("", "ALL RIGHTS RESERVED\r\n", "{}"),
        ("{}\n", "  All rights. Reserved!", ""),
        ("", "All rights reserved.", ""),
    ]
    rows, expected = [], []
    for n, (prefix, notice, suffix) in enumerate(layouts * 15):
        prefix = prefix.format(prose(n, 20))
        suffix = suffix.format(prose(100 + n, 20))
        rows.append((n, prefix + notice + suffix))
        expected.append(
            (n, prefix + suffix, [(len(prefix), len(prefix + notice))])
            if n
            else (*rows[0], [])
        )
    assert (
        sorted(
            remove_duplicate_spans(docs_of(rows))
            .select("doc_id", "text", "removed")
            .collect()
        )
        == expected
    )


def test_deduplicates_single_letter_lines_but_not_wordless_lines_or_short_inline_sentences(
    docs_of,
):
    first = f"Yes. {prose(1, 10)} Yes. {prose(2, 10)} Yes.\n\n---\n❤\ufe0f\n"
    second = f"Yes. {prose(3, 10)} Yes. {prose(4, 10)} Yes.\n\n---\n✔\ufe0f\n"
    result_df = remove_duplicate_spans(
        docs_of([(1, f"{first}Yes.\na\na\n"), (2, f"a\n{second}")])
    )
    assert values(result_df, "doc_id", "text") == [
        (1, f"{first}Yes.\na\n"),
        (2, second),
    ]


def test_keeps_short_lines_that_differ_by_one_letter(docs_of):
    lines = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("abcde", repeat=length)
    ]
    assert values(
        remove_duplicate_spans(docs_of(enumerate(lines))), "doc_id", "text"
    ) == list(enumerate(lines))


def test_removes_inline_duplicate_passages_and_empties_exact_duplicates(docs_of):
    passage = prose(1, 60)
    first = f"Yes. {passage} No."
    second = f"{prose(2)} {passage} {prose(3)}"
    result_df = remove_duplicate_spans(docs_of([(3, first), (2, second), (1, first)]))
    assert values(result_df, "doc_id", "text") == [
        (1, first),
        (2, f"{prose(2)} {prose(3)}"),
        (3, ""),
    ]


def test_detects_unpunctuated_fifty_word_duplicates_and_preserves_surrounding_text(
    docs_of, like_a_cluster
):
    rng = Random(0)

    def make_unpunctuated_text(seed: int, num_words: int) -> str:
        return "".join(
            f"{word}{seed} " for word in re.findall(r"\w+", prose(seed, num_words))
        )

    parts_by_doc = {}
    for n in range(300):
        passage = make_unpunctuated_text(n, 50 + n % 3 * rng.randrange(100))
        for doc_id, variant in (
            (n, passage),
            (1000 + n, passage.upper().replace(" ", "  ")),
        ):
            prefix, suffix = (
                make_unpunctuated_text(seed + doc_id, rng.randrange(80))
                for seed in (2000, 4000)
            )
            parts_by_doc[doc_id] = (prefix, variant, suffix)

    rows = remove_duplicate_spans(
        docs_of((doc_id, "".join(parts)) for doc_id, parts in parts_by_doc.items())
    ).collect()
    assert sorted(row.doc_id for row in rows if row.removed) == list(range(1000, 1300))
    for row in (row for row in rows if row.removed):
        prefix, passage, _ = parts_by_doc[row.doc_id]
        [(start, end)] = [
            (start - len(prefix), end - len(prefix)) for start, end in row.removed
        ]
        assert (
            0 <= start < end <= len(passage) and len(passage[start:end].split()) >= 30
        )
        assert len(passage[:start].split()) <= 20 and len(passage[end:].split()) <= 20


def test_repetitive_text_keeps_first_occurrence(docs_of):
    phrase = "one two three four five six seven "
    docs_df = docs_of([(1, phrase * 500)])
    [text] = values(remove_duplicate_spans(docs_df), "text")
    assert text.startswith(phrase) and len(text.split()) < 50
    assert values(remove_duplicate_spans(docs_df, passage_words=None), "removed") == [
        []
    ]


def test_handles_edge_case_inputs(docs_of):
    rows = [
        (None, LINE),
        (None, "other"),
        (1, None),
        (2, ""),
        (3, LINE),
        (3, LINE),
        (4, f"{LINE}\n" * 30_000 + "end"),
    ]
    result_df = remove_duplicate_spans(
        add_conflicting_columns(docs_of(rows), "key", "firsts", "removed")
    )
    assert values(result_df, "doc_id", "text", "removed") == [
        (None, "", [(0, 34)]),
        (None, "other", []),
        (1, "", []),
        (2, "", []),
        (3, LINE, []),
        (4, "end", [(0, 35 * 30_000)]),
    ]
    assert remove_duplicate_spans(docs_of([])).collect() == []


def test_texts_are_shuffled_only_once(spark, sample, like_a_cluster):
    plan = (
        deduplicated_texts(spark, sample)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert sorted(re.findall(r"Exchange hashpartitioning\(([a-z]+)", plan)) == [
        "high",
        "key",
        "key",
    ]


def test_deduplicated_table_has_no_duplicate_long_lines(spark, sample):
    originals = dict(values(read_table(spark, sample, "documents"), "doc_id", "text"))
    rows = deduplicated_texts(spark, sample).collect()
    lines = [line for row in rows for line in row.text.split("\n") if len(line) > 60]
    assert len(lines) == len(set(lines)) and len(rows) == len(originals)
    assert all(
        remove_spans(originals[row.doc_id], row.removed) == row.text for row in rows
    )
    assert (
        0
        < sum(row.removed_chars for row in rows)
        < sum(map(len, originals.values())) / 3
    )
