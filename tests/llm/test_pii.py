"""Test PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import re
from random import Random

from tests.llm.texts import runs_python, add_conflicting_columns
from tests.rows import values
from touchmark.llm.pii import find_pii, redact_pii
from touchmark.llm.queries import personal_data


def digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(text)))
    )
    return 12 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_counts_and_offsets_match_reference_regexes_on_fuzzed_text(
    spark, docs_of, tmp_path
):
    rng = Random(0)
    fragments = [
        *" .-+@_()😀é\n",
        "a",
        "b.c",
        "1",
        "25",
        "0255",
        "256",
        "10.0.0.1",
        "4111111111111111",
        "+49 30 1234567",
    ]
    fragments += ["a@b.c", " example "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)
    ] + ["a@b.c_d@e.f", "1.2.3.4.5"]
    docs_of(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = personal_data(spark, tmp_path)
    rows = result_df.collect()
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert all(
        sum(row[column] for row in rows) > 50 for column in range(1, 5)
    ) and not runs_python(result_df)


def test_redaction_validates_checksums_and_requires_context_for_ambiguous_types(
    docs_of,
):
    cases = [
        ("pay 4111 1111 1111 1111 now", "pay [CARD] now"),
        ("pay 4111 1111 1111 1112 now", "pay 4111 1111 1111 1112 now"),
        ("to GB82 WEST 1234 5698 7654 32 ASAP", "to [IBAN] ASAP"),
        ("to GB83WEST12345698765432", "to GB83WEST12345698765432"),
        ("call (555) 010-0199 or +1 555 010 0199", "call [LOCAL_PHONE] or [PHONE]"),
        ("lot 555-010-0199", "lot 555-010-0199"),
        ("SSN: 123-45-6789", "SSN: [SSN]"),
        ("part 123-45-6789", "part 123-45-6789"),
        ('API_KEY = "abcdef0a1b2c3d4e5f6a7b8c9d"', 'API_KEY = "[SECRET]"'),
        (
            "the monkey abcdef0a1b2c3d4e5f6a7b8c9d",
            "the monkey abcdef0a1b2c3d4e5f6a7b8c9d",
        ),
        ("😀 root@10.0.0.1, 10.0.0.2+1 (555) 010-0199", "😀 [EMAIL], [IP][PHONE]"),
    ]
    redacted_df = redact_pii(docs_of(enumerate(text for text, _ in cases)))
    assert values(redacted_df, "doc_id", "text") == list(
        enumerate(text for _, text in cases)
    )
    assert not runs_python(redacted_df)


def test_only_nearby_context_words_affect_score(docs_of):
    texts = [
        "10.0.0.1",
        "Host 10.0.0.1",
        "10.0.0.1 is a version",
        "host" + " " * 50 + "10.0.0.1",
    ]
    pii_df = find_pii(docs_of(enumerate(texts)))
    assert values(pii_df, "doc_id", "pii.score") == [
        (0, [0.75]),
        (1, [1.0]),
        (2, [0.55]),
        (3, [0.75]),
    ]


def test_handles_edge_case_inputs(docs_of):
    docs_df = add_conflicting_columns(
        docs_of([(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c")]), "pii", "start"
    )
    assert values(find_pii(docs_df), "doc_id", "pii.end") == [
        (None, [5]),
        (None, [5]),
        (1, []),
        (2, []),
    ]
    assert values(redact_pii(docs_df), "text", "pii") == [
        (None, "mine"),
        ("", "mine"),
        *[("[EMAIL]", "mine")] * 2,
    ]
    assert find_pii(docs_of([])).collect() == redact_pii(docs_of([])).collect() == []


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(docs_of):
    non_pii_texts = [
        "7" * 500_000,
        "1 " * 300_000,
        "a" * 500_000 + " @ 1",
        "+1" + "-" * 500_000,
        "9" * 50 + ".1.1.1",
    ]
    docs_df = docs_of(
        enumerate([*non_pii_texts, "x@y" + ".z" * 200_000, "é a@b.c " * 30_000])
    )
    assert values(redact_pii(docs_df), "doc_id", "text") == list(
        enumerate([*non_pii_texts, "[EMAIL]", "é [EMAIL] " * 30_000])
    )
