"""PII detection and redaction using only Spark SQL expressions, with no shuffle.

For each PII type, a regex finds candidate spans, a validator such as a checksum verifies them, and context words raise
or lower their score. Patterns use possessive quantifiers and only match from the start of a character run, so long
runs take linear time and cannot cause a stack overflow in Java's regex engine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.corpus import or_empty
from touchmark.llm.expressions import bind, gaps_between, running_totals, substrings

_SPANS_TYPE = (
    "array<struct<start: bigint, rank: int, end: bigint, kind: string, score: double>>"
)

# Context window size in characters on each side of a span, and the score adjustments for context words.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2

# Context words that suggest a match is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "version",
    "isbn",
    "order",
    "invoice",
    "serial",
    "commit",
    "checksum",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Attributes:
        kind: PII type label assigned to matching spans.
        pattern: Java regex. Must not match the empty string.
        score: Base score of a valid match with no context words nearby.
        context: Lowercase context words that increase confidence in a match.
        confirm: Predicate that validates a matched string. None accepts all matches.
        needs: Cheap prefilter regex found in every text that has a match. Other texts skip the search.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...] = ()
    confirm: Callable[[Column], Column] | None = None
    needs: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_card_number(match: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""), weight_digit
    )
    checksum = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.when(
        F.length(_extract_digits(match)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(match: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map A-Z to 10-35, and check that mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


# Country codes by IBAN length. Matching the exact length avoids capturing the following word.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_PHONE_CONTEXT_WORDS = ("phone", "tel", "call", "mobile", "fax")

# The first five recognizers meet the default threshold in any context; the rest require a positive context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("email", "mail", "contact", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        ("ip", "address", "host", "client"),
        _is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "visa", "mastercard", "credit"),
        _is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        _is_phone_number,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        0.85,
        ("iban", "bank", "account"),
        _is_iban,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?=[0-8])(?<![0-9-])(?!000|666)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        0.3,
        ("token", "key", "apikey", "secret", "password", "bearer"),
        lambda match: match.rlike("[A-Za-z]"),
    ),
)


def _context_word_indicator(context: Column, words: Sequence[str]) -> Column:
    """Return 1 if the context contains any of the words, otherwise 0."""
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    return (
        context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})").cast("int")
        if words
        else F.lit(0)
    )


def _recognize(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a recognizer's leftmost non-overlapping matches, with a null score for those that fail validation.

    Spark has no function that returns the offsets of all matches. Splitting on the same pattern gives the gaps between
    matches, from which both their offsets and their context are derived.
    """

    def build_span(match: Column, before: Column, after: Column, end: Column) -> Column:
        context = F.concat_ws(
            " ",
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(after, F.lit(CONTEXT_CHARS)),
        )
        adjustment = CONTEXT_BONUS * _context_word_indicator(
            context, recognizer.context
        ) - CONTEXT_PENALTY * _context_word_indicator(context, _NEGATIVE_CONTEXT_WORDS)
        score = F.round(
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), recognizer.score + adjustment)),
            6,
        )
        validated_score = (
            F.when(recognizer.confirm(match), score) if recognizer.confirm else score
        )
        return F.struct(
            end - F.length(match),
            F.lit(rank),
            end,
            F.lit(recognizer.kind),
            validated_score,
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        end_offsets = running_totals(
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        )
        return bind(
            end_offsets,
            lambda ends: F.transform(
                matches,
                lambda match, i: build_span(match, gaps[i], gaps[i + 1], ends[i + 1]),
            ),
        )

    spans = bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            bind(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        ),
    )
    return spans.cast(_SPANS_TYPE)


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the validated PII spans scoring at least ``min_score``, sorted by start offset, then recognizer order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` (zero-based code point offsets), and a ``score``. Spans
    of different kinds may overlap. A match that fails validation is dropped, and its substrings are not retried.
    """
    text = or_empty(text)
    spans_by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_prefilter.setdefault(recognizer.needs, []).append(
            _recognize(text, recognizer, rank)
        )

    def concat_non_null(arrays: Sequence[Column]) -> Column:
        return F.flatten(F.filter(F.array(*arrays), lambda spans: spans.isNotNull()))

    candidates = concat_non_null(
        [
            F.when(text.rlike(prefilter), concat_non_null(arrays))
            for prefilter, arrays in spans_by_prefilter.items()
        ]
    )
    sorted_spans = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a placeholder for the first span's kind."""

    def build_placeholder(gap: Column, next_span: Column) -> Column:
        return F.when(
            gap["start"] <= gap["end"],
            F.concat(F.lit("["), F.upper(next_span["kind"]), F.lit("]")),
        )

    def build_redacted_text(gaps: Column) -> Column:
        parts = F.zip_with(
            substrings(text, gaps),
            F.zip_with(gaps, spans, build_placeholder),
            lambda a, b: F.concat_ws("", a, b),
        )
        return F.array_join(parts, "")

    return F.when(
        F.size(spans) > 0,
        bind(gaps_between(spans, F.length(text)), build_redacted_text),
    ).otherwise(text)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii`` column by applying ``find_pii_spans`` to the full ``text`` of each row.

    All rows are preserved, including duplicates, and empty input produces empty output. Null or empty text has no
    spans. Other columns pass through unchanged, including nulls, but an existing ``pii`` column is overwritten.
    """
    return docs.withColumn("pii", find_pii_spans("text", recognizers, min_score))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace the spans that ``find_pii_spans`` detects in the full ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Text without spans, including null
    and empty text, is unchanged, as are all other columns and the row count.
    """
    pii_spans = find_pii_spans("text", recognizers, min_score)
    return docs.withColumn(
        "text", bind(pii_spans, lambda spans: _redact_spans(F.col("text"), spans))
    )
