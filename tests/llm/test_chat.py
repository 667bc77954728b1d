"""Test that formatted conversations round-trip exactly. All turns and attachments are synthetic."""

from hashlib import sha256
from random import Random

from tests.llm.texts import create_df, runs_python, add_conflicting_columns
from tests.rows import values
from touchmark.llm.chat import (
    PART_TYPE,
    format_conversations,
    parse_turns,
    text_parts,
    extract_trained_text,
)
from touchmark.llm.queries import chat_digests

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>"
)


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "text", "text": "😀 <|image|>?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "See"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "image"},
        None,
    ]
    turns = create_df(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        TYPED_TURNS_SCHEMA,
    )
    [row] = format_conversations(turns).collect()
    assert row.text == (
        "<|turn|>user<|content|><|image|>\n😀 <\\|image|>?\n<|audio|></s>"
        "<|turn|>assistant<|content|>See\n<|document|>\n<|image|>\n</s>"
    )
    expected = [
        ("image", "cat.png", 6),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 512),
        ("image", None, 1),
    ]
    assert [
        attachment[:3] for attachment in row.attachments
    ] == expected and row.attachment_tokens == 557
    assert all(
        row.text.startswith(f"<|{attachment.kind}|>", attachment.offset)
        for attachment in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["See", ""]


def test_special_tokens_in_text_and_roles_are_escaped_and_round_trip(spark):
    rng = Random(0)
    fragments = [
        *"<>[]|/\\s\n😀$",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<|turn|>",
        "<|content|>",
        "<\\/s>",
        "INST]",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    rows = [
        (
            n // 6,
            n % 6 * 700,
            rng.choice(["user", "assistant", make_random_text()]),
            make_random_text(),
        )
        for n in range(900)
    ]
    expected = []
    for conv_id in range(150):
        turns = rows[6 * conv_id : 6 * conv_id + 6]
        assistant_text = "".join(
            text for _, _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        expected.append(
            (
                conv_id,
                6,
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    turns = create_df(spark, rows, TURNS_SCHEMA)
    digests = chat_digests(turns)
    assert values(digests, *digests.columns[:5]) == expected and not runs_python(
        digests
    )
    output = "".join(
        values(
            format_conversations(turns.withColumn("parts", text_parts("text"))), "text"
        )
    )
    assert (
        output.count("</s>"),
        output.count("<|"),
        output.count("[INST]"),
        output.count("<s>"),
    ) == (900, 1800, 0, 0)


def test_splits_long_conversation_into_segments(spark):
    turns = create_df(
        spark, [(1, n, "assistant", str(n)) for n in range(5)], TURNS_SCHEMA
    ).withColumn("parts", text_parts("text"))
    segments = format_conversations(turns, segment_turns=2)
    assert values(segments, "segment", extract_trained_text()) == [
        (0, "01"),
        (1, "23"),
        (2, "4"),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "<" + "\\" * 500_000 + "é" * 500_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, "user", "z"),
        (1, 1, None, None),
    ]
    rows.append((None, 0, "assistant", long_text))
    turns = add_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA),
        "segment",
        "parts",
        "turns",
        "placed",
        "count",
    )
    assert values(
        chat_digests(turns), "conv_id", "n_turns", "turns_sha256", "loss_sha256"
    ) == [
        (None, 1, sha256_hex(f"assistant\n{long_text}\n"), sha256_hex(long_text)),
        (1, 5, sha256_hex("user\na\nuser\na\nuser\nb\n\n\nuser\nz\n"), sha256_hex("")),
    ]
    without_parts = format_conversations(
        create_df(spark, [(1, 0, "user", None)], TYPED_TURNS_SCHEMA)
    )
    assert values(without_parts, parse_turns()) == [[("user", "")]]
    assert chat_digests(create_df(spark, [], TURNS_SCHEMA)).collect() == []
