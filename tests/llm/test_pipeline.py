"""Test that each pipeline stage's output feeds the next stage. All documents and PII are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.texts import create_df, prose, add_conflicting_columns
from tests.rows import values
from touchmark.llm.corpus import read_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_QUESTION = prose(500, 30)


@pytest.fixture
def outputs_of(spark, tmp_path):
    """Provide a function that runs the pipeline and returns each stage's output."""

    def run_pipeline(texts: list[tuple], labels: list[tuple]) -> list:
        rows = [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in texts
        ]
        tables = {
            "documents": add_conflicting_columns(
                create_df(spark, rows, DOCUMENTS_SCHEMA),
                "Score",
                "key",
                "leader",
                "original",
                "offset",
            ),
            "labels": create_df(spark, labels, "doc_id bigint, quality int"),
            "benchmark": create_df(
                spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        intermediate_dfs = [
            spark.read.parquet(f"{tmp_path}/out/{name}")
            for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
        ]
        assert all(
            stage_df.schema == read_table(spark, tmp_path, "documents").schema
            for stage_df in intermediate_dfs
        )
        return [*intermediate_dfs, packed_df]

    return run_pipeline


def test_stages_filter_or_redact_bad_documents_and_preserve_clean_ones(outputs_of):
    clean_docs = [(n, prose(n, 100 + 20 * n)) for n in range(40)]
    spam_docs = [(100 + n, "WIN!!! $$$ " * (50 + 9 * n)) for n in range(20)]
    injected_docs = [
        (200, clean_docs[39][1]),
        (201, clean_docs[38][1] + " More."),
        (202, f"{prose(202, 300)} {BENCHMARK_QUESTION}"),
    ]
    injected_docs += [(203, f"{prose(203, 600)} Ask jo@example.org.")]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in clean_docs + spam_docs]
    filtered_df, deduplicated_df, decontaminated_df, redacted_df, packed_df = (
        outputs_of(clean_docs + spam_docs + injected_docs, labels)
    )

    assert values(filtered_df, "doc_id") == [*range(40), 200, 201, 202, 203]
    assert values(deduplicated_df, "doc_id") == [*range(40), 202, 203]
    assert (
        values(decontaminated_df, "doc_id")
        == values(packed_df, "doc_id")
        == [*range(40), 203]
    )
    expected_docs = [*clean_docs, (203, f"{prose(203, 600)} Ask [EMAIL].")]
    assert values(redacted_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_docs
    ]


def test_handles_edge_case_inputs(outputs_of):
    texts = [
        (1, None),
        (2, ""),
        (None, prose(1)),
        (3, prose(3)),
        (3, prose(3)),
        (4, prose(4, 50_000)),
    ]
    filtered_df, deduplicated_df, decontaminated_df, redacted_df, packed_df = (
        outputs_of(texts, [(None, 0), (1, None)])
    )
    assert values(filtered_df, "doc_id") == [None, 1, 2, 3, 3, 4]
    for stage_df in (deduplicated_df, decontaminated_df, redacted_df):
        assert values(stage_df, "doc_id", "text") == [texts[n] for n in (2, 0, 3, 5)]
    assert values(packed_df.filter("piece = 0"), "doc_id") == [None, 1, 3, 4]


def test_handles_empty_input(outputs_of):
    assert all(stage_df.isEmpty() for stage_df in outputs_of([], []))
