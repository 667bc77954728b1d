"""Tests for CSV export and typed loading. The malformed records are synthetic."""

import csv
import io
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.hostile import EDGE_CASE_NAMES
from tests.rows import make_csv_records, get_data_file_mtimes, values
from touchmark.functions.text import FieldType, split_csv_record, unquote_csv_field
from touchmark.loads.csv_files import (
    conform_types,
    source_csv_headerless,
    source_csv_typed,
)
from touchmark.sources.csv import (
    Field,
    export_csv,
    layout_from_schema,
    read_csv,
    resolve_layout,
)
from touchmark.sources.store import StoredTable

LAYOUT = [
    Field("n", FieldType.INTEGER),
    Field("name", FieldType.TEXT),
    Field("note", FieldType.TEXT),
]


def random_texts(count: int) -> list[str]:
    rng = Random(0)
    return [
        "".join(rng.choices(' a,"\\\n\r#é', k=rng.randrange(5))) for _ in range(count)
    ]


def test_record_parsing_round_trips_python_csv_writer_output(spark):
    def to_csv_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    texts = random_texts(900)
    rows = [texts[start : start + 1 + start % 4] for start in range(0, 900, 3)] + [
        ['"' * 50_000, "x" * 50_000]
    ]
    records_df = spark.createDataFrame(
        [(to_csv_record(fields),) for fields in rows], "record string"
    )
    parsed_df = records_df.select(
        F.transform(split_csv_record(F.col("record")), unquote_csv_field)
    )
    assert [fields for (fields,) in parsed_df.collect()] == rows


def test_export_round_trips_through_read_csv_and_python_csv_reader(spark, tmp_path):
    texts = [*EDGE_CASE_NAMES, *random_texts(300)]
    timestamp = datetime(2015, 10, 18, 0, 30, 0, 123456)
    rows = [
        (text, 2**63 - 1 - n, 1e-7 * n, n % 2 == 0, date(2015, 1, 2), timestamp)
        for n, text in enumerate(texts)
    ]
    rows.append(("only text", None, None, None, None, None))
    df = spark.createDataFrame(
        rows, "t string, n bigint, x double, b boolean, d date, m timestamp_ntz"
    )
    export_csv(df.limit(1), tmp_path)
    export_path = export_csv(df, tmp_path)

    loaded_df = read_csv(spark, str(tmp_path / "csv"), layout_from_schema(df.schema))
    assert loaded_df.dtypes == df.dtypes
    assert sorted(map(tuple, loaded_df.collect())) == sorted(
        (text or "", *rest) for text, *rest in rows
    )
    csv_reader_texts = []
    for path in get_data_file_mtimes(export_path):
        with open(path, newline="", encoding="utf-8") as file:
            csv_reader_texts += [record["t"] for record in csv.DictReader(file)]
    assert sorted(csv_reader_texts) == sorted(row[0] or "" for row in rows)


def test_header_names_override_layout_and_undeclared_fields_default_to_text():
    assert resolve_layout([LAYOUT[0], None, LAYOUT[1]], ["id", "", "ID", "extra"]) == [
        Field("id", FieldType.INTEGER),
        Field("f2", FieldType.TEXT),
        Field("ID_3", FieldType.TEXT),
        Field("extra", FieldType.TEXT),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_distinguishes_empty_from_missing_fields(
    spark, tmp_path, multi_line, line_end
):
    (tmp_path / "a.csv").write_bytes(
        line_end.join(["1,,", '2,"a,b"', "3", ",00101,x", ""]).encode()
    )
    loaded_df = read_csv(
        spark,
        str(tmp_path),
        [LAYOUT[0], None, LAYOUT[2]],
        header=False,
        multi_line=multi_line,
    )
    assert values(loaded_df, "n", "f2", "note") == [
        (None, "00101", "x"),
        (1, "", ""),
        (2, "a,b", None),
        (3, None, None),
    ]
    assert values(loaded_df, "note") == [None, None, "", "x"]
    assert values(loaded_df, "n") == [None, 1, 2, 3]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("12.50,a,b", "column id expects integer but got: 12.50"),
        ("1,a,b,", "more fields"),
    ],
)
def test_read_csv_raises_on_malformed_record(spark, tmp_path, record, complaint):
    (tmp_path / "a.csv").write_text(f"id,name,note\n1,a,b\n{record}\n")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), LAYOUT).collect()


def test_invalid_value_rejects_entire_file_and_reports_column(
    spark, source_of, tmp_path
):
    header = "id,who.name,note,extra"
    records = make_csv_records("good", [header, "1,a,b,c"], True) + make_csv_records(
        "bad", [header, "2,a", "x,a", "y,a"], True
    )
    loaded_df = source_csv_typed(
        spark, source_of(export_records=records), LAYOUT, tmp_path
    )
    stored_df = StoredTable(spark, tmp_path / "extract").read()
    assert (
        stored_df.columns
        == ["file_name", *header.split(",")]
        == [*loaded_df.columns, "extra"]
    )
    assert list(map(tuple, stored_df.collect())) == [("good", 1, "a", "b", "c")]
    rejected_df = StoredTable(spark, tmp_path / "refused_files").read()
    assert values(
        rejected_df, "file_name", "record_no", "column", "raw_value", "faults"
    ) == [("bad", 3, "id", "x", 2)]


@pytest.mark.parametrize("wider_files", [0, 1, 3])
def test_files_are_validated_independently(spark, source_of, tmp_path, wider_files):
    records = make_csv_records(
        "stray", ["n,name,note", "1,a,b,c"], True
    ) + make_csv_records("short header", ["n", "2,a,b"], True)
    for index in range(wider_files):
        records += make_csv_records(
            f"wide{index}",
            ["id,name,note,x,y" if index else "n,name,note,y,x", "3,a,b,c,d"],
            True,
        )
    loaded_df = source_csv_typed(
        spark, source_of(export_records=records), LAYOUT, tmp_path
    )
    assert (
        loaded_df.columns == ["file_name", "n", "name", "note"]
        and values(loaded_df, "n") == [2] + [3] * wider_files
    )
    assert values(
        StoredTable(spark, tmp_path / "refused_files").read(), "file_name"
    ) == ["stray"]
    if wider_files == 3:
        assert values(StoredTable(spark, tmp_path / "extract").read(), "x") == [
            None,
            "c",
            "c",
            "d",
        ]


def test_second_load_overwrites_extract(spark, source_of, tmp_path):
    for record in ("1", "2"):
        loaded_df = source_csv_headerless(
            spark,
            source_of(export_records=make_csv_records("f", [record])),
            LAYOUT,
            tmp_path,
        )
    assert values(loaded_df, "n") == [2]


def test_invalid_records_are_quarantined_once_and_unchanged(spark, source_of, tmp_path):
    source = source_of(
        export_records=make_csv_records("f", ["1,a,b", '" x",a,b,surplus'])
    )
    errors_df = conform_types(spark, source, LAYOUT, output=tmp_path)
    assert values(errors_df, "field_no", "expected", "raw_value") == [
        (1, "integer", " x"),
        (4, "none", "surplus"),
    ]
    assert values(
        StoredTable(spark, tmp_path / "quarantine").read(), "record_text"
    ) == ['" x",a,b,surplus']
    with pytest.raises(ValueError, match="f, record 2: column n expects integer"):
        conform_types(spark, source, LAYOUT, strict=True)


def test_strict_mode_accepts_valid_files(spark, source_of):
    assert conform_types(
        spark,
        source_of(export_records=make_csv_records("f", ["1"])),
        LAYOUT,
        strict=True,
    ).isEmpty()
