"""Load delivered CSV files from their raw records in the ``export_records`` table, and export reports as CSV.

Records are validated and parsed in their existing partitions, so a single large file is processed by many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.defaults import DEFAULT_REPORT_PARAMS
from touchmark.functions.text import FieldType, split_csv_record, unquote_csv_field
from touchmark.params import ReportParams
from touchmark.plans import find_report
from touchmark.session import checkpoint, resolve_output_dir
from touchmark.sources.catalog import publish_table
from touchmark.sources.csv import (
    Field,
    Layout,
    export_csv,
    field_validation_errors,
    layout_from_schema,
    read_csv,
    resolve_layout,
    split_records,
    parse_fields,
)
from touchmark.sources.store import write_extract
from touchmark.sources.tables import Source, open_tables

# The fields of a partner's export file.
EXPORT_LAYOUT = (
    Field("entry_id", FieldType.INTEGER),
    Field("created", FieldType.DATETIME),
    Field("install_date", FieldType.DATE),
    Field("publisher_name", FieldType.TEXT),
    Field("postal_code", FieldType.TEXT),
    Field("events", FieldType.INTEGER),
    Field("revenues", FieldType.DOUBLE),
    Field("is_reengagement", FieldType.BIT),
    Field("note", FieldType.TEXT),
)

# The fifth field is undeclared in headerless files.
HEADERLESS_LAYOUT = (*EXPORT_LAYOUT[:4], None, *EXPORT_LAYOUT[5:])


def _is_header() -> Column:
    return F.col("has_header") & (F.col("record_no") == 1)


def _find_invalid_fields(
    records: DataFrame,
    layout: Sequence[Field],
    first_only: bool = False,
    width: Column | None = None,
) -> DataFrame:
    """Return one row per invalid field, or only the first in each record if ``first_only`` is set."""
    errors = (
        [F.coalesce(*field_validation_errors(layout))]
        if first_only
        else field_validation_errors(layout)
    )
    return (
        split_records(records, "record_text", layout, width)
        .select(*records.columns, F.inline(F.array(*errors)))
        .filter(F.col("field_no").isNotNull())
    )


def _summarize_rejected_files(records: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Return the error count and first error of each invalid file, using the column name from the file's header."""
    column_name = F.coalesce(
        F.nullif(F.get("header", F.col("field_no").cast("int") - 1), F.lit("")),
        "column",
    )
    first_error = F.min(
        F.struct(
            "record_no",
            "field_no",
            column_name.alias("column"),
            "expected",
            "raw_value",
        )
    )
    return (
        _find_invalid_fields(records, layout, width=F.array_size("header"))
        .groupBy("file_name")
        .agg(first_error.alias("first"), F.count("*").alias("faults"))
        .select("file_name", "first.*", "faults")
    )


def _resolve_header_names(
    headers: Sequence[Sequence[str]], width: int
) -> list[str | None]:
    """Return the column name at each position, or None if the headers conflict or do not name it."""
    names_by_position = [
        {header[index] for header in headers if any(header[index : index + 1])}
        for index in range(width)
    ]
    return [names.pop() if len(names) == 1 else None for names in names_by_position]


def _undeclared_columns(
    headers: Sequence[Sequence[str]], layout: Sequence[Field]
) -> dict[str, Column]:
    """Return a string expression for each header column beyond the layout, null for files without that column."""
    indexes_by_name = defaultdict(list)
    for header in headers:
        fields = resolve_layout(
            layout, [None] * len(layout) + header[len(layout) :], taken=["file_name"]
        )
        for index in range(len(layout), len(header)):
            indexes_by_name[fields[index].name].append(
                F.when(F.col("header") == F.lit(header), index)
            )
    fields = split_csv_record(F.col("record_text"))
    return {
        name: unquote_csv_field(F.get(fields, F.coalesce(*index)))
        for name, index in indexes_by_name.items()
    }


def load_files(records: DataFrame, declared_layout: Layout, output: str) -> DataFrame:
    """Overwrite ``output/extract`` with the typed records of all valid files and return the declared columns.

    Each file is validated independently. A field is invalid if it does not match its type, or lies beyond both the
    declared layout and the file's header. A file with any invalid field is rejected entirely and listed in
    ``output/refused_files``. A declared column takes its name from the accepted files' headers if they agree on one.
    Extra columns in those headers are stored as strings.
    """
    header = F.transform(split_csv_record(F.col("record_text")), unquote_csv_field)
    file_headers = checkpoint(
        records.filter(_is_header()).select("file_name", header.alias("header"))
    )
    data_records = records.filter(~_is_header()).join(file_headers, "file_name", "left")
    rejected_files = write_extract(
        _summarize_rejected_files(data_records, resolve_layout(declared_layout)),
        f"{output}/refused_files",
    ).read()

    # Derive the extract's schema from the distinct headers of the accepted files.
    accepted_files = file_headers.join(rejected_files, "file_name", "left_anti")
    headers = sorted(
        row.header for row in accepted_files.select("header").distinct().collect()
    )
    layout = resolve_layout(
        declared_layout,
        _resolve_header_names(headers, len(declared_layout)),
        taken=["file_name"],
    )
    extra_columns = _undeclared_columns(headers, layout)
    accepted_df = data_records.join(rejected_files, "file_name", "left_anti")
    accepted_df = split_records(
        accepted_df, "record_text", layout, F.array_size("header")
    )
    typed_df = parse_fields(
        accepted_df,
        layout,
        ["file_name"],
        [expr.alias(name) for name, expr in extra_columns.items()],
    )
    return write_extract(typed_df, f"{output}/extract").read().drop(*extra_columns)


def source_csv_typed(
    spark: SparkSession,
    source: Source,
    declared_layout: Layout = EXPORT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Load files that have a header, taking column names from the header and assigning types by position."""
    records = open_tables(spark, source)["export_records"].filter("has_header")
    return load_files(
        records, declared_layout, resolve_output_dir(spark, output, "csv_load")
    )


def source_csv_headerless(
    spark: SparkSession,
    source: Source,
    declared_layout: Layout = HEADERLESS_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Load headerless files using the declared column names and types."""
    records = open_tables(spark, source)["export_records"].filter(~F.col("has_header"))
    return load_files(
        records, declared_layout, resolve_output_dir(spark, output, "csv_load")
    )


def conform_types(
    spark: SparkSession,
    source: Source,
    declared_layout: Layout = EXPORT_LAYOUT,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Return every field that would fail a load, and write the affected raw records to ``output/quarantine``.

    With ``strict``, raise a ValueError naming the first invalid field's column after writing the quarantine.
    """
    layout = resolve_layout(declared_layout)
    records = open_tables(spark, source)["export_records"].filter(~_is_header())
    invalid_records = _find_invalid_fields(records, layout, first_only=True).select(
        *records.columns
    )
    quarantine = write_extract(
        invalid_records, f"{resolve_output_dir(spark, output, 'csv_check')}/quarantine"
    )
    errors = _find_invalid_fields(quarantine.read(), layout)
    position_columns = ["file_name", "record_no", "field_no"]
    if strict and (error := errors.orderBy(*position_columns).first()):
        raise ValueError(
            f"{error.file_name}, record {error.record_no}: column {error.column or error.field_no} "
            f"expects {error.expected} but got {error.raw_value!r}"
        )
    return errors.select(*position_columns, "expected", "raw_value")


def report_csv_extract(
    spark: SparkSession,
    source: Source,
    name: str = "lifetime_value",
    params: ReportParams = DEFAULT_REPORT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Export a report to ``output/csv``, read the files back and publish the result as ``<name>_from_csv``.

    The table matches what a consumer of the files sees: the report, with null strings replaced by empty strings.
    """
    report = find_report(name)
    output = resolve_output_dir(spark, output, "csv_report")
    export = export_csv(report(open_tables(spark, source), params), output)
    extract = write_extract(
        read_csv(spark, export, layout_from_schema(report.schema)), f"{output}/extract"
    )
    return publish_table(extract, f"{name}_from_csv")
