"""Export CSV files, and load them with types that are declared by position and never inferred.

The dialect is UTF-8, comma-delimited and double-quoted. Embedded quotes are doubled, backslashes are literal and
null is written as an empty field. On load, an empty field is null except in a text column, where it is an empty
string. Fields missing from a short record are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from touchmark.functions.measures import or_default
from touchmark.functions.text import (
    FieldType,
    requires_validation,
    is_invalid_value,
    parse_text,
    split_csv_record,
    unquote_csv_field,
)
from touchmark.sources.handover import export_rows
from touchmark.sources.store import FileFormat

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV = FileFormat(
    "csv",
    {
        **_DIALECT,
        "header": "true",
        "multiLine": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
)

# The expected type reported for an extra field after the last column.
NO_FIELD = "none"

_FIELD_TYPES = {
    BooleanType: FieldType.BIT,
    IntegralType: FieldType.INTEGER,
    FractionalType: FieldType.DOUBLE,
    DateType: FieldType.DATE,
    TimestampNTZType: FieldType.DATETIME,
}


class Field(NamedTuple):
    """The name and type of a field in a CSV record."""

    name: str
    type: FieldType


# The fields of a file by position. None leaves a position undeclared.
Layout = Sequence[Field | None]


def layout_from_schema(schema: StructType) -> list[Field]:
    """Return the layout for reading back a CSV export with this schema."""

    def get_field_type(data_type: DataType) -> FieldType:
        return next(
            (
                csv_type
                for cls, csv_type in _FIELD_TYPES.items()
                if isinstance(data_type, cls)
            ),
            FieldType.TEXT,
        )

    return [Field(column.name, get_field_type(column.dataType)) for column in schema]


def resolve_layout(
    declared_layout: Layout,
    header: Sequence[str | None] = (),
    taken: Sequence[str] = (),
) -> list[Field]:
    """Resolve the name and type of every position that is declared or in the header.

    Header names override declared names. An undeclared position defaults to text and, if unnamed, to the name
    ``f<position>``. Duplicate names and names in ``taken`` are suffixed with their position.
    """
    fields = []
    used_names = {name.lower() for name in taken}
    for position, (declared_field, header_name) in enumerate(
        zip_longest(declared_layout, header), start=1
    ):
        field = declared_field or Field(f"f{position}", FieldType.TEXT)
        name = header_name or field.name
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        fields.append(Field(name, FieldType(field.type)))
    return fields


def _raw_column_name(position: int) -> str:
    return f"text_{position}"


def split_records(
    df: DataFrame, record_col: str, layout: Sequence[Field], width: Column | None = None
) -> DataFrame:
    """Split ``record_col`` into raw string columns for :func:`field_validation_errors` and :func:`parse_fields`.

    Adds one column per layout position and one for the first extra field. Missing fields are null.
    A field is extra if it lies beyond both the layout and, if given, the record's own ``width``.
    """
    extra_index = (
        len(layout) if width is None else F.greatest(width, F.lit(len(layout)))
    )
    indexes = enumerate([*range(len(layout)), extra_index], start=1)
    raw_cols = {
        _raw_column_name(position): unquote_csv_field(F.get("fields", index))
        for position, index in indexes
    }
    return (
        df.withColumn("fields", split_csv_record(F.col(record_col)))
        .withColumns(raw_cols)
        .drop("fields")
    )


def field_validation_errors(layout: Sequence[Field]) -> list[Column]:
    """Return an error column for each position that can fail validation.

    Each is null for a valid field, or else a struct of ``field_no``, ``column``, ``expected`` and ``raw_value``.
    """

    def build_error(position: int, column: str | None, expected: str) -> Column:
        return F.struct(
            F.lit(position).cast("bigint").alias("field_no"),
            F.lit(column).cast("string").alias("column"),
            F.lit(expected).alias("expected"),
            F.col(_raw_column_name(position)).alias("raw_value"),
        )

    type_errors = [
        F.when(
            is_invalid_value(F.col(_raw_column_name(position)), field.type),
            build_error(position, field.name, field.type.value),
        )
        for position, field in enumerate(layout, start=1)
        if requires_validation(field.type)
    ]
    extra_position = len(layout) + 1
    return [
        *type_errors,
        F.when(
            F.col(_raw_column_name(extra_position)).isNotNull(),
            build_error(extra_position, None, NO_FIELD),
        ),
    ]


def parse_fields(
    df: DataFrame,
    layout: Sequence[Field],
    before: Sequence[str] = (),
    after: Sequence[Column] = (),
) -> DataFrame:
    """Parse split records into typed columns, placed between the ``before`` and ``after`` columns.

    An invalid field fails the job with an error that names its column.
    """

    def parse_field(position: int, field: Field) -> Column:
        raw_value = F.col(_raw_column_name(position))
        value = parse_text(raw_value, field.type)
        if requires_validation(field.type):
            error_msg = F.concat(
                F.lit(f"column {field.name} expects {field.type.value} but got: "),
                raw_value,
            )
            value = F.coalesce(value, F.when(raw_value != "", F.raise_error(error_msg)))
        if position == len(layout):
            error_msg = f"a record has more fields after column {field.name}"
            value = F.when(
                F.col(_raw_column_name(position + 1)).isNotNull(),
                F.raise_error(error_msg),
            ).otherwise(value)
        return value.alias(field.name)

    return df.select(
        *before,
        *(parse_field(*indexed_field) for indexed_field in enumerate(layout, start=1)),
        *after,
    )


def cast_to_layout(df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Rename and cast columns by position to match the layout, with the same validation as a CSV load."""
    raw_names = [_raw_column_name(position) for position in range(1, len(layout) + 1)]
    raw_df = df.toDF(*raw_names).withColumns(
        {name: F.col(name).cast("string") for name in raw_names}
    )
    return parse_fields(
        raw_df.withColumn(_raw_column_name(len(layout) + 1), F.lit(None)), layout
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    declared_layout: Layout,
    header: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Load CSV files that share a layout. A value that is invalid for its type fails the job.

    Args:
        spark: The Spark session.
        paths: Files, directories or glob patterns.
        declared_layout: Names and types by position; see :func:`resolve_layout`.
        header: Whether each file starts with a header row.
        multi_line: Whether values may contain line breaks. If False, Spark can split a large file across tasks.
    """
    options = {**_DIALECT, "multiLine": multi_line}
    header_row = spark.read.options(**options).csv(paths).first() if header else None
    layout = resolve_layout(declared_layout, header_row or ())
    parsed_names = {
        _raw_column_name(position): f"parsed_{position}"
        for position in range(1, len(layout) + 1)
    }
    # Spark's reader cannot distinguish empty fields from missing ones. With column pruning disabled, however, it
    # detects records with the wrong field count and preserves them in the corrupt record column.
    df = (
        spark.read.options(
            **options,
            header=header,
            columnPruning=False,
            columnNameOfCorruptRecord="misshapen",
        )
        .schema(
            ", ".join(
                f"{name} string" for name in [*parsed_names.values(), "misshapen"]
            )
        )
        .csv(paths)
    )
    is_well_formed = F.col("misshapen").isNull()
    raw_cols = {
        raw: F.when(is_well_formed, or_default(name, "")).otherwise(F.col(raw))
        for raw, name in parsed_names.items()
    }
    return parse_fields(
        split_records(df, "misshapen", layout).withColumns(raw_cols), layout
    )


def export_csv(df: DataFrame, output: str, subdir: str = "csv") -> str:
    """Replace the CSV files in ``output/subdir`` and return that directory's full path. Every file has a header."""
    return export_rows(df, output, subdir, CSV)
