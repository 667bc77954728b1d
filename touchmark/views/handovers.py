"""Export a view as CSV files, a typed extract or a catalog table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchmark.session import resolve_output_dir
from touchmark.sources.catalog import DEFAULT_NAMESPACE, publish_table
from touchmark.sources.csv import export_csv, layout_from_schema, read_csv
from touchmark.sources.store import write_extract
from touchmark.sources.tables import Source
from touchmark.views.matches import located_conversions, named_touches
from touchmark.views.totals import daily_counters

View = Callable[[SparkSession, Source], DataFrame]


def export_view(
    spark: SparkSession,
    source: Source,
    view: View = named_touches,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the CSV files in ``output/csv`` with a view, and read them back. Null strings become empty strings."""
    view_df = view(spark, source)
    export = export_csv(view_df, resolve_output_dir(spark, output, view.__name__))
    return read_csv(spark, export, layout_from_schema(view_df.schema))


def store_view(
    spark: SparkSession,
    source: Source,
    view: View = located_conversions,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the typed extract in ``output`` with a view, and return the stored rows."""
    return write_extract(
        view(spark, source), resolve_output_dir(spark, output, view.__name__)
    ).read()


def publish_view(
    spark: SparkSession,
    source: Source,
    view: View = daily_counters,
    namespace: str = DEFAULT_NAMESPACE,
    output: str | None = None,
) -> DataFrame:
    """Materialize a view, create or replace the catalog table of the same name, and return that table."""
    extract = write_extract(
        view(spark, source), resolve_output_dir(spark, output, view.__name__)
    )
    return publish_table(extract, view.__name__, namespace)
