"""Builders for test input rows. All IDs, names and amounts are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from touchmark.sources.schemas import SCHEMAS

NOON = "2015-10-05 12:00"

_log_ids = count(1_000_000)


def make_conversion(
    user: str | None = "u",
    at: str | datetime | None = NOON,
    kind: str | None = "open",
    **columns,
) -> dict:
    """Build a valid conversion for advertiser 1 with no ingestion delay. ``columns`` can override any field."""
    return {
        "log_id": next(_log_ids),
        "advertiser_id": 1,
        "site_id": 10,
        "install_id_unique1": user,
        "log_created": at,
        "log_received": at or NOON,
        "install_created": NOON,
        "log_type": kind,
        "log_status": "approved",
        "debug_mode": 0,
        "test_profile_id": 0,
        "install_publisher_id": 4,
        "install_interval_day": 0,
        "installs": int(kind == "install"),
        "opens": int(kind == "open"),
        "events": int(kind == "event"),
        "revenues_usd": 0,
        "costs": 0,
        "is_reengagement": 0,
        "reengagement_publisher_id": 0,
        **columns,
    }


def make_payment(
    user: str | None, amount: float, at: str | datetime = NOON, **columns
) -> dict:
    """Build a purchase event, or a refund if the amount is negative."""
    return make_conversion(
        user, at, "event", event_type="purchase", revenues_usd=amount, **columns
    )


def make_touch(at: str | datetime | None = NOON, **columns) -> dict:
    """Build a row for a single production click."""
    defaults = {
        "advertiser_id": 1,
        "site_id": 10,
        "publisher_id": 4,
        "debug_mode": 0,
        "test_profile_id": 0,
    }
    return {
        **defaults,
        "log_created": at,
        "log_type": "click",
        "clicks": 1,
        "costs": 0,
        **columns,
    }


def make_attribution_link(
    conversion: dict, publisher_id: int | None, **columns
) -> dict:
    """Build an attribution link consistent with the given conversion."""
    return {
        "conversion_id": conversion["log_id"],
        "advertiser_id": conversion["advertiser_id"],
        "site_id": conversion["site_id"],
        "publisher_id": publisher_id,
        "attributed_publisher_id": conversion["install_publisher_id"],
        "conversion_type": conversion["log_type"],
        "conversion_created": conversion["log_created"],
        "is_nonwindowed_attribution": 0,
        **columns,
    }


def make_csv_records(
    name: str, records: list[str], has_header: bool = False
) -> list[dict]:
    """Build the ``export_records`` rows for one file."""
    return [
        {
            "file_name": name,
            "record_no": record_no,
            "has_header": has_header,
            "record_text": text,
        }
        for record_no, text in enumerate(records, start=1)
    ]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using the table's schema, coercing strings to timestamps and numbers to decimals as needed."""

    def coerce_value(value: object, data_type: pa.DataType) -> object:
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(value)
        return (
            round(Decimal(value), 6)
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    schema = to_arrow_schema(SCHEMAS[table])
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                f.name: [coerce_value(row.get(f.name), f.type) for row in rows]
                for f in schema
            },
            schema,
        ),
        path,
    )


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to a directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def values(df: DataFrame, *columns) -> list:
    """Collect columns of a small DataFrame as tuples (scalars for a single column), sorted with nulls first."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def get_data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(str(directory).removeprefix("file:")).rglob("part-*")
    }
