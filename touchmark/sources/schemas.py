"""Input table schemas and output type conversions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(18, 6)
TEXT = StringType()
TIME = TimestampNTZType()

# Partition column for logs stored by day: the date of log_created.
LOG_DATE = "log_date"

# Each daily partition is sorted by the most selective filter columns.
LOG_SORT_COLUMNS = ("advertiser_id", "log_type")


class SchemaMismatch(ValueError):
    """Raised when columns or types do not match a table's declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # One install, app open or in-app event. Rows with the same log_id are exact duplicates.
    "log_conversions": build_schema(
        log_id=BIGINT,
        advertiser_id=BIGINT,
        site_id=BIGINT,
        campaign_id=BIGINT,
        package_name=TEXT,
        log_created=TIME,
        log_received=TIME,
        install_created=TIME,
        log_type=TEXT,
        log_status=TEXT,
        debug_mode=INT,
        test_profile_id=BIGINT,
        install_id_unique1=TEXT,
        install_publisher_id=BIGINT,
        install_ad_network_id=BIGINT,
        install_interval_day=INT,
        installs=BIGINT,
        opens=BIGINT,
        events=BIGINT,
        revenues_usd=MONEY,
        costs=MONEY,
        event_type=TEXT,
        site_event_id=BIGINT,
        device_type=TEXT,
        device_carrier=TEXT,
        country_code=TEXT,
        region_code=TEXT,
        postal_code=TEXT,
        is_reengagement=INT,
        reengagement_id=BIGINT,
        reengagement_created=TIME,
        reengagement_publisher_id=BIGINT,
        reengagement_ad_network_id=BIGINT,
        reengagement_interval_day=INT,
        reengagement_attributable_type=TEXT,
        reengagement_attributable_id_unique1=TEXT,
    ),
    # One ad touch: a click or an impression.
    "log_attributables": build_schema(
        advertiser_id=BIGINT,
        site_id=BIGINT,
        publisher_id=BIGINT,
        campaign_id=BIGINT,
        log_created=TIME,
        log_type=TEXT,
        debug_mode=INT,
        test_profile_id=BIGINT,
        device_type=TEXT,
        clicks=BIGINT,
        costs=MONEY,
    ),
    # One link from a contributing publisher to a conversion and its attributed publisher.
    "log_attributions": build_schema(
        conversion_id=BIGINT,
        advertiser_id=BIGINT,
        site_id=BIGINT,
        publisher_id=BIGINT,
        attributed_publisher_id=BIGINT,
        conversion_type=TEXT,
        conversion_created=TIME,
        is_nonwindowed_attribution=INT,
    ),
    # One re-engagement ad shown to or withheld from a user in a holdout test.
    "reengagement_exposures": build_schema(
        exposure_id=BIGINT,
        advertiser_id=BIGINT,
        publisher_id=BIGINT,
        install_id_unique1=TEXT,
        log_created=TIME,
        log_received=TIME,
        held_out=BOOLEAN,
    ),
    # One raw CSV record staged for loading.
    "export_records": build_schema(
        file_name=TEXT, record_no=BIGINT, has_header=BOOLEAN, record_text=TEXT
    ),
    # The raw, unparsed arguments of one refresh request.
    "refresh_requests": build_schema(
        request_id=BIGINT,
        requested_at=TIME,
        advertiser_id=BIGINT,
        module_name=TEXT,
        start_date=TEXT,
        end_date=TEXT,
    ),
    "sites": build_schema(
        id=BIGINT, advertiser_id=BIGINT, name=TEXT, mobile_app_type=TEXT, status=TEXT
    ),
    "publishers": build_schema(id=BIGINT, ad_network_id=BIGINT, name=TEXT, status=TEXT),
    "campaigns": build_schema(id=BIGINT, advertiser_id=BIGINT, name=TEXT),
    "site_events": build_schema(id=BIGINT, advertiser_id=BIGINT, name=TEXT),
    "countries": build_schema(code=TEXT, name=TEXT),
    "regions": build_schema(code=TEXT, name=TEXT),
    "postal_codes": build_schema(
        postal_code=TEXT,
        country_code=TEXT,
        region_code=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
}


def check_schema(
    actual: StructType, expected: StructType, table: str, allow_extra: bool = False
) -> None:
    """Raise :class:`SchemaMismatch` if any columns are missing, mistyped or unexpected, listing all of them."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.pop(field.name, None)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type.simpleString() != field.dataType.simpleString():
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if not allow_extra:
        errors += [f"{name} is not expected" for name in actual_types]
    if errors:
        raise SchemaMismatch(f"rows do not fit {table}: {'; '.join(errors)}")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order, and cast them to the schema's types."""
    return df.select(
        *(F.col(field.name).cast(field.dataType.simpleString()) for field in schema)
    )


def _cast_by_type(df: DataFrame, type_mapping: Mapping[type, str]) -> DataFrame:
    fields = (field for field in df.schema if type(field.dataType) in type_mapping)
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(type_mapping[type(field.dataType)])
            for field in fields
        }
    )


def widen_decimals(df: DataFrame) -> DataFrame:
    """Cast decimals to maximum precision, so stored totals keep their type across repeated aggregations."""
    return _cast_by_type(df, {DecimalType: f"decimal(38, {MONEY.scale})"})


def to_output_types(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` (all by default) and cast them for BI tools: decimals to double, integers to bigint."""
    return _cast_by_type(
        df.select(*columns) if columns else df,
        {DecimalType: "double", IntegerType: "bigint"},
    )
