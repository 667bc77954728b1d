"""Boundary tests for column expressions, with hand-computed expected values."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchmark.functions import credit, dates
from touchmark.functions.text import FieldType, is_invalid_value, parse_text


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over columns given as lists, preserving row order."""

    def evaluate_expression(expression, schema, **columns):
        return [
            row[0]
            for row in spark.createDataFrame(pa.table(columns), schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_period_24h_starts_second_period_at_25_hours(evaluate):
    install_time = datetime(2015, 10, 17, 0, 30)
    offset_minutes = [
        -90,
        0,
        24 * 60 - 1,
        24 * 60,
        25 * 60 - 1,
        25 * 60,
        49 * 60 - 1,
        49 * 60,
    ]
    event_times = [install_time + timedelta(minutes=m) for m in offset_minutes] + [None]
    periods = evaluate(
        dates.period_24h("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        a=[install_time] * 9,
        b=event_times,
    )
    assert periods == [1, 1, 1, 1, 1, 2, 2, 3, None]


def test_period_day_counts_calendar_days_from_one(evaluate):
    install_time = datetime(2015, 10, 17, 23, 59)
    event_times = [datetime(2015, 10, day) for day in (16, 17, 18, 19)] + [None]
    periods = evaluate(
        dates.period_day("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        a=[install_time] * 5,
        b=event_times,
    )
    assert periods == [1, 1, 1, 2, None]


def test_week_label_is_strictly_preceding_sunday(evaluate):
    sunday_night = datetime(2024, 1, 7, 23, 59, 59, 999999)
    monday = datetime(2024, 1, 8)
    weeks = evaluate(dates.week_label("t"), "t timestamp_ntz", t=[sunday_night, monday])
    assert weeks == [date(2023, 12, 31), date(2024, 1, 7)]


def test_months_change_at_midnight(evaluate):
    timestamps = [datetime(2023, 12, 31, 23, 59, 59, 999999), datetime(2024, 1, 1)]
    assert evaluate(dates.month_label("t"), "t timestamp_ntz", t=timestamps) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert evaluate(dates.year_month("t"), "t timestamp_ntz", t=timestamps) == [
        202312,
        202401,
    ]


def test_hour_start_and_time_bucket_ignore_dst_and_handle_pre_epoch_times(evaluate):
    timestamps = [
        datetime(2015, 10, 18, 0, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    hours = evaluate(dates.hour_start("t"), "t timestamp_ntz", t=timestamps)
    assert hours == [datetime(2015, 10, 18), datetime(1969, 12, 31, 23)]
    buckets = evaluate(dates.time_bucket("t"), "t timestamp_ntz", t=timestamps)
    assert buckets == [
        (timestamp - datetime(1970, 1, 1)) // timedelta(hours=1)
        for timestamp in timestamps
    ]


def test_default_and_strict_attribution_differ_on_null_and_unresolved_publishers(
    evaluate,
):
    schema = "install_publisher_id bigint, reengagement_publisher_id bigint"
    columns = {
        "install_publisher_id": [4] * 4,
        "reengagement_publisher_id": [7, 0, None, -1],
    }
    assert evaluate(credit.effective_publisher(), schema, **columns) == [7, 4, 4, 4]
    assert evaluate(credit.strict_effective_publisher(), schema, **columns) == [
        7,
        4,
        None,
        -1,
    ]


def test_assist_requires_attribution_to_another_paid_publisher(evaluate):
    flags = evaluate(
        credit.is_assist(),
        "publisher_id bigint, attributed_publisher_id bigint",
        publisher_id=[1, 2, 1, None, 1],
        attributed_publisher_id=[2, 2, 0, 2, None],
    )
    assert flags == [True, False, False, False, False]


@pytest.mark.parametrize(
    ("field_type", "good", "bad"),
    [
        (
            FieldType.INTEGER,
            {" +7 ": 7, "-009": -9, "": None},
            ["12.50", "1e3", " ", "１", "1\n", "\t1", str(2**63)],
        ),
        (
            FieldType.DOUBLE,
            {"1.": 1.0, " -.5E+1 ": -5.0, "": None},
            ["$4.99", "NaN", "Infinity", "1d", ".", "0x1p3"],
        ),
        (
            FieldType.DATE,
            {"2016-2-29": date(2016, 2, 29), "": None},
            ["2015-02-29", "2015", "2015-02-03 00:00:00", "0000-01-01", "2015-02-03 "],
        ),
        (
            FieldType.DATETIME,
            {"2015-10-18 0:5:6.25": datetime(2015, 10, 18, 0, 5, 6, 250000), "": None},
            [
                "2015-10-18",
                "2015-10-18T00:00:00",
                "2015-10-18 24:00:00",
                "2015-10-18 00:00:00.1234567",
            ],
        ),
        (
            FieldType.BIT,
            {"TRUE": True, "1": True, "yes": False, " 1": False, "": None},
            [],
        ),
        (FieldType.TEXT, {"00101": "00101", " ": " ", "": ""}, []),
    ],
)
def test_text_parsing_is_strict(evaluate, field_type, good, bad):
    texts = [*good, *bad]
    assert evaluate(parse_text(F.col("t"), field_type), "t string", t=texts) == [
        *good.values(),
        *[None] * len(bad),
    ]
    assert evaluate(is_invalid_value(F.col("t"), field_type), "t string", t=texts) == [
        text in bad for text in texts
    ]
