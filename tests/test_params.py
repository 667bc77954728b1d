"""Tests for up-front validation of job parameters and session configuration."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest

from touchmark import DateWindow, ReportParams
from touchmark.session import checkpoint, resolve_output_dir, get_shared_dir


@pytest.mark.parametrize(
    "value",
    [
        "2015-11-31",
        "2015/10/01",
        "15-10-01",
        " 2015-10-01",
        "2015-10-01\n",
        "2015-10-01 00:00:00",
        "",
        None,
    ],
)
def test_malformed_dates_are_rejected(value):
    with pytest.raises(ValueError, match="not a date"):
        DateWindow(value, "2015-12-01")


def test_datetime_is_rejected_as_date():
    with pytest.raises(ValueError, match="not a date"):
        DateWindow(datetime(2015, 10, 1, 12))


def test_start_after_end_is_rejected():
    with pytest.raises(ValueError, match="after the end"):
        DateWindow("2015-10-02", "2015-10-01")


def test_window_accepts_single_day_and_unpadded_dates():
    assert DateWindow("2015-1-2", date(2015, 1, 2)) == DateWindow(
        "2015-01-02", "2015-01-02"
    )


def test_window_end_defaults_to_today():
    before = date.today()
    assert before <= DateWindow("2015-10-01").end <= date.today()


def test_window_ending_on_max_date_has_no_upper_bound():
    assert DateWindow("2015-10-01", "9999-12-31").after_end(1) is None


def test_negative_horizon_is_rejected():
    with pytest.raises(ValueError, match="horizon_days"):
        ReportParams(DateWindow("2015-10-01"), horizon_days=-1)


def test_default_output_and_checkpoints_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    first_dir, second_dir = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert (
        first_dir != second_dir
        and first_dir.startswith(shared_dir)
        and second_dir.startswith(shared_dir)
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
