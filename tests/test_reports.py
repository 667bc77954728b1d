"""Tests for the standard reports, using hand-written rows and manually computed expected results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tests.rows import (
    make_conversion,
    make_attribution_link,
    make_payment,
    make_touch,
    values,
)
from touchmark import plans
from touchmark.defaults import DEFAULT_REPORT_PARAMS
from touchmark.sources.tables import open_tables


@pytest.fixture
def run(spark, source_of):
    """Return a function that runs a report on the given rows, using the default parameters unless overridden."""

    def run_report(report, conversions, params=DEFAULT_REPORT_PARAMS, **tables):
        return report(open_tables(spark, source_of(conversions, **tables)), params)

    return run_report


def test_date_window_covers_full_start_and_end_days(run):
    timestamps = [
        "2015-09-30 23:59:59.999999",
        "2015-10-01",
        "2015-11-30 23:59:59.999999",
        "2015-12-01",
    ]
    result_df = run(
        plans.dau_revenue, [make_conversion(at=timestamp) for timestamp in timestamps]
    )
    assert values(result_df, "date") == [date(2015, 10, 1), date(2015, 11, 30)]


@pytest.mark.parametrize(
    ("report", "measure", "total"),
    [
        (plans.lifetime_value, "revenues", 5),
        (plans.lifetime_value_geo, "revenues", 5),
        (plans.cohort_revenue_events, "revenue", 5),
        (plans.ltv_installs_day, "revenues", 0),
        (plans.retention_24h, "retained_users", 1),
    ],
)
def test_each_report_uses_its_default_horizon(run, report, measure, total):
    rows = [
        make_conversion(kind="install"),
        make_conversion(at="2015-12-30 00:00", revenues_usd=5),
    ]
    assert values(run(report, rows), F.sum(measure)) == [total]


def test_horizon_can_be_overridden(run):
    rows = [
        make_payment("u", 1, "2015-12-04 23:59:59"),
        make_payment("u", 2, "2015-12-05"),
    ]
    assert values(
        run(plans.lifetime_value, rows, replace(DEFAULT_REPORT_PARAMS, horizon_days=5)),
        "revenues",
    ) == [1]


def test_counts_refunded_payers_and_null_user_revenue(run):
    rows = [
        make_payment("u", 5),
        make_payment("u", -5),
        make_payment(None, 5, "2015-10-06"),
    ]
    result_df = run(plans.mau_revenue_daily, rows)
    assert values(result_df, "distinct_users", "distinct_paying_users", "revenues") == [
        (0, 0, 5),
        (1, 1, 0),
    ]


def test_counts_distinct_users_per_month(run):
    rows = [
        make_conversion(at=timestamp)
        for timestamp in ("2015-10-02", "2015-10-31 23:59", "2015-11-01")
    ]
    result_df = run(plans.mau_revenue, rows)
    assert values(result_df, "date", "distinct_users") == [
        (date(2015, 10, 1), 1),
        (date(2015, 11, 1), 1),
    ]


def test_groups_with_identical_output_are_not_deduplicated(run):
    rows = [make_conversion(install_ad_network_id=network) for network in (1, 2, None)]
    assert values(run(plans.dau_revenue, rows), "daily_distinct_users") == [1, 1, 1]


def test_weekly_report_uses_revenue_as_grouping_key(run):
    result_df = run(
        plans.wau_events_revenue, [make_payment("u", amount) for amount in (2, 2, 3)]
    )
    assert values(result_df, "revenues_usd", "events", "weekly_users") == [
        (2, 2, 1),
        (3, 1, 1),
    ]


def test_unions_clicks_and_conversions_by_column_name(run):
    result_df = run(
        plans.device_engagements_clicks,
        [make_conversion(opens=3, revenues_usd=9.5)],
        log_attributables=[make_touch()],
    )
    assert values(
        result_df,
        "partner",
        "device_carrier",
        "click_count",
        "open_count",
        "revenues_usd",
    ) == [
        ("Organic", "0", 1, 0, 0),
        ("Organic", "Unknown", 0, 3, 9.5),
    ]


def test_groups_publishers_by_name_with_null_name_for_inactive(run):
    statuses = {1: "active", 2: "active", 3: "paused", 4: "Active"}
    result_df = run(
        plans.clicks_installs_engagement,
        [],
        log_attributables=[make_touch(publisher_id=n, clicks=10**n) for n in statuses],
        publishers=[
            {"id": n, "name": "Same", "status": status}
            for n, status in statuses.items()
        ],
    )
    assert values(result_df, "publisher", "clicks") == [(None, 11000), ("Same", 110)]


def test_dimension_lookups_are_scoped_to_tenant(run):
    rows = [make_conversion(advertiser_id=tenant) for tenant in (1, 2, None)]
    result_df = run(
        plans.dau_revenue, rows, sites=[{"id": 10, "advertiser_id": 1, "name": "Mine"}]
    )
    assert values(result_df, "advertiser_id", "site_name") == [
        (None, None),
        (1, "Mine"),
        (2, None),
    ]


def test_duplicate_attributions_and_conversions_fan_out_in_join(run):
    install = make_conversion(kind="install")
    result_df = run(
        plans.assisted_installs,
        [install] * 2,
        log_attributions=[make_attribution_link(install, 7)] * 3
        + [make_attribution_link(install, 4)],
    )
    assert values(result_df, "is_assist", "installs") == [(False, 2), (True, 6)]


def test_duplicate_install_double_counts_user_activity(run):
    rows = [
        make_conversion(kind="install"),
        make_conversion(kind="install"),
        make_payment("u", 5),
    ]
    assert values(run(plans.ltv_installs_day, rows), "installs", "revenues_total") == [
        (4, 10)
    ]


def test_cumulative_reengagement_revenue_breaks_ties_by_package_name(run):
    rows = [
        make_payment(
            "u", n, log_id=n, reengagement_id=n, is_reengagement=1, package_name=package
        )
        for n, package in [(2, "b"), (1, "a"), (4, None)]
    ]
    result_df = run(plans.reengagement_value_day, rows)
    assert values(result_df, "package_name", "revenues_cum", "reengagements") == [
        (None, 4, 3),
        ("a", 5, 3),
        ("b", 7, 3),
    ]


def test_unmatched_reengagement_yields_zero_metrics(run):
    result_df = run(
        plans.reengagement_value_day, [make_payment("u", 5, is_reengagement=1)]
    )
    assert values(result_df, "cohort_interval_day", "reengagements", "revenues") == [
        (0, 0, 0)
    ]


@pytest.mark.parametrize("report", plans.REPORTS.values(), ids=plans.REPORTS)
def test_single_advertiser_run_matches_filtered_full_run_after_repartition(
    spark, hostile, request, report
):
    tables = open_tables(spark, hostile)
    expected = (
        report(tables, DEFAULT_REPORT_PARAMS)
        .filter(F.col("advertiser_id") == 2)
        .toArrow()
    )
    request.getfixturevalue("like_a_cluster")
    repartitioned_tables = {
        **tables,
        "log_conversions": tables["log_conversions"].repartition(3),
    }
    assert expected.num_rows > 0
    assert_same_table(
        report(
            repartitioned_tables, replace(DEFAULT_REPORT_PARAMS, advertiser_id=2)
        ).toArrow(),
        expected,
    )


def test_daily_revenue_sums_to_monthly_revenue(spark, sample):
    tables = open_tables(spark, sample)
    daily_df, monthly_df = (
        report(tables, DEFAULT_REPORT_PARAMS)
        for report in (plans.mau_revenue_daily, plans.mau_revenue)
    )
    assert values(daily_df, F.sum("revenues")) == pytest.approx(
        values(monthly_df, F.sum("revenues"))
    )
    assert daily_df.filter("distinct_paying_users > distinct_users").isEmpty()
