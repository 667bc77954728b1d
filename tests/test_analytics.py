"""Test analytics and audit queries on hand-written rows against manually computed results."""

from datetime import date

import pytest

from tests.rows import (
    make_conversion,
    make_attribution_link,
    make_payment,
    make_touch,
    values,
)
from touchmark.analytics import activity, journeys, partners
from touchmark.audits import fraud, revenue
from touchmark.functions.traffic import USER_KEY
from touchmark.models.retention import retention_curve_fit
from touchmark.refresh.requests import requested_window_totals


def event(user, at, event_type):
    return make_conversion(user, at, "event", event_type=event_type)


def test_session_continues_across_midnight_when_gap_equals_timeout(spark, source_of):
    payment = make_payment("u", 2, "2015-10-05 23:45")
    isolated_open = make_conversion("u", "2015-10-06 00:45:00.000001")
    rows = [
        payment,
        payment,
        make_conversion("u", "2015-10-06 00:15"),
        isolated_open,
        isolated_open,
    ]
    stats_df = activity.daily_session_stats(spark, source_of(rows))
    assert values(
        stats_df,
        "date",
        "sessions",
        "single_action_sessions",
        "max_seconds",
        "revenues",
    ) == [
        (date(2015, 10, 5), 1, 0, 1800, 2),
        (date(2015, 10, 6), 1, 1, 0, 0),
    ]


def test_rolling_active_users_fills_date_gaps_and_excludes_users_outside_window(
    spark, source_of
):
    rows = [
        make_conversion(user, f"2015-10-0{day}")
        for user, day in [("a", 1), ("a", 2), ("b", 2), ("b", 6)]
    ]
    rolling_df = activity.rolling_active_users(spark, source_of(rows), spans=(1, 3))
    assert [
        row[1:]
        for row in values(rolling_df, "date", "users_1d", "users_3d", "stickiness")
    ] == [
        (1, 1, 1),
        (2, 2, 1),
        (0, 2, 0),
        (0, 2, 0),
        (0, 0, None),
        (1, 1, 1),
    ]


def test_growth_accounting_tracks_user_through_every_status(spark, source_of):
    rows = [make_conversion("u", f"2015-10-{day}") for day in ("05", "18", "26")]
    growth_df = activity.weekly_growth_accounting(spark, source_of(rows))
    assert values(
        growth_df,
        "week",
        "new_users",
        "retained_users",
        "resurrected_users",
        "churned_users",
    ) == [
        (date(2015, 10, 4), 1, 0, 0, 0),
        (date(2015, 10, 11), 0, 1, 0, 0),
        (date(2015, 10, 18), 0, 0, 0, 1),
        (date(2015, 10, 25), 0, 0, 1, 0),
    ]


def test_retention_includes_zero_rates_and_excludes_ages_beyond_observation_window(
    spark, source_of
):
    rows = [make_conversion(user, "2015-10-01", "install") for user in "ab"] + [
        make_conversion("a", "2015-10-04")
    ]
    rates_df = activity.retention_rates(spark, source_of(rows))
    assert values(
        rates_df, "age_day", "retained_users", "returning_users", "retention_rate"
    ) == [
        (1, 0, 1, 0),
        (3, 1, 1, 0.5),
    ]


def test_funnel_requires_ordered_steps_within_conversion_window(spark, source_of):
    paths = {
        1: [
            ("12:00", "registration"),
            ("12:00", "tutorial_complete"),
            ("12:00", "purchase"),
        ],
        2: [
            ("12:01", "tutorial_complete"),
            ("12:02", "registration"),
            ("12:03", "purchase"),
        ],
        3: [("11:59", "registration"), ("12:01", "tutorial_complete")],
        4: [
            ("12:30", "registration"),
            ("13:01", "purchase"),
            ("13:02", "tutorial_complete"),
            ("13:03", "purchase"),
        ],
        5: [("12:01", "registration"), ("12:02", "tutorial_complete")],
    }
    rows = [make_conversion(f"u{site}", kind="install", site_id=site) for site in paths]
    rows += [
        event(f"u{site}", f"2015-10-05 {at}", step)
        for site, path in paths.items()
        for at, step in path
    ]
    rows.append(event("u5", "2015-10-12 12:00", "purchase"))
    funnel_df = journeys.event_funnel(spark, source_of(rows))
    assert values(funnel_df, "site_id", "registered", "tutored", "purchased") == [
        (1, 1, 1, 1),
        (2, 1, 0, 0),
        (3, 0, 0, 0),
        (4, 1, 1, 1),
        (5, 1, 1, 0),
    ]


def test_purchase_probability_includes_self_transitions_and_stops_at_first_payment(
    spark, source_of
):
    rows = [make_conversion("payer", f"2015-10-0{day}") for day in (1, 2, 4)] + [
        make_payment("payer", 1, "2015-10-03")
    ]
    probabilities_df = journeys.event_purchase_chances(
        spark, source_of([*rows, make_conversion("leaver")]), max_moves=2
    )
    assert values(probabilities_df, "state", "visits", "pay_chance") == [
        ("open", 3, pytest.approx(1 / 3 + 1 / 9))
    ]


def test_reengagement_windows_include_start_and_exclude_end(spark, source_of):
    times = ["01 11:59:59.999999", "01 12:00", "08 12:00", "15 11:59", "15 12:00"]
    rows = [make_payment("u", 10**n, f"2015-10-{time}") for n, time in enumerate(times)]
    rows.append(make_conversion("u", "2015-10-08 12:00", is_reengagement=1))
    comparison_df = journeys.reengagement_before_after(spark, source_of(rows))
    assert values(comparison_df, "actions_before", "revenues_before") == [(1, 10)]
    assert values(comparison_df, "actions_after", "revenues_after") == [(3, 1100)]


def test_linear_attribution_ignores_duplicate_and_organic_touches(spark, source_of):
    multi_touch = make_conversion(kind="install")
    single_touch = make_conversion(kind="install")
    links = [
        make_attribution_link(multi_touch, publisher) for publisher in (4, 4, 7, 0)
    ] + [make_attribution_link(single_touch, 7)]
    credit_df = partners.multi_touch_credit(
        spark,
        source_of([multi_touch, multi_touch, single_touch], log_attributions=links),
    )
    assert values(
        credit_df, "publisher_id", "sole_installs", "won_installs", "linear_installs"
    ) == [
        (4, 0, 1, 0.5),
        (7, 1, 0, 1.5),
    ]


def test_reconciliation_assigns_each_amount_to_first_matching_category(
    spark, source_of
):
    refund = make_payment("u", -1)
    rows = [
        make_payment("u", 10, log_status=None, debug_mode=1),
        make_payment("u", 100, test_profile_id=None),
        *[refund] * 3,
    ]
    totals_df = revenue.revenue_reconciliation(spark, source_of(rows))
    assert values(totals_df, "logged", "unapproved", "debug_or_test", "reported") == [
        (107, 10, 100, -3)
    ]
    assert values(totals_df, "from_copies") == [-2]


def test_click_spike_must_exceed_three_times_zero_filled_baseline(spark, source_of):
    touches = [
        make_touch("2015-10-01", publisher_id=publisher, clicks=140)
        for publisher in (1, 2)
    ]
    touches += [
        make_touch("2015-10-15", publisher_id=1, clicks=30),
        make_touch("2015-10-15", publisher_id=2, clicks=31),
    ]
    spikes_df = fraud.click_spike_days(spark, source_of(log_attributables=touches))
    assert values(spikes_df, "publisher_id", "baseline", "installs") == [(2, 10, 0)]


def test_fraud_rings_are_transitive_and_distinguish_touch_ids_from_user_ids(
    spark, source_of
):
    edges = [
        ("c", "t1"),
        ("b", "t1"),
        ("b", "t2"),
        ("d", "t2"),
        ("d", "own"),
        ("a", "b"),
        ("a", "b"),
    ]
    rows = [
        make_conversion(user, reengagement_attributable_id_unique1=touch_id)
        for user, touch_id in edges
    ]
    rings_df = fraud.shared_touch_rings(spark, source_of(rows))
    assert values(rings_df, USER_KEY, "ring_id", "ring_users", "ring_touches") == [
        (user, "b", 3, 3) for user in "bcd"
    ]


def test_long_chain_and_hub_each_form_one_fraud_ring(spark, source_of):
    def make_attributed_conversion(user, touch_id):
        return make_conversion(user, reengagement_attributable_id_unique1=touch_id)

    chain = [
        make_attributed_conversion(f"c{n:04d}", f"t{n + step}")
        for n in range(1000)
        for step in (0, 1)
    ]
    hub = [make_attributed_conversion(f"h{n:04d}", "forwarded") for n in range(3000)]
    grouped_rings = fraud.shared_touch_rings(spark, source_of(chain + hub)).groupBy(
        "ring_id", "ring_users", "ring_touches"
    )
    assert sorted(map(tuple, grouped_rings.count().collect())) == [
        ("c0000", 1000, 1001, 1000),
        ("h0000", 3000, 1, 3000),
    ]


def test_assist_rank_matches_pagerank_recurrence_on_star_graph(spark, source_of):
    installs = [
        make_conversion(kind="install", install_publisher_id=n) for n in range(2, 1001)
    ]
    hub_rank, spoke_rank = 1 / 1000, 1 / 1000
    for _ in range(20):
        base_rank = (0.15 + 0.85 * hub_rank) / 1000
        hub_rank = base_rank + 0.85 * 999 * spoke_rank
        spoke_rank = base_rank
    ranks_df = partners.publisher_assist_rank(
        spark,
        source_of(
            log_attributions=[make_attribution_link(install, 1) for install in installs]
        ),
    )
    assert values(ranks_df, "score") == pytest.approx([spoke_rank] * 999 + [hub_rank])


def test_time_to_first_purchase_is_measured_from_first_install_to_next_payment(
    spark, source_of
):
    rows = [make_conversion(user, "2015-10-05 12:00", "install") for user in "abcd"]
    rows += [
        make_conversion("a", "2015-10-05 12:00:05", "install", install_publisher_id=9),
        make_payment("no install", 1),
    ]
    rows += [
        make_payment("a", 1, "2015-10-05 12:00:10.9"),
        make_payment("a", 1, "2015-10-06"),
        make_payment("b", 1),
    ]
    rows += [
        make_payment("c", 1, "2015-10-05 11:00"),
        make_payment("c", 1, "2015-10-05 14:00"),
        make_payment("d", -1, "2015-10-06"),
    ]
    time_to_purchase_df = journeys.time_to_first_purchase(spark, source_of(rows))
    assert values(
        time_to_purchase_df, "users", "payers", "p50_seconds", "p90_seconds"
    ) == [(4, 3, 10, 7200)]


def test_campaign_returns_sum_touch_and_conversion_costs_and_avoid_division_by_zero(
    spark, source_of
):
    touches = [
        make_touch(campaign_id=1, clicks=4, costs=1),
        make_touch(campaign_id=2, log_type="impression", clicks=0, costs=2),
    ]
    rows = [
        make_conversion(kind="install", campaign_id=1, costs=3),
        make_payment("u", 10, campaign_id=1),
        make_payment("u", 5),
    ]
    returns_df = partners.campaign_returns(
        spark, source_of(rows, log_attributables=touches)
    )
    columns = [
        "campaign_id",
        "impressions",
        "costs",
        "installs_per_click",
        "cost_per_install",
        "return_on_spend",
    ]
    assert values(returns_df, *columns) == [
        (None, 0, 0, None, None, None),
        (1, 0, 4, 0.25, 4, 2.5),
        (2, 1, 2, None, None, 0),
    ]


def test_top_publishers_breaks_ties_by_id_and_takes_previous_rank_from_prior_month_only(
    spark, source_of
):
    rows = [
        make_payment("u", 1, "2015-09-30", install_publisher_id=n) for n in range(7)
    ]
    rows += [
        make_payment("u", 1, at, reengagement_publisher_id=6)
        for at in ("2015-10-01", "2015-12-01")
    ]
    ranking_df = partners.top_publishers(spark, source_of(rows))
    assert values(
        ranking_df, "month", "revenue_rank", "publisher_id", "previous_rank"
    ) == [
        *((date(2015, 9, 1), n, n, None) for n in range(1, 6)),
        (date(2015, 10, 1), 1, 6, 6),
        (date(2015, 12, 1), 1, 6, None),
    ]


def test_credit_shift_is_share_of_total_install_source_revenue(spark, source_of):
    rows = [
        make_payment("a", 6),
        make_payment("a", 1, reengagement_publisher_id=7, is_reengagement=1),
    ]
    rows += [
        make_payment("b", 1, reengagement_publisher_id=7),
        make_payment("c", 2, reengagement_publisher_id=-1),
    ]
    shifts_df = partners.reengagement_credit_shift(
        spark, source_of(rows, publishers=[{"id": 7, "name": "Seven"}])
    )
    columns = [
        "from_name",
        "to_name",
        "users",
        "reengagements",
        "revenues",
        "share_of_source",
    ]
    assert values(shifts_df, *columns) == [("Organic", "Seven", 2, 1, 2, 0.2)]


def test_requested_window_totals_count_distinct_users(spark, source_of):
    windows = [
        ("UA", "2015-10-1", None),
        ("LTV", "2015-10-02", "2015-10-02"),
        ("ua", "x", None),
    ]
    windows += [
        ("UA", "2015-02-30", None),
        ("UA", "2015-10-04", None),
        ("UA", "2015-01-01", "2015-01-01"),
    ]
    request_defaults = {"advertiser_id": 1, "requested_at": "2015-10-03 08:00"}
    requests = [
        {
            **request_defaults,
            "request_id": n,
            "module_name": module,
            "start_date": start,
            "end_date": end,
        }
        for n, (module, start, end) in enumerate(windows)
    ]
    rows = [
        make_payment("a", 1, "2015-10-01"),
        make_conversion("a", "2015-10-02"),
        make_payment("a", 2, "2015-10-03 23:59"),
    ]
    rows.append(make_payment("b", 4, "2015-10-04"))
    totals_df = requested_window_totals(
        spark, source_of(rows, refresh_requests=requests)
    )
    assert [row[1:] for row in values(totals_df, *totals_df.columns)] == [
        ("ok", 1, 1, 3),
        ("ok", 1, 0, 0),
        *(
            (status, None, None, None)
            for status in ("bad_module", "bad_date", "bad_order")
        ),
        ("ok", 0, 0, 0),
    ]


def test_retention_curve_fits_power_law_exactly(spark, source_of):
    rows = [make_conversion(f"u{n}", kind="install") for n in range(32)]
    rows += [
        make_conversion(f"u{n}", install_interval_day=age)
        for age in (1, 2, 4, 8, 16)
        for n in range(16 // age)
    ]
    rows += [
        make_conversion("too few points", install_interval_day=age, site_id=11)
        for age in (1, 2, 3, 4, 31)
    ]
    [curve] = retention_curve_fit(spark, source_of(rows)).collect()
    assert curve[3:] == pytest.approx((32, 5, 0.5, 0.5, 0.5 / 90))
