"""Test audits on hand-written rows against manually computed results. The invalid rows are synthetic."""

from tests.rows import (
    make_conversion,
    make_attribution_link,
    make_payment,
    make_touch,
    values,
)
from touchmark.audits import fraud, integrity, lateness, revenue


def collect_rows(df) -> list[tuple]:
    return values(df, *df.columns)


def test_quality_audit_counts_violations_once_for_duplicate_rows(spark, source_of):
    pre_install = make_conversion(at="2015-10-04", kind="Open")
    reengagement = make_conversion(
        log_id=1, advertiser_id=2, is_reengagement=1, reengagement_id=1
    )
    rows = [
        pre_install,
        pre_install,
        reengagement,
        make_conversion(None, None),
        make_conversion(reengagement_id=1),
        make_conversion(reengagement_id=2),
    ]
    assert collect_rows(integrity.log_quality_audit(spark, source_of(rows))) == [
        (1, 4, 1, 1, 1, 1, 1, 1, 1),
        (2, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_dimension_coverage_reports_missing_and_cross_tenant_ids_but_ignores_zero_and_null(
    spark, source_of
):
    source = source_of(
        [
            make_conversion(campaign_id=0),
            make_conversion(advertiser_id=2),
            make_conversion(advertiser_id=None),
        ],
        log_attributables=[make_touch(publisher_id=5)] * 2,
        sites=[{"id": 10, "advertiser_id": 1}],
        publishers=[{"id": 4}],
    )
    assert collect_rows(integrity.dimension_coverage(spark, source)) == [
        ("log_attributables", "publisher_id", 5, "missing", 2),
        ("log_conversions", "site_id", 10, "other_tenant", 1),
    ]


def test_attribution_links_are_classified_by_first_matching_rule(spark, source_of):
    approved = make_conversion()
    pending = make_conversion(log_status="pending")
    links = [
        make_attribution_link(approved, 7),
        make_attribution_link(approved, 7),
        make_attribution_link(pending, 7),
        make_attribution_link(approved, 7, conversion_id=None),
    ]
    links += [
        make_attribution_link(pending, 7, advertiser_id=None, conversion_type="x"),
        make_attribution_link(pending, 7, conversion_type=None),
    ]
    links += [
        make_attribution_link(pending, 7, conversion_created="2015-10-05 12:00:01")
    ]
    audit_df = integrity.attribution_link_audit(
        spark, source_of([approved, approved, pending], log_attributions=links)
    )
    assert values(audit_df, "verdict", "links", "conversions") == [
        ("not_approved", 1, 1),
        ("ok", 2, 1),
        ("orphan", 1, 0),
        *((f"other_{mismatch}", 1, 1) for mismatch in ("tenant", "time", "type")),
    ]


def test_each_repeated_install_row_inflates_user_revenue(spark, source_of):
    install = make_conversion("a", kind="install")
    rows = [
        install,
        install,
        make_conversion("a", kind="install"),
        make_payment("a", 5),
        make_conversion("b", kind="install"),
    ]
    assert collect_rows(revenue.repeated_install_inflation(spark, source_of(rows))) == [
        (1, "a", 3, 2, 5, 10)
    ]


def test_only_rows_received_after_event_date_trigger_restatement(spark, source_of):
    rows = [
        make_payment("a", 5, log_received="2015-10-05 23:59:59"),
        make_payment("never restated", 1, "2015-10-06"),
    ]
    rows += [
        make_payment("a", -2, log_received="2015-10-06"),
        make_conversion("b", log_received="2015-10-07"),
    ]
    assert [
        row[3:]
        for row in collect_rows(lateness.extract_restatement(spark, source_of(rows)))
    ] == [(2, 1, 2, 5, 3)]


def test_install_is_inactive_without_subsequent_approved_activity(spark, source_of):
    rejected = make_conversion("r", kind="install", log_status="rejected", costs=2)
    rows = [
        rejected,
        rejected,
        make_conversion("r", "2015-10-06", log_status="pending"),
        make_conversion(None, kind="install"),
    ]
    rows += [make_conversion("a", kind="install"), make_conversion("a")]
    rows += [make_conversion("b", kind="install"), make_conversion("b", "2015-10-04")]
    assert collect_rows(fraud.publisher_traffic_quality(spark, source_of(rows))) == [
        (1, 4, None, 4, 1, 3, 2, 0.25, 0.75)
    ]
