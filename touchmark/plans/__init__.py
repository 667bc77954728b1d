"""The fifteen standard reports as lazy DataFrame plans, and the modules that group them."""

from touchmark.plans.acquisition import (
    assisted_installs,
    clicks_installs_engagement,
    clicks_reengagement,
    device_engagements_clicks,
    engagements_by_event_name,
)
from touchmark.plans.active_users import (
    dau_revenue,
    mau_revenue,
    mau_revenue_daily,
    wau_events_revenue,
)
from touchmark.plans.cohorts import (
    cohort_revenue_events,
    lifetime_value,
    lifetime_value_geo,
    ltv_installs_day,
    reengagement_value_day,
    retention_24h,
)
from touchmark.plans.report import Report

REPORTS = {
    report.name: report
    for report in (
        assisted_installs,
        clicks_installs_engagement,
        clicks_reengagement,
        cohort_revenue_events,
        dau_revenue,
        device_engagements_clicks,
        engagements_by_event_name,
        lifetime_value,
        lifetime_value_geo,
        ltv_installs_day,
        mau_revenue,
        mau_revenue_daily,
        reengagement_value_day,
        retention_24h,
        wau_events_revenue,
    )
}

# Reports used by each dashboard: engagement, user acquisition and lifetime value.
MODULES = {
    "Engagement": (retention_24h,),
    "UA": (dau_revenue, clicks_installs_engagement),
    "LTV": (retention_24h, lifetime_value_geo, ltv_installs_day),
}


def find_report(name: str) -> Report:
    """Look up a standard report by name."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return REPORTS[name]
