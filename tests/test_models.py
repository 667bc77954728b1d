"""Tests for models: label correctness, holdout accuracy, temporal leakage and recovery of known effects."""

from datetime import datetime, timedelta
from math import ceil
from random import Random

import numpy as np
import pandas as pd
import pytest
from tests.rows import make_conversion, make_payment, make_touch, values
from touchmark import DateWindow
from touchmark.definitions import load_sql_definition
from touchmark.functions.traffic import USER_KEY
from touchmark.models.churn import churn_prediction
from touchmark.models.early_value import ltv_prediction, payer_prediction
from touchmark.models.holdout import holdout_lift
from touchmark.models.rejections import rejected_install_scoring
from touchmark.models.segments import user_segments
from touchmark.models.spend import spend_response_model, with_proposed_spend
from touchmark.models.uplift import reengagement_uplift
from touchmark.sources.tables import read_conversions

USER_ACTION_SQL = load_sql_definition("is_user_action")


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_auc_and_calibration(
    labels: pd.Series, scores: pd.Series, min_auc: float
) -> None:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    area_under_roc = (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert min(positives, negatives) >= 100
    assert area_under_roc >= min_auc
    assert scores.between(0, 1).all() and scores.mean() == pytest.approx(
        labels.mean(), abs=0.05
    )


@pytest.mark.parametrize("clone_payments", [0, 30_000])
def test_ltv_ranking_and_calibration_on_holdout_users(
    spark, large_sample, source_of, clone_payments
):
    install_time = datetime(2015, 10, 5)
    outlier_rows = [
        make_payment("clone", 5, install_time + timedelta(minutes=n))
        for n in range(clone_payments)
    ]
    outlier_rows.append(make_conversion("clone", install_time, "install"))
    conversions_df = read_conversions(spark, large_sample).union(
        read_conversions(spark, source_of(outlier_rows))
    )
    holdout_pdf = to_pandas_df(
        ltv_prediction(spark, {"log_conversions": conversions_df})
    ).query("held_out")
    top_quintile_pdf = holdout_pdf.nlargest(ceil(len(holdout_pdf) / 5), "predicted")
    assert top_quintile_pdf.later_revenues.sum() >= holdout_pdf.later_revenues.sum() / 2
    assert (
        1 / 1.5 <= holdout_pdf.predicted.sum() / holdout_pdf.later_revenues.sum() <= 1.5
    )


def test_churn_auc_and_calibration_on_subsequent_weeks(spark, large_sample):
    users_pdf = to_pandas_df(churn_prediction(spark, large_sample))
    assert_auc_and_calibration(users_pdf.churned, users_pdf.score, 0.72)


def test_rejection_auc_and_calibration_on_holdout_installs(spark, large_sample):
    installs_pdf = (
        to_pandas_df(rejected_install_scoring(spark, large_sample))
        .query("held_out")
        .dropna()
    )
    assert_auc_and_calibration(installs_pdf.rejected, installs_pdf.score, 0.7)


def test_uplift_recovers_known_effect_despite_selection_bias(spark, source_of):
    """Publisher 1 has a true uplift of $3. Publisher 2 has none, but re-engages only high spenders."""
    rng = Random(0)
    rows = [make_conversion("closes the log", "2015-11-30")]
    for index in range(600):
        user, is_high_spender = f"u{index}", index % 2
        publisher = rng.choice([None, None, 1, 2 if is_high_spender else None])
        rows.append(make_payment(user, 20 * is_high_spender, "2015-10-06"))
        reengagement = (
            {"is_reengagement": 1, "reengagement_publisher_id": publisher, "costs": 0.5}
            if publisher
            else {}
        )
        rows.append(
            make_payment(
                user,
                20 * is_high_spender + 3 * (publisher == 1) + rng.random(),
                "2015-10-20",
                **reengagement,
            )
        )
    uplift_pdf = (
        to_pandas_df(reengagement_uplift(spark, source_of(rows)))
        .set_index("reengagement_publisher_id")
        .sort_index()
    )
    assert list(uplift_pdf.uplift_per_user) == pytest.approx([3, 0], abs=0.15)
    assert list(uplift_pdf.uplift_over_returners) == pytest.approx(
        list(uplift_pdf.uplift_per_user)
    )
    assert uplift_pdf.revenues_per_user[2] > uplift_pdf.revenues_per_user[1]
    assert uplift_pdf.standard_error.between(0.02, 0.06).all()
    assert (uplift_pdf.matched_users == uplift_pdf.reengaged_users).all() and (
        uplift_pdf.costs == uplift_pdf.matched_users / 2
    ).all()


def test_spend_model_recovers_known_response_curves_and_preserves_total_budget(
    spark, source_of
):
    """Publisher 1 has a strong response with carryover, 2 a weak response without carryover, and 3 no response."""
    rng = Random(0)
    touches, installs = [], []
    for publisher, carryover, max_lift in [(1, 0.6, 2000), (2, 0.0, 300), (3, 0.0, 0)]:
        adstock = 0.0
        for day in range(120):
            event_time = datetime(2015, 9, 1) + timedelta(day)
            spend = rng.uniform(0, 200)
            adstock = carryover * adstock + (1 - carryover) * spend
            install_count = round(
                50 + max_lift * adstock / (adstock + 100) + rng.gauss(0, 2)
            )
            touches.append(make_touch(event_time, publisher_id=publisher, costs=spend))
            installs.append(
                make_conversion(
                    at=event_time,
                    kind="install",
                    install_publisher_id=publisher,
                    installs=install_count,
                )
            )
    window = DateWindow("2015-09-01", "2015-12-29")
    result_pdf = to_pandas_df(
        spend_response_model(
            spark, source_of(installs, log_attributables=touches), window
        )
    )
    strong, weak, flat = result_pdf.sort_values("publisher_id").itertuples()
    assert (strong.carryover, weak.carryover, flat.is_trusted) == (0.6, 0.0, False)
    assert (strong.max_lift, weak.max_lift, strong.half_saturation) == pytest.approx(
        (2000, 300, 100), rel=0.15
    )
    assert strong.holdout_error < strong.flat_holdout_error / 10
    assert (
        strong.proposed_spend > strong.daily_spend
        and flat.proposed_spend == flat.daily_spend
    )
    assert (
        result_pdf.proposed_spend.sum() == pytest.approx(result_pdf.daily_spend.sum())
        and result_pdf.extra_installs.sum() > 0
    )


@pytest.mark.parametrize("max_shift", [0, 0.1, 0.5, 1])
def test_budget_allocation_matches_bisection_solution(spark, max_shift):
    rng = np.random.default_rng(0)
    curves_pdf = pd.DataFrame(
        rng.lognormal(2, 1, (300, 3)),
        columns=["daily_spend", "max_lift", "half_saturation"],
    )
    curves_pdf = curves_pdf.assign(
        advertiser_id=rng.integers(0, 80, 300), is_trusted=True
    )
    proposals_pdf = to_pandas_df(
        with_proposed_spend(spark.createDataFrame(curves_pdf), max_shift)
    )
    for _, advertiser_pdf in proposals_pdf.groupby("advertiser_id"):
        spend = advertiser_pdf.daily_spend.to_numpy()
        half_saturation = advertiser_pdf.half_saturation.to_numpy()
        low, high = 0.0, 1e6
        for _ in range(80):
            mid = (low + high) / 2
            unconstrained_spend = (
                mid * np.sqrt(advertiser_pdf.max_lift.to_numpy() * half_saturation)
                - half_saturation
            )
            allocation = unconstrained_spend.clip(
                spend * (1 - max_shift), spend * (1 + max_shift)
            )
            low, high = (mid, high) if allocation.sum() < spend.sum() else (low, mid)
        assert advertiser_pdf.proposed_spend.to_numpy() == pytest.approx(
            allocation, abs=1e-6
        )


def test_daily_spend_and_holdout_include_zero_spend_days(spark, source_of):
    touches = [
        make_touch(datetime(2015, 9, 1) + timedelta(day), costs=100)
        for day in [*range(5, 15), *range(60, 70)]
    ]
    source = source_of(
        log_attributables=[*touches, make_touch("1999-01-01", costs=100)]
    )
    result_df = spend_response_model(
        spark, source, DateWindow("2015-09-01", "2015-12-09")
    )
    assert values(result_df, "daily_spend", "days") == [(20, 86)]


def test_uplift_matches_dormant_users_and_ignores_clock_skew_for_week_completeness(
    spark, source_of
):
    reengagement = {"is_reengagement": 1, "reengagement_publisher_id": 7}
    rows = [
        make_conversion(user, "2015-09-01")
        for user in ("sleeper", "returner", "gone", "gone too", "and gone")
    ]
    rows += [
        make_payment("sleeper", 10, "2015-10-20", **reengagement),
        make_payment("returner", 4, "2015-10-21"),
    ]
    rows += [
        make_payment("returner", 1, "2015-11-30", **reengagement),
        make_conversion("clock", "2017-01-01", log_received="2015-11-30"),
    ]
    columns = [
        "reengaged_users",
        "unfinished_users",
        "matched_users",
        "uplift_per_user",
        "uplift_over_returners",
    ]
    assert values(reengagement_uplift(spark, source_of(rows)), *columns) == [
        (2, 1, 1, 10 - 4 / 4, 10 - 4)
    ]


def test_holdout_lift_adjusts_for_group_imbalance(spark, source_of):
    """True lift is $2. Payers spend $20 at baseline and are mostly treated, so the naive difference in means is $14."""
    rows, exposures = [], []
    users = [(True, False)] * 4 + [(True, True), (False, False)] + [(False, True)] * 4
    for index, (is_payer, held_out) in enumerate(users):
        user = f"u{index}"
        rows += [make_payment(user, 1, "2015-10-10")] * is_payer + [
            make_payment(user, 20 * is_payer + 2 * (not held_out), "2015-10-21")
        ]
        for event_time, is_control in [
            ("2015-10-20", held_out),
            ("2015-10-22", not held_out),
        ]:
            exposure = {
                "advertiser_id": 1,
                "publisher_id": 7,
                USER_KEY: user,
                "log_created": event_time,
                "held_out": is_control,
            }
            exposures.append({"exposure_id": len(exposures), **exposure})
    [result] = holdout_lift(
        spark, source_of(rows + rows[:3], reengagement_exposures=exposures)
    ).collect()
    assert tuple(result) == (1, 7, 5, 5, 5, 2, 0)
