"""Spend response curves per publisher, and optimal budget allocation across publishers.

Daily installs are modelled as ``base + max_lift * x / (x + half_saturation)``, where ``x`` is the recent spend on
clicks and impressions, carried over with geometric decay (adstock). Per-install costs are excluded from the spend,
since they result from installs rather than cause them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.defaults import LOG_WINDOW
from touchmark.functions.dates import date_range, day
from touchmark.functions.measures import or_default, ratio, sums, sums_or_zero
from touchmark.functions.traffic import all_not_null, is_clean, is_production
from touchmark.operators.aggregates import union_facts
from touchmark.operators.filters import filter_by_window
from touchmark.params import DateWindow
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, Tables, open_tables

# Candidate adstock rates (the fraction of a day's effect that remains the next day), and the adstock window in days.
CARRYOVERS = (0.0, 0.2, 0.4, 0.6, 0.8)
CARRYOVER_DAYS = 14

# Candidate values for the spend that yields half of the maximum lift, as multiples of the mean daily spend.
HALF_SATURATIONS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)

# Minimum number of training days and minimum t-statistic of the lift for a curve to be trusted.
MIN_DAYS = 21
MIN_T_VALUE = 3

_PUBLISHER_KEYS = ["advertiser_id", "publisher_id"]


def _build_daily_series(tables: Tables, window: DateWindow) -> DataFrame:
    """Return each paid publisher's daily ``spend`` and ``installs`` over the window, zero-filling missing days."""
    keys = ["advertiser_id", "publisher_id", day("log_created").alias("date")]
    touches = filter_by_window(tables["log_attributables"], window).filter(
        is_production()
    )
    conversions = filter_by_window(tables["log_conversions"], window).filter(
        is_clean() & (F.col("installs") != 0)
    )
    facts = union_facts(
        touches.groupBy(*keys).agg(*sums(spend="costs")),
        conversions.withColumnRenamed("install_publisher_id", "publisher_id")
        .groupBy(*keys)
        .agg(*sums("installs")),
    )
    # Each active day expands to fill the date gap after it; the first one also fills the gap before it.
    date_order_window = Window.partitionBy(*_PUBLISHER_KEYS).orderBy("busy_day")
    fill_start = F.when(
        F.row_number().over(date_order_window) == 1, F.lit(window.start)
    ).otherwise(F.col("busy_day"))
    fill_end = or_default(
        F.date_sub(F.lead("busy_day").over(date_order_window), 1), window.end
    )
    is_active = F.col("date") == F.col("busy_day")
    return (
        facts.filter(all_not_null("advertiser_id") & (F.col("publisher_id") > 0))
        # The last shuffle of the fit. Spark would coalesce its small partitions, but the rows are yet to be exploded.
        .repartition(
            facts.sparkSession.sparkContext.defaultParallelism, *_PUBLISHER_KEYS
        )
        .groupBy(*_PUBLISHER_KEYS, F.col("date").alias("busy_day"))
        .agg(*sums_or_zero("spend", "installs"))
        .withColumns({"since": fill_start, "until": fill_end})
        .withColumn("date", F.explode(date_range("since", "until")))
        .withColumns(
            {
                name: F.greatest(F.when(is_active, F.col(name)), F.lit(0.0))
                for name in ("spend", "installs")
            }
        )
        .select(*_PUBLISHER_KEYS, "date", "spend", "installs")
    )


def _compute_candidate_responses(series: DataFrame, train_end: date) -> DataFrame:
    """Expand each day to one row per candidate curve, with its ``response`` between 0 and 1."""
    publisher_window = Window.partitionBy(*_PUBLISHER_KEYS)
    decay = F.col("carryover")
    decayed_sum = F.aggregate(
        "recent_spend", F.lit(0.0), lambda acc, spend: acc * decay + spend
    )
    adstock = decayed_sum * (1 - decay) / (1 - F.pow(decay, CARRYOVER_DAYS))
    adstock_window = publisher_window.orderBy("date").rowsBetween(1 - CARRYOVER_DAYS, 0)
    return (
        series.withColumn("held_out", F.col("date") > train_end)
        .withColumn(
            "usual_spend",
            F.avg(F.when(~F.col("held_out"), F.col("spend"))).over(publisher_window),
        )
        .withColumn("recent_spend", F.collect_list("spend").over(adstock_window))
        .withColumn("carryover", F.explode(F.lit(list(CARRYOVERS))))
        .withColumn("carried", adstock)
        .withColumn("multiple", F.explode(F.lit(list(HALF_SATURATIONS))))
        .withColumn("half_saturation", F.col("multiple") * F.col("usual_spend"))
        .withColumn(
            "response",
            or_default(
                ratio("carried", F.col("carried") + F.col("half_saturation")), 0
            ),
        )
    )


def _fit_best_curves(candidates: DataFrame) -> DataFrame:
    """Fit every candidate by least squares in one aggregation, and keep each publisher's best by R-squared."""
    is_holdout = F.col("held_out")
    train_y, train_x = (
        F.when(~is_holdout, F.col(name)) for name in ("installs", "response")
    )
    holdout_y, holdout_x = (
        F.when(is_holdout, F.col(name)) for name in ("installs", "response")
    )
    base = F.regr_intercept(train_y, train_x)
    lift = F.regr_slope(train_y, train_x)

    def compute_holdout_rmse(base: Column, lift: Column) -> Column:
        bias = F.avg(holdout_y) - base - lift * F.avg(holdout_x)
        variance = (
            F.var_pop(holdout_y)
            - 2 * lift * F.covar_pop(holdout_y, holdout_x)
            + lift**2 * F.var_pop(holdout_x)
        )
        return F.sqrt(F.abs(bias**2 + variance))

    rank_window = Window.partitionBy(*_PUBLISHER_KEYS).orderBy(
        F.desc("r_squared"), "carryover", "multiple"
    )
    return (
        candidates.groupBy(*_PUBLISHER_KEYS, "carryover", "multiple", "half_saturation")
        .agg(
            F.count(train_y).alias("days"),
            F.avg("spend").alias("daily_spend"),
            F.avg("installs").alias("daily_installs"),
            base.alias("base_installs"),
            lift.alias("max_lift"),
            F.when(
                lift > 0, ratio(lift**2 * F.var_pop(train_x), F.var_pop(train_y))
            ).alias("r_squared"),
            compute_holdout_rmse(base, lift).alias("holdout_error"),
            compute_holdout_rmse(F.avg(train_y), F.lit(0)).alias("flat_holdout_error"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
    )


def with_proposed_spend(curves: DataFrame, max_shift: float) -> DataFrame:
    """Reallocate each advertiser's spend across its trusted publishers to equalise their marginal returns.

    For a common ``level``, a publisher is allocated ``level * sqrt(max_lift * half_saturation) - half_saturation``,
    clamped to within the fraction ``max_shift`` of its current spend. The total is piecewise linear in the level, with
    a breakpoint at each publisher's lower and upper bound, so the level that spends the budget is found exactly.
    """
    spend = F.col("daily_spend")
    half_saturation = F.col("half_saturation")
    weight = F.sqrt(F.col("max_lift") * half_saturation)
    budget_window = Window.partitionBy("advertiser_id", "is_trusted")

    # Each publisher gets one row per breakpoint: side -1 at its lower bound and side 1 at its upper bound.
    side = F.col("side")
    breakpoint_window = budget_window.orderBy("bend")
    slope = F.sum(-side * weight).over(breakpoint_window)
    # At each breakpoint: the spend above the lower bounds, the remaining budget, and the level increase it allows.
    allocated = slope * F.col("bend") + F.sum(side * weight * F.col("bend")).over(
        breakpoint_window
    )
    unspent = F.sum(F.when(side < 0, spend * max_shift)).over(budget_window) - allocated
    step = F.least(
        ratio(unspent, F.greatest(slope, F.lit(0))),
        F.lead("bend").over(breakpoint_window) - F.col("bend"),
    )

    target_spend = F.max("level").over(budget_window) * weight - half_saturation
    clamped_spend = F.least(
        F.greatest(target_spend, spend * (1 - max_shift)), spend * (1 + max_shift)
    )
    return (
        curves.withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumn(
            "bend", ratio(spend * (1 + side * max_shift) + half_saturation, weight)
        )
        .withColumn("level", F.when(unspent >= 0, F.col("bend") + or_default(step, 0)))
        .withColumn(
            "proposed_spend",
            F.when(F.col("is_trusted"), clamped_spend).otherwise(spend),
        )
        .filter(side > 0)
        .drop("side", "bend", "level")
    )


def spend_response_model(
    spark: SparkSession,
    source: Source,
    window: DateWindow = LOG_WINDOW,
    holdout_days: int = 14,
    max_shift: float = 0.5,
) -> DataFrame:
    """Fit a response curve per advertiser and publisher, and propose a daily spend that preserves each total budget.

    Daily figures are means over all days of the ``window``, including days without activity.

    Spend changes by at most the fraction ``max_shift``, since a curve extrapolates poorly beyond the spend it was
    fitted to. A publisher without a significant response is not trusted: its curve columns are null and its spend is
    unchanged. The window's last ``holdout_days`` are excluded from the fit; ``holdout_error`` is the curve's root mean
    squared error on them, and ``flat_holdout_error`` is that of a constant baseline that ignores spend.
    ``extra_installs`` is the expected daily gain from the proposal.
    """
    if not 0 <= max_shift <= 1:
        raise ValueError(f"max_shift must be between 0 and 1, got {max_shift}")
    series = _build_daily_series(open_tables(spark, source), window)
    curves = _fit_best_curves(
        _compute_candidate_responses(series, window.end - timedelta(holdout_days))
    )
    r_squared = F.col("r_squared")
    days = F.col("days")
    is_significant = (days >= MIN_DAYS) & (
        r_squared * (days - 2) >= (1 - r_squared) * MIN_T_VALUE**2
    )
    curve_cols = [
        "carryover",
        "half_saturation",
        "base_installs",
        "max_lift",
        "r_squared",
        "holdout_error",
    ]
    result = (
        curves.withColumn("is_trusted", or_default(is_significant, False))
        .withColumns(
            {name: F.when(F.col("is_trusted"), F.col(name)) for name in curve_cols}
        )
        .transform(with_proposed_spend, max_shift)
    )

    def predict_lift(spend_col: str) -> Column:
        return F.col("max_lift") * ratio(
            spend_col, F.col(spend_col) + F.col("half_saturation")
        )

    gain = or_default(
        predict_lift("proposed_spend") - predict_lift("daily_spend"), 0
    ).alias("extra_installs")
    stat_cols = ["days", "daily_spend", "daily_installs", "is_trusted"]
    return to_output_types(
        result,
        *_PUBLISHER_KEYS,
        *stat_cols,
        *curve_cols,
        "flat_holdout_error",
        "proposed_spend",
        gain,
    )
