"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from dataclasses import replace

import pytest

from tests.jobs import discover_jobs, job_name
from tests.rows import make_conversion
from touchmark import plans
from touchmark.defaults import DEFAULT_REPORT_PARAMS
from touchmark.loads.extracts import conversion_log_load
from touchmark.sources.store import StoredTable
from touchmark.sources.tables import open_tables


@pytest.fixture
def plan_of(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


def find_log_scans(plan: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and "/log_" in line
    ]


@pytest.mark.parametrize("report", plans.REPORTS.values(), ids=plans.REPORTS)
def test_report_scans_logs_at_most_twice(
    spark, hostile, plan_of, like_a_cluster, report
):
    report_df = report(open_tables(spark, hostile), DEFAULT_REPORT_PARAMS)
    report_df.collect()
    final_plan = plan_of(report_df).partition("== Initial Plan ==")[0]
    assert 1 <= len(find_log_scans(final_plan)) <= 2


def test_dimension_join_respects_broadcast_threshold(spark, sample, plan_of, settings):
    def get_join_strategies() -> set[str]:
        return set(
            re.findall(
                r"\w+Join",
                plan_of(
                    plans.dau_revenue(open_tables(spark, sample), DEFAULT_REPORT_PARAMS)
                ),
            )
        )

    assert get_join_strategies() == {"BroadcastHashJoin"}
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert get_join_strategies() == {"SortMergeJoin"}


def test_date_window_prunes_log_partitions(spark, source_of, plan_of, tmp_path):
    source = source_of(
        [make_conversion(at="2015-09-30 23:59"), make_conversion(at="2015-11-30 23:59")]
    )
    conversion_log_load(spark, source, tmp_path)
    tables = {
        **open_tables(spark, source),
        "log_conversions": StoredTable(spark, tmp_path / "conversions").read(),
    }
    report_df = plans.dau_revenue(tables, DEFAULT_REPORT_PARAMS)
    assert re.search(
        r"PartitionFilters: \[[^]]*log_date#\d+ >= 2015-10-01[^]]*< 2015-12-01",
        plan_of(report_df),
    )
    assert report_df.count() == 1


@pytest.mark.parametrize(
    "job",
    [
        job
        for job in discover_jobs()
        if re.search("analytics|audits|sketches", job.__module__)
    ],
    ids=job_name,
)
def test_analysis_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, hostile, plan_of, monkeypatch, job
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    captured_plans = []
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: captured_plans.append(plan_of(df)) or original_checkpoint(df),
    )
    captured_plans.append(plan_of(job(spark, hostile)))
    for plan in captured_plans:
        assert not re.search(
            r"Python|Pandas|Arrow|Coalesce 1\b|CartesianProduct|NestedLoop", plan
        )
        assert not re.search(
            r"Sort .*\n.*Exchange SinglePartition|Window .*\n.*Exchange SinglePartition",
            plan,
        )
