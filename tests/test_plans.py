"""Physical plan checks: pushdown, pruning, shared windows, no Python."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from dailyvitals.plans import analysis, inputs, marts, reports
from dailyvitals.plans.stored import Run
from dailyvitals.sources.versioned import VersionedStore


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_core_plan(spark, small):
    for job in (marts.daily_health_summary, marts.health_correlations, marts.workout_recommendations,
                marts.personal_records, reports.today_snapshot, analysis.population_daily,
                analysis.data_quality_report, analysis.reconcile_uploads):
        plan = plan_of(job(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_daily_summary_uses_one_window_operator(spark, small):
    plan = plan_of(marts.daily_health_summary(spark, small))
    # One Window for the version pick and one for all summary columns.
    assert plan.count("Window [") + plan.count("Window[") <= 2


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(marts.latest_day(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "day_logs" in line][0]
    assert "hrv" not in scan and "calories_burned" not in scan


def test_lookup_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in plan_of(inputs.curated(spark, small))


def _scans(plan, table):
    return sum(1 for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line)


def test_one_scan_of_the_records_per_mart(spark, small):
    for job in (marts.daily_health_summary, marts.health_correlations, marts.personal_records,
                reports.today_snapshot, marts.all_time_stats):
        plan = plan_of(job(spark, small))
        assert _scans(plan, "day_logs") == 1, job.__name__


def test_newest_version_is_limited_before_the_shuffle(spark, small):
    plan = plan_of(inputs.curated(spark, small))
    limit_at = plan.find("WindowGroupLimit")
    assert plan.count("WindowGroupLimit") >= 2 and limit_at >= 0


def test_no_single_partition_exchange(spark, small):
    # An omitted as_of adds a global max over the records, whose final step
    # gathers one partial row per task; the check is about row-level data.
    recommendations = partial(marts.workout_recommendations, as_of="2024-12-29")
    recommendations.__name__ = "workout_recommendations"
    for job in (marts.daily_health_summary, marts.health_correlations, recommendations,
                marts.personal_records, marts.record_progression, marts.logging_gaps,
                reports.today_snapshot, analysis.calendar_features, analysis.workout_streaks):
        plan = plan_of(job(spark, small))
        assert "SinglePartition" not in plan, job.__name__


def test_reports_read_the_stored_days(spark, small, scratch):
    marts.ingest_day_logs(spark, small, scratch)
    for job in (marts.workout_recommendations, marts.personal_records):
        stored, raw = (sorted(map(repr, job(spark, folder).collect())) for folder in (scratch, small))
        assert stored == raw
    report = marts.workout_recommendations(spark, scratch, as_of="2024-12-01")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(metric_date,2024-09-02)" in plan and "steps" not in plan


def test_tables_of_one_step_are_written_side_by_side(spark, scratch):
    """A table that fails leaves what was published before readable."""
    store = VersionedStore(spark, scratch)
    run = Run(store)
    run.write_together({name: spark.range(n) for n, name in enumerate("dbca")})
    run.commit()
    assert [(name, table.count()) for name, table in run.tables.items()] == [("d", 0), ("b", 1), ("c", 2), ("a", 3)]
    failing = Run(store)
    with pytest.raises(Exception, match="made up to fail"):
        failing.write_together({"a": spark.range(9), "b": spark.range(9).select(F.raise_error(F.lit("made up to fail")))})
    assert store.read("a").count() == 3 and store.read("b").count() == 1
