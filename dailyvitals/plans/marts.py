"""Jobs for the staging model, the four marts and their building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyvitals.operators import correlations, profiling, recommendations, records, weekly
from dailyvitals.operators.curate import curated_days, rejected_records
from dailyvitals.operators.staging import workout_days as workout_days_op
from dailyvitals.plans import inputs
from dailyvitals.plans.stored import store_tables
from dailyvitals.session import new_run_folder


def ingest_day_logs(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Replace the stored curated days and the quarantine, and return the
    curated days: the newest valid version per person and day. The table
    ``load_report`` beside them counts records read, rejected and loaded.

    The days are stored by month and in order of date, so that a report on
    recent days skips the files, or the parts of files, of all others."""
    logs = inputs.day_logs(spark, root)
    days = curated_days(logs, inputs.workout_kinds(spark, root))
    # Adaptive execution sizes the files from what the cleaning gave, which a
    # range partitioning would run twice to find its bounds.
    by_month = days.withColumn("_month", F.trunc("metric_date", "month")).hint("rebalance", "_month")
    store_dir = store_dir or new_run_folder(spark, "ingest")
    tables = store_tables(
        spark,
        {
            "curated_days": by_month.sortWithinPartitions("metric_date", "user_id").drop("_month"),
            "quarantine_day_logs": rejected_records(logs),
        },
        store_dir,
    )
    counts = spark.range(1).select(
        logs.select(F.count("*")).scalar().alias("records_read"),
        tables["quarantine_day_logs"].select(F.count("*")).scalar().alias("records_rejected"),
        tables["curated_days"].select(F.count("*")).scalar().alias("days_loaded"),
    )
    store_tables(spark, {"load_report": counts}, store_dir)
    return tables["curated_days"]


def quarantine_day_logs(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Replace the stored quarantine and return it: rejected records with
    their reason, one row per log_id."""
    rejected = {"quarantine_day_logs": rejected_records(inputs.day_logs(spark, root))}
    return store_tables(spark, rejected, store_dir)["quarantine_day_logs"]


def stage_metrics(spark: SparkSession, root: str) -> DataFrame:
    return inputs.staged(spark, root)


def workout_days(spark: SparkSession, root: str) -> DataFrame:
    return workout_days_op(inputs.staged(spark, root))


def daily_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return inputs.daily(spark, root)


def weekly_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_aggregates(inputs.staged(spark, root))


def weekly_habit_labels(spark: SparkSession, root: str) -> DataFrame:
    return weekly.weekly_habit_labels(weekly_aggregates(spark, root))


def health_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlations.health_correlations(weekly_aggregates(spark, root))


def health_correlations_compat(spark: SparkSession, root: str) -> DataFrame:
    return correlations.health_correlations(weekly_aggregates(spark, root), compat=True)


def population_habit_buckets(spark: SparkSession, root: str) -> DataFrame:
    return correlations.population_habit_buckets(weekly_aggregates(spark, root))


def pearson_habit_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlations.pearson_habit_correlations(weekly_aggregates(spark, root))


def weekday_patterns(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return recommendations.weekday_patterns(inputs.staged(spark, root), inputs.resolve_as_of(spark, root, as_of))


def workout_recommendations(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return recommendations.workout_recommendations(
        inputs.staged(spark, root), inputs.resolve_as_of(spark, root, as_of)
    )


def population_weekday_patterns(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return recommendations.population_weekday_patterns(
        inputs.staged(spark, root), inputs.resolve_as_of(spark, root, as_of)
    )


def all_time_stats(spark: SparkSession, root: str) -> DataFrame:
    return records.all_time_stats(inputs.staged(spark, root))


def latest_day(spark: SparkSession, root: str) -> DataFrame:
    return records.latest_day(inputs.staged(spark, root))


def personal_records(spark: SparkSession, root: str) -> DataFrame:
    return records.personal_records(inputs.staged(spark, root))


def personal_records_compat(spark: SparkSession, root: str) -> DataFrame:
    return records.personal_records(inputs.staged(spark, root), compat=True)


def record_progression(spark: SparkSession, root: str) -> DataFrame:
    return records.record_progression(inputs.staged(spark, root))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.load_summary(inputs.curated(spark, root))


def load_summary_compat(spark: SparkSession, root: str) -> DataFrame:
    return profiling.load_summary(inputs.curated(spark, root), compat=True)


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dataset_profile(inputs.staged(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return profiling.preview(inputs.staged(spark, root), n)


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    logs = inputs.day_logs(spark, root)
    return profiling.load_counts(spark, logs, rejected_records(logs), inputs.curated(spark, root))


def logging_gaps(spark: SparkSession, root: str) -> DataFrame:
    return profiling.logging_gaps(inputs.curated(spark, root))
