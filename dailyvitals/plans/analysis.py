"""Jobs for enrichment, quality, population figures and model fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailyvitals.operators import enrich, events_adapter, population, quality, regression
from dailyvitals.operators.daily import daily_health_summary
from dailyvitals.operators.staging import stage_daily_log
from dailyvitals.plans import inputs
from dailyvitals.plans.marts import weekly_aggregates
from dailyvitals.session import session_time_zone
from dailyvitals.sources.tables import read_table


def derive_missing_metrics(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_missing_metrics(inputs.staged(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_calendar(inputs.staged(spark, root))


def clamp_metrics(spark: SparkSession, root: str) -> DataFrame:
    return enrich.clamp_metrics(inputs.staged(spark, root))


def events_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return events_adapter.events_daily_metrics(read_table(spark, root, "events"))


def events_daily_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_health_summary(stage_daily_log(events_daily_metrics(spark, root)))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_report(inputs.day_logs(spark, root), inputs.workout_kinds(spark, root))


def day_versions(spark: SparkSession, root: str) -> DataFrame:
    return quality.day_versions(inputs.day_logs(spark, root), session_time_zone(spark))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_profile(day_versions(spark, root))


def member_activity(spark: SparkSession, root: str) -> DataFrame:
    return quality.member_activity(
        read_table(spark, root, "members"), inputs.curated(spark, root), session_time_zone(spark)
    )


def orphan_users(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_users(inputs.curated(spark, root), read_table(spark, root, "members"))


def unmapped_workout_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmapped_workout_types(inputs.day_logs(spark, root), inputs.workout_kinds(spark, root))


def workout_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return quality.workout_type_mix(inputs.staged(spark, root))


def reconcile_uploads(spark: SparkSession, root: str) -> DataFrame:
    return quality.reconcile_uploads(read_table(spark, root, "uploads"), inputs.day_logs(spark, root))


def population_daily(spark: SparkSession, root: str) -> DataFrame:
    return population.population_daily(inputs.daily(spark, root))


def approx_step_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return population.approx_step_quantiles(inputs.staged(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return population.approx_score_quantiles(inputs.daily(spark, root))


def approx_weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return population.approx_weekly_active_users(inputs.curated(spark, root))


def mood_drivers_regression(spark: SparkSession, root: str) -> DataFrame:
    return regression.mood_drivers_regression(weekly_aggregates(spark, root))


def workout_streaks(spark: SparkSession, root: str) -> DataFrame:
    from dailyvitals.operators.streaks import workout_streaks as streaks

    return streaks(inputs.staged(spark, root))
