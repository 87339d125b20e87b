"""Jobs for the report page's data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailyvitals.operators import records, reports
from dailyvitals.operators.recommendations import recommendation_table as recommendation_table_op
from dailyvitals.plans import inputs
from dailyvitals.plans.marts import workout_recommendations


def today_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return reports.today_snapshot(inputs.daily(spark, root))


def steps_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.steps_trend(inputs.daily(spark, root), inputs.resolve_as_of(spark, root, as_of))


def sleep_mood_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.sleep_mood_trend(inputs.staged(spark, root), inputs.resolve_as_of(spark, root, as_of))


def weight_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.weight_trend(inputs.daily(spark, root), inputs.resolve_as_of(spark, root, as_of))


def score_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.score_trend(inputs.daily(spark, root), inputs.resolve_as_of(spark, root, as_of))


def record_progress(spark: SparkSession, root: str) -> DataFrame:
    return reports.record_progress(records.personal_records(inputs.staged(spark, root)))


def week_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.week_summary(inputs.staged(spark, root), inputs.resolve_as_of(spark, root, as_of))


def goal_attainment(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return reports.goal_attainment(inputs.daily(spark, root), inputs.resolve_as_of(spark, root, as_of))


def recommendation_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return recommendation_table_op(workout_recommendations(spark, root, as_of))
