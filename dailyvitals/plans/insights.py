"""Jobs that look for patterns in days, sessions and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailyvitals.operators import habits, membership, sessions, vitals
from dailyvitals.plans import inputs
from dailyvitals.plans.marts import weekly_aggregates, weekly_habit_labels
from dailyvitals.plans.stored import store_tables
from dailyvitals.sources.tables import read_table


def overlapping_uploads(spark: SparkSession, root: str) -> DataFrame:
    return sessions.overlapping_uploads(read_table(spark, root, "uploads"))


def weight_at_workout(spark: SparkSession, root: str) -> DataFrame:
    return vitals.weight_at_workout(inputs.staged(spark, root))


def vital_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return vitals.vital_level_shifts(inputs.staged(spark, root))


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    return vitals.unusual_days(inputs.staged(spark, root))


def active_people_any_period(
    spark: SparkSession, root: str, periods: tuple[int, ...] = membership.PERIODS, store_dir: str | None = None
) -> DataFrame:
    """Store one summary of limited size per date, ``people_by_date``, and
    answer all periods from the stored summaries."""
    summaries = {"people_by_date": membership.people_by_date(inputs.curated(spark, root))}
    return membership.active_people(store_tables(spark, summaries, store_dir)["people_by_date"], periods)


def habit_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The weekly labels are stored first, since several steps read them."""
    labels = store_tables(spark, {"weekly_habit_labels": weekly_habit_labels(spark, root)}, None)
    return habits.habit_sequences(labels["weekly_habit_labels"])


def member_groups(spark: SparkSession, root: str) -> DataFrame:
    people = store_tables(spark, {"weekly_habits": habits.weekly_habits(weekly_aggregates(spark, root))}, None)
    return habits.member_groups(people["weekly_habits"])


def membership_survival(spark: SparkSession, root: str) -> DataFrame:
    return membership.membership_survival(read_table(spark, root, "members"), inputs.day_logs(spark, root))


def log_totals_by_level(spark: SparkSession, root: str) -> DataFrame:
    return membership.log_totals_by_level(inputs.curated(spark, root))
