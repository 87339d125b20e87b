"""Figures across all people: per day, per weekday, per week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import week_start
from dailyvitals.functions.numeric import mean_long, mean_of

# percentile_approx accuracy: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.01


def population_daily(daily: DataFrame) -> DataFrame:
    """Per calendar day: people logging, mean steps, sleep, mood and score,
    and the share who worked out."""
    return daily.groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("users"),
        mean_long(F.col("steps")).alias("avg_steps"),
        mean_of(F.col("sleep_hours")).alias("avg_sleep"),
        mean_of(F.col("mood_score")).alias("avg_mood"),
        mean_of(F.col("daily_health_score")).alias("avg_score"),
        mean_long(F.col("workout_completed")).alias("workout_share"),
    )


def approx_step_quantiles(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """10th, 50th and 90th percentile of daily steps per weekday.

    ``percentile_approx`` merges fixed-size sketches, so each map task
    ships one sketch per weekday however many rows it read; the seven
    weekday groups never gather raw rows in one task.
    """
    q = F.percentile_approx("steps", [0.1, 0.5, 0.9], accuracy)
    return staged.where(F.col("steps").isNotNull()).groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("values"), q.alias("_q")
    ).select(
        "day_of_week", "values",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def approx_score_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of the daily score per calendar day."""
    q = F.percentile_approx("daily_health_score", [0.5, 0.9], accuracy)
    return daily.where(F.col("daily_health_score").isNotNull()).groupBy("metric_date").agg(
        F.count(F.lit(1)).alias("values"), q.alias("_q")
    ).select("metric_date", "values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_weekly_active_users(curated: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct people per Monday-based week (HyperLogLog++),
    with the exact number of days."""
    return curated.groupBy(week_start(F.col("metric_date")).alias("week_start")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users"),
        F.count(F.lit(1)).alias("days"),
    )


def _population_sql():
    from dailyvitals.functions.sql_text import sql_mean, sql_mean_long
    from dailyvitals.operators.daily import DAILY_SUMMARY_CTES

    return f"""
WITH {DAILY_SUMMARY_CTES}
SELECT metric_date, count(*) AS users, {sql_mean_long('steps')} AS avg_steps,
       {sql_mean('sleep_hours')} AS avg_sleep, {sql_mean('mood_score')} AS avg_mood,
       {sql_mean('daily_health_score')} AS avg_score, {sql_mean_long('workout_completed')} AS workout_share
FROM daily GROUP BY metric_date
"""


POPULATION_DAILY_SQL = _population_sql()
