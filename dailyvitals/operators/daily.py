"""Daily health summary: moving averages, week-back values, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyvitals.functions.numeric import window_mean, window_mean_long
from dailyvitals.functions.rules import daily_health_score, steps_wow_change, weight_wow_change

SUMMARY_COLUMNS = [
    "user_id", "metric_date", "day_of_week", "steps", "sleep_hours", "workout_completed",
    "workout_minutes", "mood_score", "energy_level", "weight_lbs", "hrv", "steps_7day_avg",
    "sleep_7day_avg", "mood_7day_avg", "weight_7day_avg", "steps_last_week", "weight_last_week",
    "steps_wow_change_pct", "weight_wow_change_lbs", "daily_health_score",
]


def by_user_in_date_order():
    return Window.partitionBy("user_id").orderBy("metric_date")


def moving_averages(staged: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of steps, sleep, mood and weight over this row and the
    ``rows - 1`` before it; early rows average what exists."""
    frame = by_user_in_date_order().rowsBetween(-(rows - 1), 0)
    return staged.withColumns(
        {
            "steps_7day_avg": window_mean_long(F.col("steps"), frame),
            "sleep_7day_avg": window_mean(F.col("sleep_hours"), frame),
            "mood_7day_avg": window_mean(F.col("mood_score"), frame),
            "weight_7day_avg": window_mean(F.col("weight_lbs"), frame),
        }
    )


def last_week_values(staged: DataFrame, offset: int = 7) -> DataFrame:
    """Steps and weight ``offset`` rows back; NULL on the first rows."""
    w = by_user_in_date_order()
    return staged.withColumns(
        {
            "steps_last_week": F.lag("steps", offset).over(w),
            "weight_last_week": F.lag("weight_lbs", offset).over(w),
        }
    )


def daily_health_summary(staged: DataFrame, rows: int = 7, kept: tuple[str, ...] = ()) -> DataFrame:
    """One row per staged day. Frames count rows, not calendar days. Further
    columns named in ``kept`` stay.

    All window columns share one partitioning and order, so the plan has
    a single shuffle on ``user_id``, one sort and one Window operator.
    """
    enriched = last_week_values(moving_averages(staged, rows), rows)
    return enriched.withColumns(
        {
            "steps_wow_change_pct": steps_wow_change(F.col("steps"), F.col("steps_last_week")),
            "weight_wow_change_lbs": weight_wow_change(F.col("weight_lbs"), F.col("weight_last_week")),
            "daily_health_score": daily_health_score(
                F.col("steps"), F.col("sleep_hours"), F.col("workout_completed"), F.col("mood_score")
            ),
        }
    ).select(*SUMMARY_COLUMNS, *kept)


def newest_first(daily: DataFrame) -> DataFrame:
    """Per person, newest day first (a global sort: use for reports)."""
    return daily.orderBy("user_id", F.col("metric_date").desc())


def daily_summary_ctes(staged_ctes: str) -> str:
    """Equivalent SQL CTEs ``windowed`` and ``daily`` over CTEs that define
    ``staged``."""
    from dailyvitals.functions.sql_text import sql_mean, sql_mean_long, sql_ratio, sql_rnd

    w7 = "OVER (PARTITION BY user_id ORDER BY metric_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    score = (
        "steps / 10000e0 * 3e0 + sleep_hours / 8e0 * 2e0 + workout_completed * 2e0 + mood_score / 10e0 * 3e0"
    )
    return staged_ctes + f""",
windowed AS (
  SELECT user_id, metric_date, day_of_week, steps, sleep_hours, workout_completed, workout_minutes,
         mood_score, energy_level, weight_lbs, hrv,
         {sql_mean_long('steps', w7)} AS steps_7day_avg,
         {sql_mean('sleep_hours', w7)} AS sleep_7day_avg,
         {sql_mean('mood_score', w7)} AS mood_7day_avg,
         {sql_mean('weight_lbs', w7)} AS weight_7day_avg,
         lag(steps, 7) OVER (PARTITION BY user_id ORDER BY metric_date) AS steps_last_week,
         lag(weight_lbs, 7) OVER (PARTITION BY user_id ORDER BY metric_date) AS weight_last_week
  FROM staged
),
daily AS (
  SELECT *,
         {sql_rnd(sql_ratio('steps - steps_last_week', 'steps_last_week') + ' * 100e0', 1)} AS steps_wow_change_pct,
         {sql_rnd('(weight_lbs - weight_last_week)', 1)} AS weight_wow_change_lbs,
         {sql_rnd('(' + score + ')', 1)} AS daily_health_score
  FROM windowed
)
"""


# Equivalent SQL: adds ``windowed`` and ``daily`` to the staged-day CTEs.
def _daily_ctes():
    from dailyvitals.operators.staging import STAGED_DAYS_CTES

    return daily_summary_ctes(STAGED_DAYS_CTES)


DAILY_SUMMARY_CTES = _daily_ctes()

DAILY_HEALTH_SUMMARY_SQL = f"WITH {DAILY_SUMMARY_CTES} SELECT * FROM daily"
