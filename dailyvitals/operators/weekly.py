"""Calendar-week aggregates and habit bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import week_start
from dailyvitals.functions.numeric import mean_long, mean_of
from dailyvitals.functions.rules import activity_band, sleep_band, steps_band

WEEKLY_COLUMNS = [
    "user_id", "week_start", "avg_steps", "avg_sleep", "avg_workout", "avg_mood",
    "avg_energy", "avg_weight", "workouts_per_week",
]


def weekly_aggregates(staged: DataFrame) -> DataFrame:
    """Per person and Monday-based week: means of the non-NULL values and
    the number of workout days. Partial weeks stay.

    A hash aggregate with map-side partial sums: the shuffle carries one
    small row per person, week and map task.
    """
    return staged.groupBy("user_id", week_start(F.col("metric_date")).alias("week_start")).agg(
        mean_long(F.col("steps")).alias("avg_steps"),
        mean_of(F.col("sleep_hours")).alias("avg_sleep"),
        mean_long(F.col("workout_minutes")).alias("avg_workout"),
        mean_of(F.col("mood_score")).alias("avg_mood"),
        mean_of(F.col("energy_level")).alias("avg_energy"),
        mean_of(F.col("weight_lbs")).alias("avg_weight"),
        F.sum("workout_completed").cast("long").alias("workouts_per_week"),
    ).select(*WEEKLY_COLUMNS)


def weekly_habit_labels(weekly: DataFrame) -> DataFrame:
    """The sleep, activity and steps band of each person-week."""
    return weekly.select(
        "user_id",
        "week_start",
        "avg_sleep",
        "workouts_per_week",
        "avg_steps",
        sleep_band(F.col("avg_sleep")).alias("sleep_band"),
        activity_band(F.col("workouts_per_week")).alias("activity_band"),
        steps_band(F.col("avg_steps")).alias("steps_band"),
    )


def _weekly_ctes():
    from dailyvitals.functions.sql_text import sql_mean, sql_mean_long
    from dailyvitals.operators.staging import STAGED_DAYS_CTES

    return STAGED_DAYS_CTES + f""",
weekly AS (
  SELECT user_id, CAST(date_trunc('week', metric_date) AS DATE) AS week_start,
         {sql_mean_long('steps')} AS avg_steps,
         {sql_mean('sleep_hours')} AS avg_sleep,
         {sql_mean_long('workout_minutes')} AS avg_workout,
         {sql_mean('mood_score')} AS avg_mood,
         {sql_mean('energy_level')} AS avg_energy,
         {sql_mean('weight_lbs')} AS avg_weight,
         CAST(sum(workout_completed) AS BIGINT) AS workouts_per_week
  FROM staged GROUP BY ALL
)
"""


# Equivalent SQL: adds ``weekly`` to the staged-day CTEs.
WEEKLY_CTES = _weekly_ctes()

WEEKLY_AGGREGATES_SQL = f"WITH {WEEKLY_CTES} SELECT * FROM weekly"

WEEKLY_HABIT_LABELS_SQL = f"""
WITH {WEEKLY_CTES}
SELECT user_id, week_start, avg_sleep, workouts_per_week, avg_steps,
  CASE WHEN avg_sleep >= 8 THEN 'High Sleep (8+ hrs)' WHEN avg_sleep >= 7 THEN 'Medium Sleep (7-8 hrs)'
       ELSE 'Low Sleep (<7 hrs)' END AS sleep_band,
  CASE WHEN workouts_per_week >= 4 THEN 'High Activity (4+ workouts)'
       WHEN workouts_per_week >= 2 THEN 'Medium Activity (2-3 workouts)'
       ELSE 'Low Activity (<2 workouts)' END AS activity_band,
  CASE WHEN avg_steps >= 10000 THEN 'High Steps (10k+)' WHEN avg_steps >= 7000 THEN 'Medium Steps (7-10k)'
       ELSE 'Low Steps (<7k)' END AS steps_band
FROM weekly
"""
