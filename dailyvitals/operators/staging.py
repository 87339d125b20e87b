"""Typed staging model: the input of every mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyvitals.functions.rules import workout_flag
from dailyvitals.sources.schemas import MEASURE_COLUMNS, STAGED_COLUMNS


def stage_metrics(curated: DataFrame, *kept: str) -> DataFrame:
    """Curated days with ``workout_completed`` appended; no filter and no
    de-duplication (the curated table is already one row per day). Further
    columns named in ``kept`` stay."""
    return curated.select(
        "user_id",
        "metric_date",
        *MEASURE_COLUMNS,
        "day_of_week",
        workout_flag(F.col("workout_minutes")).alias("workout_completed"),
        *kept,
    ).select(*STAGED_COLUMNS, *kept)


def workout_days(staged: DataFrame) -> DataFrame:
    """Staged days on which a workout was logged."""
    return staged.where(F.col("workout_minutes") > 0).select(
        "user_id", "metric_date", "workout_minutes", "workout_type", "calories_burned"
    )


def stage_daily_log(daily_log: DataFrame) -> DataFrame:
    """Stage a keyed daily-log frame whose ``date`` is ISO text."""
    return stage_metrics(
        daily_log.withColumn("metric_date", F.to_date(F.col("date"), "yyyy-MM-dd"))
    )


# Equivalent SQL: adds ``staged`` to the curated-day CTEs.
def _staged_ctes():
    from dailyvitals.operators.curate import CURATED_DAYS_CTES

    return CURATED_DAYS_CTES + """,
staged AS (
  SELECT user_id, metric_date, steps, distance_miles, active_minutes, sleep_hours, sleep_quality,
         workout_minutes, workout_type, calories_burned, mood_score, energy_level, water_glasses,
         weight_lbs, resting_heart_rate, hrv, day_of_week,
         CAST(CASE WHEN workout_minutes > 0 THEN 1 ELSE 0 END AS INTEGER) AS workout_completed
  FROM curated
)
"""


STAGED_DAYS_CTES = _staged_ctes()

STAGE_METRICS_SQL = f"WITH {STAGED_DAYS_CTES} SELECT * FROM staged"

WORKOUT_DAYS_SQL = f"""
WITH {STAGED_DAYS_CTES}
SELECT user_id, metric_date, workout_minutes, workout_type, calories_burned
FROM staged WHERE workout_minutes > 0
"""

EXPORTED_METRICS_SQL = f"""
WITH {STAGED_DAYS_CTES}
SELECT user_id, strftime(metric_date, '%Y-%m-%d') AS date, steps, distance_miles, active_minutes, sleep_hours,
       sleep_quality, workout_minutes, workout_type, calories_burned, mood_score, energy_level, water_glasses,
       weight_lbs, resting_heart_rate, hrv, day_of_week
FROM staged
"""
