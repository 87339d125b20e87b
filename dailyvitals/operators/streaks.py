"""Workout streaks: runs of consecutive calendar days with a workout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def workout_streaks(staged: DataFrame) -> DataFrame:
    """Per person: workout days, the longest run of consecutive workout
    days and the day it started (earliest on a tie), and the current run
    (the run that ends on the person's latest logged day, else 0).

    Gaps and islands: within a run, ``metric_date - row_number`` is
    constant, so one window pass labels the runs and two aggregates per
    person measure them; both sides of the final join are grouped by
    ``user_id`` and share their partitioning.
    """
    w = Window.partitionBy("user_id").orderBy("metric_date")
    workouts = staged.where(F.col("workout_completed") == 1).select(
        "user_id", "metric_date", F.date_sub(F.col("metric_date"), F.row_number().over(w)).alias("_run")
    )
    runs = workouts.groupBy("user_id", "_run").agg(
        F.count(F.lit(1)).alias("length"), F.min("metric_date").alias("start"), F.max("metric_date").alias("end")
    )
    per_user_runs = runs.groupBy("user_id").agg(
        F.min_by(F.struct("length", "start"), F.struct(-F.col("length"), F.col("start"))).alias("_longest"),
        F.max_by("length", "end").alias("_last_length"),
        F.max("end").alias("_last_end"),
    )
    days = staged.groupBy("user_id").agg(
        F.max("metric_date").alias("_latest"),
        F.count_if(F.col("workout_completed") == 1).alias("workout_days"),
    )
    joined = days.join(per_user_runs, "user_id", "left")
    return joined.select(
        "user_id",
        "workout_days",
        F.coalesce(F.col("_longest.length"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("_longest.start").alias("longest_streak_start"),
        F.when(F.col("_last_end") == F.col("_latest"), F.col("_last_length"))
        .otherwise(F.lit(0)).cast("long").alias("current_streak"),
    )


def _streaks_sql():
    from dailyvitals.operators.staging import STAGED_DAYS_CTES

    return f"""
WITH {STAGED_DAYS_CTES},
w AS (
  SELECT user_id, metric_date,
         metric_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY metric_date) AS INTEGER) AS run
  FROM staged WHERE workout_completed = 1
),
runs AS (SELECT user_id, run, count(*) AS length, min(metric_date) AS start, max(metric_date) AS "end"
         FROM w GROUP BY ALL),
longest AS (
  SELECT user_id, length, start FROM runs
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY length DESC, start) = 1
),
last_run AS (
  SELECT user_id, length, "end" FROM runs
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "end" DESC) = 1
),
days AS (
  SELECT user_id, max(metric_date) AS latest, count(*) FILTER (WHERE workout_completed = 1) AS workout_days
  FROM staged GROUP BY user_id
)
SELECT d.user_id, d.workout_days, CAST(coalesce(l.length, 0) AS BIGINT) AS longest_streak,
       l.start AS longest_streak_start,
       CAST(CASE WHEN r."end" = d.latest THEN r.length ELSE 0 END AS BIGINT) AS current_streak
FROM days d LEFT JOIN longest l USING (user_id) LEFT JOIN last_run r USING (user_id)
"""


# Equivalent SQL of the streak report.
WORKOUT_STREAKS_SQL = _streaks_sql()
