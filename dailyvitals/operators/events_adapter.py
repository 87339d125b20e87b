"""Stand-in daily logs derived repeatably from a generic event table.

Lets the wellness marts run on any ``events(event_id, ts, user_id,
event_type, value)`` table: each person's event day becomes one daily
log whose values are fixed functions of the day's event count, value sum,
id sum and purchase count. The values have no medical meaning; they make
the marts testable on event data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import weekday_name
from dailyvitals.functions.rules import derive_active_minutes, derive_distance, derive_sleep_quality
from dailyvitals.sources.schemas import DAILY_LOG_COLUMNS

# Workout kinds picked by the id sum, in this order.
WORKOUT_KINDS = ["Running", "Gym", "Yoga", "Cycling", "Swimming"]


def events_daily_metrics(events: DataFrame) -> DataFrame:
    """One keyed daily log per user and event day (events without a user
    or time are skipped; repeated events count each time)."""
    day = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).groupBy(
        F.col("user_id").alias("u"), F.to_date("ts").alias("d")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.floor(F.col("value") * 100.0 + 0.5)), F.lit(0)).alias("c"),
        F.sum("event_id").alias("k"),
        F.count_if(F.col("event_type") == "purchase").alias("p"),
    )
    u, c, k, n, p = (F.col(x) for x in "ucknp")
    kinds = F.array(*[F.lit(x) for x in WORKOUT_KINDS])
    worked = p > 0
    minutes = F.when(worked, 20 + c % 51).otherwise(F.lit(0)).cast("long")
    sleep = ((50 + (u % 3) * 10 + k % 31) / 10.0)
    metrics = day.select(
        u.alias("user_id"),
        F.date_format("d", "yyyy-MM-dd").alias("date"),
        (3000 + (u % 4) * 2000 + c % 6000).cast("long").alias("steps"),
        sleep.alias("sleep_hours"),
        minutes.alias("workout_minutes"),
        F.when(worked, F.element_at(kinds, (k % 5 + 1).cast("int"))).alias("workout_type"),
        (minutes * (8 + k % 5)).cast("long").alias("calories_burned"),
        ((40 + c % 61) / 10.0).alias("mood_score"),
        ((40 + (c + k) % 61) / 10.0).alias("energy_level"),
        (2 + n).cast("long").alias("water_glasses"),
        ((1650 + k % 61) / 10.0).alias("weight_lbs"),
        (50 + k % 21).cast("long").alias("resting_heart_rate"),
        (20 + c % 81).cast("long").alias("hrv"),
        weekday_name(F.col("d")).alias("day_of_week"),
    )
    return metrics.withColumns(
        {
            "distance_miles": derive_distance(F.col("steps")),
            "active_minutes": derive_active_minutes(F.col("workout_minutes"), F.col("steps")),
            "sleep_quality": derive_sleep_quality(F.col("sleep_hours")),
        }
    ).select("user_id", *DAILY_LOG_COLUMNS)


EVENTS_DAILY_METRICS_SQL = """
WITH day AS (
  SELECT user_id AS u, CAST(ts AS DATE) AS d, count(*) AS n,
         CAST(coalesce(sum(CAST(floor(value * 100e0 + 0.5e0) AS BIGINT)), 0) AS BIGINT) AS c,
         CAST(sum(event_id) AS BIGINT) AS k, count(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT u AS user_id, strftime(d, '%Y-%m-%d') AS date, CAST(3000 + (u % 4) * 2000 + c % 6000 AS BIGINT) AS steps,
         (50 + (u % 3) * 10 + k % 31) / 10e0 AS sleep_hours,
         CAST(CASE WHEN p > 0 THEN 20 + c % 51 ELSE 0 END AS BIGINT) AS workout_minutes,
         CASE WHEN p > 0 THEN ['Running', 'Gym', 'Yoga', 'Cycling', 'Swimming'][k % 5 + 1] END AS workout_type,
         k, c, n, d
  FROM day
)
SELECT user_id, date, steps,
       CAST(round_even(CAST(steps AS DECIMAL(20,0)) * 0.0004, 2) AS DOUBLE) AS distance_miles,
       workout_minutes + CAST(trunc(steps / 100) AS BIGINT) AS active_minutes,
       sleep_hours,
       CAST(round_even(CAST(least(sleep_hours / 8e0 * 10e0, 10e0) AS DECIMAL(18,6)), 1) AS DOUBLE) AS sleep_quality,
       workout_minutes, workout_type, CAST(workout_minutes * (8 + k % 5) AS BIGINT) AS calories_burned,
       (40 + c % 61) / 10e0 AS mood_score, (40 + (c + k) % 61) / 10e0 AS energy_level,
       CAST(2 + n AS BIGINT) AS water_glasses, (1650 + k % 61) / 10e0 AS weight_lbs,
       CAST(50 + k % 21 AS BIGINT) AS resting_heart_rate, CAST(20 + c % 81 AS BIGINT) AS hrv,
       dayname(d) AS day_of_week
FROM m
"""


def _events_summary_sql():
    from dailyvitals.operators.daily import daily_summary_ctes

    staged = f"""
metrics AS ({EVENTS_DAILY_METRICS_SQL}),
staged AS (
  SELECT user_id, CAST(date AS DATE) AS metric_date, steps, distance_miles, active_minutes, sleep_hours,
         sleep_quality, workout_minutes, workout_type, calories_burned, mood_score, energy_level,
         water_glasses, weight_lbs, resting_heart_rate, hrv, day_of_week,
         CAST(CASE WHEN workout_minutes > 0 THEN 1 ELSE 0 END AS INTEGER) AS workout_completed
  FROM metrics
)"""
    return f"WITH {daily_summary_ctes(staged)} SELECT * FROM daily"


EVENTS_DAILY_HEALTH_SUMMARY_SQL = _events_summary_sql()
