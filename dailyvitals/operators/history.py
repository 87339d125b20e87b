"""How curated days came about: their versions over time and the local
calendar date on which they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import utc_date, weekday_name, zone_date, zone_names
from dailyvitals.operators.curate import CURATED_DAYS_CTES, normalize_workout_type, valid_records
from dailyvitals.sources.schemas import CURATED_COLUMNS, MEASURE_COLUMNS

HISTORY_COLUMNS = (
    ["user_id", "metric_date", "valid_from", "valid_to", "is_current"]
    + MEASURE_COLUMNS
    + ["day_of_week", "source", "log_id"]
)


def day_history(day_logs: DataFrame, workout_kinds: DataFrame) -> DataFrame:
    """Every version of a person's day that was ever current, with the time
    from which and up to which it was.

    The rows open at a moment are the curated days as of that moment. One
    sorted pass per day is enough: a version was never current when another
    one of the same arrival time sorts after it, which also drops copies.
    """
    arrivals = Window.partitionBy("user_id", "metric_date").orderBy("received_at", "log_id")
    versions = valid_records(day_logs).withColumn("valid_to", F.lead("received_at").over(arrivals))
    current_once = versions.where("valid_to is null or valid_to > received_at")
    return (
        normalize_workout_type(current_once, workout_kinds)
        .withColumns(
            {
                "valid_from": F.col("received_at"),
                "is_current": F.col("valid_to").isNull(),
                "day_of_week": weekday_name(F.col("metric_date")),
            }
        )
        .select(*HISTORY_COLUMNS)
    )


def member_time_zone_days(curated: DataFrame, members: DataFrame, session_time_zone: str) -> DataFrame:
    """Curated days moved to the member's own calendar: a day shifts by one
    when its record arrived on another date in the member's zone than in UTC.
    People without an account or a known zone name count as UTC."""
    known = F.col("time_zone").isin(zone_names())
    zones = members.select("user_id", F.when(known, F.col("time_zone")).alias("_zone"))
    placed = curated.join(zones, "user_id", "left").withColumn("zone", F.coalesce("_zone", F.lit("UTC")))
    local = zone_date(F.col("received_at"), F.col("zone"), session_time_zone)
    shift = F.datediff(local, utc_date(F.col("received_at"), session_time_zone))
    return (
        placed.withColumn("day_shift", shift)
        .withColumn("local_date", F.date_add("metric_date", F.col("day_shift")))
        .withColumn("day_of_week", weekday_name(F.col("local_date")))
        .select("user_id", "metric_date", "local_date", "zone", "day_shift", *CURATED_COLUMNS[2:])
    )


DAY_HISTORY_SQL = f"""
WITH {CURATED_DAYS_CTES},
versions AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY user_id, metric_date, received_at ORDER BY log_id DESC) = 1
)
SELECT v.user_id, v.metric_date, v.received_at AS valid_from,
       lead(v.received_at) OVER days AS valid_to, lead(v.received_at) OVER days IS NULL AS is_current,
       v.steps, v.distance_miles, v.active_minutes, v.sleep_hours, v.sleep_quality, v.workout_minutes,
       coalesce(k.workout_type, nullif(trim(v.workout_type, ' '), '')) AS workout_type, v.calories_burned,
       v.mood_score, v.energy_level, v.water_glasses, v.weight_lbs, v.resting_heart_rate, v.hrv,
       dayname(v.metric_date) AS day_of_week, v.source, v.log_id
FROM versions v LEFT JOIN workout_kinds k ON k.alias = trim(v.workout_type, ' ')
WINDOW days AS (PARTITION BY v.user_id, v.metric_date ORDER BY v.received_at)
"""

MEMBER_TIME_ZONE_DAYS_SQL = f"""
WITH {CURATED_DAYS_CTES},
zoned AS (
  SELECT c.*, coalesce(z.name, 'UTC') AS zone
  FROM curated c LEFT JOIN members m USING (user_id)
  LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) z ON z.name = m.time_zone
),
shifted AS (
  SELECT *, CAST(date_diff('day', CAST(timezone('UTC', received_at) AS DATE),
                           CAST(timezone(zone, received_at) AS DATE)) AS INTEGER) AS day_shift
  FROM zoned
)
SELECT user_id, metric_date, metric_date + day_shift AS local_date, zone, day_shift, steps, distance_miles,
       active_minutes, sleep_hours, sleep_quality, workout_minutes, workout_type, calories_burned, mood_score,
       energy_level, water_glasses, weight_lbs, resting_heart_rate, hrv,
       dayname(metric_date + day_shift) AS day_of_week, source, received_at, log_id
FROM shifted
"""
