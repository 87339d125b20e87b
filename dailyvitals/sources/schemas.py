"""Declared schemas of the input tables and of the daily-log file format.

Tables are always read with these schemas, never inferred, so a changed
file fails fast instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 16 columns of the daily-log file, in file order.
DAILY_LOG_FIELDS = [
    StructField("date", StringType()),
    StructField("steps", LongType()),
    StructField("distance_miles", DoubleType()),
    StructField("active_minutes", LongType()),
    StructField("sleep_hours", DoubleType()),
    StructField("sleep_quality", DoubleType()),
    StructField("workout_minutes", LongType()),
    StructField("workout_type", StringType()),
    StructField("calories_burned", LongType()),
    StructField("mood_score", DoubleType()),
    StructField("energy_level", DoubleType()),
    StructField("water_glasses", LongType()),
    StructField("weight_lbs", DoubleType()),
    StructField("resting_heart_rate", LongType()),
    StructField("hrv", LongType()),
    StructField("day_of_week", StringType()),
]
DAILY_LOG_COLUMNS = [f.name for f in DAILY_LOG_FIELDS]
# The 14 measures between date and day_of_week (workout_type included).
MEASURE_COLUMNS = DAILY_LOG_COLUMNS[1:-1]
MEASURE_TYPES = {f.name: f.dataType for f in DAILY_LOG_FIELDS[1:-1]}

DAILY_LOG = StructType(DAILY_LOG_FIELDS)
# A daily-log file with a leading person key.
KEYED_DAILY_LOG = StructType([StructField("user_id", LongType())] + DAILY_LOG_FIELDS)

DAY_LOGS = StructType(
    [
        StructField("log_id", LongType()),
        StructField("upload_id", LongType()),
        StructField("user_id", LongType()),
    ]
    + DAILY_LOG_FIELDS
    + [
        StructField("source", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

UPLOADS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("user_id", LongType()),
        StructField("client", StringType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("rows_sent", LongType()),
    ]
)

MEMBERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("display_name", StringType()),
        StructField("signup_at", TimestampType()),
        StructField("time_zone", StringType()),
        StructField("birth_year", IntegerType()),
        StructField("closed_at", TimestampType()),
    ]
)

CSV_EXPORTS = StructType(
    [
        StructField("export_id", LongType()),
        StructField("user_id", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

WORKOUT_KINDS = StructType(
    [
        StructField("alias", StringType()),
        StructField("workout_type", StringType()),
    ]
)

EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "day_logs": DAY_LOGS,
    "uploads": UPLOADS,
    "members": MEMBERS,
    "csv_exports": CSV_EXPORTS,
    "workout_kinds": WORKOUT_KINDS,
    "events": EVENTS,
}

# Curated day table: one row per person and day.
CURATED_COLUMNS = (
    ["user_id", "metric_date"]
    + MEASURE_COLUMNS
    + ["day_of_week", "source", "received_at", "log_id"]
)
CURATED_DAYS = StructType(
    [StructField("metric_date", DateType()) if name == "metric_date" else DAY_LOGS[name] for name in CURATED_COLUMNS]
)
REJECTED_RECORDS = StructType(
    [DAY_LOGS[name] for name in ("log_id", "upload_id", "user_id", "date")] + [StructField("reason", StringType())]
)
# Staging model: curated days without provenance, plus the workout flag.
STAGED_COLUMNS = ["user_id", "metric_date"] + MEASURE_COLUMNS + ["day_of_week", "workout_completed"]
