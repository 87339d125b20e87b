"""Curated load of received day records.

Clients re-send a day as it fills in, so one person's day arrives as
several records; some records are delivered twice byte for byte; a few
carry no person or an unreadable date. The curated day table keeps one
row per (user_id, metric_date): the newest valid version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import strict_iso_date, weekday_name
from dailyvitals.operators.lookup import join_lookup
from dailyvitals.sources.schemas import CURATED_COLUMNS, MEASURE_COLUMNS

MISSING_USER = "missing_user"
BAD_DATE = "bad_date"


def with_metric_date(records: DataFrame) -> DataFrame:
    """Add ``metric_date``: the sent date when it is a real yyyy-MM-dd date
    after trimming spaces and tabs, else NULL."""
    return records.withColumn("metric_date", strict_iso_date(F.col("date")))


def is_valid():
    return F.col("user_id").isNotNull() & F.col("metric_date").isNotNull()


def valid_records(day_logs: DataFrame) -> DataFrame:
    """Records with a person and a real date; versions of a day all stay."""
    return with_metric_date(day_logs).where(is_valid())


def rejected_records(day_logs: DataFrame) -> DataFrame:
    """One row per distinct rejected ``log_id`` with its reason.

    The filter runs before the de-duplication, so only the few rejected
    records are shuffled.
    """
    checked = with_metric_date(day_logs).where(~is_valid())
    reason = F.when(F.col("user_id").isNull(), F.lit(MISSING_USER)).otherwise(F.lit(BAD_DATE))
    return (
        checked.select("log_id", "upload_id", "user_id", "date", reason.alias("reason"))
        .dropDuplicates(["log_id"])
    )


def newest_order():
    """Latest ``received_at`` first, then the largest ``log_id``."""
    return (F.col("received_at").desc(), F.col("log_id").desc())


def newest_version(records: DataFrame, keys=("user_id", "metric_date"), order=None) -> DataFrame:
    """Keep the first row per key under ``order`` (latest ``received_at``,
    then largest ``log_id``).

    Written as ``row_number() == 1`` so the optimizer inserts a partial
    per-key limit before the shuffle: a hot account that re-sends its
    days all the time ships at most one row per day and map task.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or newest_order()))
    return records.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def normalize_workout_type(df: DataFrame, workout_kinds: DataFrame) -> DataFrame:
    """Trim spaces; map an exact alias to its canonical kind; keep other
    non-empty text as trimmed; empty becomes NULL."""
    kinds = workout_kinds.select(
        F.col("alias").alias("_alias"), F.col("workout_type").alias("_canonical")
    ).dropDuplicates(["_alias"])
    trimmed = F.trim(F.col("workout_type"))
    joined = join_lookup(df.withColumn("_spelling", trimmed), kinds, on=F.col("_spelling") == F.col("_alias"))
    return joined.withColumn(
        "workout_type",
        F.coalesce(F.col("_canonical"), F.when(F.col("_spelling") != "", F.col("_spelling"))),
    ).drop("_spelling", "_alias", "_canonical")


def curated_days(day_logs: DataFrame, workout_kinds: DataFrame) -> DataFrame:
    """One row per person and day: the newest valid record, normalised.

    Measures pass through as sent; ``day_of_week`` is recomputed from the
    date; ``source``, ``received_at`` and ``log_id`` are the winner's.
    The alias lookup runs after the de-duplication, on one row per day.
    """
    newest = newest_version(valid_records(day_logs))
    normalised = normalize_workout_type(newest, workout_kinds)
    return normalised.withColumn("day_of_week", weekday_name(F.col("metric_date"))).select(
        *CURATED_COLUMNS
    )


def as_curated(df: DataFrame) -> DataFrame:
    """Select the curated columns in order (for inputs from other loaders)."""
    return df.select(*CURATED_COLUMNS)


def measures() -> list[str]:
    return list(MEASURE_COLUMNS)


# Equivalent SQL (DuckDB dialect) over tables registered under their names.
# CURATED_DAYS_CTES defines ``checked``, ``valid`` and ``curated``.
CURATED_DAYS_CTES = r"""
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(date, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(date, ' ' || chr(9)), '%Y-%m-%d') AS DATE) END AS metric_date
  FROM day_logs
),
valid AS (
  SELECT * FROM checked WHERE user_id IS NOT NULL AND metric_date IS NOT NULL
),
newest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY user_id, metric_date ORDER BY received_at DESC, log_id DESC) = 1
),
curated AS (
  SELECT n.user_id, n.metric_date, n.steps, n.distance_miles, n.active_minutes, n.sleep_hours,
         n.sleep_quality, n.workout_minutes,
         coalesce(k.workout_type, nullif(trim(n.workout_type, ' '), '')) AS workout_type,
         n.calories_burned, n.mood_score, n.energy_level, n.water_glasses, n.weight_lbs,
         n.resting_heart_rate, n.hrv, dayname(n.metric_date) AS day_of_week,
         n.source, n.received_at, n.log_id
  FROM newest n LEFT JOIN workout_kinds k ON k.alias = trim(n.workout_type, ' ')
)
"""

INGEST_DAY_LOGS_SQL = f"WITH {CURATED_DAYS_CTES} SELECT * FROM curated"

REJECTED_RECORDS_SQL = f"""
WITH {CURATED_DAYS_CTES}
SELECT DISTINCT log_id, upload_id, user_id, date,
       CASE WHEN user_id IS NULL THEN 'missing_user' ELSE 'bad_date' END AS reason
FROM checked WHERE user_id IS NULL OR metric_date IS NULL
"""
