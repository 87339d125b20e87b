"""Load figures and per-person profiles of the curated series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyvitals.functions.numeric import mean_long, mean_of


def load_summary(curated: DataFrame, compat: bool = False) -> DataFrame:
    """Mean steps, sleep and mood and the number of workout days.

    ``compat`` counts every day as a workout day, as the legacy load
    report did.
    """
    workouts = F.count(F.lit(1)) if compat else F.count_if(F.col("workout_minutes") > 0)
    return curated.groupBy("user_id").agg(
        mean_long(F.col("steps")).alias("avg_steps"),
        mean_of(F.col("sleep_hours")).alias("avg_sleep"),
        mean_of(F.col("mood_score")).alias("avg_mood"),
        workouts.alias("workout_days"),
    )


def dataset_profile(staged: DataFrame) -> DataFrame:
    return staged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("metric_date").alias("first_date"),
        F.max("metric_date").alias("last_date"),
        mean_long(F.col("steps")).alias("avg_steps"),
        mean_of(F.col("mood_score")).alias("avg_mood"),
        F.count_if(F.col("workout_minutes") > 0).alias("workout_days"),
    )


def row_count(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id").count()


def preview(staged: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` days by person and date (a top-k, not a full sort)."""
    return staged.orderBy("user_id", "metric_date").limit(n)


def load_counts(spark: SparkSession, day_logs: DataFrame, rejected: DataFrame, curated: DataFrame) -> DataFrame:
    """One row of verification figures, each a scalar subquery over its
    input; zeros when there is no input."""
    return spark.range(1).select(
        day_logs.select(F.count(F.lit(1))).scalar().alias("records_read"),
        day_logs.select(F.count_distinct("log_id")).scalar().alias("distinct_records"),
        rejected.select(F.count(F.lit(1))).scalar().alias("rejected_records"),
        curated.select(F.count(F.lit(1))).scalar().alias("days_loaded"),
        curated.select(F.count_distinct("user_id")).scalar().alias("users_loaded"),
    )


def logging_gaps(curated: DataFrame) -> DataFrame:
    """How complete each person's series is.

    The gap before each day comes from ``lag`` over the person's days in
    date order; one window pass, then an aggregate on the same
    partitioning.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy("metric_date")
    gaps = curated.select(
        "user_id",
        "metric_date",
        (F.datediff(F.col("metric_date"), F.lag("metric_date").over(w)) - 1).alias("_gap"),
    )
    return gaps.groupBy("user_id").agg(
        F.min("metric_date").alias("first_date"),
        F.max("metric_date").alias("last_date"),
        F.count(F.lit(1)).alias("days_logged"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    ).select(
        "user_id",
        "first_date",
        "last_date",
        "days_logged",
        (F.datediff("last_date", "first_date") + 1 - F.col("days_logged")).cast("long").alias("missing_days"),
        "longest_gap",
    )


def _profiling_sql():
    from dailyvitals.functions.sql_text import sql_mean, sql_mean_long
    from dailyvitals.operators.staging import STAGED_DAYS_CTES

    summary = f"""
SELECT user_id, {sql_mean_long('steps')} AS avg_steps, {sql_mean('sleep_hours')} AS avg_sleep,
       {sql_mean('mood_score')} AS avg_mood, {{workouts}} AS workout_days
FROM curated GROUP BY user_id
"""
    return {
        "load_summary": f"WITH {STAGED_DAYS_CTES} "
        + summary.format(workouts="count(*) FILTER (WHERE workout_minutes > 0)"),
        "load_summary_compat": f"WITH {STAGED_DAYS_CTES} " + summary.format(workouts="count(*)"),
        "dataset_profile": f"""
WITH {STAGED_DAYS_CTES}
SELECT user_id, count(*) AS days, min(metric_date) AS first_date, max(metric_date) AS last_date,
       {sql_mean_long('steps')} AS avg_steps, {sql_mean('mood_score')} AS avg_mood,
       count(*) FILTER (WHERE workout_minutes > 0) AS workout_days
FROM staged GROUP BY user_id
""",
        "preview_rows": f"WITH {STAGED_DAYS_CTES} SELECT * FROM staged ORDER BY user_id, metric_date LIMIT 3",
        "load_counts": f"""
WITH {STAGED_DAYS_CTES}
SELECT (SELECT count(*) FROM day_logs) AS records_read,
       (SELECT count(DISTINCT log_id) FROM day_logs) AS distinct_records,
       (SELECT count(DISTINCT log_id) FROM checked WHERE user_id IS NULL OR metric_date IS NULL)
         AS rejected_records,
       (SELECT count(*) FROM curated) AS days_loaded,
       (SELECT count(DISTINCT user_id) FROM curated) AS users_loaded
""",
        "logging_gaps": f"""
WITH {STAGED_DAYS_CTES},
gaps AS (
  SELECT user_id, metric_date,
         date_diff('day', lag(metric_date) OVER (PARTITION BY user_id ORDER BY metric_date), metric_date) - 1 AS gap
  FROM curated
)
SELECT user_id, min(metric_date) AS first_date, max(metric_date) AS last_date, count(*) AS days_logged,
       CAST(date_diff('day', min(metric_date), max(metric_date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM gaps GROUP BY user_id
""",
    }


# Equivalent SQL of the load figures and profiles, keyed by query name.
PROFILING_SQL = _profiling_sql()
