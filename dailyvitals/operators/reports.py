"""Data sets of the report page: snapshot, trends, progress, week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyvitals.functions.numeric import mean_long, mean_of
from dailyvitals.functions.rules import SCORE_TARGET, STEP_GOAL, sleep_status, workout_status
from dailyvitals.operators.recommendations import trailing_days
from dailyvitals.operators.records import STEPS, WEIGHT_LOSS

TREND_DAYS = 90
WEEK_DAYS = 7


def status_labels(daily: DataFrame) -> DataFrame:
    """Sleep ``Good``/``Low``; workout ``Done``/``Skipped`` with minutes
    only when done."""
    return daily.withColumns(
        {
            "sleep_status": sleep_status(F.col("sleep_hours")),
            "workout_status": workout_status(F.col("workout_completed")),
            "workout_minutes": F.when(F.col("workout_completed") == 1, F.col("workout_minutes")),
        }
    )


def mood_baseline(daily: DataFrame) -> DataFrame:
    return daily.groupBy("user_id").agg(mean_of(F.col("mood_score")).alias("mood_baseline"))


def today_snapshot(daily: DataFrame) -> DataFrame:
    """The latest summary row per person with status labels and the
    all-time mood mean, from a single aggregate per person."""
    latest = F.max_by(
        F.struct(
            "metric_date", "steps", "steps_wow_change_pct", "sleep_hours", "workout_completed",
            "workout_minutes", "mood_score", "daily_health_score",
        ),
        F.col("metric_date"),
    )
    per_user = daily.groupBy("user_id").agg(
        latest.alias("_d"), mean_of(F.col("mood_score")).alias("mood_baseline")
    ).select("user_id", "_d.*", "mood_baseline")
    return status_labels(per_user).select(
        "user_id", "metric_date", "steps", "steps_wow_change_pct", "sleep_hours", "sleep_status",
        "workout_status", "workout_minutes", "mood_score", "mood_baseline", "daily_health_score",
    )


def steps_trend(daily: DataFrame, as_of, days: int = TREND_DAYS) -> DataFrame:
    """Filtered after the averages, so early rows still average older days."""
    return trailing_days(daily, as_of, days).select(
        "user_id", "metric_date", "steps", "steps_7day_avg", F.lit(STEP_GOAL).cast("long").alias("goal")
    )


def sleep_mood_trend(staged: DataFrame, as_of, days: int = TREND_DAYS) -> DataFrame:
    return trailing_days(staged, as_of, days).select("user_id", "metric_date", "sleep_hours", "mood_score")


def weight_trend(daily: DataFrame, as_of, days: int = TREND_DAYS) -> DataFrame:
    return trailing_days(daily, as_of, days).select("user_id", "metric_date", "weight_lbs", "weight_7day_avg")


def score_trend(daily: DataFrame, as_of, days: int = TREND_DAYS) -> DataFrame:
    return trailing_days(daily, as_of, days).select(
        "user_id", "metric_date", "daily_health_score", F.lit(SCORE_TARGET).cast("long").alias("target")
    )


def record_progress(records: DataFrame) -> DataFrame:
    """Progress toward the steps best and signed distance from the lowest
    weight; NULL when the latest value is missing or 0."""
    has_current = F.col("current_value").isNotNull() & (F.col("current_value") != 0)
    return records.select(
        "user_id",
        "metric",
        "personal_best",
        "achieved_date",
        F.when((F.col("metric") == STEPS) & has_current, F.col("pct_of_best") / 100.0).alias("progress"),
        F.when(
            (F.col("metric") == WEIGHT_LOSS) & has_current, F.col("current_value") - F.col("personal_best")
        ).alias("change_from_best"),
    )


def week_summary(staged: DataFrame, as_of, days: int = WEEK_DAYS) -> DataFrame:
    """Trailing seven days (not the calendar week) per person."""
    return trailing_days(staged, as_of, days).groupBy("user_id").agg(
        mean_long(F.col("steps")).cast("long").alias("avg_steps"),
        F.sum("workout_completed").cast("long").alias("workouts"),
        mean_of(F.col("sleep_hours")).alias("avg_sleep"),
        mean_of(F.col("mood_score")).alias("avg_mood"),
    )


def goal_attainment(daily: DataFrame, as_of, days: int = TREND_DAYS) -> DataFrame:
    """Days logged, days at the step goal and at the score target."""
    return trailing_days(daily, as_of, days).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("steps") >= STEP_GOAL).alias("step_goal_days"),
        F.count_if(F.col("daily_health_score") >= SCORE_TARGET).alias("score_target_days"),
    )


def _reports_sql():
    from dailyvitals.functions.sql_text import sql_mean, sql_mean_long
    from dailyvitals.operators.daily import DAILY_SUMMARY_CTES
    from dailyvitals.operators.records import RECORDS_CTES

    base = DAILY_SUMMARY_CTES + """,
as_of AS (
  SELECT max(metric_date) AS d FROM valid WHERE metric_date <= CAST(timezone('UTC', received_at) AS DATE)
)
"""
    recent = "FROM daily, as_of WHERE daily.metric_date > as_of.d - INTERVAL 90 DAY"
    return {
        "today_snapshot": f"""
WITH {base},
baseline AS (SELECT user_id, {sql_mean('mood_score')} AS mood_baseline FROM daily GROUP BY user_id),
latest AS (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY metric_date DESC) = 1)
SELECT l.user_id, l.metric_date, l.steps, l.steps_wow_change_pct, l.sleep_hours,
       CASE WHEN l.sleep_hours >= 7.5e0 THEN 'Good' ELSE 'Low' END AS sleep_status,
       CASE WHEN l.workout_completed = 1 THEN 'Done' ELSE 'Skipped' END AS workout_status,
       CASE WHEN l.workout_completed = 1 THEN l.workout_minutes END AS workout_minutes,
       l.mood_score, b.mood_baseline, l.daily_health_score
FROM latest l JOIN baseline b USING (user_id)
""",
        "steps_trend": f"WITH {base} SELECT user_id, metric_date, steps, steps_7day_avg, CAST(10000 AS BIGINT) AS goal {recent}",
        "sleep_mood_trend": f"WITH {base} SELECT user_id, metric_date, sleep_hours, mood_score {recent}",
        "weight_trend": f"WITH {base} SELECT user_id, metric_date, weight_lbs, weight_7day_avg {recent}",
        "score_trend": f"WITH {base} SELECT user_id, metric_date, daily_health_score, CAST(7 AS BIGINT) AS target {recent}",
        "goal_attainment": f"""
WITH {base}
SELECT user_id, count(*) AS days, count(*) FILTER (WHERE steps >= 10000) AS step_goal_days,
       count(*) FILTER (WHERE daily_health_score >= 7) AS score_target_days
{recent} GROUP BY user_id
""",
        "week_summary": f"""
WITH {base}
SELECT user_id, CAST(trunc({sql_mean_long('steps')}) AS BIGINT) AS avg_steps,
       CAST(sum(workout_completed) AS BIGINT) AS workouts,
       {sql_mean('sleep_hours')} AS avg_sleep, {sql_mean('mood_score')} AS avg_mood
FROM staged, as_of WHERE staged.metric_date > as_of.d - INTERVAL 7 DAY GROUP BY user_id
""",
        "record_progress": f"""
WITH {RECORDS_CTES}
SELECT user_id, metric, personal_best, achieved_date,
       CASE WHEN metric = 'Steps' AND current_value IS NOT NULL AND current_value <> 0
            THEN pct_of_best / 100e0 END AS progress,
       CASE WHEN metric = 'Weight Loss' AND current_value IS NOT NULL AND current_value <> 0
            THEN current_value - personal_best END AS change_from_best
FROM records
""",
    }


# Equivalent SQL of the report data sets, keyed by data set name.
REPORTS_SQL = _reports_sql()


def snapshot_tiles(snapshot: DataFrame) -> DataFrame:
    """The snapshot as display text: steps with thousands separators, the
    weekly change as a signed percentage, sleep and mood to one decimal,
    the mood change against the baseline signed, the score out of 10."""
    change = F.col("steps_wow_change_pct")
    mood_delta = F.col("mood_score") - F.col("mood_baseline")

    def signed(x, digits):
        return F.when(x.isNull(), F.lit(None)).when(
            x >= 0, F.concat(F.lit("+"), F.format_number(x, digits))
        ).otherwise(F.format_number(x, digits))

    return snapshot.select(
        "user_id",
        "metric_date",
        F.format_number(F.col("steps"), 0).alias("steps_text"),
        F.concat(signed(change, 1), F.lit("%")).alias("steps_change_text"),
        F.concat(F.format_number(F.col("sleep_hours"), 1), F.lit(" hrs")).alias("sleep_text"),
        F.concat(F.format_number(F.col("mood_score"), 1), F.lit("/10")).alias("mood_text"),
        signed(mood_delta, 1).alias("mood_change_text"),
        F.concat(F.format_number(F.col("daily_health_score"), 1), F.lit("/10")).alias("score_text"),
    )
