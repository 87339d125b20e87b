"""Weekday workout patterns and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import after_cutoff
from dailyvitals.functions.numeric import mean_of
from dailyvitals.functions.rules import completion_rate, energy_boost, recommendation_label, workout_score

LOOKBACK_DAYS = 90


def _pattern_aggs():
    flag = F.col("workout_completed")
    return [
        mean_of(F.when(flag == 1, F.col("energy_level"))).alias("avg_energy_after_workout"),
        mean_of(F.when(flag == 0, F.col("energy_level"))).alias("avg_energy_no_workout"),
        mean_of(F.col("sleep_hours")).alias("avg_sleep_by_day"),
        mean_of(F.col("mood_score")).alias("avg_mood_by_day"),
        F.sum(flag).cast("long").alias("total_workouts"),
        F.count(F.lit(1)).alias("total_days"),
    ]


def trailing_days(df: DataFrame, as_of, days: int) -> DataFrame:
    """Rows with ``metric_date > as_of - days``; later dates stay."""
    return df.where(after_cutoff(F.col("metric_date"), as_of, days))


def weekday_patterns(staged: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per person and weekday over the look-back: energy on workout and
    rest days, mean sleep and mood, workouts and days."""
    return trailing_days(staged, as_of, days).groupBy("user_id", "day_of_week").agg(*_pattern_aggs())


def _recommend(patterns: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    rate = completion_rate(F.col("total_workouts"), F.col("total_days"))
    scored = patterns.withColumn("workout_completion_rate", rate).withColumns(
        {
            "energy_boost_from_workout": energy_boost(
                F.col("avg_energy_after_workout"), F.col("avg_energy_no_workout")
            ),
            "optimal_workout_score": workout_score(
                F.col("workout_completion_rate"), F.col("avg_sleep_by_day"), F.col("avg_mood_by_day")
            ),
            "recommendation": recommendation_label(
                F.col("workout_completion_rate"), F.col("avg_sleep_by_day")
            ),
        }
    )
    return scored.select(
        *keys,
        "workout_completion_rate",
        "avg_sleep_by_day",
        "avg_mood_by_day",
        "energy_boost_from_workout",
        "optimal_workout_score",
        "recommendation",
        *extra,
    )


def workout_recommendations(staged: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Weekday patterns turned into a rate, a boost, a score and a label."""
    return _recommend(weekday_patterns(staged, as_of, days), ["user_id", "day_of_week"])


def population_weekday_patterns(staged: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Everyone's look-back days pooled as one person's, plus the number of
    distinct people behind each weekday."""
    pooled = trailing_days(staged, as_of, days).groupBy("day_of_week").agg(
        *_pattern_aggs(), F.countDistinct("user_id").alias("users")
    )
    return _recommend(pooled, ["day_of_week"], ["users"])


def best_days_first(recs: DataFrame) -> DataFrame:
    return recs.orderBy("user_id", F.col("optimal_workout_score").desc_nulls_last(), "day_of_week")


def recommendation_table(recs: DataFrame) -> DataFrame:
    """The report's table: weekday, label, mean sleep and energy boost."""
    return recs.select(
        "user_id",
        F.col("day_of_week").alias("Day"),
        F.col("recommendation").alias("Recommendation"),
        F.col("avg_sleep_by_day").alias("Avg Sleep"),
        F.col("energy_boost_from_workout").alias("Energy Boost"),
    )


def _patterns_ctes():
    from dailyvitals.functions.sql_text import sql_mean
    from dailyvitals.operators.staging import STAGED_DAYS_CTES

    return STAGED_DAYS_CTES + f""",
as_of AS (
  SELECT max(metric_date) AS d FROM valid WHERE metric_date <= CAST(timezone('UTC', received_at) AS DATE)
),
recent AS (
  SELECT s.* FROM staged s, as_of WHERE s.metric_date > as_of.d - INTERVAL 90 DAY
),
patterns AS (
  SELECT user_id, day_of_week,
         {sql_mean('CASE WHEN workout_completed = 1 THEN energy_level END')} AS avg_energy_after_workout,
         {sql_mean('CASE WHEN workout_completed = 0 THEN energy_level END')} AS avg_energy_no_workout,
         {sql_mean('sleep_hours')} AS avg_sleep_by_day,
         {sql_mean('mood_score')} AS avg_mood_by_day,
         CAST(sum(workout_completed) AS BIGINT) AS total_workouts,
         count(*) AS total_days
  FROM recent GROUP BY ALL
),
pooled AS (
  SELECT day_of_week,
         {sql_mean('CASE WHEN workout_completed = 1 THEN energy_level END')} AS avg_energy_after_workout,
         {sql_mean('CASE WHEN workout_completed = 0 THEN energy_level END')} AS avg_energy_no_workout,
         {sql_mean('sleep_hours')} AS avg_sleep_by_day,
         {sql_mean('mood_score')} AS avg_mood_by_day,
         CAST(sum(workout_completed) AS BIGINT) AS total_workouts,
         count(*) AS total_days,
         count(DISTINCT user_id) AS users
  FROM recent GROUP BY ALL
)
"""


def _recommend_sql(source: str, keys: str, extra: str = "") -> str:
    from dailyvitals.functions.sql_text import sql_ratio, sql_rnd

    rate = sql_rnd(sql_ratio("total_workouts", "total_days") + " * 100e0", 1)
    return f"""
WITH {_patterns_ctes()},
rated AS (SELECT *, {rate} AS workout_completion_rate FROM {source})
SELECT {keys}, workout_completion_rate, avg_sleep_by_day, avg_mood_by_day,
       {sql_rnd('(avg_energy_after_workout - avg_energy_no_workout)', 1)} AS energy_boost_from_workout,
       {sql_rnd('(workout_completion_rate * 0.4e0 + avg_sleep_by_day / 8e0 * 20e0 + avg_mood_by_day * 2e0)', 0)}
         AS optimal_workout_score,
       CASE WHEN workout_completion_rate > 70 AND avg_sleep_by_day >= 7.4e0 THEN 'HIGHLY_RECOMMENDED'
            WHEN workout_completion_rate > 50 THEN 'RECOMMENDED'
            WHEN avg_sleep_by_day < 6.5e0 THEN 'REST_DAY'
            ELSE 'OPTIONAL' END AS recommendation{extra}
FROM rated
"""


# Equivalent SQL; the as-of date is the latest valid day that had come when its record arrived.
WEEKDAY_PATTERNS_SQL = f"WITH {_patterns_ctes()} SELECT * FROM patterns"
WORKOUT_RECOMMENDATIONS_SQL = _recommend_sql("patterns", "user_id, day_of_week")
POPULATION_WEEKDAY_PATTERNS_SQL = _recommend_sql("pooled", "day_of_week", ", users")
RECOMMENDATION_TABLE_SQL = f"""
SELECT user_id, day_of_week AS "Day", recommendation AS "Recommendation",
       avg_sleep_by_day AS "Avg Sleep", energy_boost_from_workout AS "Energy Boost"
FROM ({WORKOUT_RECOMMENDATIONS_SQL})
"""
