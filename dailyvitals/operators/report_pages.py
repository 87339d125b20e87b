"""One row per person for the report page, taken from the published models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailyvitals.operators.correlations import EXERCISE_VS_ENERGY, SLEEP_VS_MOOD, STEPS_VS_MOOD
from dailyvitals.operators.records import STEPS, WEIGHT_LOSS, WORKOUT_DURATION


def _highest(value: Column, score: Column, name: str, only: Column | None = None) -> Column:
    """``value`` of the row with the highest ``score``, ties going to the first
    ``name``; rows without a score do not compete."""
    competes = score.isNotNull() if only is None else score.isNotNull() & only
    return F.min_by(value, F.when(competes, F.struct(-score, F.col(name))))


def member_report_pages(
    summary: DataFrame, records: DataFrame, recommendations: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Per person: the latest day, the three records, the best weekday for a
    workout, and the habit bands with the best outcome."""
    latest = summary.groupBy("user_id").agg(
        F.max_by(F.struct("metric_date", "steps", "daily_health_score"), "metric_date").alias("day")
    ).select("user_id", "day.*")

    def record(metric: str, column: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(column)))

    bests = {"best_steps": STEPS, "longest_workout": WORKOUT_DURATION, "lowest_weight": WEIGHT_LOSS}
    best = records.groupBy("user_id").agg(
        *[
            column
            for name, metric in bests.items()
            for column in (
                record(metric, "personal_best").alias(name), record(metric, "achieved_date").alias(f"{name}_date")
            )
        ]
    )
    score = F.col("optimal_workout_score")
    weekday = recommendations.groupBy("user_id").agg(
        _highest(F.col("day_of_week"), score, "day_of_week").alias("best_workout_day"),
        _highest(F.col("recommendation"), score, "day_of_week").alias("recommendation"),
    )
    pairs = {
        "best_sleep_band": SLEEP_VS_MOOD, "best_activity_band": EXERCISE_VS_ENERGY, "best_steps_band": STEPS_VS_MOOD,
    }
    bands = correlations.groupBy("user_id").agg(
        *[
            _highest(F.col("category"), F.col("avg_outcome"), "category", F.col("correlation_pair") == pair).alias(name)
            for name, pair in pairs.items()
        ]
    )
    return latest.join(best, "user_id", "left").join(weekday, "user_id", "left").join(bands, "user_id", "left")
