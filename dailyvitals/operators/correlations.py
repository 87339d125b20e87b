"""Habit bands against outcomes: per person, pooled, and Pearson's r."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyvitals.functions.numeric import mean_of_means
from dailyvitals.functions.rules import (
    EXERCISE_VS_ENERGY,
    SLEEP_BANDS,
    SLEEP_HIGH_LEGACY_LABEL,
    SLEEP_VS_MOOD,
    STEPS_VS_MOOD,
    activity_band,
    sleep_band,
    steps_band,
)

PAIR_ORDER = [SLEEP_VS_MOOD, EXERCISE_VS_ENERGY, STEPS_VS_MOOD]


def stack_impacts(weekly: DataFrame, compat: bool = False) -> DataFrame:
    """Each week as three (pair, category, outcome) rows, in one pass.

    ``compat`` keeps the legacy spelling of the high-sleep band label.
    """
    labels = SLEEP_BANDS
    if compat:
        labels = (SLEEP_HIGH_LEGACY_LABEL,) + SLEEP_BANDS[1:]

    def entry(pair, category, outcome):
        return F.struct(
            F.lit(pair).alias("correlation_pair"),
            category.alias("category"),
            outcome.cast("double").alias("outcome"),
        )

    rows = F.array(
        entry(SLEEP_VS_MOOD, sleep_band(F.col("avg_sleep"), labels=labels), F.col("avg_mood")),
        entry(EXERCISE_VS_ENERGY, activity_band(F.col("workouts_per_week")), F.col("avg_energy")),
        entry(STEPS_VS_MOOD, steps_band(F.col("avg_steps")), F.col("avg_mood")),
    )
    return weekly.select("user_id", F.inline(rows))


def health_correlations(weekly: DataFrame, compat: bool = False) -> DataFrame:
    """Per person, pair and band with at least one week: the unweighted mean
    of the weekly outcomes and the number of weeks."""
    return stack_impacts(weekly, compat).groupBy("user_id", "correlation_pair", "category").agg(
        mean_of_means(F.col("outcome")).alias("avg_outcome"),
        F.count(F.lit(1)).alias("weeks"),
    )


def select_pair(corr: DataFrame, pair: str) -> DataFrame:
    return corr.where(F.col("correlation_pair") == pair)


def distinct_pairs(corr: DataFrame) -> DataFrame:
    return corr.select("user_id", "correlation_pair").distinct()


def order_impacts(corr: DataFrame) -> DataFrame:
    return corr.orderBy("user_id", "correlation_pair", F.col("avg_outcome").desc_nulls_last(), "category")


def population_habit_buckets(weekly: DataFrame) -> DataFrame:
    """Bands pooled over all person-weeks, with the number of people.

    The pooled mean sums 1e-9 units in a decimal, which cannot overflow
    however many weeks are pooled. The distinct count of people is an exact
    per-band count: the partial aggregate ships one row per band, person
    and map task, which stays small because there are nine bands.
    """
    return stack_impacts(weekly).groupBy("correlation_pair", "category").agg(
        mean_of_means(F.col("outcome"), pooled=True).alias("avg_outcome"),
        F.count(F.lit(1)).alias("weeks"),
        F.countDistinct("user_id").alias("users"),
    )


def pearson_habit_correlations(weekly: DataFrame) -> DataFrame:
    """Sample Pearson r across a person's weeks for each habit/outcome pair.

    Computed from centred sums in one aggregate; NULL with fewer than two
    complete weeks or a zero variance.
    """
    def entry(pair, x, y):
        both = x.isNotNull() & y.isNotNull()
        return F.struct(
            F.lit(pair).alias("correlation_pair"),
            F.when(both, x.cast("double")).alias("x"),
            F.when(both, y.cast("double")).alias("y"),
        )

    rows = F.array(
        entry(SLEEP_VS_MOOD, F.col("avg_sleep"), F.col("avg_mood")),
        entry(EXERCISE_VS_ENERGY, F.col("workouts_per_week"), F.col("avg_energy")),
        entry(STEPS_VS_MOOD, F.col("avg_steps"), F.col("avg_mood")),
    )
    stacked = weekly.select("user_id", F.inline(rows))
    agg = stacked.groupBy("user_id", "correlation_pair").agg(
        F.count("x").alias("weeks"),
        F.covar_samp("x", "y").alias("_cov"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
    )
    scaled = F.try_divide(F.col("_cov"), F.sqrt("_vx") * F.sqrt("_vy"))
    r = F.when(
        (F.col("weeks") >= 2) & scaled.isNotNull() & ~F.isnan(scaled), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), scaled))
    )
    return agg.select("user_id", "correlation_pair", "weeks", r.alias("r"))


def _impacts_ctes(high_sleep_label: str):
    from dailyvitals.operators.weekly import WEEKLY_CTES

    return WEEKLY_CTES + f""",
impacts AS (
  SELECT user_id, 'Sleep vs Mood' AS correlation_pair,
         CASE WHEN avg_sleep >= 8 THEN '{high_sleep_label}' WHEN avg_sleep >= 7 THEN 'Medium Sleep (7-8 hrs)'
              ELSE 'Low Sleep (<7 hrs)' END AS category, avg_mood AS outcome
  FROM weekly
  UNION ALL
  SELECT user_id, 'Exercise vs Energy',
         CASE WHEN workouts_per_week >= 4 THEN 'High Activity (4+ workouts)'
              WHEN workouts_per_week >= 2 THEN 'Medium Activity (2-3 workouts)'
              ELSE 'Low Activity (<2 workouts)' END, avg_energy
  FROM weekly
  UNION ALL
  SELECT user_id, 'Steps vs Mood',
         CASE WHEN avg_steps >= 10000 THEN 'High Steps (10k+)' WHEN avg_steps >= 7000 THEN 'Medium Steps (7-10k)'
              ELSE 'Low Steps (<7k)' END, avg_mood
  FROM weekly
)
"""


def _correlations_sql(high_sleep_label: str) -> str:
    from dailyvitals.functions.sql_text import sql_mean_of_means

    return f"""
WITH {_impacts_ctes(high_sleep_label)}
SELECT user_id, correlation_pair, category, {sql_mean_of_means('outcome')} AS avg_outcome,
       count(*) AS weeks
FROM impacts GROUP BY ALL
"""


# Equivalent SQL for the habit-band tables.
HEALTH_CORRELATIONS_SQL = _correlations_sql("High Sleep (8+ hrs)")
HEALTH_CORRELATIONS_COMPAT_SQL = _correlations_sql("High Sleep (8} hrs)")

def _pooled_sql():
    from dailyvitals.functions.sql_text import sql_mean_of_means

    return f"""
WITH {_impacts_ctes("High Sleep (8+ hrs)")}
SELECT correlation_pair, category, {sql_mean_of_means('outcome')} AS avg_outcome, count(*) AS weeks,
       count(DISTINCT user_id) AS users
FROM impacts GROUP BY ALL
"""


POPULATION_HABIT_BUCKETS_SQL = _pooled_sql()


def sleep_impact(weekly: DataFrame) -> DataFrame:
    """Mean weekly mood per sleep band."""
    return select_pair(health_correlations(weekly), SLEEP_VS_MOOD)


def exercise_impact(weekly: DataFrame) -> DataFrame:
    """Mean weekly energy per activity band."""
    return select_pair(health_correlations(weekly), EXERCISE_VS_ENERGY)


def steps_impact(weekly: DataFrame) -> DataFrame:
    """Mean weekly mood per steps band."""
    return select_pair(health_correlations(weekly), STEPS_VS_MOOD)
