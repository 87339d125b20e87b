"""Personal records, all-time extremes and the latest day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailyvitals.functions.rules import steps_pct_of_best, weight_gap_pct

STEPS = "Steps"
WORKOUT_DURATION = "Workout Duration"
WEIGHT_LOSS = "Weight Loss"
RECORD_COLUMNS = ["user_id", "metric", "personal_best", "achieved_date", "current_value", "pct_of_best"]


def all_time_stats(staged: DataFrame) -> DataFrame:
    """Per person maxima and minima; NULLs skipped, impossible values kept."""
    return staged.groupBy("user_id").agg(
        F.max("steps").alias("max_steps"),
        F.max("distance_miles").alias("max_distance"),
        F.max("workout_minutes").alias("longest_workout"),
        F.max("sleep_hours").alias("longest_sleep"),
        F.max("mood_score").alias("best_mood"),
        F.max("hrv").alias("max_hrv"),
        F.min("weight_lbs").alias("lowest_weight"),
        F.min("resting_heart_rate").alias("lowest_rhr"),
    )


def latest_day(staged: DataFrame) -> DataFrame:
    """Per person, the day with the greatest metric_date and its steps,
    weight and mood (NULL when that day lacks them)."""
    latest = F.max_by(
        F.struct("metric_date", "steps", "weight_lbs", "mood_score"), F.col("metric_date")
    )
    return staged.groupBy("user_id").agg(latest.alias("_d")).select("user_id", "_d.*")


def _earliest_date_of_max(value: Column) -> Column:
    # Order by (-value, date): the smallest struct is the highest value on
    # its earliest date. NULL values give a NULL struct, which min_by skips.
    return F.min_by(
        F.col("metric_date"), F.when(value.isNotNull(), F.struct((-value).alias("v"), F.col("metric_date").alias("d")))
    )


def _earliest_date_of_min(value: Column) -> Column:
    return F.min_by(
        F.col("metric_date"), F.when(value.isNotNull(), F.struct(value.alias("v"), F.col("metric_date").alias("d")))
    )


def record_dates(staged: DataFrame) -> DataFrame:
    """Bests, the earliest date each was reached, and the latest day's
    values, in a single aggregate per person (no self-join)."""
    latest = F.max_by(F.struct("steps", "weight_lbs"), F.col("metric_date"))
    return staged.groupBy("user_id").agg(
        F.max("steps").alias("max_steps"),
        _earliest_date_of_max(F.col("steps")).alias("max_steps_date"),
        F.max("workout_minutes").alias("longest_workout"),
        _earliest_date_of_max(F.col("workout_minutes")).alias("longest_workout_date"),
        F.min("weight_lbs").alias("lowest_weight"),
        _earliest_date_of_min(F.col("weight_lbs")).alias("lowest_weight_date"),
        latest.alias("_latest"),
    )


def stack_records(wide: DataFrame, compat: bool = False) -> DataFrame:
    """Three rows per person (four with ``compat``: the workout row twice)."""
    null_double = F.lit(None).cast("double")
    current_steps = F.col("_latest.steps").cast("double")
    current_weight = F.col("_latest.weight_lbs").cast("double")
    steps_best = F.col("max_steps").cast("double")
    weight_best = F.col("lowest_weight").cast("double")

    def row(metric, best, date, current, pct):
        return F.struct(
            F.lit(metric).alias("metric"),
            best.alias("personal_best"),
            date.alias("achieved_date"),
            current.alias("current_value"),
            pct.alias("pct_of_best"),
        )

    steps_row = row(STEPS, steps_best, F.col("max_steps_date"), current_steps,
                    steps_pct_of_best(current_steps, steps_best))
    workout_row = row(WORKOUT_DURATION, F.col("longest_workout").cast("double"),
                      F.col("longest_workout_date"), null_double, null_double)
    weight_row = row(WEIGHT_LOSS, weight_best, F.col("lowest_weight_date"), current_weight,
                     weight_gap_pct(current_weight, weight_best))
    rows = [steps_row, workout_row, workout_row, weight_row] if compat else [steps_row, workout_row, weight_row]
    return wide.select("user_id", F.inline(F.array(*rows))).select(*RECORD_COLUMNS)


def personal_records(staged: DataFrame, compat: bool = False) -> DataFrame:
    return stack_records(record_dates(staged), compat)


def record_progression(staged: DataFrame) -> DataFrame:
    """Each day that set a new personal record, with the record it beat.

    A running maximum (minimum for weight) over the earlier rows of the
    person, in one window pass: a day sets a record when its value beats
    everything before it. Ties set no record, so the earliest date holds.
    """
    w = Window.partitionBy("user_id").orderBy("metric_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    measures = [
        (STEPS, "steps", True),
        (WORKOUT_DURATION, "workout_minutes", True),
        (WEIGHT_LOSS, "weight_lbs", False),
    ]
    prior = staged.select(
        "user_id",
        "metric_date",
        *[F.col(c).alias(f"_v{i}") for i, (_, c, _) in enumerate(measures)],
        *[
            (F.max if higher else F.min)(c).over(before).alias(f"_p{i}")
            for i, (_, c, higher) in enumerate(measures)
        ],
    )

    def candidate(i: int, metric: str, higher: bool):
        value, best = F.col(f"_v{i}"), F.col(f"_p{i}")
        beats = (value > best) if higher else (value < best)
        return F.struct(
            F.lit(metric).alias("metric"),
            value.cast("double").alias("value"),
            best.cast("double").alias("previous_best"),
            (value.isNotNull() & (best.isNull() | beats)).alias("is_record"),
        )

    stacked = prior.select(
        "user_id",
        "metric_date",
        F.inline(F.array(*[candidate(i, m, h) for i, (m, _, h) in enumerate(measures)])),
    )
    return stacked.where("is_record").select("user_id", "metric", "metric_date", "value", "previous_best")


def _records_ctes():
    from dailyvitals.functions.sql_text import sql_ratio, sql_rnd
    from dailyvitals.operators.staging import STAGED_DAYS_CTES

    return STAGED_DAYS_CTES + f""",
wide AS (
  SELECT user_id,
         max(steps) AS max_steps,
         arg_min(metric_date, struct_pack(v := -steps, d := metric_date)) FILTER (WHERE steps IS NOT NULL)
           AS max_steps_date,
         max(workout_minutes) AS longest_workout,
         arg_min(metric_date, struct_pack(v := -workout_minutes, d := metric_date))
           FILTER (WHERE workout_minutes IS NOT NULL) AS longest_workout_date,
         min(weight_lbs) AS lowest_weight,
         arg_min(metric_date, struct_pack(v := weight_lbs, d := metric_date))
           FILTER (WHERE weight_lbs IS NOT NULL) AS lowest_weight_date,
         arg_max_null(steps, metric_date) AS current_steps,
         arg_max_null(weight_lbs, metric_date) AS current_weight
  FROM staged GROUP BY user_id
),
records AS (
  SELECT user_id, 'Steps' AS metric, CAST(max_steps AS DOUBLE) AS personal_best, max_steps_date AS achieved_date,
         CAST(current_steps AS DOUBLE) AS current_value,
         {sql_rnd(sql_ratio('current_steps', 'max_steps') + ' * 100e0', 1)} AS pct_of_best,
         1 AS position
  FROM wide
  UNION ALL
  SELECT user_id, 'Workout Duration', CAST(longest_workout AS DOUBLE), longest_workout_date,
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), 2
  FROM wide
  UNION ALL
  SELECT user_id, 'Weight Loss', lowest_weight, lowest_weight_date, current_weight,
         {sql_rnd(sql_ratio('lowest_weight - current_weight', 'lowest_weight') + ' * 100e0', 1)}, 4
  FROM wide
)
"""


# Equivalent SQL: adds ``wide`` and ``records`` to the staged-day CTEs.
RECORDS_CTES = _records_ctes()

PERSONAL_RECORDS_SQL = f"""
WITH {RECORDS_CTES}
SELECT user_id, metric, personal_best, achieved_date, current_value, pct_of_best FROM records
"""

PERSONAL_RECORDS_COMPAT_SQL = f"""
WITH {RECORDS_CTES}
SELECT user_id, metric, personal_best, achieved_date, current_value, pct_of_best FROM records
UNION ALL
SELECT user_id, metric, personal_best, achieved_date, current_value, pct_of_best FROM records
WHERE metric = 'Workout Duration'
"""

ALL_TIME_STATS_SQL = f"""
WITH {RECORDS_CTES}
SELECT user_id, max(steps) AS max_steps, max(distance_miles) AS max_distance,
       max(workout_minutes) AS longest_workout, max(sleep_hours) AS longest_sleep,
       max(mood_score) AS best_mood, max(hrv) AS max_hrv, min(weight_lbs) AS lowest_weight,
       min(resting_heart_rate) AS lowest_rhr
FROM staged GROUP BY user_id
"""

LATEST_DAY_SQL = f"""
WITH {RECORDS_CTES}
SELECT user_id, metric_date, steps, weight_lbs, mood_score FROM staged
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY metric_date DESC) = 1
"""

RECORD_PROGRESSION_SQL = f"""
WITH {RECORDS_CTES},
prior AS (
  SELECT user_id, metric_date, steps, workout_minutes, weight_lbs,
    max(steps) OVER (PARTITION BY user_id ORDER BY metric_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ps,
    max(workout_minutes) OVER (PARTITION BY user_id ORDER BY metric_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pw,
    min(weight_lbs) OVER (PARTITION BY user_id ORDER BY metric_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pl
  FROM staged
)
SELECT user_id, 'Steps' AS metric, metric_date, CAST(steps AS DOUBLE) AS value, CAST(ps AS DOUBLE) AS previous_best
FROM prior WHERE steps IS NOT NULL AND (ps IS NULL OR steps > ps)
UNION ALL
SELECT user_id, 'Workout Duration', metric_date, CAST(workout_minutes AS DOUBLE), CAST(pw AS DOUBLE)
FROM prior WHERE workout_minutes IS NOT NULL AND (pw IS NULL OR workout_minutes > pw)
UNION ALL
SELECT user_id, 'Weight Loss', metric_date, weight_lbs, pl
FROM prior WHERE weight_lbs IS NOT NULL AND (pl IS NULL OR weight_lbs < pl)
"""
