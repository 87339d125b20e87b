"""Body measures over time: last known values, lasting shifts, unusual days."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shortest period that counts as a level, in values, and the least series.
LEVEL_VALUES = 7
LEAST_SERIES = 14
# Cost of one more level, in units of the day-to-day variance times log(n).
LEVEL_PENALTY = 3.0
# Costs this close, relative to their size, are equal.
EQUAL_COSTS = 1e-9

# Days on either side of a day that make up its trend.
TREND_DAYS = 14
LEAST_DAYS = 28
# Unusual is what lies this many typical deviations from what is expected.
UNUSUAL_SPREADS = 6

LEVELS = (
    "user_id bigint, measure string, segment_no int, first_date date, last_date date, days bigint, "
    "level double, shift double"
)


def weight_at_workout(staged: DataFrame) -> DataFrame:
    """Each workout day with the person's last weight known by then, when that
    was taken and how many days before."""
    known = Window.partitionBy("user_id").orderBy("metric_date").rowsBetween(Window.unboundedPreceding, 0)
    weighing = F.when(
        F.col("weight_lbs").isNotNull(), F.struct("weight_lbs", F.col("metric_date").alias("weighed_on"))
    )
    return (
        staged.withColumn("weighing", F.last(weighing, ignorenulls=True).over(known))
        .where("workout_completed = 1")
        .select(
            "user_id", "metric_date", "workout_type", "workout_minutes", "calories_burned",
            "weighing.weight_lbs", "weighing.weighed_on",
            F.date_diff("metric_date", "weighing.weighed_on").alias("weight_age_days"),
        )
    )


def _series(staged: DataFrame, measures: dict[str, str]) -> DataFrame:
    """``user_id``, ``metric_date``, ``measure`` and its finite ``value``s."""
    entries = [
        F.struct(F.lit(name).alias("measure"), F.col(column).cast("double").alias("value"))
        for name, column in measures.items()
    ]
    finite = F.abs("value") < float("inf")  # neither null nor, as the largest of all, NaN
    return staged.select("user_id", "metric_date", F.inline(F.array(*entries))).where(finite)


def best_segments(values: np.ndarray, least: int = LEVEL_VALUES, penalty: float = LEVEL_PENALTY) -> list[int]:
    """First positions of the segments, each of at least ``least`` values, that
    cost least in all: squared distances from the segment's mean plus a fixed
    price per segment. Of equally cheap cuts, one with the fewest segments."""
    n = len(values)
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    if not price:
        return [0]
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    # Cheapest cost of the first k values, its number of segments and the start
    # of the last one.
    cost = np.full(n + 1, np.inf)
    count = np.zeros(n + 1, np.int64)
    start = np.zeros(n + 1, np.int64)
    cost[0] = 0.0
    for end in range(least, n + 1):
        before = np.arange(end - least + 1)
        spread = squares[end] - squares[before] - (sums[end] - sums[before]) ** 2 / (end - before)
        total = cost[before] + np.maximum(spread, 0.0) + price
        tied = np.flatnonzero(total <= total.min() * (1 + EQUAL_COSTS))
        choice = tied[count[tied].argmin()]
        cost[end], count[end], start[end] = total[choice], count[choice] + 1, choice
    firsts = []
    while n:
        n = int(start[n])
        firsts.append(n)
    return firsts[::-1]


def _levels_of_series(series: pa.Table) -> pa.Table:
    series = series.sort_by("metric_date")
    values = series["value"].to_numpy()
    firsts = np.array(best_segments(values) if len(values) >= LEAST_SERIES else [], np.int64)
    bounds = np.append(firsts, len(values))
    days = np.diff(bounds)
    # Means around the series' own, which keeps them exact for flat series.
    centre = values[0]
    levels = centre + np.add.reduceat(values - centre, firsts) / days if len(firsts) else np.empty(0)
    return pa.table({
        "user_id": series["user_id"].take(firsts),
        "measure": series["measure"].take(firsts),
        "segment_no": pa.array(np.arange(1, len(firsts) + 1, dtype=np.int32)),
        "first_date": series["metric_date"].take(firsts),
        "last_date": series["metric_date"].take(bounds[1:] - 1),
        "days": pa.array(days),
        "level": pa.array(levels),
        "shift": pa.array([None, *np.diff(levels).tolist()][: len(firsts)], pa.float64()),
    })


def vital_level_shifts(staged: DataFrame) -> DataFrame:
    """Per person, the periods in which resting heart rate and weight kept to
    one level, and the shift from the level before.

    One person's series of one measure has a value a day at most, so a task
    holds a few thousand numbers and compares all their cuts.
    """
    series = _series(staged, {"Resting Heart Rate": "resting_heart_rate", "Weight": "weight_lbs"})
    return series.groupBy("user_id", "measure").applyInArrow(_levels_of_series, LEVELS)


def unusual_days(staged: DataFrame) -> DataFrame:
    """Per person, the days whose steps, sleep or resting heart rate were far
    from the weeks around them and the habit of that weekday. Medians
    throughout, so that one wild value neither hides another nor raises the
    expectation around it. All windows share one shuffle by person and measure,
    into as many more parts as a day has measures, since a task sorts its part."""
    measures = {"Steps": "steps", "Sleep": "sleep_hours", "Resting Heart Rate": "resting_heart_rate"}
    parts = len(measures) * int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = _series(staged, measures).repartition(parts, "user_id", "measure")
    person = Window.partitionBy("user_id", "measure")
    day = F.unix_date("metric_date")
    around = person.orderBy(day).rangeBetween(-TREND_DAYS, TREND_DAYS)
    weekday = Window.partitionBy("user_id", "measure", F.weekday("metric_date"))

    def median(x: Column) -> Column:
        return F.percentile(x, F.lit(0.5))

    return (
        series.withColumn("trend", median(F.col("value")).over(around))
        .withColumn("expected", F.col("trend") + median(F.col("value") - F.col("trend")).over(weekday))
        .withColumn("deviation", F.col("value") - F.col("expected"))
        .withColumn("spread", median(F.abs("deviation")).over(person))
        .withColumn("days", F.count(F.lit(1)).over(person))
        .where(F.col("days") >= LEAST_DAYS)
        .where(F.abs("deviation") > UNUSUAL_SPREADS * F.col("spread") + 1e-9)
        .select("user_id", "metric_date", "measure", "value", "expected", "deviation", "spread")
    )


def _with_staged(sql: str) -> str:
    from dailyvitals.operators.staging import STAGED_DAYS_CTES

    return f"WITH {STAGED_DAYS_CTES}{sql}"


# Equivalent SQL.
WEIGHT_AT_WORKOUT_SQL = _with_staged("""
SELECT w.user_id, w.metric_date, w.workout_type, w.workout_minutes, w.calories_burned, k.weight_lbs,
       k.metric_date AS weighed_on, date_diff('day', k.metric_date, w.metric_date) AS weight_age_days
FROM (SELECT * FROM staged WHERE workout_completed = 1) w
ASOF LEFT JOIN (SELECT * FROM staged WHERE weight_lbs IS NOT NULL) k
  ON k.user_id = w.user_id AND k.metric_date <= w.metric_date
""")

UNUSUAL_DAYS_SQL = _with_staged(""",
series AS (
  SELECT user_id, metric_date, 'Steps' AS measure, CAST(steps AS DOUBLE) AS value FROM staged
  UNION ALL SELECT user_id, metric_date, 'Sleep', sleep_hours FROM staged
  UNION ALL SELECT user_id, metric_date, 'Resting Heart Rate', CAST(resting_heart_rate AS DOUBLE) FROM staged
),
trends AS (
  SELECT *, median(value) OVER (PARTITION BY user_id, measure ORDER BY metric_date
                                RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS FOLLOWING) AS trend,
         count(*) OVER (PARTITION BY user_id, measure) AS days
  FROM series WHERE isfinite(value)
),
expectations AS (
  SELECT *, trend + median(value - trend) OVER (PARTITION BY user_id, measure, isodow(metric_date)) AS expected
  FROM trends
),
deviations AS (
  SELECT *, value - expected AS deviation,
         median(abs(value - expected)) OVER (PARTITION BY user_id, measure) AS spread
  FROM expectations
)
SELECT user_id, metric_date, measure, value, expected, deviation, spread
FROM deviations WHERE days >= 28 AND abs(deviation) > 6 * spread + 1e-9
""")
