"""Who is active, how long accounts stay, and totals at every level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct people are kept as HyperLogLog sketches of 2^14 registers, at most
# 16 kB a date, whose standard error is 0.8%.
SKETCH_LOG_REGISTERS = 14
PERIODS = (7, 28, 365)
MICROS_PER_DAY = 86_400_000_000


def people_by_date(curated: DataFrame) -> DataFrame:
    """Per date, the exact number of people with a day and a mergeable
    ``sketch`` of who they are: all that later periods need."""
    return curated.groupBy("metric_date").agg(
        F.count("user_id").alias("people"),
        F.hll_sketch_agg("user_id", F.lit(SKETCH_LOG_REGISTERS)).alias("sketch"),
    )


def active_people(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per date, about how many distinct people were active in the periods of
    so many calendar days that end with it, from :func:`people_by_date`.

    One task merges the sketches, of which there is one per calendar date.
    """
    day = F.unix_date("metric_date")

    def active(days: int) -> Column:
        period = Window.orderBy(day).rangeBetween(1 - days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(period)).alias(f"active_{days}d")

    return summaries.select("metric_date", "people", *map(active, periods))


def membership_survival(members: DataFrame, day_logs: DataFrame) -> DataFrame:
    """The estimated share of accounts still open after each number of days
    (Kaplan and Meier's estimate). Accounts that are open when observation ends
    count as at risk up to then."""
    end = day_logs.select(F.max("received_at")).scalar()
    observed = members.withColumn("end", end).where(F.col("signup_at") <= F.col("end"))
    closed = F.coalesce(F.col("closed_at") <= F.col("end"), F.lit(False))
    last = F.when(closed, F.greatest("closed_at", "signup_at")).otherwise(F.col("end"))
    days = F.floor((F.unix_micros(last) - F.unix_micros("signup_at")) / MICROS_PER_DAY).cast("int")
    by_days = observed.groupBy(days.alias("days")).agg(
        F.count_if(closed).alias("closed"), F.count_if(~closed).alias("still_open")
    )
    # One row per number of days, so these windows see a few thousand rows.
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_days.withColumn("at_risk", F.sum(F.col("closed") + F.col("still_open")).over(longer))
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(shorter)
    return at_risk.select("days", "at_risk", "closed", "still_open", survival.alias("survival"))


def log_totals_by_level(curated: DataFrame) -> DataFrame:
    """Days, steps and workouts by source, weekday and month, with the
    subtotals of all eight combinations. A level that a row is not split by is
    NULL there."""
    worked_out = F.col("workout_minutes") > 0
    return (
        curated.withColumn("month", F.trunc("metric_date", "month"))
        .cube("source", "day_of_week", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.coalesce(F.sum("steps"), F.lit(0)).alias("total_steps"),
            F.count_if(worked_out).alias("workouts"),
            F.coalesce(F.sum(F.when(worked_out, F.col("workout_minutes"))), F.lit(0)).alias("workout_minutes"),
        )
    )


# Equivalent SQL.
MEMBERSHIP_SURVIVAL_SQL = """
WITH observed AS (
  SELECT signup_at, ended_at, CASE WHEN closed_at <= ended_at THEN closed_at END AS left_at
  FROM members, (SELECT max(received_at) AS ended_at FROM day_logs) WHERE signup_at <= ended_at
),
by_days AS (
  SELECT CAST(greatest(epoch_us(coalesce(left_at, ended_at)) - epoch_us(signup_at), 0) // 86400000000 AS INTEGER) AS days,
         count(left_at) AS closed, count(*) - count(left_at) AS still_open
  FROM observed GROUP BY 1
),
risks AS (
  SELECT *, CAST(sum(closed + still_open) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM by_days
)
SELECT days, at_risk, closed, still_open, product(1 - closed / at_risk) OVER (ORDER BY days) AS survival FROM risks
"""


def _totals_sql() -> str:
    from dailyvitals.operators.curate import CURATED_DAYS_CTES

    return f"""
WITH {CURATED_DAYS_CTES},
days AS (SELECT *, CAST(date_trunc('month', metric_date) AS DATE) AS month FROM curated)
SELECT source, day_of_week, month, count(*) AS days, CAST(coalesce(sum(steps), 0) AS BIGINT) AS total_steps,
       count(*) FILTER (workout_minutes > 0) AS workouts,
       CAST(coalesce(sum(workout_minutes) FILTER (workout_minutes > 0), 0) AS BIGINT) AS workout_minutes
FROM days GROUP BY CUBE (source, day_of_week, month) HAVING count(*) > 0
"""


LOG_TOTALS_BY_LEVEL_SQL = _totals_sql()
