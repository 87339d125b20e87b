"""People compared with themselves a week or a day on, and with their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import month_start, months_after, utc_date
from dailyvitals.functions.numeric import mean_long, mean_of, ratio, rnd
from dailyvitals.functions.sql_text import sql_mean, sql_mean_long, sql_ratio, sql_rnd
from dailyvitals.operators.curate import valid_records
from dailyvitals.operators.staging import STAGED_DAYS_CTES
from dailyvitals.operators.weekly import WEEKLY_CTES

WEEKLY_MEANS = ["avg_steps", "avg_sleep", "avg_workout", "avg_mood", "avg_energy", "avg_weight"]


def weekly_progress_report(weekly: DataFrame) -> DataFrame:
    """Weekly means and their change against the calendar week before.
    After a week without days there is nothing to compare with."""
    weeks = Window.partitionBy("user_id").orderBy("week_start")
    adjacent = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)

    def before(name: str) -> Column:
        return F.when(adjacent, F.lag(name).over(weeks))

    changes = [
        rnd(F.col(name) - before(name), 1).alias(name.replace("avg_", "") + "_change") for name in WEEKLY_MEANS[1:]
    ]
    steps = rnd(ratio(F.col("avg_steps") - before("avg_steps"), before("avg_steps")) * 100, 1)
    return weekly.select("user_id", "week_start", *WEEKLY_MEANS, steps.alias("steps_change_pct"), *changes)


def next_day_effects(staged: DataFrame) -> DataFrame:
    """Per person, mood, energy and sleep on the days that follow a workout,
    and on those that follow a rest day. Only adjacent dates form pairs."""
    days = Window.partitionBy("user_id").orderBy("metric_date")
    measures = {"next_mood": "mood_score", "next_energy": "energy_level", "next_sleep": "sleep_hours"}
    pairs = staged.select(
        "user_id",
        "workout_completed",
        (F.lead("metric_date").over(days) == F.date_add("metric_date", 1)).alias("_adjacent"),
        *[F.lead(column).over(days).alias(name) for name, column in measures.items()],
    ).where("_adjacent")
    return pairs.groupBy("user_id", "workout_completed").agg(
        F.count(F.lit(1)).alias("pairs"), *[mean_of(F.col(name)).alias(name) for name in measures]
    )


def cohort_retention(members: DataFrame, day_logs: DataFrame, session_time_zone: str) -> DataFrame:
    """Per sign-up month and month since: how many of the accounts logged a
    day in it, up to the month in which the latest record arrived.

    Which version of a day is current does not matter here, so records are
    reduced to one row per person and month before they are shuffled.
    """
    cohorts = members.select(
        "user_id", month_start(utc_date(F.col("signup_at"), session_time_zone)).alias("cohort_month")
    )
    latest = day_logs.select(utc_date(F.max("received_at"), session_time_zone)).scalar()
    months = (
        cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members"))
        .withColumn("_last", months_after(latest, F.col("cohort_month")))
        .where("_last >= 0")
        .select("cohort_month", "members", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("month_no"))
    )
    logged = valid_records(day_logs).select("user_id", month_start(F.col("metric_date")).alias("_month")).distinct()
    active = (
        logged.join(cohorts, "user_id")
        .groupBy("cohort_month", months_after(F.col("_month"), F.col("cohort_month")).alias("month_no"))
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return months.join(active, ["cohort_month", "month_no"], "left").select(
        "cohort_month",
        "month_no",
        "members",
        F.coalesce("active_members", F.lit(0).cast("long")).alias("active_members"),
        ratio(F.coalesce("active_members", F.lit(0)), F.col("members")).alias("retention"),
    )


def _people_below(people: DataFrame, value: str, width: float) -> DataFrame:
    """Per peer group and distinct value, how many people lie below it.

    A peer group can hold a third of everyone, so it is never sorted as a
    whole: values are counted in slices of ``width``, whose totals are few,
    and only the distinct values within a slice are ordered.
    """
    values = (
        people.where(F.col(value).isNotNull())
        .groupBy("_group", value)
        .agg(F.count(F.lit(1)).alias("_people"))
        .withColumn("_slice", F.floor(F.col(value) / width))
    )
    up_to_here = (Window.unboundedPreceding, -1)
    earlier_slices = Window.partitionBy("_group").orderBy("_slice").rowsBetween(*up_to_here)
    slices = values.groupBy("_group", "_slice").agg(F.sum("_people").alias("_people")).select(
        "_group", "_slice", F.coalesce(F.sum("_people").over(earlier_slices), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("_group", "_slice").orderBy(value).rowsBetween(*up_to_here)
    return values.join(slices, ["_group", "_slice"]).select(
        "_group", value, (F.col("_before") + F.coalesce(F.sum("_people").over(within), F.lit(0))).alias(f"_below_{value}")
    )


def peer_percentiles(staged: DataFrame, members: DataFrame) -> DataFrame:
    """Per person, the share of people born in the same decade who walk less
    and who work out on a smaller share of their days. People without a birth
    year are compared with each other."""
    habits = staged.groupBy("user_id").agg(
        mean_long(F.col("steps")).alias("avg_steps"),
        ratio(F.sum("workout_completed"), F.count(F.lit(1))).alias("workout_share"),
    )
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("int")
    # No decade is -1, so it can stand for the group without one.
    people = habits.join(members.select("user_id", decade.alias("birth_decade")), "user_id").withColumn(
        "_group", F.coalesce("birth_decade", F.lit(-1))
    )
    groups = people.groupBy("_group").agg(
        F.count(F.lit(1)).alias("peers"), F.count("avg_steps").alias("_walkers")
    )
    placed = (
        people.join(groups, "_group")
        .join(_people_below(people, "avg_steps", 10.0), ["_group", "avg_steps"], "left")
        .join(_people_below(people, "workout_share", 0.001), ["_group", "workout_share"], "left")
    )
    return placed.select(
        "user_id",
        "birth_decade",
        "peers",
        "avg_steps",
        "workout_share",
        (ratio(F.col("_below_avg_steps"), F.col("_walkers") - 1) * 100).alias("steps_percentile"),
        (ratio(F.col("_below_workout_share"), F.col("peers") - 1) * 100).alias("workout_percentile"),
    )


def _change_sql(name: str) -> str:
    return f"{sql_rnd(f'(w.avg_{name} - p.avg_{name})', 1)} AS {name}_change"


WEEKLY_PROGRESS_SQL = f"""
WITH {WEEKLY_CTES}
SELECT w.user_id, w.week_start, w.avg_steps, w.avg_sleep, w.avg_workout, w.avg_mood, w.avg_energy, w.avg_weight,
       {sql_rnd('(' + sql_ratio('(w.avg_steps - p.avg_steps)', 'p.avg_steps') + ' * 100e0)', 1)} AS steps_change_pct,
       {', '.join(_change_sql(name) for name in ['sleep', 'workout', 'mood', 'energy', 'weight'])}
FROM weekly w LEFT JOIN weekly p ON p.user_id = w.user_id AND p.week_start = w.week_start - 7
"""

NEXT_DAY_EFFECTS_SQL = f"""
WITH {STAGED_DAYS_CTES}
SELECT a.user_id, a.workout_completed, count(*) AS pairs, {sql_mean('b.mood_score')} AS next_mood,
       {sql_mean('b.energy_level')} AS next_energy, {sql_mean('b.sleep_hours')} AS next_sleep
FROM staged a JOIN staged b ON b.user_id = a.user_id AND b.metric_date = a.metric_date + 1
GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH {STAGED_DAYS_CTES},
cohorts AS (
  SELECT user_id, CAST(date_trunc('month', timezone('UTC', signup_at)) AS DATE) AS cohort_month FROM members
),
latest AS (SELECT CAST(date_trunc('month', timezone('UTC', max(received_at))) AS DATE) AS month FROM day_logs),
months AS (
  SELECT cohort_month, members, CAST(unnest(range(date_diff('month', cohort_month, month) + 1)) AS INTEGER) AS month_no
  FROM (SELECT cohort_month, count(*) AS members FROM cohorts GROUP BY 1), latest
),
active AS (
  SELECT cohort_month, date_diff('month', cohort_month, metric_date) AS month_no, count(DISTINCT user_id) AS n
  FROM staged JOIN cohorts USING (user_id) GROUP BY 1, 2
)
SELECT cohort_month, month_no, members, coalesce(n, 0) AS active_members, coalesce(n, 0) / members AS retention
FROM months LEFT JOIN active USING (cohort_month, month_no)
"""

PEER_PERCENTILES_SQL = f"""
WITH {STAGED_DAYS_CTES},
people AS (
  SELECT user_id, any_value(birth_year) // 10 * 10 AS birth_decade, {sql_mean_long('steps')} AS avg_steps,
         {sql_ratio('sum(workout_completed)', 'count(*)')} AS workout_share
  FROM staged JOIN members USING (user_id) GROUP BY user_id
)
SELECT a.user_id, a.birth_decade, count(*) AS peers, a.avg_steps, a.workout_share,
       CASE WHEN a.avg_steps IS NOT NULL THEN
         {sql_ratio('count(*) FILTER (WHERE b.avg_steps < a.avg_steps)', '(count(b.avg_steps) - 1)')} * 100e0
       END AS steps_percentile,
       {sql_ratio('count(*) FILTER (WHERE b.workout_share < a.workout_share)', '(count(*) - 1)')} * 100e0
         AS workout_percentile
FROM people a JOIN people b ON a.birth_decade IS NOT DISTINCT FROM b.birth_decade
GROUP BY a.user_id, a.birth_decade, a.avg_steps, a.workout_share
"""
