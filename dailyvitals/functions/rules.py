"""Business rules of the wellness marts as Column expressions.

Weights, thresholds and labels default to the values of the published
marts and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailyvitals.functions.numeric import ratio, rnd

# Habit band labels, in the order High, Medium, Low.
SLEEP_BANDS = ("High Sleep (8+ hrs)", "Medium Sleep (7-8 hrs)", "Low Sleep (<7 hrs)")
ACTIVITY_BANDS = (
    "High Activity (4+ workouts)",
    "Medium Activity (2-3 workouts)",
    "Low Activity (<2 workouts)",
)
STEPS_BANDS = ("High Steps (10k+)", "Medium Steps (7-10k)", "Low Steps (<7k)")
# Legacy spelling of the high-sleep band label (a stray brace), kept for
# consumers of the earlier table layout.
SLEEP_HIGH_LEGACY_LABEL = "High Sleep (8} hrs)"

# Names of the three habit/outcome pairs.
SLEEP_VS_MOOD = "Sleep vs Mood"
EXERCISE_VS_ENERGY = "Exercise vs Energy"
STEPS_VS_MOOD = "Steps vs Mood"

# Recommendation labels, first match wins.
HIGHLY_RECOMMENDED = "HIGHLY_RECOMMENDED"
RECOMMENDED = "RECOMMENDED"
REST_DAY = "REST_DAY"
OPTIONAL = "OPTIONAL"

STEP_GOAL = 10000
SCORE_TARGET = 7


def workout_flag(minutes: Column) -> Column:
    """1 when ``minutes > 0``, else 0 (NULL, zero and negative give 0)."""
    return F.when(minutes > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def band(value: Column, high: float, medium: float, labels) -> Column:
    """Three-way band with inclusive lower bounds; NULL falls to Low."""
    return (
        F.when(value >= high, F.lit(labels[0]))
        .when(value >= medium, F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def sleep_band(avg_sleep: Column, high: float = 8, medium: float = 7, labels=SLEEP_BANDS) -> Column:
    return band(avg_sleep, high, medium, labels)


def activity_band(workouts: Column, high: float = 4, medium: float = 2) -> Column:
    return band(workouts, high, medium, ACTIVITY_BANDS)


def steps_band(avg_steps: Column, high: float = 10000, medium: float = 7000) -> Column:
    return band(avg_steps, high, medium, STEPS_BANDS)


def steps_wow_change(steps: Column, previous: Column) -> Column:
    """Percent change against a week back, 1 decimal; NULL without a divisor."""
    return rnd(ratio(steps - previous, previous) * 100.0, 1)


def weight_wow_change(weight: Column, previous: Column) -> Column:
    """Change in pounds against a week back, 1 decimal."""
    return rnd(weight - previous, 1)


def daily_health_score(
    steps: Column,
    sleep: Column,
    flag: Column,
    mood: Column,
    steps_weight: float = 3.0,
    sleep_weight: float = 2.0,
    workout_weight: float = 2.0,
    mood_weight: float = 3.0,
) -> Column:
    """steps/10000*3 + sleep/8*2 + flag*2 + mood/10*3, 1 decimal, uncapped."""
    raw = (
        steps / 10000.0 * steps_weight
        + sleep / 8.0 * sleep_weight
        + flag * workout_weight
        + mood / 10.0 * mood_weight
    )
    return rnd(raw, 1)


def completion_rate(workouts: Column, days: Column) -> Column:
    """Share of days with a workout in percent, 1 decimal."""
    return rnd(ratio(workouts, days) * 100.0, 1)


def energy_boost(after: Column, without: Column) -> Column:
    """Mean energy on workout days minus rest days, 1 decimal."""
    return rnd(after - without, 1)


def workout_score(rate: Column, sleep: Column, mood: Column) -> Column:
    """rate*0.4 + sleep/8*20 + mood*2, rounded to a whole number."""
    return rnd(rate * 0.4 + sleep / 8.0 * 20.0 + mood * 2.0, 0)


def recommendation_label(
    rate: Column,
    sleep: Column,
    high_rate: float = 70,
    high_sleep: float = 7.4,
    rate_floor: float = 50,
    rest_sleep: float = 6.5,
) -> Column:
    """First match wins; a NULL comparison counts as false."""
    return (
        F.when((rate > high_rate) & (sleep >= high_sleep), F.lit(HIGHLY_RECOMMENDED))
        .when(rate > rate_floor, F.lit(RECOMMENDED))
        .when(sleep < rest_sleep, F.lit(REST_DAY))
        .otherwise(F.lit(OPTIONAL))
    )


def steps_pct_of_best(current: Column, best: Column) -> Column:
    """current / best * 100, 1 decimal; NULL on a NULL or zero best."""
    return rnd(ratio(current, best) * 100.0, 1)


def weight_gap_pct(current: Column, lowest: Column) -> Column:
    """(lowest - current) / lowest * 100, 1 decimal; never positive."""
    return rnd(ratio(lowest - current, lowest) * 100.0, 1)


def sleep_status(sleep: Column, good_at: float = 7.5) -> Column:
    return F.when(sleep >= good_at, F.lit("Good")).otherwise(F.lit("Low"))


def workout_status(flag: Column) -> Column:
    return F.when(flag == 1, F.lit("Done")).otherwise(F.lit("Skipped"))


def derive_distance(steps: Column) -> Column:
    """Miles from steps: steps * 0.0004, 2 decimals, ties to even."""
    return F.bround(steps.cast("decimal(20,0)") * F.lit(0.0004).cast("decimal(5,4)"), 2).cast("double")


def derive_active_minutes(workout_minutes: Column, steps: Column) -> Column:
    """Workout minutes plus one per whole 100 steps (truncated toward zero)."""
    return workout_minutes + (steps / 100).cast("long")


def derive_sleep_quality(sleep: Column) -> Column:
    """min(sleep / 8 * 10, 10), 1 decimal, ties to even on the exact decimal.

    7.0 hours give 8.75 exactly and round to 8.8; 5.0 hours give 6.25 and
    round to 6.2.
    """
    exact = F.least(sleep.cast("decimal(20,6)") / F.lit(8).cast("decimal(2,0)") * 10, F.lit(10).cast("decimal(20,6)"))
    return F.bround(exact, 1).cast("double")
