"""Each person's mood on a day, predicted from the days before it."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailyvitals.functions.numeric import mean_of

# Moods are rated from 1 to 10; the model sees values outside as the nearest
# bound, so that one wrong entry cannot bend it.
LOWEST_MOOD, HIGHEST_MOOD = 1.0, 10.0
USUAL_SLEEP = 7.0
# A person's own mean counts as much as the overall one after this many days.
PRIOR_DAYS = 5.0
# Keeps the fit solvable when a feature never varies.
RIDGE = 1e-6


def _bounded(x: Column, low: float, high: float) -> Column:
    return F.greatest(F.least(x, F.lit(high)), F.lit(low))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def _mood_features(staged: DataFrame, usual_mood: float) -> tuple[DataFrame, list[str]]:
    """Every staged day with what the person's earlier days say about it.
    Where they say nothing, the usual values stand in."""
    days = Window.partitionBy("user_id").orderBy("metric_date")
    mood = F.when(_finite(F.col("mood_score")), _bounded(F.col("mood_score"), LOWEST_MOOD, HIGHEST_MOOD))
    sleep = F.when(_finite(F.col("sleep_hours")), _bounded(F.col("sleep_hours"), 0.0, 24.0))
    known = staged.select("user_id", "metric_date", "mood_score", "workout_completed", mood.alias("_mood"),
                          sleep.alias("_sleep"))
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    week_before = days.rowsBetween(-7, -1)
    own_mean = (F.coalesce(F.sum("_mood").over(before), F.lit(0.0)) + PRIOR_DAYS * usual_mood) / (
        F.count("_mood").over(before) + PRIOR_DAYS
    )
    features = {
        "own_mean": own_mean,
        "week_mean": F.coalesce(F.avg("_mood").over(week_before), own_mean),
        "last_mood": F.coalesce(F.lag("_mood").over(days), own_mean),
        "last_sleep": F.coalesce(F.lag("_sleep").over(days), F.lit(USUAL_SLEEP)),
        "last_workout": F.coalesce(F.lag("workout_completed").over(days), F.lit(0)).cast("double"),
        "weekend": (F.weekday("metric_date") >= 5).cast("double"),
    }
    return known.select("*", *[x.alias(name) for name, x in features.items()]), list(features)


def mood_forecast(staged: DataFrame, cut_date: str = "2024-10-01") -> DataFrame:
    """Predictions for the days from ``cut_date`` on that have a mood, beside
    the mean mood of the days before it.

    A linear model is fitted on the days before ``cut_date``. One aggregate
    gives all the sums that the fit needs, so the driver sees a few dozen
    numbers whatever the size of the table. Without earlier days there is
    nothing to learn from and the result is empty.
    """
    rated = _finite(F.col("mood_score"))
    training = F.col("metric_date") < F.lit(cut_date).cast("date")
    usual = staged.where(rated & training).agg(
        mean_of(F.col("mood_score")).alias("baseline"),
        F.avg(_bounded(F.col("mood_score"), LOWEST_MOOD, HIGHEST_MOOD)).alias("mood"),
    ).first()
    learned = usual["mood"] is not None
    days, features = _mood_features(staged, usual["mood"] if learned else LOWEST_MOOD)
    days = days.where(rated)
    prediction = _fit(days.where(training), features) if learned else F.lit(None).cast("double")
    return days.where(~training & F.lit(learned)).select(
        "user_id",
        "metric_date",
        "mood_score",
        _bounded(prediction, LOWEST_MOOD, HIGHEST_MOOD).alias("predicted_mood"),
        F.lit(usual["baseline"]).cast("double").alias("baseline_mood"),
    )


def _fit(training: DataFrame, features: list[str]) -> Column:
    """The least-squares prediction of ``_mood`` as a column of ``features``."""
    names = [*features, "_mood"]
    pairs = [(a, b) for at, a in enumerate(names) for b in names[at:]]
    sums = training.agg(
        *[F.avg(name).alias(name) for name in names], *[F.covar_pop(a, b).alias(f"{a}:{b}") for a, b in pairs]
    ).first()
    covariance = np.zeros((len(names), len(names)))
    for a, b in pairs:
        i, j = names.index(a), names.index(b)
        covariance[i, j] = covariance[j, i] = sums[f"{a}:{b}"]
    within = covariance[:-1, :-1] + RIDGE * np.eye(len(features))
    slopes = np.linalg.solve(within, covariance[:-1, -1])
    terms = [float(slope) * (F.col(name) - sums[name]) for slope, name in zip(slopes, features)]
    return reduce(lambda total, term: total + term, terms, F.lit(sums["_mood"]))
