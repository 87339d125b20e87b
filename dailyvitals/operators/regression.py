"""Weekly mood against sleep, workouts and steps: a least-squares fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

TERMS = ["intercept", "avg_sleep", "workouts_per_week", "avg_steps_thousands"]
# Columns are taken as linearly dependent when the smallest eigenvalue of
# their correlation matrix is below this.
SINGULAR_BELOW = 1e-10
FIT_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("coefficient", DoubleType()),
        StructField("weeks", LongType()),
        StructField("r_squared", DoubleType()),
    ]
)


def training_weeks(weekly: DataFrame) -> DataFrame:
    """Person-weeks with mood, sleep, workouts and steps all present."""
    cols = ["avg_mood", "avg_sleep", "workouts_per_week", "avg_steps"]
    return weekly.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0).select(
        F.col("avg_mood").alias("label"),
        F.col("avg_sleep").cast("double").alias("x1"),
        F.col("workouts_per_week").cast("double").alias("x2"),
        (F.col("avg_steps") / 1000.0).alias("x3"),
    )


def mood_drivers_regression(weekly: DataFrame) -> DataFrame:
    """Ordinary least squares of weekly mood on sleep, workouts and steps
    (in thousands), with R^2, pooled over everyone's weeks.

    One aggregate gives the means and covariances, which are all the fit
    needs; only those thirteen numbers and the count reach the driver. Fewer
    than four weeks or a singular design give no rows; R^2 is NULL when mood
    never varies.
    """
    spark = weekly.sparkSession
    names = ["x1", "x2", "x3", "label"]
    pairs = [(a, b) for at, a in enumerate(names) for b in names[at:]]
    row = training_weeks(weekly).agg(
        F.count("label").alias("weeks"),
        *[F.avg(name).alias(name) for name in names],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs],
    ).first()
    nothing = spark.createDataFrame([], FIT_SCHEMA)
    if row["weeks"] < len(TERMS):
        return nothing
    covariance = np.zeros((4, 4))
    for a, b in pairs:
        covariance[names.index(a), names.index(b)] = covariance[names.index(b), names.index(a)] = row[f"{a}_{b}"]
    spread = np.sqrt(np.diag(covariance)[:3])
    if not (np.isfinite(covariance).all() and (spread > 0).all()):
        return nothing
    correlation = covariance[:3, :3] / np.outer(spread, spread)
    if np.linalg.eigvalsh(correlation)[0] < SINGULAR_BELOW:
        return nothing
    slopes = np.linalg.solve(correlation, covariance[:3, 3] / spread) / spread
    intercept = row["label"] - sum(slope * row[name] for slope, name in zip(slopes, names))
    r_squared = float(slopes @ covariance[:3, 3] / covariance[3, 3]) if covariance[3, 3] > 0 else None
    return spark.createDataFrame(
        [(term, float(value), row["weeks"], r_squared) for term, value in zip(TERMS, [intercept, *slopes])],
        FIT_SCHEMA,
    )
