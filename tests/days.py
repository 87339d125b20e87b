"""Builders of small day_logs tables for tests."""

from __future__ import annotations

import datetime as dt

from dailyvitals.sources.schemas import DAY_LOGS, WORKOUT_KINDS

# The 22 spellings of the workout lookup, as in the shipped table.
KINDS = [
    ("Running", "Running"), ("running", "Running"), ("RUNNING", "Running"), ("Run", "Running"),
    ("run", "Running"), ("Jogging", "Running"), ("Gym", "Gym"), ("gym", "Gym"), ("GYM", "Gym"),
    ("Weights", "Gym"), ("Strength", "Gym"), ("Yoga", "Yoga"), ("yoga", "Yoga"), ("YOGA", "Yoga"),
    ("Cycling", "Cycling"), ("cycling", "Cycling"), ("Bike", "Cycling"), ("Biking", "Cycling"),
    ("Swimming", "Swimming"), ("swimming", "Swimming"), ("Swim", "Swimming"), ("swim", "Swimming"),
]

FIELDS = [f.name for f in DAY_LOGS.fields]
BASE_TIME = dt.datetime(2024, 6, 1, 12, 0, 0)


def record(log_id, user_id, date, received_at=None, **values):
    """One day_logs row; unspecified measures are NULL."""
    row = {name: None for name in FIELDS}
    row.update(
        log_id=log_id, upload_id=values.pop("upload_id", 1), user_id=user_id, date=date,
        source=values.pop("source", "phone"), received_at=received_at or BASE_TIME,
    )
    row.update(values)
    return tuple(row[name] for name in FIELDS)


def day_logs(spark, rows):
    return spark.createDataFrame(rows, DAY_LOGS)


def kinds(spark):
    return spark.createDataFrame(KINDS, WORKOUT_KINDS)


def golden_rows(user_id=1, first_log_id=1):
    """The nine-day worked example (made-up values)."""
    days = [
        ("2024-01-01", 8000, 7.0, 0, 7.0, 6.0, 170.0),
        ("2024-01-02", 10000, 8.0, 45, 8.0, 8.5, 169.8),
        ("2024-01-03", 12000, 6.0, 0, 6.0, 5.5, 169.9),
        ("2024-01-04", 9000, 7.0, 60, 7.5, 8.0, 169.5),
        ("2024-01-05", 12000, 7.0, 0, 7.0, 7.0, 169.6),
        ("2024-01-06", 6000, 6.0, 30, 6.5, 7.0, 169.0),
        ("2024-01-07", 6000, 8.0, 0, 7.0, 7.0, 169.2),
        ("2024-01-08", 10000, 8.0, 60, 9.0, 9.0, 169.0),
        ("2024-01-09", 11000, 8.8, 40, 9.0, 8.0, 169.5),
    ]
    return [
        record(first_log_id + i, user_id, d, steps=s, sleep_hours=sl, workout_minutes=w,
               workout_type="Gym" if w else None, mood_score=m, energy_level=e, weight_lbs=wt)
        for i, (d, s, sl, w, m, e, wt) in enumerate(days)
    ]
