"""The nine-day worked example: expected values follow from the formulas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailyvitals.operators import correlations, profiling, recommendations, records, reports, weekly
from dailyvitals.operators.curate import curated_days
from dailyvitals.operators.daily import daily_health_summary
from dailyvitals.operators.staging import stage_metrics
from tests.days import day_logs, golden_rows, kinds

AS_OF = dt.date(2024, 1, 9)


@pytest.fixture(scope="module")
def staged(spark):
    return stage_metrics(curated_days(day_logs(spark, golden_rows()), kinds(spark))).cache()


def by_date(df):
    return {r.metric_date.isoformat(): r for r in df.collect()}


def test_daily_summary(staged):
    rows = by_date(daily_health_summary(staged))
    assert rows["2024-01-02"].steps_7day_avg == 9000
    assert rows["2024-01-02"].steps_wow_change_pct is None
    assert rows["2024-01-02"].daily_health_score == 9.4
    assert rows["2024-01-07"].steps_7day_avg == 9000
    assert rows["2024-01-07"].daily_health_score == 5.9
    assert rows["2024-01-08"].steps_7day_avg == pytest.approx(65000 / 7, abs=1e-12)
    assert rows["2024-01-08"].steps_wow_change_pct == 25.0
    assert rows["2024-01-08"].weight_wow_change_lbs == -1.0
    assert rows["2024-01-08"].daily_health_score == 9.7
    assert rows["2024-01-09"].steps_7day_avg == pytest.approx(66000 / 7, abs=1e-12)
    assert rows["2024-01-09"].steps_wow_change_pct == 10.0
    assert rows["2024-01-09"].weight_wow_change_lbs == -0.3
    assert rows["2024-01-09"].daily_health_score == 10.2
    assert rows["2024-01-08"].steps_last_week == 8000


def test_habit_bands(staged):
    got = {
        (r.correlation_pair, r.category): (r.avg_outcome, r.weeks)
        for r in correlations.health_correlations(weekly.weekly_aggregates(staged)).collect()
    }
    assert got == {
        ("Exercise vs Energy", "Medium Activity (2-3 workouts)"): (7.75, 2),
        ("Sleep vs Mood", "High Sleep (8+ hrs)"): (9.0, 1),
        ("Sleep vs Mood", "Medium Sleep (7-8 hrs)"): (7.0, 1),
        ("Steps vs Mood", "High Steps (10k+)"): (9.0, 1),
        ("Steps vs Mood", "Medium Steps (7-10k)"): (7.0, 1),
    }


def test_recommendations(staged):
    got = {
        r.day_of_week: (r.workout_completion_rate, r.avg_sleep_by_day, r.avg_mood_by_day,
                        r.energy_boost_from_workout, r.optimal_workout_score, r.recommendation)
        for r in recommendations.workout_recommendations(staged, AS_OF).collect()
    }
    assert got["Tuesday"] == (100.0, 8.4, 8.5, None, 78.0, "HIGHLY_RECOMMENDED")
    assert got["Thursday"] == (100.0, 7.0, 7.5, None, 73.0, "RECOMMENDED")
    assert got["Saturday"] == (100.0, 6.0, 6.5, None, 68.0, "RECOMMENDED")
    assert got["Monday"] == (50.0, 7.5, 8.0, 3.0, 55.0, "OPTIONAL")
    assert got["Sunday"] == (0.0, 8.0, 7.0, None, 34.0, "OPTIONAL")
    assert got["Friday"] == (0.0, 7.0, 7.0, None, 32.0, "OPTIONAL")
    assert got["Wednesday"] == (0.0, 6.0, 6.0, None, 27.0, "REST_DAY")


def test_records(staged):
    got = [tuple(r)[1:] for r in records.personal_records(staged).orderBy("metric").collect()]
    assert sorted(got) == sorted([
        ("Steps", 12000.0, dt.date(2024, 1, 3), 11000.0, 91.7),
        ("Workout Duration", 60.0, dt.date(2024, 1, 4), None, None),
        ("Weight Loss", 169.0, dt.date(2024, 1, 6), 169.5, -0.3),
    ])
    compat = records.personal_records(staged, compat=True).collect()
    assert [r.metric for r in compat].count("Workout Duration") == 2


def test_week_and_load_summary(staged):
    week = reports.week_summary(staged, AS_OF).collect()[0]
    assert week.avg_steps == 9428
    assert week.workouts == 4
    assert week.avg_sleep == pytest.approx(50.8 / 7, abs=1e-12)
    assert week.avg_mood == pytest.approx(52 / 7, abs=1e-12)
    summary = profiling.load_summary(staged).collect()[0]
    assert summary.avg_steps == pytest.approx(84000 / 9)
    assert summary.workout_days == 5
    assert profiling.load_summary(staged, compat=True).collect()[0].workout_days == 9
