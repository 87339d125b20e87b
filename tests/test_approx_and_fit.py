"""Approximate aggregates within their stated error; the mood fit against
numpy's least squares."""

from collections import defaultdict

import numpy as np
import pytest

from dailyvitals.plans import analysis, inputs, marts


def _within_rank_error(values, q, v, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= q * n + tol * n and at_most >= q * n - tol * n


def test_step_quantiles(spark, medium):
    exact = defaultdict(list)
    for r in inputs.staged(spark, medium).select("day_of_week", "steps").collect():
        if r.steps is not None:
            exact[r.day_of_week].append(r.steps)
    for row in analysis.approx_step_quantiles(spark, medium).collect():
        values = exact[row.day_of_week]
        assert row["values"] == len(values)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert v in values and _within_rank_error(values, q, v)


def test_score_quantiles(spark, small):
    exact = defaultdict(list)
    for r in inputs.daily(spark, small).select("metric_date", "daily_health_score").collect():
        if r.daily_health_score is not None:
            exact[r.metric_date].append(r.daily_health_score)
    rows = analysis.approx_score_quantiles(spark, small).collect()
    assert len(rows) == len(exact)
    for row in rows:
        values = exact[row.metric_date]
        assert _within_rank_error(values, 0.5, row.p50) and _within_rank_error(values, 0.9, row.p90)


def test_weekly_active_users(spark, medium):
    exact = defaultdict(set)
    days = defaultdict(int)
    from dailyvitals.functions.calendar import week_start
    from pyspark.sql import functions as F

    for r in inputs.curated(spark, medium).select(week_start(F.col("metric_date")).alias("w"), "user_id").collect():
        exact[r.w].add(r.user_id)
        days[r.w] += 1
    for row in analysis.approx_weekly_active_users(spark, medium).collect():
        assert abs(row.active_users - len(exact[row.week_start])) <= 0.05 * len(exact[row.week_start])
        assert row.days == days[row.week_start]


def test_mood_regression_matches_least_squares(spark, medium):
    weeks = [r for r in marts.weekly_aggregates(spark, medium).collect()
             if None not in (r.avg_mood, r.avg_sleep, r.workouts_per_week, r.avg_steps)]
    x = np.array([[1.0, r.avg_sleep, r.workouts_per_week, r.avg_steps / 1000.0] for r in weeks])
    y = np.array([r.avg_mood for r in weeks])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    got = {r.term: r for r in analysis.mood_drivers_regression(spark, medium).collect()}
    terms = ["intercept", "avg_sleep", "workouts_per_week", "avg_steps_thousands"]
    for term, b in zip(terms, beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[term].weeks == len(weeks)
        assert got[term].r_squared == pytest.approx(r2, rel=1e-6)


def test_pearson_against_numpy(spark, small):
    weeks = defaultdict(list)
    for r in marts.weekly_aggregates(spark, small).collect():
        weeks[r.user_id].append(r)
    got = {(r.user_id, r.correlation_pair): r for r in marts.pearson_habit_correlations(spark, small).collect()}
    for user, rows in weeks.items():
        pairs = [(r.avg_sleep, r.avg_mood) for r in rows if r.avg_sleep is not None and r.avg_mood is not None]
        row = got[(user, "Sleep vs Mood")]
        assert row.weeks == len(pairs)
        if len(pairs) >= 2 and np.std([p[0] for p in pairs]) > 0 and np.std([p[1] for p in pairs]) > 0:
            assert row.r == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1], abs=1e-9)
        else:
            assert row.r is None
