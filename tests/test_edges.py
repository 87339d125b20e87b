"""Edge cases: thresholds, ties, gaps, NULLs, zero divisors, bad input.

Every record built here is made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailyvitals.functions.rules import activity_band, recommendation_label, sleep_band, steps_band, workout_flag
from dailyvitals.operators import records, recommendations, weekly
from dailyvitals.operators.curate import curated_days, rejected_records
from dailyvitals.operators.daily import daily_health_summary
from dailyvitals.operators.staging import stage_metrics
from tests.days import BASE_TIME, day_logs, golden_rows, kinds, record


def staged_of(spark, rows):
    return stage_metrics(curated_days(day_logs(spark, rows), kinds(spark)))


def test_band_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(8.0, 4, 10000.0), (7.0, 2, 7000.0), (6.99, 1, 6999.0), (None, None, None)],
                               "s double, w long, st double")
    got = df.select(sleep_band(F.col("s")), activity_band(F.col("w")), steps_band(F.col("st"))).collect()
    assert [tuple(r) for r in got] == [
        ("High Sleep (8+ hrs)", "High Activity (4+ workouts)", "High Steps (10k+)"),
        ("Medium Sleep (7-8 hrs)", "Medium Activity (2-3 workouts)", "Medium Steps (7-10k)"),
        ("Low Sleep (<7 hrs)", "Low Activity (<2 workouts)", "Low Steps (<7k)"),
        ("Low Sleep (<7 hrs)", "Low Activity (<2 workouts)", "Low Steps (<7k)"),
    ]


def test_recommendation_order(spark):
    df = spark.createDataFrame([(70.0, 8.0), (70.1, 7.4), (50.0, 6.5), (50.0, 6.4), (None, None)], "r double, s double")
    got = [r[0] for r in df.select(recommendation_label(F.col("r"), F.col("s"))).collect()]
    assert got == ["RECOMMENDED", "HIGHLY_RECOMMENDED", "OPTIONAL", "REST_DAY", "OPTIONAL"]


def test_three_mondays_of_7_4_hours_mean_exactly_7_4(spark):
    rows = [
        record(i, 1, d, sleep_hours=7.4, workout_minutes=30, mood_score=7.0, energy_level=7.0)
        for i, d in enumerate(["2024-01-01", "2024-01-08", "2024-01-15"], start=1)
    ]
    recs = recommendations.workout_recommendations(staged_of(spark, rows), dt.date(2024, 1, 15)).collect()
    assert recs[0].avg_sleep_by_day == 7.4
    assert recs[0].recommendation == "HIGHLY_RECOMMENDED"


def test_lookback_is_strict_and_open_ended(spark):
    as_of = dt.date(2024, 4, 30)
    dates = [as_of - dt.timedelta(days=90), as_of - dt.timedelta(days=89), as_of + dt.timedelta(days=1)]
    rows = [record(i, 1, d.isoformat(), sleep_hours=7.0) for i, d in enumerate(dates, start=1)]
    kept = recommendations.weekday_patterns(staged_of(spark, rows), as_of).agg(F.sum("total_days")).first()[0]
    assert kept == 2


def test_missing_day_stretches_the_week_back(spark):
    rows = [record(i, 1, (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), steps=1000 * (i + 1))
            for i in range(10) if i != 5]
    daily = {r.metric_date: r for r in daily_health_summary(staged_of(spark, rows)).collect()}
    assert daily[dt.date(2024, 1, 9)].steps_last_week == 1000  # eight calendar days back


def test_zero_divisor_gives_null(spark):
    rows = [record(i, 1, (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), steps=0 if i == 0 else 5000)
            for i in range(8)]
    daily = {r.metric_date: r for r in daily_health_summary(staged_of(spark, rows)).collect()}
    assert daily[dt.date(2024, 1, 8)].steps_wow_change_pct is None


def test_workout_flag_of_null_zero_negative(spark):
    df = spark.createDataFrame([(None,), (0,), (-5,), (1,)], "m long")
    assert [r[0] for r in df.select(workout_flag(F.col("m"))).collect()] == [0, 0, 0, 1]


def test_week_starts_on_monday(spark):
    rows = [record(i, 1, d, steps=1000) for i, d in enumerate(["2024-12-29", "2024-12-30", "2025-01-01"], start=1)]
    weeks = {r.week_start: r.avg_steps for r in weekly.weekly_aggregates(staged_of(spark, rows)).collect()}
    assert set(weeks) == {dt.date(2024, 12, 23), dt.date(2024, 12, 30)}


def test_never_works_out_and_ties_take_earliest_date(spark):
    rows = [record(i, 1, f"2024-01-0{i}", steps=5000, workout_minutes=0, weight_lbs=150.0) for i in range(1, 4)]
    got = {r.metric: r for r in records.personal_records(staged_of(spark, rows)).collect()}
    assert got["Workout Duration"].personal_best == 0.0
    assert got["Workout Duration"].achieved_date == dt.date(2024, 1, 1)
    assert got["Steps"].achieved_date == dt.date(2024, 1, 1)
    assert got["Weight Loss"].pct_of_best == 0.0


def test_newest_version_wins_and_ties_go_to_largest_log_id(spark):
    later = BASE_TIME + dt.timedelta(hours=1)
    rows = [
        record(1, 1, "2024-01-01", received_at=BASE_TIME, steps=100),
        record(3, 1, "2024-01-01", received_at=later, steps=300),
        record(2, 1, "2024-01-01", received_at=later, steps=200),
        record(3, 1, "2024-01-01", received_at=later, steps=300),  # a byte-identical repeat
        record(4, 1, " 2024-01-01\t", received_at=BASE_TIME, steps=400),
    ]
    got = curated_days(day_logs(spark, rows), kinds(spark)).collect()
    assert len(got) == 1 and got[0].steps == 300 and got[0].log_id == 3


def test_rejects_and_reasons(spark):
    rows = [
        record(1, None, "2024-01-01"),
        record(2, 1, "2024/01/01"),
        record(3, 1, "2024-02-30"),
        record(4, 1, "2024-01-01​"),  # an invisible character after the date
        record(5, 1, None),
        record(6, 1, "2024-01-00"),
        record(7, 1, "2024-01-02T00:00:00"),
        record(8, 1, "2024-01-03"),
    ]
    got = {r.log_id: r.reason for r in rejected_records(day_logs(spark, rows)).collect()}
    assert got == {1: "missing_user", 2: "bad_date", 3: "bad_date", 4: "bad_date", 5: "bad_date",
                   6: "bad_date", 7: "bad_date"}


def test_workout_type_normalisation(spark):
    rows = [
        record(1, 1, "2024-01-01", workout_type=" swim "),
        record(2, 1, "2024-01-02", workout_type="Pilates"),
        record(3, 1, "2024-01-03", workout_type="   "),
        record(4, 1, "2024-01-04", workout_type="SWIM"),
        record(5, 1, "2024-01-05", day_of_week="Mon"),
    ]
    got = {r.metric_date.day: (r.workout_type, r.day_of_week)
           for r in curated_days(day_logs(spark, rows), kinds(spark)).collect()}
    assert got[1][0] == "Swimming" and got[2][0] == "Pilates" and got[3][0] is None and got[4][0] == "SWIM"
    assert got[5][1] == "Friday"


def test_other_users_and_partitioning_do_not_change_a_result(spark):
    alone = daily_health_summary(staged_of(spark, golden_rows(user_id=1))).collect()
    mixed_rows = golden_rows(user_id=1) + golden_rows(user_id=2, first_log_id=100)
    mixed = daily_health_summary(
        stage_metrics(curated_days(day_logs(spark, mixed_rows[::-1]).repartition(7), kinds(spark)))
    ).where("user_id = 1").collect()
    assert sorted(map(tuple, alone)) == sorted(map(tuple, mixed))


def test_no_rows_give_empty_outputs_with_schema(spark):
    staged = staged_of(spark, [])
    assert daily_health_summary(staged).count() == 0
    assert records.personal_records(staged).count() == 0
    assert len(records.personal_records(staged).columns) == 6


def test_workout_streaks(spark):
    from dailyvitals.operators.streaks import workout_streaks

    minutes = {1: 30, 2: 30, 3: 0, 4: 30, 5: 30, 7: 30, 8: 30, 9: 0}
    rows = [record(d, 1, f"2024-01-0{d}", workout_minutes=m) for d, m in minutes.items()]
    rows += [record(20 + d, 2, f"2024-01-0{d}", workout_minutes=30) for d in (1, 2, 3)]
    rows += [record(30, 3, "2024-01-01", workout_minutes=0)]
    got = {r.user_id: tuple(r)[1:] for r in workout_streaks(staged_of(spark, rows)).collect()}
    # Runs of two start on the 1st, 4th and 7th (a missing 6th breaks a run);
    # the latest day is a rest day.
    assert got[1] == (6, 2, dt.date(2024, 1, 1), 0)
    assert got[2] == (3, 3, dt.date(2024, 1, 1), 3)
    assert got[3] == (0, 0, None, 0)


def test_snapshot_tiles_and_views(spark, scratch):
    from dailyvitals.operators.reports import snapshot_tiles, today_snapshot
    from dailyvitals.sources.catalog import QueryCache, register_view, replace_table
    from dailyvitals.sources.versioned import VersionedStore

    daily = daily_health_summary(staged_of(spark, golden_rows()))
    tiles = snapshot_tiles(today_snapshot(daily)).collect()[0]
    assert tiles.steps_text == "11,000" and tiles.steps_change_text == "+10.0%"
    assert tiles.score_text == "10.2/10"
    register_view(spark, daily, "daily_health_summary_test")
    ticks = iter([0.0, 10.0, 700.0])
    cache = QueryCache(spark, ttl=600, clock=lambda: next(ticks))
    sql = "SELECT count(*) AS n FROM daily_health_summary_test"
    first = cache.run(sql)
    assert cache.run(sql) is first
    assert cache.run(sql) is not first
    cache.clear()
    store = VersionedStore(spark, f"{scratch}/tables")
    replace_table(store, daily.where("steps > 10000"), "replaced_test")
    replace_table(store, daily, "replaced_test")
    assert spark.table("replaced_test").count() == 9


def test_pair_weeks_add_up_to_user_weeks(spark, small):
    from dailyvitals.plans import marts as mart_jobs

    weeks = {r.user_id: r["count"] for r in mart_jobs.weekly_aggregates(spark, small).groupBy("user_id").count().collect()}
    sums = mart_jobs.health_correlations(spark, small).groupBy("user_id", "correlation_pair").agg(F.sum("weeks").alias("w"))
    for r in sums.collect():
        assert r.w == weeks[r.user_id]


def test_report_orders(spark):
    from dailyvitals.operators.correlations import health_correlations, order_impacts
    from dailyvitals.operators.daily import newest_first
    from dailyvitals.operators.profiling import preview
    from dailyvitals.operators.recommendations import best_days_first, workout_recommendations

    staged = staged_of(spark, golden_rows(user_id=2) + golden_rows(user_id=1, first_log_id=100))
    dates = [(r.user_id, r.metric_date) for r in newest_first(daily_health_summary(staged)).collect()]
    assert dates == sorted(dates, key=lambda x: (x[0], -x[1].toordinal()))
    recs = [(r.user_id, -r.optimal_workout_score, r.day_of_week)
            for r in best_days_first(workout_recommendations(staged, dt.date(2024, 1, 9))).collect()]
    assert recs == sorted(recs)
    impacts = [(r.user_id, r.correlation_pair, -r.avg_outcome, r.category)
               for r in order_impacts(health_correlations(weekly.weekly_aggregates(staged))).collect()]
    assert impacts == sorted(impacts)
    first = preview(staged, 3).collect()
    assert [(r.user_id, r.metric_date.day) for r in first] == [(1, 1), (1, 2), (1, 3)]


def test_dates_are_cast_and_not_parsed_by_a_pattern(spark):
    """Made-up texts. Parsing by a pattern took most of the time of a load."""
    from dailyvitals.functions.calendar import strict_iso_date, weekday_name

    texts = {" 2024-02-29\t": "Thursday", "2023-02-29": None, "2024-1-01": None, "2024-01-01\n": None, "2024-01-01T00": None,
             "2024-01-00": None, "0000-01-01": "Saturday", "today": None, "": None}
    dates = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("date", strict_iso_date(F.col("text")))
    assert {r[0]: r[1] for r in dates.select("text", weekday_name(F.col("date"))).collect()} == texts
    assert "gettimestamp" not in dates._jdf.queryExecution().optimizedPlan().toString()


def test_the_shape_of_a_date_needs_no_regular_expression(spark):
    """Made-up texts, all of ten characters once trimmed, that a cast or a glance would take for dates."""
    from dailyvitals.functions.calendar import strict_iso_date

    texts = {"2024-01-31": "2024-01-31", "\t 2024-01-31": "2024-01-31", "2024-01-1T": None, "2024-01-1\n": None, "12024-1-01": None,
             "+024-01-01": None, "2024-1-1T0": None, "2024/01/01": None, "2024-01-3\u0661": None, "2024-13-01": None}
    dates = spark.createDataFrame([(text,) for text in texts], "text string").select("text", strict_iso_date(F.col("text")).alias("date"))
    assert {text: date and str(date) for text, date in dates.collect()} == texts
    assert "RLIKE" not in dates._jdf.queryExecution().optimizedPlan().toString().upper()
