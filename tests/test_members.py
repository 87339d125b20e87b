"""Hand-worked rows for the jobs about people over time. All people and
values are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import zone_date, zone_names
from dailyvitals.operators.comparisons import (
    cohort_retention, next_day_effects, peer_percentiles, weekly_progress_report,
)
from dailyvitals.operators.curate import curated_days
from dailyvitals.operators.erasure import without_closed_accounts
from dailyvitals.operators.forecast import mood_forecast
from dailyvitals.operators.history import day_history, member_time_zone_days
from dailyvitals.operators.staging import stage_metrics
from dailyvitals.operators.weekly import weekly_aggregates
from dailyvitals.plans import inputs, marts, members as member_jobs, publish
from dailyvitals.sources.catalog import name_tables
from dailyvitals.sources.schemas import CSV_EXPORTS, MEMBERS, UPLOADS
from dailyvitals.sources.versioned import VersionedStore
from tests.days import day_logs, kinds, record


def _at(day, hour=12):
    return dt.datetime(2024, 6, day, hour)


def _members(spark, *rows):
    """(user_id, signup_at, time_zone, birth_year, closed_at)"""
    return spark.createDataFrame([(u, "Someone", s, z, b, c) for u, s, z, b, c in rows], MEMBERS)


def _staged(spark, rows):
    return stage_metrics(curated_days(day_logs(spark, rows), kinds(spark)))


def test_history_of_a_day(spark):
    logs = day_logs(spark, [
        record(5, 1, "2024-06-01", _at(2), steps=300),
        record(1, 1, "2024-06-01", _at(1), steps=100),
        record(1, 1, "2024-06-01", _at(1), steps=100),
        record(4, 1, "2024-06-01", _at(2), steps=200),
        record(2, 1, "2024-06-01", _at(3), steps=300, workout_type=" run "),
        record(9, 1, "yesterday", _at(4), steps=1),
    ])
    rows = day_history(logs, kinds(spark)).orderBy("valid_from").collect()
    assert [(r["log_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"]) for r in rows] == [
        (1, 1, 2, False), (5, 2, 3, False), (2, 3, None, True)]
    assert rows[-1]["workout_type"] == "Running"


def test_history_gives_the_curated_days_of_any_moment(spark, small):
    logs, lookup = inputs.day_logs(spark, small), inputs.workout_kinds(spark, small)
    history = day_history(logs, lookup)
    for moment in ["2023-06-01", "2024-03-10"]:
        then = F.lit(moment).cast("timestamp")
        open_then = history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        known = curated_days(logs.where(F.col("received_at") <= then), lookup).withColumnRenamed("received_at", "valid_from")
        open_then = open_then.select(*known.columns)
        assert open_then.count() == known.count() > 0
        assert open_then.exceptAll(known).count() == 0


def test_days_in_the_members_zone(spark):
    zones = {1: "Asia/Tokyo", 2: "America/New_York", 3: "asia/tokyo", 4: None, 6: "Factory"}
    people = _members(spark, *[(u, _at(1), zone, None, None) for u, zone in zones.items()])
    rows = [record(u, u, "2024-06-10", _at(10, 20 if u == 1 else 2)) for u in [1, 2, 3, 4, 5, 6]]
    got = member_time_zone_days(curated_days(day_logs(spark, rows), kinds(spark)), people, "UTC").orderBy("user_id")
    assert [(r["zone"], r["day_shift"], r["local_date"].day, r["day_of_week"]) for r in got.collect()] == [
        ("Asia/Tokyo", 1, 11, "Tuesday"), ("America/New_York", -1, 9, "Sunday"), *[("UTC", 0, 10, "Monday")] * 4]


def test_every_zone_name_is_understood(spark):
    names = spark.createDataFrame([(name,) for name in zone_names()], "zone string")
    assert names.where(zone_date(F.lit(_at(1)), F.col("zone"), "UTC").isNull()).count() == 0


def test_progress_needs_the_week_before(spark):
    rows = [record(n, 1, d, steps=s, sleep_hours=h) for n, (d, s, h) in enumerate(
        [("2024-06-03", 0, 7.0), ("2024-06-10", 1000, 7.5), ("2024-06-17", 1100, None), ("2024-07-01", 5, 8.0)])]
    got = weekly_progress_report(weekly_aggregates(_staged(spark, rows))).orderBy("week_start").collect()
    assert [(r["steps_change_pct"], r["sleep_change"]) for r in got] == [
        (None, None), (None, 0.5), (10.0, None), (None, None)]


def test_next_day_pairs_adjacent_dates(spark):
    rows = [record(n, 1, d, workout_minutes=w, mood_score=m) for n, (d, w, m) in enumerate(
        [("2024-02-28", 30, 5.0), ("2024-02-29", 0, 8.0), ("2024-03-01", 20, None), ("2024-03-03", 0, 9.0)])]
    got = {r["workout_completed"]: (r["pairs"], r["next_mood"]) for r in next_day_effects(_staged(spark, rows)).collect()}
    assert got == {1: (1, 8.0), 0: (1, None)}


def test_cohorts(spark):
    people = _members(spark, (1, dt.datetime(2024, 4, 30, 23), None, None, None), (2, _at(1), None, None, _at(2)),
                      (3, dt.datetime(2024, 4, 1), None, None, None), (4, dt.datetime(2024, 9, 1), None, None, None))
    rows = [record(1, 1, "2024-04-30"), record(2, 1, "2024-06-01"), record(3, 3, "2024-06-02"),
            record(4, 2, "2024-05-31"), record(5, 8, "2024-06-01"), record(6, 1, "2024-07-01")]
    got = cohort_retention(people, day_logs(spark, rows), "UTC").orderBy("cohort_month", "month_no").collect()
    assert [(r["cohort_month"].month, r["month_no"], r["members"], r["active_members"], r["retention"]) for r in got] == [
        (4, 0, 2, 1, 0.5), (4, 1, 2, 0, 0.0), (4, 2, 2, 2, 1.0), (6, 0, 1, 0, 0.0)]


def test_percentiles_among_peers(spark):
    born = {1: 1980, 2: 1989, 3: 1985, 4: 1985, 5: None, 6: 1990}
    steps = {1: 5000, 2: 5000, 3: 9000, 4: None, 5: 100, 6: 100, 7: 1}
    people = _members(spark, *[(u, _at(1), None, year, None) for u, year in born.items()])
    staged = _staged(spark, [record(u, u, "2024-06-01", steps=s, workout_minutes=u % 2) for u, s in steps.items()])
    got = {r["user_id"]: tuple(r)[1:3] + tuple(r)[5:] for r in peer_percentiles(staged, people).collect()}
    third = pytest.approx(200 / 3)
    assert got == {
        1: (1980, 4, 0.0, third), 2: (1980, 4, 0.0, 0.0), 3: (1980, 4, 100.0, third), 4: (1980, 4, None, 0.0),
        5: (None, 1, None, None), 6: (1990, 1, None, None)}


def test_forecast_beats_the_mean_and_sees_no_later_day(spark, medium):
    staged = marts.stage_metrics(spark, medium).where("user_id % 3 = 0").checkpoint()
    error = {name: F.avg((F.col("mood_score") - F.col(name)) ** 2).alias(name) for name in ["predicted_mood", "baseline_mood"]}
    before = mood_forecast(staged)
    row = before.agg(*error.values(), F.count_if(F.expr("predicted_mood is null or isnan(predicted_mood)")).alias("bad")).first()
    assert row["bad"] == 0 and row["predicted_mood"] < 0.9 * row["baseline_mood"]
    day = dt.date(2024, 11, 15)
    changed = staged.withColumn("mood_score", F.when(F.col("metric_date") == day, 1e300).otherwise(F.col("mood_score")))
    same = [frame.where(F.col("metric_date") <= day).select("user_id", "metric_date", "predicted_mood")
            for frame in (before, mood_forecast(changed))]
    assert same[0].join(same[1], ["user_id", "metric_date", "predicted_mood"], "left_anti").count() == 0


def test_forecast_without_earlier_days(spark):
    assert mood_forecast(_staged(spark, [record(1, 1, "2024-12-01", mood_score=5.0)])).count() == 0


def test_forecast_from_one_day(spark):
    rows = [record(1, 1, "2024-06-01", mood_score=5.0), record(2, 2, "2024-12-01", mood_score=float("nan")),
            record(3, 2, "2024-12-02", mood_score=9.0)]
    (row,) = mood_forecast(_staged(spark, rows)).collect()
    assert (row["user_id"], row["predicted_mood"], row["baseline_mood"]) == (2, pytest.approx(5.0), 5.0)


def test_erasure(spark):
    people = _members(spark, (1, _at(1), None, None, _at(2)), (2, _at(1), None, None, None))
    uploads = spark.createDataFrame([(10 * u, u, None, _at(1), None, "running", 1) for u in (1, 2, 3)], UPLOADS)
    logs = day_logs(spark, [record(n, u, "2024-06-01", upload_id=up) for n, (u, up) in enumerate(
        [(1, 10), (None, 10), (None, 20), (None, 20), (2, 10), (3, 30), (3, 30)])])
    exports = spark.createDataFrame([(n, u, "f", _at(1), "") for n, u in enumerate([1, 2, None])], CSV_EXPORTS)
    left = without_closed_accounts(people, uploads, logs, exports)
    assert {name: sorted(r[0] for r in frame.collect()) for name, frame in left.items()} == {
        "members": [2], "uploads": [20, 30], "day_logs": [2, 3, 4, 5, 6], "csv_exports": [1, 2]}
    assert left["day_logs"].columns == logs.columns


def test_erasure_report(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    rows = {r["table_name"]: r for r in member_jobs.erase_closed_accounts(spark, folder, scratch).collect()}
    store = VersionedStore(spark, scratch)
    assert rows["members"]["rows_removed"] == spark.read.parquet(f"{folder}/members.parquet").where("closed_at is not null").count() > 0
    assert rows["ingest_day_logs"]["rows_before"] == inputs.curated(spark, folder).count()
    assert all(r["rows_after"] == store.read(name).count() == r["rows_before"] - r["rows_removed"] for name, r in rows.items())
    assert len(rows) == 6


def test_pages_come_from_published_tables(spark, small, scratch):
    pages = publish.member_report_pages(spark, small, store_dir=scratch)
    assert pages.count() == marts.latest_day(spark, small).count()
    later = spark.newSession()
    expected = {"stg_health_metrics": marts.stage_metrics, "personal_records": marts.personal_records,
                "workout_recommendations": marts.workout_recommendations, "health_correlations": marts.health_correlations,
                "daily_health_summary": marts.daily_health_summary}
    assert set(expected) == set(publish.MODEL_NAMES)
    for name, job in expected.items():
        published, computed = (sorted(map(repr, frame.collect())) for frame in (later.table(name), job(spark, small)))
        assert published == computed
    summary = later.table("daily_health_summary").orderBy("user_id", F.desc("metric_date")).first()
    page = pages.where(F.col("user_id") == summary["user_id"]).first()
    assert (page["metric_date"], page["steps"]) == (summary["metric_date"], summary["steps"])


def test_names_follow_the_newest_version(spark, scratch):
    store = VersionedStore(spark, scratch)
    for rows in (3, 5):
        store.publish(spark.range(rows), "made_up_numbers")
        name_tables(store, ["made_up_numbers"])
        assert spark.newSession().table("made_up_numbers").count() == rows


def test_extracts_hold_the_reports(spark, small, scratch):
    counts = {r["extract"]: r["rows"] for r in publish.dashboard_extracts(spark, small, store_dir=scratch).collect()}
    assert sorted(counts) == sorted(publish.EXTRACT_NAMES)
    assert counts["today_snapshot"] == counts["record_progress"] / 3 == marts.latest_day(spark, small).count()


def test_one_date_far_ahead_does_not_move_the_reporting_date(spark):
    logs = day_logs(spark, [record(1, 1, "2024-05-30"), record(2, 1, "2099-01-01")])
    assert spark.range(1).select(inputs.latest_logged_day(logs)).first()[0] == dt.date(2024, 5, 30)
