"""Sessions, vitals, habits and membership: hand-worked rows and plain
versions of each rule. All people and values are made up."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from dailyvitals.operators import habits, membership, sessions, vitals
from dailyvitals.operators.curate import curated_days
from dailyvitals.operators.staging import stage_metrics
from dailyvitals.plans import insights
from dailyvitals.plans.inputs import curated
from dailyvitals.sources.schemas import MEMBERS, UPLOADS
from dailyvitals.sources.versioned import VersionedStore
from dailyvitals.streaming import sync_bursts
from tests.compare import assert_same, duckdb_over
from tests.days import day_logs, kinds, record

START = dt.datetime(2024, 3, 1)
JOBS = [
    (insights.overlapping_uploads, sessions.OVERLAPPING_UPLOADS_SQL),
    (insights.weight_at_workout, vitals.WEIGHT_AT_WORKOUT_SQL),
    (insights.unusual_days, vitals.UNUSUAL_DAYS_SQL),
    (insights.habit_sequences, habits.HABIT_SEQUENCES_SQL),
    (insights.membership_survival, membership.MEMBERSHIP_SURVIVAL_SQL),
    (insights.log_totals_by_level, membership.LOG_TOTALS_BY_LEVEL_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_equals_sql(spark, small, job, sql):
    assert_same(job(spark, small), duckdb_over(small), sql)


def _minutes(n):
    return START + dt.timedelta(minutes=n)


def _uploads(spark, rows):
    """(upload_id, user_id, start and end in minutes, status)"""
    return spark.createDataFrame(
        [(i, u, None, _minutes(a), None if b is None else _minutes(b), status, 10) for i, u, a, b, status in rows], UPLOADS
    )


def _staged(spark, values, user_id=1, first="2024-01-01", **columns):
    """One staged day per value of each measure, from a Monday on."""
    day = dt.date.fromisoformat(first)
    rows = [
        record(n + 1, user_id, str(day + dt.timedelta(days=n)), **{name: x[n] for name, x in (values | columns).items()})
        for n in range(len(next(iter(values.values()))))
    ]
    return stage_metrics(curated_days(day_logs(spark, rows), kinds(spark)))


def test_overlaps_equal_all_pairs(spark):
    random.seed(1)
    rows = [(n, n % 3, start := random.randint(0, 300), random.choice([None, start, start - 5, start + 40, start + 200]), "complete")
            for n in range(120)]
    spans = {i: (u, a, max(a, a if b is None else b)) for i, u, a, b, _ in rows}
    got = {r["upload_id"]: (r["overlapping"], r["same_account"]) for r in sessions.overlapping_uploads(_uploads(spark, rows)).collect()}
    for i, (user, start, end) in spans.items():
        others = [u for j, (u, a, b) in spans.items() if j != i and a <= end and b >= start]
        assert got[i] == (len(others), others.count(user))


def test_last_known_weight(spark):
    staged = _staged(spark, {"weight_lbs": [None, 170.0, None, None, 168.0], "workout_minutes": [30, 0, 20, 0, 10]})
    rows = vitals.weight_at_workout(staged).orderBy("metric_date").collect()
    assert [(r["metric_date"].day, r["weight_lbs"], r["weighed_on"] and r["weighed_on"].day, r["weight_age_days"]) for r in rows] == [
        (1, None, None, None), (3, 170.0, 2, 1), (5, 168.0, 5, 0)]


def _cheapest_cut(values):
    n = len(values)
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    costs = {}
    for size in range(n // 7):
        for cuts in combinations(range(7, n - 6), size):
            bounds = [0, *cuts, n]
            if all(b - a >= 7 for a, b in zip(bounds, bounds[1:])):
                costs[cuts] = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(bounds, bounds[1:]))
    return costs


def test_segments_cost_least():
    random.seed(2)
    for _ in range(25):
        steps = random.choices([0, 2, 5], k=5)
        values = np.array([60 + steps[n // 6] + random.choice([-1, 0, 1]) for n in range(random.randint(14, 28))], float)
        costs = _cheapest_cut(values)
        cuts = tuple(vitals.best_segments(values)[1:])
        least = min(costs.values())
        assert costs[cuts] <= least * (1 + 1e-9)
        assert len(cuts) == min(len(c) for c, cost in costs.items() if cost <= least * (1 + 1e-9))


def test_planted_shifts_are_found_and_flat_series_have_none(spark):
    shifted = [60 + n % 2 for n in range(40)] + [70 + n % 2 for n in range(30)]
    staged = _staged(spark, {"resting_heart_rate": shifted, "weight_lbs": [170.1] * 70})
    few = _staged(spark, {"weight_lbs": [150.0, 190.0] * 6 + [float("nan"), None]}, user_id=2)
    rows = vitals.vital_level_shifts(staged.unionByName(few)).orderBy("measure", "segment_no").collect()
    assert [(r["measure"], r["segment_no"], str(r["first_date"]), r["days"], r["level"], r["shift"]) for r in rows] == [
        ("Resting Heart Rate", 1, "2024-01-01", 40, 60.5, None),
        ("Resting Heart Rate", 2, "2024-02-10", 30, 70.5, 10.0),
        ("Weight", 1, "2024-01-01", 70, 170.1, None),
    ]


def test_one_wild_day_does_not_hide_another(spark):
    steps = [8000 + 100 * (n % 5) + (4000 if n % 7 == 5 else 0) for n in range(60)]
    steps[30], steps[33] = 9_000_000, 40_000
    rows = vitals.unusual_days(_staged(spark, {"steps": steps})).orderBy("metric_date").collect()
    assert [(r["metric_date"].isoformat(), r["value"]) for r in rows] == [("2024-01-31", 9e6), ("2024-02-03", 4e4)]
    assert vitals.unusual_days(_staged(spark, {"steps": steps[20:47]})).count() == 0


def test_sequences_equal_a_plain_search(spark):
    random.seed(3)
    bands = [("s1", "s2"), ("a1", "a2", "a3"), ("t1", "t2")]
    weeks = [(user, START.date() + dt.timedelta(weeks=n), *[random.choice(b) for b in bands])
             for user in range(12) for n in range(random.randint(1, 4))]
    labels = spark.createDataFrame(weeks, "user_id long, week_start date, sleep_band string, activity_band string, steps_band string")
    every = [label for band in bands for label in band]
    sets = [frozenset(c) for size in (1, 2, 3) for c in combinations(every, size)]
    patterns = [p for n in (1, 2, 3) for p in product(sets, repeat=n) if sum(map(len, p)) <= 3]

    def follows(own, pattern):
        for week in own:
            if pattern and pattern[0] <= week:
                pattern = pattern[1:]
        return not pattern

    own = {user: [set(w[2:]) for w in sorted(weeks, key=lambda w: w[1]) if w[0] == user] for user in range(12)}
    want = {" -> ".join(" + ".join(sorted(stage)) for stage in p): sum(follows(w, p) for w in own.values()) for p in patterns}
    got = {r["pattern"]: r["people"] for r in habits.habit_sequences(labels).collect()}
    assert got == {pattern: people for pattern, people in want.items() if people / 12 >= 0.3}


def test_sequences_are_counted_without_a_row_per_person_and_pattern(spark):
    """Made-up people who all live alike, so each follows the same patterns."""
    labels = spark.range(400).selectExpr(
        "id div 4 AS user_id", "date_add(DATE'2024-01-01', 7 * int(id % 4)) AS week_start", "'a' || id % 2 AS sleep_band",
        "'b' || id % 2 AS activity_band", "'c' || id % 2 AS steps_band")
    found = habits.habit_sequences(labels)
    assert {r["people"] for r in found.collect()} == {100}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan


def test_planted_groups_are_found_again(spark):
    random.seed(4)
    centres = [(3000, 6.0, 0.5), (6000, 8.5, 1.0), (9000, 7.0, 3.0), (13000, 6.5, 5.0), (16000, 8.5, 0.5)]
    rows = [(n, *(c * random.uniform(0.97, 1.03) for c in centres[n % 5])) for n in range(400)]
    rows += [(900, None, 7.0, 1.0), (901, float("nan"), 7.0, 1.0)]
    weekly = spark.createDataFrame(rows, "user_id long, avg_steps double, avg_sleep double, workouts_per_week double")
    first, again = (
        {r["user_id"]: (r["group_no"], r["people"]) for r in habits.member_groups(habits.weekly_habits(part)).collect()}
        for part in (weekly, weekly.repartition(7))
    )
    assert first == again == {n: (n % 5 + 1, 80) for n in range(400)}


def test_groups_of_few_or_equal_people(spark):
    schema = "user_id long, avg_steps double, avg_sleep double, workouts_per_week double"
    same = spark.createDataFrame([(n, 5000.0, 7.0, 1.0) for n in range(3)], schema)
    assert {(r["group_no"], r["people"]) for r in habits.member_groups(same).collect()} == {(1, 3)}
    assert habits.member_groups(same.where("false")).count() == 0


def test_survival_table(spark):
    def account(user, signup, closed):
        return user, None, _minutes(1440 * signup), None, None, None if closed is None else _minutes(1440 * closed)

    # Observation ends on day 10. The account closed on day 12 is open then, the
    # last one signs up too late, and one was closed before it signed up.
    members = spark.createDataFrame(
        [account(1, 0, 4), account(2, 2, 6), account(3, 0, None), account(4, 6, None), account(5, 3, 12),
         account(6, 5, 1), account(7, 11, None)], MEMBERS)
    logs = day_logs(spark, [record(1, 1, "2024-03-01", _minutes(14400))])
    rows = membership.membership_survival(members, logs).orderBy("days").collect()
    assert [tuple(r) for r in rows] == [
        (0, 6, 1, 0, pytest.approx(5 / 6)), (4, 5, 2, 1, pytest.approx(5 / 6 * 3 / 5)),
        (7, 2, 0, 1, pytest.approx(0.5)), (10, 1, 0, 1, pytest.approx(0.5))]


def test_every_level_adds_up_to_the_one_above(spark, small):
    rows = membership.log_totals_by_level(curated(spark, small)).collect()
    levels = ("source", "day_of_week", "month")
    figures = ("days", "total_steps", "workouts", "workout_minutes")
    total = [r for r in rows if all(r[level] is None for level in levels)]
    assert len(total) == 1
    for kept in [set(c) for size in (1, 2, 3) for c in combinations(levels, size)]:
        parts = [r for r in rows if all((r[level] is not None) == (level in kept) for level in levels)]
        assert parts and all(sum(r[f] for r in parts) == total[0][f] for f in figures)


def test_distinct_people_of_any_period(spark, scratch):
    random.seed(5)
    people = [(n, dt.date(2024, 1, 1) + dt.timedelta(days=random.randint(0, 59))) for n in range(30_000) for _ in range(2)]
    days = spark.createDataFrame(people, "user_id long, metric_date date").distinct()
    got = membership.active_people(membership.people_by_date(days), (1, 7, 40)).collect()
    assert len(got) == 60
    for r in got:
        for length in (1, 7, 40):
            first = r["metric_date"] - dt.timedelta(days=length - 1)
            exact = len({user for user, day in people if first <= day <= r["metric_date"]})
            assert abs(r[f"active_{length}d"] - exact) <= 0.05 * exact
        assert r["people"] == len({user for user, day in people if day == r["metric_date"]})


def test_summaries_are_stored_once_per_date_and_small(spark, small, scratch):
    rows = insights.active_people_any_period(spark, small, store_dir=scratch).count()
    stored = VersionedStore(spark, scratch).read("people_by_date")
    assert stored.count() == rows
    assert stored.selectExpr("max(length(sketch))").first()[0] < 20_000


def _write_sessions(spark, folder, number, rows):
    _uploads(spark, rows).coalesce(1).write.parquet(f"{folder}/in/slice-{number}")


def _bursts(frame):
    return sorted((r["user_id"], (r["burst_start"] - START).total_seconds() / 60, (r["last_start"] - START).total_seconds() / 60,
                   r["sessions"], r["rows_sent"], r["unfinished_sessions"]) for r in frame.collect())


def test_late_sessions_extend_and_join_bursts(spark, scratch):
    day = 1440
    slices = [
        [(1, 1, 0, 1, "complete"), (2, 1, 120, 121, "complete"), (3, 2, 0, None, "running")],
        # Late: joins the two bursts of the first account; touches by the hour.
        [(4, 1, 60, 61, "aborted"), (5, 2, day, day, "complete")],
        # Exactly a day late: one hour after a burst that must still be open.
        [(6, 3, day + 10, None, "complete"), (7, 2, 60, None, "complete")],
        [(8, 1, 4 * day, None, "complete")],
        [(9, 1, 4 * day + 60, None, "complete"), (10, 1, 4 * day + 121, None, "complete")],
    ]
    for number, rows in enumerate(slices):
        _write_sessions(spark, scratch, number, rows)
        got = sync_bursts.ingest_until_caught_up(spark, f"{scratch}/in/slice-*/*.parquet", f"{scratch}/work")
        assert sum(row[3] for row in _bursts(got)) == sum(len(s) for s in slices[: number + 1])
    want = [(1, 0, 120, 3, 30, 1), (1, 4 * day, 4 * day + 60, 2, 20, 0), (1, 4 * day + 121, 4 * day + 121, 1, 10, 0),
            (2, 0, 60, 2, 20, 1), (2, day, day, 1, 10, 0), (3, day + 10, day + 10, 1, 10, 0)]
    assert _bursts(got) == want
    # Bursts that are over have left the stream's state.
    assert spark.read.format("statestore").load(f"{scratch}/work/checkpoint").count() == 2
    # A restart with nothing new changes nothing; so does another batch size.
    again = sync_bursts.ingest_until_caught_up(spark, f"{scratch}/in/slice-*/*.parquet", f"{scratch}/work")
    assert _bursts(again) == want


def test_bursts_equal_sql(spark, small, scratch):
    uploads = spark.read.parquet(f"{small}/uploads.parquet")
    uploads.repartitionByRange(6, "started_at").write.parquet(f"{scratch}/in")
    got = sync_bursts.ingest_until_caught_up(spark, f"{scratch}/in", f"{scratch}/work")
    assert_same(got, duckdb_over(small), sync_bursts.SYNC_BURSTS_SQL)
    assert Counter(r[3] for r in _bursts(got)).total() > 100


def test_unusual_days_deal_each_measure_into_parts_of_its_own(spark):
    """A task sorts its part, and a day has a row for each of three measures."""
    parts = vitals.unusual_days(_staged(spark, {"steps": [1000] * 30})).rdd.getNumPartitions()
    assert parts == 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
