"""Incremental and streaming loads: resume after a stop, replay safely,
and end equal to the full load."""

import datetime as dt
import glob
import os
import re
import threading

from pyspark.sql import functions as F

from dailyvitals.operators import upsert
from dailyvitals.operators.curate import curated_days
from dailyvitals.operators.daily import daily_health_summary
from dailyvitals.operators.population import population_daily
from dailyvitals.operators.records import personal_records
from dailyvitals.operators.reports import today_snapshot
from dailyvitals.operators.staging import stage_metrics
from dailyvitals.operators.upsert import read_curated
from dailyvitals.operators.weekly import weekly_aggregates
from dailyvitals.plans import inputs, load, marts
from dailyvitals.sources.schemas import DAY_LOGS, UPLOADS, WORKOUT_KINDS
from dailyvitals.sources.tables import read_table
from dailyvitals.sources.versioned import VersionedStore
from dailyvitals.streaming import day_stream, upload_stream
from dailyvitals.streaming import views as maintained
from tests.compare import rows_of_spark
from tests.days import BASE_TIME, day_logs, kinds as day_kinds, record

AT = dt.datetime(2024, 1, 2)


def test_upsert_resumes_and_replays(spark, small, scratch):
    logs = inputs.day_logs(spark, small)
    cuts = load.default_cuts(logs, batches=3)
    store_dir = f"{scratch}/store"
    first = load.upsert_day_logs(spark, small, cuts=cuts[:2], store_dir=store_dir)
    partial = marts.ingest_day_logs(spark, small).where(F.col("received_at") <= F.lit(cuts[1]))
    # After batch 2 the table equals the full load over records up to t2.
    from dailyvitals.operators.curate import curated_days
    expected_partial = curated_days(logs.where(F.col("received_at") <= F.lit(cuts[1])),
                                    inputs.workout_kinds(spark, small))
    assert rows_of_spark(first) == rows_of_spark(expected_partial)
    # A rerun with all cuts skips the committed batches and adds the last.
    final = load.upsert_day_logs(spark, small, cuts=cuts, store_dir=store_dir)
    assert rows_of_spark(final) == rows_of_spark(marts.ingest_day_logs(spark, small))
    store = VersionedStore(spark, store_dir)
    assert [store.has_batch("curated_days", n) for n in range(5)] == [False, True, True, True, False]
    again = load.upsert_day_logs(spark, small, cuts=cuts, store_dir=store_dir)
    assert rows_of_spark(again) == rows_of_spark(final)


def _slices(spark, df, folder, n):
    bounds = df.select(F.min("received_at"), F.max("received_at")).first()
    step = (bounds[1] - bounds[0]) / n
    prev = None
    for i in range(n):
        hi = bounds[1] if i == n - 1 else bounds[0] + step * (i + 1)
        cond = F.col("received_at") <= F.lit(hi)
        if prev is not None:
            cond &= F.col("received_at") > F.lit(prev)
        df.where(cond).coalesce(1).write.parquet(f"{folder}/slice-{i:04d}")
        prev = hi


def test_stream_restarts_without_loss_or_double_counting(spark, small, scratch):
    logs = read_table(spark, small, "day_logs")
    kinds = read_table(spark, small, "workout_kinds")
    staging_dir = f"{scratch}/all"
    _slices(spark, logs, staging_dir, 4)
    source = f"{scratch}/input"
    os.makedirs(source)
    slices = sorted(glob.glob(f"{staging_dir}/slice-*"))
    work = f"{scratch}/work"
    # First run sees half of the files, then stops.
    for s in slices[:2]:
        spark.read.parquet(s).coalesce(1).write.parquet(f"{source}/{os.path.basename(s)}")
    day_stream.ingest_until_caught_up(spark, f"{source}/slice-*/*.parquet", work, kinds,
                                      views=["daily_health_summary"], files_per_batch=1)
    # The rest arrives; a restart with the same folders picks up from there.
    for s in slices[2:]:
        spark.read.parquet(s).coalesce(1).write.parquet(f"{source}/{os.path.basename(s)}")
    store = day_stream.ingest_until_caught_up(spark, f"{source}/slice-*/*.parquet", work, kinds,
                                              views=["daily_health_summary"], files_per_batch=1)
    assert rows_of_spark(read_curated(store)) == rows_of_spark(marts.ingest_day_logs(spark, small))
    assert rows_of_spark(maintained.DAILY_SUMMARY.read(store)) == rows_of_spark(
        marts.daily_health_summary(spark, small))
    from dailyvitals.operators.upsert import read_quarantine

    assert rows_of_spark(read_quarantine(store).select("log_id", "upload_id", "user_id", "date", "reason")) == (
        rows_of_spark(marts.quarantine_day_logs(spark, small)))
    # Running again with nothing new changes nothing.
    store = day_stream.ingest_until_caught_up(spark, f"{source}/slice-*/*.parquet", work, kinds,
                                              views=["daily_health_summary"], files_per_batch=1)
    assert rows_of_spark(read_curated(store)) == rows_of_spark(marts.ingest_day_logs(spark, small))


def test_sessions_and_their_records_may_come_in_any_order(spark, scratch):
    """Made-up sessions: one before its records, one after, one without any."""
    def session(upload_id, sent):
        return (upload_id, 7, "app", AT, None, "complete", sent)

    def record(log_id, upload_id, user_id=7, date="2024-01-01"):
        values = {"log_id": log_id, "upload_id": upload_id, "user_id": user_id, "date": date, "received_at": AT}
        return tuple(values.get(name) for name in DAY_LOGS.names)

    def arrive(sessions, records):
        number = len(glob.glob(f"{scratch}/in/*"))
        spark.createDataFrame(sessions, UPLOADS).write.parquet(f"{scratch}/in/uploads-{number}")
        spark.createDataFrame(records, DAY_LOGS).write.parquet(f"{scratch}/in/logs-{number}")
        day_stream.ingest_until_caught_up(
            spark, f"{scratch}/in/logs-*/*.parquet", f"{scratch}/work", kinds, upload_counts=True)
        store = upload_stream.ingest_until_caught_up(spark, f"{scratch}/in/uploads-*/*.parquet", f"{scratch}/work")
        return {r[0]: tuple(r)[3:] for r in maintained.read_upload_reconcile(store).collect()}

    kinds = spark.createDataFrame([], WORKOUT_KINDS)
    first = arrive([session(1, 3), session(3, 0)], [record(10, 1), record(20, 2), record(20, 2)])
    assert first == {1: (3, 1, 0, 0, True), 3: (0, 0, 0, 0, False)}
    # A copy of a record from before, a rejected record, and the late session.
    second = arrive([session(2, 1)], [record(10, 1), record(11, 1, user_id=None), record(12, 1, date="soon")])
    assert second == {1: (3, 3, 1, 2, False), 2: (1, 1, 1, 0, False), 3: (0, 0, 0, 0, False)}


def test_streamed_population_equals_the_batch_one_for_odd_values(spark, scratch):
    """Made-up days with values that integer sums cannot hold, one of which is
    corrected later."""
    first = [record(1, 1, "2024-01-01", sleep_hours=float("nan"), mood_score=5.0), record(2, 2, "2024-01-01", sleep_hours=7.0),
             record(3, 1, "2024-01-02", sleep_hours=1e9), record(4, 2, "2024-01-02", sleep_hours=7.12345),
             record(5, 1, "2024-01-03", mood_score=1e300), record(6, 2, "2024-01-03", mood_score=6.5)]
    later = [record(7, 1, "2024-01-03", BASE_TIME + dt.timedelta(days=1), mood_score=7.5)]
    for number, rows in enumerate([first, later]):
        day_logs(spark, rows).write.parquet(f"{scratch}/in/logs-{number}")
        store = day_stream.ingest_until_caught_up(
            spark, f"{scratch}/in/logs-*/*.parquet", f"{scratch}/work", day_kinds(spark), views=["daily_health_summary"])
    streamed = maintained.read_population_daily(store)
    batch = population_daily(daily_health_summary(stage_metrics(curated_days(day_logs(spark, first + later), day_kinds(spark)))))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))


def test_a_batch_stores_only_the_view_rows_that_its_days_reach(spark, scratch):
    """Made-up days: thirty days at once, then a correction, a late day between
    them and a record older than the stored one."""
    def day(n):
        return str(dt.date(2024, 1, 1) + dt.timedelta(days=n))

    first = [record(n, 1, day(2 * n), steps=1000 * n, weight_lbs=170.0 + n, workout_minutes=n % 2) for n in range(1, 31)]
    first.append(record(90, 2, day(0), steps=5))
    soon, before = BASE_TIME + dt.timedelta(days=1), BASE_TIME - dt.timedelta(days=1)
    second = [record(40, 1, day(10), soon, steps=7), record(41, 1, day(41), soon, steps=9), record(42, 1, day(60), before, steps=1)]
    views = ["daily_health_summary", "weekly_aggregates", "personal_records", "today_snapshot"]
    store = VersionedStore(spark, scratch)
    for number, rows in enumerate([first, second]):
        day_stream.DayLogSink(store, day_kinds(spark), views)(day_logs(spark, rows), number)
    days = stage_metrics(curated_days(day_logs(spark, first + second), day_kinds(spark)))
    assert rows_of_spark(maintained.DAILY_SUMMARY.read(store)) == rows_of_spark(daily_health_summary(days))
    assert rows_of_spark(maintained.WEEKLY_AGGREGATES.read(store)) == rows_of_spark(weekly_aggregates(days))
    assert rows_of_spark(maintained.PERSONAL_RECORDS.read(store)) == rows_of_spark(personal_records(days))
    assert rows_of_spark(maintained.TODAY_SNAPSHOT.read(store)) == rows_of_spark(today_snapshot(daily_health_summary(days)))
    # Either changed day and the seven rows after it; the weeks of both.
    summaries = spark.read.parquet(f"{scratch}/daily_health_summary/first-batches/batch=1")
    assert summaries.count() == 16
    assert spark.read.parquet(f"{scratch}/weekly_aggregates/first-batches/batch=1").count() == 2


def test_a_batch_reads_only_the_days_that_a_view_needs(spark, scratch):
    """Made-up days of two people; then one of them sends a day again and a day
    from 70 weeks before the others."""
    def day(n):
        return str(dt.date(2024, 1, 1) + dt.timedelta(days=n))

    first = [record(n, n % 2, day(n // 2), steps=100 * n, mood_score=n % 9 + 0.5) for n in range(200)]
    soon = BASE_TIME + dt.timedelta(days=1)
    second = [record(300, 1, day(30), soon, steps=7), record(301, 1, day(-490), soon, steps=9)]
    views = [maintained.POPULATION_DAILY, maintained.WEEKLY_AGGREGATES]
    store = VersionedStore(spark, scratch)
    for number, rows in enumerate([first, second]):
        day_stream.DayLogSink(store, day_kinds(spark), views)(day_logs(spark, rows), number)
    days = stage_metrics(curated_days(day_logs(spark, first + second), day_kinds(spark)))
    assert rows_of_spark(views[0].read(store)) == rows_of_spark(population_daily(daily_health_summary(days)))
    assert rows_of_spark(views[1].read(store)) == rows_of_spark(weekly_aggregates(days))
    assert spark.read.parquet(f"{scratch}/population_daily/first-batches/batch=1").count() == 2
    # Both people on both dates; one person's days of both weeks.
    needed = [day_stream._days_to_refresh(store, 1, False, view.within_reach).count() for view in views]
    assert needed == [3, 8]


def test_a_view_that_starts_late_has_everyones_days(spark, scratch):
    """Made-up days; the view is asked for only from the second batch on, whose
    first try stops after the view was stored."""
    first = [record(n, n % 3, f"2024-01-{n:02}", steps=n) for n in range(1, 20)]
    second = [record(30, 1, "2024-01-25", steps=30)]
    store = VersionedStore(spark, scratch)
    day_stream.DayLogSink(store, day_kinds(spark))(day_logs(spark, first), 0)
    sink = day_stream.DayLogSink(store, day_kinds(spark), ["daily_health_summary"])
    store.add_batch(upsert.batch_candidates(day_logs(spark, second), day_kinds(spark)), "curated_days", 1)
    sink.views[0].refresh(store, day_stream._days_to_refresh(store, 1, whole=True), 1)
    sink(day_logs(spark, second), 1)
    days = stage_metrics(curated_days(day_logs(spark, first + second), day_kinds(spark)))
    assert rows_of_spark(maintained.DAILY_SUMMARY.read(store)) == rows_of_spark(daily_health_summary(days))


def test_rejects_and_deliveries_are_written_beside_the_days(spark, scratch):
    """Made-up records. The other tables wait until the days are being written."""
    class WaitingStore(VersionedStore):
        days_begun = threading.Event()

        def add_batch(self, df, table, batch_id):
            if table == "curated_days":
                self.days_begun.set()
            assert self.days_begun.wait(20), f"{table} was written before the days"
            super().add_batch(df, table, batch_id)

    store = WaitingStore(spark, scratch)
    rows = [record(1, 1, "2024-01-01"), record(2, 1, "no date")]
    day_stream.DayLogSink(store, day_kinds(spark), upload_counts=True)(day_logs(spark, rows), 0)
    assert [r.log_id for r in read_curated(store).collect()] == [1]
    assert [r.log_id for r in upsert.read_quarantine(store).collect()] == [2]
    assert store.has_batch("deliveries", 0) and store.has_batch("complete_batches", 0)


def test_deliveries_are_dealt_by_upload_once(spark, scratch):
    """Made-up session of two records, one of which comes again in the next batch."""
    store = VersionedStore(spark, scratch)
    session = [(7, 1, "phone", None, None, "done", 2)]
    store.add_batch(spark.createDataFrame(session, UPLOADS), maintained.SESSIONS_TABLE, 0)
    for batch, ids in enumerate([[1, 2], [2]]):
        rows = spark.createDataFrame([(7, n, 1, False) for n in ids], maintained.DELIVERIES)
        store.add_batch(rows, maintained.DELIVERIES_TABLE, batch)
    counts = maintained.read_upload_reconcile(store)
    assert [tuple(r) for r in counts.collect()] == [(7, 1, "done", 2, 2, 1, 0, False)]
    assert not re.search(r"hashpartitioning\(upload_id#\d+L, log_id", counts._jdf.queryExecution().toString())


def test_replayed_batch_is_skipped(spark, small, scratch):
    logs = read_table(spark, small, "day_logs")
    kinds = read_table(spark, small, "workout_kinds")
    store = VersionedStore(spark, f"{scratch}/store")
    sink = day_stream.DayLogSink(store, kinds)
    sink(logs, 0)
    before = rows_of_spark(read_curated(store))
    sink(logs.where("steps > 10000"), 0)  # a replay of batch 0 after a crash
    assert rows_of_spark(read_curated(store)) == before


def test_csv_stream_processes_each_file_once_across_restarts(spark, small, scratch):
    from dailyvitals.operators.csv_import import import_csv_exports, merge_csv_imports
    from dailyvitals.operators.curate import curated_days
    from dailyvitals.streaming import csv_stream

    exports = read_table(spark, small, "csv_exports")
    logs = read_table(spark, small, "day_logs")
    kinds = read_table(spark, small, "workout_kinds")
    ids = sorted(r.export_id for r in exports.select("export_id").collect())
    source = f"{scratch}/input"
    exports.where(F.col("export_id") == ids[0]).coalesce(1).write.parquet(f"{source}/slice-0000")
    work = f"{scratch}/work"
    csv_stream.import_until_caught_up(spark, f"{source}/slice-*/*.parquet", work, logs, kinds, files_per_batch=1)
    exports.where(F.col("export_id") != ids[0]).coalesce(1).write.parquet(f"{source}/slice-0001")
    store = csv_stream.import_until_caught_up(spark, f"{source}/slice-*/*.parquet", work, logs, kinds, files_per_batch=1)
    store = csv_stream.import_until_caught_up(spark, f"{source}/slice-*/*.parquet", work, logs, kinds, files_per_batch=1)
    expected = merge_csv_imports(curated_days(logs, kinds), import_csv_exports(exports, kinds))
    assert rows_of_spark(csv_stream.merged_table(spark, store.root)) == rows_of_spark(expected)
    quarantined = csv_stream.csv_quarantine(spark, store.root)
    from dailyvitals.operators.csv_import import quarantine_csv_exports
    assert rows_of_spark(quarantined) == rows_of_spark(quarantine_csv_exports(exports))


def test_folded_batches_give_the_same_days(spark, small, scratch):
    logs, kinds = inputs.day_logs(spark, small), inputs.workout_kinds(spark, small)
    store = VersionedStore(spark, scratch)
    cuts = load.default_cuts(logs, batches=5)
    for number in (2, 4, 5):
        load.upsert_day_logs(spark, small, cuts=cuts[:number], store_dir=scratch)
        upsert.fold_batches(store)
        assert not store.has_batch("curated_days", number)
    assert rows_of_spark(read_curated(store)) == rows_of_spark(inputs.curated(spark, small))
    assert store.read("curated_days").count() == read_curated(store).count()


def test_a_batch_run_again_replaces_its_first_try(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/a store")
    schema = spark.range(1).schema
    assert store.read_all("t", schema) is None and store.read("t") is None
    store.add_batch(spark.range(0), "t", 0)
    assert store.read_all("t", schema).count() == 0
    store.add_batch(spark.range(2), "t", 1)
    store.add_batch(spark.range(5), "t", 2)
    store.add_batch(spark.range(3), "t", 1)
    assert {(r["batch"], r["count"]) for r in store.read_all("t", schema).groupBy("batch").count().collect()} == {(1, 3), (2, 5)}
    store.publish(spark.range(9), "t")
    assert store.read("t").count() == store.read_all("t", schema).count() == 9
    assert VersionedStore(spark, store.root).read("t").count() == 9


def test_days_without_any_valid_record(spark, scratch):
    """Made-up records, all of them rejected."""
    day_logs(spark, [record(1, None, "2024-01-01"), record(2, 1, "soon")]).write.parquet(f"{scratch}/in")
    store = day_stream.ingest_until_caught_up(
        spark, f"{scratch}/in", f"{scratch}/work", day_kinds(spark), views=["daily_health_summary"])
    assert read_curated(store).count() == maintained.read_population_daily(store).count() == 0
    assert upsert.read_quarantine(store).count() == 2


def test_full_and_incremental_loads_share_a_table(spark, small, scratch):
    """A batch adds to a full load, and a full load replaces all batches."""
    logs, kinds = inputs.day_logs(spark, small), inputs.workout_kinds(spark, small)
    store = VersionedStore(spark, scratch)
    cut = F.lit(load.default_cuts(logs, batches=2)[0])
    store.publish(upsert.batch_candidates(logs.where(F.col("received_at") <= cut), kinds), "curated_days")
    upsert.upsert_day_records(store, logs.where(F.col("received_at") > cut), kinds, 1)
    expected = rows_of_spark(inputs.curated(spark, small))
    assert rows_of_spark(read_curated(store)) == expected
    marts.ingest_day_logs(spark, small, scratch)
    assert rows_of_spark(read_curated(VersionedStore(spark, scratch))) == expected
