"""Means and fits of odd values, CSV fields, and what the load jobs store."""

import pytest
from pyspark.sql import functions as F

from dailyvitals.functions.numeric import mean_of, mean_of_means, rnd
from dailyvitals.operators import csv_import
from dailyvitals.operators.correlations import health_correlations, pearson_habit_correlations, population_habit_buckets
from dailyvitals.operators.regression import mood_drivers_regression
from dailyvitals.plans import load, marts, publish
from dailyvitals.sources.catalog import replace_table
from dailyvitals.sources.csv_files import read_metrics_csv, write_metrics_csv
from dailyvitals.sources.versioned import VersionedStore

WEEKLY = "user_id long, avg_sleep double, workouts_per_week long, avg_steps double, avg_mood double, avg_energy double"


@pytest.mark.parametrize("values,want", [
    ([7.4, 7.4, 7.4], 7.4), ([7.1234567], 7.1234567), ([1e300, 1e300], 1e300), ([None], None), ([3.0, None], 3.0),
])
def test_means_keep_their_values(spark, values, want):
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    assert frame.select(mean_of(F.col("x"))).first()[0] == want


def test_mean_with_a_missing_number(spark):
    frame = spark.createDataFrame([(float("nan"),), (8.0,)], "x double")
    assert frame.select(F.isnan(mean_of(F.col("x")))).first()[0]


@pytest.mark.parametrize("pooled", [False, True])
@pytest.mark.parametrize("values,want", [
    ([float("nan"), 8.0], "nan"), ([1e10], "10000000000.0"), ([1e300, 1e300, None], "1e+300"), ([0.1, 0.2, None], "0.15"),
    ([None], "None"), ([float("inf"), 1.0], "inf"),
])
def test_means_of_means_keep_any_value(spark, values, want, pooled):
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    assert str(frame.select(mean_of_means(F.col("x"), pooled)).first()[0]) == want


@pytest.mark.parametrize("value,want", [(1e300, 1e300), (-1e17, -1e17), (2.25, 2.3), (-0.04, 0.0), (None, None)])
def test_rounding_leaves_large_values(spark, value, want):
    assert spark.createDataFrame([(value,)], "x double").select(rnd(F.col("x"), 1)).first()[0] == want


def test_wild_weeks_do_not_stop_the_habit_bands(spark):
    weeks = spark.createDataFrame([(1, 7.0, 0, 1.0, 1e300, 5.0), (1, 7.0, 0, 1.0, 1e300, float("nan"))], WEEKLY)
    got = {r["correlation_pair"]: str(r["avg_outcome"]) for r in health_correlations(weeks).collect()}
    assert got == {"Sleep vs Mood": "1e+300", "Exercise vs Energy": "nan", "Steps vs Mood": "1e+300"}
    assert {str(r["avg_outcome"]) for r in population_habit_buckets(weeks).collect()} == {"1e+300", "nan"}


def test_models_are_published_into_a_store_with_batches(spark, small, scratch):
    load.upsert_day_logs(spark, small, store_dir=scratch)
    publish.publish_models(spark, small, store_dir=scratch)
    later = spark.newSession()
    assert later.table("curated_days").count() == marts.ingest_day_logs(spark, small).count()
    assert later.table("personal_records").count() == marts.personal_records(spark, small).count()


def test_a_later_session_reads_a_replaced_table(spark, scratch):
    store = VersionedStore(spark, scratch)
    for rows in (3, 5):
        assert replace_table(store, spark.range(rows), "replaced_for_all").count() == rows
        assert spark.newSession().table("replaced_for_all").count() == rows


def test_correlation_of_constant_habits(spark):
    rows = [(1, 7.0, n, 1000.0 * n, 5.0 + n, 6.0) for n in range(3)] + [(2, 7.0, 1, 5000.0, 5.0, 6.0)]
    got = {(r["user_id"], r["correlation_pair"]): (r["weeks"], r["r"])
           for r in pearson_habit_correlations(spark.createDataFrame(rows, WEEKLY)).collect()}
    assert got == {
        (1, "Sleep vs Mood"): (3, None), (1, "Exercise vs Energy"): (3, None), (1, "Steps vs Mood"): (3, 1.0),
        (2, "Sleep vs Mood"): (1, None), (2, "Exercise vs Energy"): (1, None), (2, "Steps vs Mood"): (1, None),
    }


def _weeks(spark, rows):
    return spark.createDataFrame([(1, s, w, t, m, None) for s, w, t, m in rows], WEEKLY)


def test_fit_of_an_exact_plane(spark):
    rows = [(s, w, 1000.0 * t, 1 + 0.5 * s - 0.25 * w + 2.0 * t) for s, w, t in
            [(6.0, 1, 3), (7.0, 2, 9), (8.0, 0, 4), (5.5, 4, 6), (9.0, 3, 1)]]
    got = {r["term"]: r for r in mood_drivers_regression(_weeks(spark, rows)).collect()}
    want = {"intercept": 1, "avg_sleep": 0.5, "workouts_per_week": -0.25, "avg_steps_thousands": 2}
    assert {t: pytest.approx(r["coefficient"]) for t, r in got.items()} == want
    assert all(r["weeks"] == 5 and r["r_squared"] == pytest.approx(1) for r in got.values())


def test_singular_fits_give_no_rows(spark):
    constant = [(6.0 + n, 0, 1000.0 * n * n, 5.0 + n) for n in range(6)]
    dependent = [(float(n), n % 3, 1000.0 * n, 5.0 + n % 2) for n in range(8)]
    for rows in (constant, dependent, dependent[:3]):
        assert mood_drivers_regression(_weeks(spark, rows)).count() == 0


def test_csv_fields(spark):
    lines = ['a,b', ',', '"x, y","say ""hi"""', '"open,1', '"a"b,c', "", '"' * 14000]
    frame = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "n int, line string")
    got = [r[0] for r in frame.orderBy("n").select(csv_import.split_fields(F.col("line"))).collect()]
    assert got[:6] == [["a", "b"], ["", ""], ["x, y", 'say "hi"'], ['"open', "1"], ['"a"b', "c"], [""]]
    assert got[6] == ['"' * 6999]


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["7.5", "7.5d", "7.5f", "0x1p3", "NaN", "1e3", ".5", "-2.", "", "1e999"]
    frame = spark.createDataFrame([(t,) for t in texts], "f string")
    value, ok = csv_import._typed(F.col("f"), None)
    assert [r[0] for r in frame.select(F.coalesce(ok, F.lit(False))).collect()] == [
        True, False, False, False, False, True, True, True, True, False]


def test_csv_export_keeps_blanks_quotes_and_line_breaks(spark, small, scratch):
    kinds = ["\tRun", "two\nlines", 'a "b", c', " end "]
    each = F.explode(F.array(*map(F.lit, kinds)))
    frame = marts.stage_metrics(spark, small).limit(1).withColumn("workout_type", each)
    write_metrics_csv(frame, f"{scratch}/csv")
    assert sorted(r["workout_type"] for r in read_metrics_csv(spark, f"{scratch}/csv").collect()) == sorted(kinds)


def test_loads_store_their_tables(spark, small, scratch):
    for _ in range(2):
        days = marts.ingest_day_logs(spark, small, scratch)
    store = VersionedStore(spark, scratch)
    report = store.read("load_report").first()
    assert store.read("curated_days").count() == days.count() == report["days_loaded"]
    assert store.read("quarantine_day_logs").count() == report["records_rejected"] > 0
    assert report["records_read"] == spark.read.parquet(f"{small}/day_logs.parquet").count()
    merged = load.merge_csv_imports(spark, small, scratch)
    assert store.read("curated_days").count() == merged.count() > days.count()
    assert store.read("quarantine_csv_exports").count() == load.quarantine_csv_exports(spark, small).count()


def test_nightly_publishes_the_staging_model_by_name(spark, small, scratch):
    names = {r["name"] for r in publish.nightly_refresh(spark, small, store_dir=scratch).collect()}
    assert "stage_metrics" in names
    assert VersionedStore(spark, scratch).read("stg_health_metrics").count() > 0
