"""Jobs about people over time: history, progress, cohorts, peers, forecasts
and the erasure of closed accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyvitals.operators import comparisons, forecast, history
from dailyvitals.operators.curate import curated_days, rejected_records, valid_records
from dailyvitals.operators.erasure import without_closed_accounts
from dailyvitals.plans import inputs
from dailyvitals.plans.marts import weekly_aggregates
from dailyvitals.plans.stored import row_counts, store_tables
from dailyvitals.session import new_run_folder, session_time_zone
from dailyvitals.sources.tables import read_table


def day_history(spark: SparkSession, root: str) -> DataFrame:
    return history.day_history(inputs.day_logs(spark, root), inputs.workout_kinds(spark, root))


def member_time_zone_days(spark: SparkSession, root: str) -> DataFrame:
    members = read_table(spark, root, "members")
    return history.member_time_zone_days(inputs.curated(spark, root), members, session_time_zone(spark))


def weekly_progress_report(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.weekly_progress_report(weekly_aggregates(spark, root))


def next_day_effects(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.next_day_effects(inputs.staged(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    members = read_table(spark, root, "members")
    return comparisons.cohort_retention(members, inputs.day_logs(spark, root), session_time_zone(spark))


def peer_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.peer_percentiles(inputs.staged(spark, root), read_table(spark, root, "members"))


def mood_forecast(spark: SparkSession, root: str, cut_date: str = "2024-10-01") -> DataFrame:
    """The staged days are stored first: learning and predicting both read them."""
    staged = store_tables(spark, {"stg_health_metrics": inputs.staged(spark, root)}, None)["stg_health_metrics"]
    return forecast.mood_forecast(staged, cut_date)


def erase_closed_accounts(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Write members, uploads, day_logs and csv_exports anew without closed
    accounts, rebuild the curated days and their quarantine from them, and
    report the rows of each table before and after.

    The input tables are left alone. Versions that an earlier run stored under
    ``store_dir`` are no longer current but stay on disk until someone deletes
    them, so a complete erasure removes those folders and the inputs as well.
    """
    names = ["members", "uploads", "day_logs", "csv_exports"]
    before = {name: read_table(spark, root, name) for name in names}
    store_dir = store_dir or new_run_folder(spark, "erasure")
    after = store_tables(spark, without_closed_accounts(**before), store_dir)
    rebuilt = {
        "ingest_day_logs": curated_days(after["day_logs"], inputs.workout_kinds(spark, root)),
        "quarantine_day_logs": rejected_records(after["day_logs"]),
    }
    after |= store_tables(spark, rebuilt, store_dir)
    # Counting the days that were curated needs no choice between versions.
    before["ingest_day_logs"] = valid_records(before["day_logs"]).select("user_id", "metric_date").distinct()
    before["quarantine_day_logs"] = rejected_records(before["day_logs"])
    left = row_counts(after, "table_name").withColumnRenamed("rows", "rows_after")
    return row_counts(before, "table_name").join(left, "table_name").select(
        "table_name",
        F.col("rows").alias("rows_before"),
        (F.col("rows") - F.col("rows_after")).alias("rows_removed"),
        "rows_after",
    )
