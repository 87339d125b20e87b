"""Shared inputs of the jobs: curated days, staging, summary, as-of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import utc_date
from dailyvitals.operators.curate import curated_days, valid_records
from dailyvitals.operators.daily import daily_health_summary
from dailyvitals.operators.staging import stage_metrics
from dailyvitals.operators.upsert import read_curated
from dailyvitals.session import session_time_zone
from dailyvitals.sources.tables import read_table
from dailyvitals.sources.versioned import VersionedStore


def day_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "day_logs")


def workout_kinds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workout_kinds")


def stored_days(spark: SparkSession, root: str) -> DataFrame | None:
    """The curated days that an earlier load stored under ``root``, if any."""
    return read_curated(VersionedStore(spark, root))


def curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated days: the stored ones when ``root`` is the folder of an
    earlier load, else cleaned from the raw records in it."""
    stored = stored_days(spark, root)
    return curated_days(day_logs(spark, root), workout_kinds(spark, root)) if stored is None else stored


def staged(spark: SparkSession, root: str) -> DataFrame:
    return stage_metrics(curated(spark, root))


def daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_health_summary(staged(spark, root))


def latest_logged_day(records: DataFrame) -> Column:
    """Scalar subquery: the greatest valid date that had come when its record
    arrived, so that one date far ahead does not empty the recent-days reports.

    It equals the latest such curated day without the de-duplication, so it
    costs one pruned scan of three columns.
    """
    return _latest_arrived(valid_records(records.select("user_id", "date", "received_at")))


def _latest_arrived(dated: DataFrame) -> Column:
    arrived = utc_date(F.col("received_at"), session_time_zone(dated.sparkSession))
    return dated.where(F.col("metric_date") <= arrived).select(F.max("metric_date")).scalar()


def resolve_as_of(spark: SparkSession, root: str, as_of) -> Column:
    """``as_of`` as a date Column; the latest logged day when omitted."""
    if as_of is None:
        stored = stored_days(spark, root)
        return latest_logged_day(day_logs(spark, root)) if stored is None else _latest_arrived(stored)
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(as_of).cast("date")
