"""Views maintained over the streamed curated table.

A micro-batch recomputes the rows of a view that its days reach and adds them
under its batch number; the view's content is, per key, the row of the latest
batch. A re-sent day therefore replaces its earlier contribution instead of
adding to it, and a late day updates its rows however old it is.

The sync reconciliation, which one aggregate over short rows gives, is not
stored itself but comes from the deliveries of each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dailyvitals.functions.calendar import week_start
from dailyvitals.operators import population, records, reports, weekly
from dailyvitals.operators.daily import by_user_in_date_order, daily_health_summary
from dailyvitals.operators.lookup import restrict_to_keys
from dailyvitals.operators.quality import count_deliveries, reconcile_counts, record_deliveries
from dailyvitals.operators.staging import stage_metrics
from dailyvitals.sources.schemas import CURATED_DAYS, UPLOADS
from dailyvitals.sources.versioned import VersionedStore, newest_per_key


CHANGED_DAYS = StructType([*CURATED_DAYS.fields]).add("changed", "boolean")


def days_of_same_people(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """All days of the people in a batch."""
    return restrict_to_keys(stored, batch, "user_id")


def days_of_same_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Everyone's days on the dates in a batch."""
    return restrict_to_keys(stored, batch, "metric_date")


def days_of_same_weeks(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The days in the weeks that a batch has of their person, and a few more:
    weeks are told apart by a bit each, which comes round after 64 of them."""
    monday = week_start(F.col("metric_date"))
    week = F.expr("shiftleft(1L, pmod(cast(floor((unix_date(metric_date) + 3) / 7) as int), 64))")
    weeks = batch.groupBy("user_id").agg(F.min(monday).alias("_since"), F.bit_or(week).alias("_weeks"))
    reached = (F.col("metric_date") >= F.col("_since")) & (F.col("_weeks").bitwiseAND(week) != 0)
    return stored.join(weeks, "user_id").where(reached).drop("_since", "_weeks")


@dataclass
class MaintainedView:
    """``compute`` gives the view's rows from stored days, at least those that a
    day marked ``changed`` reaches; ``keys`` identify a row. ``within_reach``
    picks the days it needs for a batch from all stored ones."""

    name: str
    keys: list[str]
    compute: Callable[[DataFrame], DataFrame]
    within_reach: Callable[[DataFrame, DataFrame], DataFrame] = days_of_same_people

    def _rows(self, store: VersionedStore) -> DataFrame | None:
        schema = self.compute(store.spark.createDataFrame([], CHANGED_DAYS)).schema
        return store.read_all(self.name, schema)

    def is_new(self, store: VersionedStore, batch_id: int) -> bool:
        """Whether no batch but this one has given the view any rows."""
        rows = self._rows(store)
        return rows is None or rows.where(~F.col("batch").eqNullSafe(batch_id)).isEmpty()

    def refresh(self, store: VersionedStore, days: DataFrame, batch_id: int) -> None:
        """Store the rows that the changed ones of these days reach."""
        store.add_batch(self.compute(days), self.name, batch_id)

    def read(self, store: VersionedStore) -> DataFrame | None:
        """The view as of the latest batch, None before the first one."""
        rows = self._rows(store)
        return None if rows is None else newest_per_key(rows, self.keys)


def _daily(days: DataFrame) -> DataFrame:
    """The summaries of changed days and of those whose frame or week-back value
    holds one: the next seven rows."""
    reach = by_user_in_date_order().rowsBetween(-7, 0)
    reached = days.withColumn("changed", F.max("changed").over(reach))
    return daily_health_summary(stage_metrics(reached, "changed"), kept=("changed",)).where("changed").drop("changed")


def _weekly(days: DataFrame) -> DataFrame:
    """The weeks with a changed day."""
    week = Window.partitionBy("user_id", week_start(F.col("metric_date")))
    reached = days.withColumn("changed", F.max("changed").over(week)).where("changed")
    return weekly.weekly_aggregates(stage_metrics(reached))


DAILY_SUMMARY = MaintainedView("daily_health_summary", ["user_id", "metric_date"], _daily)
WEEKLY_AGGREGATES = MaintainedView("weekly_aggregates", ["user_id", "week_start"], _weekly, days_of_same_weeks)
PERSONAL_RECORDS = MaintainedView(
    "personal_records", ["user_id", "metric"], lambda days: records.personal_records(stage_metrics(days))
)
TODAY_SNAPSHOT = MaintainedView(
    "today_snapshot", ["user_id"], lambda days: reports.today_snapshot(daily_health_summary(stage_metrics(days)))
)
# Its figures need no other days of a person, so no moving averages are computed.
POPULATION_DAILY = MaintainedView(
    "population_daily", ["metric_date"],
    lambda days: population.population_daily(daily_health_summary(stage_metrics(days))), days_of_same_dates,
)

VIEWS = {v.name: v for v in (DAILY_SUMMARY, WEEKLY_AGGREGATES, PERSONAL_RECORDS, TODAY_SNAPSHOT, POPULATION_DAILY)}


def read_population_daily(store: VersionedStore) -> DataFrame | None:
    """The population figures of every date from the maintained daily summary,
    for a store that keeps that anyway."""
    daily = DAILY_SUMMARY.read(store)
    return None if daily is None else population.population_daily(daily)


SESSIONS_TABLE = "upload_sessions"
DELIVERIES_TABLE = "deliveries"
DELIVERIES = "upload_id long, log_id long, copies long, rejected boolean"


def add_deliveries(store: VersionedStore, batch: DataFrame, batch_id: int) -> None:
    """Store what the batch delivered: a short row per upload and record."""
    store.add_batch(record_deliveries(batch), DELIVERIES_TABLE, batch_id)


def read_upload_reconcile(store: VersionedStore) -> DataFrame | None:
    """Every session that has come, with the counts of its records so far."""
    sessions = store.read_all(SESSIONS_TABLE, UPLOADS)
    if sessions is None:
        return None
    schema = store.spark.createDataFrame([], DELIVERIES).schema
    deliveries = store.read_all(DELIVERIES_TABLE, schema)
    if deliveries is None:
        deliveries = store.spark.createDataFrame([], schema)
    # A record may come again in a later batch. Rows are dealt by upload once,
    # which serves the counts per record and those per upload.
    records_of_uploads = deliveries.repartition("upload_id").groupBy("upload_id", "log_id").agg(
        F.sum("copies").alias("copies"), F.max("rejected").alias("rejected")
    )
    return reconcile_counts(sessions, count_deliveries(records_of_uploads))
