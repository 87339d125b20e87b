"""Merge batches of newer day versions into a stored curated table.

A batch is added as it is, so its cost follows its own size and not that of the
table. Readers take the newest version of each day, by the same rule as the
full load, so a record older than the stored version of its day never replaces
it, whatever order the batches arrive in. A later full load, or
``fold_batches``, stores the newest versions alone again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyvitals.operators.curate import (
    newest_version,
    normalize_workout_type,
    rejected_records,
    valid_records,
)
from dailyvitals.functions.calendar import weekday_name
from dailyvitals.sources.schemas import CURATED_COLUMNS, CURATED_DAYS, REJECTED_RECORDS
from dailyvitals.sources.versioned import VersionedStore

CURATED_TABLE = "curated_days"
QUARANTINE_TABLE = "quarantine_day_logs"


def batch_candidates(records: DataFrame, workout_kinds: DataFrame) -> DataFrame:
    """A batch's valid records reduced to its newest version per day and
    normalised like the curated table."""
    newest = newest_version(valid_records(records))
    normalised = normalize_workout_type(newest, workout_kinds)
    return normalised.withColumn("day_of_week", weekday_name(F.col("metric_date"))).select(*CURATED_COLUMNS)


def upsert_day_records(store: VersionedStore, records: DataFrame, workout_kinds: DataFrame, batch_id: int) -> None:
    """Merge one batch of received day records and quarantine its rejects.
    The days are written last: a batch that has them is done and is skipped,
    one that stopped before is written again."""
    if not store.has_batch(CURATED_TABLE, batch_id):
        store.add_batch(rejected_records(records), QUARANTINE_TABLE, batch_id)
        store.add_batch(batch_candidates(records, workout_kinds), CURATED_TABLE, batch_id)


def read_curated(store: VersionedStore) -> DataFrame | None:
    """The newest version of every stored day, None without a stored table. A
    batch has one version of a day, so days are dealt before any sorting."""
    current = store.read_all(CURATED_TABLE, CURATED_DAYS)
    if current is None:
        return None
    return newest_version(current.repartition("user_id", "metric_date")).select(*CURATED_COLUMNS)


def fold_batches(store: VersionedStore) -> None:
    """Store the newest version of every day as a whole table, so that reads no
    longer go through the batches. Run it while nothing adds batches."""
    days = read_curated(store)
    if days is not None:
        store.publish(days, CURATED_TABLE)


def read_quarantine(store: VersionedStore) -> DataFrame | None:
    """Every rejected record once, None without a stored table."""
    rejected = store.read_all(QUARANTINE_TABLE, REJECTED_RECORDS)
    return None if rejected is None else rejected.drop("batch").dropDuplicates(["log_id"])
