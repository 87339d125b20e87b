"""Streaming import of uploaded CSV files.

``csv_exports`` rows (one file each) arrive as a stream. Each micro-batch
is parsed by the batch parser, its rejected files and lines are appended
to a quarantine, and its accepted lines are merged into the merged day
table (app records plus file lines) by the merge rule, so an older file
never overwrites a newer version of a day. The merged table starts from
the valid app records, loaded once before the stream. The stream's
checkpoint records the processed files, and a batch that runs again takes the
place of its first try, so each file counts once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dailyvitals.operators import csv_import
from dailyvitals.operators.curate import newest_version, valid_records
from dailyvitals.sources.schemas import CSV_EXPORTS
from dailyvitals.sources.versioned import VersionedStore

MERGED_TABLE = "merged_days"
CSV_QUARANTINE_TABLE = "quarantine_csv_exports"
# Most files that one micro-batch takes up.
FILES_PER_BATCH = 1000


def seed_with_day_records(store: VersionedStore, day_logs: DataFrame, workout_kinds: DataFrame) -> None:
    """Load the valid app records into the merged table once."""
    if store.path(MERGED_TABLE) is not None:
        return
    candidates = csv_import.normalise_candidates(
        newest_version(csv_import.record_candidates(valid_records(day_logs)), order=csv_import.merge_order()),
        workout_kinds,
    )
    store.publish(candidates, MERGED_TABLE)


class CsvExportSink:
    def __init__(self, store: VersionedStore, workout_kinds: DataFrame):
        self.store = store
        self.workout_kinds = workout_kinds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if store.has_batch(MERGED_TABLE, batch_id):
            return
        batch = batch.persist()
        try:
            store.add_batch(csv_import.quarantine_csv_exports(batch), CSV_QUARANTINE_TABLE, batch_id)
            lines = csv_import.line_candidates(csv_import.import_csv_exports(batch, self.workout_kinds))
            store.add_batch(newest_version(lines, order=csv_import.merge_order()), MERGED_TABLE, batch_id)
        finally:
            batch.unpersist()


def start_csv_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                     day_logs: DataFrame, workout_kinds: DataFrame, files_per_batch: int = FILES_PER_BATCH,
                     available_now: bool = True) -> StreamingQuery:
    store = VersionedStore(spark, store_dir)
    seed_with_day_records(store, day_logs, workout_kinds)
    stream = spark.readStream.schema(CSV_EXPORTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(CsvExportSink(store, workout_kinds)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merged_table(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The newest version of every day from records and files, None before the
    first run."""
    store = VersionedStore(spark, store_dir)
    seeded = store.read(MERGED_TABLE)
    if seeded is None:
        return None
    days = store.read_all(MERGED_TABLE, seeded.schema)
    return newest_version(days, order=csv_import.merge_order()).select(*csv_import.MERGED_COLUMNS)


def csv_quarantine(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Rejected files and lines, None before the first file."""
    schema = csv_import.quarantine_csv_exports(spark.createDataFrame([], CSV_EXPORTS)).schema
    rejected = VersionedStore(spark, store_dir).read_all(CSV_QUARANTINE_TABLE, schema)
    return None if rejected is None else rejected.drop("batch")


def import_until_caught_up(spark: SparkSession, source_dir: str, work_dir: str, day_logs: DataFrame,
                           workout_kinds: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> VersionedStore:
    """Process every CSV export file now in ``source_dir`` and stop."""
    query = start_csv_stream(
        spark, source_dir, f"{work_dir}/store", f"{work_dir}/checkpoint", day_logs, workout_kinds,
        files_per_batch=files_per_batch,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return VersionedStore(spark, f"{work_dir}/store")
