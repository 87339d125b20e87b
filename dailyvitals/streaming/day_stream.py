"""Streaming ingest of day records into the curated table.

``day_logs`` files are read with the declared schema by a file stream
source, in arrival order, a bounded number of files per micro-batch.
Each micro-batch is merged into the stored curated table by
the same rule as the full load (newest ``received_at``, then largest
``log_id``), so no record is dropped for lateness and the final table
equals the full load whatever the batch sizes.

The stream's checkpoint records which files each batch read. A batch that Spark
runs again after a stop takes the place of its first try, or is skipped if that
was complete, so a restart neither loses nor double counts records.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dailyvitals.operators.curate import newest_version, rejected_records
from dailyvitals.operators.upsert import CURATED_TABLE, QUARANTINE_TABLE, batch_candidates, read_curated
from dailyvitals.sources.schemas import CURATED_DAYS, DAY_LOGS
from dailyvitals.sources.versioned import VersionedStore
from dailyvitals.streaming import views as maintained


# Has a row for every batch whose steps are all done.
COMPLETE_BATCHES = "complete_batches"
# Most files that one micro-batch takes up.
FILES_PER_BATCH = 1000


def day_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``day_logs`` Parquet files arriving in ``source_dir`` as a stream."""
    return (
        spark.readStream.schema(DAY_LOGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


class DayLogSink:
    """``foreachBatch`` target: quarantine the batch's rejects, add its days, and
    refresh the requested views from the stored days. Rejects and deliveries are
    written beside the days and views, which do not need them. A mark comes last
    and says that the batch is complete."""

    def __init__(self, store: VersionedStore, workout_kinds: DataFrame, views=(), upload_counts: bool = False):
        self.store = store
        self.workout_kinds = workout_kinds
        self.views = [maintained.VIEWS[v] if isinstance(v, str) else v for v in views]
        self.upload_counts = upload_counts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if store.has_batch(COMPLETE_BATCHES, batch_id):
            return
        beside = inheritable_thread_target(store.spark)
        with ThreadPoolExecutor(2) as pool:
            steps = [pool.submit(beside(store.add_batch), rejected_records(batch), QUARANTINE_TABLE, batch_id)]
            if self.upload_counts:
                steps.append(pool.submit(beside(maintained.add_deliveries), store, batch, batch_id))
            store.add_batch(batch_candidates(batch, self.workout_kinds), CURATED_TABLE, batch_id)
            for view in self.views:
                whole = view.is_new(store, batch_id)
                view.refresh(store, _days_to_refresh(store, batch_id, whole, view.within_reach), batch_id)
        for step in steps:
            step.result()
        store.add_batch(store.spark.range(1), COMPLETE_BATCHES, batch_id)


def _days_to_refresh(store: VersionedStore, batch_id: int, whole: bool,
                     within_reach=maintained.days_of_same_people) -> DataFrame:
    """The stored days that a view needs for a batch, newest version each, with
    those ``changed`` that the batch gave. With ``whole``, everyone's days, all
    of them as changed, for a view that starts on a table with days.

    They are dealt by person once, which serves the choice of versions and the
    views' own windows. A batch holds one version of a day, so a person has few.
    """
    stored = store.read_all(CURATED_TABLE, CURATED_DAYS)
    of_batch = F.col("batch").eqNullSafe(batch_id)
    if not whole:
        stored = within_reach(stored, stored.where(of_batch))
    days = newest_version(stored.repartition("user_id"))
    return days.withColumn("changed", F.lit(True) if whole else of_batch).drop("batch")


def start_day_log_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                         workout_kinds: DataFrame, views=(), upload_counts: bool = False,
                         files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes every
    file present and stops."""
    sink = DayLogSink(VersionedStore(spark, store_dir), workout_kinds, views, upload_counts)
    writer = (
        day_log_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def curated_table(spark: SparkSession, store_dir: str) -> DataFrame | None:
    return read_curated(VersionedStore(spark, store_dir))


def ingest_until_caught_up(spark: SparkSession, source_dir: str, work_dir: str, workout_kinds: DataFrame,
                           views=(), upload_counts: bool = False,
                           files_per_batch: int = FILES_PER_BATCH) -> VersionedStore:
    """Process every file now in ``source_dir`` and stop. Calling it again
    with the same ``work_dir`` resumes from the stream checkpoint."""
    query = start_day_log_stream(
        spark, source_dir, f"{work_dir}/store", f"{work_dir}/checkpoint", workout_kinds,
        views=views, upload_counts=upload_counts, files_per_batch=files_per_batch,
    )
    run_to_end(query)
    return VersionedStore(spark, f"{work_dir}/store")
