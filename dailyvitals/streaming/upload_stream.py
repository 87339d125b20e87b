"""Streaming ingest of sync sessions.

A session has one row, which never changes, so batches are only appended. They
go to the store that the day records stream into. There a session may come
before or after its records; ``views.read_upload_reconcile`` joins the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailyvitals.sources.schemas import UPLOADS
from dailyvitals.sources.versioned import VersionedStore
from dailyvitals.streaming.day_stream import FILES_PER_BATCH, run_to_end
from dailyvitals.streaming.views import SESSIONS_TABLE


def ingest_until_caught_up(spark: SparkSession, source_dir: str, work_dir: str,
                           files_per_batch: int = FILES_PER_BATCH) -> VersionedStore:
    """Process every ``uploads`` file now in ``source_dir`` and stop. Calling
    it again with the same ``work_dir`` resumes from the stream checkpoint; a
    batch that Spark runs again takes the place of its first try."""
    store = VersionedStore(spark, f"{work_dir}/store")

    sessions = spark.readStream.schema(UPLOADS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    run_to_end(
        sessions.writeStream.foreachBatch(lambda batch, batch_id: store.add_batch(batch, SESSIONS_TABLE, batch_id))
        .option("checkpointLocation", f"{work_dir}/sessions-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return store
