"""Bursts of sync sessions, grouped as the sessions stream in.

A burst is a longest run of one account's sessions in which each starts at most
an hour after the one before: an event-time session window. Sessions may come a
day late; until then Spark keeps a burst in the stream's state, where a late
session extends it or joins it to its neighbour. A burst that can no longer
change is written once and forgotten. The bursts still open are read from the
state of the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyvitals.sources.schemas import UPLOADS
from dailyvitals.streaming.day_stream import FILES_PER_BATCH, run_to_end

# Longest time between the starts of two sessions of one burst.
GAP = "1 hour"
# A second more than the day that sessions may be late, so that one on the very
# limit still finds the burst that it continues.
LATENESS = "1 day 1 second"

BURSTS = (
    "user_id bigint, burst_start timestamp, last_start timestamp, sessions bigint, rows_sent bigint, "
    "unfinished_sessions bigint"
)
# How the state keeps an open burst: its account, window and figures, in order.
OPEN_BURST = (
    "struct<user_id: bigint, window: struct<start: timestamp, end: timestamp>, burst_start: timestamp, "
    "last_start: timestamp, sessions: bigint, rows_sent: bigint, unfinished_sessions: bigint>"
)


def sync_bursts(sessions: DataFrame, gap: str = GAP, lateness: str = LATENESS) -> DataFrame:
    """One row per burst of ``sessions``, a stream or a table of ``uploads``."""
    return (
        sessions.withWatermark("started_at", lateness)
        .groupBy("user_id", F.session_window("started_at", gap))
        .agg(
            F.min("started_at").alias("burst_start"),
            F.max("started_at").alias("last_start"),
            F.count(F.lit(1)).alias("sessions"),
            F.sum("rows_sent").alias("rows_sent"),
            F.count_if(F.col("status") != "complete").alias("unfinished_sessions"),
        )
        .drop("session_window")
    )


def ingest_until_caught_up(spark: SparkSession, source_dir: str, work_dir: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Process every ``uploads`` file now in ``source_dir``, stop, and return
    all bursts so far. Calling it again with the same ``work_dir`` resumes from
    the checkpoint, which holds the open bursts; a batch that was written before
    a stop is not written again."""
    sessions = spark.readStream.schema(UPLOADS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    run_to_end(
        sync_bursts(sessions).writeStream.format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{work_dir}/bursts")
    )
    return read_bursts(spark, work_dir)


def read_bursts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The bursts that a stopped stream has written and those it holds open."""
    written = spark.read.schema(BURSTS).parquet(f"{work_dir}/bursts")
    state = spark.read.format("statestore").load(f"{work_dir}/checkpoint")
    still_open = state.select(F.col("value").cast(OPEN_BURST).alias("burst")).select("burst.*").drop("window")
    return written.unionByName(still_open)


# Equivalent SQL.
SYNC_BURSTS_SQL = """
WITH marked AS (
  SELECT *, coalesce(started_at > lag(started_at) OVER account + INTERVAL 1 HOUR, true) AS first
  FROM uploads WINDOW account AS (PARTITION BY user_id ORDER BY started_at)
),
numbered AS (
  SELECT *, count_if(first) OVER (PARTITION BY user_id ORDER BY started_at) AS burst FROM marked
)
SELECT user_id, min(started_at) AS burst_start, max(started_at) AS last_start, count(*) AS sessions,
       CAST(sum(rows_sent) AS BIGINT) AS rows_sent, count_if(status <> 'complete') AS unfinished_sessions
FROM numbered GROUP BY user_id, burst
"""
