"""Sync sessions that run at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Starts and ends are put in order within spans of this length, which bounds
# what one task sorts; whole spans are then added up.
SPAN = "minute"


def overlapping_uploads(uploads: DataFrame) -> DataFrame:
    """Per session, how many others share a moment with it, of any account
    (``overlapping``) and of its own (``same_account``).

    A session misses exactly those that end before it starts and those that
    start after it ends, so the others are counted from two running totals,
    the starts up to its end and the ends before its start. No pairs are
    formed, however many sessions run at once.
    """
    start = F.col("started_at")
    end = F.greatest(start, F.coalesce("finished_at", "started_at"))
    # At one moment, starts come before ends: sessions that touch overlap.
    moments = uploads.select(
        "upload_id",
        "user_id",
        start,
        F.explode(F.array(
            F.struct(start.alias("moment"), F.lit(0).alias("is_end")),
            F.struct(end.alias("moment"), F.lit(1).alias("is_end")),
        )).alias("event"),
    ).select("upload_id", "user_id", "started_at", "event.*", F.date_trunc(SPAN, "event.moment").alias("span"))
    counted = _running_totals(_running_totals(moments, [], "all"), ["user_id"], "own")

    def others(total: str) -> Column:
        started = F.sum(F.when(F.col("is_end") == 1, F.col(f"{total}_starts")))
        ended = F.sum(F.when(F.col("is_end") == 0, F.col(f"{total}_ends")))
        return started - ended - 1

    return counted.groupBy("upload_id", "user_id", "started_at").agg(
        others("all").alias("overlapping"), others("own").alias("same_account")
    )


def _running_totals(moments: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds how many sessions of the same ``keys`` have started and ended up to
    each moment, as ``<name>_starts`` and ``<name>_ends``."""
    starts, ends = F.sum(1 - F.col("is_end")), F.sum("is_end")
    spans = moments.groupBy(*keys, "span").agg(starts.alias("starts"), ends.alias("ends"))
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select(
        *keys,
        "span",
        F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("starts_before"),
        F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("ends_before"),
    )
    so_far = Window.partitionBy(*keys, "span").orderBy("moment", "is_end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        moments.withColumn(f"{name}_starts", starts.over(so_far))
        .withColumn(f"{name}_ends", ends.over(so_far))
        .join(before, [*keys, "span"])
        .withColumn(f"{name}_starts", F.col(f"{name}_starts") + F.col("starts_before"))
        .withColumn(f"{name}_ends", F.col(f"{name}_ends") + F.col("ends_before"))
        .drop("starts_before", "ends_before")
    )


# Equivalent SQL: every pair of sessions compared.
OVERLAPPING_UPLOADS_SQL = """
WITH spans AS (
  SELECT upload_id, user_id, started_at, greatest(started_at, coalesce(finished_at, started_at)) AS ended_at
  FROM uploads
)
SELECT a.upload_id, a.user_id, a.started_at, count(*) - 1 AS overlapping,
       count_if(b.user_id = a.user_id) - 1 AS same_account
FROM spans a JOIN spans b ON b.started_at <= a.ended_at AND b.ended_at >= a.started_at
GROUP BY ALL
"""
