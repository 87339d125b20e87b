"""Load jobs: CSV import and export, and the incremental upsert.

Jobs that write take an output folder; when it is omitted they use a
fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyvitals.operators import csv_import
from dailyvitals.operators.curate import curated_days
from dailyvitals.operators.upsert import (
    read_curated,
    upsert_day_records,
)
from dailyvitals.plans import inputs
from dailyvitals.plans.stored import store_tables
from dailyvitals.session import new_run_folder
from dailyvitals.sources.csv_files import read_metrics_csv, write_metrics_csv
from dailyvitals.sources.tables import read_table
from dailyvitals.sources.versioned import VersionedStore


# --- CSV files -------------------------------------------------------------

def _parsed_exports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    exports = read_table(spark, root, "csv_exports")
    return {
        "csv_days": csv_import.import_csv_exports(exports, inputs.workout_kinds(spark, root)),
        "quarantine_csv_exports": csv_import.quarantine_csv_exports(exports),
    }


def import_csv_exports(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Store the accepted lines of uploaded files and the quarantine of
    rejected files and lines; returns the accepted lines."""
    return store_tables(spark, _parsed_exports(spark, root), store_dir)["csv_days"]


def quarantine_csv_exports(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Store the rejected files and lines with their reasons and return them."""
    rejected = _parsed_exports(spark, root)
    del rejected["csv_days"]
    return store_tables(spark, rejected, store_dir)["quarantine_csv_exports"]


def merge_csv_imports(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Store the curated days with the imported ones merged in, and the
    quarantine of rejected files and lines; returns the merged days."""
    parsed = _parsed_exports(spark, root)
    tables = {
        "curated_days": csv_import.merge_csv_imports(inputs.curated(spark, root), parsed["csv_days"]),
        "quarantine_csv_exports": parsed["quarantine_csv_exports"],
    }
    return store_tables(spark, tables, store_dir)["curated_days"]


def export_metrics_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the staged days as headed CSV and return the files read back
    with the declared schema."""
    out_dir = out_dir or new_run_folder(spark, "export")
    store = VersionedStore(spark, out_dir)
    path = store.new_path("metrics_csv")
    write_metrics_csv(inputs.staged(spark, root), path)
    store.replace({"metrics_csv": path})
    return read_metrics_csv(spark, path)


# --- incremental load ------------------------------------------------------

def default_cuts(day_logs: DataFrame, batches: int = 4) -> list:
    """Equal spans of arrival time ending at the latest ``received_at``."""
    row = day_logs.select(
        F.min("received_at").alias("lo"), F.max("received_at").alias("hi")
    ).first()
    if row.lo is None:
        return []
    step = (row.hi - row.lo) / batches
    return [row.lo + step * i for i in range(1, batches)] + [row.hi]


def upsert_day_logs(spark: SparkSession, root: str, cuts: list | None = None,
                    store_dir: str | None = None) -> DataFrame:
    """Load ``day_logs`` in arrival-time batches into a stored curated table.

    Batch i holds the records with ``received_at`` in (t(i-1), ti]. Each is
    stored under its number, so a rerun against the same ``store_dir`` resumes
    with the first batch that is not there yet.
    """
    logs = inputs.day_logs(spark, root)
    kinds = inputs.workout_kinds(spark, root)
    cuts = default_cuts(logs) if cuts is None else list(cuts)
    store = VersionedStore(spark, store_dir or new_run_folder(spark, "upsert"))
    previous = None
    for batch_id, cut in enumerate(cuts, start=1):
        in_batch = F.col("received_at") <= F.lit(cut)
        if previous is not None:
            in_batch = in_batch & (F.col("received_at") > F.lit(previous))
        upsert_day_records(store, logs.where(in_batch), kinds, batch_id)
        previous = cut
    table = read_curated(store)
    return table if table is not None else curated_days(logs.where(F.lit(False)), kinds)
