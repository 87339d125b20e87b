"""Load jobs that keep their results: tables written together and read back."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyvitals.session import new_run_folder
from dailyvitals.sources.versioned import VersionedStore

# Most tables that are written side by side.
TABLES_AT_ONCE = 4


class Run:
    """The tables that one run of a job writes. Each is computed once and can
    be read at once by later steps of the run; others see them all from the
    commit on."""

    def __init__(self, store: VersionedStore):
        self.store = store
        self.tables: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        return self._add(name, self.store.write(frame, name), frame)

    def _add(self, name: str, path: str, frame: DataFrame) -> DataFrame:
        self._paths[name] = path
        self.tables[name] = self.store.spark.read.schema(frame.schema).parquet(path)
        return self.tables[name]

    def write_together(self, frames: dict[str, DataFrame]) -> None:
        """Write tables that do not need each other side by side, so that cores
        which one has no more tasks for work on the next."""
        write = inheritable_thread_target(self.store.spark)(self.store.write)
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            paths = {name: pool.submit(write, frame, name) for name, frame in frames.items()}
        for name, path in paths.items():
            self._add(name, path.result(), frames[name])

    def commit(self) -> None:
        self.store.replace(self._paths)


def store_tables(
    spark: SparkSession, frames: dict[str, DataFrame], store_dir: str | None
) -> dict[str, DataFrame]:
    """Write every frame as a new version of its table, make all of them
    current in one commit, and return the stored tables. Without a
    ``store_dir`` they go to a fresh folder under the checkpoint folder."""
    run = Run(VersionedStore(spark, store_dir or new_run_folder(spark, "load")))
    for name, frame in frames.items():
        run.write(name, frame)
    run.commit()
    return run.tables


def row_counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    """One row per table with its name and its row count."""
    rows = [
        table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)
