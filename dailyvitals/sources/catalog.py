"""Names for SQL readers: views, replaced tables and a timed result cache."""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from dailyvitals.sources.versioned import VersionedStore


def register_view(spark: SparkSession, df, name: str) -> DataFrame:
    """Make a frame queryable by name from SQL (a pandas frame is turned
    into a Spark DataFrame first); replaces an earlier view of that name."""
    if isinstance(df, pd.DataFrame):
        df = spark.createDataFrame(df)
    df.createOrReplaceTempView(name)
    return df


def replace_table(store: VersionedStore, df: DataFrame, name: str) -> DataFrame:
    """Full refresh: write ``df`` as a new committed version of ``name`` and
    give it that name in the catalog, where later sessions find it too. Readers
    see the old version until the commit, and the old version stays readable if
    the write fails."""
    store.publish(df, name)
    name_tables(store, [name])
    # A view of this session would hide the table from it.
    store.spark.catalog.dropTempView(name)
    return store.spark.table(name)


def name_tables(store: VersionedStore, names: list[str]) -> None:
    """Name the current versions of stored tables in the session's catalog,
    in place of the versions they named before.

    Unlike temporary views the names are seen by every session of the catalog;
    with a shared metastore they outlive the application. Without one, a later
    application calls this on the same store folder to get the names back.
    A name that is taken by a table of someone else's is an error.
    """
    for name in names:
        path = store.path(name)
        if path is None:
            raise ValueError(f"no stored table {name}")
        store.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")


def read_model(spark: SparkSession, name: str) -> DataFrame:
    """Scan a published model, view or catalog table by name."""
    return spark.table(name)


class QueryCache:
    """Results of SQL over the published models, reused for the same text
    for ``ttl`` seconds.

    A cached result is persisted in executor memory (spilling to disk);
    on expiry or ``clear`` it is unpersisted and recomputed on next use.
    """

    def __init__(self, spark: SparkSession, ttl: float = 600.0, clock=time.monotonic):
        self.spark = spark
        self.ttl = ttl
        self.clock = clock
        self._entries: dict[str, tuple[float, DataFrame]] = {}

    def run(self, sql: str) -> DataFrame:
        now = self.clock()
        entry = self._entries.get(sql)
        if entry is not None and now - entry[0] < self.ttl:
            return entry[1]
        if entry is not None:
            entry[1].unpersist()
        result = self.spark.sql(sql).persist()
        self._entries[sql] = (now, result)
        return result

    def clear(self) -> None:
        for _, df in self._entries.values():
            df.unpersist()
        self._entries.clear()


def run_query(cache: QueryCache, sql: str) -> DataFrame:
    return cache.run(sql)
