"""Stored tables: a full load replaces a table, batches add to it.

A full load writes a new folder and then appends one row that names it to a
small pointer table, so readers never see half a table, tables written together
change together, and a failed job leaves the old ones in place.

A batch is a Parquet partition ``batch=N`` beside the current version. Spark
moves it into place as a whole, and writing it again replaces it, so a job that
stopped may run any batch again. A full load starts without batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTERS = "table string, path string, number long"


class VersionedStore:
    """The tables stored under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folder(self, path: str, schema=None) -> DataFrame | None:
        """The Parquet files in a folder, or None where there is none."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    # --- whole tables ---

    def new_path(self, table: str) -> str:
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    def write(self, df: DataFrame, table: str) -> str:
        """Write ``df`` to a new folder that is not yet the table's content."""
        path = self.new_path(table)
        df.write.parquet(path)
        return path

    def _pointers(self) -> dict[str, tuple[int, str]]:
        """Number and folder of each table's latest version."""
        log = self._folder(f"{self.root}/_tables", POINTERS)
        if log is None:
            return {}
        newest = log.groupBy("table").agg(F.max(F.struct("number", "path")).alias("newest"))
        return {row["table"]: tuple(row["newest"]) for row in newest.collect()}

    def replace(self, paths: dict[str, str]) -> None:
        """Make each folder the whole content of its table, all at once."""
        number = 1 + max((number for number, _ in self._pointers().values()), default=0)
        rows = [(table, path, number) for table, path in paths.items()]
        self.spark.createDataFrame(rows, POINTERS).coalesce(1).write.mode("append").parquet(f"{self.root}/_tables")

    def publish(self, df: DataFrame, table: str) -> None:
        self.replace({table: self.write(df, table)})

    def path(self, table: str) -> str | None:
        """The folder that the last full load of ``table`` wrote."""
        return self._pointers().get(table, (0, None))[1]

    def read(self, table: str) -> DataFrame | None:
        """What the last full load stored, or None without one."""
        path = self.path(table)
        return None if path is None else self.spark.read.parquet(path)

    # --- batches ---

    def _batches(self, table: str) -> str:
        return f"{self.path(table) or f'{self.root}/{table}/first'}-batches"

    def add_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Add ``df`` to the table as one batch, in place of an earlier try."""
        (
            df.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.partitionBy("batch")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._batches(table))
        )

    def has_batch(self, table: str, batch_id: int) -> bool:
        """Whether a batch with rows was added since the last full load."""
        return self._folder(f"{self._batches(table)}/batch={batch_id}", "batch long") is not None

    def read_all(self, table: str, schema: StructType) -> DataFrame | None:
        """The last full load and all batches since, with the number of their
        ``batch`` (null for the full load); None when nothing was stored."""
        with_batch = StructType([*schema.fields]).add("batch", "long")
        whole = self.path(table)
        frames = [self._folder(path, with_batch) for path in (whole, self._batches(table)) if path]
        frames = [frame for frame in frames if frame is not None]
        if not frames:
            return None
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def newest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch. Most keys have one row, so rows are
    dealt by key before any sorting."""
    latest = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("batch"))
    return rows.repartition(*keys).withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank", "batch")
