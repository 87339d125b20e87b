"""Daily-log CSV files: read with a declared schema, write with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyvitals.sources.schemas import DAILY_LOG, DAILY_LOG_COLUMNS, KEYED_DAILY_LOG

# Fields keep their blanks; a quote inside a quoted field is doubled.
CSV_FORM = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
RECORDS_PER_FILE = 1_000_000


def read_metrics_csv(spark: SparkSession, path: str, user_id: int | None = None) -> DataFrame:
    """Read headed daily-log CSV files; an empty field is NULL.

    A 16-column file takes its person key from ``user_id``; a 17-column
    file carries its own leading ``user_id``. The header must match the
    declared columns, otherwise the read fails.
    """
    schema = DAILY_LOG if user_id is not None else KEYED_DAILY_LOG
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .options(**CSV_FORM, multiLine=True)
        .csv(path)
    )
    if user_id is not None:
        df = df.select(F.lit(user_id).cast("long").alias("user_id"), *DAILY_LOG_COLUMNS)
    return df


def write_metrics_csv(staged: DataFrame, path: str) -> None:
    """Write staged days as headed CSV: ``user_id``, ``date`` as
    yyyy-MM-dd and the other 15 daily-log columns; no index column.

    ``path`` must be a new folder: nothing existing is replaced.
    """
    out = staged.select(
        "user_id",
        F.date_format("metric_date", "yyyy-MM-dd").alias("date"),
        *DAILY_LOG_COLUMNS[1:],
    )
    writer = out.write.mode("errorifexists").option("header", True).options(**CSV_FORM)
    # Files with line breaks in fields are read whole, so their size is bounded.
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path)
