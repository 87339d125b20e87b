"""Parse uploaded daily-log CSV files stored as text, one file per row.

Each file is parsed by its own row with built-in string and array
functions, so no Python runs per line. The texts are dealt out first, because
thousands of short files fit in one part of a table that a single task reads.
Columns bind by header name, so a file whose header lists the 16 columns in
another order still loads. Bad files and bad lines go to a quarantine with a
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dailyvitals.functions.calendar import strict_iso_date, weekday_name
from dailyvitals.operators.curate import newest_version, normalize_workout_type
from dailyvitals.sources.schemas import CURATED_COLUMNS, DAILY_LOG_COLUMNS, MEASURE_COLUMNS, MEASURE_TYPES

# A comma and the field after it: quoted to the next comma, or without a
# comma. Nothing is given back once matched, so long lines take linear time.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# A field within a whole file, where quotes also protect line breaks; a quote
# that never closes takes the rest of the file.
CLOSED_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|(?!")[^,\n]*+)'
OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+\z'
LINE = rf"((?:{CLOSED_FIELD},)*+(?:{CLOSED_FIELD}|{OPEN_FIELD})(?:\n|\z))"
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NO_OWNER = "no_owner"
BAD_HEADER = "bad_header"
BAD_LINE = "bad_line"

IMPORT_COLUMNS = (
    ["export_id", "line_no", "user_id", "metric_date"]
    + MEASURE_COLUMNS
    + ["day_of_week", "received_at"]
)


def split_fields(line: Column) -> Column:
    """Fields of one CSV line; a quoted field loses its quotes and ``""``
    inside it becomes ``"``."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'(?s)\A".*"\z'), F.regexp_replace(F.regexp_extract(f, r'(?s)\A"(.*)"\z', 1), '""', '"')
        ).otherwise(f),
    )


def _breaks_within(lines: Column) -> Column:
    """(position, number) of the line breaks inside quoted fields, for the few
    lines that have any."""
    counted = F.transform(lines, lambda line, at: F.named_struct(
        F.lit("at"), at, F.lit("breaks"), F.length(line) - F.length(F.replace(line, F.lit("\n"), F.lit("")))
    ))
    return F.filter(counted, lambda line: line["breaks"] > 0)


def file_lines(exports: DataFrame) -> DataFrame:
    """One row per file with its lines, its header fields and the reason why
    it is rejected, if it is. A quoted field may run over several lines."""
    parts = int(exports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exports = exports.select("export_id", "user_id", "received_at", "body").repartition(parts, "export_id")
    body = F.regexp_replace(F.col("body"), r"^\uFEFF", "")
    expected = F.array_sort(F.array(*[F.lit(c) for c in DAILY_LOG_COLUMNS]))
    lines = F.regexp_extract_all(body, F.lit(LINE), 1)
    # Found by itself, so that a file is judged without splitting all of it.
    header_line = F.regexp_extract(body, LINE, 1)
    with_header = exports.select(
        "export_id",
        "user_id",
        "received_at",
        F.transform(lines, lambda line: F.regexp_replace(line, r"\r?\n\z", "")).alias("_lines"),
        F.regexp_replace(header_line, r"\r?\n\z", "").alias("_header_line"),
    )
    with_header = with_header.withColumn("_header", split_fields(F.col("_header_line")))
    header_ok = (F.size("_header") == len(DAILY_LOG_COLUMNS)) & (F.array_sort("_header") == expected)
    reason = (
        F.when(F.col("user_id").isNull(), F.lit(NO_OWNER))
        .when(~header_ok, F.lit(BAD_HEADER))
    )
    return with_header.withColumn("_file_reason", reason)


def _typed(field: Column, dtype) -> tuple[Column, Column]:
    """(value, ok) for one field: empty is NULL; integers must parse as
    bigint, other numbers as a finite double."""
    empty = field == ""
    if isinstance(dtype, LongType):
        value = field.try_cast("long")
        return F.when(~empty, value), empty | value.isNotNull()
    value = F.when(field.rlike(DECIMAL_NUMBER), field.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    return F.when(~empty, value), empty | finite


def parsed_lines(exports: DataFrame) -> DataFrame:
    """Every non-blank, non-header line of accepted files, typed, with
    ``_line_ok`` telling whether it is accepted."""
    files = file_lines(exports).where(F.col("_file_reason").isNull())
    lines = files.select(
        "export_id", "user_id", "received_at", "_header", "_header_line",
        _breaks_within(F.col("_lines")).alias("_breaks"), F.posexplode("_lines").alias("_pos", "line"),
    ).where(F.col("_pos") > 0).where((F.trim(F.col("line")) != "") & (F.col("line") != F.col("_header_line")))
    earlier_breaks = F.aggregate(
        "_breaks", F.lit(0), lambda total, line: total + F.when(line["at"] < F.col("_pos"), line["breaks"]).otherwise(0)
    )
    lines = lines.withColumn("_fields", split_fields(F.col("line")))

    def field(name: str) -> Column:
        return F.try_element_at(F.col("_fields"), F.array_position(F.col("_header"), F.lit(name)).cast("int"))

    date = strict_iso_date(field("date"))
    closed = ~F.col("line").rlike(rf"\A(?:{CLOSED_FIELD},)*+{OPEN_FIELD}")
    values, oks = {}, [F.size("_fields") == len(DAILY_LOG_COLUMNS), closed, date.isNotNull()]
    for name in MEASURE_COLUMNS:
        if name == "workout_type":
            values[name] = field(name)
            continue
        value, ok = _typed(field(name), MEASURE_TYPES[name])
        values[name] = value
        oks.append(F.coalesce(ok, F.lit(False)))
    line_ok = oks[0]
    for ok in oks[1:]:
        line_ok = line_ok & ok
    return lines.select(
        "export_id",
        (F.col("_pos") + 1 + earlier_breaks).cast("int").alias("line_no"),
        "user_id",
        date.alias("metric_date"),
        *[v.alias(k) for k, v in values.items()],
        "received_at",
        "line",
        line_ok.alias("_line_ok"),
    )


def import_csv_exports(exports: DataFrame, workout_kinds: DataFrame) -> DataFrame:
    """Accepted lines as typed day rows, values bound by header name."""
    accepted = parsed_lines(exports).where("_line_ok")
    normalised = normalize_workout_type(accepted, workout_kinds)
    return normalised.withColumn("day_of_week", weekday_name(F.col("metric_date"))).select(*IMPORT_COLUMNS)


def quarantine_csv_exports(exports: DataFrame) -> DataFrame:
    """Rejected files (no line number) and rejected lines of accepted files."""
    files = file_lines(exports).where(F.col("_file_reason").isNotNull()).select(
        "export_id",
        F.lit(None).cast("int").alias("line_no"),
        F.col("_file_reason").alias("reason"),
        F.lit(None).cast("string").alias("line"),
    )
    lines = parsed_lines(exports).where(~F.col("_line_ok")).select(
        "export_id", "line_no", F.lit(BAD_LINE).alias("reason"), "line"
    )
    return files.unionByName(lines)


MERGED_COLUMNS = CURATED_COLUMNS + ["origin", "export_id"]
# Candidate columns: the merged columns plus the tie-breakers.
CANDIDATE_COLUMNS = MERGED_COLUMNS + ["line_no", "origin_rank"]
# Later arrival wins; on equal times an app record (rank 1) beats a file
# line (rank 0); then the larger log_id, export_id and line number.
def merge_order():
    return (
        F.col("received_at").desc(),
        F.col("origin_rank").desc(),
        F.col("log_id").desc_nulls_last(),
        F.col("export_id").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    )


def record_candidates(valid_day_records: DataFrame) -> DataFrame:
    """Valid day records as merge candidates (not yet normalised)."""
    return valid_day_records.select(
        *CURATED_COLUMNS,
        F.lit("day_logs").alias("origin"),
        F.lit(None).cast("long").alias("export_id"),
        F.lit(None).cast("int").alias("line_no"),
        F.lit(1).alias("origin_rank"),
    )


def line_candidates(imported: DataFrame) -> DataFrame:
    """Accepted file lines as merge candidates."""
    return imported.select(
        *[c for c in CURATED_COLUMNS if c not in ("source", "log_id")],
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("long").alias("log_id"),
        F.lit("csv_exports").alias("origin"),
        "export_id",
        "line_no",
        F.lit(0).alias("origin_rank"),
    ).select(*CANDIDATE_COLUMNS)


def normalise_candidates(candidates: DataFrame, workout_kinds: DataFrame) -> DataFrame:
    normalised = normalize_workout_type(candidates, workout_kinds)
    return normalised.withColumn("day_of_week", weekday_name(F.col("metric_date"))).select(*CANDIDATE_COLUMNS)


def merge_csv_imports(curated: DataFrame, imported: DataFrame) -> DataFrame:
    """Newest version per person and day over app records and file lines.

    The order is total, so the newest of all app records and lines equals
    the newest of the curated days (already the newest app record per
    day) and the lines: the merge reads one row per day from the curated
    table instead of every version of every record. Both inputs are
    already normalised.
    """
    candidates = record_candidates(curated).unionByName(line_candidates(imported))
    return newest_version(candidates, order=merge_order()).select(*MERGED_COLUMNS)
