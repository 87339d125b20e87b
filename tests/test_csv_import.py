"""The CSV parser against a plain-Python reading of the same files."""

import csv
import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from dailyvitals.operators.csv_import import import_csv_exports, merge_csv_imports, quarantine_csv_exports
from dailyvitals.operators.curate import curated_days
from dailyvitals.sources.schemas import CSV_EXPORTS, DAILY_LOG_COLUMNS, MEASURE_COLUMNS, MEASURE_TYPES
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tests.days import KINDS, day_logs, kinds, record

ALIASES = dict(KINDS)


def _date(text):
    t = text.strip(" \t")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def _value(text, dtype):
    if text == "":
        return True, None
    try:
        if isinstance(dtype, LongType):
            if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
                return False, None
            return True, int(text)
        v = float(text)
        return math.isfinite(v), v
    except ValueError:
        return False, None


def brute_force(exports):
    """(accepted rows, quarantine rows) by reading each body line by line."""
    accepted, rejected = [], []
    for export_id, user_id, _, received_at, body in exports:
        if body.startswith("﻿"):
            body = body[1:]
        lines = [line[:-1] if line.endswith("\r") else line for line in body.split("\n")]
        header = next(csv.reader([lines[0]]))
        if user_id is None:
            rejected.append((export_id, None, "no_owner", None))
            continue
        if len(header) != 16 or sorted(header) != sorted(DAILY_LOG_COLUMNS):
            rejected.append((export_id, None, "bad_header", None))
            continue
        for no, line in enumerate(lines[1:], start=2):
            if line.strip(" \t") == "" or line == lines[0]:
                continue
            fields = next(csv.reader([line]))
            ok = len(fields) == 16
            values = dict(zip(header, fields)) if ok else {}
            date = _date(values.get("date", "")) if ok else None
            ok = ok and date is not None
            row = {}
            for name in MEASURE_COLUMNS:
                if not ok:
                    break
                if name == "workout_type":
                    spelled = values[name].strip(" ")
                    row[name] = ALIASES.get(spelled, spelled or None)
                    continue
                good, v = _value(values[name], MEASURE_TYPES[name])
                ok = ok and good
                row[name] = v
            if not ok:
                rejected.append((export_id, no, "bad_line", line))
                continue
            accepted.append((export_id, no, user_id, date, *[row[c] for c in MEASURE_COLUMNS],
                             date.strftime("%A"), received_at))
    return accepted, rejected


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_files_match_brute_force(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/csv_exports.parquet"
    table = pq.read_table(path).to_pylist()
    exports_rows = [(r["export_id"], r["user_id"], r["file_name"],
                     r["received_at"].replace(tzinfo=None) if r["received_at"] else None, r["body"]) for r in table]
    exports = spark.read.schema(CSV_EXPORTS).parquet(path)
    accepted, rejected = brute_force(exports_rows)
    got = [tuple(r) for r in import_csv_exports(exports, kinds(spark)).collect()]
    got = sorted(((*r[:-1], r[-1].replace(tzinfo=None)) for r in got), key=repr)
    assert got == sorted(accepted, key=repr)
    assert _rows(quarantine_csv_exports(exports)) == sorted(rejected, key=repr)


def test_made_up_files(spark):
    # Made-up files: a reordered header, CRLF ends, a byte-order mark, a
    # quoted number with a comma, a repeated header, a blank line, a short
    # line, a misnamed column and a file without an owner.
    header = ",".join(DAILY_LOG_COLUMNS)
    reordered = ",".join(reversed(DAILY_LOG_COLUMNS))
    good = "2024-03-04,9000,3.6,90,7.5,9.4,30, swim ,300,7.0,7.0,8,170.5,60,50,Mon"
    bodies = [
        (1, 10, "﻿" + header + "\r\n" + good + "\r\n\r\n" + header + "\r\n"
         + '2024-03-05,"12,345",,,,,,,,,,,,,,\n2024-03-06,1\n'),
        (2, 11, reordered + "\n" + ",".join(reversed(good.split(","))) + "\n"),
        (3, 12, header.replace("steps", "Steps ") + "\n" + good),
        (4, None, header + "\n" + good),
        (5, 13, header + "\n" + "2024-03-07,abc,,,,,,,,,,,,,,\n2024-03-08,NaN,,,,,,,,,,,,,,\n"
         + "2024-03-09,,,,,,,,,NaN,,,,,,\n2024-03-10,,,,,,,,,,,,,,,\n"),
    ]
    received = dt.datetime(2024, 5, 1)
    rows = [(eid, uid, f"f{eid}.csv", received, body) for eid, uid, body in bodies]
    exports = spark.createDataFrame(rows, CSV_EXPORTS)
    accepted, rejected = brute_force(rows)
    got = sorted((tuple(r) for r in import_csv_exports(exports, kinds(spark)).collect()), key=repr)
    assert got == sorted(accepted, key=repr)
    assert _rows(quarantine_csv_exports(exports)) == sorted(rejected, key=repr)
    assert {(r[0], r[1]) for r in accepted} == {(1, 2), (2, 2), (5, 5)}
    assert {r[2] for r in rejected if r[1] is None} == {"bad_header", "no_owner"}


def test_merge_prefers_newer_and_app_records_on_ties(spark):
    t0 = dt.datetime(2024, 5, 1)
    records = day_logs(spark, [
        record(1, 10, "2024-03-04", received_at=t0, steps=111),
        record(2, 10, "2024-03-05", received_at=dt.datetime(2024, 6, 1), steps=222),
    ])
    header = ",".join(DAILY_LOG_COLUMNS)
    body = header + "\n2024-03-04,999,,,,,,,,,,,,,,\n2024-03-05,888,,,,,,,,,,,,,,\n2024-03-06,777,,,,,,,,,,,,,,\n"
    exports = spark.createDataFrame([(7, 10, "a.csv", t0, body)], CSV_EXPORTS)
    merged = {r.metric_date.day: (r.steps, r.origin) for r in merge_csv_imports(
        curated_days(records, kinds(spark)), import_csv_exports(exports, kinds(spark))).collect()}
    assert merged == {4: (111, "day_logs"), 5: (222, "day_logs"), 6: (777, "csv_exports")}


def test_quoted_line_breaks(spark):
    """An invented file whose quoted fields hold line breaks and commas, and
    one quote that never closes."""
    header = ",".join(DAILY_LOG_COLUMNS)

    def line(date, kind="", weekday="Monday"):
        return ",".join([date, "100"] + [""] * 5 + [kind] + [""] * 7 + [weekday])

    body = "\r\n".join([
        header, line("2024-01-01", '"Trail\nrun, long"'), line("2024-01-02", '"say ""hi"""'), "", header,
        line("2024-01-03", '"a\n\nb"'), line("2024-01-04", weekday='"never\nclosed'), line("2024-01-05"),
    ])
    received = dt.datetime(2024, 6, 1)
    exports = spark.createDataFrame([(1, 7, "f.csv", received, body)], CSV_EXPORTS)
    days = import_csv_exports(exports, kinds(spark)).orderBy("line_no").collect()
    assert [(r["line_no"], r["metric_date"].day, r["steps"], r["workout_type"]) for r in days] == [
        (2, 1, 100, "Trail\nrun, long"), (4, 2, 100, 'say "hi"'), (7, 3, 100, "a\n\nb")]
    (bad,) = quarantine_csv_exports(exports).collect()
    assert (bad["line_no"], bad["reason"], bad["line"]) == (10, "bad_line", body[body.index("2024-01-04"):])


def test_a_file_of_quotes(spark):
    """Long runs of quotes neither overflow the parser nor slow it down."""
    header = ",".join(DAILY_LOG_COLUMNS)
    bodies = [f"{header}\n{'\"' * 14000}", f"{header}\n{'\"' * 14001}", "\n" * 14000, "," * 14000, ""]
    exports = spark.createDataFrame(
        [(n, 7, "f.csv", dt.datetime(2024, 6, 1), body) for n, body in enumerate(bodies)], CSV_EXPORTS)
    got = sorted((r["export_id"], r["line_no"], r["reason"]) for r in quarantine_csv_exports(exports).collect()
                 if r["line_no"])
    assert got == [(0, 2, "bad_line"), (1, 2, "bad_line")]
    assert import_csv_exports(exports, kinds(spark)).count() == 0


def test_files_from_one_part_of_a_table_are_parsed_by_many_tasks(spark):
    """Made-up files that a single task would read."""
    rows = [(n, 7, "f.csv", dt.datetime(2024, 6, 1), f"{','.join(DAILY_LOG_COLUMNS)}\n2024-01-01,{n}" + "," * 14)
            for n in range(64)]
    exports = spark.createDataFrame(rows, CSV_EXPORTS).coalesce(1)
    days = import_csv_exports(exports, kinds(spark))
    assert sorted(r["steps"] for r in days.collect()) == list(range(64))
    assert days.select(F.spark_partition_id()).distinct().count() > 4
