"""Recurring lines across documents, found with a tree of log templates.

A line is told by its tokens: words, or characters in scripts without spaces.
The same line recurs if it stands in several documents. Lines that differ in
some fields are parsed by a tree of fixed depth: the number of tokens, then the
leading tokens, of which any with a digit counts as a variable field. In a leaf,
a token is fixed if enough lines have it at its place, and the rest are variable.
The fixed tokens are the line's template.

Lines that only differ in a number or a name are often facts, so templates need
far more documents than repeated lines do, and most if nearly every document has
fields of its own. A long passage with few changes is a copy, so two documents are
enough there; it is parsed by sixteenths instead of tokens. Rows of numbers have no
template. A recurring line stays in
the document with the smallest id. Everything is counted by Spark; no task ever
compares the lines of a leaf with each other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from dailyvitals.llm.components import stored
from dailyvitals.llm.vocabulary import small_batches

# Depth of the tree below the number of tokens.
LEADING_PARTS = 2
# Lines of so many tokens are passages, read in so many parts.
PASSAGE_TOKENS = 50
PASSAGE_PARTS = 16
# The same line recurs if its tokens times its documents reach this. Lines too
# short for two documents to do, such as headings, must also be frequent.
SAME_EVIDENCE = 15
# Least share of words among the tokens, and of words, or of a passage's parts,
# that are fixed.
WORD_SHARE = 0.5
FIXED_SHARE = 0.75
# Documents that a template takes, also for a token of it to be fixed.
TEMPLATE_DOCUMENTS = 10
PASSAGE_DOCUMENTS = 2
# If more than this share of its documents have fields of their own, a template
# below a passage must be frequent: so many documents, and a share of all.
OWN_FIELDS = 0.5
FREQUENT_DOCUMENTS = 20
FREQUENT_SHARE = 0.001

_DIGIT = re.compile("[0-9]")
_LETTER = re.compile(r"[^\W\d_]")
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_TOKEN = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")
VARIABLE = 0
LINES = "doc_id long, line int, same long, size int, needed int, parts array<int>"


def line_tokens(line: str) -> list[str]:
    return line.split() if line.isascii() or not _HAS_UNSPACED.search(line) else _TOKEN.findall(line)


def parse_line(line: str) -> tuple[int, int, int, list[int] | None] | None:
    """Hash of a line, its number of tokens, how many of its parts must be fixed
    in a template, and the hashes of the parts: none for rows with more numbers
    than words. One or two marks or numbers are no line to compare."""
    tokens = line_tokens(line)
    size = words = len(tokens)
    has_digit = _DIGIT.search(line)
    if size < 3 and (has_digit or not _LETTER.search(line)):
        return None
    same = _signed(xxhash.xxh3_64_intdigest(" ".join(tokens).encode()), 64)
    if has_digit:
        tokens = ["" if _DIGIT.search(token) else token for token in tokens]
        words = sum(_LETTER.search(token) is not None for token in tokens)
    if size <= LEADING_PARTS or words < WORD_SHARE * size:
        return same, size, 0, None
    if size >= PASSAGE_TOKENS:
        cuts = [size * at // PASSAGE_PARTS for at in range(PASSAGE_PARTS + 1)]
        tokens = [" ".join(tokens[a:b]) for a, b in zip(cuts, cuts[1:])]
        words = PASSAGE_PARTS
    parts = [_signed(xxhash.xxh32_intdigest(part.encode()) or 1, 32) if part else VARIABLE for part in tokens]
    return same, size, math.ceil(FIXED_SHARE * words), parts


def _signed(value: int, bits: int) -> int:
    return value - (1 << bits) if value >> (bits - 1) else value


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32())]
    for batch in small_batches(batches):
        rows = [
            (doc_id, number, *found)
            for doc_id, text in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text")))
            for number, line in enumerate(text.split("\n"))
            if (found := parse_line(line))
        ]
        columns = zip(*rows) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, types)],
            [part.split()[0] for part in LINES.split(", ")],
        )


def _same_lines(lines: DataFrame, n_documents: Column) -> DataFrame:
    """`doc_id` and `line` of lines that recur as they are and stand in a
    document with a smaller id."""
    short = 2 * F.col("size") < SAME_EVIDENCE
    least = F.greatest(F.lit(SAME_EVIDENCE), F.when(short, n_documents * FREQUENT_SHARE))
    recurring = (
        lines.groupBy("same", "size", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("same", "size").agg(F.min("doc_id").alias("first"), F.count("one").alias("documents"))
        .where((F.col("documents") > 1) & (F.col("documents") * F.col("size") >= least))
        .select("same", "first")
    )
    return lines.join(recurring, "same").where("doc_id > first").select("doc_id", "line")


def _least_documents() -> Column:
    return F.when(F.col("size") >= PASSAGE_TOKENS, PASSAGE_DOCUMENTS).otherwise(TEMPLATE_DOCUMENTS)


def _line_templates(lines: DataFrame) -> DataFrame:
    """`doc_id`, `line`, `same`, `size` and `template` of lines with enough
    fixed parts."""
    parsed = (
        lines.where("parts is not null")
        .withColumn("leaf", F.xxhash64("size", F.slice("parts", 1, LEADING_PARTS)))
        .withColumn("kind", F.xxhash64("parts"))
    )
    # Leaves with enough lines that are not all the same.
    mixed = (
        parsed.groupBy("leaf", "size")
        .agg(F.count("*").alias("lines"), F.min("same").alias("least"), F.max("same").alias("most"))
        .where((F.col("lines") >= _least_documents()) & (F.col("least") < F.col("most")))
        .select("leaf")
    )
    parsed = stored(parsed.join(mixed, "leaf", "left_semi"), "parsed-lines")
    # Lines that only differ in numbers are one kind, and counted before their
    # parts are: once per document.
    kind = ["leaf", "kind", "size", "needed"]
    kinds = parsed.groupBy(*kind, "doc_id").agg(F.lit(1).alias("one")).groupBy(*kind).agg(F.count("one").alias("lines"))
    texts = parsed.select("leaf", "kind", "parts").distinct()
    parts = (
        kinds.join(texts, ["leaf", "kind"])
        .select(*kind, "lines", F.posexplode("parts").alias("at", "part"))
        .where(F.col("part") != VARIABLE)
    )
    place = ["leaf", "size", "at", "part"]
    fixed = (
        parts.groupBy(*place).agg(F.sum("lines").alias("lines")).where(F.col("lines") >= _least_documents()).select(*place)
    )
    templates = (
        parts.join(fixed, place)
        .groupBy(*kind).agg(F.sort_array(F.collect_list(F.struct("at", "part"))).alias("fixed"))
        .where(F.size("fixed") >= F.col("needed"))
        .select("leaf", "kind", F.xxhash64("leaf", "fixed").alias("template"))
    )
    return parsed.join(templates, ["leaf", "kind"]).select("doc_id", "line", "same", "size", "template")


def _templated_lines(lines: DataFrame, n_documents: Column) -> DataFrame:
    """`doc_id` and `line` of lines whose template recurs and stands in a
    document with a smaller id."""
    templated = stored(_line_templates(lines), "templated-lines")
    template = ["template", "size"]
    recurring = (
        templated.groupBy(*template, "doc_id").agg(F.min("same").alias("fields"))
        .groupBy(*template, "fields").agg(F.min("doc_id").alias("first"), F.count("*").alias("documents"))
        .groupBy(*template)
        .agg(F.min("first").alias("first"), F.sum("documents").alias("documents"), F.count("*").alias("fields"))
    )
    frequent = F.greatest(F.lit(FREQUENT_DOCUMENTS), n_documents * FREQUENT_SHARE)
    own_fields = (F.col("size") < PASSAGE_TOKENS) & (F.col("fields") > OWN_FIELDS * F.col("documents"))
    least = F.when(own_fields, frequent).otherwise(_least_documents())
    recurring = recurring.where(F.col("documents") >= least).select("template", "first")
    return templated.join(recurring, "template").where("doc_id > first").select("doc_id", "line")


def recurring_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`doc_id` and `dropped`, the numbers (from 0) of the lines that already
    stand in a document with a smaller id, as they are or by their template.
    Documents without such lines, without text or without an id have no row."""
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    ).where("doc_id is not null and text is not null")
    lines = stored(texts.mapInArrow(_line_rows, LINES), "lines")
    n_documents = texts.select(F.count("*")).scalar()
    return (
        _same_lines(lines, n_documents).unionByName(_templated_lines(lines, n_documents))
        .groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    )


@F.pandas_udf(StringType())
def _other_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Each text without the lines of these numbers."""
    return pd.Series([
        text if numbers is None else _without(text, set(numbers.tolist())) for text, numbers in zip(texts, dropped)
    ], dtype=object)


def _without(text: str, numbers: set[int]) -> str:
    return "\n".join([line for number, line in enumerate(text.split("\n")) if number not in numbers])


def drop_recurring_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`documents` without the lines that recur from documents with smaller
    ids. All rows and other columns stay; repeated rows lose the same lines;
    a text that has only such lines becomes empty, a null text stays null."""
    found = recurring_lines(documents, id_column, text_column).select(
        F.col("doc_id").alias("__line_document"), F.col("dropped").alias("__dropped_lines")
    )
    joined = documents.join(found, F.col(id_column) == F.col("__line_document"), "left")
    shortened = F.col("__dropped_lines").isNotNull() & F.col(text_column).isNotNull()
    # Texts that stay whole are not sent to Python.
    others = _other_lines(F.when(shortened, F.col(text_column)), F.col("__dropped_lines"))
    text = F.when(shortened, others).otherwise(F.col(text_column))
    return joined.withColumn(text_column, text).select(*documents.columns)


def documents_without_recurring_lines(spark, root: str) -> DataFrame:
    """All documents without the lines they share with earlier ones."""
    return drop_recurring_lines(spark.read.parquet(f"{root}/documents.parquet"))
