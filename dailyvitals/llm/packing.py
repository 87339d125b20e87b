"""Packing of token pieces into fixed-length training sequences.

Only the histogram of piece lengths reaches the driver, at most one count per
length. Patterns of one to three lengths that fill a sequence are fitted to it
by non-negative least squares, their repeat counts are rounded down, and the
lengths left over are packed best-fit from the longest. The result is a list
of runs: the pieces of one length with ranks from a to b go to consecutive
sequences at one offset. Each piece then finds its place from its rank among
the pieces of its length, so no task ever holds the pieces of one length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from dailyvitals.llm.vocabulary import encode_text, small_batches, vocabulary_path
from dailyvitals.session import new_run_folder

SEQUENCE_TOKENS = 1024
SEPARATOR = 2
SPECIALS = (("<|endoftext|>", 50256),)
FIT_SWEEPS = 30
FREQUENT_LENGTHS = 8

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


class Run(NamedTuple):
    """Pieces of `length` with ranks from `rank` on lie at `offset` of the
    sequences from `sequence` on."""

    length: int
    rank: int
    sequence: int
    offset: int


def plan_runs(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """Place `histogram[length]` pieces of each length in sequences of at most
    `capacity`. An empty histogram gives no runs. Some histograms hardly fit
    the patterns; if best-fit alone takes fewer sequences, it is used."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    fitted, left = _fitted_patterns(counts, capacity)
    plans = [fitted + _best_fit(left, capacity), _best_fit(counts, capacity)]
    used = np.zeros_like(counts)
    runs: list[Run] = []
    sequences = 0
    for pattern, times in min(plans, key=lambda plan: sum(times for _, times in plan)):
        offset = 0
        for length in pattern:
            runs.append(Run(length, int(used[length]), sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    return runs


def _fitted_patterns(counts: np.ndarray, capacity: int) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Full patterns with their repeat counts, and the pieces left over."""
    left = counts.copy()
    patterns = _full_patterns(left, capacity)
    repeats = np.floor(_fit_repeats(patterns, left) + 1e-9).astype(np.int64)
    fitted = []
    for at in np.argsort(-repeats, kind="stable"):
        pattern = patterns[at]
        times = min([int(repeats[at]), *(int(left[n]) // pattern.count(n) for n in pattern)])
        if times > 0:
            fitted.append((pattern, times))
            for length in pattern:
                left[length] -= times
    return fitted, left


def _full_patterns(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Patterns of one to three present lengths that add up to the capacity.
    Triples take their longest length from every eighth present one and from
    the most frequent ones, which keeps them to a few thousand."""
    present = np.flatnonzero(counts)
    frequent = present[np.argsort(-counts[present], kind="stable")[:FREQUENT_LENGTHS]]
    there = counts > 0
    patterns = [(capacity,)] if there[capacity] else []
    patterns += [(int(a), int(capacity - a)) for a in present if 2 * a >= capacity > a and there[capacity - a]]
    for a in np.union1d(present[::-8], frequent)[::-1]:
        rest = capacity - a
        fitting = _second(present, a, rest)
        patterns += [
            (int(a), int(b), int(rest - b))
            for b in np.union1d(fitting[::4], np.intersect1d(fitting, frequent))
            if there[rest - b]
        ]
    return patterns


def _second(present: np.ndarray, longest: int, rest: int) -> np.ndarray:
    """Present lengths that can be the second longest of three."""
    return present[(2 * present >= rest) & (present <= longest) & (present < rest)]


def _fit_repeats(patterns: list[tuple[int, ...]], counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares by coordinate descent: repeat counts whose
    patterns come closest to the histogram."""
    residual = counts.astype(float).tolist()
    repeats = [0.0] * len(patterns)
    norms = [sum(p.count(n) for n in p) for p in patterns]
    for _ in range(FIT_SWEEPS):
        moved = 0.0
        for at, pattern in enumerate(patterns):
            step = max(sum(residual[n] for n in pattern) / norms[at], -repeats[at])
            if step:
                repeats[at] += step
                for n in pattern:
                    residual[n] -= step
                moved = max(moved, abs(step))
        if moved < 0.5:
            break
    return np.array(repeats)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts: groups of equal sequences are filled
    together, so the work follows the number of lengths, not of pieces."""
    open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    full: list[tuple[tuple[int, ...], int]] = []

    def keep(pattern: tuple[int, ...], times: int) -> None:
        free = capacity - sum(pattern)
        (open_groups.setdefault(free, []) if free else full).append((pattern, times))

    for length in range(capacity, 0, -1):
        count = int(left[length])
        for free in sorted(f for f in open_groups if f >= length):
            while count and open_groups.get(free):
                pattern, times = open_groups[free].pop()
                each = min(free // length, count)
                here = min(times, count // each)
                count -= here * each
                if times > here:
                    open_groups[free].append((pattern, times - here))
                keep(pattern + (length,) * each, here)
            if not count:
                break
        while count:
            # The remaining pieces of this length share sequences among themselves.
            each = capacity // length
            times = max(count // each, 1)
            inside = min(each, count)
            keep((length,) * inside, times)
            count -= inside * times
    return full + [group for groups in open_groups.values() for group in groups]


def pack_documents(
    documents: DataFrame,
    ranks_path: str,
    capacity: int = SEQUENCE_TOKENS,
    separator: int = SEPARATOR,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut every document's tokens, followed by `separator`, into pieces of at
    most `capacity` and pack all pieces into few sequences.

    Returns one row per piece: `doc_id`, `piece`, `start`, `length`,
    `ids_crc32`, `sequence_id` and `offset`. Only documents longer than a
    sequence are cut; their first piece takes what does not fill a sequence.
    A null or empty text is a single separator. Repeated rows and null ids
    are packed like any other; other columns are ignored. No documents, no
    rows. The pieces are kept in a table under `spark.checkpoint.dir`, so
    texts are encoded once.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "token-pieces")
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.spark_partition_id().alias("task"),
    )
    texts.mapInArrow(
        lambda batches: _cut_rows(batches, ranks_path, capacity, separator), PIECES
    ).write.parquet(folder)
    return place_pieces(spark.read.schema(PIECES).parquet(folder), capacity)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces that carry their `length`,
    the `task` that cut them and which one of that length they were there
    (`nth`, from 0)."""
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("here"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.withColumn("first", F.coalesce(F.sum("here").over(before), F.lit(0)))
    histogram = {
        row["length"]: row["pieces"]
        for row in by_task.groupBy("length").agg(F.sum("here").alias("pieces")).collect()
    }
    runs = np.array(sorted(plan_runs(histogram, capacity)), np.int64).reshape(-1, 4)
    ranked = pieces.join(first.drop("here"), ["length", "task"]).withColumn(
        "rank", F.col("first") + F.col("nth")
    )
    return ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "rank"
    ).mapInArrow(
        lambda batches: _placed_rows(batches, runs),
        "doc_id long, piece int, start long, length long, ids_crc32 long, "
        "sequence_id long, offset long",
    )


def _cut_rows(
    batches: Iterator[pa.RecordBatch], ranks_path: str, capacity: int, separator: int
) -> Iterator[pa.RecordBatch]:
    seen = [0] * (capacity + 1)
    for batch in small_batches(batches):
        rows = []
        columns = (batch.column(name).to_pylist() for name in ("doc_id", "text", "task"))
        for doc_id, text, task in zip(*columns):
            ids = np.array([*encode_text(text, ranks_path, SPECIALS), separator], "<u4")
            start = 0
            end = len(ids) % capacity or capacity
            piece = 0
            while start < len(ids):
                length = end - start
                crc = zlib.crc32(ids[start:end].tobytes())
                rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                seen[length] += 1
                start, end, piece = end, end + capacity, piece + 1
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
        )


def _placed_rows(batches: Iterator[pa.RecordBatch], runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    # Length and rank as one sortable number; a length's ranks stay below 2**48.
    starts = (runs[:, 0] << 48) + runs[:, 1]
    for batch in batches:
        length = batch.column("length").to_numpy()
        rank = batch.column("rank").to_numpy()
        at = np.searchsorted(starts, (length << 48) + rank, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")),
                pa.array(runs[at, 2] + rank - runs[at, 1]),
                pa.array(runs[at, 3]),
            ],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
        )


def packed_documents(spark, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(documents, vocabulary_path("byte_bpe_50k.tiktoken"))
