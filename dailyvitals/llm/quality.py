"""Quality rules for documents: two fixed limits on document statistics, then
gradient-boosted trees over the same statistics, learnt from labelled rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from dailyvitals.llm.boosting import Trees, fit_trees
from dailyvitals.llm.vocabulary import small_batches

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Labelled documents the trees are fitted to, at most; the model's size and
# accuracy do not grow with the corpus beyond that.
TRAINING_ROWS = 20_000

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features and their trends: 1 may only raise the score, -1 may only lower it.
FEATURES = {
    "words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "repeated_lines_per_word": -1,
    "repeated_words": -1,
    "capitals": -1,
    "digits": 0,
    "stops_per_word": 0,
    "exclamations_per_word": -1,
    "words_per_line": 0,
}

_SPACE = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def document_statistics(text: str) -> tuple[list[int], list[float]]:
    """STATISTICS and FEATURES of a text. Words are separated by ASCII white
    space; `n_repeat_words` are words in a window of three that occurs twice or
    more, its first occurrence included."""
    raw = text.encode()
    words = raw.split()
    octets = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n_words = len(words)
    word_chars = int(octets[:128].sum() + octets[192:].sum() - octets[_SPACE].sum())
    n_symbols = int(octets[_SYMBOLS].sum())
    lines, seen, n_dup_lines = raw.split(b"\n"), set(), 0
    for line in lines:
        if line in seen:
            n_dup_lines += 1
        elif line and not line.isspace():
            seen.add(line)
    n_repeat_words = _repeated_words(words)
    per_word, per_char = max(n_words, 1), max(word_chars, 1)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], [
        n_words,
        word_chars / per_word,
        n_symbols / per_word,
        n_dup_lines / per_word,
        n_repeat_words / per_word,
        octets[65:91].sum() / per_char,
        octets[48:58].sum() / per_char,
        (octets[44] + octets[46]) / per_word,
        octets[33] / per_word,
        n_words / len(lines),
    ]


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated = np.fromiter((counts[window] > 1 for window in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


def fails_base(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


def _measured(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    measured = [document_statistics(text) for text in texts]
    return np.array([m[0] for m in measured], np.int64), np.array([m[1] for m in measured], float)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    rows: int = TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Trees:
    """Trees that tell good from poor documents, fitted to at most `rows`
    labelled documents, drawn evenly by a hash of their id. `labels` has
    `doc_id` and `quality` (1 good, 0 poor); null labels are left out. Without
    labels every document scores as good."""
    drawn = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("labelled_id"), "quality")
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "quality")
        .limit(rows)
    )
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    # At most `rows` small rows, so the broadcast is bounded.
    found = texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"))
    sample = found.select("doc_id", "text", F.col("quality").cast("int")).mapInArrow(
        _feature_rows, "doc_id long, quality int, features array<double>"
    ).toPandas().sort_values(["doc_id", "quality"])
    features = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_trees(features, sample["quality"].to_numpy() == 1, np.array(list(FEATURES.values())))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        _, features = _measured(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("quality"), pa.array(list(features), pa.list_(pa.float64()))],
            ["doc_id", "quality", "features"],
        )


def judge_documents(
    documents: DataFrame, model: Trees, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`doc_id`, the statistics, `base_failed`, `score` (log-odds of a good
    document) and `kept`.

    Every input row gives one row; a null text has no words and fails the base
    limits. Other columns are ignored. No row is shuffled.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    fields = ", ".join(f"{name} long" for name in STATISTICS)
    return texts.mapInArrow(
        lambda batches: _judged_rows(batches, model),
        f"doc_id long, {fields}, base_failed boolean, score double, kept boolean",
    )


def _judged_rows(batches: Iterator[pa.RecordBatch], model: Trees) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        counts, features = _measured(batch.column("text").to_pylist())
        failed = fails_base(counts[:, 0], counts[:, 4])
        score = model.score(features)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, counts.T.copy()), *map(pa.array, (failed, score, ~failed & (score >= 0)))],
            ["doc_id", *STATISTICS, "base_failed", "score", "kept"],
        )


def keep_good_documents(documents: DataFrame, model: Trees, text_column: str = "text") -> DataFrame:
    """The rows of `documents` whose text passes the rules, all columns as
    they were."""
    return documents.mapInArrow(
        lambda batches: _good_rows(batches, model, text_column), documents.schema
    )


def _good_rows(
    batches: Iterator[pa.RecordBatch], model: Trees, text_column: str
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        counts, features = _measured(pc.fill_null(batch.column(text_column), "").to_pylist())
        good = ~fails_base(counts[:, 0], counts[:, 4]) & (model.score(features) >= 0)
        yield batch.filter(pa.array(good))


def judged_documents(spark, root: str) -> DataFrame:
    """The quality verdict on every document, with a model fitted to the
    labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_quality_model(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return judge_documents(documents, model)
