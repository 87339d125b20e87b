"""Byte-level BPE encoding and decoding of whole documents.

Texts up to `chunk_chars` are encoded where they lie. Longer ones are cut
into overlapping chunks that are pre-tokenised in parallel; neighbouring
chunks are stitched at the first pre-token boundary that both scans of the
overlap agree on. The split pattern never looks behind a match, so two scans
that share a boundary agree from there on, and the pieces between stitches
encode exactly as the whole text would. A document with an overlap in which
the scans share no boundary (one pre-token longer than the overlap) is
encoded in one piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window, functions as F

from dailyvitals.llm.vocabulary import (
    BYTE_BPE_PATTERN,
    byte_encoder,
    encode_text,
    small_batches,
    vocabulary_path,
)

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024


def encode_documents(
    documents: DataFrame,
    ranks_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Token ids of every text: `doc_id`, `n_tokens` and `pieces`, an array
    of binaries that hold the ids in order as little-endian unsigned 32-bit
    integers.

    A null text counts as empty and has no ids. Every input row gives one
    row, repeated rows and null document ids included; other columns are
    ignored.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    short = texts.where(F.length("text") <= chunk_chars).mapInArrow(
        lambda batches: _encode_rows(batches, ranks_path),
        "doc_id long, n_tokens long, pieces array<binary>",
    )
    pieces = _stitched_pieces(
        texts.where(F.length("text") > chunk_chars), chunk_chars, overlap_chars
    )
    encoded = pieces.mapInArrow(
        lambda batches: _encode_pieces(batches, ranks_path),
        "row long, doc_id long, piece int, n_tokens long, ids binary",
    )
    long = encoded.groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("piece", "ids"))), lambda part: part["ids"]
        ).alias("pieces"),
    )
    return short.unionByName(long.drop("row"))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """`doc_id` and `decoded`: the raw bytes of the tokens, joined in order."""
    return encoded.select("doc_id", "pieces").mapInArrow(
        lambda batches: _decode_rows(batches, ranks_path), "doc_id long, decoded binary"
    )


def token_digests(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Per encoded document: `n_tokens`, SHA-256 of the ids and SHA-256 of
    the bytes that the ids decode to."""
    return encoded.select("doc_id", "n_tokens", "pieces").mapInArrow(
        lambda batches: _digest_rows(batches, ranks_path),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def _stitched_pieces(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Pieces (`row`, `doc_id`, `piece`, `text`) whose texts join to the whole
    text and start at true pre-token boundaries."""
    chunks = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(
            lambda batches: _cut_chunks(batches, chunk_chars, overlap_chars),
            "row long, doc_id long, chunk int, text string",
        )
        .repartition("row", "chunk")
    )
    scanned = chunks.mapInArrow(
        lambda batches: _scan_chunks(batches, chunk_chars, overlap_chars),
        "row long, doc_id long, chunk int, text string, head array<int>, tail array<int>",
    )
    document = Window.partitionBy("row")
    in_order = document.orderBy("chunk")
    # Offsets count from the start of the later chunk.
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    stitched = (
        scanned.withColumn("start", F.when(F.col("chunk") == 0, 0).otherwise(shared))
        .withColumn("joined", F.min(F.col("start").isNotNull()).over(document))
        .withColumn("end", F.lead("start").over(in_order) + chunk_chars)
    )
    whole = ~F.col("joined")
    start = F.when(whole, 0).otherwise(F.col("start"))
    end = F.when(whole, chunk_chars).otherwise(F.coalesce("end", F.length("text")))
    return (
        stitched.select(
            "row",
            "doc_id",
            "chunk",
            F.when(whole, 0).otherwise(F.col("chunk")).alias("piece"),
            F.substring("text", start + 1, end - start).alias("text"),
        )
        .groupBy("row", "doc_id", "piece")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "text"))).alias("parts"))
        .select(
            "row",
            "doc_id",
            "piece",
            F.concat_ws("", F.transform("parts", lambda part: part["text"])).alias("text"),
        )
    )


def _cut_chunks(
    batches: Iterator[pa.RecordBatch], chunk_chars: int, overlap_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        row, doc_id, text = (batch.column(name)[0].as_py() for name in ("row", "doc_id", "text"))
        for chunk, start in enumerate(range(0, len(text), chunk_chars)):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row], pa.int64()),
                    pa.array([doc_id], pa.int64()),
                    pa.array([chunk], pa.int32()),
                    pa.array([text[start : start + chunk_chars + overlap_chars]]),
                ],
                ["row", "doc_id", "chunk", "text"],
            )


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    return regex.compile(BYTE_BPE_PATTERN)


def _scan_chunks(
    batches: Iterator[pa.RecordBatch], chunk_chars: int, overlap_chars: int
) -> Iterator[pa.RecordBatch]:
    """Adds the pre-token boundaries in the overlap with the chunk before
    (`head`) and after (`tail`), both from the start of the later chunk. The
    end of a cut text is no boundary: the match there may go on."""
    for batch in small_batches(batches, 16):
        heads, tails = [], []
        for text in batch.column("text").to_pylist():
            ends = np.fromiter((m.end() for m in _splitter().finditer(text)), np.int64)
            if len(text) == chunk_chars + overlap_chars:
                ends = ends[ends < len(text)]
            heads.append(ends[ends < overlap_chars].astype(np.int32))
            tails.append((ends[ends >= chunk_chars] - chunk_chars).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
            [*batch.schema.names, "head", "tail"],
        )


def _encode(text: str, ranks_path: str) -> bytes:
    return np.asarray(encode_text(text, ranks_path), "<u4").tobytes()


def _encode_rows(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids = [_encode(text, ranks_path) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([[x] for x in ids], pa.list_(pa.binary())),
            ],
            ["doc_id", "n_tokens", "pieces"],
        )


def _encode_pieces(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 16):
        ids = [_encode(text, ranks_path) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(name) for name in ("row", "doc_id", "piece")),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            ["row", "doc_id", "piece", "n_tokens", "ids"],
        )


def _decode(ids: bytes, ranks_path: str) -> bytes:
    return byte_encoder(ranks_path).decode_bytes(np.frombuffer(ids, "<u4").tolist())


def _decode_rows(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        decoded = [
            b"".join(_decode(ids, ranks_path) for ids in pieces)
            for pieces in batch.column("pieces").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(decoded, pa.binary())], ["doc_id", "decoded"]
        )


def _digest_rows(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        of_ids, of_bytes = [], []
        for pieces in batch.column("pieces").to_pylist():
            ids_hash, bytes_hash = hashlib.sha256(), hashlib.sha256()
            for ids in pieces:
                ids_hash.update(ids)
                bytes_hash.update(_decode(ids, ranks_path))
            of_ids.append(ids_hash.hexdigest())
            of_bytes.append(bytes_hash.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_tokens"), pa.array(of_ids), pa.array(of_bytes)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def encoded_document_digests(spark, root: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of both."""
    ranks = vocabulary_path("byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return token_digests(encode_documents(documents, ranks), ranks)
