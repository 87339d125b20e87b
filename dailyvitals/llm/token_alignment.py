"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the same bytes, so tokens are compared by where they end.
Per text, a dictionary from end to token index is built for either side; the
ends that both have, in order, slice the two id lists into groups that cover
the same bytes, and within each slice every overlapping pair of tokens is a
link. How common a pair of ids is, in documents of the whole corpus, then
weighs each text's links.

Documents travel in blocks. A block keeps its distinct id pairs once and its
links as positions in them, so only distinct pairs are counted and looked up
across the corpus, and each block gets its counts back in one piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window, functions as F

from dailyvitals.llm.components import stored
from dailyvitals.llm.vocabulary import byte_encoder, encode_text, small_batches, vocabulary_path

# Linked pairs gathered in one block before it is closed, counted per document.
BLOCK_LINKS = 1 << 20

BLOCKS = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
    "groups_sha256 array<string>, n_pairs array<long>, links binary, pairs array<long>, "
    "pair_documents array<int>"
)
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string"
)


class Side(NamedTuple):
    """One tokenizer's ids of a text and the bytes at which they end."""

    ids: np.ndarray
    ends: np.ndarray


class Vocabulary(NamedTuple):
    """The bytes of every id and their number."""

    tokens: list[bytes]
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(tokens, np.array([len(token) for token in tokens]))

    def side(self, ids: list[int], whole: bytes) -> Side | None:
        """None if the ids don't give the bytes of `whole` back."""
        if b"".join(map(self.tokens.__getitem__, ids)) != whole:
            return None
        array = np.array(ids, np.int64)
        return Side(array, np.cumsum(self.sizes[array]))


@lru_cache(maxsize=2)
def _byte_vocabulary(ranks_path: str) -> Vocabulary:
    encoder = byte_encoder(ranks_path)
    return Vocabulary.of([encoder.decode_single_token_bytes(n) for n in range(encoder.n_vocab)])


@lru_cache(maxsize=2)
def _piece_vocabulary(model_path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    tokens = [
        bytes([int(model.id_to_piece(n)[3:-1], 16)])
        if model.is_byte(n)
        else model.id_to_piece(n).replace("▁", " ").encode()
        for n in range(model.get_piece_size())
    ]
    return model, Vocabulary.of(tokens)


def encode_both(text: str, ranks_path: str, model_path: str) -> tuple[Side, Side] | None:
    """`text` after a space by the byte-level vocabulary, and `text` by the
    piece vocabulary, which puts that space itself. None if the text is empty
    or a side doesn't give its bytes back."""
    if not text:
        return None
    spaced = " " + text
    whole = spaced.encode()
    model, pieces = _piece_vocabulary(model_path)
    a = _byte_vocabulary(ranks_path).side(encode_text(spaced, ranks_path), whole)
    b = pieces.side(model.encode(text), whole)
    return (a, b) if a and b else None


def common_cuts(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """For each byte at which tokens of both sides end, in order: how many
    tokens of either side lie before it."""
    after_a = dict(zip(a.ends.tolist(), range(1, len(a.ends) + 1)))
    after_b = dict(zip(b.ends.tolist(), range(1, len(b.ends) + 1)))
    common = sorted(after_a.keys() & after_b.keys())
    return tuple(
        np.fromiter(map(after.__getitem__, common), np.int64, len(common)) for after in (after_a, after_b)
    )


def slice_links(a: Side, b: Side, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all token pairs whose byte ranges overlap, slice by slice, one
    for each pair of occurrences."""
    many_a, many_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    single = (many_a == 1) & (many_b == 1)
    at_a, at_b = [cuts_a[single] - 1], [cuts_b[single] - 1]
    others = zip(*(x[~single].tolist() for x in (cuts_a - many_a, cuts_a, cuts_b - many_b, cuts_b)))
    more_a: list[int] = []
    more_b: list[int] = []
    ends_a, ends_b = a.ends, b.ends
    for i, upto_a, j, upto_b in others:
        while i < upto_a and j < upto_b:
            more_a.append(i)
            more_b.append(j)
            # If both end here, so does the slice.
            if upto_b - j == 1 or (upto_a - i > 1 and ends_a[i] < ends_b[j]):
                i += 1
            else:
                j += 1
    at_a.append(np.array(more_a, np.int64))
    at_b.append(np.array(more_b, np.int64))
    return a.ids[np.concatenate(at_a)], b.ids[np.concatenate(at_b)]


@lru_cache(maxsize=4096)
def _group_format(many_a: int, many_b: int) -> str:
    return ",".join(["%d"] * many_a) + "|" + ",".join(["%d"] * many_b)


def groups_text(a: Side, b: Side, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
    """The ids of each slice, as `a1,a2|b1;a3|b2,b3`."""
    many_a, many_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    ids = np.empty(len(a.ids) + len(b.ids), np.int64)
    ids[np.arange(len(a.ids)) + np.repeat(cuts_b - many_b, many_a)] = a.ids
    ids[np.arange(len(b.ids)) + np.repeat(cuts_a, many_b)] = b.ids
    return ";".join(map(_group_format, many_a.tolist(), many_b.tolist())) % tuple(ids.tolist())


def align_tokens(
    documents: DataFrame,
    ranks_path: str,
    model_path: str,
    block_links: int = BLOCK_LINKS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every
    text.

    Returns `doc_id`; `n_a`, `n_b`, `n_groups` and `n_links`; `groups_sha256`,
    the digest of the aligned groups; and, with the number of documents that
    hold an id pair linked as its count, `n_best`, the links whose count is the
    highest of their first id, and `count_sum` over all links. Null and empty
    texts and those that a vocabulary can't give back have zeros and an empty
    digest. Every input row gives one row, repeated rows and null ids
    included, and counts as a document; other columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.spark_partition_id().alias("task"),
    )
    blocks = stored(
        texts.mapInArrow(lambda batches: _aligned_blocks(batches, ranks_path, model_path, block_links), BLOCKS),
        "aligned-tokens",
    )
    counts = pair_counts(blocks)
    held = blocks.select(F.col("block").alias("holder"), F.posexplode("pairs").alias("at", "pair"))
    looked_up = held.join(counts, "pair").select("holder", "at", "count", "best")
    return (
        blocks.drop("pairs", "pair_documents")
        .groupBy("block")
        .cogroup(looked_up.groupBy("holder"))
        .applyInArrow(_weighed_documents, ALIGNED)
    )


def pair_counts(blocks: DataFrame) -> DataFrame:
    """`pair`, in how many documents it is linked (`count`), and whether that
    is the highest count of its first id (`best`)."""
    counts = (
        blocks.select(F.explode(F.arrays_zip("pairs", "pair_documents")).alias("held"))
        .groupBy(F.col("held.pairs").alias("pair"))
        .agg(F.sum("held.pair_documents").alias("count"))
    )
    first_id = F.shiftright("pair", 32)
    return counts.withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy(first_id))
    )


def _aligned_blocks(
    batches: Iterator[pa.RecordBatch], ranks_path: str, model_path: str, block_links: int
) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = n_blocks = task = 0
    for batch in small_batches(batches):
        task = batch.column("task")[0].as_py()
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            sides = encode_both(text, ranks_path, model_path)
            if sides is None:
                rows.append((doc_id, 0, 0, 0, ""))
                held.append((np.empty(0, np.int64),) * 2)
            else:
                cuts = common_cuts(*sides)
                digest = hashlib.sha256(groups_text(*sides, *cuts).encode()).hexdigest()
                rows.append((doc_id, *(len(side.ids) for side in sides), len(cuts[0]), digest))
                first, second = slice_links(*sides, *cuts)
                held.append(np.unique(first << 32 | second, return_counts=True))
            size += len(held[-1][0]) + 1
            if size >= block_links:
                yield _block(task << 40 | n_blocks, rows, held)
                rows, held, size, n_blocks = [], [], 0, n_blocks + 1
    if rows:
        yield _block(task << 40 | n_blocks, rows, held)


def _block(number: int, rows: list[tuple], held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row for a block of documents. `links` has, per document and pair,
    the pair's position in `pairs` and how often it is linked there."""
    pairs, at, documents = np.unique(
        np.concatenate([pair for pair, _ in held]), return_inverse=True, return_counts=True
    )
    times = np.concatenate([times for _, times in held])
    doc_id, n_a, n_b, n_groups, digests = zip(*rows)
    values = {
        "block": pa.array([number], pa.int64()),
        "doc_id": pa.array([doc_id], pa.list_(pa.int64())),
        "n_a": pa.array([n_a], pa.list_(pa.int64())),
        "n_b": pa.array([n_b], pa.list_(pa.int64())),
        "n_groups": pa.array([n_groups], pa.list_(pa.int64())),
        "groups_sha256": pa.array([digests]),
        "n_pairs": pa.array([[len(pair) for pair, _ in held]], pa.list_(pa.int64())),
        "links": pa.array([np.stack([at, times]).astype("<u4").tobytes()], pa.binary()),
        "pairs": pa.array([pairs], pa.list_(pa.int64())),
        "pair_documents": pa.array([documents.astype(np.int32)], pa.list_(pa.int32())),
    }
    return pa.RecordBatch.from_arrays([*values.values()], [*values])


def _weighed_documents(block: pa.Table, looked_up: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of its pairs."""
    count = np.zeros(looked_up.num_rows, np.int64)
    best = np.zeros(looked_up.num_rows, bool)
    count[looked_up["at"].to_numpy()] = looked_up["count"].to_numpy()
    best[looked_up["at"].to_numpy()] = looked_up["best"].to_numpy()
    at, times = np.frombuffer(block["links"][0].as_py(), "<u4").reshape(2, -1).astype(np.int64)
    columns = {name: block[name].combine_chunks().flatten() for name in block.schema.names[1:6]}
    document = np.repeat(np.arange(len(columns["doc_id"])), block["n_pairs"].combine_chunks().flatten())

    def per_document(values: np.ndarray) -> pa.Array:
        sums = np.zeros(len(columns["doc_id"]), np.int64)
        np.add.at(sums, document, values)
        return pa.array(sums)

    columns |= {
        "n_links": per_document(times),
        "n_best": per_document(times * best[at]),
        "count_sum": per_document(times * count[at]),
    }
    return pa.table({name: columns[name] for name in (part.split()[0] for part in ALIGNED.split(", "))})


def aligned_documents(spark, root: str) -> DataFrame:
    """All documents' tokens by two vocabularies, aligned."""
    return align_tokens(
        spark.read.parquet(f"{root}/documents.parquet"),
        vocabulary_path("byte_bpe_50k.tiktoken"),
        vocabulary_path("piece_bpe_32k.model"),
    )
