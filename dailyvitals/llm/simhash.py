"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

A 64-bit fingerprint is read as three segments of at most 23 bits. If two
fingerprints differ in at most three bits, at least two of the segments differ
in at most one bit each. The perfect binary Golay code gives every 23-bit word
one nearest codeword, at most three bits away; a word one bit off has that
codeword among those at most four bits away from it, of which there are one or
six. So each fingerprint has one home key per pair of segments (its nearest
codewords) and visits the keys of all codewords near it, and two fingerprints
within reach always meet under a key where one is at home. Pairs that meet are
verified by their bit distance, and only a spanning forest of the links leaves
a task. Keys with many fingerprints at home are split into parts that all
visitors go to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from dailyvitals.llm.components import connected_components, stored
from dailyvitals.llm.vocabulary import small_batches

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints at home under one key and part; more are split over parts.
HOME_BLOCK = 4096
PAIRS_AT_ONCE = 1 << 21

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a text: bit by bit, the majority over the XXH64 of
    its word shingles. Letters A-Z count as lower case; words are separated by
    ASCII white space. No words: 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    span = min(shingle_words, len(words))
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts, ends[span - 1 :].tolist())], "<u8"
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Parity of each 12-bit message, and per 11-bit syndrome the error
    patterns of weight up to four that cause it, lightest first, padded by
    repeating the first."""
    parity = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        parity ^= np.where(parity >> bit & 1, GENERATOR << (bit - 11), 0)
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            errors[int(parity[error >> 11]) ^ (error & 2047)].append(error)
    return parity, np.array([near + near[:1] * (6 - len(near)) for near in errors], np.int64)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Message numbers of the codewords within four bits of each 23-bit word,
    six columns, the nearest first; words with one only repeat it."""
    parity, errors = golay_tables()
    syndromes = parity[words >> 11] ^ (words & 2047)
    return (words[:, None] ^ errors[syndromes]) >> 11


def _keyed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All keys of each fingerprint, those where it is at home marked."""
    for batch in small_batches(batches, 4096):
        prints = batch.column("fingerprint").to_numpy()
        near = [
            near_codewords((prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1))
            for first, width in SEGMENTS
        ]
        for number, (left, right) in enumerate(combinations(near, 2)):
            keys = (number << 24) + (left[:, :, None] << 12) + right[:, None, :]
            fresh = (left != left[:, :1])[:, :, None] | (np.arange(6) == 0)[None, :, None]
            fresh = fresh & ((right != right[:, :1]) | (np.arange(6) == 0))[:, None, :]
            rows, a, b = np.nonzero(fresh)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[rows, a, b].astype(np.int32)),
                    pa.array(prints[rows]),
                    pa.array((a == 0) & (b == 0)),
                ],
                ["key", "fingerprint", "home"],
            )


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest of its component: as many as there
    are nodes at most, connecting the same nodes as the given links."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    labels = np.arange(len(nodes))
    while True:
        low = np.minimum(labels[left], labels[right])
        after = labels.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        np.minimum.at(after, labels[left], low)
        np.minimum.at(after, labels[right], low)
        after = after[after]
        if (after == labels).all():
            moved = labels != np.arange(len(nodes))
            return nodes[moved], nodes[labels[moved]]
        labels = after


def _linked_rows(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among the rows of each key and part. Rows come sorted by key and
    part, those at home first, so only the homes of one part are kept."""
    held_group, held = None, np.empty(0, np.int64)
    for batch in batches:
        groups = (batch.column("key").to_numpy().astype(np.int64) << 32) + batch.column("part").to_numpy()
        prints = batch.column("fingerprint").to_numpy()
        home = batch.column("home").to_numpy(zero_copy_only=False)
        if held_group is not None and len(groups) and groups[0] == held_group:
            groups = np.concatenate([np.full(len(held), held_group), groups])
            prints = np.concatenate([held, prints])
            home = np.concatenate([np.ones(len(held), bool), home])
        if not len(groups):
            continue
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        number = np.cumsum(np.r_[False, groups[1:] != groups[:-1]])
        homes = np.add.reduceat(home.astype(np.int64), starts)
        held_group = groups[-1]
        held = prints[starts[-1] : starts[-1] + homes[-1]]
        each = homes[number]  # partners of each row
        total = np.cumsum(each)
        at = 0
        while at < len(prints):
            upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE)))
            count = each[at:upto]
            row = np.repeat(np.arange(at, upto), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            a, b = prints[row], prints[starts[number[row]] + within]
            close = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits) & (a != b)
            if close.any():
                a, b = spanning_forest(a[close], b[close])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            at = upto


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct `fingerprint` values (long)
    with at most `max_bits` (up to 3) differing bits, directly or by way of
    others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the code finds fingerprints with at most 3 differing bits")
    keyed = prints.mapInArrow(_keyed_rows, "key int, fingerprint long, home boolean")
    crowded = (
        keyed.where("home").groupBy("key").count().where(F.col("count") > HOME_BLOCK)
        .select("key", F.ceil(F.col("count") / HOME_BLOCK).cast("int").alias("parts"))
    )
    split = keyed.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    parted = split.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "key", "part", "fingerprint", (F.col("home") & (F.col("part") == own)).alias("home")
    )
    return (
        parted.repartition("key", "part")
        .sortWithinPartitions("key", "part", F.desc("home"))
        .mapInArrow(lambda batches: _linked_rows(batches, max_bits), "a long, b long")
    )


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        prints = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
            ["doc_id", "fingerprint"],
        )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hex digits) and `component_id`, the smallest
    document id reachable over fingerprints at most `max_bits` apart.

    Every input row gives one row. Null and empty texts have fingerprint 0 and
    are linked like any other. A null id never names a component unless all
    ids of it are null. Other columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    prints = stored(
        texts.mapInArrow(
            lambda batches: _fingerprint_rows(batches, shingle_words), "doc_id long, fingerprint long"
        ),
        "fingerprints",
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    # The component of each distinct fingerprint, named by its smallest document.
    labelled = distinct.join(
        linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    members = labelled.join(names, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
