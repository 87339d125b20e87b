"""Nearest vectors by inner product, through collision counting.

Vectors are turned so that every coordinate is a hash: a query and a vector
collide in it if their values lie within a window centred on the query. Each
block of vectors keeps every coordinate as one sorted array, so a window is a
range of it. Windows start at a fixed multiple of the coordinate's spread and
widen together (virtual rehashing) until enough vectors collide in seven of
eight coordinates; only those are verified, by their exact inner product.
A block holds vectors of similar norm. An extra coordinate makes their norms
equal, so that the largest inner product is the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

NEAREST = 20
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
COLLIDING_SHARE = 0.875
FIRST_WINDOW = 1.9
WIDENING = 1.15
# Vectors to verify per query and block: this share, and this many per result.
VERIFIED_SHARE = 0.1
VERIFIED_PER_RESULT = 10

# Norms of a block differ by a factor of at most two to this power.
NORM_STEP = 0.25

FOUND = "query_id long, vec_id long, score double"


class Block:
    """Sorted coordinates of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.turn = _turn(vectors.shape[1] + 1)
        # Scaled first, so that no square overflows.
        scaled = vectors / np.abs(vectors).max()
        squares = (scaled**2).sum(axis=1)
        self.norm = np.sqrt(squares.max())
        short = np.sqrt(squares.max() - squares)
        turned = np.column_stack([scaled, short]) @ self.turn
        self.order = np.ascontiguousarray(turned.argsort(axis=0, kind="stable").T)
        self.values = np.ascontiguousarray(np.sort(turned, axis=0).T)
        self.spread = np.maximum(turned.std(axis=0), 1e-6 * self.norm)

    def colliding(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """At least `wanted` vectors of the block, if it has as many, that
        collide with the query in enough coordinates."""
        size, hashes = len(self.ids), len(self.values)
        query = query / np.abs(query).max()
        centre = np.append(query, 0.0) * (self.norm / np.sqrt((query**2).sum())) @ self.turn
        least = int(np.ceil(COLLIDING_SHARE * hashes))
        # Counted down from all: wide windows leave little outside.
        counts = np.full(size, hashes, np.int32)
        low, high = np.zeros(hashes, np.int64), np.full(hashes, size)
        width = FIRST_WINDOW * self.spread
        for at in range(hashes):
            low[at], high[at] = self.values[at].searchsorted((centre[at] - width[at], centre[at] + width[at]))
            counts[self.order[at, : low[at]]] -= 1
            counts[self.order[at, high[at] :]] -= 1
        while np.count_nonzero(counts >= least) < min(wanted, size):
            width = width * WIDENING
            for at in range(hashes):
                a, b = self.values[at].searchsorted((centre[at] - width[at], centre[at] + width[at]))
                counts[self.order[at, a : low[at]]] += 1
                counts[self.order[at, high[at] : b]] += 1
                low[at], high[at] = min(a, low[at]), max(b, high[at])
        return np.flatnonzero(counts >= least)

    def nearest(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest vectors found, ties to the
        smaller id, without those of the query's own id."""
        own = int(np.count_nonzero(self.ids == query_id))
        wanted = max(VERIFIED_PER_RESULT * count, int(VERIFIED_SHARE * len(self.ids))) + own
        found = self.colliding(query, wanted)
        found = found[self.ids[found] != query_id]
        scores = np.einsum("ij,j->i", self.vectors[found], query)
        best = np.lexsort((self.ids[found], -scores))[:count]
        return self.ids[found][best], scores[best]


def _turn(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ids = table.column("id").to_numpy()
    return ids, vectors.flatten().to_numpy().reshape(len(ids), -1)


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = NEAREST,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each row of `queries`, the `count` nearest rows of `vectors` found:
    `query_id`, `rank` (from 1), `vec_id` and `score`, the inner product.

    Rows without an id, and vectors that are null, zero, hold a null or
    non-finite number or have another number of components than most of
    `vectors` (the greater on a tie), take no part. A query never finds rows of
    its own id. Repeated rows of an id count as one. Blocks of vectors of
    similar norm meet blocks of queries; each pair of blocks is one task of
    bounded size.
    """
    vectors, queries = (_usable(frame, id_column, vector_column) for frame in (vectors, queries))
    sizes = vectors.groupBy(F.size("vector").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    components = usual["size"] if usual else 0
    vectors, queries = (frame.where(F.size("vector") == components) for frame in (vectors, queries))
    vectors = vectors.withColumn("norms", _norm_class("vector"))
    # One row per class of norms, however many vectors there are.
    classes = (
        vectors.groupBy("norms").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("own_blocks"))
        .withColumn("until", F.sum("own_blocks").over(Window.orderBy("norms")).cast("int"))
    )
    blocks = classes.agg(F.max("until")).first()[0] or 1
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def part(count):
        return F.pmod(F.xxhash64("id"), count).cast("int")

    in_blocks = vectors.join(classes, "norms").select(
        "id", "vector", (F.col("until") - 1 - part(F.col("own_blocks"))).alias("block"), every(query_blocks).alias("query_block")
    )
    asked = queries.select("id", "vector", every(blocks).alias("block"), part(F.lit(query_blocks)).alias("query_block"))
    found = in_blocks.groupBy("block", "query_block").cogroup(
        asked.groupBy("block", "query_block")
    ).applyInArrow(lambda block, asked: _search(block, asked, count), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _norm_class(column: str):
    """Classes of norms by their logarithm, for numbers of any size."""
    largest = F.array_max(F.transform(column, F.abs))
    squares = F.aggregate(F.transform(column, lambda x: x / largest), F.lit(0.0), lambda total, x: total + x * x)
    return F.round((F.log2(largest) + F.log2(squares) / 2) / NORM_STEP).cast("int")


def _usable(frame: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(vector_column).cast("array<double>")
    plain = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        frame.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(plain & F.exists("vector", lambda x: x != 0))
        .dropDuplicates(["id"])
    )


def _search(block: pa.Table, asked: pa.Table, count: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not block.num_rows or not asked.num_rows:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
    index = Block(*_matrix(block))
    results = [(query_id, *index.nearest(query_id, query, count)) for query_id, query in zip(*_matrix(asked))]
    return pa.table(
        [
            pa.array(np.concatenate([np.full(len(ids), query_id) for query_id, ids, _ in results])),
            pa.array(np.concatenate([ids for _, ids, _ in results])),
            pa.array(np.concatenate([scores for _, _, scores in results])),
        ],
        names,
    )


def nearest_embeddings(spark, root: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, among all others."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
