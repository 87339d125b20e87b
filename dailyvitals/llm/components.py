"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dailyvitals.session import new_run_folder


def stored(frame: DataFrame, kind: str) -> DataFrame:
    """`frame` written to a fresh table under `spark.checkpoint.dir` and read
    again, which cuts its lineage and survives lost executors."""
    folder = new_run_folder(frame.sparkSession, kind)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable over `links`
    (`a`, `b`, both long), for every node with a link to another one.

    Each round links every node's larger neighbours to the smallest of its
    neighbourhood and then every node to its smallest neighbour; rounds end
    when nothing changes, after about the logarithm of the longest chain.
    Rows with a null or a link to itself say nothing and are ignored.
    """
    edges = stored(_downward(links), "links")
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node move to the smallest node around it."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
    # A node without smaller neighbours is itself the smallest around it.
    return edges.join(smallest, edges["b"] == smallest["node"], "left").select(
        "a", F.coalesce("low", "b").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smallest.select("a", F.col("low").alias("b")).unionByName(moved).distinct()
