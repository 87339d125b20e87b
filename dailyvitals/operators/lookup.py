"""Joins against small reference tables and key sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_lookup(df: DataFrame, lookup: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Join ``df`` with a reference table.

    Spark broadcasts the reference side when its measured size is below the
    session's threshold; a larger one goes through a shuffle join, where
    adaptive execution splits skewed partitions.
    """
    return df.join(lookup, on=on, how=how)


def restrict_to_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` value is among ``keys[column]``."""
    return df.join(keys.select(column).distinct(), column, "left_semi")
