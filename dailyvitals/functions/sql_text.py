"""The rounding and mean rules of :mod:`dailyvitals.functions.numeric`
written as SQL text, for the equivalent SQL that states what a query
returns. Literals carry an exponent so they are doubles in every dialect.
"""

from __future__ import annotations


def sql_rnd(expr: str, digits: int = 0) -> str:
    scale = f"{10**digits}e0"
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5e0) / {scale} + 0e0)"


def sql_ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0e0))"


def sql_mean(expr: str, over: str = "") -> str:
    """Exact mean of a double with at most four decimals."""
    units = f"CAST(floor(({expr}) * 10000e0 + 0.5e0) AS BIGINT)"
    return (
        f"(CAST(sum({units}) {over} AS DOUBLE) / nullif(CAST(count({expr}) {over} AS DOUBLE) * 10000e0, 0e0))"
    )


def sql_mean_long(expr: str, over: str = "") -> str:
    return f"(CAST(sum({expr}) {over} AS DOUBLE) / nullif(CAST(count({expr}) {over} AS DOUBLE), 0e0))"


def sql_mean_of_means(expr: str) -> str:
    units = f"CAST(floor(({expr}) * 1e9 + 0.5e0) AS BIGINT)"
    return f"(CAST(sum({units}) AS DOUBLE) / nullif(CAST(count({expr}) AS DOUBLE), 0e0) / 1e9)"
