"""Removal of everything that closed accounts have sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_closed_accounts(
    members: DataFrame, uploads: DataFrame, day_logs: DataFrame, csv_exports: DataFrame
) -> dict[str, DataFrame]:
    """The four tables without the rows of accounts that have a closing time.

    Records that name no person belong to the account whose sync delivered
    them. Everything else stays as it is, people without an account included.
    """
    closed = members.where(F.col("closed_at").isNotNull()).select("user_id")
    closed_uploads = uploads.join(closed, "user_id", "left_semi").select("upload_id")
    named = day_logs.where(F.col("user_id").isNotNull()).join(closed, "user_id", "left_anti")
    unnamed = day_logs.where(F.col("user_id").isNull()).join(closed_uploads, "upload_id", "left_anti")
    return {
        "members": members.where(F.col("closed_at").isNull()),
        "uploads": uploads.join(closed, "user_id", "left_anti").select(*uploads.columns),
        "day_logs": named.select(*day_logs.columns).unionByName(unnamed.select(*day_logs.columns)),
        "csv_exports": csv_exports.join(closed, "user_id", "left_anti").select(*csv_exports.columns),
    }
