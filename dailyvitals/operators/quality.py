"""Validation and provenance reports beside the curated load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyvitals.functions.calendar import utc_date, weekday_name
from dailyvitals.operators.curate import is_valid, valid_records, with_metric_date
from dailyvitals.operators.lookup import join_lookup

# Rules of the data quality report, in report order.
QUALITY_RULES = [
    "missing_user", "bad_date", "weekday_mismatch", "zero_steps", "negative_steps",
    "negative_workout", "sleep_over_24", "mood_out_of_range", "energy_out_of_range",
    "unknown_workout_type", "workout_type_missing", "repeated_delivery",
]


def _with_alias_flag(records: DataFrame, workout_kinds: DataFrame) -> DataFrame:
    """Add ``_spelling`` (workout_type trimmed of spaces) and ``_known``
    (the spelling is a workout_kinds alias)."""
    aliases = workout_kinds.select(F.col("alias").alias("_alias")).distinct()
    spelled = records.withColumn("_spelling", F.trim(F.col("workout_type")))
    joined = join_lookup(spelled, aliases, on=F.col("_spelling") == F.col("_alias"))
    return joined.withColumn("_known", F.col("_alias").isNotNull()).drop("_alias")


def data_quality_report(day_logs: DataFrame, workout_kinds: DataFrame) -> DataFrame:
    """Distinct records breaking each rule, plus repeated deliveries.

    The rules are evaluated on every delivered row before any shuffle and
    packed into one integer bitmask; copies share a log_id and are
    byte-identical, so one row per log_id (mask, number of copies) is all
    that crosses the shuffle. The bits are then summed in one aggregate
    and turned into one row per rule.
    """
    checked = _with_alias_flag(with_metric_date(day_logs), workout_kinds)
    has_date = F.col("metric_date").isNotNull()
    spelling = F.col("_spelling")
    flags = {
        "missing_user": F.col("user_id").isNull(),
        "bad_date": ~has_date,
        "weekday_mismatch": has_date & (
            F.col("day_of_week").isNull() | (F.col("day_of_week") != weekday_name(F.col("metric_date")))
        ),
        "zero_steps": F.col("steps") == 0,
        "negative_steps": F.col("steps") < 0,
        "negative_workout": F.col("workout_minutes") < 0,
        "sleep_over_24": F.col("sleep_hours") > 24,
        "mood_out_of_range": (F.col("mood_score") < 1) | (F.col("mood_score") > 10),
        "energy_out_of_range": (F.col("energy_level") < 1) | (F.col("energy_level") > 10),
        "unknown_workout_type": spelling.isNotNull() & (spelling != "") & ~F.col("_known"),
        "workout_type_missing": (F.col("workout_minutes") > 0) & (
            F.col("workout_type").isNull() | (spelling == "")
        ),
    }
    names = list(flags)
    mask = sum(
        F.when(F.coalesce(cond, F.lit(False)), F.lit(1 << i)).otherwise(F.lit(0))
        for i, cond in enumerate(flags.values())
    )
    per_record = checked.select("log_id", mask.cast("int").alias("_mask")).groupBy("log_id").agg(
        F.max("_mask").alias("_mask"), F.count(F.lit(1)).alias("_copies")
    )
    counts = per_record.agg(
        *[F.count_if((F.col("_mask").bitwiseAND(F.lit(1 << i))) != 0).alias(n) for i, n in enumerate(names)],
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated_delivery"),
    )
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("records")) for n in QUALITY_RULES])
    return counts.select(F.inline(rows))


def day_versions(day_logs: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Per person and day: versions, first and last arrival, arrival lag,
    and steps of the first and of the winning version."""
    order = F.struct(F.col("received_at"), F.col("log_id"))
    per_day = valid_records(day_logs).groupBy("user_id", "metric_date").agg(
        F.count_distinct("log_id").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("steps", order).alias("steps_first"),
        F.max_by("steps", order).alias("steps_last"),
    )
    return per_day.select(
        "user_id",
        "metric_date",
        "versions",
        "first_received_at",
        "last_received_at",
        F.datediff(utc_date(F.col("first_received_at"), session_time_zone), F.col("metric_date"))
        .cast("int").alias("first_lag_days"),
        "steps_first",
        "steps_last",
    )


def late_arrival_profile(versions: DataFrame) -> DataFrame:
    return versions.groupBy("first_lag_days").agg(
        F.count(F.lit(1)).alias("days"), F.count_distinct("user_id").alias("users")
    )


def _days_per_user(curated: DataFrame) -> DataFrame:
    return curated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("metric_date").alias("first_date"),
        F.max("metric_date").alias("last_date"),
    )


def member_activity(members: DataFrame, curated: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Every account, including those that never logged (left join on the
    per-person summary, both sides one row per person)."""
    per_user = _days_per_user(curated)
    return members.join(per_user, "user_id", "left").select(
        "user_id",
        "display_name",
        utc_date(F.col("signup_at"), session_time_zone).alias("signup_date"),
        F.col("closed_at").isNotNull().alias("is_closed"),
        F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days_logged"),
        "first_date",
        "last_date",
    )


def orphan_users(curated: DataFrame, members: DataFrame) -> DataFrame:
    """People with curated days but no account row (anti join)."""
    return _days_per_user(curated).join(members.select("user_id"), "user_id", "left_anti")


def unmapped_workout_types(day_logs: DataFrame, workout_kinds: DataFrame) -> DataFrame:
    """Spellings with no canonical kind, over all records, valid or not."""
    spelled = _with_alias_flag(day_logs.select("log_id", "user_id", "workout_type"), workout_kinds)
    unknown = spelled.where(F.col("_spelling").isNotNull() & (F.col("_spelling") != "") & ~F.col("_known"))
    return unknown.groupBy(F.col("_spelling").alias("spelling")).agg(
        F.count_distinct("log_id").alias("records"), F.count_distinct("user_id").alias("users")
    )


def workout_type_mix(staged: DataFrame) -> DataFrame:
    from dailyvitals.functions.numeric import mean_long

    return staged.where(F.col("workout_completed") == 1).groupBy("user_id", "workout_type").agg(
        F.count(F.lit(1)).alias("workout_days"),
        F.sum("workout_minutes").alias("total_minutes"),
        mean_long(F.col("workout_minutes")).alias("avg_minutes"),
        F.sum("calories_burned").alias("total_calories"),
    )


def record_deliveries(day_logs: DataFrame) -> DataFrame:
    """One row per upload and record: how many copies came (they collapse
    map-side) and whether the load rejects it."""
    return with_metric_date(day_logs.select("upload_id", "log_id", "user_id", "date")).groupBy(
        "upload_id", "log_id"
    ).agg(F.count(F.lit(1)).alias("copies"), F.first(~is_valid()).alias("rejected"))


def count_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per upload: records received, repeated and rejected."""
    return deliveries.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows_received"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_deliveries"),
        F.count_if("rejected").alias("rows_rejected"),
    )


def reconcile_counts(uploads: DataFrame, counts: DataFrame) -> DataFrame:
    """Every sync session with the counts of what it delivered, zeros if none,
    and whether it declared another number of records."""
    joined = uploads.select("upload_id", "user_id", "status", "rows_sent").join(counts, "upload_id", "left")
    received = F.coalesce(F.col("rows_received"), F.lit(0)).cast("long")
    return joined.select(
        "upload_id",
        "user_id",
        "status",
        "rows_sent",
        received.alias("rows_received"),
        F.coalesce(F.col("repeated_deliveries"), F.lit(0)).cast("long").alias("repeated_deliveries"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
        (F.col("rows_sent") != received).alias("mismatch"),
    )


def reconcile_uploads(uploads: DataFrame, day_logs: DataFrame) -> DataFrame:
    """Per sync session: records declared, arrived, repeated and rejected."""
    return reconcile_counts(uploads, count_deliveries(record_deliveries(day_logs)))


def _quality_sql():
    from dailyvitals.functions.sql_text import sql_mean_long
    from dailyvitals.operators.staging import STAGED_DAYS_CTES

    rules = """
per_record AS (SELECT DISTINCT * FROM checked),
flags AS (
  SELECT p.*, trim(p.workout_type, ' ') AS spelling,
         trim(p.workout_type, ' ') IN (SELECT alias FROM workout_kinds) AS known
  FROM per_record p
)"""
    return {
        "data_quality_report": f"""
WITH {STAGED_DAYS_CTES}, {rules},
counts AS (
  SELECT
    count(*) FILTER (WHERE user_id IS NULL) AS missing_user,
    count(*) FILTER (WHERE metric_date IS NULL) AS bad_date,
    count(*) FILTER (WHERE metric_date IS NOT NULL AND (day_of_week IS NULL OR day_of_week <> dayname(metric_date)))
      AS weekday_mismatch,
    count(*) FILTER (WHERE steps = 0) AS zero_steps,
    count(*) FILTER (WHERE steps < 0) AS negative_steps,
    count(*) FILTER (WHERE workout_minutes < 0) AS negative_workout,
    count(*) FILTER (WHERE sleep_hours > 24) AS sleep_over_24,
    count(*) FILTER (WHERE mood_score < 1 OR mood_score > 10) AS mood_out_of_range,
    count(*) FILTER (WHERE energy_level < 1 OR energy_level > 10) AS energy_out_of_range,
    count(*) FILTER (WHERE spelling IS NOT NULL AND spelling <> '' AND NOT known) AS unknown_workout_type,
    count(*) FILTER (WHERE workout_minutes > 0 AND (workout_type IS NULL OR spelling = '')) AS workout_type_missing,
    (SELECT count(*) - count(DISTINCT log_id) FROM day_logs) AS repeated_delivery
  FROM flags
)
SELECT rule, CAST(records AS BIGINT) AS records FROM counts
UNPIVOT (records FOR rule IN (missing_user, bad_date, weekday_mismatch, zero_steps, negative_steps,
  negative_workout, sleep_over_24, mood_out_of_range, energy_out_of_range, unknown_workout_type,
  workout_type_missing, repeated_delivery))
""",
        "day_versions": f"""
WITH {STAGED_DAYS_CTES}
SELECT user_id, metric_date, count(DISTINCT log_id) AS versions, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       CAST(date_diff('day', metric_date, CAST(timezone('UTC', min(received_at)) AS DATE)) AS INTEGER)
         AS first_lag_days,
       arg_min_null(steps, struct_pack(r := received_at, l := log_id)) AS steps_first,
       arg_max_null(steps, struct_pack(r := received_at, l := log_id)) AS steps_last
FROM valid GROUP BY user_id, metric_date
""",
        "member_activity": f"""
WITH {STAGED_DAYS_CTES},
per_user AS (SELECT user_id, count(*) AS days, min(metric_date) AS first_date, max(metric_date) AS last_date
             FROM curated GROUP BY user_id)
SELECT m.user_id, m.display_name, CAST(timezone('UTC', m.signup_at) AS DATE) AS signup_date,
       m.closed_at IS NOT NULL AS is_closed, CAST(coalesce(p.days, 0) AS BIGINT) AS days_logged,
       p.first_date, p.last_date
FROM members m LEFT JOIN per_user p USING (user_id)
""",
        "orphan_users": f"""
WITH {STAGED_DAYS_CTES}
SELECT user_id, count(*) AS days, min(metric_date) AS first_date, max(metric_date) AS last_date
FROM curated WHERE user_id NOT IN (SELECT user_id FROM members) GROUP BY user_id
""",
        "unmapped_workout_types": """
SELECT trim(workout_type, ' ') AS spelling, count(DISTINCT log_id) AS records, count(DISTINCT user_id) AS users
FROM day_logs
WHERE trim(workout_type, ' ') <> '' AND trim(workout_type, ' ') NOT IN (SELECT alias FROM workout_kinds)
GROUP BY 1
""",
        "workout_type_mix": f"""
WITH {STAGED_DAYS_CTES}
SELECT user_id, workout_type, count(*) AS workout_days, CAST(sum(workout_minutes) AS BIGINT) AS total_minutes,
       {sql_mean_long('workout_minutes')} AS avg_minutes, CAST(sum(calories_burned) AS BIGINT) AS total_calories
FROM staged WHERE workout_completed = 1 GROUP BY ALL
""",
        "reconcile_uploads": f"""
WITH {STAGED_DAYS_CTES},
per_upload AS (
  SELECT upload_id, count(DISTINCT log_id) AS received, count(*) AS delivered,
         count(DISTINCT CASE WHEN user_id IS NULL OR metric_date IS NULL THEN log_id END) AS rejected
  FROM checked GROUP BY upload_id
)
SELECT u.upload_id, u.user_id, u.status, u.rows_sent, CAST(coalesce(p.received, 0) AS BIGINT) AS rows_received,
       CAST(coalesce(p.delivered - p.received, 0) AS BIGINT) AS repeated_deliveries,
       CAST(coalesce(p.rejected, 0) AS BIGINT) AS rows_rejected,
       u.rows_sent <> coalesce(p.received, 0) AS mismatch
FROM uploads u LEFT JOIN per_upload p USING (upload_id)
""",
    }


# Equivalent SQL of the quality reports, keyed by query name.
QUALITY_SQL = _quality_sql()
QUALITY_SQL["late_arrival_profile"] = (
    "SELECT first_lag_days, count(*) AS days, count(DISTINCT user_id) AS users FROM ("
    + QUALITY_SQL["day_versions"]
    + ") GROUP BY first_lag_days"
)
