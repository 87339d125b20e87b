"""Jobs that publish the models and the report's data sets under their names.

Every table is written once to the store and later tables are computed from
the stored ones. All tables of a run become current in one commit, so a
failure at any step leaves what was published before readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyvitals.operators import correlations, csv_import, quality, records, reports, weekly
from dailyvitals.operators.curate import rejected_records
from dailyvitals.operators.daily import daily_health_summary
from dailyvitals.operators.recommendations import recommendation_table, workout_recommendations
from dailyvitals.operators.report_pages import member_report_pages as report_pages
from dailyvitals.operators.staging import stage_metrics
from dailyvitals.plans import inputs
from dailyvitals.plans.stored import Run, row_counts
from dailyvitals.session import new_run_folder
from dailyvitals.sources.catalog import name_tables, read_model
from dailyvitals.sources.tables import read_table
from dailyvitals.sources.versioned import VersionedStore

# Names under which the staging model and the marts are published.
MODEL_NAMES = [
    "stg_health_metrics", "daily_health_summary", "health_correlations",
    "workout_recommendations", "personal_records",
]
EXTRACT_NAMES = [
    "today_snapshot", "steps_trend", "sleep_mood_trend", "weight_trend", "score_trend",
    "health_correlations", "record_progress", "week_summary", "recommendation_table",
]


def _as_of_date(spark: SparkSession, root: str, as_of) -> Column:
    """The reporting date as a literal, so every output of a run uses the
    same day."""
    value = spark.range(1).select(inputs.resolve_as_of(spark, root, as_of).alias("d")).first().d
    return F.lit(value).cast("date")


def _write_models(run: Run, curated: DataFrame, as_of: Column) -> None:
    staged = run.write("stg_health_metrics", stage_metrics(curated))
    run.write_together({
        "daily_health_summary": daily_health_summary(staged),
        "health_correlations": correlations.health_correlations(weekly.weekly_aggregates(staged)),
        "workout_recommendations": workout_recommendations(staged, as_of),
        "personal_records": records.personal_records(staged),
    })


def _write_extracts(run: Run, as_of: Column) -> None:
    """The report's data sets, cut from the models of the same run. The habit
    table is the model of that name."""
    staged, daily = run.tables["stg_health_metrics"], run.tables["daily_health_summary"]
    run.write_together({
        "today_snapshot": reports.today_snapshot(daily),
        "steps_trend": reports.steps_trend(daily, as_of),
        "sleep_mood_trend": reports.sleep_mood_trend(staged, as_of),
        "weight_trend": reports.weight_trend(daily, as_of),
        "score_trend": reports.score_trend(daily, as_of),
        "record_progress": reports.record_progress(run.tables["personal_records"]),
        "week_summary": reports.week_summary(staged, as_of),
        "recommendation_table": recommendation_table(run.tables["workout_recommendations"]),
    })


def _publish(run: Run) -> None:
    run.commit()
    name_tables(run.store, list(run.tables))


def publish_models(spark: SparkSession, root: str, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Store the curated days, staging and the four marts, and name them in
    the catalog in place of earlier ones; returns the models' row counts."""
    run = Run(VersionedStore(spark, store_dir or new_run_folder(spark, "models")))
    curated = run.write("curated_days", inputs.curated(spark, root))
    _write_models(run, curated, _as_of_date(spark, root, as_of))
    _publish(run)
    return row_counts({name: run.tables[name] for name in MODEL_NAMES}, "model")


def dashboard_extracts(spark: SparkSession, root: str, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Publish the models and the nine report extracts cut from them;
    returns the extracts' row counts."""
    run = Run(VersionedStore(spark, store_dir or new_run_folder(spark, "extracts")))
    date = _as_of_date(spark, root, as_of)
    _write_models(run, run.write("curated_days", inputs.curated(spark, root)), date)
    _write_extracts(run, date)
    _publish(run)
    return row_counts({name: run.tables[name] for name in EXTRACT_NAMES}, "extract")


def member_report_pages(spark: SparkSession, root: str, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Publish the models, then build every person's report page in a new
    session that knows them by name only."""
    publish_models(spark, root, as_of, store_dir)
    page_session = spark.newSession()
    return report_pages(*[
        read_model(page_session, name)
        for name in ["daily_health_summary", "personal_records", "workout_recommendations", "health_correlations"]
    ])


def nightly_refresh(spark: SparkSession, root: str, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Load, validate, import, merge, reconcile, publish and extract; returns
    the row count of every table. A rerun with the same inputs publishes
    identical tables."""
    run = Run(VersionedStore(spark, store_dir or new_run_folder(spark, "nightly")))
    logs = inputs.day_logs(spark, root)
    exports = read_table(spark, root, "csv_exports")
    date = _as_of_date(spark, root, as_of)
    run.write_together({
        "ingest_day_logs": inputs.curated(spark, root),
        "quarantine_day_logs": rejected_records(logs),
    })
    run.write_together({
        "import_csv_exports": csv_import.import_csv_exports(exports, inputs.workout_kinds(spark, root)),
        "quarantine_csv_exports": csv_import.quarantine_csv_exports(exports),
    })
    curated, imported = run.tables["ingest_day_logs"], run.tables["import_csv_exports"]
    run.write_together({
        "reconcile_uploads": quality.reconcile_uploads(read_table(spark, root, "uploads"), logs),
        "merge_csv_imports": csv_import.merge_csv_imports(curated, imported),
    })
    _write_models(run, run.tables["merge_csv_imports"], date)
    _write_extracts(run, date)
    _publish(run)
    # The report names the staging step; the table keeps its published name.
    reported = {"stg_health_metrics": "stage_metrics"}
    return row_counts({reported.get(name, name): table for name, table in run.tables.items()}, "name")
