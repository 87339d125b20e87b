"""dailyvitals: daily wellness analytics as Spark DataFrame operators.

People send one row of day totals per calendar day (steps, sleep, workout,
mood, weight, ...). This package curates those records into one row per
person and day, and builds the staging model, the four marts (daily
summary, habit correlations, workout recommendations, personal records),
the report data sets and the load and quality figures on top of it. Every
operator is keyed by ``user_id`` so the work spreads over a cluster; no
operator collects rows to the driver.

Layout:

- ``functions``: Column expressions (rounding, exact means, dates, bands,
  scores, derived metrics).
- ``sources``: declared schemas, table readers, CSV files, stored
  tables and their batches.
- ``operators``: ``DataFrame -> DataFrame`` transformations.
- ``plans``: end-to-end jobs that read the tables under a folder and run
  the operators.
- ``streaming``: Structured Streaming ingest and maintained views.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
