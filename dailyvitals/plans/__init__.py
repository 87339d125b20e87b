"""End-to-end jobs over the tables stored under one folder.

Each job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``
folders, reads the tables with their declared schemas and returns a lazy
DataFrame. Jobs with a reporting date take ``as_of``; when it is omitted
they use the latest day in the data, so that a snapshot of old data still
has a meaningful look-back window.
"""
