"""The shop's reporting, ingest and analysis jobs.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one ``<table>.parquet`` per table) and returns a DataFrame. Jobs that
keep a table also write it, under the folder chosen by ``tidemark.session``.
"""
