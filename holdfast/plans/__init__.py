"""End-to-end batch jobs.

Each job takes ``(spark, data_dir)``, reads its tables from ``<data_dir>/<name>.parquet`` and
returns its result. Jobs that also write data do so under ``output``, which defaults to a new
directory in the cluster's shared working directory.
"""
