"""Ingestion of CSV files uploaded by branches, with varying headers and data quality issues.

An upload is a row with ``file_id``, ``feed``, ``file_name``, ``received_at`` and the file contents in
``csv_text``. Spark's CSV reader is unsuitable because it applies one header to all files and does not track
line numbers, so files are split into lines and fields with Spark's string functions.
"""
