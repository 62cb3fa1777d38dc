"""Complete jobs over one folder of tables.

Each public function takes ``(spark, tables_dir, **params)`` and returns the
job's result DataFrame; jobs with side outputs (documents, reports, rejects,
outbox requests) write them under ``output_dir`` (default: a folder in the
session's shared checkpoint directory) before returning.
"""
