"""storeflow: retail back-office data jobs on Apache Spark.

The package turns point-of-sale landings, ERP masters, stock ledgers and
uploaded spreadsheets into posted documents, stock reports, import results
and attendance pay, for every store, day and file at once.

Layout:

* ``functions`` - column expressions shared by the jobs (name keys, time and
  date parsing, document number formats).
* ``sources`` - table reads, landed JSON pages, workbook decoding and the
  sinks that write documents, reports and outbox requests.
* ``operators`` - DataFrame-in, DataFrame-out building blocks grouped by
  business area.
* ``plans`` - complete jobs over a folder of tables, ``fn(spark, tables_dir)``.
* ``streaming`` - the ingest and posting jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
