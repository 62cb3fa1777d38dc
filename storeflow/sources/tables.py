"""Reading the ERP, POS staging and upload tables.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reads are
lazy: callers select columns and filter, and Catalyst pushes both into the
Parquet scan (``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).stock_card``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def erp_table_scan(table: DataFrame, columns: Sequence[str], date_col: str | None = None,
                   from_date: str | _dt.date | None = None, to_date: str | _dt.date | None = None,
                   key_col: str | None = None, keys: Sequence | None = None) -> DataFrame:
    """Projection and filter of a ledger or document table.

    ``from_date``/``to_date`` are inclusive calendar dates of ``date_col``;
    they are written as a half-open timestamp range so that Parquet can skip
    row groups on min/max statistics. ``keys`` restricts ``key_col`` to a list.
    """
    cond = F.lit(True)
    if date_col is not None and from_date is not None:
        cond = cond & (F.col(date_col) >= F.lit(str(from_date)).cast("date").cast("timestamp_ntz"))
    if date_col is not None and to_date is not None:
        upper = F.date_add(F.lit(str(to_date)).cast("date"), 1).cast("timestamp_ntz")
        cond = cond & (F.col(date_col) < upper)
    if key_col is not None and keys is not None:
        cond = cond & F.col(key_col).isin(list(keys))
    return table.filter(cond).select(*columns)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read an ERP table straight from its database.

    With ``partition_column`` (a numeric id or date column) and its bounds
    the read is split into ``num_partitions`` range queries that executors
    run in parallel; without it the whole table comes through one
    connection. Prefer landing large tables as Parquet and using
    ``read_table``.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=properties)
