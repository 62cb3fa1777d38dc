"""Document numbers and surrogate ids.

Numbers are ``prefix + period + counter``; counters restart each period and
continue from the highest number already in the ERP. Only document heads are
numbered (one window per period over heads, never over lines); lines get the
head's number by a join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.config import SCHEMES, NumberScheme
from storeflow.functions.numbering import (
    format_number, number_pattern, parse_counter, parse_period, period_of,
)


# Python equivalents of the period formats of the numbering schemes.
_PY_FORMATS = {"yyMMdd": "%y%m%d", "yyMM": "%y%m", "yyyyMM": "%Y%m"}


def last_document_number(erp_docs: DataFrame, schemes: Iterable[str] = tuple(SCHEMES)) -> DataFrame:
    """Highest existing number and counter per scheme and period.

    A number belongs to a scheme only when it is exactly the prefix, the
    period digits and the counter digits; hand-keyed variants (suffixes,
    lower case) are ignored. One scan of ``trans_num`` classifies every
    number, then one aggregation keeps the top counter per (scheme, period).
    """
    chosen = [SCHEMES[s] for s in schemes]
    scheme_col = F.lit(None).cast("string")
    period_col = F.lit(None).cast("string")
    counter_col = F.lit(None).cast("long")
    num = F.col("trans_num")
    for sc in reversed(chosen):
        hit = num.rlike(number_pattern(sc))
        scheme_col = F.when(hit, F.lit(sc.name)).otherwise(scheme_col)
        period_col = F.when(hit, parse_period(num, sc)).otherwise(period_col)
        counter_col = F.when(hit, parse_counter(num, sc)).otherwise(counter_col)
    nums = (erp_docs.select("trans_num")
            .select(scheme_col.alias("scheme"), period_col.alias("period"),
                    counter_col.alias("counter"), num.alias("number"))
            .filter(F.col("scheme").isNotNull()))
    return nums.groupBy("scheme", "period").agg(
        F.max_by("number", "counter").alias("last_number"),
        F.max("counter").alias("last_counter"))


def assign_numbers(heads: DataFrame, last_numbers: DataFrame, scheme: str | NumberScheme,
                   date_col: str | Column, order_by: Sequence[str | Column],
                   out_col: str) -> DataFrame:
    """Give each head a gap-free number of ``scheme`` for the period of
    ``date_col``, consecutive in ``order_by`` order within the period and
    continuing from ``last_numbers`` (0 when the period has none).
    ``date_col`` is a column, or a fixed date (a run date) for documents
    numbered by the run rather than by their own date.

    The window is partitioned by period over heads only (store-days, files),
    so its largest group is one period's documents, not its lines.
    """
    sc = SCHEMES[scheme] if isinstance(scheme, str) else scheme
    w = Window.partitionBy("_period").orderBy(*order_by)
    if isinstance(date_col, (_dt.date, str)) and not (isinstance(date_col, str) and date_col in heads.columns):
        # One fixed period (a run date): its last counter is a scalar.
        period = _dt.date.fromisoformat(str(date_col)).strftime(_PY_FORMATS[sc.period_format])
        base = (last_numbers.filter((F.col("scheme") == sc.name) & (F.col("period") == period))
                .agg(F.max("last_counter")).scalar())
        h = heads.withColumn("_period", F.lit(period)).withColumn("_base", base)
    else:
        dcol = F.col(date_col) if isinstance(date_col, str) else date_col
        h = heads.withColumn("_period", period_of(dcol, sc))
        lookup = (last_numbers.filter(F.col("scheme") == sc.name)
                  .select(F.col("period").alias("_period"), F.col("last_counter").alias("_base")))
        h = h.join(lookup, "_period", "left")
    return (h.withColumn("_counter", F.coalesce("_base", F.lit(0)) + F.row_number().over(w))
            .withColumn(out_col, format_number(F.col("_period"), F.col("_counter"), sc))
            .drop("_period", "_base", "_counter"))


def surrogate_ids(rows: DataFrame, current_max: Column, group_cols: Sequence[str],
                  order_cols: Sequence[str], out_col: str = "line_id") -> DataFrame:
    """Ids ``current_max + 1 .. current_max + n`` for ``n`` new rows, with the
    rows of one group (a store-day) consecutive.

    Group sizes are counted per group, a running sum over the groups (heads,
    not lines) gives each group's offset, and a row number within the group
    completes the id. ``current_max`` is a scalar column, e.g. a scalar
    subquery over the existing ids.
    """
    sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    wg = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(wg), F.lit(0))).drop("_size")
    wr = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (rows.join(offsets, list(group_cols))
            .withColumn(out_col, (F.coalesce(current_max, F.lit(0)) + F.col("_offset")
                                  + F.row_number().over(wr)).cast("long"))
            .drop("_offset"))


def with_places(rows: DataFrame) -> DataFrame:
    """``rows`` with ``row_place``, the task and position at which each row is
    written. Write the result before ``sequential_ids`` reads it: a stored place
    stays the same however the table's files are split later."""
    return rows.withColumn("row_place", F.monotonically_increasing_id())


def sequential_ids(stored: DataFrame, current_max: Column, out_col: str = "id") -> DataFrame:
    """Consecutive ids ``current_max + 1 ..`` for every row of a table written
    ``with_places``, without a global sort: a running sum over the rows of each
    writing task gives its offset, and the place within the task completes the id."""
    task, at = F.shiftright("row_place", 33), F.col("row_place").bitwiseAND((1 << 33) - 1)
    counts = stored.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (stored.withColumn("_task", task).join(F.broadcast(offsets), "_task")
            .withColumn(out_col, (F.coalesce(current_max, F.lit(0)) + F.col("_offset") + at + 1).cast("long"))
            .drop("_task", "_offset", "row_place"))
