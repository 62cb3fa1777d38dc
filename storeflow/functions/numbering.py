"""Document number expressions: parse existing numbers, format new ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeflow.config import NumberScheme


def number_pattern(scheme: NumberScheme) -> str:
    """Regex a well-formed number of ``scheme`` matches exactly."""
    return "^" + scheme.prefix + "[0-9]{" + str(scheme.period_len + scheme.digits) + "}$"


def parse_period(num: Column, scheme: NumberScheme) -> Column:
    start = len(scheme.prefix) + 1
    return F.substring(num, start, scheme.period_len)


def parse_counter(num: Column, scheme: NumberScheme) -> Column:
    start = len(scheme.prefix) + scheme.period_len + 1
    return F.substring(num, start, scheme.digits).cast("long")


def period_of(date_col: Column, scheme: NumberScheme) -> Column:
    return F.date_format(date_col, scheme.period_format)


def format_number(period: Column, counter: Column, scheme: NumberScheme) -> Column:
    """``prefix + period + counter`` zero-padded; a counter that does not fit
    its digits raises instead of spilling into the period or repeating."""
    limit = 10 ** scheme.digits - 1
    checked = F.when(counter <= F.lit(limit), counter).otherwise(
        F.raise_error(F.concat(F.lit(f"document counter past {limit} for {scheme.prefix}"), period))
    )
    return F.concat(F.lit(scheme.prefix), period, F.lpad(checked.cast("string"), scheme.digits, "0"))
