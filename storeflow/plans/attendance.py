"""Attendance pay jobs: from uploaded attendance logs to pay detail and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow import config
from storeflow.operators import attendance as ops
from storeflow.plans.forms import FormsRun, cells_from_workbooks
from storeflow.sources import sinks

CLEAN_COLUMNS = ["file_path", "sheet_row", "employee_id", "full_name", "department", "job_title", "work_date",
                 "shift", "check_in_min", "check_out_min"]


def _clean(spark: SparkSession, tables_dir: str, exempt=config.DEFAULT_EXEMPT_TITLES,
           cells: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    run = FormsRun(spark, tables_dir, cells)
    return ops.attendance_clean(ops.attendance_rows(run.lines("attendance")), exempt)


def _with_policy(spark: SparkSession, tables_dir: str, policies=config.DEFAULT_PAY_POLICIES,
                 exempt=config.DEFAULT_EXEMPT_TITLES) -> DataFrame:
    clean, _ = _clean(spark, tables_dir, exempt)
    return ops.attendance_policy(clean, ops.policy_table(spark, policies))


def attendance_clean(spark: SparkSession, tables_dir: str,
                     exempt: Sequence[str] = config.DEFAULT_EXEMPT_TITLES) -> DataFrame:
    """Cleaned attendance rows with parsed date and punches."""
    clean, _ = _clean(spark, tables_dir, exempt)
    return clean.select(*CLEAN_COLUMNS)


def attendance_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attendance row's pay policy."""
    return _with_policy(spark, tables_dir).select(
        "file_path", "sheet_row", "policy", "in_min", "out_min", "overtime_from_min", "meal_from_min", "meal",
        "late1", "late2", "late3", "weekend_rule")


def weekday_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday overtime and meal allowance."""
    rows = _with_policy(spark, tables_dir).filter(F.weekday("work_date") < 5)
    return ops.weekday_overtime(rows).select("file_path", "sheet_row", "overtime",
                                             F.col("meal_pay").alias("meal"), "rolled_over")


def weekend_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend overtime by policy."""
    rows = _with_policy(spark, tables_dir).filter(F.weekday("work_date") >= 5)
    return ops.weekend_overtime(rows).select("file_path", "sheet_row", "overtime", "rolled_over")


def late_deduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday late-arrival deductions."""
    return ops.late_deduction(_with_policy(spark, tables_dir)).select("file_path", "sheet_row", "late")


def attendance_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee-day pay rows with overtime or a deduction."""
    return ops.attendance_detail(_with_policy(spark, tables_dir))


def attendance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay totals per employee, name and department."""
    return ops.attendance_summary(ops.attendance_detail(_with_policy(spark, tables_dir)))


@sinks.stage_tables()
def attendance_pay(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   run_id: str | None = None, policies=config.DEFAULT_PAY_POLICIES,
                   exempt: Sequence[str] = config.DEFAULT_EXEMPT_TITLES, upload_dir: str | None = None) -> DataFrame:
    """Attendance logs of all files to pay: writes the detail and summary
    reports (Parquet and CSV) and the dropped rows with their reason, and
    returns the summary as written."""
    root = sinks.output_root(spark, output_dir)
    run_id = run_id or sinks.new_run_id()
    cells = None
    if upload_dir:
        cells = cells_from_workbooks(spark, upload_dir, "attendance", root, run_id)
    clean, dropped = _clean(spark, tables_dir, exempt, cells)
    policy = ops.policy_table(spark, policies)
    unknown = clean.join(policy.select("department"), "department", "left_anti") \
        .select("file_path", "sheet_row", F.lit("unknown_department").alias("reason"))
    detail = sinks.cut_lineage(spark, ops.attendance_detail(ops.attendance_policy(clean, policy)),
                               f"attendance-detail-{run_id}", output_dir)
    summary = ops.attendance_summary(detail)
    written = sinks.report_sink(spark, {"detail": detail, "summary": summary,
                                        "dropped_rows": dropped.unionByName(unknown)},
                                f"{root}/reports/attendance-{run_id}", fmt="both")
    return spark.read.schema(summary.schema).parquet(written["summary"])


def attendance_by_schedule(spark: SparkSession, tables_dir: str,
                           rules: config.ScheduleRules = config.ScheduleRules()) -> DataFrame:
    """The older schedule-driven rule set; returns its per-employee summary."""
    run = FormsRun(spark, tables_dir)
    rows = ops.attendance_rows(run.lines("attendance"))
    clean, _ = ops.attendance_clean(rows, ())
    departments = [p.department for p in config.DEFAULT_PAY_POLICIES]
    _, summary = ops.attendance_by_schedule(clean, departments, rules)
    return summary
