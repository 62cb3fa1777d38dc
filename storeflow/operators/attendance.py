"""Attendance pay: overtime, meal allowance and late deductions from
uploaded attendance logs.

Punch times are integer minutes after midnight; a check-out at or before
the shift's start is taken as the next day (``rolled_over``). The pay
policy is a small table joined by department (broadcast), so every rule
below is a column expression over one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow import config
from storeflow.functions.text import hhmm_minutes, minutes_lit, minutes_of
from storeflow.sources.workbooks import field

ATT_FIELDS = ["employee_id", "name", "branch", "department", "job_title", "date", "shift", "scheduled_in",
              "scheduled_out", "code", "check_in", "check_out", "late_in"]

POLICY_SCHEMA = ("department string, policy string, in_min int, out_min int, overtime_from_min int, "
                 "meal_from_min int, meal long, late1 long, late2 long, late3 long, weekend_rule string, "
                 "weekend_flat long")


def attendance_rows(lines: DataFrame) -> DataFrame:
    """Attendance line rows as named text fields."""
    return lines.select("file_path", "sheet_row",
                        *[field(i + 1).alias(n) for i, n in enumerate(ATT_FIELDS)])


def attendance_clean(rows: DataFrame, exempt: Sequence[str] = config.DEFAULT_EXEMPT_TITLES) -> tuple[DataFrame, DataFrame]:
    """Drop blank names (empty or a whole 'nan', 'None', 'NaT'), exempt job
    titles (trimmed, lower-cased) and rows whose date (first 10 characters,
    yyyy-MM-dd) does not parse; parse the punches from ``HH:MM``.
    Returns ``(clean, dropped)``, ``dropped`` with a reason."""
    full_name = F.trim(F.col("name"))
    work_date = F.try_to_timestamp(F.substring("date", 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    r = rows.withColumn("full_name", full_name).withColumn("work_date", work_date)
    reason = (F.when(F.col("full_name").isNull() | F.col("full_name").isin("", "nan", "None", "NaT"),
                     F.lit("blank_name"))
              .when(F.lower(F.trim("job_title")).isin([e.lower() for e in exempt]), F.lit("exempt_title"))
              .when(F.col("work_date").isNull(), F.lit("bad_date")))
    r = r.withColumn("_reason", reason)
    clean = r.filter(F.col("_reason").isNull()).select(
        "file_path", "sheet_row", "employee_id", "full_name", "department", "job_title", "work_date", "shift",
        hhmm_minutes("check_in").alias("check_in_min"), hhmm_minutes("check_out").alias("check_out_min"),
        F.col("check_in").alias("check_in_text"), F.col("check_out").alias("check_out_text"),
        hhmm_minutes("scheduled_in").alias("sched_in_min"), hhmm_minutes("scheduled_out").alias("sched_out_min"))
    dropped = r.filter(F.col("_reason").isNotNull()).select("file_path", "sheet_row", F.col("_reason").alias("reason"))
    return clean, dropped


def policy_table(spark: SparkSession, policies: Sequence[config.PayPolicy] = config.DEFAULT_PAY_POLICIES) -> DataFrame:
    """The pay policies as a small DataFrame (times in minutes)."""
    rows = [(p.department, p.policy, minutes_of(p.time_in), minutes_of(p.time_out), minutes_of(p.overtime_from),
             minutes_of(p.meal_from), p.meal, p.late1, p.late2, p.late3, p.weekend_rule, p.weekend_flat)
            for p in policies]
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def attendance_policy(clean: DataFrame, policy: DataFrame) -> DataFrame:
    """Attach each row's policy by department (exact text); unknown
    departments drop out. The policy table has one row per department and
    is broadcast."""
    return clean.join(F.broadcast(policy), "department")


def _weekday(c: str = "work_date") -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(F.col(c))


def _end_min() -> tuple[Column, Column]:
    rolled = F.col("check_out_min") <= F.col("in_min")
    end = F.when(rolled, F.col("check_out_min") + 1440).otherwise(F.col("check_out_min"))
    return end, rolled


def _steps(end: Column, t: Column) -> Column:
    return F.when(end >= t, F.floor((end - t) / config.OVERTIME_STEP_MIN) * config.OVERTIME_STEP).otherwise(F.lit(0))


def weekday_overtime(rows: DataFrame) -> DataFrame:
    """Weekday overtime and meal from the check-out: 20,000 plus 10,000 per
    whole 30 minutes after the policy's overtime start; the meal when paid
    overtime reaches the meal time or rolls over midnight (never without a
    meal time)."""
    end, rolled = _end_min()
    has_out = F.col("check_out_min").isNotNull()
    ot = F.when(has_out & (end >= F.col("overtime_from_min")),
                config.OVERTIME_BASE + _steps(end, F.col("overtime_from_min"))).otherwise(F.lit(0))
    meal = F.when((ot > 0) & F.col("meal_from_min").isNotNull() & ((end >= F.col("meal_from_min")) | rolled),
                  F.col("meal")).otherwise(F.lit(0))
    return rows.withColumn("overtime", ot.cast("long")).withColumn("meal_pay", meal.cast("long")) \
        .withColumn("rolled_over", F.coalesce(has_out & rolled, F.lit(False)))


def weekend_overtime(rows: DataFrame) -> DataFrame:
    """Weekend overtime by rule: ``worked`` pays 10,000 per 30 minutes from
    the check-in, ``flat`` a fixed amount, ``depot`` 20,000 plus steps from
    15:00 capped at 60,000 on Saturday and uncapped from 18:00 on Sunday.
    Both punches are needed; no meal is paid."""
    end, rolled = _end_min()
    both = F.col("check_in_min").isNotNull() & F.col("check_out_min").isNotNull()
    sat = _weekday() == 5
    sat_from = minutes_lit(config.DEPOT_SATURDAY_FROM)
    sun_from = minutes_lit(config.DEPOT_SUNDAY_FROM)
    depot = F.when(sat, F.when(end >= sat_from, F.least(F.lit(config.DEPOT_SATURDAY_CAP),
                                                        config.OVERTIME_BASE + _steps(end, sat_from))).otherwise(0)) \
        .otherwise(F.when(end >= sun_from, config.OVERTIME_BASE + _steps(end, sun_from)).otherwise(0))
    pay = (F.when(~both, F.lit(0))
           .when(F.col("weekend_rule") == "flat", F.col("weekend_flat"))
           .when(F.col("weekend_rule") == "depot", depot)
           .otherwise(_steps(end, F.col("check_in_min"))))
    return rows.withColumn("overtime", pay.cast("long")).withColumn("meal_pay", F.lit(0).cast("long")) \
        .withColumn("rolled_over", F.coalesce(both & rolled, F.lit(False)))


def late_deduction(rows: DataFrame) -> DataFrame:
    """Weekday late deduction: minutes past the policy's start, strictly
    over 60 / 30 / 15 give the three tiers; no charge at weekends, without a
    check-in, or for arrivals from noon on."""
    m = F.col("check_in_min") - F.col("in_min")
    charged = (_weekday() < 5) & F.col("check_in_min").isNotNull() & \
        (F.col("check_in_min") < minutes_lit(config.LATE_CUTOFF))
    late = F.when(~charged, F.lit(0)).when(m > 60, F.col("late3")).when(m > 30, F.col("late2")) \
        .when(m > 15, F.col("late1")).otherwise(F.lit(0))
    return rows.withColumn("late", F.coalesce(late, F.lit(0)).cast("long"))


def attendance_detail(rows: DataFrame) -> DataFrame:
    """Per employee-day pay rows (weekday or weekend overtime, meal, late
    deduction) with the Indonesian day name, kept when overtime or late is
    above 0. Repeated rows of one employee and date are each kept."""
    weekend = _weekday() >= 5
    wd = late_deduction(weekday_overtime(rows))
    wd = wd.withColumnRenamed("overtime", "_ot_wd").withColumnRenamed("meal_pay", "_meal_wd") \
        .withColumnRenamed("rolled_over", "_ro_wd")
    both = weekend_overtime(wd)
    names = F.array(*[F.lit(n) for n in config.DAY_NAMES_ID])
    out = both.select(
        "file_path", "sheet_row", "employee_id", "full_name", "department", "job_title", "work_date",
        F.element_at(names, (_weekday() + 1).cast("int")).alias("day_name"),
        F.col("check_in_text").alias("check_in"), F.col("check_out_text").alias("check_out"),
        F.when(weekend, F.col("overtime")).otherwise(F.col("_ot_wd")).cast("long").alias("overtime"),
        F.when(weekend, F.lit(0)).otherwise(F.col("_meal_wd")).cast("long").alias("meal"),
        F.col("late").cast("long").alias("late"))
    return out.filter((F.col("overtime") > 0) | (F.col("late") > 0))


def attendance_summary(detail: DataFrame, keys: Sequence[str] = ("employee_id", "full_name", "department")) -> DataFrame:
    """Sums of overtime, meal and late per employee key; rows with a NULL key
    are dropped. Partial aggregation runs before the shuffle."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return detail.filter(cond).groupBy(*keys).agg(
        F.sum("overtime").cast("long").alias("overtime"), F.sum("meal").cast("long").alias("meal"),
        F.sum("late").cast("long").alias("late"))


def attendance_by_schedule(rows: DataFrame, departments: Sequence[str],
                           rules: config.ScheduleRules = config.ScheduleRules()) -> tuple[DataFrame, DataFrame]:
    """The older rule set, driven by each row's own schedule.

    Rows of departments outside ``departments``, of exempt titles, or whose
    shift contains none of the rule's fragments are skipped. On a weekday
    with a scheduled start and a check-out: 20,000 plus steps from one hour
    after the scheduled end, and the meal when the check-out is at or after
    the meal time. Otherwise both punches are needed and the steps run from
    the check-in. No overnight rollover. Late tiers are measured from the
    scheduled start on weekdays. Returns ``(detail, summary)``, the summary
    by employee id and name.
    """
    shift = F.lower(F.coalesce(F.col("shift"), F.lit("")))
    in_shift = F.lit(False)
    for frag in rules.shift_fragments:
        in_shift = in_shift | shift.contains(frag)
    r = rows.filter(F.col("department").isin(list(departments)) & in_shift
                    & ~F.lower(F.trim(F.coalesce("job_title", F.lit("")))).isin(list(rules.exempt_titles)))
    weekday = _weekday() < 5
    out_min, in_min = F.col("check_out_min"), F.col("check_in_min")
    scheduled = weekday & F.col("sched_in_min").isNotNull() & out_min.isNotNull()
    start = F.col("sched_out_min") + rules.overtime_offset_min
    meal_amount = F.when(F.lower(F.col("department")).contains("retail warehouse"),
                         F.lit(rules.meal_retail_warehouse)).otherwise(F.lit(rules.meal))
    ot_sched = F.when(out_min >= start, config.OVERTIME_BASE + _steps(out_min, start)).otherwise(0)
    meal_sched = F.when((out_min >= start) & (out_min >= minutes_lit(rules.meal_from)), meal_amount).otherwise(0)
    both = in_min.isNotNull() & out_min.isNotNull()
    ot_worked = _steps(out_min, in_min)
    r = r.filter(scheduled | both).select(
        "*",
        F.when(scheduled, ot_sched).otherwise(ot_worked).cast("long").alias("overtime"),
        F.when(scheduled, meal_sched).otherwise(0).cast("long").alias("meal"))
    m = in_min - F.col("sched_in_min")
    t1, t2, t3 = rules.late_tiers
    late = F.when(weekday & F.col("sched_in_min").isNotNull() & in_min.isNotNull() & (m >= 0),
                  F.when(m > 60, t3).when(m > 30, t2).when(m > 15, t1).otherwise(0)).otherwise(0)
    detail = r.withColumn("late", late.cast("long")).filter((F.col("overtime") > 0) | (F.col("late") > 0)) \
        .select("file_path", "sheet_row", "employee_id", "full_name", "department", "work_date",
                F.col("check_in_text").alias("check_in"), F.col("check_out_text").alias("check_out"),
                "overtime", "meal", "late")
    return detail, attendance_summary(detail, ("employee_id", "full_name"))
