"""Attendance pay on hand-traced punches (one row per case)."""

import datetime as dt

from storeflow.operators import attendance as att

MON, SAT, SUN = dt.date(2024, 1, 8), dt.date(2024, 1, 13), dt.date(2024, 1, 14)

# (department, day, check-in, check-out, overtime, meal, late)
CASES = [
    ("Office", MON, "08:30", "18:29", 0, 0, 0),
    ("Office", MON, "08:45", "18:30", 20000, 0, 0),
    ("Office", MON, "08:46", "20:00", 50000, 15000, 25000),
    ("Office", MON, "09:31", "01:00", 150000, 15000, 50000),
    ("Office", MON, "12:00", "17:30", 0, 0, 0),
    ("Office Warehouse", MON, "10:01", "21:00", 40000, 17000, 35000),
    ("Retail Warehouse", MON, None, "20:00", 50000, 17000, 0),
    ("Depot", MON, "11:01", "20:30", 30000, 0, 40000),
    ("Depot", SAT, "10:00", "19:00", 60000, 0, 0),
    ("Depot", SUN, "10:00", "21:00", 80000, 0, 0),
    ("Finance", SAT, "09:00", "10:00", 250000, 0, 0),
    ("Office", SUN, "09:00", "12:45", 70000, 0, 0),
    ("Office", SAT, "09:00", None, 0, 0, 0),
    ("Office", SAT, "06:00", "08:00", 520000, 0, 0),
]


def _rows(spark, cases):
    fields = []
    for i, (dept, day, cin, cout, *_rest) in enumerate(cases):
        fields.append(("f.xlsx", i + 2, [f"E{i}", f"Name {i}", "HEAD OFFICE", dept, "Staff", f"{day} 00:00:00",
                                         "Shift Pagi", "08:30", "17:30", "H", cin, cout, None]))
    lines = spark.createDataFrame(fields, "file_path string, sheet_row int, fields array<string>")
    clean, _ = att.attendance_clean(att.attendance_rows(lines))
    return att.attendance_policy(clean, att.policy_table(spark))


def test_hand_traced_pay(spark):
    rows = _rows(spark, CASES)
    wd = {r.sheet_row: r for r in att.late_deduction(att.weekday_overtime(rows)).collect()}
    we = {r.sheet_row: r for r in att.weekend_overtime(rows).collect()}
    for i, (dept, day, cin, cout, ot, meal, late) in enumerate(CASES):
        weekend = day.weekday() >= 5
        r = (we if weekend else wd)[i + 2]
        assert r.overtime == ot, (i, dept, day, cin, cout)
        assert r.meal_pay == meal, (i, dept, day, cin, cout)
        if not weekend:
            assert r.late == late, (i, dept, day, cin, cout)


def test_detail_keeps_only_paid_rows_and_names_days(spark):
    detail = {r.sheet_row: r for r in att.attendance_detail(_rows(spark, CASES)).collect()}
    expected = {i + 2 for i, c in enumerate(CASES) if c[4] > 0 or c[6] > 0}
    assert set(detail) == expected
    assert detail[2 + 8].day_name == "Sabtu" and detail[2 + 9].day_name == "Minggu"
    assert detail[2 + 3].day_name == "Senin"


def test_clean_drops_blank_names_exempt_titles_and_bad_dates(spark):
    rows = [
        ("f", 2, ["E1", "nan", "B", "Office", "Staff", "2024-01-08", "S", None, None, None, "08:30", "18:30", None]),
        ("f", 3, ["E2", "  ", "B", "Office", "Staff", "2024-01-08", "S", None, None, None, "08:30", "18:30", None]),
        ("f", 4, ["E3", "Ann", "B", "Office", " Security Guard ", "2024-01-08", "S", None, None, None, "08:30",
                  "18:30", None]),
        ("f", 5, ["E4", "Bo", "B", "Office", "Staff", "08/01/2024", "S", None, None, None, "08:30", "18:30", None]),
        ("f", 6, ["E5", " Nanda ", "B", "Office", "Staff", "2024-01-08 00:00:00", "S", None, None, None, "99:99",
                  "24:00", None]),
    ]
    lines = spark.createDataFrame(rows, "file_path string, sheet_row int, fields array<string>")
    clean, dropped = att.attendance_clean(att.attendance_rows(lines))
    got = clean.collect()
    assert [(r.sheet_row, r.full_name, r.check_in_min, r.check_out_min) for r in got] == [(6, "Nanda", None, None)]
    assert {(r.sheet_row, r.reason) for r in dropped.collect()} == {
        (2, "blank_name"), (3, "blank_name"), (4, "exempt_title"), (5, "bad_date")}


def test_summary_sums_across_files_and_drops_null_keys(spark):
    detail = spark.createDataFrame(
        [("E1", "A", "Office", 10, 1, 0), ("E1", "A", "Office", 5, 0, 2), ("E1", "A", "Depot", 1, 0, 0),
         (None, "B", "Office", 9, 9, 9)],
        "employee_id string, full_name string, department string, overtime long, meal long, late long")
    got = sorted(tuple(r) for r in att.attendance_summary(detail).collect())
    assert got == [("E1", "A", "Depot", 1, 0, 0), ("E1", "A", "Office", 15, 1, 2)]
