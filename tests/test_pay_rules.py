"""Boundary cases of the pay rules, each compared with its exact expected value."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import D, attendance, employee, frame, salary
from tallyroll.functions import attendance_hold, late_minutes, percent_2dp, tax_band, tax_for_rate
from tallyroll.operators import loads, payroll
from tallyroll.policy import STANDARD_AS_OF


def _one(spark, expr, schema, *rows):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_late_minutes_whole_minutes_after_nine(spark):
    got = _one(spark, late_minutes(F.col("s"), F.col("c")), "s string, c int",
               ("Present", 8 * 3600 + 3599), ("Present", 32400), ("Present", 32459),
               ("Present", 32460), ("Present", 10 * 3600 + 30 * 60 + 45),
               ("Half-Day", 36000), (None, 36000), ("Present", None))
    assert got == [0, 0, 0, 1, 90, 0, 0, 0]


def test_tax_is_one_flat_rate_on_the_whole_gross(spark):
    gross = ["25000.00", "25000.01", "50000.00", "50000.01", "100000.00", "200000.01", "0.00"]
    rows = [(D(g),) for g in gross] + [(None,)]
    got = _one(spark, tax_for_rate("g", tax_band("g")), "g decimal(12,2)", *rows)
    assert got == [D("0.00"), D("1250.00"), D("2500.00"), D("5000.00"), D("10000.00"),
                   D("60000.00"), D("0.00"), None]


def test_hold_is_strictly_more_than_half_absent(spark):
    got = _one(spark, attendance_hold("w", "a"), "w int, a int",
               (1, 1), (1, 2), (0, 0), (0, 1), (None, 3), (3, None))
    assert got == [False, True, False, True, False, False]


def test_percent_rounds_half_up_to_hundredths(spark):
    got = _one(spark, percent_2dp("n", "d"), "n long, d long",
               (3, 4), (2, 3), (1, 3), (1, 8), (0, 5), (5, 0))
    assert got == [D("75.00"), D("66.67"), D("33.33"), D("12.50"), D("0.00"), None]


def _kept_rows(*args):
    """What a run adds: the priced rows without the rejected months."""
    rows = payroll.priced_period_rows(*args)
    rejected = [tuple(r) for r in payroll.rejected_periods(rows).collect()]
    return payroll.without_periods(rows, rejected)


def test_payroll_run_rules(spark):
    # Made-up staff: 1 plain, 2 absent most days (held), 3 with a NULL allowance,
    # 4 inactive, 5 without salary, 6 already paid for the month.
    employees = frame(spark, "employees", [employee(1), employee(2), employee(3),
                                           employee(4, active=False), employee(5),
                                           employee(6), employee(7, active=None)])
    salaries = frame(spark, "salaries", [
        salary(1, 1, "24000.00", ("1000.00", "0.00", "0.00", "0.01")),
        salary(2, 2, "10000.00"),
        salary(3, 3, "30000.00", ("1.00", None, "1.00", "1.00")),
        salary(4, 4, "5000.00"), salary(6, 6, "5000.00"), salary(7, 7, "5000.00"),
        salary(8, 1, "99999.00")])
    days = [dt.date(2024, 6, d) for d in (3, 4, 5, 6)]
    att = frame(spark, "attendance", [
        attendance(1, 1, days[0], "Present", 32460 + 59),
        attendance(2, 1, days[1], "Absent", None),
        attendance(3, 1, days[2], "Half-Day", 40000),
        attendance(4, 2, days[0], "Absent", None), attendance(5, 2, days[1], "absent ", None),
        attendance(6, 2, days[2], "Present"), attendance(7, 2, days[3], "Leave", None),
        attendance(8, 1, days[2], "Absent", None)])
    kept = loads.kept_attendance(att, employees)
    ledger = frame(spark, "payroll_records", [dict(
        payroll_id=50, employee_id=6, pay_month=6, pay_year=2024,
        basic_salary=D("5000.00"), late_deduction=D("0"), other_deductions=D("0"),
        processed_on=STANDARD_AS_OF, payment_status="Void")])
    rows = _kept_rows(payroll.payable_employees(employees, salaries), kept,
                                payroll.processed_keys(ledger), [(2024, 6)], STANDARD_AS_OF)
    got = {r["employee_id"]: r for r in rows.collect()}
    assert sorted(got) == [1, 2, 3]
    one = got[1]
    assert one["gross_salary"] == D("25000.01") and one["tax_deduction"] == D("1250.00")
    assert one["late_deduction"] == D("5.00")
    assert (one["days_worked"], one["days_absent"]) == (2, 1)
    assert one["absence_deduction"] == D("1090.91")
    assert one["provident_fund"] == D("1200.00")
    assert one["net_salary"] == one["gross_salary"] - one["total_deductions"]
    assert one["payment_status"] == "Pending" and one["processed_on"] == STANDARD_AS_OF
    two = got[2]
    assert (two["days_worked"], two["days_absent"], two["payment_status"]) == (1, 2, "On-Hold")
    three = got[3]
    assert three["total_allowances"] is None and three["net_salary"] is None
    assert three["provident_fund"] == D("1500.00")


def test_negative_net_rejects_the_whole_month(spark):
    employees = frame(spark, "employees", [employee(1), employee(2)])
    salaries = frame(spark, "salaries", [salary(1, 1, "1000.00"), salary(2, 2, "1000.00")])
    # Made-up lateness: 5.00 a minute over 10 days of three hours late wipes out pay.
    att = frame(spark, "attendance", [
        attendance(i, 1, dt.date(2024, 6, i), "Present", 12 * 3600) for i in range(1, 11)])
    kept = loads.kept_attendance(att, employees)
    empty = frame(spark, "payroll_records", [])
    rows = _kept_rows(payroll.payable_employees(employees, salaries), kept,
                                payroll.processed_keys(empty), [(2024, 6), (2024, 5)],
                                STANDARD_AS_OF)
    assert sorted((r["pay_month"], r["employee_id"]) for r in rows.collect()) == [(5, 1), (5, 2)]


def test_run_appends_nothing_for_a_month_with_a_negative_net(spark, scratch):
    from tallyroll.plans import payroll_runs

    employees = frame(spark, "employees", [employee(1), employee(2), employee(3)])
    salaries = frame(spark, "salaries", [salary(1, 1, "1000.00"), salary(2, 2, "1000.00"),
                                         salary(3, 3, "2000.00")])
    # Made-up lateness: ten June days of three hours late wipe out employee 1's pay.
    att = frame(spark, "attendance", [
        attendance(i, 1, dt.date(2024, 6, i), "Present", 12 * 3600) for i in range(1, 11)])
    ledger = frame(spark, "payroll_records", [dict(
        payroll_id=40, employee_id=3, pay_month=5, pay_year=2024,
        basic_salary=D("2000.00"), late_deduction=D("0"), other_deductions=D("0"),
        processed_on=STANDARD_AS_OF, payment_status="Paid")])
    root = f"{scratch}/tables"
    for name, df in (("employees", employees), ("salaries", salaries), ("attendance", att),
                     ("payroll_records", ledger)):
        df.write.parquet(f"{root}/{name}.parquet")
    appended = payroll_runs.run_periods(spark, root, f"{scratch}/ledger",
                                        [(2024, 5), (2024, 6)], STANDARD_AS_OF)
    got = sorted((r["payroll_id"], r["pay_month"], r["employee_id"]) for r in appended.collect())
    assert got == [(41, 5, 1), (42, 5, 2)]
    stored = payroll_runs.read_ledger(spark, f"{scratch}/ledger")
    assert sorted(r["payroll_id"] for r in stored.collect()) == [41, 42]


def test_absence_deduction_multiplies_before_rounding(spark):
    got = _one(spark, payroll.absence_deduction("b", "a", 22), "b decimal(12,2), a int",
               (D("10000.00"), 11), (D("12345.67"), 3), (D("0.00"), 5), (D("1.00"), None))
    assert got == [D("5000.00"), D("1683.50"), D("0.00"), D("0.00")]


def test_attendance_load_keeps_smallest_valid_id_per_day(spark):
    employees = frame(spark, "employees", [employee(1)])
    day = dt.date(2024, 2, 29)
    att = frame(spark, "attendance", [
        attendance(5, 1, day, "WFH"), attendance(6, 1, day, " present", 33000),
        attendance(6, 1, day, " present", 33000), attendance(7, 1, day, "Absent", None),
        attendance(8, 1, day, "Present", 90000), attendance(9, 99, day),
        attendance(10, None, day)])
    kept, rejected = loads.attendance_batch_load(att, employees)
    assert [(r["attendance_id"], r["status"], r["late_minutes"]) for r in kept.collect()] == [
        (6, "Present", 10)]
    rules = sorted((r["attendance_id"], r["rule"]) for r in rejected.collect())
    assert rules == [(5, "status"), (7, "repeated_key"), (8, "check_in"),
                     (9, "employee_id"), (10, "employee_id")]


def test_decimals_never_become_doubles(spark):
    employees = frame(spark, "employees", [employee(1)])
    salaries = frame(spark, "salaries", [salary(1, 1, "1000.00")])
    payable = payroll.payable_employees(employees, salaries)
    types = dict(payroll.salary_pay_preview(payable).dtypes)
    assert types["tax_deduction"] == "decimal(12,2)"
    assert types["gross_salary"] == "decimal(12,2)"
    assert Decimal is type(payable.first()["gross_salary"])


def test_large_bracket_tables_join_through_bins_like_the_broadcast(spark):
    from tallyroll.operators import tax

    # A made-up schedule of 300 bands, 1,000.00 wide, the last one unbounded.
    bands = [(i + 1, D(f"{i * 1000}.00"), None if i == 299 else D(f"{(i + 1) * 1000}.00"),
              D(f"{(i % 30) / 100:.2f}"), f"band {i}") for i in range(300)]
    brackets = spark.createDataFrame(
        bands, "tax_bracket_id long, min_income decimal(12,2), max_income decimal(12,2), "
               "tax_rate decimal(5,2), description string")
    gross = [(1, None), (2, D("-5.00")), (3, D("0.00")), (4, D("999999.99"))]
    gross += [(10 + k, D(f"{k * 1000}.00") + d)
              for k in range(0, 300, 7) for d in (D("0.00"), D("0.01"), D("-0.01"))]
    df = spark.createDataFrame(gross, "employee_id long, gross_salary decimal(12,2)")
    cols = ["employee_id", "gross_salary", "tax_bracket_id", "tax_rate", "tax_deduction"]
    broadcast = tax.with_bracket_tax(df, brackets).select(*cols)
    binned = tax.with_bracket_tax(df, brackets, max_broadcast=0).select(*cols)
    assert sorted(broadcast.collect()) == sorted(binned.collect())
    assert binned.count() == len(gross)
