"""Jobs on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from builders import attendance, employee, frame, salary
from tallyroll.functions import tax_band, tax_for_rate
from tallyroll.operators import loads, models
from tallyroll.operators.ledger import LedgerConstraintError, staged
from tallyroll.operators.tax import with_bracket_tax
from tallyroll.plans import analysis, changes, loading, payroll_runs, reporting
from tallyroll.policy import STANDARD_AS_OF
from tallyroll.sources import write_table
from tallyroll.sources.tables import default_tax_brackets, with_defaults


def posting(pid: int, eid: int, month: int = 6, year: int = 2024, basic: str | None = "1000.00",
            **kw) -> dict:
    row = dict(payroll_id=pid, employee_id=eid, pay_month=month, pay_year=year,
               basic_salary=None if basic is None else D(basic), days_worked=20, days_absent=0,
               processed_on=STANDARD_AS_OF, payment_status="Pending")
    for part in ("total_allowances", "tax_deduction", "provident_fund", "late_deduction",
                 "absence_deduction", "other_deductions"):
        row[part] = D("0.00")
    return {**row, **kw}


def store(spark, root: str, **tables: list[dict]) -> str:
    for name in ("departments", "employees", "salaries", "attendance", "payroll_records"):
        frame(spark, name, tables.get(name, [])).write.parquet(f"{root}/{name}.parquet")
    return root


DEPARTMENTS = [dict(department_id=1, department_name="Stores"), dict(department_id=2, department_name="Desk")]


def test_hot_key_is_reduced_before_the_first_shuffle(spark, scratch):
    root = store(spark, scratch, employees=[employee(1)], attendance=[attendance(1, 1, dt.date(2024, 6, 3))])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = loads.kept_attendance(spark.read.parquet(f"{root}/attendance.parquet"),
                                     spark.read.parquet(f"{root}/employees.parquet"))
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortAggregate" not in text
    # Plans print from the result down to the scan.
    feed = text[:text.index("FileScan parquet [attendance_id")]
    assert feed.rindex("partial_min(attendance_id") > feed.rindex("Exchange")


def test_second_run_on_a_ledger_adds_nothing(spark, scratch):
    root = store(spark, f"{scratch}/t", employees=[employee(1), employee(2)],
                 salaries=[salary(1, 1, "1000.00"), salary(2, 2, "2000.00")],
                 payroll_records=[posting(9, 2)])
    runs = [payroll_runs.monthly_payroll_run(spark, root, f"{scratch}/ledger", 2024, 6, STANDARD_AS_OF)
            for _ in range(2)]
    assert [r["payroll_id"] for r in runs[0].collect()] == [10] and runs[1].count() == 0
    assert payroll_runs.read_ledger(spark, f"{scratch}/ledger").count() == 1


def test_rejected_close_writes_nothing(spark, scratch):
    late = [attendance(i, 1, dt.date(2024, 6, i), "Present", 12 * 3600) for i in range(1, 11)]
    root = store(spark, f"{scratch}/t", departments=DEPARTMENTS, employees=[employee(1)],
                 salaries=[salary(1, 1, "1000.00")], attendance=late, payroll_records=[posting(9, 1, 5)])
    report = payroll_runs.month_end_close(spark, root, f"{scratch}/ledger", f"{scratch}/report",
                                          2024, 6, STANDARD_AS_OF)
    assert [(r["pay_month"], r["total_net_paid"]) for r in report.collect()] == [(5, D("1000.00"))]
    for path in ("ledger", "report"):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            spark.read.parquet(f"{scratch}/{path}")


def test_reports_follow_the_given_date(spark, scratch):
    root = store(spark, scratch, departments=DEPARTMENTS, employees=[employee(1), employee(2, 2)],
                 payroll_records=[posting(1, 1, 3, 2023), posting(2, 2, 3, 2023, "3000.00"), posting(3, 1)])
    march = dt.datetime(2023, 3, 31)
    assert [r["employee_id"] for r in reporting.top_earners(spark, root, march).collect()] == [2, 1]
    assert [r["employee_id"] for r in reporting.top_earners(spark, root).collect()] == [1]
    ytd = {r["department_name"]: r["ytd_net_salary"] for r in reporting.department_ytd(spark, root, march).collect()}
    assert ytd == {"Desk": D("3000.00"), "Stores": D("1000.00")}


def test_views_answer_sql_and_late_quantiles(spark, scratch):
    days = [attendance(i, 1, dt.date(2024, 6, i), "Present", 9 * 3600 + 60 * i) for i in range(1, 11)]
    root = store(spark, scratch, departments=DEPARTMENTS, employees=[employee(1)], attendance=days,
                 payroll_records=[posting(1, 1)])
    changes.report_views_registration(spark, root)
    names = {t.name for t in spark.catalog.listTables()}
    assert {"payroll_summary", "department_salary_summary", "attendance_summary"} <= names
    assert spark.sql("SELECT net_salary FROM payroll_summary").first()[0] == D("1000.00")
    row = analysis.approx_late_minutes_quantiles(spark, root).first()
    assert row["department_id"] == 1 and 5 in list(row) and 9 in list(row)


def test_every_ledger_row_is_scored_and_a_wild_month_is_flagged(spark):
    rows = [posting(i, 1, i) for i in range(1, 8)] + [posting(8, 1, 8, basic="40000.00"),
                                                       posting(9, 2, 6, tax_deduction=None)]
    people = frame(spark, "employees", [employee(1), employee(2)])
    ledger = loads.kept_ledger(frame(spark, "payroll_records", rows), people)
    scores = {r["payroll_id"]: r for r in models.payroll_anomaly_scores(
        ledger, people, frame(spark, "salaries", [])).collect()}
    assert sorted(scores) == list(range(1, 10))
    assert scores[8]["flagged"] and not scores[9]["flagged"] and scores[9]["score"] is None


def test_forecast_covers_active_employees_with_old_or_no_history(spark):
    people = frame(spark, "employees", [employee(1), employee(2), employee(3, 2), employee(4, active=False)])
    # Employee 1 was last seen a year earlier, absent every other day.
    rows = [attendance(d, 1, dt.date(2023, 6, d), "Absent" if d % 2 else "Present") for d in range(1, 21)]
    found = {r["employee_id"]: r for r in models.absence_forecast(
        loads.kept_attendance(frame(spark, "attendance", rows), people),
        frame(spark, "leave_requests", []), people, 2024, 6).collect()}
    assert sorted(found) == [1, 2, 3]
    assert {r["predicted_absent_days"] for r in found.values()} == {10.0}
    assert [found[i]["history_months"] for i in (1, 2, 3)] == [1, 0, 0]


def test_partitioned_writes_make_one_file_per_small_partition(spark, scratch):
    rows = spark.range(0, 1000, 1, 16).withColumn("part", F.col("id") % 3)
    write_table(rows, f"{scratch}/w", ["part"])
    files = spark.read.parquet(f"{scratch}/w").select(F.input_file_name()).distinct().count()
    assert files == 3


def test_default_brackets_tax_like_the_built_in_bands(spark):
    gross = ["0.00", "25000.00", "25000.01", "50000.00", "50000.01", "100000.00", "100000.50", "200000.00",
             "200000.01", None]
    rows = spark.createDataFrame([(None if g is None else D(g),) for g in gross], "gross_salary decimal(12,2)")
    taxed = with_bracket_tax(rows, default_tax_brackets(spark)).withColumn(
        "fixed", tax_for_rate("gross_salary", tax_band("gross_salary")))
    assert taxed.count() == 10 and taxed.where(~F.col("fixed").eqNullSafe(F.col("tax_deduction"))).count() == 0


def test_omitted_columns_get_defaults_and_nulls_stay(spark):
    feed = spark.createDataFrame([(1, 1, D("10.00"), None)],
                                 "salary_id long, employee_id long, basic_salary decimal(12,2), "
                                 "house_allowance decimal(12,2)")
    row = with_defaults(feed, "salaries", STANDARD_AS_OF).first()
    assert row["house_allowance"] is None and row["other_allowance"] == D("0.00")
    assert row["effective_date"] == dt.date(2024, 6, 30)


def test_first_payroll_adds_only_who_is_missing(spark, scratch):
    def pay(people):
        feeds = {"employees": frame(spark, "employees", [employee(e) for e in people]).drop("is_active"),
                 "salaries": frame(spark, "salaries", [salary(e, e, "1000.00") for e in people]),
                 "attendance": frame(spark, "attendance", [])}
        return sorted(r["employee_id"] for r in payroll_runs.first_payroll(
            feeds, f"{scratch}/tables", f"{scratch}/ledger", 2024, 6, STANDARD_AS_OF).collect())
    assert [pay([1, 2]), pay([1, 2]), pay([1, 2, 3])] == [[1, 2], [], [3]]
    rows = spark.read.parquet(f"{scratch}/ledger").collect()
    assert sorted((r["payroll_id"], r["employee_id"]) for r in rows) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("fault", [
    dict(employee_id=9), dict(basic_salary=None), dict(pay_month=13), dict(payment_status="Void"),
    dict(other_deductions=D("2000.00")), dict(employee_id=1, pay_month=5), dict(payroll_id=1), dict(payroll_id=7)])
def test_a_broken_row_keeps_its_batch_out_of_the_ledger(spark, fault):
    people = frame(spark, "employees", [employee(1), employee(2), employee(3)])
    ledger = loads.with_ledger_totals(frame(spark, "payroll_records", [posting(1, 1, 5)]))
    good = [posting(6, 1), posting(7, 3)]
    rows = loads.with_ledger_totals(frame(spark, "payroll_records", [*good, posting(8, 2)]))
    assert staged(rows, ledger, people).count() == 3
    rows = loads.with_ledger_totals(frame(spark, "payroll_records", [*good, {**posting(8, 2), **fault}]))
    with pytest.raises(LedgerConstraintError, match="rows break"):
        staged(rows, ledger, people)


def test_database_load_keeps_foreign_keys(spark, scratch):
    departments = [dict(department_id=1, department_name="Stores", manager_id=2, created_at=STANDARD_AS_OF),
                   dict(department_id=2, department_name="stores ", created_at=STANDARD_AS_OF)]
    root = store(spark, f"{scratch}/t", departments=departments,
                 employees=[employee(1), employee(2, email=None), employee(3, 2)],
                 salaries=[salary(1, 1, "10.00"), salary(2, 3, "10.00")],
                 attendance=[attendance(1, 1, dt.date(2024, 6, 3)), attendance(1, 1, dt.date(2024, 6, 3)),
                             attendance(2, 3, dt.date(2024, 6, 3))])
    for name in ("leave_requests", "tax_brackets"):
        frame(spark, name, []).write.parquet(f"{root}/{name}.parquet")
    counts = {r["table_name"]: tuple(r)[1:] for r in loading.company_database_load(
        spark, root, f"{scratch}/db").collect()}
    assert counts == {"departments": (2, 1, 1), "employees": (3, 1, 2), "salaries": (2, 1, 1),
                      "attendance": (2, 1, 1), "leave_requests": (0, 0, 0), "payroll_records": (0, 0, 0),
                      "tax_brackets": (0, 0, 0)}
    assert spark.read.parquet(f"{scratch}/db/departments.parquet").first()["manager_id"] is None


def test_rejected_rows_are_found_without_shuffling_the_feed(spark):
    day = dt.date(2024, 5, 2)
    feed = frame(spark, "attendance", [attendance(1, 1, day), attendance(2, 1, day), attendance(3, 9, day)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, rejected = loads.attendance_batch_load(feed, frame(spark, "employees", [employee(1)]))
        plan = rejected._jdf.queryExecution().executedPlan().toString()
        assert {(r["attendance_id"], r["rule"]) for r in rejected.collect()} == {(2, "repeated_key"), (3, "employee_id")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("BroadcastHashJoin") == 2
