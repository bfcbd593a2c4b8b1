"""Pay by the salaries of the time, absence by schedule, ledger versions and merged departments,
against SQL or a plain walk over the rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders as B
import oracle
from tallyroll.operators import history as H
from tallyroll.operators import organisation
from tallyroll.plans import changes, history
from tallyroll.plans.common import kept_ledger_of

SQL_CASES = {
    "year": (history.payroll_year_rebuild, H.YEAR_REBUILD_SQL),
    "absence": (history.scheduled_absence_deductions, H.SCHEDULED_ABSENCE_SQL),
    "departments": (history.department_merge, organisation.DEPARTMENT_MERGE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = SQL_CASES[name]
    assert oracle.diff(job(spark, folder), oracle.connect(folder), sql) is None


def test_a_negative_net_leaves_the_month_out(spark, data_dir, scratch):
    history.payroll_year_rebuild(spark, f"{data_dir}/odd", scratch)
    rejected = {tuple(r) for r in spark.read.parquet(f"{scratch}/rejected_months").collect()}
    paid = {tuple(r) for r in spark.read.parquet(f"{scratch}/ledger").select("pay_year", "pay_month").distinct().collect()}
    assert not rejected & paid and len(rejected | paid) == 12


def test_structure_of_the_month_end_counts(spark):
    def structure(sid, day, basic="100.00"):
        row = B.salary(0, 1, basic, effective_date=day)
        return {**row, "structure_id": sid}

    rows = [structure(1, dt.date(2020, 1, 1)), structure(2, dt.date(2024, 2, 29)), structure(4, dt.date(2024, 3, 31)),
            structure(3, dt.date(2024, 3, 31)), structure(5, dt.date(2024, 4, 1), "-1.00"), structure(6, None)]
    found = H.structures_in_force(B.frame(spark, "salary_history", rows), [(2019, 12), (2024, 1), (2024, 2), (2024, 3), (2024, 4)])
    assert {(r["pay_month"], r["structure_id"]) for r in found.collect()} == {(1, 1), (2, 2), (3, 4), (4, 4)}


def test_versions_equal_adjustments_applied_one_by_one(spark, data_dir):
    """The odd table's adjustments, with made-up ones that repeat, change back or arrive early."""
    ledger = kept_ledger_of(spark, f"{data_dir}/odd").checkpoint()
    posted = {r["payroll_id"]: r for r in ledger.collect()}
    rows = [r.asDict() for r in spark.read.parquet(f"{data_dir}/odd/payroll_adjustments.parquet").collect()]
    for i, payroll_id in enumerate(sorted(posted)[:40]):
        for step, (other, status) in enumerate([(None, " PAID"), ("5.00", None), ("5.00", "Paid"), ("999999999.00", "Pending"),
                                                (None, None), ("0.00", "Void"), ("0", "pending"), ("7.50", "on-hold")]):
            rows.append(dict(adjustment_id=9_000_000 + 8 * i + step, payroll_id=payroll_id, payment_status=status,
                             other_deductions=other and B.D(other),
                             adjusted_at=dt.datetime(2020 + i % 3 * 3, 1, 1 + (step + i) % 5)))
    canonical = {"pending": "Pending", "paid": "Paid", "on-hold": "On-Hold"}
    want = []
    for payroll_id, row in posted.items():
        other, status, since = row["other_deductions"], row["payment_status"], row["processed_on"]
        fixed = [row[c] for c in ("tax_deduction", "provident_fund", "late_deduction", "absence_deduction")]
        versions = [[since, None, other, status]]
        mine = [a for a in rows if a["payroll_id"] == payroll_id]
        for one in sorted(mine, key=lambda a: (a["adjusted_at"], a["adjustment_id"])):
            new_status = canonical.get((one["payment_status"] or "").strip().lower())
            new_other = one["other_deductions"]
            known = row["gross_salary"] is not None and None not in fixed
            if (one["payment_status"] is not None and new_status is None) or (
                    new_other is not None and known and row["gross_salary"] - sum(fixed) - new_other < 0):
                continue
            state = [other if new_other is None else new_other, new_status or status]
            if state != [other, status]:
                other, status = state
                since = max(since, one["adjusted_at"])
                versions[-1][1] = since
                versions.append([since, None, other, status])
        want += [(payroll_id, n, *version) for n, version in enumerate(versions, 1)]
    found = H.ledger_versions(ledger, B.frame(spark, "payroll_adjustments", rows)).select(
        "payroll_id", "version", "valid_from", "valid_to", "other_deductions", "payment_status").collect()
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > len(posted) + 100


def test_last_versions_equal_the_adjusted_ledger(spark, folder):
    values = ["payroll_id", "other_deductions", "total_deductions", "net_salary", "payment_status"]
    versions = history.ledger_version_history(spark, folder)
    last = versions.where("valid_to IS NULL").select(*values)
    merged = changes.payroll_adjustment_merge(spark, folder).select(*values)
    assert last.exceptAll(merged).isEmpty() and merged.exceptAll(last).isEmpty()


def test_merging_departments_again_changes_nothing(spark, data_dir, scratch):
    once = history.department_merge(spark, f"{data_dir}/odd", f"{scratch}/1").drop("merged_departments")
    again = history.department_merge(spark, f"{scratch}/1", f"{scratch}/2")
    assert again.where("merged_departments != 1").isEmpty()
    assert again.drop("merged_departments").exceptAll(once).isEmpty() and again.count() == once.count()
    moved = spark.read.parquet(f"{scratch}/1/employees.parquet")
    assert moved.exceptAll(spark.read.parquet(f"{scratch}/2/employees.parquet")).isEmpty()
    assert moved.agg(F.count("*")).first()[0] == spark.read.parquet(f"{data_dir}/odd/employees.parquet").count()


def test_schedules_are_not_shuffled_day_by_day(spark):
    def schedule(sid, first, last, weekdays):
        return dict(schedule_id=sid, employee_id=1, valid_from=first, valid_to=last, weekdays=weekdays)

    start, end = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    schedules = B.frame(spark, "work_schedules", [
        schedule(1, dt.date(2023, 5, 1), None, [1, 2, 3, 4, 5]), schedule(2, dt.date(2024, 1, 30), dt.date(2024, 2, 4), [6])])
    holidays = B.frame(spark, "company_holidays", [dict(holiday_id=1, holiday_date=dt.date(2024, 1, 1))])
    found = H.scheduled_days(schedules, holidays, start, end)
    days = {r["pay_month"]: [d for d in range(1, 32) if r["scheduled"] >> (d - 1) & 1] for r in found.collect()}
    assert days == {1: [d for d in range(2, 30) if dt.date(2024, 1, d).weekday() < 5],
                    2: [3, *[d for d in range(5, 30) if dt.date(2024, 2, d).weekday() < 5]]}
    # Sorting a row per schedule and day took most of a task's memory.
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
