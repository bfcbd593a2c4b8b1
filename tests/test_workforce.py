"""Head counts, organisation cost, duplicates, offers, bonuses, change points and audited
appends, against SQL or a plain walk over the rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

import builders as B
import oracle
from tallyroll.operators import absence, ledger, offers, organisation
from tallyroll.operators.loads import posting_checks
from tallyroll.plans import workforce
from tallyroll.plans.common import kept_attendance_of, kept_ledger_of, table
from tallyroll.plans.payroll_runs import payable_employees
from tallyroll.policy import DEFAULT_TAX_BANDS

SQL_CASES = {
    "headcount": (workforce.paid_headcount_rollup, organisation.PAID_HEADCOUNT_SQL),
    "bonus": (workforce.department_bonus_split, offers.BONUS_SPLIT_SQL),
    "change_points": (workforce.attendance_change_points, absence.CHANGE_POINTS_SQL),
    "cases": (lambda spark, root: absence.absence_cases(
        kept_attendance_of(spark, root).where("status = 'Absent'")), absence.ABSENCE_CASES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = SQL_CASES[name]
    assert oracle.diff(job(spark, folder), oracle.connect(folder), sql) is None


def test_organisations_equal_a_walk_upward(spark, folder):
    staff = {r["employee_id"]: r["department_id"] for r in spark.read.parquet(f"{folder}/employees.parquet").collect()}
    heads = {r["department_id"]: r["manager_id"] for r in spark.read.parquet(f"{folder}/departments.parquet").collect()}
    manager = {e: heads.get(d) for e, d in staff.items()}
    manager = {e: m for e, m in manager.items() if m in staff and m != e}
    totals = {}
    for row in kept_ledger_of(spark, folder).collect():
        above, at = {row["employee_id"]} & set(manager.values()), row["employee_id"]
        while manager.get(at) and manager[at] not in above - {row["employee_id"]}:
            at = manager[at]
            above.add(at)
        for head in above:
            people, gross, net = totals.get((head, row["pay_year"], row["pay_month"]), (0, None, None))
            gross, net = (new if old is None else old + (new or 0) for old, new in
                          ((gross, row["gross_salary"]), (net, row["net_salary"])))
            totals[head, row["pay_year"], row["pay_month"]] = (people + 1, gross, net)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in workforce.organisation_payroll_cost(spark, folder).collect()}
    assert found == totals


def test_cycle_of_managers_is_one_organisation(spark):
    departments = B.frame(spark, "departments", [
        dict(department_id=1, department_name="a", manager_id=20, created_at=B.TS),
        dict(department_id=2, department_name="b", manager_id=30, created_at=B.TS),
        dict(department_id=3, department_name="c", manager_id=10, created_at=B.TS),
        dict(department_id=4, department_name="d", manager_id=40, created_at=B.TS)])
    employees = B.frame(spark, "employees", [B.employee(10, 1), B.employee(20, 2), B.employee(30, 3),
                                             B.employee(11, 1), B.employee(40, 4), B.employee(41, 4)])
    pay = spark.createDataFrame([(e, 2024, 1, B.D(e), None) for e in (10, 20, 30, 11, 40, 41)],
                                "employee_id long, pay_year int, pay_month int, gross_salary decimal(12,2), "
                                "net_salary decimal(12,2)")
    found = organisation.organisation_cost(pay, employees, departments).collect()
    assert {(r["manager_id"], r["people"], int(r["gross_salary"]), r["net_salary"]) for r in found} == {
        (10, 4, 71, None), (20, 4, 71, None), (30, 4, 71, None), (40, 2, 81, None)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_duplicates_equal_a_comparison_of_all_pairs(spark, data_dir):
    """All pairs of the odd table, with made-up variants of some of its names added."""
    rows = [r.asDict() for r in spark.read.parquet(f"{data_dir}/odd/employees.parquet").collect()]
    for i, row in enumerate(rows[:90]):
        first, last = row["first_name"], row["last_name"]
        change = [(first[1:], last), (first + "x", last), (first[:1] + "q" + first[2:], last[:-1] + "zz"),
                  (last, first), (f" {first.upper()} ", f"{last}  "), (first[:2], last[:3])][i % 6]
        rows.append({**row, "employee_id": 900000 + i, "first_name": change[0], "last_name": change[1],
                     "email": f"new{i}@example.test" if i % 4 else (row["email"] or "").upper() + " "})
    found = {tuple(r) for r in organisation.duplicate_candidates(B.frame(spark, "employees", rows)).collect()}

    def value(text):
        return (text or "").strip(" \t\n\r\f\v").lower() or None

    people = [(r["employee_id"], re.sub(r"\s+", " ", f"{r['first_name']} {r['last_name']}").strip().lower(),
               value(r["email"]), value(r["phone"]), r["hire_date"]) for r in rows]
    people.sort()
    want = set()
    for i, a in enumerate(people):
        for b in people[i + 1:]:
            same = tuple(x is not None and x == y for x, y in zip(a[2:], b[2:]))
            longer = max(len(a[1]), len(b[1]))
            if same[0] or abs(len(a[1]) - len(b[1])) * 6 <= longer:
                distance = edits(a[1], b[1])
                if same[0] or distance * 6 <= longer:
                    want.add((a[0], b[0], distance, *same))
    assert found == want and len(want) > 50


def net_cents(basic, allowances):
    def rounded(amount, percent):
        return int((Decimal(amount) * percent / 100).quantize(Decimal(1), ROUND_HALF_UP))
    gross = basic + allowances
    rate = next(r for top, r in DEFAULT_TAX_BANDS if top is None or gross <= top * 100)
    return gross - rounded(gross, rate) - rounded(basic, 5)


def test_offers_are_the_smallest_exact_salaries(spark, folder):
    """Every smaller salary near a band's straight line is tried too."""
    salaries = {r["employee_id"]: r for r in payable_employees(spark, folder).collect()}
    found = workforce.net_raise_offers(spark, folder).collect()
    assert {r["employee_id"] for r in found} == set(salaries)
    for row in found:
        if salaries[row["employee_id"]]["total_allowances"] is None:
            assert tuple(row)[2:] == (None, None, None)
            continue
        basic, allowances = (int(salaries[row["employee_id"]][c] * 100) for c in ("basic_salary", "total_allowances"))
        wanted = int((Decimal(net_cents(basic, allowances)) * 105 / 100).quantize(Decimal(1), ROUND_HALF_UP))
        assert int(row["wanted_net"] * 100) == wanted
        fits = []
        for _, rate in DEFAULT_TAX_BANDS:
            middle = round((wanted - allowances * (100 - rate) / 100) / ((95 - rate) / 100))
            fits += [b for b in range(max(0, middle - 60), middle + 60) if net_cents(b, allowances) == wanted]
        assert row["offered_basic"] == (Decimal(min(fits)) / 100 if fits else None)


def test_no_salary_nets_less_than_the_allowances_alone(spark):
    rows = spark.createDataFrame([(10000, 3000000), (95, 0), (None, 0)], "wanted long, allowances long")
    found = rows.select(offers.basic_for_net(F.col("wanted"), F.col("allowances")).alias("basic")).collect()
    assert [r["basic"] for r in found] == [None, 100, None]


def slow_batches(postings, rule_of):
    stored, report = set(), {}
    batches = {}
    for row in postings.values():
        batches.setdefault(row["processed_on"].replace(second=0, microsecond=0), []).append(row)
    for minute, rows in sorted(batches.items()):
        keys = [(r["employee_id"], r["pay_year"], r["pay_month"]) for r in rows]
        broken = sum(rule_of[r["payroll_id"]] or keys.count(k) > 1 or k in stored for r, k in zip(rows, keys))
        report[minute] = (len(rows), broken, broken == 0)
        if not broken:
            stored |= set(keys)
    return report, stored


def test_audited_append_equals_one_batch_after_the_other(spark, folder, scratch):
    postings = table(spark, folder, "payroll_records")
    checked = posting_checks(postings, table(spark, folder, "employees")).collect()
    want, stored = slow_batches({r["payroll_id"]: r for r in checked},
                                {r["payroll_id"]: r["rule"] is not None for r in checked})
    for _ in range(2):  # the second run finds everything stored
        found = workforce.audited_ledger_append(spark, folder, scratch).collect()
        assert {r["batch_minute"]: tuple(r)[1:] for r in found} == want
        rows = spark.read.parquet(f"{scratch}/ledger").select("employee_id", "pay_year", "pay_month").collect()
        assert len(rows) == len(stored) and {tuple(r) for r in rows} == stored


def test_long_chain_of_contending_batches(spark, scratch):
    """Each batch shares a month with the next: every other one is accepted."""
    employees = B.frame(spark, "employees", [B.employee(e) for e in range(20)])
    rows = []
    for e in range(12):
        for month_of in (e, e + 1):
            rows.append(dict(payroll_id=len(rows), employee_id=month_of, pay_month=1, pay_year=2024, basic_salary=B.D(9),
                             processed_on=dt.datetime(2024, 2, 1, 8, e, 30)))
    postings = B.frame(spark, "payroll_records", rows)
    empty = postings.limit(0)
    report = ledger.batch_report(ledger.judged_in_order(postings, employees, empty)).orderBy("batch_minute").collect()
    assert [r["accepted"] for r in report] == [True, False] * 6
