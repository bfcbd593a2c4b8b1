"""Chains, sketches, scores and forecasts against brute force or held-out data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from builders import attendance, employee, frame
from tallyroll.operators import analytics, graph, models, sketches
from tallyroll.plans import analysis, common


def _brute_chain(emp_dept: dict, dept_mgr: dict) -> dict:
    out = {}
    for e in emp_dept:
        path, cur, cycle = [e], e, False
        while True:
            m = dept_mgr.get(emp_dept[cur])
            if m is None or m not in emp_dept or m == cur:
                break
            if m in path:
                cycle = True
                break
            path.append(m)
            cur = m
        out[e] = (len(path) - 1, path[-1] if len(path) > 1 else None, cycle)
    return out


def test_reporting_chain_matches_brute_force(spark):
    rng = random.Random(3)
    emp_dept = {e: rng.randint(1, 8) for e in range(1, 60)}
    dept_mgr = {d: rng.choice([None, 999] + list(emp_dept)) for d in range(1, 10)}
    employees = frame(spark, "employees", [employee(e, d) for e, d in emp_dept.items()])
    departments = spark.createDataFrame(
        [(d, f"Dept {d}", m, None, dt.datetime(2020, 1, 1)) for d, m in dept_mgr.items()],
        "department_id long, department_name string, manager_id long, location string, "
        "created_at timestamp_ntz")
    got = {r["employee_id"]: (r["depth"], r["top_manager_id"], r["cycle"])
           for r in graph.reporting_chain(employees, departments).collect()}
    assert got == _brute_chain(emp_dept, {d: m for d, m in dept_mgr.items()})


def test_sketches_stay_within_their_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    att = common.table(spark, root, "attendance")
    approx = {r["attendance_date"]: r["approx_employees"]
              for r in sketches.approx_distinct_present_per_day(att).collect()}
    exact = {r[0]: r[1] for r in att.where(
        F.col("employee_id").isNotNull()
        & F.lower(F.trim("status")).isin("present", "half-day"))
        .groupBy("attendance_date").agg(F.count_distinct("employee_id")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(1, 0.05 * n)

    ledger = common.kept_ledger_of(spark, root)
    nets = {}
    for r in ledger.where(F.col("net_salary").isNotNull()).collect():
        nets.setdefault((r["pay_year"], r["pay_month"]), []).append(r["net_salary"])
    for r in sketches.approx_net_pay_quantiles(ledger).collect():
        values = sorted(nets[(r["pay_year"], r["pay_month"])])
        n = len(values)
        assert r["n_rows"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in
                                 range(ranks[0] - 1, ranks[-1] + 1)) <= 0.01 * n + 1


def test_badge_swipers_find_the_shared_badge(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = analysis.frequent_badge_swipers(spark, root).collect()
    total = common.table(spark, root, "attendance").where(
        F.col("employee_id").isNotNull()).count()
    assert got and all(r["approx_rows"] > 0.01 * total for r in got)
    assert max(r["share"] for r in got) > 0.05


def test_absence_forecast_beats_the_company_average_on_a_held_out_month(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    kept = common.kept_attendance_of(spark, root)
    leave = analysis.A.approved_leave(common.kept_leave_of(spark, root))
    forecast = models.absence_forecast(kept, leave, common.table(spark, root, "employees"), 2024, 6)
    actual = (kept.where((F.col("attendance_date") >= "2024-06-01")
                         & (F.col("attendance_date") < "2024-07-01"))
                  .groupBy("employee_id")
                  .agg(F.count_if(F.col("status") == "Absent").alias("actual")))
    rows = forecast.join(actual, "employee_id").collect()
    assert len(rows) > 50
    mean = sum(r["actual"] for r in rows) / len(rows)
    ours = sum(abs(r["predicted_absent_days"] - r["actual"]) for r in rows)
    baseline = sum(abs(mean - r["actual"]) for r in rows)
    assert ours < baseline


def test_anomaly_scores_flag_a_made_up_outlier(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ledger = common.kept_ledger_of(spark, root)
    target = ledger.where(F.col("net_salary").isNotNull()).orderBy("payroll_id").first()
    # A made-up posting error: one month's net pay multiplied by forty.
    bumped = ledger.withColumn(
        "net_salary", F.when(F.col("payroll_id") == target["payroll_id"],
                             (F.col("net_salary") * 40).cast("decimal(12,2)"))
                       .otherwise(F.col("net_salary")))
    scores = models.payroll_anomaly_scores(bumped, common.table(spark, root, "employees"),
                                           common.table(spark, root, "salaries"))
    row = scores.where(F.col("payroll_id") == target["payroll_id"]).first()
    assert row["flagged"]
    share = scores.where("flagged").count() / scores.count()
    assert share < 0.1


def _brute_leave_periods(requests: list[tuple]) -> set:
    """Maximal runs of consecutive covered days per employee, with their request counts."""
    days: dict[int, set] = {}
    kept = [(e, s, t) for _, e, s, t, status in requests if status == "Approved" and t >= s]
    for e, s, t in kept:
        days.setdefault(e, set()).update(s + dt.timedelta(n) for n in range((t - s).days + 1))
    out = set()
    for e, covered in days.items():
        ordered = sorted(covered)
        run_start = prev = ordered[0]
        for d in ordered[1:] + [None]:
            if d is not None and (d - prev).days == 1:
                prev = d
                continue
            n = sum(1 for k, s, t in kept if k == e and run_start <= s and t <= prev)
            out.add((e, run_start, prev, (prev - run_start).days + 1, n))
            if d is not None:
                run_start = prev = d
    return out


def test_merged_leave_periods_match_covered_day_runs(spark):
    rng = random.Random(7)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(1, 400):
        # Employee 1 files most requests, many on the same start days.
        e = 1 if i % 3 else rng.randint(2, 6)
        s = base + dt.timedelta(rng.randint(0, 60) if e == 1 else rng.randint(0, 200))
        t = s + dt.timedelta(rng.randint(-2, 4))
        status = rng.choice(["Approved", "Approved", "Approved", "Pending", "Rejected"])
        rows.append((i, e, s, t, status))
    leave = frame(spark, "leave_requests", [
        dict(leave_id=i, employee_id=e, leave_type="Annual", start_date=s, end_date=t,
             status=st, requested_on=dt.datetime(2024, 1, 1)) for i, e, s, t, st in rows])
    got = {tuple(r) for r in analytics.merged_leave_periods(leave).collect()}
    assert got == _brute_leave_periods(rows)


def test_few_repeated_days_are_found_without_shuffling_the_feed(spark):
    day = dt.date(2024, 5, 2)
    rows = [attendance(1, 1, day), attendance(1, 1, day), attendance(2, 2, day), attendance(3, 2, day, "Absent"),
            attendance(4, None, day), attendance(5, None, day)]
    found = analytics.duplicate_attendance_groups(frame(spark, "attendance", rows))
    assert [tuple(r) for r in found.collect()] == [(2, day, 2, 2, 3, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
