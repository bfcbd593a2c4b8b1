"""Small typed tables built in the tests. All people, ids and amounts here are
made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyroll.schemas import SCHEMAS

D = Decimal
TS = dt.datetime(2024, 1, 1, 8, 0, 0)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of table ``name``; columns missing from a row are NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows],
                                 SCHEMAS[name])


def employee(eid: int, dept: int = 1, active: bool | None = True, **kw) -> dict:
    row = dict(employee_id=eid, first_name=f"First{eid}", last_name=f"Last{eid}",
               email=f"person{eid}@example.test", hire_date=dt.date(2020, 1, 1),
               department_id=dept, employment_type="Full-Time", is_active=active,
               created_at=TS)
    row.update(kw)
    return row


def salary(sid: int, eid: int, basic: str, allowances=("0.00", "0.00", "0.00", "0.00"),
           **kw) -> dict:
    h, t, m, o = (None if a is None else D(a) for a in allowances)
    row = dict(salary_id=sid, employee_id=eid, basic_salary=D(basic), house_allowance=h,
               transport_allowance=t, medical_allowance=m, other_allowance=o,
               effective_date=dt.date(2023, 1, 1))
    row.update(kw)
    return row


def attendance(aid: int, eid: int, day: dt.date, status: str | None = "Present",
               check_in: int | None = 9 * 3600, **kw) -> dict:
    row = dict(attendance_id=aid, employee_id=eid, attendance_date=day, check_in=check_in,
               check_out=17 * 3600, status=status, late_minutes=0,
               recorded_at=dt.datetime.combine(day, dt.time(18, 0)))
    row.update(kw)
    return row
