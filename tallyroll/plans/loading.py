"""Load jobs: validate a raw feed, write the kept rows as a table and the
rejected rows, with the rule each broke, as a quarantine table.

Each job writes under ``out_dir`` (a fresh folder under the shared folder when
not given) and returns the kept table read back from storage, so what the
caller sees is what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import loads as L
from tallyroll.operators.audits import foreign_key_violations
from tallyroll.plans.common import table
from tallyroll.schemas import ATTENDANCE_COLUMNS, LEDGER_COLUMNS
from tallyroll.session import new_run_dir
from tallyroll.sources import write_table


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or new_run_dir(spark, label)


def attendance_batch_load(spark: SparkSession, root: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Kept attendance, partitioned by year and month of the attendance date."""
    out = _out(spark, out_dir, "attendance-load")
    kept, rejected = L.attendance_batch_load(table(spark, root, "attendance"),
                                             table(spark, root, "employees"))
    write_table(kept.withColumn("attendance_year", F.year("attendance_date"))
                    .withColumn("attendance_month", F.month("attendance_date")),
                f"{out}/attendance", ["attendance_year", "attendance_month"])
    write_table(rejected, f"{out}/attendance_quarantine", ["rule"])
    return spark.read.parquet(f"{out}/attendance").select(*ATTENDANCE_COLUMNS)


def payroll_posting_load(spark: SparkSession, root: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Kept ledger postings, partitioned by pay year and month."""
    out = _out(spark, out_dir, "posting-load")
    kept, rejected = L.payroll_posting_load(table(spark, root, "payroll_records"),
                                            table(spark, root, "employees"))
    write_table(kept, f"{out}/ledger", ["pay_year", "pay_month"])
    write_table(rejected, f"{out}/ledger_quarantine", ["rule"])
    return spark.read.parquet(f"{out}/ledger").select(*LEDGER_COLUMNS)


def employee_directory_load(spark: SparkSession, root: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Kept departments and employees, each with its quarantine; returns employees."""
    out = _out(spark, out_dir, "directory-load")
    employees = table(spark, root, "employees")
    kept_d, kept_e, rej_d, rej_e = L.employee_directory_load(
        table(spark, root, "departments"), employees)
    write_table(kept_d, f"{out}/departments")
    write_table(rej_d, f"{out}/departments_quarantine")
    # Employees are judged against the departments as written.
    write_table(kept_e, f"{out}/employees")
    write_table(rej_e, f"{out}/employees_quarantine")
    return spark.read.parquet(f"{out}/employees").select(*employees.columns)


def salary_structure_load(spark: SparkSession, root: str, out_dir: str | None = None
                          ) -> DataFrame:
    out = _out(spark, out_dir, "salary-load")
    salaries = table(spark, root, "salaries")
    kept, rejected = L.salary_structure_load(salaries, table(spark, root, "employees"))
    write_table(kept, f"{out}/salaries")
    write_table(rejected, f"{out}/salaries_quarantine", ["rule"])
    return spark.read.parquet(f"{out}/salaries").select(*salaries.columns)


def leave_request_load(spark: SparkSession, root: str, out_dir: str | None = None
                       ) -> DataFrame:
    out = _out(spark, out_dir, "leave-load")
    kept, rejected = L.leave_request_load(table(spark, root, "leave_requests"),
                                          table(spark, root, "employees"))
    write_table(kept, f"{out}/leave_requests")
    write_table(rejected, f"{out}/leave_requests_quarantine", ["rule"])
    return spark.read.parquet(f"{out}/leave_requests").select(*kept.columns)


def company_database_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven raw tables into a folder in which every foreign key holds.

    Only employees that are loaded count for the tables that refer to them, and a
    department whose manager isn't loaded loses the manager. Rejected rows go to
    quarantine with their rule. Returns one row per table with its counts.
    """
    out = _out(spark, out_dir, "database")
    names = ("departments", "employees", "salaries", "attendance", "leave_requests",
             "payroll_records", "tax_brackets")
    raw = {name: table(spark, root, name) for name in names}
    departments, employees, rejected_d, rejected_e = L.employee_directory_load(
        raw["departments"], raw["employees"])
    write_table(employees, f"{out}/employees.parquet")
    staff = spark.read.parquet(f"{out}/employees.parquet")
    managers = staff.select(F.col("employee_id").alias("_manager"))
    managed = (departments.join(managers, F.col("manager_id") == F.col("_manager"), "left")
               .withColumn("manager_id", F.col("_manager")).select(*raw["departments"].columns))
    loads = {"departments": (managed, rejected_d), "employees": (None, rejected_e),
             "salaries": L.salary_structure_load(raw["salaries"], staff),
             "attendance": L.attendance_batch_load(raw["attendance"], staff),
             "leave_requests": L.leave_request_load(raw["leave_requests"], staff),
             "payroll_records": L.payroll_posting_load(raw["payroll_records"], staff),
             "tax_brackets": (raw["tax_brackets"], None)}
    counts, stored = [], {}
    for name, (kept, rejected) in loads.items():
        path = f"{out}/{name}.parquet"
        if kept is not None:
            write_table(kept, path)
        if rejected is not None:
            write_table(rejected, f"{out}/{name}_quarantine")
        stored[name] = spark.read.parquet(path)
        loaded = F.lit(stored[name].count()).cast("long")
        counts.append(raw[name].agg(F.count_distinct(raw[name].columns[0]).alias("input_rows"))
                      .select(F.lit(name).alias("table_name"), "input_rows",
                              loaded.alias("loaded_rows"),
                              (F.col("input_rows") - loaded).alias("rejected_rows")))
    broken = foreign_key_violations(stored).first()
    if broken is not None:
        raise ValueError(f"{broken['table_name']}.{broken['rule']} names a missing row: {broken}")
    return reduce(DataFrame.unionByName, counts)
