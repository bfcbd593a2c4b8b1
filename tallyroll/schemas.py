"""Declared schemas of the pay and attendance tables, with their rules as data.

Every read goes through these schemas, so a feed that changes a column type
fails at the scan instead of silently changing arithmetic. Parquet hands every
column back as nullable; the rules below (required columns, keys, enumerations,
lengths) are enforced by the audits and loaders, not by the StructType.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 2)
PENALTY = T.DecimalType(8, 4)
MONEY_SUM = T.DecimalType(22, 2)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


L, I, S, D, B, TS = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.DateType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)

SCHEMAS: dict[str, T.StructType] = {
    "departments": T.StructType(
        [_f("department_id", L), _f("department_name", S), _f("manager_id", L),
         _f("location", S), _f("created_at", TS)]
    ),
    "employees": T.StructType(
        [_f("employee_id", L), _f("first_name", S), _f("last_name", S), _f("email", S),
         _f("phone", S), _f("hire_date", D), _f("department_id", L), _f("job_title", S),
         _f("employment_type", S), _f("is_active", B), _f("created_at", TS)]
    ),
    "salaries": T.StructType(
        [_f("salary_id", L), _f("employee_id", L), _f("basic_salary", MONEY),
         _f("house_allowance", MONEY), _f("transport_allowance", MONEY),
         _f("medical_allowance", MONEY), _f("other_allowance", MONEY),
         _f("effective_date", D)]
    ),
    "attendance": T.StructType(
        [_f("attendance_id", L), _f("employee_id", L), _f("attendance_date", D),
         _f("check_in", I), _f("check_out", I), _f("status", S), _f("late_minutes", I),
         _f("recorded_at", TS)]
    ),
    "attendance_corrections": T.StructType(
        [_f("correction_id", L), _f("attendance_id", L), _f("check_in", I),
         _f("check_out", I), _f("status", S), _f("corrected_by", L), _f("corrected_at", TS)]
    ),
    "leave_requests": T.StructType(
        [_f("leave_id", L), _f("employee_id", L), _f("leave_type", S), _f("start_date", D),
         _f("end_date", D), _f("status", S), _f("approved_by", L), _f("requested_on", TS)]
    ),
    "payroll_records": T.StructType(
        [_f("payroll_id", L), _f("employee_id", L), _f("pay_month", I), _f("pay_year", I),
         _f("basic_salary", MONEY), _f("total_allowances", MONEY), _f("tax_deduction", MONEY),
         _f("provident_fund", MONEY), _f("late_deduction", MONEY),
         _f("absence_deduction", MONEY), _f("other_deductions", MONEY),
         _f("days_worked", I), _f("days_absent", I), _f("processed_on", TS),
         _f("payment_status", S)]
    ),
    "payroll_adjustments": T.StructType(
        [_f("adjustment_id", L), _f("payroll_id", L), _f("other_deductions", MONEY),
         _f("payment_status", S), _f("reason", S), _f("adjusted_at", TS)]
    ),
    "removal_requests": T.StructType(
        [_f("request_id", L), _f("employee_id", L), _f("requested_by", L),
         _f("requested_at", TS)]
    ),
    "tax_brackets": T.StructType(
        [_f("tax_bracket_id", L), _f("min_income", MONEY), _f("max_income", MONEY),
         _f("tax_rate", RATE), _f("description", S)]
    ),
    "leave_entitlements": T.StructType(
        [_f("entitlement_id", L), _f("leave_type", S), _f("employment_type", S),
         _f("days_per_year", I)]
    ),
    "salary_history": T.StructType(
        [_f("structure_id", L), _f("employee_id", L), _f("basic_salary", MONEY),
         _f("house_allowance", MONEY), _f("transport_allowance", MONEY),
         _f("medical_allowance", MONEY), _f("other_allowance", MONEY),
         _f("effective_date", D), _f("entered_at", TS)]
    ),
    "work_schedules": T.StructType(
        [_f("schedule_id", L), _f("employee_id", L), _f("valid_from", D), _f("valid_to", D),
         _f("weekdays", T.ArrayType(I))]
    ),
    "company_holidays": T.StructType(
        [_f("holiday_id", L), _f("holiday_date", D), _f("holiday_name", S)]
    ),
}

# What an omitted column holds. NOW stands for the time of the load.
NOW = "now"
DEFAULTS: dict[str, dict[str, object]] = {
    "departments": {"created_at": NOW},
    "employees": {"employment_type": "Full-Time", "is_active": True, "created_at": NOW},
    "salaries": {"house_allowance": 0, "transport_allowance": 0, "medical_allowance": 0,
                 "other_allowance": 0, "effective_date": NOW},
    "attendance": {"status": "Present", "late_minutes": 0},
    "leave_requests": {"status": "Pending", "requested_on": NOW},
    "payroll_records": {"total_allowances": 0, "tax_deduction": 0, "provident_fund": 0,
                        "late_deduction": 0, "absence_deduction": 0, "other_deductions": 0,
                        "processed_on": NOW, "payment_status": "Pending"},
}

# Column order of one ledger row as the payroll run writes it and reports read it.
LEDGER_COLUMNS: list[str] = [
    "payroll_id", "employee_id", "pay_month", "pay_year", "basic_salary",
    "total_allowances", "gross_salary", "tax_deduction", "provident_fund",
    "late_deduction", "absence_deduction", "other_deductions", "total_deductions",
    "net_salary", "days_worked", "days_absent", "processed_on", "payment_status",
]

ATTENDANCE_COLUMNS: list[str] = [
    "attendance_id", "employee_id", "attendance_date", "check_in", "check_out",
    "status", "late_minutes", "recorded_at",
]

# Allowed values of the enumerated columns, in their canonical spelling.
EMPLOYMENT_TYPES = ("Full-Time", "Part-Time", "Contract")
ATTENDANCE_STATUSES = ("Present", "Absent", "Half-Day", "Leave", "Holiday")
LEAVE_TYPES = ("Annual", "Sick", "Maternity", "Paternity", "Unpaid")
LEAVE_STATUSES = ("Pending", "Approved", "Rejected")
PAYMENT_STATUSES = ("Pending", "Paid", "On-Hold")

# Required (NOT NULL) columns per core table; the first column is the row id.
REQUIRED: dict[str, tuple[str, ...]] = {
    "departments": ("department_id", "department_name"),
    "employees": ("employee_id", "first_name", "last_name", "email", "hire_date",
                  "department_id"),
    "salaries": ("salary_id", "employee_id", "basic_salary", "effective_date"),
    "attendance": ("attendance_id", "employee_id", "attendance_date"),
    "leave_requests": ("leave_id", "employee_id", "leave_type", "start_date", "end_date"),
    "payroll_records": ("payroll_id", "employee_id", "pay_month", "pay_year",
                        "basic_salary"),
    "tax_brackets": ("tax_bracket_id", "min_income", "tax_rate"),
}

# Primary and unique keys per table; text keys compare trimmed and case-blind.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "departments": (("department_id",), ("department_name",)),
    "employees": (("employee_id",), ("email",)),
    "salaries": (("salary_id",), ("employee_id",)),
    "attendance": (("attendance_id",), ("employee_id", "attendance_date")),
    "payroll_records": (("payroll_id",), ("employee_id", "pay_month", "pay_year")),
}

DOMAINS: dict[str, tuple[tuple[str, tuple[str, ...]], ...]] = {
    "employees": (("employment_type", EMPLOYMENT_TYPES),),
    "attendance": (("status", ATTENDANCE_STATUSES),),
    "leave_requests": (("leave_type", LEAVE_TYPES), ("status", LEAVE_STATUSES)),
    "payroll_records": (("payment_status", PAYMENT_STATUSES),),
}

# Declared maximum string lengths, in characters.
MAX_LENGTHS: dict[str, tuple[tuple[str, int], ...]] = {
    "departments": (("department_name", 100), ("location", 100)),
    "employees": (("first_name", 50), ("last_name", 50), ("email", 100), ("phone", 20),
                  ("job_title", 100), ("employment_type", 20)),
    "attendance": (("status", 20),),
    "leave_requests": (("leave_type", 50), ("status", 20)),
    "payroll_records": (("payment_status", 20),),
    "tax_brackets": (("description", 100),),
}

# Foreign keys: (table, column) -> (parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("departments", "manager_id", "employees", "employee_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("salaries", "employee_id", "employees", "employee_id"),
    ("attendance", "employee_id", "employees", "employee_id"),
    ("leave_requests", "employee_id", "employees", "employee_id"),
    ("payroll_records", "employee_id", "employees", "employee_id"),
)

SECONDS_PER_DAY = 86_400

# A ledger row as the payroll run and the posting load write it: the posting
# columns plus the derived gross, total deductions and net.
_LEDGER_TYPES = {f.name: f.dataType for f in SCHEMAS["payroll_records"].fields}
_LEDGER_TYPES.update(gross_salary=MONEY, total_deductions=MONEY, net_salary=MONEY)
LEDGER_SCHEMA = T.StructType([_f(c, _LEDGER_TYPES[c]) for c in LEDGER_COLUMNS])
