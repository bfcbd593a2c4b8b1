"""Column expressions shared by the jobs; all are Spark built-ins (no UDFs)."""

from tallyroll.functions.pay import (
    absence_deduction,
    attendance_hold,
    late_deduction,
    late_minutes,
    money,
    percent_2dp,
    provident_fund,
    tax_band,
    tax_for_rate,
)
from tallyroll.functions.text import canonical, clean, code_of, is_null_or_allowed, value_of
from tallyroll.functions.time import month_range, period_filter

__all__ = [
    "absence_deduction", "attendance_hold", "canonical", "clean", "code_of", "is_null_or_allowed",
    "late_deduction", "late_minutes", "money", "month_range", "percent_2dp",
    "period_filter", "provident_fund", "tax_band", "tax_for_rate", "value_of",
]
