"""Pay arithmetic in exact decimals.

Every part of a pay slip is computed exactly and rounded once, half away from
zero, to cents (Spark's decimal cast rounds that way). Rates are Decimal or
integer literals, never floats, so no column silently turns into a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.policy import DEFAULT_POLICY, PayrollPolicy
from tallyroll.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Round to cents, half away from zero, as decimal(12,2)."""
    return _col(c).cast(MONEY)


def late_minutes(status: Column | str, check_in: Column | str,
                 policy: PayrollPolicy = DEFAULT_POLICY) -> Column:
    """Whole minutes after shift start for a Present record, else 0.

    ``status`` must already be canonical. 09:00:59 gives 0, 09:01:00 gives 1.
    """
    start = policy.shift_start_seconds
    ci = _col(check_in)
    late = (F.floor(ci / F.lit(60)) - F.lit(start // 60)).cast("int")
    return (F.when((_col(status) == F.lit("Present")) & (ci > F.lit(start)), late)
            .otherwise(F.lit(0)))


def tax_band(gross: Column | str, policy: PayrollPolicy = DEFAULT_POLICY) -> Column:
    """Percent rate of the band the gross falls in (upper bounds inclusive)."""
    g = _col(gross)
    out = None
    for upper, rate in policy.tax_bands:
        cond = g.isNotNull() if upper is None else g <= F.lit(upper)
        out = F.when(cond, F.lit(rate)) if out is None else out.when(cond, F.lit(rate))
    return out


def tax_for_rate(gross: Column | str, rate: Column | str) -> Column:
    """``gross x rate / 100`` on the whole gross, rounded to cents."""
    return money(_col(gross) * _col(rate) / F.lit(100))


def provident_fund(basic: Column | str, policy: PayrollPolicy = DEFAULT_POLICY) -> Column:
    return money(_col(basic) * F.lit(policy.provident_fund_percent) / F.lit(100))


def late_deduction(minutes: Column | str, penalty: Decimal | Column) -> Column:
    rate = penalty if isinstance(penalty, Column) else F.lit(Decimal(penalty))
    return money(F.coalesce(_col(minutes), F.lit(0)).cast("long") * rate)


def absence_deduction(basic: Column | str, days_absent: Column | str,
                      working_days: int | Column) -> Column:
    """``basic x days_absent / working_days``: multiply first, round once."""
    wd = working_days if isinstance(working_days, Column) else F.lit(int(working_days))
    return money(_col(basic) * F.coalesce(_col(days_absent), F.lit(0)) / wd)


def attendance_hold(days_worked: Column | str, days_absent: Column | str,
                    policy: PayrollPolicy = DEFAULT_POLICY) -> Column:
    """True when absent / (worked + absent) is above the hold ratio.

    A NULL count or a 0/0 ratio is not a hold.
    """
    w, a = _col(days_worked), _col(days_absent)
    ratio = F.try_divide(a.cast("double"), (w + a).cast("double"))
    return F.coalesce(w.isNotNull() & a.isNotNull() & (ratio > F.lit(policy.hold_absence_ratio)),
                      F.lit(False))


def percent_2dp(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator x 100`` rounded half up to 2 places, exactly.

    Integer arithmetic on hundredths of a percent; NULL when the denominator is 0.
    """
    n, d = _col(numerator).cast("long"), _col(denominator).cast("long")
    x = n * F.lit(20000) + d
    y = d * F.lit(2)
    # x - pmod(x, y) is a multiple of y, so the decimal quotient is exact.
    hundredths = F.when(d != 0, ((x - F.pmod(x, y)).cast("decimal(38,0)")
                                 / y.cast("decimal(38,0)")).cast("decimal(9,0)"))
    return (hundredths / F.lit(100)).cast("decimal(5,2)")
