"""Pay rules that a payroll department tunes, kept in one frozen object.

The defaults are the company's standing rules: the shift starts at 09:00, a
month is paid as 22 working days, lateness costs 5.00 per minute, the provident
fund takes 5% of basic pay, pay is held when more than half of the recorded
days are absences, and tax is one flat rate on the whole gross, chosen by band.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Built-in monthly tax bands: (inclusive upper bound of gross, percent rate);
# None means no upper bound.
DEFAULT_TAX_BANDS: tuple[tuple[Decimal | None, int], ...] = (
    (Decimal("25000.00"), 0),
    (Decimal("50000.00"), 5),
    (Decimal("100000.00"), 10),
    (Decimal("200000.00"), 20),
    (None, 30),
)


@dataclass(frozen=True)
class PayrollPolicy:
    shift_start_seconds: int = 9 * 3600
    working_days: int = 22
    late_penalty_per_minute: Decimal = Decimal("5.00")
    provident_fund_percent: int = 5
    hold_absence_ratio: float = 0.5
    tax_bands: tuple[tuple[Decimal | None, int], ...] = field(default=DEFAULT_TAX_BANDS)


DEFAULT_POLICY = PayrollPolicy()

# The reporting clock used by the standard reports: the close of June 2024.
STANDARD_AS_OF = dt.datetime(2024, 6, 30, 0, 0, 0)
