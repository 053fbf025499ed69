"""Money: cents rounding, pricing and the 'R$' display form.

Fees are doubles rounded to cents by the exact binary value of the double,
with exact ties going to the even cent: 0.015 gives 0.01, 0.025 gives 0.03,
0.125 gives 0.12 and 2.675 gives 2.67. ``round`` and ``bround`` both round the
decimal text of the double instead and disagree on such values, while the
pattern form of ``format_number`` rounds the exact value half-even. Amounts are
then kept as ``DECIMAL(18,2)`` so sums do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotflow.functions.times import billed_hours

MONEY = "decimal(18,2)"

DEFAULT_HOURLY_RATE = 5.0


def _fixed(x: Column, pattern: str) -> Column:
    return F.call_function("format_number", x, F.lit(pattern))


def round_cents(x: Column) -> Column:
    """A double rounded to cents by its exact binary value, as ``DECIMAL(18,2)``."""
    return _fixed(x, "0.00").cast(MONEY)


def price(entry_ts: Column, exit_ts: Column, rate: Column) -> Column:
    """Fee of a stay: billed hours times the hourly rate, rounded to cents.

    Strictly pro rata: no minimum, grace period, cap or per-type tariff. A
    negative duration gives a negative fee.
    """
    return round_cents(billed_hours(entry_ts, exit_ts) * rate)


def two_decimals(x: Column) -> Column:
    """Text with two decimals, a point and no grouping ('12.50', '-3.00')."""
    return _fixed(x, "0.00")


def one_decimal(x: Column) -> Column:
    """Text with one decimal, a point and no grouping; exact value, ties to even."""
    return _fixed(x, "0.0")


def reais(x: Column) -> Column:
    """'R$ ' and the amount to two decimals."""
    return F.concat(F.lit("R$ "), two_decimals(x))
