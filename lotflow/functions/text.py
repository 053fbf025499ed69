"""Typed-text rules: upper-casing, empty fields and hourly-rate text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable hourly rate after trimming spaces: optional sign, digits with an
# optional point (or a point and digits), optional exponent.
RATE_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Rates of this magnitude or more are refused: they could overflow a fee.
RATE_LIMIT = 1e9


def upper_text(c: Column) -> Column:
    """Full Unicode upper case ('ç' to 'Ç', 'ß' to 'SS'); no trimming; NULL stays NULL."""
    return F.upper(c)


def is_empty(c: Column) -> Column:
    """NULL or the empty string. A value of only spaces counts as filled."""
    return c.isNull() | (c == F.lit(""))


def parse_rate(text: Column) -> Column:
    """The hourly rate typed on an exit form, or NULL when it is not usable.

    Usable means: after trimming surrounding spaces, a finite decimal number
    whose magnitude is below :data:`RATE_LIMIT`. ``'5,00'``, ``''``, ``'NaN'``,
    ``'inf'``, ``'1e12'`` and ``'R$ 5'`` are not; ``'0'`` and ``'-2'`` are.
    """
    t = F.trim(text)
    value = t.try_cast("double")
    return F.when(t.rlike(RATE_TEXT_PATTERN) & (F.abs(value) < F.lit(RATE_LIMIT)), value)


def is_bad_rate(text: Column) -> Column:
    """A rate was typed (not NULL) but it is not usable."""
    return text.isNotNull() & parse_rate(text).isNull()
