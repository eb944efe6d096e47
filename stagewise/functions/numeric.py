"""Exact decimal ratios with half-away-from-zero rounding.

Report rates are ``ROUND(100 * n / d, 2)`` in exact decimal arithmetic: the
operands are cast to DECIMAL(20,2) so the quotient keeps 18 fractional
digits before ``round`` (HALF_UP, i.e. away from zero) is applied. A zero
denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPERAND = T.DecimalType(20, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """A money amount as DECIMAL(18,2)."""
    return _col(c).cast(T.DecimalType(18, 2))


def div_round(num, den, digits: int = 2) -> Column:
    """ROUND(num / den, digits) as DECIMAL(18, digits); NULL when den is 0."""
    n = _col(num).cast(_OPERAND)
    d = _col(den).cast(_OPERAND)
    quotient = n / F.nullif(d, F.lit(0).cast(_OPERAND))
    return F.round(quotient, digits).cast(T.DecimalType(18, digits))


def pct(num, den, digits: int = 2) -> Column:
    """ROUND(100 * num / den, digits); NULL when den is 0."""
    return div_round(_col(num) * F.lit(100), den, digits)


def mean_round(total, count, digits: int) -> Column:
    """A mean from a sum and a count, rounded exactly."""
    return div_round(total, count, digits)


def sql_div(num: str, den: str, digits: int = 2) -> str:
    """SQL text of ROUND(num / den, digits), NULL when den is 0.

    For engines whose decimal division yields a double: the quotient is
    brought back to an 8-digit decimal before the half-away-from-zero round.
    """
    return f"round(CAST(({num}) * 1.0 / nullif({den}, 0) AS DECIMAL(38,8)), {digits})"


def sql_pct(num: str, den: str, digits: int = 2) -> str:
    """SQL text of ROUND(100 * num / den, digits), NULL when den is 0."""
    return sql_div(f"100.0 * ({num})", den, digits)
