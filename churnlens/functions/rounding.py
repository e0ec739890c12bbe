"""Exact rounding of ratios.

Relational reports round half away from zero; document reports round half to
even.  A ratio such as ``churned / customers * 100`` is rounded from its exact
rational value with integer arithmetic on ``decimal(38,0)``, never from a
binary double, so a value such as 1.005 rounds the same way on every engine
and at any row count.  Results are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"
# Inputs are counts (scale 0) or money (scale 2); scaling both by 10^4 turns
# either into an exact integer without changing the ratio.
_LIFT = 10_000


def _as_int(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast("decimal(38,4)") * F.lit(_LIFT)).cast(_INT)


def _floor_div(x: Column, y: Column) -> Column:
    """Exact ``floor(x / y)`` for ``y > 0`` on decimal(38,0) values."""
    return ((x - F.pmod(x, y)) / y).cast(_INT)


def round_ratio(num: Column | str, den: Column | str, scale: int = 1, places: int = 2,
                mode: str = "half_up") -> Column:
    """``num * scale / den`` rounded to ``places`` decimals, as a double.

    ``num`` and ``den`` are counts or money amounts.  ``mode`` is ``half_up``
    (half away from zero) or ``half_even``.  Null when ``den`` is 0 or null, or
    when ``num`` is null.
    """
    n, d = _as_int(num), _as_int(den)
    sign = F.when(n * d < 0, F.lit(-1)).otherwise(F.lit(1))
    n, d = F.abs(n), F.abs(d)
    mult = F.lit(scale * 10**places).cast(_INT)
    unit = F.lit(10**places).cast("double")
    if mode == "half_up":
        k = _floor_div(n * mult * 2 + d, d * 2)
    elif mode == "half_even":
        base = _floor_div(n * mult, d)
        twice_rem = (n * mult - base * d) * 2
        bump = (twice_rem > d) | ((twice_rem == d) & (F.pmod(base, F.lit(2).cast(_INT)) == 1))
        k = base + F.when(bump, 1).otherwise(0)
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    return F.when(d != 0, sign * k.cast("double") / unit)


def pct_half_up(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den * 100`` rounded half away from zero; null when ``den`` is 0."""
    return round_ratio(num, den, 100, places, "half_up")


def pct_half_even(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den * 100`` rounded half to even; null when ``den`` is 0."""
    return round_ratio(num, den, 100, places, "half_even")


def round_money_half_up(value: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(value, places).cast("double")
