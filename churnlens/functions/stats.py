"""Chi-square test of independence on a 2x2 table, as column expressions.

The four cell counts arrive as columns of one row (or of one row per group),
so the statistic is computed on the executors next to the counts, with no
collect.  The p-value is the upper tail of the chi-square distribution,
``Q(dof / 2, chi2 / 2)``, evaluated by the regularized incomplete gamma
function of Apache Commons Math, which ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHA = 0.05


def _d(c: Column) -> Column:
    return c.cast("double")


def chi_square_tail(chi2: Column, dof: Column) -> Column:
    """Probability of a statistic of at least ``chi2``; 1 without degrees of freedom."""
    tail = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        _d(dof) / 2.0,
        chi2 / 2.0,
    ).cast("double")
    return F.when(dof == 0, F.lit(1.0)).otherwise(tail)


def chi_square_columns(a: Column, b: Column, c: Column, d: Column, alpha: float = ALPHA) -> dict[str, Column]:
    """Test columns for the table ``[[a, b], [c, d]]`` (rows: used/unused, columns: churned/retained).

    A row or column whose total is zero is dropped; ``dof`` is
    ``(rows - 1) * (columns - 1)``.  With one degree of freedom Yates'
    continuity correction applies, ``sum(max(|O - E| - 0.5, 0)^2 / E)``;
    otherwise the plain Pearson sum.  ``dof = 0`` gives ``chi2 = 0`` and
    ``p = 1``.  ``min_expected`` is the smallest expected count of the kept
    cells.
    """
    r1, r2 = a + b, c + d
    c1, c2 = a + c, b + d
    n = r1 + r2
    rows = F.when(r1 > 0, 1).otherwise(0) + F.when(r2 > 0, 1).otherwise(0)
    cols = F.when(c1 > 0, 1).otherwise(0) + F.when(c2 > 0, 1).otherwise(0)
    dof = (F.greatest(rows - 1, F.lit(0)) * F.greatest(cols - 1, F.lit(0))).cast("int")

    cells = [(a, r1, c1), (b, r1, c2), (c, r2, c1), (d, r2, c2)]
    expected = [_d(rt) * _d(ct) / _d(n) for _, rt, ct in cells]
    kept = [(rt > 0) & (ct > 0) for _, rt, ct in cells]

    def term(o: Column, e: Column, keep: Column) -> Column:
        diff = F.abs(_d(o) - e)
        yates = F.greatest(diff - 0.5, F.lit(0.0))
        dev = F.when(dof == 1, yates).otherwise(diff)
        return F.when(keep, dev * dev / e).otherwise(F.lit(0.0))

    chi2 = F.when(dof == 0, F.lit(0.0)).otherwise(
        sum((term(o, e, k) for (o, _, _), e, k in zip(cells, expected, kept)), F.lit(0.0))
    )
    p_value = chi_square_tail(chi2, dof)
    min_expected = F.least(*[F.when(k, e) for e, k in zip(expected, kept)])
    return {
        "chi2": chi2,
        "dof": dof,
        "p_value": p_value,
        "min_expected": min_expected,
        "reject_null": p_value < F.lit(alpha),
    }


def expected_cells_ok(a: Column, b: Column, c: Column, d: Column, minimum: float = 5.0) -> Column:
    """True when every expected count of the full 2x2 table is at least ``minimum``."""
    r1, r2 = a + b, c + d
    c1, c2 = a + c, b + d
    n = _d(r1 + r2)
    exp = [_d(r) * _d(k) / n for r in (r1, r2) for k in (c1, c2)]
    return F.least(*exp) >= F.lit(minimum)
