"""The three division rules used for coverage and prevalence percentages.

All rules divide first and then multiply by 100, so that values at band edges come out
exactly as the dashboard computed them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def village_rate(num, den) -> Column:
    """Per-village rate: a zero denominator is replaced by 1 (0/0 = 0, n/0 = 100n)."""
    num, den = _col(num), _col(den)
    return (num / F.when(den == 0, F.lit(1.0)).otherwise(den)) * 100


def group_rate(num, den) -> Column:
    """Per-group rate: n/0 is +/-Infinity by the sign of n, 0/0 is 0."""
    num, den = _col(num), _col(den)
    return (
        F.when(den != 0, (num / den) * 100)
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(0.0))
    )


def total_rate(num, den) -> Column:
    """Headline rate: 0 unless the denominator is positive."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, (num / den) * 100).otherwise(F.lit(0.0))


def null_rate(num, den) -> Column:
    """Rate for panels and trends: null when the denominator is 0."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, (num / den) * 100)


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)
