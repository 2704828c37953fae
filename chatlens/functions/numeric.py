"""Exact rounding helpers.

Ratios of counts are rounded with integer arithmetic so that half-way cases go up exactly,
and score sums are carried as decimals so that they do not depend on the order of addition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_SUM_TYPE = "decimal(38,18)"


def ratio_half_up(num: Column, den: Column, dp: int) -> Column:
    """``num / den`` rounded half away from zero to ``dp`` places, exactly, as a double.

    Both arguments are integers. Null when ``den`` is zero or null.
    """
    scale = 10 ** dp
    num = num.cast("long")
    den = den.cast("long")
    mag = F.floor((F.abs(num) * (2 * scale) + F.abs(den)) / (F.abs(den) * 2)).cast("long")
    # floor of a double quotient can be off by one for huge operands; correct it exactly.
    two_den = F.abs(den) * 2
    target = F.abs(num) * (2 * scale) + F.abs(den)
    mag = (F.when(mag * two_den > target, mag - 1)
           .when((mag + 1) * two_den <= target, mag + 1)
           .otherwise(mag))
    signed = F.when(F.signum(num) * F.signum(den) < 0, -mag).otherwise(mag)
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(signed / F.lit(float(scale)))


def score_units(score: Column) -> Column:
    """A score as an exact decimal, so sums are the same in any order or batch split."""
    return score.cast(SCORE_SUM_TYPE)

