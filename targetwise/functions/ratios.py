"""Guarded class ratios and sampling fractions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pn_ratio(pos, neg) -> Column:
    """Positives over negatives: +Infinity when only positives, 0.0 when neither."""
    pos, neg = _c(pos), _c(neg)
    return (
        F.when(neg > 0, pos.cast("double") / neg.cast("double"))
        .when(pos > 0, F.lit(float("inf")))
        .otherwise(F.lit(0.0))
    )


def capped_fraction(ratio, np_ratio: float) -> Column:
    """Negative sampling fraction ``min(1, np_ratio * ratio)``; 1 for an infinite ratio."""
    ratio = _c(ratio)
    return F.least(F.lit(1.0), F.lit(float(np_ratio)) * ratio)


def window_fraction(pos, neg, np_ratio: float) -> Column:
    """Sampling fraction from a window's counts: ``min(1, r*P/N)``, 1 when N = 0."""
    pos, neg = _c(pos), _c(neg)
    return F.when(neg == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.lit(float(np_ratio)) * pos.cast("double") / neg.cast("double"))
    )


def share(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    num, den = _c(num), _c(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))
