"""Null-safe numeric helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL so that aggregates and comparisons skip it."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def text_to_double(c: Column | str) -> Column:
    """Parse scraped text ("117", ".456"); "", "--" and other text give null, as does "nan"."""
    return nan_to_null(F.trim(col_of(c)).try_cast("double"))


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; null stays null (greatest/least alone would turn null into a bound)."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def ratio_or_one(numer: Column | str, denom: Column | str) -> Column:
    """numer / denom clipped to [0, 1]; 1 when the denominator is 0 or null."""
    n, d = col_of(numer), col_of(denom)
    return F.when((d == 0) | d.isNull(), F.lit(1.0)).otherwise(clip(F.try_divide(n, d), 0.0, 1.0))


def weighted_sum(weights: dict[str, float], null_as_zero: bool = True) -> Column:
    """Sum of column * weight; a null or absent statistic counts as 0."""
    terms = [F.coalesce(F.col(name), F.lit(0.0)) * F.lit(w) if null_as_zero else F.col(name) * F.lit(w)
             for name, w in weights.items()]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def logistic_elo_probability(diff_elo: Column | str, scale: float = 400.0) -> Column:
    """Fixed score p = 1 / (1 + 10^(-diff_elo / scale)) used where no fitted model is wanted."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -col_of(diff_elo) / F.lit(scale)))
