"""Student-t critical values, computed by rule (no statistics library needed)."""

from __future__ import annotations

import math
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_975 = 1.959963984540054
TABLE_MAX_DF = 100


def _t_cdf(t: float, df: int) -> float:
    """CDF of Student's t via the regularized incomplete beta function."""
    x = df / (df + t * t)
    ib = _betainc(df / 2.0, 0.5, x)
    return 1.0 - 0.5 * ib if t >= 0 else 0.5 * ib


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbeta) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbeta) * _betacf(b, a, 1 - x) / b


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1, a - 1
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


@lru_cache(maxsize=None)
def t_critical(df: int, q: float = 0.975) -> float:
    """The q-quantile of Student's t with ``df`` degrees of freedom (bisection on the CDF)."""
    lo, hi = 0.0, 1000.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if _t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def t_critical_975(df: Column) -> Column:
    """Column of the 97.5% Student-t quantile: exact table up to 100 df, Cornish-Fisher beyond."""
    expr = None
    for k in range(1, TABLE_MAX_DF + 1):
        expr = (F.when if expr is None else expr.when)(df == k, F.lit(t_critical(k)))
    z = Z_975
    v = df.cast("double")
    cf = (
        F.lit(z)
        + F.lit(z**3 + z) / (4 * v)
        + F.lit(5 * z**5 + 16 * z**3 + 3 * z) / (96 * v * v)
        + F.lit(3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * v * v * v)
    )
    return expr.when(df > TABLE_MAX_DF, cf)
