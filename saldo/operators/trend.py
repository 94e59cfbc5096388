"""Trend lines of daily metric series: slope, polynomial fits and sampled curves.

Fits are computed from sufficient statistics.  One aggregate per series
collects the power sums of the centred and scaled day offset (and their
products with the value); only these few numbers per series reach Python,
where a pandas UDF solves the small normal-equation system.  Scaling the
offsets to [-1, 1] keeps the degree-6 system well conditioned; the solution
is converted back to powers of the plain day offset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.operators.frames import ACCOUNT, as_list

DEFAULT_DEGREE = 2
CURVE_POINTS = 200


def trend_slope(series: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Least-squares slope of value per day for series with at least two points.

    A slope does not depend on where day 0 lies, so the day number since the
    epoch serves as x and no per-series minimum is needed.
    """
    k = as_list(keys)
    x = F.unix_date("date").cast("double")
    return (
        series.groupBy(*k, "metric")
        .agg(F.count(F.lit(1)).alias("points"), F.regr_slope(F.col("value").cast("double"), x).alias("slope"))
        .where(F.col("points") >= 2)
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _solve_fit(sums: pd.Series, moments: pd.Series, centre: pd.Series, scale: pd.Series) -> pd.Series:
    """Coefficients in powers of the day offset from scaled power sums."""
    out = []
    for s, m, c, h in zip(sums, moments, centre, scale):
        s = np.asarray(s, dtype=float)
        m = np.asarray(m, dtype=float)
        d = len(m) - 1
        gram = np.array([[s[i + j] for j in range(d + 1)] for i in range(d + 1)])
        a, *_ = np.linalg.lstsq(gram, m, rcond=None)
        # p(x) = sum a_k t^k with t = (x - c) / h; expand into powers of x.
        t_in_x = np.polynomial.Polynomial([-c / h, 1.0 / h])
        p = np.polynomial.Polynomial([0.0])
        power = np.polynomial.Polynomial([1.0])
        for coef in a:
            p = p + coef * power
            power = power * t_in_x
        coefs = list(p.coef) + [0.0] * (d + 1 - len(p.coef))
        out.append([float(v) for v in coefs[: d + 1]])
    return pd.Series(out)


def poly_fits(series: DataFrame, degree: int = DEFAULT_DEGREE, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Polynomial least-squares fit of value on days since the series' first date.

    One row per series with at least ``degree + 1`` points: degree, points,
    x0 (first date), x1 (last date) and coefficients, constant term first.
    """
    if not 1 <= degree <= 6:
        raise ValueError("degree must lie between 1 and 6")
    k = as_list(keys)
    g = [*k, "metric"]
    w = Window.partitionBy(*g)
    pts = series.select(*g, "date", F.col("value").cast("double").alias("v")).withColumns(
        {"x0": F.min("date").over(w), "x1": F.max("date").over(w)}
    )
    span = F.datediff("x1", "x0").cast("double")
    centre = span / 2
    scale = F.greatest(span / 2, F.lit(1.0))
    t = (F.datediff("date", "x0").cast("double") - centre) / scale
    pts = pts.withColumn("t", t)
    power_sums = [F.sum(F.pow("t", F.lit(float(i)))) for i in range(2 * degree + 1)]
    moments = [F.sum(F.col("v") * F.pow("t", F.lit(float(i)))) for i in range(degree + 1)]
    agg = pts.groupBy(*g, "x0", "x1").agg(
        F.count(F.lit(1)).alias("points"),
        F.array(*power_sums).alias("sums"),
        F.array(*moments).alias("moments"),
    ).where(F.col("points") >= degree + 1)
    span2 = F.datediff("x1", "x0").cast("double")
    return agg.select(
        *g,
        F.lit(degree).alias("degree"),
        "points",
        "x0",
        "x1",
        _solve_fit("sums", "moments", span2 / 2, F.greatest(span2 / 2, F.lit(1.0))).alias("coefficients"),
    )


def poly_trend(series: DataFrame, degree: int = DEFAULT_DEGREE, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Public form of :func:`poly_fits` (without the last date)."""
    k = as_list(keys)
    return poly_fits(series, degree, k).select(*k, "metric", "degree", "points", "x0", "coefficients")


def trend_curve(fits: DataFrame, points: int = CURVE_POINTS, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Each fit sampled at ``points`` evenly spaced instants from x0 to x1, ends included.

    ``at`` is midnight of x0 plus the fractional day offset; ``fitted`` the
    polynomial at that offset (Horner's rule in a higher-order function).
    """
    k = as_list(keys)
    off = F.col("i") * F.datediff("x1", "x0").cast("double") / F.lit(points - 1)
    horner = F.aggregate(
        F.reverse("coefficients"), F.lit(0.0), lambda acc, c: acc * F.col("off") + c
    )
    micros = (F.col("off") * F.lit(86_400_000_000.0)).cast("long")
    return (
        fits.select(*k, "metric", "x0", "x1", "coefficients", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
        .withColumn("off", off)
        .select(
            *k,
            "metric",
            "i",
            (F.to_timestamp("x0") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)"))).alias("at"),
            horner.alias("fitted"),
        )
    )
