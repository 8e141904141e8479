"""Correlation and linear regression from summary statistics of (x, y) pairs.

Spark's ``corr`` fails on a constant series and is numerically unstable on one that varies only by
rounding error. Dead sensors produce both cases, so the statistics also track each variable's range.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    first,
    isnan,
    least,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from skysift.functions.numeric import TOLERANCE, ColumnOrName, column


def pair_moments(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate non-null pairs into a struct of count, means, variances, covariance and ranges."""
    x, y = column(x), column(y)
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    return struct(
        count(paired_x).alias("pairs"),
        avg(paired_x).alias("mean_x"),
        avg(paired_y).alias("mean_y"),
        var_pop(paired_x).alias("var_x"),
        var_pop(paired_y).alias("var_y"),
        covar_pop(x, y).alias("cov"),
        F.min(paired_x).alias("min_x"),
        F.max(paired_x).alias("max_x"),
        F.min(paired_y).alias("min_y"),
        F.max(paired_y).alias("max_y"),
    )


def pooled_moments(moments: ColumnOrName, window: WindowSpec) -> Column:
    """Merge partial moments over a window frame into the moments of all underlying pairs."""
    partial = column(moments)
    pair_count = F.sum(partial["pairs"]).over(window)

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(partial["pairs"] * value).over(window), pair_count)

    # Center on the first non-null means to keep the subtractions below numerically stable.
    origin_x = first(partial["mean_x"], ignorenulls=True).over(window)
    origin_y = first(partial["mean_y"], ignorenulls=True).over(window)
    dx = partial["mean_x"] - origin_x
    dy = partial["mean_y"] - origin_y
    shift_x = weighted_mean(dx)
    shift_y = weighted_mean(dy)
    return struct(
        pair_count.alias("pairs"),
        (origin_x + shift_x).alias("mean_x"),
        (origin_y + shift_y).alias("mean_y"),
        (weighted_mean(partial["var_x"] + dx * dx) - shift_x * shift_x).alias("var_x"),
        (weighted_mean(partial["var_y"] + dy * dy) - shift_y * shift_y).alias("var_y"),
        (weighted_mean(partial["cov"] + dx * dy) - shift_x * shift_y).alias("cov"),
        F.min(partial["min_x"]).over(window).alias("min_x"),
        F.max(partial["max_x"]).over(window).alias("max_x"),
        F.min(partial["min_y"]).over(window).alias("min_y"),
        F.max(partial["max_y"]).over(window).alias("max_y"),
    )


def pearson(moments: ColumnOrName) -> Column:
    """Return Pearson's r: NaN if any pair contains NaN, otherwise null unless both x and y vary."""
    m = column(moments)
    r = try_divide(m["cov"], sqrt(m["var_x"] * m["var_y"]))
    return when(isnan(m["max_x"]) | isnan(m["max_y"]), math.nan).when(_both_vary(m), r)


def slope(moments: ColumnOrName) -> Column:
    """Return the least-squares slope of y on x, or null if either variable is constant."""
    m = column(moments)
    return when(_both_vary(m), try_divide(m["cov"], m["var_x"]))


def _both_vary(m: Column) -> Column:
    min_range = least(m["max_x"] - m["min_x"], m["max_y"] - m["min_y"])
    return (m["pairs"] >= 2) & (min_range > TOLERANCE)
