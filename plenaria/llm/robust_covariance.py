"""Minimum covariance determinant (MCD) estimation per stratum, using only DataFrame functions.

The MCD estimate is the mean and covariance of the fixed-size subset of a stratum's points whose covariance has the
smallest determinant. It is computed with concentration steps (Rousseeuw and Van Driessen, 1999): select the points
nearest to the current estimate, refit on them, and repeat until the determinant stops decreasing. The identity matrix
is added to every covariance, as in the regularised MCD of Boudt et al. (2020), because many statistics are exactly zero
in most documents.

Each step aggregates moments by stratum and distance bin, so a stratum's points are never sorted or collected. The
estimates stay in a DataFrame, and their Cholesky factors are computed as column expressions.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenaria.operators.frames import union_all
from plenaria.sources.scratch import materialize

# Quantizing points to this grid makes sums exact in any order, and a median then needs only a count per value.
_GRID_RESOLUTION = 32
_BINS_PER_LOG_UNIT = 64
_CONVERGENCE_TOLERANCE = 0.005


def as_point(coordinates: list[Column]) -> Column:
    """Build a quantized point for :func:`fit_mcd`. Scale coordinates so that a difference of 1 is never significant."""
    return F.array(
        *(F.rint(value * _GRID_RESOLUTION) / _GRID_RESOLUTION for value in coordinates)
    )


def fit_mcd(points: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Fit an MCD estimate per stratum of ``points(stratum, point)``, returning ``stratum, centre, factor, log_det``.

    ``points`` is scanned repeatedly, so it should be cheap to read. ``support`` is the fraction of points used for the
    estimate, and ``factor`` holds the lower triangle of its Cholesky factor in row-major order. The search is
    initialised from both the median and the mean, and the result with the lower determinant is returned. Each stratum
    converges independently, so its estimate doesn't depend on the others.
    """
    axes = range(dimensions)
    centres = [
        F.array(*(agg_func(F.col("point")[axis]) for axis in axes))
        for agg_func in (F.median, F.avg)
    ]
    identity = [
        float(row == column) for row, column in _lower_triangle_indices(dimensions)
    ]
    initial_centres = points.groupBy("stratum").agg(F.array(*centres).alias("centres"))
    active = initial_centres.select(
        "stratum", F.posexplode("centres").alias("start", "centre")
    )
    active = materialize(
        active.withColumns({"factor": F.lit(identity), "log_det": F.lit(math.inf)})
    )
    converged = []
    # The loop terminates because the log-determinant is non-negative and must drop by the tolerance on each iteration.
    while not converged or not active.isEmpty():
        updated = materialize(_concentration_step(points, active, dimensions, support))
        is_improving = F.col("log_det") < F.col("before") - _CONVERGENCE_TOLERANCE
        converged.append(updated.filter(~is_improving))
        active = updated.filter(is_improving).drop("before")
    best = F.min(F.struct("log_det", "centre", "factor")).alias("best")
    return materialize(
        union_all(converged).groupBy("stratum").agg(best).select("stratum", "best.*")
    )


def with_mahalanobis_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add ``squared_distance``, the squared Mahalanobis distance of ``point`` given ``centre`` and ``factor``."""
    pos = {
        cell: index for index, cell in enumerate(_lower_triangle_indices(dimensions))
    }
    for row in range(dimensions):
        solved_terms = "".join(
            f" - factor[{pos[row, column]}] * z{column}" for column in range(row)
        )
        df = df.selectExpr(
            "*",
            f"(point[{row}] - centre[{row}]{solved_terms}) / factor[{pos[row, row]}] AS z{row}",
        )
    whitened_cols = [f"z{row}" for row in range(dimensions)]
    return df.withColumn(
        "squared_distance", F.expr(" + ".join(f"{z} * {z}" for z in whitened_cols))
    ).drop(*whitened_cols)


def consistency_factor(dimensions: int, support: float) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support`` fraction."""
    return support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    term = total = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    for step in count(1):
        term *= half_value / (shape + step)
        total += term
        if term <= 1e-17 * total:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(dimensions) for column in range(row + 1)]


def _concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit each estimate on its nearest points. The distance bin at the support cutoff gets a fractional weight."""
    cells = _lower_triangle_indices(dimensions)
    moments = {f"m{axis}": f"point[{axis}]" for axis in range(dimensions)}
    moments |= {
        f"m{row}_{column}": f"point[{row}] * point[{column}]" for row, column in cells
    }
    group_keys = ["stratum", "start", "before"]

    distances = with_mahalanobis_distance(
        points.join(estimates.withColumnRenamed("log_det", "before"), "stratum"),
        dimensions,
    )
    bins = distances.groupBy(
        *group_keys,
        F.floor(F.log1p("squared_distance") * _BINS_PER_LOG_UNIT).alias("shell"),
    ).agg(
        F.count("*").alias("size"),
        *(F.expr(f"sum({value}) AS {name}") for name, value in moments.items()),
    )
    window = Window.partitionBy(*group_keys)
    preceding_count = F.sum("size").over(window.orderBy("shell")) - F.col("size")
    weight = F.least(
        (F.ceil(F.sum("size").over(window) * support) - preceding_count)
        / F.col("size"),
        F.lit(1.0),
    )
    support_bins = (
        bins.withColumn("weight", weight).filter("weight > 0").groupBy(*group_keys)
    )
    fitted = support_bins.agg(
        *(
            F.expr(f"sum(weight * {name}) / sum(weight * size) AS {name}")
            for name in moments
        )
    )

    for row, column in cells:
        residual = f"m{row}_{column} - m{row} * m{column}"
        residual += "".join(f" - l{row}_{k} * l{column}_{k}" for k in range(column))
        entry = (
            f"sqrt(1 + {residual})"
            if row == column
            else f"({residual}) / l{column}_{column}"
        )
        fitted = fitted.selectExpr("*", f"{entry} AS l{row}_{column}")
    return fitted.select(
        *group_keys,
        F.array(*(f"m{axis}" for axis in range(dimensions))).alias("centre"),
        F.array(*(f"l{row}_{column}" for row, column in cells)).alias("factor"),
        F.expr(
            " + ".join(f"2 * ln(l{axis}_{axis})" for axis in range(dimensions))
        ).alias("log_det"),
    )
