"""Scale numeric columns. Each fit runs one aggregation and inlines the results as literals."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume.functions.formulas import double, quoted


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each of ``columns`` to the range 0 to 1; a constant column becomes 0."""
    bounds = df.selectExpr(
        _aggregate_array_sql("min", columns), _aggregate_array_sql("max", columns)
    ).first()
    scaled = {
        name: (
            "0D"
            if low == high
            else f"({quoted(name)} - {double(low)}) / {double(high - low)}"
        )
        for name, low, high in zip(columns, *bounds, strict=True)
    }
    return df.withColumns({name: F.expr(formula) for name, formula in scaled.items()})


def standardize(
    df: DataFrame, reference_df: DataFrame, columns: Sequence[str], prefix: str = "z_"
) -> DataFrame:
    """Add z-scores of ``columns`` using the mean and population stddev from ``reference_df``.

    A column that is constant in ``reference_df`` is only centred; one with no values yields null.
    """
    agg_exprs = [
        _aggregate_array_sql(name, columns)
        for name in ("min", "max", "avg", "stddev_pop")
    ]
    stats = reference_df.selectExpr(*agg_exprs).first()
    scores = {}
    for name, low, high, mean, stddev in zip(columns, *stats, strict=True):
        if mean is None:
            formula = "double(NULL)"
        elif low == high:
            formula = f"{quoted(name)} - {double(low)}"
        else:
            formula = f"({quoted(name)} - {double(mean)}) / {double(stddev)}"
        scores[prefix + name] = F.expr(formula)
    return df.withColumns(scores)


def add_principal_components(
    df: DataFrame, columns: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Add the leading principal components of the min-max scaled ``columns`` as ``output_cols``.

    The columns must have no nulls. Scores are centred, and each component is signed so that its
    largest loading is positive. Scaling is linear, so it is applied to the covariance matrix and
    one pass over the rows is enough. Components beyond the number of columns are 0.
    """
    pairs = combinations_with_replacement(map(quoted, columns), 2)
    upper_triangle = f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)})"
    agg_exprs = [_aggregate_array_sql(name, columns) for name in ("min", "max", "avg")]
    mins, maxs, means, covariances = df.selectExpr(*agg_exprs, upper_triangle).first()
    if means[0] is None:
        return df.withColumns({name: F.expr("double(NULL)") for name in output_cols})

    ranges = np.subtract(maxs, mins)
    scale = np.divide(1, ranges, out=np.zeros_like(ranges), where=ranges > 0)
    cov_matrix = np.zeros((len(columns), len(columns)))
    cov_matrix[np.triu_indices(len(columns))] = covariances
    components = np.linalg.eigh(
        cov_matrix * np.outer(scale, scale), UPLO="U"
    ).eigenvectors.T[::-1]

    scores = dict.fromkeys(output_cols, F.lit(0.0))
    for output_col, component in zip(output_cols, components, strict=False):
        weights = component * np.sign(component[np.abs(component).argmax()]) * scale
        terms = [
            f"({quoted(name)} - {double(mean)}) * {double(weight)}"
            for name, mean, weight in zip(columns, means, weights, strict=True)
        ]
        scores[output_col] = F.expr(" + ".join(terms))
    return df.withColumns(scores)


def _aggregate_array_sql(agg_func: str, columns: Sequence[str]) -> str:
    return (
        f"array({', '.join(f'double({agg_func}({quoted(name)}))' for name in columns)})"
    )
