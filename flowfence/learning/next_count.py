"""Per-detector autoregressive model that predicts a count from the previous three."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, sqrt, when

from flowfence.operators.history import history_columns, with_history
from flowfence.operators.selection import is_plausible_sql
from flowfence.schemas import READINGS_SCHEMA
from flowfence.sources.tables import Table, read_table

PREDICTORS = history_columns(3)
TARGET = "vehicle_count"
# A predictor is collinear if earlier ones leave less than this fraction of variance unexplained.
COLLINEARITY_TOLERANCE = 1e-13
# An RMSE below this is floating-point noise and is reported as 0.
NEGLIGIBLE_ERROR = 1e-4


def fit_next_count(readings: DataFrame, min_examples: int = 100) -> DataFrame:
    """Return each detector's OLS ``intercept``, ``weight_1`` to ``weight_3`` and ``rmse``.

    Readings are reduced to exact sums of products, which allows map-side aggregation. The normal
    equations are then solved on one row per detector. Collinear predictors, such as those of a
    constant series, get weight 0.
    """
    columns = [*PREDICTORS, TARGET]
    history = with_history(readings, depth=len(PREDICTORS))
    examples = history.where(" AND ".join(map(is_plausible_sql, columns)))
    moments = _compute_moments(examples, columns).where(f"examples >= {min_examples}")

    covariances = [[expr(_covariance_name(a, b)) for b in columns] for a in columns]
    tolerance = (
        greatest(*[_covariance_name(name, name) for name in PREDICTORS])
        * COLLINEARITY_TOLERANCE
    )
    weights, residual_variance = _solve_least_squares(covariances, tolerance)
    predicted_mean = sum(
        weight * col(f"mean_{p}") for weight, p in zip(weights, PREDICTORS)
    )
    return moments.select(
        "detector_id",
        "examples",
        (col(f"mean_{TARGET}") - predicted_mean).alias("intercept"),
        *[weight.alias(f"weight_{lag}") for lag, weight in enumerate(weights, start=1)],
        when(residual_variance < NEGLIGIBLE_ERROR**2, 0)
        .otherwise(sqrt(residual_variance))
        .alias("rmse"),
    )


def learn_next_count(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Fit a next-count model for each detector and store the coefficients."""
    return Table(spark, target).replace(
        fit_next_count(read_table(spark, source, READINGS_SCHEMA))
    )


def _covariance_name(a: str, b: str) -> str:
    return f"covariance_{min(a, b)}_{max(a, b)}"


def _compute_moments(examples: DataFrame, columns: list[str]) -> DataFrame:
    """Compute means and covariances. Covariances use exact decimals until the final division."""
    agg_exprs = [
        "count(*) AS examples",
        *(f"sum({c}) / count(*) AS mean_{c}" for c in columns),
    ]
    for a, b in combinations_with_replacement(columns, 2):
        scaled_sum_of_products = f"CAST(count(*) AS DECIMAL(17)) * sum(int({a}) * {b})"
        product_of_sums = f"CAST(sum({a}) AS DECIMAL(17)) * sum({b})"
        covariance = f"double({scaled_sum_of_products} - {product_of_sums}) / count(*) / count(*)"
        agg_exprs.append(f"{covariance} AS {_covariance_name(a, b)}")
    return examples.groupBy("detector_id").agg(*map(expr, agg_exprs))


def _solve_least_squares(
    covariances: list[list[Column]], tolerance: Column
) -> tuple[list[Column], Column]:
    """Regress the last variable on the others and return the weights and residual variance.

    Uses Gaussian elimination: eliminate the first variable, solve the reduced system recursively,
    then back-substitute to get the first weight.
    """
    (variance, *cross_covariances), *remaining_rows = covariances
    if not remaining_rows:
        return [], variance
    inverse = when(variance > tolerance, 1 / variance).otherwise(0)
    slopes = [covariance * inverse for covariance in cross_covariances]
    reduced = [
        [c - row[0] * slope for c, slope in zip(row[1:], slopes)]
        for row in remaining_rows
    ]
    weights, residual_variance = _solve_least_squares(reduced, tolerance)
    first_weight = slopes[-1] - sum(
        slope * weight for slope, weight in zip(slopes, weights)
    )
    return [first_weight, *weights], residual_variance
