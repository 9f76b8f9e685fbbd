"""Closed-form least-squares regression over a reading's history.

Position (y, 1 for the latest value) is regressed on value (x). For 16-bit counts every sum is an
exact integer, so only the final division rounds and a true zero is exact.
"""

from collections.abc import Sequence

_COVARIANCE = "(sums.n * sums.xy - sums.x * sums.y)"
_X_VARIANCE = "(sums.n * sums.xx - sums.x * sums.x)"
_Y_VARIANCE = "(sums.n * sums.yy - sums.y * sums.y)"

# Requires a ``sums`` column from ``regression_sums_sql``; null with fewer than two distinct values.
LINE_FIT_SQL = {
    "slope": f"try_divide({_COVARIANCE}, {_X_VARIANCE})",
    "intercept": f"try_divide(sums.y * sums.xx - sums.x * sums.xy, {_X_VARIANCE})",
    "r2": f"try_divide({_COVARIANCE} * {_COVARIANCE}, {_X_VARIANCE} * {_Y_VARIANCE})",
}


def regression_sums_sql(lag_columns: Sequence[str]) -> str:
    """Build the struct of regression sums from lag columns ordered latest first, ignoring nulls."""
    terms = {
        "n": "nvl2({x}, 1D, 0D)",
        "y": "nvl2({x}, {y}D, 0D)",
        "yy": "nvl2({x}, {y}D * {y}D, 0D)",
        "x": "nvl(double({x}), 0D)",
        "xx": "nvl(double({x}) * {x}, 0D)",
        "xy": "nvl({x} * {y}D, 0D)",
    }
    sums = [
        " + ".join(term.format(x=x, y=y) for y, x in enumerate(lag_columns, start=1))
        + f" AS {name}"
        for name, term in terms.items()
    ]
    return f"struct({', '.join(sums)})"
