"""Interquartile range (IQR) fences and outlier checks."""


def finite_or_default_sql(multiplier: str, default: float) -> str:
    """Build SQL that replaces null, infinity or NaN (sorted above infinity) with ``default``."""
    return (
        f"IF(abs({multiplier}) < double('infinity'), {multiplier}, {float(default)}D)"
    )


def lower_fence_sql(multiplier: float | str, q1: str = "q1", q3: str = "q3") -> str:
    """Build SQL for the lower fence, ``q1 - multiplier * IQR``."""
    return f"({q1} - double({multiplier}) * ({q3} - {q1}))"


def upper_fence_sql(multiplier: float | str, q1: str = "q1", q3: str = "q3") -> str:
    """Build SQL for the upper fence, ``q3 + multiplier * IQR``."""
    return f"({q3} + double({multiplier}) * ({q3} - {q1}))"


def outlier_label_sql(value: str, lower_fence: str, upper_fence: str) -> str:
    """Label a value POSITIVE above the upper fence, NEGATIVE at or below the lower, else null."""
    return (
        f"CASE WHEN {value} > {upper_fence} THEN 'POSITIVE' "
        f"WHEN {value} <= {lower_fence} THEN 'NEGATIVE' END"
    )
