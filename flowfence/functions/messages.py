"""Single-line, human-readable alert messages for each type of finding."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from flowfence.functions.text import format_timestamp_seconds_sql
from flowfence.series import READING_SERIES, Series


def _format_message(series: Series, detail: str) -> Column:
    prefix = (
        f"'detector ' || concat_ws('/', {', '.join(series.keys)}) || ' '"
        if series.keys
        else "''"
    )
    return expr(
        f"{prefix} || 'at ' || {format_timestamp_seconds_sql(series.time)} || ': ' || {detail}"
    )


def jump_message(series: Series = READING_SERIES) -> Column:
    """Format a jump alert, such as ``detector 8 at 2025-03-05 12:00:00: rise of 9 to 21``.

    The detector prefix is omitted for an unkeyed series.
    """
    return _format_message(series, f"'rise of ' || diff || ' to ' || {series.value}")


def outlier_message(series: Series = READING_SERIES) -> Column:
    """Format an alert for an unusually large or small change.

    Example: ``detector 8 at 2025-03-05 12:00:00: unusually large change of 9``.
    """
    size = "IF(label = 'POSITIVE', 'large', 'small')"
    return _format_message(
        series, f"'unusually ' || {size} || ' change of ' || abs_diff"
    )


def anomaly_message(series: Series = READING_SERIES) -> Column:
    """Format an anomaly alert, listing the previous values oldest first.

    Example: ``detector 8 at 2025-03-05 12:00:00: change 18, history (11, 10, 12)``.
    A potential finding gets a suffix such as ``, potential after 270 s``.
    """
    return _format_message(
        series,
        """'change ' || abs_diff
        || ', history (' || concat_ws(', ', previous_3, previous_2, previous_1) || ')'
        || IF(is_potential, ', potential after ' || (gap_micros div 1000000) || ' s', '')""",
    )
