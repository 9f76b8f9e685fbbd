"""Features derived from preceding readings: lags, differences, elapsed time and trend."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, struct

from flowfence.functions.times import micros_between_sql
from flowfence.functions.trend import LINE_FIT_SQL, regression_sums_sql
from flowfence.plans.chunks import Chunked, pack_chunks
from flowfence.plans.cuts import Ordering
from flowfence.plans.slices import Sliced, split_into_slices
from flowfence.series import READING_SERIES, Series

# Operators accept a DataFrame, or the result of ``sliced_series`` to share its slice boundaries.
Rows = DataFrame | Sliced


def history_columns(depth: int) -> list[str]:
    """Return the lag column names, most recent first."""
    return [f"previous_{lag}" for lag in range(1, depth + 1)]


def _required_columns(series: Series) -> list[str]:
    time_cols = [] if series.keep_untimed else [series.time]
    return [*series.keys, *time_cols, *([series.value] if series.skip_nulls else [])]


def resolve_overwrites(rows: DataFrame, series: Series) -> DataFrame:
    """Deduplicate by key and timestamp, keeping the row that ranks highest by ``series.winner``.

    Rows are partially aggregated on the map side before the shuffle.
    """
    key_cols = [*series.keys, series.time]
    priority = struct(*series.winner) if len(series.winner) > 1 else series.winner[0]
    agg_exprs = [
        max_by(name, priority).alias(name)
        for name in rows.columns
        if name not in key_cols
    ]
    return (
        rows.dropna(subset=_required_columns(series)).groupBy(*key_cols).agg(*agg_exprs)
    )


def sliced_series(
    rows: Rows, series: Series = READING_SERIES, lead_in: int = 0
) -> Sliced:
    """Slice the valid rows of each series for windows that look back ``lead_in`` rows.

    A DataFrame input triggers sampling. Input that is already sliced compatibly is passed through.
    """
    sliced = _slice_series(rows, series, lead_in)
    return (
        sliced
        if sliced.greatest_first == series.winner
        else sliced.keep_greatest(series.winner)
    )


def chunked_series(
    rows: Rows, series: Series = READING_SERIES, lead_in: int = 0
) -> Chunked:
    """Return ``sliced_series`` packed into chunks, for operations that scan all rows but keep few."""
    return pack_chunks(
        replace(_slice_series(rows, series, lead_in), greatest_first=series.winner)
    )


def _slice_series(rows: Rows, series: Series, lead_in: int) -> Sliced:
    order_cols = (
        (series.time, series.value)
        if series.value and not series.winner
        else (series.time,)
    )
    if isinstance(rows, Sliced):
        required_ordering = Ordering(
            series.keys, order_cols, tuple(_required_columns(series))
        )
        if (
            not rows.suits(required_ordering, lead_in)
            or rows.greatest_first != series.winner
        ):
            raise ValueError(
                "the rows were sliced as another series or with a shorter lead-in"
            )
        return rows
    if not series.winner:
        return split_into_slices(
            rows, series.keys, order_cols, lead_in, _required_columns(series)
        )
    deduplicate = partial(resolve_overwrites, series=series)
    return split_into_slices(
        rows, series.keys, order_cols, lead_in, _required_columns(series), deduplicate
    )


def sliced_history(
    rows: Rows, series: Series = READING_SERIES, depth: int = 1, numbered: bool = False
) -> Sliced:
    """Return ``with_history`` in sliced form, so callers can join per-series tables onto it."""
    sliced = sliced_series(rows, series, depth)
    window = sliced.window
    lags = {"previous_time": F.lag(series.time).over(window)}
    if series.value:
        for lag, name in enumerate(history_columns(depth), start=1):
            lags[name] = F.lag(series.value, lag).over(window)
    sliced = sliced.with_columns(lags)
    if numbered:
        sliced = sliced.running_sums(row_no=lit(1))
    return with_changes(sliced, series) if series.value else sliced


def with_changes(sliced: Sliced, series: Series) -> Sliced:
    """Derive ``diff`` and ``abs_diff`` from ``previous_1`` using 64-bit arithmetic."""
    diff = f"bigint({series.value}) - previous_1"
    return sliced.with_columns({"diff": expr(diff), "abs_diff": expr(f"abs({diff})")})


def with_history(
    rows: Rows, series: Series = READING_SERIES, depth: int = 1, numbered: bool = False
) -> DataFrame:
    """Add ``previous_1`` to ``previous_<depth>``, ``previous_time``, ``diff`` and ``abs_diff``.

    Lags are row-based: time gaps do not reset them, and null values are not skipped.
    ``numbered`` also adds ``row_no``, the 1-based row number within each series.
    """
    return sliced_history(rows, series, depth, numbered).result()


def with_time_gap(history: DataFrame, series: Series = READING_SERIES) -> DataFrame:
    """Add ``gap_micros``, the time since the previous row."""
    elapsed = micros_between_sql("previous_time", series.time)
    return history.withColumn("gap_micros", expr(elapsed))


def with_trend(history: DataFrame, depth: int = 3) -> DataFrame:
    """Add ``slope``, ``intercept`` and ``r2`` fitted to the lags, excluding the current value."""
    # This one-row generator blocks predicate pushdown for filters on the fit, so the sums are
    # computed once, and only for rows that passed the cheaper upstream filters.
    sums_sql = f"explode(array({regression_sums_sql(history_columns(depth))}))"
    with_sums = history.withColumn("sums", expr(sums_sql))
    fit_exprs = {name: expr(formula) for name, formula in LINE_FIT_SQL.items()}
    return with_sums.withColumns(fit_exprs).drop("sums")


def signed_changes(rows: Rows, series: Series = READING_SERIES) -> DataFrame:
    """Add history columns and keep rows with a non-null ``diff``."""
    return with_history(rows, series).where("diff IS NOT NULL")


def non_negative_changes(rows: Rows, series: Series = READING_SERIES) -> DataFrame:
    """Keep rows with ``diff >= 0``. An excluded row is still the baseline for the next change."""
    return with_history(rows, series).where("diff >= 0")


def unpivot_history(history: DataFrame, depth: int = 3) -> DataFrame:
    """Unpivot the lags into ``rows_back`` and ``earlier_value``, with ``depth`` rows per reading."""
    lag_cols = history_columns(depth)
    stack_args = ", ".join(
        f"{lag}, {name}" for lag, name in enumerate(lag_cols, start=1)
    )
    stacked = history.selectExpr(
        "*", f"stack({depth}, {stack_args}) AS (rows_back, earlier_value)"
    )
    return stacked.drop(*lag_cols)
