"""Window operations over series of any length with a single shuffle.

A window partitioned by detector puts a whole series into one task, and one detector may account
for a third of the table. To avoid this skew, long series are split into similarly sized slices and
windows are partitioned by key and slice. A few rows before each split are copied to the next slice
as lookback rows (``lead_in``), keeping ``lag`` correct across slices. Short series are not split.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc,
    equal_null,
    expr,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from flowfence.plans.cuts import (
    END,
    MARKS_PASSED,
    SERIES_NO,
    SliceBoundaries,
    Ordering,
    Sample,
    compute_slice_boundaries,
    sample_sort_keys,
)
from flowfence.plans.scratch import materialize

SLICE_COL = "_slice"
LOOKBACK_COL = "_lead_in"
_TIE_BREAKER_COL = "_tie_breaker"

Aggregate = Callable[[Column | str], Column]
DeduplicateFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sliced:
    """Rows tagged with a slice ID, which increases along a series and is 0 for unsplit series."""

    rows: DataFrame
    cuts: SliceBoundaries
    greatest_first: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """Columns that identify a series."""
        return self.cuts.ordering.keys

    @property
    def window(self) -> WindowSpec:
        """Ordered window partitioned by series and slice, including lookback rows."""
        order = [asc_nulls_last(name) for name in self.cuts.ordering.order]
        order += [desc(name) for name in self.greatest_first]
        return Window.partitionBy(*self.keys, SLICE_COL).orderBy(*order)

    def suits(self, ordering: Ordering, lead_in: int) -> bool:
        """Return whether the slices match ``ordering`` and look back at least ``lead_in`` rows."""
        current = self.cuts.ordering
        order = tuple(name for name in current.order if name != _TIE_BREAKER_COL)
        return (
            replace(current, order=order) == ordering and self.cuts.lead_in >= lead_in
        )

    def with_columns(self, columns: dict[str, Column]) -> "Sliced":
        """Add or replace columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def drop(self, *names: str) -> "Sliced":
        """Remove columns."""
        return replace(self, rows=self.rows.drop(*names))

    def where(self, condition: Column | str) -> "Sliced":
        """Filter rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def keep_greatest(self, by: tuple[str, ...]) -> "Sliced":
        """Deduplicate each series by sort key, keeping the row with the highest ``by`` values.

        Reuses the window's sort. The sort columns must not contain nulls.
        """
        ranked = replace(self, greatest_first=by)
        order = self.cuts.ordering.order
        sort_key = struct(*order) if len(order) > 1 else expr(order[0])
        rows = self.rows.withColumn("_before", lag(sort_key).over(ranked.window))
        return replace(
            ranked, rows=rows.where(~equal_null(sort_key, "_before")).drop("_before")
        )

    def running_sums(self, **columns: Column) -> "Sliced":
        """Add the cumulative sum of each column over its entire series."""
        return self._running(self.rows, F.sum, _add, columns)

    def running_maxima(self, **columns: Column) -> "Sliced":
        """Add the cumulative maximum of each column over its entire series."""
        return self._running(self.rows, F.max, greatest, columns)

    def globally_numbered(self, name: str) -> DataFrame:
        """Add global row numbers to a series without keys, with partitions in the same order."""
        partitioned_df = self.rows.repartitionById(
            self.cuts.most_marks // 2 + 2, SLICE_COL
        )
        return self._running(partitioned_df, F.sum, _add, {name: lit(1)}).result()

    def attach(self, per_series_df: DataFrame, how: str = "inner") -> "Sliced":
        """Join a DataFrame that has one row per series.

        Each row is replicated for every slice of its series and sort-merge joined to the sliced
        rows, which need no further shuffle or sort. Long series stay distributed, and no broadcast
        grows with the number of series.
        """
        slice_ids = f"sequence({_slice_id_sql(MARKS_PASSED)}, {_slice_id_sql(END)})"
        per_slice_df = self.cuts.with_span(per_series_df).selectExpr(
            *per_series_df.columns, f"explode({slice_ids}) AS {SLICE_COL}"
        )
        joined = self.rows.join(
            per_slice_df.hint("merge"), [*self.keys, SLICE_COL], how
        )
        return replace(self, rows=joined)

    def own_rows(self) -> DataFrame:
        """Return the rows with their slice IDs, excluding lookback copies."""
        return self.rows.where(f"NOT {LOOKBACK_COL}").drop(
            LOOKBACK_COL, END, _TIE_BREAKER_COL
        )

    def result(self) -> DataFrame:
        """Return the rows without lookback copies or internal slice columns."""
        return self.own_rows().drop(SLICE_COL)

    def _running(
        self,
        rows: DataFrame,
        aggregate: Aggregate,
        merge: Callable[[str, str], Column],
        columns: dict[str, Column],
    ) -> "Sliced":
        """Compute running aggregates per slice and merge in the totals of preceding slices."""
        not_lookback = expr(f"NOT {LOOKBACK_COL}")
        totals = {
            name: aggregate(when(not_lookback, column))
            for name, column in columns.items()
        }
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rows = rows.withColumns(
            {name: total.over(running_window) for name, total in totals.items()}
        )

        # One row per slice of a split series, so the cap on splits also bounds this broadcast.
        preceding = (
            Window.partitionBy(END)
            .orderBy(SLICE_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_totals_df = (
            self.rows.where(f"{END} > 0")
            .groupBy(END, SLICE_COL)
            .agg(*[total.alias(name) for name, total in totals.items()])
            .select(
                SLICE_COL,
                *[aggregate(c).over(preceding).alias(f"_carried_{c}") for c in columns],
            )
        )
        rows = (
            rows.join(broadcast(prior_totals_df), SLICE_COL, "left")
            .withColumns({name: merge(name, f"_carried_{name}") for name in columns})
            .drop(*[f"_carried_{name}" for name in columns])
        )
        return replace(self, rows=rows)


def split_into_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lead_in: int = 0,
    required: Sequence[str] = (),
    deduplicate: DeduplicateFn | None = None,
) -> Sliced:
    """Split the series in ``df`` into slices for window operations.

    This samples ``df`` eagerly, so materialize it first if it is expensive to compute.

    Args:
        keys: Columns that identify a series. Null is a valid key value.
        order: Sort columns within a series, each ascending with nulls last.
        lead_in: Number of preceding rows a window must be able to access.
        required: Rows with a null in any of these columns are dropped.
        deduplicate: Reduces the rows sharing a sort key to one. Applied only to sort keys with too
            many rows for a slice. If omitted, those rows are spread across several slices.
    """
    ordering = Ordering(tuple(keys), tuple(order), tuple(required))
    sample = sample_sort_keys(df, ordering, lead_in)
    df, sample = _resolve_skewed_ties(ordering.usable(df), sample, deduplicate)
    boundaries = compute_slice_boundaries(df, sample, lead_in)

    # An odd marker offset means the row is in the lookback range before the next split point.
    lookback_sql = (
        f"explode(IF({MARKS_PASSED} % 2 = 1, array(false, true), array(false)))"
    )
    rows = (
        boundaries.locate(df)
        .withColumn(LOOKBACK_COL, expr(lookback_sql if lead_in else "false"))
        .withColumn(
            SLICE_COL, expr(f"{_slice_id_sql(MARKS_PASSED)} + IF({LOOKBACK_COL}, 1, 0)")
        )
    )
    return Sliced(rows.drop(SERIES_NO, MARKS_PASSED), boundaries)


def _resolve_skewed_ties(
    df: DataFrame, sample: Sample, deduplicate: DeduplicateFn | None
) -> tuple[DataFrame, Sample]:
    """Deduplicate or break ties among rows with skewed sort keys, materializing only those rows."""
    columns = sample.ordering.columns
    skewed_keys = sample.positions.filter(sample.is_piled()).select(columns)
    if not len(skewed_keys):
        return df, sample
    keys_df = df.sparkSession.createDataFrame(skewed_keys, df.select(*columns).schema)
    keys_df = broadcast(keys_df.toDF(*[f"_pile_{name}" for name in columns]))
    condition = expr(" AND ".join(f"{name} <=> _pile_{name}" for name in columns))
    skewed_df, unskewed_df = (
        df.join(keys_df, condition, how) for how in ("left_semi", "left_anti")
    )
    if deduplicate:
        return unskewed_df.unionByName(materialize(deduplicate(skewed_df))), sample

    # Materialize so that later passes and task retries see the same tie-breaker values.
    skewed_df = materialize(
        skewed_df.withColumn(_TIE_BREAKER_COL, monotonically_increasing_id())
    )
    unskewed_df = unskewed_df.withColumn(_TIE_BREAKER_COL, lit(0).cast("long"))
    return unskewed_df.union(skewed_df), sample.with_tie_breaker(
        _TIE_BREAKER_COL, skewed_df
    )


def _add(a: str, b: str) -> Column:
    """Add two columns, ignoring nulls as ``sum`` does."""
    return expr(f"coalesce({a} + {b}, {a}, {b})")


def _slice_id_sql(marker_offset_col: str) -> str:
    return f"{SERIES_NO} + shiftright({marker_offset_col}, 1)"
