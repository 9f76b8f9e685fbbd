"""Per-series value counts, histograms and frequency filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, map_from_entries

from flowfence.plans.slices import Sliced
from flowfence.series import SIGNED_FREQUENCY_LIMIT


def value_counts(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct value per series. Null has a count of 0.

    Vehicle counts have low cardinality, so this reduces a series of any length to a few rows
    before the shuffle. All exact per-series statistics are computed from the result.
    """
    return rows.groupBy(*keys, column).agg(count(column).alias("occurrences"))


def histogram(column: str) -> Column:
    """Aggregate a series' value counts into an array of bins in ascending order of value."""
    return expr(f"""sort_array(
            collect_list(struct(bigint({column}) AS value, occurrences))
            FILTER (WHERE occurrences > 0)
        ) AS histogram""")


def build_frequency_lists(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    limit: int = SIGNED_FREQUENCY_LIMIT,
) -> DataFrame:
    """Build each series' ``frequency_map`` and ``rare_values`` (at most ``limit`` occurrences).

    Both are sorted by value in ascending order.
    """
    return (
        counts.groupBy(*keys)
        .agg(histogram(column))
        .selectExpr(
            *keys,
            "map_from_entries(histogram) AS frequency_map",
            f"filter(histogram, bin -> bin.occurrences <= {limit}).value AS rare_values",
        )
    )


def attach_frequency(
    changes: Sliced, profiles: DataFrame, column: str, how: str = "inner"
) -> Sliced:
    """Join each series' profile and look up the ``occurrences`` of each row's value.

    Args:
        profiles: One row per series, with a ``histogram`` of the values to be looked up.
    """
    lookups = profiles.withColumn("histogram", map_from_entries("histogram"))
    occurrences = expr(f"try_element_at(histogram, bigint({column}))")
    joined = changes.attach(lookups, how=how)
    return joined.with_columns({"occurrences": occurrences}).drop("histogram")


def filter_rare(
    changes: Sliced, counts: DataFrame, column: str, limit: int = SIGNED_FREQUENCY_LIMIT
) -> Sliced:
    """Keep rows whose value occurs at most ``limit`` times in its series.

    A series with no rare values keeps all its rows, since the check is uninformative there.
    """
    frequent_values = (
        counts.where("occurrences > 0")
        .groupBy(*changes.keys)
        .agg(
            expr(
                f"collect_list({column}) FILTER (WHERE occurrences > {limit}) AS common"
            ),
            expr("min(occurrences) AS rarest"),
        )
        .where(f"size(common) > 0 AND rarest <= {limit}")
        .drop("rarest")
    )
    is_rare = f"common IS NULL OR NOT array_contains(common, {column})"
    return changes.attach(frequent_values, how="left").where(is_rare).drop("common")
