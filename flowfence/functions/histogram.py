"""Order statistics of a histogram: an ascending array of ``(value, occurrences)`` bins.

A histogram summarizes a whole series in one row. Its size depends on the value range, not on the
series length: 16-bit counts and their absolute differences need at most 65,536 bins.
"""


def count_matching_sql(histogram: str, predicate: str) -> str:
    """Build SQL that counts the values matching ``predicate``, a comparison such as ``"> 10"``."""
    return f"aggregate({histogram}, 0L, (n, bin) -> n + IF(bin.value {predicate}, bin.occurrences, 0L))"


def value_at_rank_sql(histogram: str, rank: str) -> str:
    """Build SQL for the value at a zero-based rank."""
    return f"""aggregate(
        {histogram},
        named_struct('seen', 0L, 'value', CAST(NULL AS BIGINT)),
        (walk, bin) -> IF(
            walk.seen <= {rank},
            named_struct('seen', walk.seen + bin.occurrences, 'value', bin.value),
            walk)
    ).value"""


def rounded_percentile_sql(histogram: str, count: str, quantile: str) -> str:
    """Build SQL for the interpolated percentile of the lowest ``count`` values, rounded half-even."""
    rank = f"(double({quantile}) * ({count} - 1))"
    low = value_at_rank_sql(histogram, f"floor({rank})")
    high = value_at_rank_sql(histogram, f"ceil({rank})")
    return f"bigint(rint({low} + ({high} - {low}) * ({rank} - floor({rank}))))"
