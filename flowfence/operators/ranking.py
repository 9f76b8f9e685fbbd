"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def rank_top_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order of the ``order_by`` SQL expressions.

    The ``place`` column holds each row's 1-based rank.
    """
    with_sort_key = df.selectExpr(
        f"struct({', '.join(order_by)}) AS rank", "struct(*) AS entry"
    )
    return (
        with_sort_key.orderBy("rank")
        .limit(n)
        .agg(expr("sort_array(collect_list(struct(rank, entry))).entry AS entries"))
        .selectExpr("posexplode(entries) AS (index, entry)")
        .selectExpr("index + 1 AS place", "entry.*")
    )
