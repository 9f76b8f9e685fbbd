"""Reports on the ledger of processed detectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarize_runs(ledger: DataFrame) -> DataFrame:
    """Return each run's detector count, sum/mean/max detector duration and overall duration."""
    seconds = "IF(checked_detector_id IS NULL, NULL, double(duration_in_seconds))"
    return ledger.groupBy("insert_dt").agg(
        expr("count(DISTINCT checked_detector_id) AS detectors"),
        expr(f"sum({seconds}) AS sum_seconds"),
        expr(f"avg({seconds}) AS mean_seconds"),
        expr(f"max({seconds}) AS max_seconds"),
        expr(
            "max(IF(is_total_duration, double(duration_in_seconds), NULL)) AS total_seconds"
        ),
    )


def seconds_by_id_range(ledger: DataFrame, width: int = 100) -> DataFrame:
    """Count ledger rows and sum their durations per detector ID range.

    ``range_no`` is 0 for IDs 1 to ``width``, 1 for the next ``width`` IDs, and so on.
    """
    # Use integer floor division, since a double cannot represent every ID exactly.
    range_no = f"checked_detector_id div {width} - IF(checked_detector_id % {width} <= 0, 1, 0)"
    return (
        ledger.where("checked_detector_id IS NOT NULL")
        .groupBy(expr(range_no).alias("range_no"))
        .agg(
            expr("count(*) AS ledger_rows"), expr("sum(duration_in_seconds) AS seconds")
        )
    )
