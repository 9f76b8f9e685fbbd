"""Analyses of the stored findings table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from flowfence.functions.times import bucket_start
from flowfence.operators.ranking import rank_top_n
from flowfence.operators.stretches import Sessionizer
from flowfence.schemas import FINDINGS_SCHEMA

_ID = "checked_detector_id"
_TIME = "measurement_start_time"
QUARTER_HOUR = timedelta(minutes=15)


def deduplicate_findings(findings: DataFrame) -> DataFrame:
    """Keep the last inserted row per detector and timestamp, with the row count in ``copies``."""
    payload = struct(
        "insert_dt", "traffic_difference", "r2_fit", "gap_micros", "is_potential"
    )
    return (
        findings.groupBy(_ID, _TIME)
        .agg(F.max(payload).alias("verdict"), expr("count(*) AS copies"))
        .selectExpr("*", "verdict.*")
        .selectExpr(*FINDINGS_SCHEMA.names, "copies")
    )


def group_into_episodes(
    findings: DataFrame, max_gap: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Sessionize each detector's findings, merging consecutive ones at most ``max_gap`` apart."""
    per_timestamp = findings.groupBy(_ID, _TIME).agg(
        expr("1L AS findings"),
        expr("max(traffic_difference) AS max_difference"),
        expr("max(is_potential IS NOT TRUE) AS is_confirmed"),
    )
    sessionizer = Sessionizer(
        pause=max_gap + timedelta(microseconds=1),
        measures={"findings": F.sum, "max_difference": F.max, "is_confirmed": F.max},
    )
    return sessionizer.join(sessionizer.cells(per_timestamp, [_ID], _TIME), [_ID])


def find_network_bursts(
    findings: DataFrame, span: timedelta = QUARTER_HOUR, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` tumbling windows ranked by the number of detectors with findings."""
    window_counts = (
        findings.select(_ID, _TIME)
        .distinct()
        .groupBy(bucket_start(_TIME, span).alias("window_start"))
        .agg(expr(f"count(DISTINCT {_ID}) AS detectors"), expr("count(*) AS findings"))
    )
    return rank_top_n(window_counts, ["-detectors", "-findings", "window_start"], top_n)


def preserve_insert_times(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Reuse the stored ``insert_dt`` for findings that match a stored row on all other columns."""
    join_key = struct(
        *[name for name in FINDINGS_SCHEMA.names if name != "insert_dt"]
    ).alias("finding")
    stored_times = stored.groupBy(join_key).agg(F.max("insert_dt").alias("stored_dt"))
    return (
        incoming.select(join_key, "insert_dt")
        .join(stored_times, "finding", "left")
        .selectExpr("finding.*", "coalesce(stored_dt, insert_dt) AS insert_dt")
    )


def diff_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return detector and timestamp pairs found in only one input, as 'added' or 'removed'."""
    key_exprs = (f"{_ID} AS detector_id", f"{_TIME} AS starttime")
    combined = before.selectExpr(*key_exprs, "false AS is_after").unionByName(
        after.selectExpr(*key_exprs, "true AS is_after")
    )
    action = (
        "CASE WHEN min(is_after) THEN 'added' WHEN NOT max(is_after) THEN 'removed' END"
    )
    actions = combined.groupBy("detector_id", "starttime").agg(
        expr(f"{action} AS action")
    )
    return actions.where("action IS NOT NULL")
