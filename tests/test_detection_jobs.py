"""Tests for the output of detection and maintenance jobs, including interrupted runs and reruns."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from flowfence.jobs import alerts, reports, upkeep
from flowfence.jobs.detection import (
    ResultTables,
    run_detection,
    run_next_batch,
    start_next_batch,
)
from flowfence.schemas import MESSAGES_SCHEMA, SETTINGS_SCHEMA, UNKEYED_READINGS_SCHEMA
from flowfence.series import IdRange
from flowfence.sources.readings import Columns
from flowfence.sources.tables import Table, PendingRollbackError, read_table
from tests.support import at, bag, make_series_rows, write_rows

BASELINE_COUNTS = [10, 11, 10, 12] * 4
DETECTORS_WITH_FINDINGS = (1, 3, 4, 7)
EXPECTED_FINDINGS = bag(
    (detector_id, at(16)) for detector_id in DETECTORS_WITH_FINDINGS
)
READING_KEY_COLUMNS = ("checked_detector_id", "measurement_start_time")


@pytest.fixture
def source(tmp_path):
    rows = [
        row
        for detector_id in (*DETECTORS_WITH_FINDINGS, None)
        for row in make_series_rows(detector_id, [*BASELINE_COUNTS, 30])
    ]
    return write_rows(
        tmp_path / "traffic.parquet",
        [*rows, *make_series_rows(2, BASELINE_COUNTS), (9, None, None)],
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_rerun_appends_with_new_insert_timestamp(spark, source, output):
    run_detection(spark, source, output)
    run_detection(spark, source, output)
    findings_df = ResultTables(spark, output).findings.read()
    ledger_df = ResultTables(spark, output).ledger.read()
    assert (
        bag(findings_df, *READING_KEY_COLUMNS) == EXPECTED_FINDINGS + EXPECTED_FINDINGS
    )
    expected_per_run = [(detector_id, False) for detector_id in (1, 2, 3, 4, 7, 9)] + [
        (None, True)
    ]
    assert bag(ledger_df, "checked_detector_id", "is_total_duration") == bag(
        expected_per_run * 2
    )
    assert bag(findings_df, "insert_dt").keys() == bag(ledger_df, "insert_dt").keys()

    runs = reports.ledger_report(spark, f"{output}/ledger").collect()
    assert [run.detectors for run in runs] == [6, 6]
    assert all(
        0 < run.total_seconds == pytest.approx(run.sum_seconds, 1e-5) for run in runs
    )


def test_batched_results_match_single_run(spark, source, output):
    batches = [
        bag(run_next_batch(spark, source, output, batch_size=4)) for _ in range(3)
    ]
    assert batches == [
        bag([(1, 1, 0), (2, 0, 0), (3, 1, 0), (4, 1, 0)]),
        bag([(7, 1, 0), (9, 0, 0)]),
        bag([]),
    ]
    assert (
        bag(ResultTables(spark, output).findings.read(), *READING_KEY_COLUMNS)
        == EXPECTED_FINDINGS
    )


def test_interrupted_batch_recovers_without_loss_or_duplicates(spark, source, output):
    result_tables = ResultTables(spark, output)
    run_next_batch(spark, source, output, batch_size=1)
    start_next_batch(spark, source, output, batch_size=3)
    pending_df = reports.pending_report(
        spark, source, result_tables.ledger.path, batch_size=3
    )
    assert bag(pending_df, "detector_id", "batch_no") == bag(
        [(1, None), (2, 1), (3, 1), (4, 1), (7, 2), (9, 2)]
    )

    run_next_batch(spark, source, output, batch_size=2)
    run_next_batch(spark, source, output, batch_size=None)
    run_next_batch(spark, source, output, batch_size=None)
    assert bag(result_tables.findings.read(), *READING_KEY_COLUMNS) == EXPECTED_FINDINGS
    completed_df = result_tables.ledger.read().where("NOT is_total_duration")
    assert bag(completed_df, "checked_detector_id") == bag(
        (d,) for d in (1, 2, 3, 4, 7, 9)
    )


@pytest.mark.parametrize("compact", [upkeep.compact_findings, upkeep.compact_table])
def test_compaction_fails_until_interrupted_batch_is_recovered(
    spark, source, output, compact
):
    start_next_batch(spark, source, output)
    with pytest.raises(PendingRollbackError):
        compact(spark, f"{output}/findings")
    run_next_batch(spark, source, output)
    compact(spark, f"{output}/findings")
    assert (
        bag(ResultTables(spark, output).findings.read(), *READING_KEY_COLUMNS)
        == EXPECTED_FINDINGS
    )


def test_catalog_is_rebuilt_when_source_changes(spark, source, output, tmp_path):
    run_next_batch(spark, source, output)
    write_rows(tmp_path / "traffic.parquet", make_series_rows(12, BASELINE_COUNTS))
    assert bag(run_next_batch(spark, source, output)) == bag([(12, 0, 0)])


def test_single_detector_run_with_custom_column_names(spark, output, tmp_path):
    schema = StructType.fromDDL("sensor INT, seen TIMESTAMP_NTZ, count INT")
    rows = make_series_rows(7, [*BASELINE_COUNTS, 30]) + make_series_rows(
        8, [*BASELINE_COUNTS, 70_000]
    )
    source = write_rows(tmp_path / "counts.parquet", rows, schema)
    for detector_id in (8, 5):
        run_detection(
            spark, source, output, ids=detector_id, columns=Columns(*schema.names)
        )
    assert bag(
        ResultTables(spark, output).findings.read(), *READING_KEY_COLUMNS
    ) == bag([(8, at(16))])
    ledger_df = reports.list_ledger_rows(spark, f"{output}/ledger")
    assert bag(ledger_df, "checked_detector_id") == bag([(8,), (None,), (5,), (None,)])


def test_selected_detectors_use_per_detector_multipliers(
    spark, source, output, tmp_path
):
    settings = [(1, None), (3, 50.0), (4, float("nan")), (11, 1.0)]
    run_detection(
        spark,
        source,
        output,
        chosen=write_rows(tmp_path / "chosen", settings, SETTINGS_SCHEMA),
    )
    assert bag(
        ResultTables(spark, output).findings.read(), *READING_KEY_COLUMNS
    ) == bag([(1, at(16)), (4, at(16))])
    ledger_df = reports.list_ledger_rows(spark, f"{output}/ledger", IdRange(0))
    assert bag(ledger_df, "checked_detector_id") == bag([(1,), (3,), (4,), (11,)])


def test_cleared_detectors_can_be_reprocessed(
    spark, source, output, tmp_path, monkeypatch
):
    settings_path = write_rows(tmp_path / "chosen", [(7,), (9,)], SETTINGS_SCHEMA)
    original_upsert = Table.upsert
    run_next_batch(spark, source, output)

    def fail_on_findings(table, *args, **kwargs):
        assert not table.path.endswith("findings"), "stopped for the test"
        return original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="stopped"):
        patch.setattr(Table, "upsert", fail_on_findings)
        upkeep.clear_detector_results(spark, output, settings_path)
    counts_df = upkeep.clear_detector_results(spark, output, settings_path)
    assert bag(counts_df.where("checked_detector_id > 3")) == bag(
        [(4, 0, 0, 1, 1), (7, 1, 0, 0, 0)]
    )
    run_next_batch(spark, source, output)
    assert (
        bag(ResultTables(spark, output).findings.read(), *READING_KEY_COLUMNS)
        == EXPECTED_FINDINGS
    )


def test_redetection_updates_only_detectors_in_delivery(
    spark, source, output, tmp_path
):
    messages = [
        (1, 1, at(16), 11, at(20)),
        (2, 2, at(16), 30, at(20)),
        (3, None, at(0), 1, at(20)),
    ]
    delivery_path = write_rows(
        tmp_path / "delivery.parquet", messages * 2, MESSAGES_SCHEMA
    )
    table_path = str(tmp_path / "readings")
    findings_table = ResultTables(spark, output).findings
    upkeep.start_table(spark, source, table_path)
    run_detection(spark, table_path, output)
    unaffected_findings = bag(findings_table.read().where("checked_detector_id > 2"))

    changes_df = upkeep.redetect_changed(spark, delivery_path, table_path, output)
    assert bag(changes_df) == bag([(1, at(16), "removed"), (2, at(16), "added")])
    assert bag(findings_table.read(), "checked_detector_id") == bag(
        [(2,), (3,), (4,), (7,)]
    )
    assert (
        bag(findings_table.read().where("checked_detector_id > 2"))
        == unaffected_findings
    )

    findings_before = bag(findings_table.read())
    readings_before = bag(read_table(spark, table_path))
    assert (
        upkeep.redetect_changed(spark, delivery_path, table_path, output).count() == 0
    )
    assert bag(findings_table.read()) == findings_before
    assert bag(read_table(spark, table_path)) == readings_before
    assert bag(read_table(spark, f"{output}/quarantine")) == bag(messages[2:])


def test_compaction_is_idempotent(spark, source, output):
    run_detection(spark, source, output)
    latest_findings = bag(run_detection(spark, source, output).drop("r2"))
    for copies in (2, 1):
        assert bag(upkeep.compact_findings(spark, f"{output}/findings"), "copies") == {
            (copies,): 4
        }
        assert (
            bag(reports.findings_report(spark, f"{output}/findings")) == latest_findings
        )


def test_missing_table_raises_path_not_found(spark, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        upkeep.compact_findings(spark, f"{output}/fnidings")


def test_alert_message_format(spark, tmp_path, output):
    rows = [
        *make_series_rows(1, BASELINE_COUNTS),
        (1, at(18.01), 30),
        *make_series_rows(8, [5, 5]),
        *make_series_rows(9, [5, 5]),
    ]
    source = write_rows(tmp_path / "keyed.parquet", rows)
    unkeyed_source = write_rows(
        tmp_path / "single.parquet",
        [row[1:] for row in rows[:17]],
        UNKEYED_READINGS_SCHEMA,
    )

    def collect_messages(alerts_df):
        return sorted(row.message for row in alerts_df.collect())

    spike_time = "at 2025-03-09 02:12:00"
    assert collect_messages(
        alerts.report_jumps(spark, unkeyed_source, output, unkeyed=True)
    ) == [f"{spike_time}: rise of 18 to 30"]
    assert collect_messages(alerts.report_jumps(spark, source, output)) == [
        f"detector 1 {spike_time}: rise of 18 to 30"
    ]
    assert collect_messages(
        alerts.report_outliers(spark, source, output, ids=IdRange(1, 8))
    ) == [
        f"detector 1 {spike_time}: unusually large change of 18",
        "detector 8 at 2025-03-09 01:46:30: unusually small change of 0",
    ]
    assert collect_messages(alerts.report_anomalies(spark, source, output)) == [
        f"detector 1 {spike_time}: change 18, history (11, 10, 12), potential after 270 s"
    ]


def test_reports_timings_for_table_and_points_paths(spark, source, output):
    timings_df = reports.time_both_paths(spark, source, output)
    assert bag(timings_df, "path", "detectors", "findings") == bag(
        [("table", 6, 4), ("points", 6, 4)]
    )
    for timing in timings_df.collect():
        assert (
            0 < timing.total_seconds == pytest.approx(6 * timing.seconds_per_detector)
        )
