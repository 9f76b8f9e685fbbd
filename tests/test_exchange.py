"""Round-trip and quarantine tests for database dumps, result files and replay files."""

import re
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowfence.functions.text import format_decimal_sql
from flowfence.jobs import exchange
from flowfence.queries.inputs import get_table_path
from flowfence.schemas import FINDINGS_SCHEMA, LEDGER_SCHEMA
from flowfence.sources import files
from flowfence.sources.commits import superseded_folders
from flowfence.sources.exports import export
from flowfence.sources.tables import read_table
from tests.support import (
    at,
    bag,
    configured,
    make_dataframe,
    make_series_rows,
    write_rows,
)

COPY_HEADER = "COPY public.traffic (detector_id, starttime, count) FROM stdin;"


def _lines(csv_dir: str) -> list[str]:
    return sorted(
        line
        for path in Path(csv_dir).glob("*.csv")
        for line in path.read_text().splitlines()
    )


def _format_dump_lines(rows: list[tuple]) -> list[str]:
    return [
        "\t".join("\\N" if value is None else str(value) for value in row)
        for row in rows
    ]


@pytest.fixture
def small_splits(spark):
    with configured(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        yield


def test_loads_text_dump_across_input_splits(spark, tmp_path, small_splits):
    rows = make_series_rows(8, [None, *range(-5, 600)])
    # Synthetic records, deliberately malformed for this test.
    malformed_lines = [
        "",
        "8\t2025-02-30 00:00:00\t1",
        "8\t0000-01-01 00:00:00\t1",
        "8\t2025-03-01 00:00:00\t32768",
    ]
    other_table_lines = [
        "COPY public.traffic_extract (a, b, c) FROM stdin;",
        *_format_dump_lines(rows[:200]),
        "\\.",
    ]
    dump_lines = [
        "-- dump",
        *other_table_lines,
        COPY_HEADER,
        *_format_dump_lines(rows),
        *malformed_lines,
        "\\.",
        *_format_dump_lines(rows[:100]),
    ]
    dump_path = tmp_path / "dump.sql"
    target_path = str(tmp_path / "t")
    quarantine_path = str(tmp_path / "q")
    dump_path.write_text("\n".join(dump_lines))
    for _ in range(2):
        exchange.load_dump(
            spark, str(dump_path), target_path, quarantine_path, plain_text=True
        )
        assert bag(read_table(spark, target_path)) == bag(rows)
        quarantined_df = read_table(spark, quarantine_path)
        assert bag(
            quarantined_df, "endswith(file_name, 'dump.sql')", "line_text"
        ) == bag((True, line) for line in malformed_lines)


def test_dump_to_findings_writes_every_output(spark, tmp_path):
    rows = make_series_rows(8, [10, 11, 10, 12] * 4 + [30])
    (tmp_path / "dump").mkdir()
    for name, file_rows in (("a.sql", rows[::2]), ("b.sql", rows[1::2])):
        (tmp_path / "dump" / name).write_text(
            "\n".join([COPY_HEADER, *_format_dump_lines(file_rows), "junk"])
        )
    output = str(tmp_path / "output")
    findings_df = exchange.dump_to_findings(
        spark, str(tmp_path / "dump"), output, plain_text=True
    )
    assert bag(findings_df, "detector_id", "starttime", "abs_diff", "r2") == bag(
        [(8, at(16), 18, 0.25)]
    )
    expected_counts = {
        "readings": 17,
        "quarantine": 2,
        "catalog": 1,
        "findings": 1,
        "ledger": 2,
    }
    assert {
        name: read_table(spark, f"{output}/{name}").count() for name in expected_counts
    } == expected_counts
    assert len(_lines(f"{output}/ledger_csv")) == 2


def test_findings_export_import_round_trip(spark, tmp_path):
    rows = [
        (8, at(20), 18, 0.25, True, 618_480_500_000, at(0.001)),
        (9, None, 1, 1e-5, None, None, at(0)),
    ]
    source = write_rows(tmp_path / "findings.parquet", rows, FINDINGS_SCHEMA)
    stale_source = write_rows(tmp_path / "stale.parquet", rows * 2, FINDINGS_SCHEMA)
    export_dir = str(tmp_path / "export")
    exchange.export_findings(spark, stale_source, export_dir)
    exchange.export_findings(spark, source, export_dir)
    assert [len(row) for row in spark.read.csv(export_dir).collect()] == [7, 7]
    assert _lines(export_dir) == [
        "8,2025-03-09 02:15:00.000000,18,0.25,true,"
        "0 years 0 mons 7 days 3 hours 48 mins 0.50 secs,2025-03-09 01:45:00.090000",
        "9,,1,0.00001,,,2025-03-09 01:45:00.000000",
    ]
    exchange.import_findings(
        spark, export_dir, str(tmp_path / "t"), str(tmp_path / "q"), True, prefix=""
    )
    assert bag(read_table(spark, str(tmp_path / "t"))) == bag(read_table(spark, source))


def test_ledger_export_import_round_trip(spark, tmp_path):
    rows = [(8, 4.131494, at(20), False)] * 2 + [(None, 12345678.0, at(20), True)]
    source = write_rows(tmp_path / "ledger.parquet", rows, LEDGER_SCHEMA)
    export_dir = str(tmp_path / "export")
    exchange.export_ledger(spark, source, export_dir)
    assert _lines(export_dir)[0] == ",12345678.0,2025-03-09 02:15:00.000000,true"
    exchange.import_ledger(
        spark, export_dir, str(tmp_path / "t"), str(tmp_path / "q"), True, prefix=""
    )
    assert bag(read_table(spark, str(tmp_path / "t"))) == bag(read_table(spark, source))


@pytest.mark.parametrize("kind", ["FLOAT", "DOUBLE"])
def test_decimals_round_trip_without_scientific_notation(spark, kind):
    numbers = [
        mantissa * 10.0**exponent
        for mantissa in (0, 1, -1.5, 3.14159265358979)
        for exponent in range(-44, 38)
    ]
    formatted_df = make_dataframe(
        spark, [(n,) for n in numbers], f"x {kind}"
    ).selectExpr("x", f"{format_decimal_sql('x')} AS text")
    for number, text, parsed in formatted_df.selectExpr(
        "*", f"CAST(text AS {kind})"
    ).collect():
        assert re.fullmatch(r"-?[0-9]+\.[0-9]+", text)
        assert parsed == number


def test_replay_files_sorted_by_name_preserve_row_order(spark, awkward_dir, tmp_path):
    exported_df = exchange.export_in_time_order(
        spark, get_table_path(awkward_dir, "traffic"), str(tmp_path)
    )
    paths = sorted(tmp_path.glob("*.parquet"))
    row_numbers = [
        n for path in paths for n in pq.ParquetFile(path).read()["row_no"].to_pylist()
    ]
    assert len(paths) > 8
    assert row_numbers == list(range(1, exported_df.count() + 1))


def test_file_name_and_line_id_uniquely_identify_dump_lines(spark, tmp_path):
    for name in ("a.sql", "b.sql"):
        (tmp_path / name).write_text(
            "\n".join([COPY_HEADER, *_format_dump_lines(make_series_rows(8, [1, 2]))])
        )
    lines_df = exchange.load_dump(
        spark, f"{tmp_path}/*.sql", f"{tmp_path}/t", f"{tmp_path}/q", True
    )
    assert list(bag(lines_df, "file_name", "line_id").values()) == [1] * 4


def test_failed_export_preserves_previous_export(spark, tmp_path, monkeypatch):
    export_dir = str(tmp_path)
    original_move = files._move
    export(spark, export_dir, spark.range(3).write.csv)
    with pytest.raises(Exception, match="disk full"):
        export(
            spark,
            export_dir,
            spark.range(9).where("id < 8 OR raise_error('disk full')").write.csv,
        )

    def fail_on_success_marker(spark, source, destination):
        if source.endswith("new/_SUCCESS"):
            raise OSError("connection lost")
        original_move(spark, source, destination)

    monkeypatch.setattr(files, "_move", fail_on_success_marker)
    with pytest.raises(OSError, match="connection lost"):
        export(spark, export_dir, spark.range(9).write.csv)
    assert _lines(export_dir) == ["0", "1", "2"] and (tmp_path / "_SUCCESS").exists()
    assert len(superseded_folders(spark, export_dir)) == 3


def test_export_does_not_overwrite_unmanaged_files(spark, tmp_path):
    spark.range(3).write.csv(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        export(spark, f"{tmp_path}/theirs", spark.range(1).write.csv)
