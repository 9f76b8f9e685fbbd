"""Tests for the command-line interface."""

import pytest

from flowfence import cli
from flowfence.sources.tables import read_table
from tests.support import bag, make_series_rows, write_rows


def test_options_are_passed_to_job(spark, tmp_path, capsys):
    source = write_rows(
        tmp_path / "traffic.parquet", make_series_rows(8, [10, 11, 10, 12] * 4 + [30])
    )
    output = str(tmp_path / "output")
    cli.main(
        ["run-next-batch", source, output, "--gap-limit", "60", "--batch-size", "none"]
    )
    assert "potential" in capsys.readouterr().out
    assert bag(read_table(spark, f"{output}/findings"), "gap_micros") == bag(
        [(90_000_000,)]
    )


def test_accepts_column_mapping_options(spark, tmp_path):
    source = write_rows(tmp_path / "traffic.parquet", make_series_rows(8, [4]))
    store = str(tmp_path / "store")
    cli.main(
        [
            "migrate-to-points",
            source,
            store,
            "--measurement",
            "cars",
            "--fields",
            "n=vehicle_count",
        ]
    )
    assert bag(read_table(spark, store), "measurement", "field_set['n']") == bag(
        [("cars", 4)]
    )


def test_runs_query_by_name(spark, tmp_path):
    write_rows(tmp_path / "traffic.parquet", make_series_rows(8, [4] * 20))
    cli.main(["run-query", "stuck_runs", str(tmp_path), f"{tmp_path}/stuck"])
    assert bag(
        read_table(spark, f"{tmp_path}/stuck"), "detector_id", "readings"
    ) == bag([(8, 20)])
    with pytest.raises(ValueError, match="no analysis"):
        cli.main(["run-query", "stuck", str(tmp_path), f"{tmp_path}/stuck"])


def test_help_shows_docstring_summary_for_every_job(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
