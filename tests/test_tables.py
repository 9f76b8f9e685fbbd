"""Tests that table writes are atomic and never delete existing files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from flowfence.schemas import READINGS_SCHEMA, SchemaError
from flowfence.sources.commits import CommitLog, superseded_folders
from flowfence.sources.tables import Table, read_table
from tests.support import at, bag, make_dataframe, make_series_rows, write_rows

KEY_COLUMNS = ["detector_id"]
FIRST = make_series_rows(1, [1, 2])
SECOND = make_series_rows(2, [3])
THIRD = make_series_rows(3, [4, None])


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), READINGS_SCHEMA)


def test_append_adds_rows_and_replace_overwrites_them(spark, table):
    assert table.read().count() == 0
    table.append(make_dataframe(spark, FIRST))
    table.append(make_dataframe(spark, FIRST))
    snapshot_df = table.read()
    table.replace(make_dataframe(spark, SECOND))
    assert bag(read_table(spark, table.path)) == bag(SECOND)
    assert bag(snapshot_df) == bag(FIRST * 2)
    assert len(superseded_folders(spark, table.path)) == 2


def test_retry_replaces_previous_write_with_same_label(spark, table):
    table.append(make_dataframe(spark, FIRST), "monday")
    table.append(make_dataframe(spark, SECOND), "tuesday")
    table.append(make_dataframe(spark, THIRD), "tuesday")
    assert bag(table.read()) == bag(FIRST + THIRD)
    table.discard("tuesday")
    assert bag(table.read()) == bag(FIRST)


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, table):
    null_key_rows = [(None, at(0), 9)] * 2
    table.append(make_dataframe(spark, FIRST + SECOND + THIRD + null_key_rows))
    table.upsert(
        make_dataframe(spark, [(1, at(5), 5)]),
        KEY_COLUMNS,
        cleared=make_dataframe(spark, SECOND),
    )
    table.append(make_dataframe(spark, [(2, at(7), 7)]))
    table.upsert(make_dataframe(spark, [(1, at(6), 6), (4, at(6), 6)]), KEY_COLUMNS)
    expected = bag(
        [(1, at(6), 6), (2, at(7), 7), (4, at(6), 6), *THIRD, *null_key_rows]
    )
    assert bag(table.read()) == expected
    with pytest.raises(ValueError, match="another key"):
        table.upsert(make_dataframe(spark, FIRST), ["starttime"])

    table.compact()
    assert len(CommitLog(spark, table.path).latest().parts) == 1
    assert bag(table.read()) == expected


def test_merging_recent_upserts_preserves_deletes(spark, table):
    for step in range(7):
        table.upsert(
            make_dataframe(spark, [(step, at(0), 1)]),
            KEY_COLUMNS,
            cleared=make_dataframe(spark, [(step - 4,)]),
        )
        table.merge_recent(2)
    assert [part.writes for part in CommitLog(spark, table.path).latest().parts] == [
        4,
        2,
        1,
    ]
    assert bag(table.read(), "detector_id") == bag([(3,), (4,), (5,), (6,)])


def test_partitioning_persists_across_table_instances(spark, table):
    Table(spark, table.path, READINGS_SCHEMA, partition_by="detector_id").append(
        make_dataframe(spark, FIRST)
    )
    table.compact()
    table.append(make_dataframe(spark, SECOND))
    assert all("/detector_id=" in path for path in table.read().inputFiles())
    assert bag(table.read()) == bag(FIRST + SECOND)


@pytest.mark.parametrize(
    "write",
    [Table.append, Table.replace, lambda table, df: table.upsert(df, KEY_COLUMNS)],
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(make_dataframe(spark, FIRST))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('disk full'), id) AS detector_id",
        "TIMESTAMP_NTZ '2025-01-01' AS starttime",
        "1S AS vehicle_count",
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert bag(table.read()) == bag(FIRST)
    table.append(make_dataframe(spark, SECOND))
    assert bag(table.read()) == bag(FIRST + SECOND)


def test_source_files_are_not_copied_or_modified(spark, table, tmp_path):
    source_path = Path(write_rows(tmp_path / "source.parquet", FIRST + SECOND))
    original_bytes = source_path.read_bytes()
    table.start_from(str(source_path))
    assert not list(Path(table.path).rglob("*.parquet"))
    table.upsert(make_dataframe(spark, [(2, at(1), 8)]), KEY_COLUMNS)
    assert bag(table.read()) == bag([*FIRST, (2, at(1), 8)])
    table.replace(make_dataframe(spark, THIRD))
    assert source_path.read_bytes() == original_bytes


def test_directory_with_unrelated_files_is_rejected(spark, tmp_path):
    source_path = write_rows(tmp_path / "precious.parquet", FIRST)
    invalid_table = Table(spark, str(tmp_path), READINGS_SCHEMA)
    with pytest.raises(FileExistsError):
        invalid_table.read()
    with pytest.raises(FileExistsError):
        invalid_table.replace(make_dataframe(spark, SECOND))
    with pytest.raises(FileExistsError):
        invalid_table.start_from(source_path)


def test_conflicting_concurrent_commit_fails(spark, table):
    log = CommitLog(spark, table.path)
    stale_commit = log.latest()
    table.append(make_dataframe(spark, FIRST))
    with pytest.raises(FileExistsError):
        log.commit(stale_commit, parts=())
    assert bag(table.read()) == bag(FIRST)


def test_append_enforces_schema(spark, table):
    narrow_types_df = make_dataframe(
        spark, FIRST, "detector_id INT, starttime TIMESTAMP_NTZ, vehicle_count TINYINT"
    )
    assert (
        table.append(narrow_types_df.selectExpr("*", "1 AS extra")).schema
        == READINGS_SCHEMA
    )
    with pytest.raises(SchemaError, match="missing columns"):
        table.append(narrow_types_df.drop("starttime"))
    with pytest.raises(SchemaError, match="vehicle_count is bigint"):
        table.append(
            narrow_types_df.selectExpr(
                "detector_id", "starttime", "70000L AS vehicle_count"
            )
        )


def test_start_from_uses_latest_snapshot_of_source_table(spark, table, tmp_path):
    table.replace(make_dataframe(spark, THIRD))
    table.replace(make_dataframe(spark, FIRST + SECOND))
    table.upsert(make_dataframe(spark, [(2, at(1), 8)]), KEY_COLUMNS)
    clone = Table(spark, str(tmp_path / "copy"))
    clone.start_from(table.path)
    assert bag(clone.read()) == bag([*FIRST, (2, at(1), 8)])


def test_direct_parquet_read_of_table_fails(spark, table):
    table.replace(make_dataframe(spark, FIRST))
    for reader in (spark.read, spark.read.schema(READINGS_SCHEMA)):
        with pytest.raises(Exception, match="READ_WITH_FLOWFENCE"):
            reader.parquet(table.path).collect()
