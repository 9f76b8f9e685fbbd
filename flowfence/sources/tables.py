"""Parquet tables with atomic appends, upserts and overwrites.

Plain Spark has no transactions, but jobs need them to recover from interruptions. This module
encapsulates the transaction logic, so it is the one to replace if a table format is available.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import BooleanType, StructType

from flowfence.plans.joins import aggregate_for_join, split_upsert_candidates
from flowfence.schemas import conform_to_schema
from flowfence.sources import files
from flowfence.sources.commits import PARTS_DIR, Commit, CommitLog, Part

# True for upsert rows that only delete their key.
_TOMBSTONE_COL = "_clears_key"
# Parquet stores min/max statistics per page, so small pages let filters skip most of a sorted file.
_SORTED_PAGE_ROWS = 256


class PendingRollbackError(RuntimeError):
    """Raised when a table has a write that an interrupted job must roll back on restart."""


class Table:
    """A writable table at ``path``. Each read returns a snapshot of its current state.

    Appends and upserts write only the new rows, so their cost scales with the batch size rather
    than the table size. Upserts are merged on read with an anti-join until ``compact`` rewrites
    the table. Every write returns the written rows, read back from storage.

    Args:
        schema: Schema that reads and writes are validated against. Defaults to the schema of the
            first write.
        partition_by: Column to partition the files by, enabling partition pruning.
        sort_by: Column to sort each file by, enabling page skipping.
        options: Additional options for Spark's Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        sort_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._options = options or {}
        self._log = CommitLog(spark, path)

    def read(self, predicate: str = "true") -> DataFrame:
        """Return the current snapshot, which is empty before the first write.

        Args:
            predicate: Filter applied to the file scans before upserts are merged. If the table
                has upserts, it may reference only their key columns.
        """
        commit = self._log.latest()
        if commit.number == 0:
            self._log.refuse_other_files()
        stored_schema = self._layout(commit)
        if stored_schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return conform_to_schema(
            self._rows(commit.parts, stored_schema, predicate),
            self._schema or stored_schema,
        )

    def start_from(self, source: str) -> None:
        """Initialize from Parquet files or another table, without copying or modifying the source."""
        self._log.refuse_other_files()
        rows = read_table(self.spark, source)
        schema = conform_to_schema(rows, self._schema or rows.schema).schema
        source_log = CommitLog(self.spark, files.qualify_path(self.spark, source))
        if (source_commit := source_log.latest()).number:
            adopted_parts = tuple(
                Part(source_log.locate(part), key=part.key)
                for part in source_commit.parts
            )
        else:
            adopted_parts = (Part(source_log.path),)
        self._log.commit(
            self._log.latest(), parts=adopted_parts, schema=schema.jsonValue()
        )

    def replace(self, rows: DataFrame, made_from: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, recording ``made_from`` as their source version."""
        empty_commit = replace(
            self._log.latest(), parts=(), schema=None, made_from=made_from
        )
        return self._add(empty_commit, rows)

    def is_made_from(self, version: str) -> bool:
        """Return whether the last ``replace`` recorded this source version."""
        return self._log.latest().made_from == version

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows``, replacing any earlier write with the same label."""
        return self._add(self._log.latest(), rows, label)

    def upsert(
        self,
        rows: DataFrame,
        key: list[str],
        label: str | None = None,
        cleared: DataFrame | None = None,
    ) -> DataFrame:
        """Replace all stored rows whose ``key`` occurs in ``rows`` or in ``cleared``."""
        base_commit = self._log.latest()
        if any(part.key and part.key != key for part in base_commit.parts):
            raise ValueError(
                f"{self.path} has upserts by another key; compact it first"
            )
        return self._add(base_commit, rows, label, key, cleared)

    def discard(self, label: str) -> None:
        """Roll back the write with this label, if any."""
        base_commit = self._log.latest()
        retained_parts = tuple(
            part for part in base_commit.parts if part.label != label
        )
        if retained_parts != base_commit.parts:
            self._log.commit(base_commit, parts=retained_parts)

    def settle(self) -> None:
        """Finalize all labelled writes, once the job has recorded them as complete."""
        base_commit = self._log.latest()
        finalized_parts = tuple(replace(part, label=None) for part in base_commit.parts)
        if finalized_parts != base_commit.parts:
            self._log.commit(base_commit, parts=finalized_parts)

    def require_settled(self) -> None:
        """Raise if an interrupted job may still need to roll back a labelled write."""
        if any(part.label for part in self._log.latest().parts):
            raise PendingRollbackError(
                f"a job on {self.path} has not finished; let it run to its end first"
            )

    def compact(self) -> None:
        """Rewrite the table as a single part. All writes must be finalized."""
        self.require_settled()
        self.replace(self.read())

    def merge_recent(self, num_parts: int) -> None:
        """Merge the last ``num_parts`` parts if they have the same write count and write type.

        When called after every write, this keeps the part count and write amplification
        logarithmic in the number of writes. Merged writes can no longer be rolled back.
        """
        base_commit = self._log.latest()
        older = base_commit.parts[:-num_parts]
        recent = base_commit.parts[-num_parts:]
        part_kinds = {(part.writes, bool(part.key), part.is_adopted) for part in recent}
        if len(recent) == num_parts and len(part_kinds) == 1:
            folder = self._log.new_folder(base_commit)
            num_writes = num_parts * recent[0].writes
            rows = self._combine(recent, self._layout(base_commit))
            self._store(
                replace(base_commit, parts=older),
                rows,
                Part(folder, None, recent[0].key, num_writes),
            )
            self.merge_recent(num_parts)

    def _layout(self, commit: Commit) -> StructType | None:
        return StructType.fromJson(commit.schema) if commit.schema else self._schema

    def _add(
        self,
        base_commit: Commit,
        rows: DataFrame,
        label: str | None = None,
        key: Sequence[str] = (),
        cleared: DataFrame | None = None,
    ) -> DataFrame:
        schema = self._layout(base_commit) or rows.schema
        rows = conform_to_schema(rows, schema)
        if cleared is not None:
            tombstones = cleared.select(*key).withColumn(_TOMBSTONE_COL, lit(True))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        retained_parts = tuple(
            p for p in base_commit.parts if label is None or p.label != label
        )
        part = Part(self._log.new_folder(base_commit), label, list(key))
        self._store(
            replace(base_commit, parts=retained_parts, schema=schema.jsonValue()),
            rows,
            part,
        )
        return self._rows([part], schema)

    def _store(self, base_commit: Commit, rows: DataFrame, part: Part) -> None:
        partition_by = base_commit.partition_by or self._partition_by
        writer = rows.write
        if self._sort_by:
            writer = rows.sortWithinPartitions(self._sort_by).write
            writer.option("parquet.page.row.count.limit", _SORTED_PAGE_ROWS)
        writer.options(**self._options).parquet(
            self._log.locate(part), partitionBy=partition_by
        )
        self._log.commit(
            base_commit, parts=(*base_commit.parts, part), partition_by=partition_by
        )

    def _rows(
        self, parts: Sequence[Part], schema: StructType, predicate: str = "true"
    ) -> DataFrame:
        rows = self._combine(parts, schema, predicate)
        if any(part.key for part in parts):
            rows = rows.where(f"{_TOMBSTONE_COL} IS NULL")
        return rows.drop(_TOMBSTONE_COL)

    def _combine(
        self, parts: Sequence[Part], schema: StructType, predicate: str = "true"
    ) -> DataFrame:
        """Merge ``parts``, dropping rows superseded by later upserts. Includes tombstones."""
        key = next((part.key for part in parts[1:] if part.key), None)
        if key is None:
            return self._scan(parts, schema).where(predicate)
        scans = [
            self._scan([part], schema)
            .where(predicate)
            .selectExpr("*", f"{index} AS _place")
            for index, part in enumerate(parts)
        ]
        upserts = reduce(
            DataFrame.union, [s for s, part in zip(scans[1:], parts[1:]) if part.key]
        )
        latest_upserts = aggregate_for_join(upserts, key, "max(_place) AS _place")
        latest_upserts = latest_upserts.toDF(
            *[f"_new_{name}" for name in key], "_new_place"
        )
        is_superseded = " AND ".join(
            [*[f"{name} = _new_{name}" for name in key], "_place < _new_place"]
        )
        passthrough_scans = []
        if not parts[0].key:
            # The initial load is most of the table, so shuffle only rows that may match an upsert.
            scans[0], unaffected_df = split_upsert_candidates(scans[0], upserts, key)
            passthrough_scans = [unaffected_df, scans.pop()]
        current_df = reduce(DataFrame.union, scans).join(
            latest_upserts, expr(is_superseded), "left_anti"
        )
        return reduce(DataFrame.union, passthrough_scans, current_df)

    def _scan(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        read_schema = StructType([*schema]).add(_TOMBSTONE_COL, BooleanType())
        scans = [
            self.spark.read.schema(read_schema).parquet(p.folder)
            for p in parts
            if p.is_adopted
        ]
        if managed_paths := [
            self._log.locate(part) for part in parts if not part.is_adopted
        ]:
            reader = self.spark.read.schema(read_schema).option(
                "basePath", f"{self.path}/{PARTS_DIR}"
            )
            scans.append(reader.parquet(*managed_paths))
        if not scans:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in read_schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return reduce(
            DataFrame.union, [scan.selectExpr(*read_schema.names) for scan in scans]
        )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read plain Parquet files or a ``Table``, validating the columns if a schema is given."""
    if CommitLog(spark, path).latest().number:
        return Table(spark, path, schema).read()
    rows = spark.read.parquet(path)
    return conform_to_schema(rows, schema) if schema else rows
