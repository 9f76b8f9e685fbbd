"""Deduplicate boilerplate lines using an incrementally built ledger of line hashes.

The ledger is a set of sorted runs, levelled as in a log-structured merge (LSM) tree. Each batch of
documents is sort-merge anti-joined with the runs to find new lines and assign their keepers; these
assignments and the batch's counts become a new run. Runs are bucketed Parquet tables, so a batch
neither shuffles nor sorts the ledger, and compaction rewrites each entry only O(log n) times.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    isnull,
    lit,
    percentile_approx,
    sequence,
    size,
    split,
    transform,
    when,
)

from flowfence.llm.columns import (
    KEY_TYPE,
    select_keyed_texts,
    text_or_empty,
    unique_column_name,
    join_results,
)
from flowfence.llm.words import iter_chunks
from flowfence.plans.scratch import (
    eager_shuffle_cleanup,
    enabled,
    materialize,
    materialized,
    create_scratch_dir,
)
from flowfence.sources import files

_LEDGER_SCHEMA = "line binary, n_docs long, keeper long"
# Lets Spark use the sort order of single-file buckets instead of re-sorting them.
_SORTED_SCAN_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@dataclass(frozen=True)
class SortedRun:
    """A sorted run. Batches write level 0; two runs at one level compact into one at the next."""

    name: str
    level: int


class LineLedger:
    """Persistent index of each line's document count and the document that retains it (its keeper).

    A line's keeper is the highest id containing it in the first batch where it appears. The ledger
    is stored in the directory ``path`` and can be reopened, by one writer at a time. A batch is
    committed only once a manifest lists its run, so a failed batch can be retried. Nothing is
    deleted automatically; runs not listed in the latest manifest are safe to remove.

    Args:
        buckets: Number of files per run, which sets the parallelism of all ledger operations.
            Fixed by the first batch; defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[SortedRun] = []
        self._tables: dict[SortedRun, DataFrame] = {}
        self.batches = sum(
            name.endswith(".json") for name in files.list_names(spark, path)
        )
        if self.batches:
            manifest = json.loads(files.read_text(spark, self._manifest(self.batches)))
            self.buckets = manifest["buckets"]
            self.runs = [SortedRun(**run) for run in manifest["runs"]]

    def add(self, lines: DataFrame) -> None:
        """Commit a batch of new documents, given as the output of ``hash_lines``."""
        docs_by_line = lines.select("line", "doc").distinct().groupBy("line")
        line_counts = docs_by_line.agg(
            count("*").alias("n_docs"), F.max("doc.id").alias("keeper")
        )
        # Materialize, or Spark would join before aggregating and send a hot key's rows to one task.
        with materialized(line_counts.where("line IS NOT NULL")) as distinct_lines:
            entries = self._with_claims(distinct_lines).repartition(
                self.buckets, "line"
            )
            runs = [*self.runs, self._write(entries, level=0)]

        while len(runs) > 1 and runs[-2].level == runs[-1].level:
            runs[-2:] = [self._write(self._merge(runs[-2:]), runs[-1].level + 1)]
        manifest = {"buckets": self.buckets, "runs": [asdict(run) for run in runs]}
        files.create_text_atomically(
            self.spark, self._manifest(self.batches + 1), json.dumps(manifest)
        )
        self.runs, self.batches = runs, self.batches + 1

    def entries(self) -> DataFrame:
        """Return one row per line hash, with the columns ``line``, ``n_docs`` and ``keeper``."""
        return (
            self._merge(self.runs)
            if self.runs
            else self.spark.createDataFrame([], _LEDGER_SCHEMA)
        )

    def _with_claims(self, line_counts: DataFrame) -> DataFrame:
        """Return a batch's entries, with ``keeper`` set only for lines not in any existing run."""
        if not self.runs:
            return line_counts
        new_lines = line_counts.drop("n_docs")
        for run in self.runs:
            new_lines = new_lines.join(
                self._read(run).hint("merge"), "line", "left_anti"
            )
        return line_counts.drop("keeper").join(new_lines.hint("merge"), "line", "left")

    def _merge(self, runs: list[SortedRun]) -> DataFrame:
        return reduce(_merge_runs, map(self._read, runs))

    def _write(self, entries: DataFrame, level: int) -> SortedRun:
        run = SortedRun(f"line_run_{uuid.uuid4().hex}", level)
        writer = entries.write.bucketBy(self.buckets, "line").sortBy("line")
        with eager_shuffle_cleanup(self.spark), enabled(
            self.spark, _SORTED_SCAN_SETTING
        ):
            writer.saveAsTable(run.name, "parquet", path=f"{self.path}/{run.name}")
        self._unregister(run)
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        if run not in self._tables:
            location = f"{self.path}/{run.name}".replace("'", r"\'")
            self.spark.sql(
                f"CREATE TABLE {run.name} ({_LEDGER_SCHEMA}) USING parquet CLUSTERED BY (line)"
                f" SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            self._unregister(run)
        return self._tables[run]

    def _unregister(self, run: SortedRun) -> None:
        """Drop the catalog entry that bucketing requires, keeping the run's DataFrame and files."""
        self._tables[run] = self.spark.table(run.name)
        self.spark.sql(f"DROP TABLE {run.name}")

    def _manifest(self, batches: int) -> str:
        return f"{self.path}/{batches:08d}.json"


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return the hash ``line`` and line ``numbers`` of each distinct long line per ``doc`` key.

    Texts are split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing
    A-Z, and count as long if at least ``min_chars`` code points remain. Hashes are 128-bit.
    """
    hasher = partial(_hash_lines, min_chars=min_chars)
    return select_keyed_texts(docs).mapInArrow(
        hasher, f"doc {KEY_TYPE}, line binary, numbers array<int>"
    )


def drop_common_lines(
    docs: DataFrame, lines: DataFrame, ledger: LineLedger, min_docs: int = 5
) -> DataFrame:
    """Remove lines with a ledger count of at least ``min_docs`` from all but their keeper document.

    ``lines`` is the output of ``hash_lines`` for ``docs``. The result does not depend on ``lines``
    or the ledger. It has the filtered ``text``, ``n_lines`` before removal, and ``n_dropped``.
    """
    dropped_col = unique_column_name(docs, "_dropped")
    lines_col = unique_column_name(docs, "_lines")
    # Materialize so the common lines are shuffled into the join, letting Spark split skewed keys.
    with materialized(
        ledger.entries().where(col("n_docs") >= min_docs)
    ) as common_lines:
        duplicates = lines.join(common_lines, "line").where("NOT doc.id <=> keeper")
        line_numbers = flatten(collect_set("numbers"))
        lines_to_drop = materialize(
            duplicates.groupBy("doc").agg(line_numbers.alias(dropped_col))
        )

    split_docs = join_results(docs, lines_to_drop).withColumn(
        lines_col, split(text_or_empty(), "\n")
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    deduped_text = array_join(
        transform(retained_indices, lambda i: col(lines_col)[i]), "\n"
    )
    output_columns = {
        "text": when(isnull(dropped_col), col("text")).otherwise(deduped_text),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
    }
    return split_docs.withColumns(output_columns).drop(dropped_col, lines_col)


def dedup_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4
) -> DataFrame:
    """Deduplicate long lines found in ``min_docs`` or more documents; the highest id keeps them.

    The corpus is added to a temporary ledger in ``batches`` descending id ranges; the batch count
    does not affect the result. A null or empty text counts as one empty line and is unchanged.
    Duplicate rows count as one document. Null ids rank lowest, so those documents keep a common
    line only if no document with an id contains it. See ``drop_common_lines`` for the columns.
    """
    spark = docs.sparkSession
    with closing(create_scratch_dir(spark)) as scratch_dir, materialized(
        hash_lines(docs, min_chars)
    ) as lines:
        ledger = LineLedger(spark, scratch_dir.path)
        for batch_filter in _build_id_range_filters(lines, batches):
            ledger.add(lines.where(batch_filter))
        return drop_common_lines(docs, lines, ledger, min_docs)


def _merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs bucket by bucket. Only the run that first recorded a line has its keeper."""
    joined = older.join(
        newer.toDF("line", "more_docs", "claimant").hint("merge"), "line", "full"
    )
    return joined.selectExpr(
        "line",
        "coalesce(n_docs, 0) + coalesce(more_docs, 0) AS n_docs",
        "coalesce(keeper, claimant) AS keeper",
    )


def _build_id_range_filters(lines: DataFrame, n_ranges: int) -> list[Column]:
    """Return predicates splitting lines into roughly equal, descending id ranges, nulls last."""
    doc_id = col("doc.id")
    fractions = [i / n_ranges for i in range(n_ranges)]
    lower_bounds = (
        lines.select(percentile_approx(doc_id, fractions, 100)).first()[0] or []
    )
    bound_filters = [
        doc_id.isNotNull() & (doc_id >= bound)
        for bound in sorted(set(lower_bounds))[:0:-1]
    ]
    return [
        current & ~previous
        for previous, current in pairwise([lit(False), *bound_filters, lit(True)])
    ]


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        row_indices, hashes, line_numbers = [], [], []
        for row_index, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            line_numbers_by_hash: dict[bytes, list[int]] = {}
            for line_number, line in enumerate((text or b"").lower().split(b"\n")):
                normalized = line.strip()
                if len(normalized.decode(errors="replace")) >= min_chars:
                    line_numbers_by_hash.setdefault(
                        xxhash.xxh3_128_digest(normalized), []
                    ).append(line_number)
            row_indices += [row_index] * len(line_numbers_by_hash)
            hashes += line_numbers_by_hash
            line_numbers += line_numbers_by_hash.values()
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(pa.array(row_indices, pa.int64())),
                "line": pa.array(hashes, pa.binary()),
                "numbers": pa.array(line_numbers, pa.list_(pa.int32())),
            }
        )
