"""Atomic publishing of folders through a commit log.

Spark's ``overwrite`` mode deletes the existing output before the new output exists, and a failed
``append`` can leave partial output. Here each write goes to a new folder and becomes visible only
once a numbered entry in ``_commits`` references it. Nothing is deleted: ``superseded_folders``
lists what a retention job may remove. Only one writer at a time is supported.

The log is the only record of which folders are current. Data folders are therefore hidden from
other readers, and a notice file makes a direct read fail rather than mix old and new rows.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from flowfence.sources import exports, files

_COMMIT_LOG_DIR = "_commits"
PARTS_DIR = "_parts"
_PART_DIR_PREFIX = f"{PARTS_DIR}/commit="
_NOTICE_FILE = "READ_WITH_FLOWFENCE.txt"
_NOTICE_TEXT = (
    "Use flowfence.read_table for a table, or published-folder for anything else.\n"
)


@dataclass(frozen=True)
class Part:
    """A data folder referenced by a commit.

    Attributes:
        folder: Path relative to the published path, or the full path of adopted external files.
        label: Idempotency key for the unit of work, so a retry can replace the first attempt.
        key: Upsert key columns. If set, the part replaces all earlier rows that match one of its
            rows on these columns.
        writes: Number of writes compacted into this part.
    """

    folder: str
    label: str | None = None
    key: list[str] = field(default_factory=list)
    writes: int = 1

    @property
    def is_adopted(self) -> bool:
        """Whether the files are stored and managed externally."""
        return not self.folder.startswith(_PART_DIR_PREFIX)


@dataclass(frozen=True)
class Commit:
    """A snapshot of a path: its parts, oldest first, plus schema and partitioning for a table.

    For derived data, ``made_from`` is the source version returned by ``get_version``.
    """

    number: int = 0
    parts: tuple[Part, ...] = ()
    schema: dict | None = None
    partition_by: str | None = None
    made_from: str | None = None


class CommitLog:
    """The commit log for a path, with commits numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        if files.is_file(self.spark, self.path) or self._is_free(1):
            return Commit()
        # Use exponential search instead of listing the log, since streams commit every batch.
        upper_bound = 2
        while not self._is_free(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        entry = json.loads(files.read_text(self.spark, self._entry(number)))
        return Commit(
            **{**entry, "parts": tuple(Part(**part) for part in entry["parts"])}
        )

    def refuse_other_files(self) -> None:
        """Raise ``FileExistsError`` if the path contains files not managed by this log."""
        names = files.list_names(self.spark, self.path)
        if not all(
            name.startswith((_COMMIT_LOG_DIR, PARTS_DIR, _NOTICE_FILE))
            for name in names
        ):
            raise FileExistsError(
                f"{self.path} holds other files; choose an empty folder, or start a table from them"
            )

    def new_folder(self, base_commit: Commit) -> str:
        """Return a unique folder name for the commit that follows ``base_commit``."""
        if base_commit.number == 0:
            self.refuse_other_files()
        return f"{_PART_DIR_PREFIX}{base_commit.number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, base_commit: Commit, **changes) -> None:
        """Commit ``changes`` on top of ``base_commit``, failing if a newer commit exists."""
        if base_commit.number == 0 and not files.is_file(
            self.spark, f"{self.path}/{_NOTICE_FILE}"
        ):
            files.create_text_atomically(
                self.spark, f"{self.path}/{_NOTICE_FILE}", _NOTICE_TEXT
            )
        commit = replace(base_commit, number=base_commit.number + 1, **changes)
        files.create_text_atomically(
            self.spark, self._entry(commit.number), json.dumps(asdict(commit))
        )

    def locate(self, part: Part) -> str:
        """Return the full path of a part."""
        return part.folder if part.is_adopted else f"{self.path}/{part.folder}"

    def _entry(self, number: int) -> str:
        return f"{self.path}/{_COMMIT_LOG_DIR}/{number:08d}.json"

    def _is_free(self, number: int) -> bool:
        return not files.is_file(self.spark, self._entry(number))


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Write a new folder with ``write_fn``, commit it as the content of ``path`` and return it."""
    log = CommitLog(spark, path)
    base_commit = log.latest()
    part = Part(log.new_folder(base_commit))
    write_fn(log.locate(part))
    log.commit(base_commit, parts=(part,))
    return log.locate(part)


def published_folder(spark: SparkSession, path: str) -> str:
    """Return the folder containing the model or files currently published at ``path``."""
    log = CommitLog(spark, path)
    parts = log.latest().parts
    if not parts:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return log.locate(parts[-1])


def get_version(spark: SparkSession, path: str) -> str:
    """Return a version string that changes whenever the table or plain files at ``path`` change."""
    log = CommitLog(spark, path)
    latest = log.latest()
    if latest.number == 0:
        return str(files.fingerprint(spark, path))
    return " ".join([str(latest.number), *map(log.locate, latest.parts[-1:])])


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders left by superseded or failed writes, which new readers no longer open.

    Do not call this on an export path while an export is in progress.
    """
    log = CommitLog(spark, path)
    latest = log.latest()
    active_folders = {part.folder for part in latest.parts}
    in_progress_prefix = f"{_PART_DIR_PREFIX}{latest.number + 1:08d}"
    folders = [
        f"{hidden_dir}/{name}"
        for hidden_dir in (PARTS_DIR, exports.EXPORTS_DIR)
        for name in files.list_names(spark, f"{path}/{hidden_dir}")
    ]
    return [
        f"{log.path}/{folder}"
        for folder in folders
        if folder not in active_folders and not folder.startswith(in_progress_prefix)
    ]
