"""Plain-file exports for downstream consumers that do not use this library.

An export is first written to a hidden staging folder, so a failed write leaves the previous export
intact. The files are swapped only after the write succeeds. Nothing is deleted: old files move to
the hidden folder, which readers ignore. ``_SUCCESS`` is absent exactly while files are being moved.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from flowfence.sources import files

EXPORTS_DIR = "_exports"
_SUCCESS_MARKER = "_SUCCESS"
_PART_FILE_PATTERN = re.compile(r"part-\d+-[0-9a-f-]{36}[-.]c\d+\..*")


def export(spark: SparkSession, target: str, write_fn: Callable[[str], None]) -> None:
    """Stage new files with ``write_fn``, then replace the visible files in ``target`` with them.

    Raises ``FileExistsError`` if ``target`` contains files that were not written by an export.
    """
    names = files.list_names(spark, target)
    old_files = [
        name
        for name in names
        if name == _SUCCESS_MARKER or _PART_FILE_PATTERN.fullmatch(name)
    ]
    if names and set(names) != {EXPORTS_DIR, *old_files}:
        raise FileExistsError(f"{target} holds other files; choose an empty folder")

    staging_dir = f"{target}/{EXPORTS_DIR}/{uuid.uuid4().hex}"
    write_fn(f"{staging_dir}/new")
    # _SUCCESS sorts before the part files, so it is moved out first and moved in last.
    new_files = reversed(files.list_names(spark, f"{staging_dir}/new"))
    files.move_all(
        spark,
        [(f"{target}/{name}", f"{staging_dir}/replaced/{name}") for name in old_files]
        + [(f"{staging_dir}/new/{name}", f"{target}/{name}") for name in new_files],
    )
