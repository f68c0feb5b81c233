"""Load a directory tree of text files as a DataFrame, listing and reading on the executors.

Spark's built-in file sources skip names that start with a dot or an underscore, but these are
regular files in a script directory. This reader uses Arrow's file systems instead.
"""

import os
import sys
from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from shopgauge import files
from shopgauge.frames import (
    create_single_column_df,
    repartition_across_cores,
    union_by_name,
)
from shopgauge.session import materialize

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_CHARS = 8 << 20


def _open_root(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return file_system, root.rstrip("/") + "/"


def _walk_directories(uri: str, budget: int, folders: Batches) -> Batches:
    """Yield files in `folders` and up to `budget` subdirectories, then unvisited directories."""
    file_system, root = _open_root(uri)
    pending = deque(path for batch in folders for path in batch["path"].to_pylist())
    for _ in range(len(pending) + budget):
        if not pending:
            break
        file_paths = []
        for entry in file_system.get_file_info(
            fs.FileSelector(root + pending.popleft())
        ):
            is_symlink = file_system.type_name == "local" and os.path.islink(entry.path)
            if entry.is_file:
                file_paths.append(entry.path.removeprefix(root))
            elif entry.type == fs.FileType.Directory and not is_symlink:
                pending.append(entry.path.removeprefix(root))
        yield _build_entry_batch(file_paths, is_folder=False)
    yield _build_entry_batch(list(pending), is_folder=True)


def _build_entry_batch(paths: list[str], *, is_folder: bool) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "path": pa.array(paths, pa.string()),
            "is_folder": pa.repeat(is_folder, len(paths)),
        }
    )


def _read_text_files(uri: str, paths: Batches) -> Batches:
    file_system, root = _open_root(uri)
    rows, char_count = [], 0
    for batch in paths:
        for path in batch["path"].to_pylist():
            with file_system.open_input_stream(root + path, compression=None) as stream:
                text = stream.read().decode(errors="replace")
            rows.append({"path": path, "text": text})
            char_count += len(path) + len(text)
            if char_count >= _MAX_BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows)
                rows, char_count = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def list_files(
    spark: SparkSession, root: str, folders_per_task: int = 500
) -> DataFrame:
    """Recursively list each file's `path` relative to `root`, skipping directory symlinks.

    Each task traverses a limited number of directories. The rest are repartitioned for the next
    pass, so a deep or wide subtree does not cause task skew.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    walk = partial(_walk_directories, files.qualify_path(spark, root), folders_per_task)
    folders = create_single_column_df(spark, "path", [""])
    listings = []
    while True:
        listings.append(
            materialize(folders.mapInArrow(walk, "path string, is_folder boolean"))
        )
        unvisited_df = listings[-1].where("is_folder")
        if unvisited_df.isEmpty():
            return union_by_name(listings).where("NOT is_folder").select("path")
        folders = repartition_across_cores(unvisited_df, "path")


def scan_text_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under `root` as `path` and full `text`, with U+FFFD for undecodable bytes."""
    read = partial(_read_text_files, files.qualify_path(spark, root))
    return repartition_across_cores(list_files(spark, root), "path").mapInArrow(
        read, "path string, text string"
    )
