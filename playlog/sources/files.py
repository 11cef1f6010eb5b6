"""Raw objects stored as files in a folder or bucket, read as an object listing."""

from __future__ import annotations

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

_ENTRIES = "object_key string, is_folder boolean, last_modified timestamp"
_OBJECTS = "object_key string, last_modified timestamp, body string"


def open_folder(root: str) -> tuple[FileSystem, str]:
    """The file system that tasks reach ``root`` through, and the path of ``root`` there.

    Hadoop's names for S3 work too; credentials come from the environment of the executors.
    """
    root = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", root))
    files, base = FileSystem.from_uri(root) if "://" in root else (LocalFileSystem(), root)
    return files, base.rstrip("/")


def _expand_folders(root: str, recursive: bool):
    """Replace each folder row by what it holds; file rows stay."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = open_folder(root)
        for batch in batches:
            yield batch[~batch["is_folder"]]
            for folder in batch.loc[batch["is_folder"], "object_key"]:
                inside = files.get_file_info(FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True, recursive=recursive))
                found = [(i.path[len(base) + 1:], i.type == FileType.Directory, i.mtime) for i in inside
                         if i.type == FileType.File or not recursive]
                yield pd.DataFrame(found, columns=batch.columns).astype({"last_modified": "datetime64[us, UTC]"})
    return run


def read_object_files(spark: SparkSession, root: str, pattern: str | None = None, below: str = "") -> DataFrame:
    """One row per file under ``root``: ``object_key`` (path below ``root``, exactly as
    written), ``last_modified`` and ``body`` (the whole file as UTF-8 text).

    Spark's own file sources leave out names that start with ``_`` or ``.``, which
    are objects like any other here, so tasks list and read the files themselves,
    two folder levels (kind and owner) spread over all tasks.  ``pattern`` (a glob on
    the base name) and ``below`` (a folder under ``root``) narrow the files before any
    body is read.  A missing folder holds no files.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = open_folder(root)
        for batch in batches:
            for key, _, modified in batch.itertuples(index=False):
                if pattern is None or fnmatchcase(key.rsplit("/", 1)[-1], pattern):
                    with files.open_input_stream(f"{base}/{key}", compression=None) as stream:
                        body = stream.read().decode("utf-8", "replace")
                    yield pd.DataFrame({"object_key": [key], "last_modified": [modified], "body": [body]})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = spark.createDataFrame([(below.strip("/"), True, None)], _ENTRIES)
    for recursive in (False, False, True):
        entries = entries.mapInPandas(_expand_folders(root, recursive), _ENTRIES).repartition(tasks, "object_key")
    return entries.mapInPandas(read, _OBJECTS)
