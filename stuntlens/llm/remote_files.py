"""Binary files of tasks on storage that all executors share.

Each attempt of a task writes files of new names and returns them as rows, so the table of
files that Spark commits names just those of the attempts that count; a lost executor leaves
at most files that no row names.
"""

from __future__ import annotations

import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

MOST_READERS = 10_000


def open_output(folder: str, suffix: str) -> tuple[str, pyarrow.NativeFile]:
    """A new file in a folder given as a path or URI (file, hdfs, s3, gs)."""
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    name = f"part-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", files.open_output_stream(f"{path}/{name}", compression=None)


def open_input(path: str) -> pyarrow.NativeFile:
    files, path = pyarrow.fs.FileSystem.from_uri(path)
    return files.open_input_file(path)


def committed(files: DataFrame, folder: str) -> DataFrame:
    """Write the files that `files` describes by running it once; returns their rows, reread."""
    files.write.parquet(f"{folder}/files")
    return files_of(files.sparkSession, folder)


def files_of(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that describe the files written to a folder."""
    return spark.read.parquet(f"{folder}/files")


def one_each(files: DataFrame) -> DataFrame:
    """Deal out the rows so that tasks get one file each, or a few if there are very many."""
    return files.repartition(max(1, min(files.count(), MOST_READERS)))
