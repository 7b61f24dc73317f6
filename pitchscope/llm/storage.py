"""Byte files in the folder that all executors share.

Spark has no writer for raw binary files, so tasks write them through Arrow's file
systems, which open local paths, ``file://``, ``hdfs://``, ``s3://`` and ``gs://`` alike.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from pitchscope.session import shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Name of an unused folder under ``spark.checkpoint.dir`` for one run of a job."""
    return f"{shared_dir(spark)}/llm/{purpose}-{uuid.uuid4().hex}"


def open_folder(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    if "://" in uri or uri.startswith("file:"):
        return arrow_fs.FileSystem.from_uri(uri)
    return arrow_fs.LocalFileSystem(), uri


@contextmanager
def written_file(uri: str):
    """Open a file for writing that appears under its name only once it is complete.

    A task that is repeated after its executor was lost replaces the file with the
    same bytes; a half-written file of the lost attempt is never seen under the name.
    """
    folder, path = open_folder(uri)
    folder.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}.partial"
    with folder.open_output_stream(partial, compression=None) as out:
        yield out
    folder.move(partial, path)


def read_stream(uri: str):
    folder, path = open_folder(uri)
    return folder.open_input_stream(path, compression=None)


def random_access(uri: str):
    folder, path = open_folder(uri)
    return folder.open_input_file(path)
