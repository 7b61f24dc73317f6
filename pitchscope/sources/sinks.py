"""Publishing job outputs under fixed paths, one current copy each.

A job's output lies at ``<output dir>/<source>/<name>``, where ``<source>`` names the folder
of raw tables it was made from, and any tool can read it by that path.  A new copy is first
written aside in full and then takes the place of the one before.  That one moves to
``<output dir>/<source>/_earlier``, which readers of the outputs don't see; nothing is deleted.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.operators.upsert import VersionedTable
from pitchscope.session import output_dir


def source_folder(spark: SparkSession, root: str) -> str:
    """Folder of all outputs made from the raw tables under ``root``; sources never mix."""
    root = root.rstrip("/")
    name = re.sub(r"[^\w.-]", "_", root.rpartition("/")[2]).lstrip("_.")
    return output_dir(spark, f"{name}-{hashlib.sha1(root.encode()).hexdigest()[:8]}")


def published_path(spark: SparkSession, name: str, root: str) -> str:
    """Where the output ``name`` of source ``root`` lies."""
    return f"{source_folder(spark, root)}/{name}"


def _move(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder if there is one; on object stores this copies it."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    source, target = path(source), path(target)
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(source):
        return False
    files.mkdirs(target.getParent())
    if files.exists(target) or not files.rename(source, target):
        raise OSError(f"can't move {source.toString()} to {target.toString()}")
    return True


def publish_with(spark: SparkSession, name: str, root: str, writer: Callable[[str], None]) -> str:
    """Replace output ``name`` of source ``root`` by what ``writer(folder)`` writes, in any format; returns its path."""
    base, run = source_folder(spark, root), uuid.uuid4().hex
    writer(f"{base}/_written/{run}/{name}")
    _move(spark, f"{base}/{name}", f"{base}/_earlier/{run}/{name}")
    _move(spark, f"{base}/_written/{run}/{name}", f"{base}/{name}")
    return f"{base}/{name}"


def publish(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace the Parquet output ``name`` of source ``root`` by ``df`` and read it back."""
    return spark.read.parquet(publish_with(spark, name, root, df.write.parquet))


def published(spark: SparkSession, name: str, root: str) -> DataFrame | None:
    """The current copy of a Parquet output, or None if no job has written it."""
    try:
        return spark.read.parquet(published_path(spark, name, root))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def kept_table(spark: SparkSession, name: str) -> VersionedTable:
    """A table that later jobs use again while its inputs are unchanged, kept under a name made from them."""
    return VersionedTable(spark, output_dir(spark, name))


def files_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Digest of the path, size and time of every file under ``paths``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    digest = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return f"{(digest or 0) % (1 << 64):016x}"
