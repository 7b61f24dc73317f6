"""Session helpers: building a local session and locating shared work folders.

Jobs that write tables (features, predictions, models, stream state) put them
under the shared folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be reachable from every executor, so on a cluster it is never
replaced by a machine-local temporary folder; only a local-mode session
without the setting gets one.
"""

from __future__ import annotations

import hashlib
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

OUTPUT_CONF = "pitchscope.output.dir"
# Layout of persistent state folders (commit records with folders, stream checkpoint
# beside its table).  States of another layout live under another name and are never read.
STATE_LAYOUT = "layout3"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pitchscope") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset, a local-mode session
    gets a fresh temporary folder; a cluster session raises, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)")
    folder = tempfile.mkdtemp(prefix="pitchscope-")
    sc.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a named output table of the jobs.

    ``pitchscope.output.dir`` overrides the default location under the
    shared checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        base = shared_dir(spark) + "/pitchscope"
    return f"{base.rstrip('/')}/{name}"


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a persistent state table fed from ``source``.

    States of different sources never mix, and re-running a job on the same
    source finds the state it left behind.  The layout name keeps a state of
    an incompatible earlier layout out of reach without touching it.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_dir(spark, f"{name}/{STATE_LAYOUT}-{tag}")


def run_concurrently(fn, items, max_workers: int = 4) -> list:
    """Apply ``fn`` to every item from a few driver threads, keeping item order.

    Independent small jobs (one per table) then share the cluster instead of
    queuing behind each other; Spark schedules jobs from several threads
    side by side.
    """
    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target."""
    shared_dir(spark)
