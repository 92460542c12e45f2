"""Spark session settings and the shared work folder.

Jobs that write tables (ingest, reports, exports, streaming sinks) place them
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by all executors, so a written table survives the loss of any executor.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Row counts per partition folder come from the files' footers.
    "spark.sql.parquet.aggregatePushdown": "true",
    # Noting the Python line of every column takes half the planning time of the larger reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "fleetscope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: written tables and checkpoints must
    live where every executor (and a restarted job) can reach them.  Only a
    local session without the setting gets a private folder, created once per
    Spark application.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="fleetscope-checkpoint-")
        configured = _LOCAL_ROOTS[app]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A stable folder for the written tables of job ``name``.

    The path depends only on the shared checkpoint folder, the job and (when
    given) the source folder it reads, so a rerun over the same source
    overwrites what the previous run wrote, and runs over different sources
    never share a table.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    if source is None:
        return f"{base}/fleetscope-work/{name}"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/fleetscope-work/{name}-{digest}"


def set_utc(spark: SparkSession) -> None:
    """Text timestamps in the telemetry are UTC; parse and render them as such."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def unmerged_tasks(spark: SparkSession):
    """Keep all tasks of a shuffle while rows are written to very many folders.

    Adaptive execution merges tasks with few bytes, so one task would make thousands of files in turn.
    """
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        yield
    finally:
        spark.conf.set(merging, before)
