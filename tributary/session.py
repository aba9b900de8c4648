"""Session settings and the shared scratch folder.

Jobs that must cut lineage, land files for a stream, keep a stream
checkpoint or save a model write under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, S3,
...) on a real cluster; only a local-mode session without the setting gets
a private folder made for it.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session wants: adaptive execution re-plans joins at run time
# (broadcast only when the measured side is small, split skewed partitions),
# and UTC keeps epoch-aligned windows and date text stable. (Sinks that must
# replace only their own partitions ask for dynamic overwrite per write.)
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "tributary", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Master and shuffle partitions are left as the environment sets them unless given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint folder). When neither is set and the session runs in local
    mode, a fresh private folder is made and set, so tests work; on a cluster
    an unset folder is an error, since a machine-local path would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="tributary-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path (not yet created) under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict):
    """Apply runtime SQL settings for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, str(v))
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def listing_settings(spark: SparkSession) -> dict:
    """Listing parallelism sized to the cluster rather than one task per folder.

    Folders of per-second files hold thousands of small directories; Spark
    lists them with a parallel job of up to 10,000 tasks by default, one per
    directory here. Bounding it by the cluster's default parallelism lists
    many directories per task.
    """
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism":
            max(1, spark.sparkContext.defaultParallelism)}
