"""Spark session helpers: one place for the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of this session's own DataFrames once they are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (every delivery id seen, every bar's versions) lives on local disk
    # in RocksDB instead of the executor heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# On a cluster, post-shuffle partitions are sized by bytes rather than by the
# number of cores, and the initial shuffle is wide enough for adaptive
# execution to merge small partitions instead of spilling large ones.
WIDE_SHUFFLE = 4000  # partitions on a cluster unless the user sets a number
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str | None = None, app_name: str = "tickerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on.

    A non-local session also gets ``CLUSTER_CONF`` unless the caller set
    those keys.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _is_local(spark):
        chosen = spark.sparkContext.getConf().get("spark.sql.shuffle.partitions", None) or "spark.sql.shuffle.partitions" in conf
        if not chosen:
            spark.conf.set("spark.sql.shuffle.partitions", WIDE_SHUFFLE)
        for key, value in CLUSTER_CONF.items():
            if key not in (extra_conf or {}):
                spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, upserted tables and lineage cuts live below it so
    that every executor can reach them.  Only a local session without the
    setting gets a fresh private folder; a cluster without it is an error,
    because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="tickerlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/tickerlens/{purpose}-{uuid.uuid4().hex[:12]}"
    make_dirs(spark, path)
    return path


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder in whatever file system the path names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path`` in whatever file system it names."""
    wanted = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return wanted.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(wanted)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    Used where one intermediate result (a ticker-year summary, a set of
    trend windows) feeds several branches of a plan: Catalyst prunes each
    branch differently, so without this the daily rows would be scanned and
    shuffled once per branch.  The stored copy also cuts the lineage, so a
    lost executor does not recompute the whole upstream plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
