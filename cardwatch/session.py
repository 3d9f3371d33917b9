"""Session helpers: a configured local session and shared work folders.

Jobs that must cut lineage or keep state (checkpoints, committed day
partitions, streaming state, saved models) write below the folder that the
cluster names in ``spark.checkpoint.dir``. That folder is read from the
session; only when it is unset (a laptop or a test) does
:func:`work_root` create a private folder and register it.
"""

from __future__ import annotations

import contextlib
import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are planned for on a large cluster. Shuffles start wide
# and adaptive execution coalesces them to about the advisory size, splits
# skewed join partitions, and turns joins into broadcasts only when the
# measured size of a side is below the threshold.
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_cluster_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set :data:`CLUSTER_CONF` (plus ``overrides``) on a running session."""
    for key, value in {**CLUSTER_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "cardwatch") -> SparkSession:
    """A local session configured the way the jobs expect.

    UTC session time, adaptive execution (runtime broadcast and skew-join
    splitting), no web UI.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` when the cluster
    sets it, else the context's checkpoint folder.

    When neither is set, a local session (a laptop or a test) gets a private
    folder. A cluster has no use for one, because executors could not see
    it, so there the job fails.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-"))
        root = sc.getCheckpointDir()
    return root


@contextlib.contextmanager
def job_description(spark: SparkSession, text: str):
    """Label the Spark jobs started inside the block (shown in event logs)."""
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(text)
    try:
        yield
    finally:
        sc.setJobDescription(previous)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def mark_done(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "cardwatch", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


# Rows reach Python workers in batches. Texts may be very long, so a batch ends
# at this size and not only at a number of rows.
BATCH_BYTES = 8 << 20

_shared: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package wherever they run, in batches of bounded size.

    Ships nothing if the package was itself shipped to the session as an archive.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    package = os.path.dirname(os.path.abspath(__file__))
    app = spark.sparkContext.applicationId
    if app not in _shared and os.path.isdir(package):
        name = os.path.basename(package)
        spark.sparkContext.addPyFile(shutil.make_archive(
            os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name), "zip", os.path.dirname(package), name))
        _shared.add(app)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared checkpoint folder and read it back.

    Cuts lineage: later steps read a fixed table, which survives lost
    executors and is not computed again.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
