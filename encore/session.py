"""Session setup and reliable lineage cuts.

Jobs cut lineage with reliable checkpoints written below the folder named by
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory), so a lost
executor never forces a recomputation that could differ from the first run.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: adaptive execution re-plans joins from runtime
#: sizes, splits skewed shuffle partitions and coalesces small ones.  Streaming
#: state (one entry per track, user or pair) lives in RocksDB on local disk
#: rather than in executor memory; a checkpoint keeps the provider it began with.
#: Spark deletes a checkpoint's files once nothing references its data any more.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

#: Whether the shuffle files of a finished query are removed at once.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "encore", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``DEFAULT_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it from the session if needed.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh private folder;
    a cluster session without one is an error, since a machine-local folder
    is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="encore-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside leave no shuffle files behind.

    Otherwise those of all steps of a job pile up on the executors' disks until
    Spark's driver next collects its garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cut its lineage and remove its shuffle files."""
    ensure_checkpoint_dir(df.sparkSession)
    with _shuffles_removed(df.sparkSession):
        # A plan takes the setting when it is made, so this one is made anew.
        return df.select("*").checkpoint(eager=True)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that stores a frame below the checkpoint folder and reads it back.

    Unlike checkpoints, the tables are compressed columns, a fraction of the size.  They
    are removed at the end, so a result that reads them must be checkpointed before.
    """
    folder, made = run_folder(spark, name), count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(made)}"
        with _shuffles_removed(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run's tables."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def job_folder(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """A folder that later runs of a job find again, below ``spark.checkpoint.dir``.

    Jobs on other data have other folders if ``data_dir`` is given.  Without that
    setting nothing outlives the session, and the folder is new.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        return run_folder(spark, name)
    own = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16] if data_dir else ""
    return os.path.join(root, "-".join(filter(None, ["encore", name, own])))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
