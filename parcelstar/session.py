"""Session helpers: where jobs keep checkpoints and intermediate tables.

On a cluster the shared folder is named by the session's checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
without one, a session that is not local raises an error, because a folder on
one machine is invisible to the others.  Only a local session, as in tests,
gets a fresh local folder.

Intermediate tables live in folders made by ``scratch_root``.  ``release``
removes one as soon as it is no longer needed; those that back a returned,
lazily read DataFrame are removed when the Python process ends.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch: dict[str, SparkSession] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; only a local session gets a fresh one when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="parcelstar-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's tables."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    _scratch[folder] = spark
    return folder


def stored(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new scratch folder; returns it read back, cut from its lineage, and the folder.

    The shuffle files of the write are removed at once, not when the session happens to collect its garbage.
    """
    spark = df.sparkSession
    folder = scratch_root(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder), folder


def release(folder: str) -> None:
    """Remove a folder that ``scratch_root`` made in this process; anything else is left alone."""
    spark = _scratch.pop(folder, None)
    if spark is None:
        return
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@atexit.register
def _release_all() -> None:
    for folder in list(_scratch):
        try:
            release(folder)
        except Exception:  # the session may already be stopped
            return
