"""Session helpers.

Jobs never create their own session on a cluster; they use the one they are
given.  :func:`local_session` builds a local session for tests and examples,
and :func:`scratch_dir` finds the shared folder for checkpoints and
intermediate tables from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should have.  Adaptive execution
# re-plans joins from runtime sizes, coalesces small shuffle partitions and
# splits skewed join partitions; the session time zone is UTC so dates
# derived from delivery timestamps do not depend on the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.legacy.javaCharsets": "true",
}


# Folders named by scratch_dir; remove_scratch deletes no others.
_SCRATCH: set[str] = set()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pennant",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and examples (no web UI)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, path: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is.  Only a local session without one gets a fresh folder of its own; other
    sessions get an error, because executors do not see each other's disks.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if path is None and not re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = path or tempfile.mkdtemp(prefix="pennant-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's shared checkpoint folder."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _SCRATCH.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_dir` named in this process, once nothing reads it any more."""
    if path not in _SCRATCH:
        raise ValueError(f"{path} is not a scratch folder of this process")
    _SCRATCH.discard(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def apply_recommended(spark: SparkSession) -> None:
    """Apply the recommended runtime settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings cannot change at runtime
            pass


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local tools can open the folder."""
    return path[5:] if path.startswith("file:") else path


# Rows per task where wide rows are sorted: a few hundred MB.
TASK_ROWS = 250_000


def tasks_for(raw, task_rows: int = TASK_ROWS) -> int | None:
    """The number of tasks that steps sorting the rows of ``raw`` need, None where one would do.

    Adaptive execution sizes tasks by compressed bytes, which for standings are a small part of the memory that their
    rows take.  Counting the rows of a stored table reads its file footers only.
    """
    rows = raw.count()
    return max(raw.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows)) if rows > task_rows else None


def spread(df, keys: list[str], tasks: int | None):
    """Deal the rows over ``tasks`` tasks by ``keys``; without a number, Spark decides."""
    return df.repartition(tasks, *keys) if tasks else df


def materialize(df):
    """Cut a DataFrame's lineage by checkpointing it to the session's shared folder.

    Used where one intermediate result feeds several branches of a plan, so
    the expensive upstream plan runs once.  The checkpoint lives in the
    reliable folder named by ``spark.checkpoint.dir``, so it survives the loss
    of an executor.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)
