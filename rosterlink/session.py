"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), one fresh sub-folder per run, so a run never touches
another run's files. Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When unset, a local session gets a temporary folder, which is then also
    made its checkpoint folder; a cluster session must name one.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rosterlink-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """Where all runs of ``job`` keep their folders."""
    return f"{checkpoint_root(spark)}/rosterlink/{job}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root; later runs sort later."""
    return f"{job_folder(spark, job)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the session's checkpoint root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "rosterlink", memory: str = "16g") -> SparkSession:
    """A local session configured for these jobs (adaptive execution on).

    In local mode every task runs in the driver's JVM, so ``memory`` sizes
    the heap for all of them.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.driver.memory", memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    return builder.getOrCreate()
