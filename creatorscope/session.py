"""Spark session settings and the shared work folder of a job.

Jobs that materialise intermediate tables (checkpoints, keyed upsert
tables, stream checkpoints) write them under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor. Only a local-mode session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "creatorscope") -> SparkSession:
    """A session with the settings the jobs are written for.

    UTC session time, adaptive execution (partition coalescing and skew-join
    splitting) and no web UI.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, ensuring ``SparkContext`` uses it.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local, a new folder is made and set; on a cluster an unset
    value is an error, because a machine-local folder would lose data when
    an executor is lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="creatorscope-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once and return a DataFrame over the stored rows.

    For intermediate results that several later plans use: they read the
    stored rows instead of each recomputing them, and the lineage ends there.
    The rows are written as a table under the shared folder in one job (a
    reliable ``checkpoint`` would compute its input a second time to write
    it). Row order is not kept.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
