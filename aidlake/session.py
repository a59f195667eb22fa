"""Spark session and checkpoint-folder helpers.

Jobs never pick a machine-local folder on a cluster: the checkpoint folder comes
from the session setting ``spark.checkpoint.dir``. Only a local session (tests,
laptops) gets a fresh temporary folder when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Local sessions run in one JVM; give it room (ignored once a JVM runs).
    "spark.driver.memory": "16g",
}


def build_session(master: str = "local[*]", app: str = "aidlake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UTC wall clock)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session.

    ``spark.checkpoint.dir`` names a folder every executor can reach. When it is
    unset, a local session gets a fresh temporary folder; a cluster session fails
    loudly rather than writing to a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="aidlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def stage(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the shared checkpoint
    folder, with the given writer options, and read it back.

    The result has a plain file-scan plan (cheap to analyse, nested column
    pruning) and no lineage, so a lost executor costs a re-read, not a
    re-parse. The folder is new for every call and never reused.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark).rstrip("/")
    path = f"{root}/stage-{uuid.uuid4().hex}/{name}"
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows even if executors are
    lost and stages are recomputed (for example partition ids used as keys).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
