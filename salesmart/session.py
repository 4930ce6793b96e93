"""Spark session settings for the sales mart and the shared work folder.

Jobs that write intermediate tables or cut lineage use the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage
(HDFS, S3, ...) so lost executors can be replaced without losing state.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for. AQE coalesces small shuffle partitions
# and splits skewed join partitions at run time. Whole-stage code for the
# wide staging projection can exceed the size HotSpot compiles (8000 bytes);
# at that limit Spark falls back to per-expression code, which runs faster.
RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "salesmart", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session (one machine, as in tests) gets a
    new temporary folder; on a cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="salesmart-work-")
        spark.conf.set(CHECKPOINT_CONF, path)
        return path
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set: name a shared folder for intermediate tables")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared work folder."""
    return os.path.join(checkpoint_dir(spark), "salesmart", job, uuid.uuid4().hex)


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the shared work folder and read it back.

    Used where a small intermediate result is read by several branches of a
    plan: it is computed once, and the lineage is cut, so a lost executor
    does not replay the work before it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
