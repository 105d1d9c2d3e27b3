"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from fundlake import __version__

# Settings the jobs are tuned for; adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "fundlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  It must be reachable from every executor, so a machine-local
    folder is never invented here.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/rdd")
    return base


def work_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for a job's outputs, one per job and input.

    The same job over the same inputs always lands in the same folder, so a
    rerun replaces (or resumes) its earlier output instead of piling up copies.
    """
    tag = hashlib.sha1("\x1f".join(keys).encode("utf-8")).hexdigest()[:12] if keys else "default"
    # State written by another version of the library (other table layouts,
    # other checkpoints) is never resumed from.
    return f"{shared_dir(spark)}/fundlake/v{__version__}/{job}/{tag}"


def written(df: DataFrame, job: str, *keys: str) -> DataFrame:
    """Write a job's result to its folder, replacing an earlier one, and read it back."""
    path = work_dir(df.sparkSession, job, *keys)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never-used folder for one run of a job."""
    return f"{shared_dir(spark)}/fundlake/v{__version__}/{job}/run-{uuid.uuid4().hex[:16]}"
