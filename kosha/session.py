"""Spark session defaults and the shared working folder.

Jobs that write intermediate tables, models or stream state put them under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every executor can reach. A
machine-local temporary folder would be lost with its executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: ANSI semantics, adaptive execution with skew handling, a fixed
# session time zone (all timestamps here are zone-less) and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "kosha", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Only a local-mode session without that setting gets a fresh scratch folder of its own,
    since there the driver's disk is every executor's disk. A cluster session must name one.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kosha-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, under the shared folder."""
    return os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that survive lost executors, and the planner knows the
    table's true size when it chooses between joins.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
