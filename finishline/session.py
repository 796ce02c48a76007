"""Spark session settings and the shared work folder.

Intermediate tables (checkpoints, loaded batches, reports) go under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. Only when that setting is missing in a local session (tests,
a laptop) is a fresh local folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled pages compress well, so by byte size a whole crawl fits in one
    # partition; a small floor keeps the CPU-heavy page parsing spread over
    # all cores. On large inputs the advisory size (64 MB) decides as usual.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app: str = "finishline", master: str | None = None,
                conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, val in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, val)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="finishline-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the work folder."""
    base = work_dir(spark)
    sub = f"finishline/{name}-{uuid.uuid4().hex[:12]}"
    return base.rstrip("/") + "/" + sub if "://" in base else os.path.join(base, sub)


def checkpoint(df: DataFrame, **options) -> DataFrame:
    """Cut lineage: write ``df`` once as a table in the shared work folder and read it back.

    Unlike ``DataFrame.checkpoint``, which runs its input once to count it
    and again to save it, a written table computes the input exactly once;
    a lost executor only loses work that Spark recomputes from the same
    deterministic plan. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = run_dir(spark, "table")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
