"""Spark session settings and shared work folders.

All jobs compute in UTC: event windows, calendar days and the wall-clock
``timestamp_ntz`` columns of the warehouses are UTC.  Intermediate and output
tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local folder, so that a job
survives the loss of an executor and a later job can read what an earlier one
wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "cartwright", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions; the session time zone is
    UTC; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (a runtime SQL setting)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name it.  A local session without one (tests, a laptop)
    gets a fresh folder of its own, which is then registered as the session's
    checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="cartwright-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """The path of a new, unique folder for one run of ``job``; Spark creates it on the first write."""
    return f"{checkpoint_root(spark)}/cartwright/{job}-{uuid.uuid4().hex[:12]}"
