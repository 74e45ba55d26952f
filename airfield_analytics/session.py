"""Spark session settings and the shared output folder.

Jobs that write intermediate or result tables (quarantines, materialized
reports, streaming sinks and checkpoints) put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be reachable by
every executor (HDFS, S3, a shared mount); a machine-local temporary folder
would lose data when an executor is lost.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on any cluster size. Adaptive execution
# re-plans joins and partition counts from measured shuffle sizes, which is
# what keeps a broadcast behind a real size check and splits skewed keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "airfield-analytics",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from the session. Only a local-mode session, where driver and
    executors share one machine, may run without the setting: it then gets
    a fresh folder of its own.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder that every "
                "executor can reach before running jobs that write tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airfield-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where lost executors don't take it along."""
    shared = shared_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
