"""A change table that a streaming query publishes to after every batch.

Each micro-batch attempt writes its changed rows to its own folder,
``batch=<id>/attempt=<uuid>``, and then records itself in ``_commits``.
Readers only see recorded attempts and take, for every key, the row of the
latest batch that changed it. Nothing is overwritten or deleted: a batch
replayed after a failure writes a second attempt with the same rows, and
either recorded attempt gives the same answer.

A long-running stream leaves many batches behind; ``compact`` writes the
latest row of every key as one snapshot and records it in ``_snapshots``,
after which readers read the snapshot and the newer batches only.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
SNAPSHOTS = "_snapshots"
BATCH = "batch"
ATTEMPT = "attempt"
COMMIT_SCHEMA = T.StructType(
    [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
)


def _record(spark: SparkSession, path: str, batch_id: int, attempt: str) -> None:
    # One row built in the JVM (no Python data to ship).
    spark.range(1).select(
        F.lit(batch_id).cast("bigint").alias(BATCH), F.lit(attempt).alias(ATTEMPT)
    ).coalesce(1).write.mode("append").parquet(path)


def _recorded(spark: SparkSession, path: str) -> DataFrame:
    """The records of a log; empty when nothing was recorded yet."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(
            F.lit(None).cast("bigint").alias(BATCH), F.lit(None).cast("string").alias(ATTEMPT)
        )


def publisher(out_dir: str):
    """A ``foreachBatch`` function that appends each batch to the change table."""
    root = out_dir.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{root}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
        _record(batch.sparkSession, f"{root}/{COMMITS}", batch_id, attempt)

    return publish


def latest_changes(
    spark: SparkSession,
    out_dir: str,
    schema: T.StructType,
    keys: list[str],
    upto: int | None = None,
) -> DataFrame:
    """The latest published row for every key (``schema``: the batch rows' schema).

    Reads the latest snapshot (if any) and the committed batches after it,
    up to batch ``upto`` when given; older batches are pruned by folder.
    """
    root = out_dir.rstrip("/")
    snapshots = _recorded(spark, f"{root}/{SNAPSHOTS}")
    if upto is not None:
        snapshots = snapshots.where(F.col(BATCH) <= F.lit(upto))
    snapshot = snapshots.orderBy(F.col(BATCH).desc()).first()
    wanted = _recorded(spark, f"{root}/{COMMITS}")
    full = T.StructType(
        list(schema.fields)
        + [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
    )
    table = spark.read.schema(full).parquet(root)
    if upto is not None:
        wanted = wanted.where(F.col(BATCH) <= F.lit(upto))
        table = table.where(F.col(BATCH) <= F.lit(upto))
    if snapshot is not None:
        wanted = wanted.where(F.col(BATCH) > F.lit(snapshot[BATCH])).unionByName(
            spark.range(1).select(
                F.lit(snapshot[BATCH]).cast("bigint").alias(BATCH),
                F.lit(snapshot[ATTEMPT]).alias(ATTEMPT),
            )
        )
        table = table.where(F.col(BATCH) >= F.lit(snapshot[BATCH]))
    changes = table.join(wanted, [BATCH, ATTEMPT], "left_semi")
    values = [c for c in schema.names if c not in keys]
    latest = F.max_by(F.struct(*values), F.struct(BATCH, ATTEMPT)).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, "_v.*")


def compact(
    spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str]
) -> int | None:
    """Write the latest row of every key as a snapshot; returns its batch id.

    The snapshot covers every committed batch up to the newest one when
    compaction starts; it is written as an extra attempt of that batch and
    recorded in ``_snapshots``. Batches published meanwhile are newer and
    stay readable, so compaction may run while the stream runs. Nothing is
    deleted.
    """
    root = out_dir.rstrip("/")
    last = _recorded(spark, f"{root}/{COMMITS}").agg(F.max(BATCH)).first()[0]
    if last is None:
        return None
    snapshot = latest_changes(spark, out_dir, schema, keys, upto=last)
    attempt = f"snapshot-{uuid.uuid4().hex}"
    snapshot.select(*schema.names).write.mode("errorifexists").parquet(
        f"{root}/{BATCH}={last}/{ATTEMPT}={attempt}"
    )
    _record(spark, f"{root}/{SNAPSHOTS}", last, attempt)
    return last
