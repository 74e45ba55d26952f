"""Connected components, and the checkpoints and joins that operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airfield_analytics.session import new_run_dir, shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpointed`` for large tables: written as compressed Parquet."""
    path = f"{new_run_dir(df.sparkSession, 'intermediate')}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Tables of ids with short lists are broadcast up to this many bytes.
BROADCAST_BYTES = 48 << 20


def broadcast_if_small(df: DataFrame, row_bytes: int | Column = 64) -> DataFrame:
    """``df`` marked for broadcast if its measured size allows it, else as it is.

    ``df`` must be checkpointed, since its size is counted here. Joining long
    texts to a small table then needs no shuffle of the texts; beyond the
    bound Spark shuffles both sides.
    """
    width = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    size = df.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``links`` has columns ``a`` and ``b`` (long); null ends and links of a
    node to itself are ignored, and so nodes without links are absent. In
    each round every node merges with its smallest neighbour, that one with
    its own, and so on, and only links between merged nodes go on. Their
    number at least halves, and a star or path, however large, is done at
    once. Every round is checkpointed.
    """
    links = checkpointed(links.where("a is not null and b is not null and a <> b").select("a", "b").distinct())
    labels = None
    while True:
        merged = checkpointed(
            links.union(links.select("b", "a")).toDF("node", "other")
            .groupBy("node").agg(F.min("other").alias("other"))
            .select("node", F.least("node", "other").alias("into"), F.lit(True).alias("moved"))
        )
        while not merged.where("moved").isEmpty():
            onward = merged.select(F.col("node").alias("into"), F.col("into").alias("next"))
            merged = checkpointed(
                merged.join(onward, "into").select("node", F.col("next").alias("into"), (F.col("next") != F.col("into")).alias("moved"))
            )
        merged = merged.select("node", "into")
        if labels is None:
            labels = merged.withColumnRenamed("into", "component")
        else:
            labels = checkpointed(
                labels.join(merged.toDF("component", "into"), "component", "left")
                .select("node", F.coalesce("into", "component").alias("component"))
            )
        links = checkpointed(
            links.join(merged.toDF("a", "a_into"), "a").join(merged.toDF("b", "b_into"), "b")
            .select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))
            .where("a <> b").distinct()
        )
        if links.isEmpty():
            return labels
