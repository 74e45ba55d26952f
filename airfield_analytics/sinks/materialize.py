"""Materialized results: compute once, read many times.

A materialized table lives under a root folder and is versioned by run:
every call appends a new ``run=<id>`` partition and then records the run
in ``<root>/_runs`` (a folder Spark's readers skip by name). Readers take
the latest recorded run, so a run is visible only once it is complete, a
rerun supersedes the previous one, and nothing is ever deleted or
overwritten in place.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airfield_analytics.functions.casefold import case_fold, fold_text
from airfield_analytics.functions.literals import row_literal
from airfield_analytics.operators.joins import airports_with_runways
from airfield_analytics.operators.lookup import country_without_airports, find_country
from airfield_analytics.sources.raw import path_exists

RUN = "run"
RUNS_LOG = "_runs"
COUNTRY_KEY = "countryKey"
# Partition values made of these characters are stored verbatim in the
# folder name (``countryKey=us``); others may be escaped.
_PLAIN_VALUE = re.compile(r"[0-9A-Za-z_-]+")


def _new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Append ``df`` as a new run under ``root``; returns the run id."""
    run = _new_run_id()
    if partition_by:
        # Cluster rows by partition value so each value gets few files, while
        # adaptive execution splits a hot value over several tasks.
        df = df.hint("rebalance", *partition_by)
    (
        df.withColumn(RUN, F.lit(run))
        .write.mode("append")
        .partitionBy(RUN, *(partition_by or []))
        .parquet(root)
    )
    # One row built in the JVM (no Python data to ship) records the run.
    log = df.sparkSession.range(1).select(F.lit(run).alias(RUN))
    log.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{RUNS_LOG}")
    return run


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Id of the latest complete run under ``root`` (one value)."""
    row = spark.read.parquet(f"{root.rstrip('/')}/{RUNS_LOG}").agg(F.max(RUN)).first()
    return row[0] if row else None


def read_latest(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    partition: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Rows of the latest run; ``schema`` lists the data and partition columns.

    ``partition`` (``name=value``) restricts the read to one partition folder
    of the run, so only that folder is listed; it must exist. ``run`` reads
    that run instead of looking the latest one up.
    """
    run = run or latest_run(spark, root)
    full = T.StructType(list(schema.fields) + [T.StructField(RUN, T.StringType())])
    # Reading the run's own folder lists only that run's files.
    path = f"{root.rstrip('/')}/{RUN}={run}"
    if not path_exists(spark, path):  # a run without rows has no folder
        return spark.createDataFrame([], schema)
    if partition:
        path = f"{path}/{partition}"
    return spark.read.schema(full).option("basePath", root).parquet(path).drop(RUN)


# -- the report ----------------------------------------------------------------


def materialize_report(report: DataFrame, root: str) -> str:
    """Store the report as a new run."""
    return materialize(report, root)


def read_report(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The latest stored report (``schema`` is the report's schema)."""
    return read_latest(spark, root, schema)


# -- country query results ------------------------------------------------------


def country_results_table(
    spark: SparkSession, countries: DataFrame, airports: DataFrame, runways: DataFrame
) -> DataFrame:
    """Every airport with its runways, keyed by its country's folded code.

    ``countryKey`` is the case-folded ``isoCountry``; it is kept only for
    codes of known countries, so a stored partition answers exactly the
    country query for that code.
    """
    known = countries.select(case_fold(spark, "code").alias(COUNTRY_KEY)).distinct()
    rows = airports_with_runways(airports, runways)
    return rows.withColumn(COUNTRY_KEY, case_fold(spark, "airport.isoCountry")).join(
        known, COUNTRY_KEY, "left_semi"
    )


def materialize_country_results(
    spark: SparkSession,
    countries: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    root: str,
) -> str:
    """Store the country-query rows of every country at once, by country key."""
    table = country_results_table(spark, countries, airports, runways)
    return materialize(table, root, [COUNTRY_KEY])


def read_country_results(
    spark: SparkSession,
    countries: DataFrame,
    root: str,
    schema: T.StructType,
    ref: str,
    is_code: bool = True,
) -> DataFrame:
    """Country-query rows for ``ref`` from the latest stored run.

    The country is resolved from the countries table first, so an unknown
    country gives no rows; the read touches only that country's partition.
    ``schema`` is the schema of ``country_results_table``.
    """
    # The lookup yields at most one row; it is needed on the driver anyway to
    # pick the partition to read.
    found = find_country(spark, countries, ref, is_code).first()
    if found is None:
        empty = T.StructType(
            [T.StructField("country", countries.schema), schema["airport"], schema["runways"]]
        )
        return spark.createDataFrame([], empty)
    key = fold_text(spark, found["code"])
    # Read the country's own folder when its name is known for certain, so
    # the other countries' folders are not even listed; otherwise list the
    # run and let the partition filter prune.
    folder = f"{COUNTRY_KEY}={key}"
    run = latest_run(spark, root)
    run_dir = f"{root.rstrip('/')}/{RUN}={run}"
    direct = _PLAIN_VALUE.fullmatch(key) and path_exists(spark, f"{run_dir}/{folder}")
    stored = (
        read_latest(spark, root, schema, folder if direct else None, run)
        .where(F.col(COUNTRY_KEY) == F.lit(key))
        .select(row_literal(found, countries.schema).alias("country"), "airport", "runways")
    )
    if not direct and stored.isEmpty():
        return country_without_airports(
            spark, found, countries.schema, schema["airport"].dataType, schema["runways"].dataType
        )
    return stored
