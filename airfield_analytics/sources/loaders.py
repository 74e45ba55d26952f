"""Typed, validated loading of the countries, airports and runways tables.

``load_table`` binds raw columns by header name, types them, and checks
every row against the table's rules (see ``operators.validate``).

Without ``out_dir`` the result is a lazy DataFrame of the valid rows, to be
composed into larger plans; rejected rows are simply left out.

With ``out_dir`` the job writes, in a single pass over the source, one
Parquet table partitioned by ``rejected``:

* ``rejected=false`` holds the typed table;
* ``rejected=true`` is the quarantine: the raw row as text and its
  violation messages.

The source is read once, however large; the quarantine columns are null on
valid rows and cost next to nothing in Parquet. ``strict=True`` fails the
load when any row is rejected, after the quarantine has been written so
that every violation can be inspected; it therefore needs ``out_dir``. ``out_dir`` must not exist yet.

A load that finished, and was accepted if it was strict, leaves a marker in
``out_dir``. Without it the folder may hold part of a table, or one with
rejected rows where none were allowed, and jobs don't use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airfield_analytics.functions.normalize import as_text
from airfield_analytics.operators.validate import (
    VIOLATIONS,
    checked,
    is_valid,
    sql_valid_rows,
    typed_columns,
    valid_rows,
    violation_messages,
)
from airfield_analytics.schemas import AIRPORTS, COUNTRIES, RUNWAYS, TableSpec, require_headers
from airfield_analytics.sources.raw import create_marker, path_exists, read_table, table_exists

# Reference SQL for the typed tables (DuckDB dialect, over the raw tables).
LOAD_COUNTRIES_SQL = sql_valid_rows(COUNTRIES)
LOAD_AIRPORTS_SQL = sql_valid_rows(AIRPORTS)
LOAD_RUNWAYS_SQL = sql_valid_rows(RUNWAYS)

REJECTED = "rejected"
RAW = "raw"
ACCEPTED = "_ACCEPTED"  # Spark skips names that begin with an underscore


class RejectedRowsError(ValueError):
    """Strict loading found rows that break the table's rules."""


class UnfinishedLoadError(ValueError):
    """A loaded table's folder was never finished or accepted, and there is no raw table to read instead."""


def _raise_if_rejected(rejected: DataFrame, table: str, where: str) -> None:
    """Fail with the number of rows per broken rule, if there are any."""
    rule = F.substring_index("violation", ": ", 1)  # what follows is the row's own value
    broken = (
        rejected.select(F.explode(VIOLATIONS).alias("violation"))
        .groupBy(rule.alias("rule")).agg(F.count(F.lit(1)).alias("rows")).orderBy("rule").collect()
    )
    if broken:
        shown = "; ".join(f"{r['rule']} ({r['rows']})" for r in broken)
        raise RejectedRowsError(f"{table}: rows rejected (all in quarantine: {where}): {shown}")


def load_table(
    raw: DataFrame,
    spec: TableSpec,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Typed rows of ``raw`` that pass validation (see module docstring)."""
    require_headers(raw, spec.headers, spec.name)
    if out_dir is None:
        if strict:
            raise ValueError("a strict load needs out_dir, where it leaves the rejected rows")
        return valid_rows(raw, spec)

    # Messages and the raw record are only built for rejected rows.
    rejected = ~is_valid(raw, spec)
    msgs = F.when(rejected, violation_messages(raw, spec))
    raw_record = F.when(rejected, F.struct(*[as_text(h).alias(h) for h in spec.headers]))
    (
        raw.select(
            *typed_columns(raw, spec),
            msgs.alias(VIOLATIONS),
            raw_record.alias(RAW),
            rejected.alias(REJECTED),
        )
        .write.mode("errorifexists")
        .partitionBy(REJECTED)
        .parquet(out_dir)
    )
    spark = raw.sparkSession
    if strict:
        _raise_if_rejected(read_quarantine(spark, out_dir, spec), spec.name, out_dir)
    create_marker(spark, f"{out_dir}/{ACCEPTED}")
    return read_loaded(spark, out_dir, spec)


def _written_schema(spec: TableSpec) -> T.StructType:
    raw = T.StructType([T.StructField(h, T.StringType()) for h in spec.headers])
    return T.StructType(
        list(spec.typed_schema.fields)
        + [
            T.StructField(VIOLATIONS, T.ArrayType(T.StringType())),
            T.StructField(RAW, raw),
            T.StructField(REJECTED, T.BooleanType()),
        ]
    )


def read_loaded(spark: SparkSession, out_dir: str, spec: TableSpec) -> DataFrame:
    """The typed table a ``load_table`` run wrote to ``out_dir``."""
    return (
        spark.read.schema(_written_schema(spec))
        .parquet(out_dir)
        .where(_is_rejected(False))
        .select(*spec.names)
    )


def read_quarantine(spark: SparkSession, out_dir: str, spec: TableSpec) -> DataFrame:
    """Rejected rows a ``load_table`` run wrote: raw text fields and violations."""
    return (
        spark.read.schema(_written_schema(spec))
        .parquet(out_dir)
        .where(_is_rejected(True))
        .select(f"{RAW}.*", VIOLATIONS)
    )


def _is_rejected(flag: bool):
    # Partition values are read back as text or boolean depending on the
    # reader's type inference; comparing as text works for both.
    return F.col(REJECTED).cast("string") == F.lit(str(flag).lower())


def load_countries(raw: DataFrame, **kw) -> DataFrame:
    """Typed countries: id, code, name, continent, wikipediaLink, keywords."""
    return load_table(raw, COUNTRIES, **kw)


def load_airports(raw: DataFrame, **kw) -> DataFrame:
    """Typed airports: the 18 airport fields, renamed and cast."""
    return load_table(raw, AIRPORTS, **kw)


def load_runways(raw: DataFrame, **kw) -> DataFrame:
    """Typed runways: the 20 runway fields, renamed and cast."""
    return load_table(raw, RUNWAYS, **kw)


# -- lazily typed tables from a data folder -----------------------------------


def _typed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """A table that ``load_table`` wrote to ``<name>.loaded``, or else the valid raw rows.

    The written table needs no more checks, so a job reads only the columns
    that it uses. A load that is unfinished or was not accepted is left alone.
    """
    loaded = f"{data_dir.rstrip('/')}/{spec.name}.loaded"
    if path_exists(spark, f"{loaded}/{ACCEPTED}"):
        return read_loaded(spark, loaded, spec)
    if path_exists(spark, loaded) and not table_exists(spark, data_dir, spec.name):
        raise UnfinishedLoadError(
            f"{loaded} has no {ACCEPTED} file: its load did not finish or was rejected. Load the table again to another folder"
        )
    return valid_rows(read_table(spark, data_dir, spec.name), spec)


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed countries of ``data_dir`` (lazy)."""
    return _typed(spark, data_dir, COUNTRIES)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed airports of ``data_dir`` (lazy)."""
    return _typed(spark, data_dir, AIRPORTS)


def runways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed runways of ``data_dir`` (lazy)."""
    return _typed(spark, data_dir, RUNWAYS)


def airport_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw airport edit feed of ``data_dir``."""
    return read_table(spark, data_dir, "airport_edits")
