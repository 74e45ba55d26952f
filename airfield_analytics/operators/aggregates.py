"""Aggregations over airports and runways.

Counts, distinct rows and sketches are combined in every map task before the
shuffle. That is what keeps the hot keys harmless: ``US`` holds about a
quarter of all airports and ``H1`` a tenth of all runways, yet each map task
ships at most one partial row per key. Only ``runways_per_airport`` moves
whole records; an airport has a handful of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airfield_analytics.operators.validate import sql_valid_rows
from airfield_analytics.schemas import AIRPORTS, COUNTRIES, RUNWAYS

# Trim white space at both ends, Unicode white space included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# Reference SQL (DuckDB dialect, over the raw tables).
AIRPORT_COUNTS_SQL = f"""
SELECT isoCountry, count(*) AS count
FROM ({sql_valid_rows(AIRPORTS)}) a
GROUP BY isoCountry
"""

RUNWAY_IDENT_COUNTS_SQL = f"""
SELECT leIdent AS runwayId, count(*) AS count
FROM ({sql_valid_rows(RUNWAYS)}) r
WHERE leIdent IS NOT NULL
GROUP BY leIdent
"""

SURFACE_SPELLING_VARIANTS_SQL = f"""
SELECT norm, list_sort(list(DISTINCT surface)) AS variants, count(*) AS runways
FROM (
  SELECT upper(regexp_replace(surface, '^\\s+|\\s+$', '', 'g')) AS norm, surface
  FROM ({sql_valid_rows(RUNWAYS)}) r
  WHERE surface IS NOT NULL
) s
GROUP BY norm
HAVING count(DISTINCT surface) >= 2
"""


def airport_counts(airports: DataFrame) -> DataFrame:
    """Airport rows per ``isoCountry`` (exact text): ``isoCountry, count``."""
    return airports.groupBy("isoCountry").agg(F.count(F.lit(1)).alias("count"))


def runways_per_airport(runways: DataFrame) -> DataFrame:
    """Whole runway records per airport ident, ordered by id; repeats kept.

    Output: ``airportIdentifier, runways`` (array of runway structs). An
    airport has a handful of runways, so each list is small.
    """
    rec = F.struct(*RUNWAYS.names)
    return runways.groupBy("airportIdentifier").agg(
        F.sort_array(F.collect_list(rec)).alias("runways")
    )


def surfaces_per_country(
    countries: DataFrame, airports: DataFrame, runways: DataFrame
) -> DataFrame:
    """Distinct raw runway surfaces per country: ``country, surface``.

    One row per country and surface. Runways join their airport by ident and
    airports their country by exact code. A country whose runways never state
    a surface has one row with a null surface; one without runways is absent.
    Identical country rows merge into one.

    Surface is free text, so no row or task holds a country's whole set. Both
    sides are reduced to distinct pairs before they meet on the ident, and
    the result again before it meets the countries table.
    """
    surfaces = runways.select(F.col("airportIdentifier").alias("_ident"), "surface").distinct()
    codes = airports.select(F.col("identifier").alias("_ident"), "isoCountry").distinct()
    found = codes.join(surfaces, "_ident").select("isoCountry", "surface").distinct()
    silent = found.groupBy("isoCountry").agg(F.max("surface").alias("surface"))
    per_code = found.where("surface is not null").union(silent.where("surface is null"))
    return (
        countries.dropDuplicates()
        .join(per_code, F.col("code") == F.col("isoCountry"))
        .select(F.struct(*COUNTRIES.names).alias("country"), "surface")
    )


def runway_ident_counts(runways: DataFrame) -> DataFrame:
    """Runway rows per exact low-end identifier: ``runwayId, count``.

    Runways without ``leIdent`` are left out; runways of unknown airports
    count, since no join is involved.
    """
    return (
        runways.where(F.col("leIdent").isNotNull())
        .groupBy(F.col("leIdent").alias("runwayId"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def surface_spelling_variants(runways: DataFrame) -> DataFrame:
    """Surface texts that differ only in letter case or outer spaces.

    Surfaces are grouped by ``norm``, the text trimmed and upper-cased. Only
    groups with two or more distinct raw texts are kept: ``norm``,
    ``variants`` (sorted distinct raw texts) and ``runways`` (row count).
    """
    norm = F.upper(F.regexp_replace("surface", _OUTER_SPACE, ""))
    return (
        runways.where(F.col("surface").isNotNull())
        .groupBy(norm.alias("norm"))
        .agg(
            F.collect_set("surface").alias("_v"),
            F.count(F.lit(1)).alias("runways"),
        )
        .where(F.size("_v") >= 2)
        .select("norm", F.sort_array("_v").alias("variants"), "runways")
    )


def approx_top_runway_idents(runways: DataFrame, support: float = 0.01, groups: int = 64) -> DataFrame:
    """Frequent low-end identifiers with approximate counts, in one pass.

    With N runways that have a ``leIdent``, reports every identifier whose
    count is at least ``support`` times N and none below half of that; counts
    are off by at most a thousandth of N. Each identifier is hashed to one of
    ``groups`` groups; each group keeps a frequent-items sketch
    (``approx_top_k``), built partially in every map task and merged per
    group, so memory is bounded and the merge work is spread over ``groups``
    tasks. Groups hold disjoint identifiers, so their results are simply put
    together. ``support`` can go down to about 0.00002, where a sketch
    reaches its largest size.
    """
    if not 0 < support <= 1:
        raise ValueError("support must be in (0, 1]")
    # A sketch tracking m items errs by at most ~3.5/m of its group's rows.
    # With an error of a quarter of the support, a threshold of three
    # quarters keeps both promises.
    tracked = math.ceil(3.5 / min(0.001, support / 4))
    if tracked > 1_000_000:
        raise ValueError("support is too small for a sketch")
    ident = F.col("leIdent")
    per_group = (
        runways.where(ident.isNotNull())
        .groupBy(F.pmod(F.xxhash64(ident), F.lit(groups)).alias("_g"))
        .agg(
            F.call_function("approx_top_k", ident, F.lit(tracked), F.lit(tracked)).alias("_top"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    # One row per group, so the total is a sum over at most ``groups`` rows.
    total = F.sum("_n").over(Window.partitionBy())
    return (
        per_group.withColumn("_total", total)
        .select(F.explode("_top").alias("_t"), "_total")
        .where(F.col("_t.count") >= F.lit(0.75 * support) * F.col("_total"))
        .select(
            F.col("_t.item").alias("runwayId"),
            F.col("_t.count").cast("bigint").alias("count"),
        )
    )
