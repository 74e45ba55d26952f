"""Totals of airports and their runways by region, with subtotals up to the world."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.operators.validate import sql_valid_rows
from airfield_analytics.schemas import AIRPORTS, RUNWAYS

_KEYS = ["continent", "isoCountry", "isoRegion"]
# By the number of keys that a row of totals is not split by.
_LEVELS = ["region", "country", "continent", "world"]

# Reference SQL (DuckDB dialect, over the raw tables).
REGION_TOTALS_SQL = f"""
WITH r AS (
  SELECT airportIdentifier, count(*) AS runways, max(length) FILTER (NOT isnan(length)) AS longest
  FROM ({sql_valid_rows(RUNWAYS)}) v GROUP BY airportIdentifier
)
SELECT CASE grouping(continent, isoCountry, isoRegion)
         WHEN 0 THEN 'region' WHEN 1 THEN 'country' WHEN 3 THEN 'continent' ELSE 'world' END AS level,
  continent, isoCountry, isoRegion, count(*) AS airports,
  count(*) FILTER (scheduledService) AS scheduled,
  coalesce(sum(r.runways), 0)::BIGINT AS runways, max(r.longest) AS longestRunway
FROM ({sql_valid_rows(AIRPORTS)}) a LEFT JOIN r ON a.identifier = r.airportIdentifier
GROUP BY GROUPING SETS ((continent, isoCountry, isoRegion), (continent, isoCountry), (continent), ())
"""


def region_totals(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Totals of each region, country and continent, and of the world.

    ``level`` says which of these a row is; keys below its level are null.
    ``airports`` counts airport rows, ``scheduled`` those with scheduled
    service, ``runways`` the runways filed under their idents, and
    ``longestRunway`` is in feet (null if no length is known). A region filed
    under two countries, or a country under two continents, has a row in each.
    Without airports there are no totals.

    Runways are counted per ident before they meet the airports, and regions
    are counted before the subtotals are made of them, so only one row a
    region is copied for each level.
    """
    length = F.when(~F.isnan("length"), F.col("length"))
    by_ident = runways.groupBy(F.col("airportIdentifier").alias("identifier")).agg(
        F.count("*").alias("runways"), F.max(length).alias("longestRunway")
    )
    totals = [
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("airports", "scheduled", "runways")
    ] + [F.max("longestRunway").alias("longestRunway")]
    regions = (
        airports.select(
            "identifier", *_KEYS, F.lit(1).alias("airports"),
            F.coalesce(F.col("scheduledService"), F.lit(False)).cast("int").alias("scheduled"),
        )
        .join(by_ident, "identifier", "left")
        .groupBy(*_KEYS).agg(*totals)
    )
    unsplit = sum((F.grouping(k).cast("int") for k in _KEYS), F.lit(0))
    level = F.element_at(F.array(*map(F.lit, _LEVELS)), unsplit + 1)
    return regions.rollup(*_KEYS).agg(level.alias("level"), *totals).select(
        "level", *_KEYS, "airports", "scheduled", "runways", "longestRunway"
    )
