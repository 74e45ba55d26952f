"""Data-quality checks across the three tables.

Loading checks each row on its own; these jobs check rows against each
other. Each shows what the report and the country query silently leave
out: runways that name no known airport, runways whose numeric airport
reference disagrees with the airport their ident names, airports whose
country code matches no country exactly, and airports filed under a
continent other than their country's.

All four are joins on single keys; the countries side is the small, fixed
reference list and is left for Spark to broadcast, while airports and
runways meet in a shuffle join on the airport ident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.functions.casefold import case_fold
from airfield_analytics.operators.validate import sql_valid_rows
from airfield_analytics.schemas import AIRPORTS, COUNTRIES, RUNWAYS

_VC = f"({sql_valid_rows(COUNTRIES)})"
_VA = f"({sql_valid_rows(AIRPORTS)})"
_VR = f"({sql_valid_rows(RUNWAYS)})"

# Reference SQL (DuckDB dialect, over the raw tables) for each check.
ORPHAN_RUNWAYS_SQL = f"""
SELECT r.id, r.airportIdentifier, r.airportReference
FROM {_VR} r
WHERE NOT EXISTS (SELECT 1 FROM {_VA} a WHERE a.identifier = r.airportIdentifier)
"""

STALE_AIRPORT_REFS_SQL = f"""
SELECT r.id, r.airportIdentifier, r.airportReference, min(a.id) AS airportId
FROM {_VR} r JOIN (SELECT DISTINCT identifier, id FROM {_VA} a0) a
  ON a.identifier = r.airportIdentifier
GROUP BY r.id, r.airportIdentifier, r.airportReference
HAVING count(*) FILTER (WHERE a.id = r.airportReference) = 0
"""

# DuckDB's lower(upper(text)) folds one code point at a time, as the
# case-insensitive lookup does.
UNKNOWN_COUNTRY_AIRPORTS_SQL = f"""
SELECT a.id, a.identifier, a.isoCountry,
  EXISTS (SELECT 1 FROM {_VC} c WHERE lower(upper(c.code)) = lower(upper(a.isoCountry)))
    AS foundIgnoringCase
FROM {_VA} a
WHERE NOT EXISTS (SELECT 1 FROM {_VC} c WHERE c.code = a.isoCountry)
"""

CONTINENT_MISMATCHES_SQL = f"""
SELECT DISTINCT a.id, a.identifier, a.isoCountry, a.continent, c.continent AS countryContinent
FROM {_VA} a JOIN {_VC} c ON a.isoCountry = c.code
WHERE a.continent <> c.continent
"""


def orphan_runways(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Runways whose ident names no airport: ``id, airportIdentifier, airportReference``.

    They count in the identifier report but never reach a country.
    """
    return runways.join(
        airports.select(F.col("identifier").alias("airportIdentifier")),
        "airportIdentifier",
        "left_anti",
    ).select("id", "airportIdentifier", "airportReference")


def stale_airport_refs(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Runways whose ``airportReference`` is not the id of the airport they name.

    Only runways whose ident names a known airport are checked (the others
    are orphans). ``airportId`` is the id of the named airport (the lowest,
    should several airports share the ident). Repeated runway rows appear
    once.
    """
    keys = airports.select("identifier", F.col("id").alias("_aid")).distinct()
    return (
        runways.select("id", "airportIdentifier", "airportReference")
        .join(keys, F.col("airportIdentifier") == F.col("identifier"))
        .groupBy("id", "airportIdentifier", "airportReference")
        .agg(
            F.min("_aid").alias("airportId"),
            F.max((F.col("_aid") == F.col("airportReference")).cast("int")).alias("_hit"),
        )
        .where(F.col("_hit") == 0)
        .drop("_hit")
    )


def unknown_country_airports(spark, countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Airports whose ``isoCountry`` equals no country code exactly.

    The report leaves them out. ``foundIgnoringCase`` tells whether the
    country query still finds them (their code matches one ignoring case),
    as with an airport filed under ``us``. Output: ``id, identifier,
    isoCountry, foundIgnoringCase``.
    """
    codes = countries.select(F.col("code").alias("isoCountry")).distinct()
    folded = countries.select(case_fold(spark, "code").alias("_key")).distinct()
    unknown = airports.join(codes, "isoCountry", "left_anti").select(
        "id", "identifier", "isoCountry", case_fold(spark, "isoCountry").alias("_key")
    )
    return unknown.join(
        folded.withColumn("_found", F.lit(True)), "_key", "left"
    ).select(
        "id", "identifier", "isoCountry",
        F.coalesce(F.col("_found"), F.lit(False)).alias("foundIgnoringCase"),
    )


def continent_mismatches(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Airports filed under another continent than their country's.

    Output: ``id, identifier, isoCountry, continent, countryContinent``; one
    row per airport id and differing country continent.
    """
    c = countries.select(
        F.col("code").alias("_code"), F.col("continent").alias("countryContinent")
    ).distinct()
    return (
        airports.join(c, F.col("isoCountry") == F.col("_code"))
        .where(F.col("continent") != F.col("countryContinent"))
        .select("id", "identifier", "isoCountry", "continent", "countryContinent")
        .distinct()
    )
