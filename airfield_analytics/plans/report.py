"""The airfield report: four sections of rows.

* ``countriesWithHighestNumberOfAirports``: top ``k`` countries by airports;
* ``countriesWithLowestNumberOfAirports``: bottom ``k``, zeros included;
* ``runwaysPerCountry``: the raw runway surfaces found in each country;
* ``mostCommonRunwayIdentifications``: top ``k`` low-end identifiers.

Country codes are matched exactly here (unlike the country query, which
ignores case), so an airport filed under ``us`` does not count for ``US``.

Surface is free text and its variety grows with the runways, so the report is
a table with a row per entry rather than one document: no row and no task
ever holds a whole section.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.operators.aggregates import runway_ident_counts, surfaces_per_country
from airfield_analytics.operators.joins import country_airport_counts
from airfield_analytics.operators.topk import common_runway_idents, fewest_airports, most_airports

SECTIONS = (
    "countriesWithHighestNumberOfAirports",
    "countriesWithLowestNumberOfAirports",
    "runwaysPerCountry",
    "mostCommonRunwayIdentifications",
)


def report_sections(
    countries: DataFrame, airports: DataFrame, runways: DataFrame, k: int = 10
) -> dict[str, DataFrame]:
    """The four report sections as separate lazy DataFrames."""
    counts = country_airport_counts(countries, airports)
    return {
        SECTIONS[0]: most_airports(counts, k),
        SECTIONS[1]: fewest_airports(counts, k),
        SECTIONS[2]: surfaces_per_country(countries, airports, runways),
        SECTIONS[3]: common_runway_idents(runway_ident_counts(runways), k),
    }


def report(countries: DataFrame, airports: DataFrame, runways: DataFrame, k: int = 10) -> DataFrame:
    """All sections: ``section, rank, country, surface, runwayId, count``.

    Columns that a section does not have are null.
    """
    parts = [
        df.withColumn("section", F.lit(name))
        for name, df in report_sections(countries, airports, runways, k).items()
    ]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.select("section", "rank", "country", "surface", "runwayId", "count")
