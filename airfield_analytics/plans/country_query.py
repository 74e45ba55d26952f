"""The country query: one country's airports, each with its runways.

The country is found by code (the default) or by name, ignoring case; its
airports are those whose ``isoCountry`` matches the code ignoring case. The
result has one row per airport: ``country``, ``airport`` and ``runways``
(ordered by runway id; ``[]`` when the airport has none). A known country
without airports gives one row with a null ``airport`` and no runways; an
unknown country gives no rows.

The country is resolved first, as one small job whose answer (at most one
row) comes back to the driver. Knowing the code lets the airport filter be
stated as an ``IN`` list of every case variant of the code, which Parquet
uses to skip row groups, with the exact case-insensitive check kept on top;
the country itself is attached as a literal, so no join is needed for it.
Runways are semi-joined to the chosen airports' idents and only then
collected per airport. One row per airport keeps every row small even for
the country with a quarter of all airfields: the result is never gathered
into a single document row, which would put a whole country through one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfield_analytics.operators.aggregates import runways_per_airport
from airfield_analytics.operators.lookup import airports_of_country, country_without_airports, find_country
from airfield_analytics.schemas import AIRPORTS


def country_query(
    spark: SparkSession,
    countries: DataFrame,
    airports: DataFrame,
    runways: DataFrame,
    ref: str,
    is_code: bool = True,
) -> DataFrame:
    """Rows ``country, airport, runways`` for the country ``ref`` names."""
    chosen = airports_of_country(spark, countries, airports, ref, is_code)
    idents = chosen.select(F.col("identifier").alias("airportIdentifier"))
    lists = runways_per_airport(runways.join(idents, "airportIdentifier", "left_semi"))
    empty = F.array().cast(lists.schema["runways"].dataType)
    rows = chosen.join(
        lists, F.col("identifier") == F.col("airportIdentifier"), "left"
    ).select(
        "country",
        F.struct(*AIRPORTS.names).alias("airport"),
        F.coalesce(F.col("runways"), empty).alias("runways"),
    )
    if chosen.isEmpty():
        found = find_country(spark, countries, ref, is_code).first()
        if found is not None:
            kinds = rows.schema
            return country_without_airports(
                spark, found, countries.schema, kinds["airport"].dataType, kinds["runways"].dataType
            )
    return rows
