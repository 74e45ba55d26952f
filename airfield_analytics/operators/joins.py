"""Joins between countries, airports and runways.

All keys are single text columns compared exactly (case-sensitive):
``countries.code = airports.isoCountry`` and
``airports.identifier = runways.airportIdentifier``. The numeric
``runways.airportReference`` is unreliable and is never a join key.

No side is forced into a broadcast: the countries table is small and fixed,
and aggregated sides are small, so Spark's size estimates and adaptive
execution (which measures the real shuffle output) choose a broadcast
where it fits and a sort-merge join where it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfield_analytics.operators.aggregates import airport_counts, runways_per_airport
from airfield_analytics.schemas import AIRPORTS, COUNTRIES, RUNWAYS


def country_airport_counts(countries: DataFrame, airports: DataFrame) -> DataFrame:
    """Every country row with its number of airports: ``country, count``.

    Countries without airports count 0; airports of unknown countries are
    left out. Repeated country rows repeat here.
    """
    counts = airport_counts(airports)
    return countries.join(counts, F.col("code") == F.col("isoCountry"), "left").select(
        F.struct(*COUNTRIES.names).alias("country"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def airport_runways(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Runways inner-joined to their airport: ``airport, runway`` structs.

    Gives every runway its airport and so its country code. Runways of
    unknown airports and airports without runways are left out.
    """
    a = airports.select(
        F.col("identifier").alias("_ident"), F.struct(*AIRPORTS.names).alias("airport")
    )
    r = runways.select(
        F.col("airportIdentifier").alias("_rident"), F.struct(*RUNWAYS.names).alias("runway")
    )
    return a.join(r, F.col("_ident") == F.col("_rident")).select("airport", "runway")


def country_runways(countries: DataFrame, airport_runway_pairs: DataFrame) -> DataFrame:
    """``airport_runways`` rows joined to their country: ``country, airport, runway``."""
    c = countries.select(F.col("code").alias("_code"), F.struct(*COUNTRIES.names).alias("country"))
    return airport_runway_pairs.join(
        c, F.col("airport.isoCountry") == F.col("_code")
    ).select("country", "airport", "runway")


def airports_with_runways(airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Every airport row with its runway list: ``airport, runways``.

    An airport without runways gets ``[]``; repeated airport rows each get
    the full list. Runway lists are built per ident before the join.
    """
    lists = runways_per_airport(runways)
    return airports.join(
        lists, F.col("identifier") == F.col("airportIdentifier"), "left"
    ).select(
        F.struct(*AIRPORTS.names).alias("airport"),
        F.coalesce(F.col("runways"), F.array().cast(lists.schema["runways"].dataType)).alias(
            "runways"
        ),
    )
