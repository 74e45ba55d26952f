"""Runway length quantiles per country, from parts that are stored once and merged when read.

A part holds a quantile sketch (KLL) of the lengths in each country: a few
kilobytes, however many runways there are. Sketches of several parts merge into
one as good as a sketch of all rows, so a new delivery of runways adds a part and
no older rows are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of a sketch. A quantile's true rank is off by less than half a percent
#: in 99 of 100 cases; up to about this many lengths are kept exactly.
SKETCH_SIZE = 800
SHARES = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}

_PART = "iso_country string, lengths binary"


def add_runway_lengths(runways: DataFrame, airports: DataFrame, folder: str, part: str) -> None:
    """Store the lengths of these runways as a part named ``part``.

    Both tables are typed. A name can be used once, so repeating a delivery by
    mistake fails and counts nothing twice. Within a part, rows that repeat an
    id count once; runways without a length or a known airport don't count. If
    airports of several countries share an ident, its runways count in each.

    Lengths are first reduced to a sketch for each airport ident, and only
    those are joined to countries, so no ident is too common for one task.
    """
    usable = F.col("length").isNotNull() & ~F.isnan("length")
    by_ident = (
        runways.where(usable).groupBy("id").agg(F.min(F.struct("airportIdentifier", "length")).alias("r"))
        .groupBy(F.col("r.airportIdentifier").alias("identifier"))
        .agg(F.kll_sketch_agg_double("r.length", SKETCH_SIZE).alias("lengths"))
    )
    countries = airports.select("identifier", F.col("isoCountry").alias("iso_country")).distinct()
    (
        by_ident.join(countries, "identifier").groupBy("iso_country")
        .agg(F.kll_merge_agg_double("lengths", SKETCH_SIZE).alias("lengths"))
        .write.parquet(f"{folder}/{part}")
    )


def runway_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """``iso_country, runways`` and the lengths that ``SHARES`` of them don't exceed, over all parts."""
    merged = (
        spark.read.schema(_PART).parquet(f"{folder}/*").groupBy("iso_country")
        .agg(F.kll_merge_agg_double("lengths", SKETCH_SIZE).alias("lengths"))
    )
    return merged.select(
        "iso_country",
        F.kll_sketch_get_n_double("lengths").alias("runways"),
        *[F.kll_sketch_get_quantile_double("lengths", F.lit(share)).alias(name) for name, share in SHARES.items()],
    )
