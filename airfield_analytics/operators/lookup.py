"""Country lookups and the airports of one country.

Lookups compare texts case-insensitively character by character (see
``functions.casefold``): no trimming, accent folding, prefix or keyword
matching. When several countries match, the lowest ``code`` and then the
lowest ``id`` wins, so the answer does not depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airfield_analytics.functions.casefold import case_fold, case_variants, fold_text
from airfield_analytics.functions.literals import row_literal

COUNTRY = "country"


def _lookup(spark: SparkSession, countries: DataFrame, field: str, ref: str) -> DataFrame:
    key = fold_text(spark, ref)
    match = case_fold(spark, field) == F.lit(key)
    variants = case_variants(spark, ref)
    if variants is not None:
        # Same rows, but as an IN list the Parquet reader can use to skip data.
        match = F.col(field).isin(variants) & match
    return countries.where(match).orderBy("code", "id").limit(1)


def country_by_code(spark: SparkSession, countries: DataFrame, ref: str) -> DataFrame:
    """The country whose code matches ``ref`` ignoring case; zero or one row."""
    return _lookup(spark, countries, "code", ref)


def country_by_name(spark: SparkSession, countries: DataFrame, ref: str) -> DataFrame:
    """The country whose whole name matches ``ref`` ignoring case; zero or one row."""
    return _lookup(spark, countries, "name", ref)


def find_country(
    spark: SparkSession, countries: DataFrame, ref: str, is_code: bool = True
) -> DataFrame:
    """Look a country up by code (the default) or by name."""
    return (country_by_code if is_code else country_by_name)(spark, countries, ref)


def airports_of_country(
    spark: SparkSession,
    countries: DataFrame,
    airports: DataFrame,
    ref: str,
    is_code: bool = True,
) -> DataFrame:
    """Airports of the country ``ref`` names, each with the ``country`` struct.

    Resolves the country first with one small job (at most one row comes
    back). Knowing its code, the airport filter becomes an ``IN`` list of
    every case variant of the code, which the Parquet reader uses to skip
    data, with the exact case-insensitive check kept on top; the country is
    attached as a literal, so no join is needed. An unknown country gives an
    empty result with the same columns.
    """
    found = find_country(spark, countries, ref, is_code).first()
    if found is None:
        chosen = airports.where(F.lit(False))
    else:
        code = found["code"]
        match = case_fold(spark, "isoCountry") == F.lit(fold_text(spark, code))
        variants = case_variants(spark, code)
        if variants is not None:
            match = F.col("isoCountry").isin(variants) & match
        chosen = airports.where(match)
    return chosen.withColumn(COUNTRY, row_literal(found, countries.schema))


def country_name_collisions(spark: SparkSession, countries: DataFrame) -> DataFrame:
    """Pairs of distinct countries whose names (or codes) match ignoring case.

    Output: ``kind`` (``name`` or ``code``), ``first_id`` < ``second_id`` and
    ``winner_id``, the id a lookup by that name or code returns. Repeated
    identical rows count once. The countries table is a fixed reference
    list, so match groups hold a handful of rows at most.
    """
    keyed = countries.select("id", "code", "name").dropDuplicates(["id"]).select(
        "id", "code",
        F.explode(F.create_map(
            F.lit("name"), case_fold(spark, "name"), F.lit("code"), case_fold(spark, "code")
        )).alias("kind", "_k"),
    )
    group = Window.partitionBy("kind", "_k")
    members = (
        keyed.withColumn("winner_id", F.min(F.struct("code", "id")).over(group)["id"])
        .withColumn("_n", F.count(F.lit(1)).over(group))
        .where("_n > 1")
        .select("kind", "_k", "id", "winner_id")
    )
    others = members.select("kind", "_k", F.col("id").alias("second_id"))
    return (
        members.withColumnRenamed("id", "first_id").join(others, ["kind", "_k"])
        .where("first_id < second_id")
        .select("kind", "first_id", "second_id", "winner_id")
    )


def country_without_airports(
    spark: SparkSession, found: Row, country: T.StructType, airport: T.DataType, runways: T.DataType
) -> DataFrame:
    """The country query's row for a known country that has no airports.

    ``airport`` is null and ``runways`` empty; the types are those of the
    query's columns.
    """
    return spark.range(1).select(
        row_literal(found, country).alias(COUNTRY),
        F.lit(None).cast(airport).alias("airport"),
        F.array().cast(runways).alias("runways"),
    )
