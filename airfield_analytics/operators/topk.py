"""Ranked top-k lists.

``orderBy(...).limit(k)`` plans as a ``TakeOrderedAndProject``: each task
keeps only its own best ``k`` rows and a single task merges those, so no
full sort or large shuffle happens however big the input is. The rank is
then numbered over the ``k`` survivors alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airfield_analytics.operators.aggregates import RUNWAY_IDENT_COUNTS_SQL

# Reference SQL (DuckDB dialect) for the ten most common identifiers.
COMMON_RUNWAY_IDENTS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, runwayId, count
FROM (
  SELECT row_number() OVER (ORDER BY count DESC, runwayId) AS rank, runwayId, count
  FROM ({RUNWAY_IDENT_COUNTS_SQL}) c
) t
WHERE rank <= 10
"""


def ranked_top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with ``rank`` 1..k first."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = df.orderBy(*order).limit(k)
    # The window sees only the k rows the limit kept.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *df.columns)


def most_airports(country_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most airports; ties by code, then id."""
    order = [F.col("count").desc(), F.col("country.code").asc(), F.col("country.id").asc()]
    return ranked_top_k(country_counts, order, k)


def fewest_airports(country_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the fewest airports, zeros included."""
    order = [F.col("count").asc(), F.col("country.code").asc(), F.col("country.id").asc()]
    return ranked_top_k(country_counts, order, k)


def common_runway_idents(ident_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common low-end identifiers: ``rank, runwayId, count``.

    Ties in count are broken by identifier in code point order.
    """
    order = [F.col("count").desc(), F.col("runwayId").asc()]
    return ranked_top_k(ident_counts, order, k)
