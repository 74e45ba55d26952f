"""Column-level normalization of raw text fields.

All functions here build Spark ``Column`` expressions from built-in
functions only, so they run inside whole-stage code generation and never
leave the JVM. The table-level transforms at the bottom apply them to a
DataFrame, one ``select``/``withColumns`` per call.

Missing values arrive either as null or as the empty string; both are
treated as missing. Nothing is trimmed unless stated: ``" "`` is a value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java's Long.parseLong accepts an optional sign and decimal digits, nothing else.
_LONG_SYNTAX = r"^[+-]?[0-9]+\z"
# Spark's text-to-double cast also accepts these spellings, which Java's
# Double.parseDouble rejects (Java only knows NaN and Infinity, in that case).
_SPARK_ONLY_SPECIALS = r"(?i)^\s*[+-]?(inf|infinity|nan)\s*$"
_JAVA_SPECIALS = r"^\s*[+-]?(Infinity|NaN)\s*$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_text(col: str | Column) -> Column:
    """The value as text, whatever type the source stored it as."""
    return _c(col).cast(T.StringType())


def is_blank(col: str | Column) -> Column:
    """True for null and for the empty string (never null itself)."""
    c = as_text(col)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(col: str | Column) -> Column:
    """``""`` becomes null; every other value, spaces included, is kept."""
    return F.nullif(as_text(col), F.lit(""))


def parse_long(col: str | Column, source_type: T.DataType | None = None) -> Column:
    """Whole number in Java syntax, or null when the text is not one.

    An input column that is already integral is passed through unchanged.
    """
    if isinstance(source_type, T.IntegralType):
        return _c(col).cast(T.LongType())
    text = as_text(col)
    return F.when(text.rlike(_LONG_SYNTAX), text.try_cast(T.LongType()))


def parse_double(col: str | Column, source_type: T.DataType | None = None) -> Column:
    """Decimal number as Java's ``Double.parseDouble`` reads it, else null.

    Surrounding white space and exponents are accepted (`` 45.25``,
    ``1.5e3``); thousands separators, units and words are not (``3,200``,
    ``12 ft``, ``N/A``).
    """
    if isinstance(source_type, T.NumericType):
        return _c(col).cast(T.DoubleType())
    text = as_text(col)
    # Every spelling Java rejects but Spark accepts contains an "n" (inf, nan,
    # infinity), which no ordinary number does; the cheap test guards the
    # patterns so the text is parsed once and matched only in those rare cases.
    maybe_special = text.contains("n") | text.contains("N")
    spark_only = maybe_special & text.rlike(_SPARK_ONLY_SPECIALS) & ~text.rlike(_JAVA_SPECIALS)
    return F.when(~spark_only, text.try_cast(T.DoubleType()))


def yes_flag(col: str | Column) -> Column:
    """True exactly when the text is ``yes`` in any letter case."""
    return F.coalesce(F.lower(as_text(col)) == F.lit("yes"), F.lit(False))


def one_flag(col: str | Column) -> Column:
    """True exactly when the text is ``1``; ``true``, ``yes`` and blanks are false."""
    return F.coalesce(as_text(col) == F.lit("1"), F.lit(False))


def keyword_list(col: str | Column) -> Column:
    """Split on commas and drop empty pieces, keeping order, repeats and spaces."""
    pieces = F.split(F.coalesce(as_text(col), F.lit("")), ",", -1)
    return F.filter(pieces, lambda k: k != F.lit(""))


# -- table transforms --------------------------------------------------------


def blanks_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn ``""`` into null in the given columns."""
    return df.withColumns({c: blank_to_null(c) for c in columns})


def cast_numbers(
    df: DataFrame, longs: Iterable[str] = (), doubles: Iterable[str] = ()
) -> DataFrame:
    """Cast id columns to long and measure columns to double.

    Values that do not parse become null; ``validate`` reports them.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = {c: parse_long(c, types.get(c)) for c in longs}
    cols.update({c: parse_double(c, types.get(c)) for c in doubles})
    return df.withColumns(cols)


def decode_flags(
    df: DataFrame, yes_columns: Iterable[str] = (), one_columns: Iterable[str] = ()
) -> DataFrame:
    """Decode ``yes``-style and ``1``-style flag columns to non-null booleans."""
    cols = {c: yes_flag(c) for c in yes_columns}
    cols.update({c: one_flag(c) for c in one_columns})
    return df.withColumns(cols)


def split_keywords(df: DataFrame, columns: Iterable[str] = ("keywords",)) -> DataFrame:
    """Turn comma separated keyword text into arrays of non-empty pieces."""
    return df.withColumns({c: keyword_list(c) for c in columns})
