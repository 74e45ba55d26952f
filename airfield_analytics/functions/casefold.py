"""Case-insensitive text matching, character by character.

Two texts match when they have the same length and every pair of
characters is equal, or equal after upper-casing each one alone, or equal
after then lower-casing those. This is the single-character rule of the
JVM's ``Character.toUpperCase`` / ``Character.toLowerCase``: ``İ``, ``I``,
``ı`` and ``i`` all match, and so do ``ς``, ``σ`` and ``Σ``.

Spark's ``lower``/``upper`` use whole-string mappings (``İ`` lowers to two
characters, ``ß`` uppers to ``SS``) and the ``UTF8_LCASE`` collation keeps
``ı`` apart from ``i``, so neither gives this rule. Instead every character
is replaced by its *fold*, ``toLowerCase(toUpperCase(c))``; two texts match
exactly when their folds are equal.

The fold table is derived once per process from the running JVM with a
small Spark job over all Unicode code points, so it always agrees with the
JVM's Unicode version. Only code points whose fold differs from themselves
are kept (about 1,400); the result is applied with the built-in
``translate``, which stays inside generated code.
"""

from __future__ import annotations

import itertools
import threading

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_LOCK = threading.Lock()
_TABLE: dict[int, int] | None = None

# Unicode code points are 0..0x10FFFF; 0xD800..0xDFFF are surrogates, not characters.
_MAX_CODE_POINT = 0x110000
_SURROGATES = (0xD800, 0xDFFF)


def fold_table(spark: SparkSession) -> dict[int, int]:
    """Map of code point to its fold, for code points whose fold differs."""
    global _TABLE
    with _LOCK:
        if _TABLE is None:
            cp = F.col("id").cast("int")
            upper = F.call_function(
                "reflect", F.lit("java.lang.Character"), F.lit("toUpperCase"), cp
            ).cast("int")
            fold = F.call_function(
                "reflect", F.lit("java.lang.Character"), F.lit("toLowerCase"), upper
            ).cast("int")
            rows = (
                spark.range(0, _MAX_CODE_POINT, numPartitions=4)
                .where(~F.col("id").between(*_SURROGATES))
                .select(cp.alias("cp"), fold.alias("fold"))
                .where(F.col("cp") != F.col("fold"))
                .collect()
            )
            _TABLE = {r.cp: r.fold for r in rows}
        return _TABLE


def fold_text(spark: SparkSession, text: str) -> str:
    """The fold of a Python string (driver side, for parameters)."""
    table = fold_table(spark)
    return "".join(chr(table.get(ord(ch), ord(ch))) for ch in text)


def case_fold(spark: SparkSession, col: str | Column) -> Column:
    """Column of folded text; equal folds mean a case-insensitive match."""
    table = fold_table(spark)
    src = "".join(chr(k) for k in table)
    dst = "".join(chr(v) for v in table.values())
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, src, dst)


def case_variants(spark: SparkSession, text: str, limit: int = 256) -> list[str] | None:
    """Every text that matches ``text`` under the rule, or None past ``limit``.

    Used to turn a case-insensitive comparison with a constant into an
    ``IN`` list that Parquet can push down. The fold check stays in the
    plan, so the list only has to be complete, not exact.
    """
    table = fold_table(spark)
    classes: dict[int, set[str]] = {}
    for cp, f in table.items():
        classes.setdefault(f, set()).add(chr(cp))
    choices = []
    total = 1
    for ch in fold_text(spark, text):
        # A folded character matches itself when it is its own fold.
        own = {ch} if ord(ch) not in table else set()
        opts = sorted(classes.get(ord(ch), set()) | own)
        choices.append(opts)
        total *= len(opts)
        if total > limit:
            return None
    return ["".join(p) for p in itertools.product(*choices)]
