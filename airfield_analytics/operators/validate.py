"""Row validation: which raw rows break a table's rules, and why.

Rules per table come from ``schemas``:

* required text (``text``) must not be empty: ``<field> is empty``;
* a required number must be present and parse: ``<field> is empty`` or
  ``<field> is not a number: <text>``;
* an optional number must parse when it is not empty.

``is_valid`` states the rules as one boolean predicate, used to keep the
valid rows; ``violation_messages`` lists the broken rules of a row as an
array (``when`` + ``array_compact``) and is only built for rejected rows.
Both are built-in expressions. Nothing here collects or acts on the data:
callers decide whether to filter, count, write or fail.
"""

from __future__ import annotations

import threading

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airfield_analytics.functions.normalize import (
    as_text,
    blank_to_null,
    is_blank,
    keyword_list,
    one_flag,
    parse_double,
    parse_long,
    yes_flag,
)
from airfield_analytics.schemas import SPECS, TableSpec, require_headers

VIOLATIONS = "violations"

# The rule expressions depend only on the table's rules and on the types the
# source stores its columns as, yet building one costs thousands of calls
# into the JVM. They are built once per (rules, source types) and reused:
# unresolved column expressions are immutable and bind to whichever
# DataFrame they are applied to.
_BUILT: dict[tuple, object] = {}
_BUILT_LOCK = threading.Lock()


def _memo(kind: str, raw: DataFrame, spec: TableSpec, build):
    # Expressions refer to objects of the JVM this process talks to.
    jvm = id(SparkContext._gateway)
    types = tuple((f.name, f.dataType.simpleString()) for f in raw.schema.fields)
    key = (kind, spec, types, jvm)
    with _BUILT_LOCK:
        found = _BUILT.get(key)
    if found is None:
        found = build(raw, spec)
        with _BUILT_LOCK:
            _BUILT.setdefault(key, found)
    return found


def _not_number(name: str, raw: Column) -> Column:
    return F.concat(F.lit(f"{name} is not a number: "), as_text(raw))


def violation_messages(raw: DataFrame, spec: TableSpec) -> Column:
    """``array<string>`` of every rule a raw row breaks (empty when valid)."""
    return _memo("messages", raw, spec, _violation_messages)


def _violation_messages(raw: DataFrame, spec: TableSpec) -> Column:
    types = {f.name: f.dataType for f in raw.schema.fields}
    checks: list[Column] = []
    for f in spec.fields:
        c = F.col(f.header)
        src = types.get(f.header)
        if f.kind == "text":
            checks.append(F.when(is_blank(c), F.lit(f"{f.name} is empty")))
        elif f.kind in ("long", "double"):
            parsed = parse_long(c, src) if f.kind == "long" else parse_double(c, src)
            if f.required:
                checks.append(
                    F.when(is_blank(c), F.lit(f"{f.name} is empty")).when(
                        parsed.isNull(), _not_number(f.name, c)
                    )
                )
            else:
                checks.append(
                    F.when(~is_blank(c) & parsed.isNull(), _not_number(f.name, c))
                )
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def is_valid(raw: DataFrame, spec: TableSpec) -> Column:
    """True exactly when a raw row breaks no rule (a plain boolean predicate).

    Cheaper than building the messages: no arrays are made for valid rows.
    """
    return _memo("valid", raw, spec, _is_valid)


def _is_valid(raw: DataFrame, spec: TableSpec) -> Column:
    types = {f.name: f.dataType for f in raw.schema.fields}
    conds: list[Column] = []
    for f in spec.fields:
        c = F.col(f.header)
        src = types.get(f.header)
        if f.kind == "text":
            conds.append(~is_blank(c))
        elif f.kind in ("long", "double"):
            parsed = parse_long(c, src) if f.kind == "long" else parse_double(c, src)
            if f.required:
                conds.append(parsed.isNotNull())
            else:
                conds.append(is_blank(c) | parsed.isNotNull())
    out = F.lit(True)
    for cond in conds:
        out = out & cond
    return out


def typed_columns(raw: DataFrame, spec: TableSpec) -> list[Column]:
    """The typed projection of a raw table: one column per field, renamed."""
    return list(_memo("typed", raw, spec, _typed_columns))


def _typed_columns(raw: DataFrame, spec: TableSpec) -> tuple[Column, ...]:
    types = {f.name: f.dataType for f in raw.schema.fields}
    out = []
    for f in spec.fields:
        c = F.col(f.header)
        src = types.get(f.header)
        expr = {
            "long": lambda: parse_long(c, src),
            "double": lambda: parse_double(c, src),
            "text": lambda: as_text(c),
            "opt_text": lambda: blank_to_null(c),
            "yes_flag": lambda: yes_flag(c),
            "one_flag": lambda: one_flag(c),
            "keywords": lambda: keyword_list(c),
        }[f.kind]()
        out.append(expr.cast(f.spark_type).alias(f.name))
    return tuple(out)


def checked(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed columns plus the ``violations`` array, in one projection."""
    require_headers(raw, spec.headers, spec.name)
    return raw.select(*typed_columns(raw, spec), violation_messages(raw, spec).alias(VIOLATIONS))


def valid_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The typed rows that break no rule; repeated rows stay repeated."""
    require_headers(raw, spec.headers, spec.name)
    return raw.where(is_valid(raw, spec)).select(*typed_columns(raw, spec))


def violations(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per broken rule: ``table, id, violation, record``.

    ``record`` is the raw row as JSON so a rejected row can be found and
    fixed at its source; ``id`` is the parsed record id when it parses.
    """
    require_headers(raw, spec.headers, spec.name)
    types = {f.name: f.dataType for f in raw.schema.fields}
    id_col = parse_long("id", types.get("id"))
    record = F.to_json(F.struct(*[as_text(h).alias(h) for h in spec.headers]))
    return (
        raw.where(~is_valid(raw, spec))
        .select(
            id_col.alias("id"),
            violation_messages(raw, spec).alias(VIOLATIONS),
            record.alias("record"),
        )
        .select(
            F.lit(spec.name).alias("table"),
            "id",
            F.explode(VIOLATIONS).alias("violation"),
            "record",
        )
    )


def validate_tables(raws: dict[str, DataFrame]) -> DataFrame:
    """Violations of every given raw table (``countries``, ``airports``, ``runways``)."""
    parts = [violations(df, SPECS[name]) for name, df in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- the same rules in SQL ---------------------------------------------------------
#
# Used for reference queries that restate a job's result in plain SQL
# (DuckDB dialect) over the raw tables, as an independent check.

_SQL_SPARK_ONLY_SPECIALS = r"(?i)^\s*[+-]?(inf|infinity|nan)\s*$"
_SQL_JAVA_SPECIALS = r"^\s*[+-]?(Infinity|NaN)\s*$"


def _sql_text(header: str) -> str:
    return f'CAST("{header}" AS VARCHAR)'


def _sql_blank(header: str) -> str:
    return f"({_sql_text(header)} IS NULL OR {_sql_text(header)} = '')"


def sql_parses(f) -> str:
    t = _sql_text(f.header)
    if f.kind == "long":
        return f"(regexp_matches({t}, '^[+-]?[0-9]+$') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"
    return (
        f"(TRY_CAST({t} AS DOUBLE) IS NOT NULL AND (NOT regexp_matches({t}, "
        f"'{_SQL_SPARK_ONLY_SPECIALS}') OR regexp_matches({t}, '{_SQL_JAVA_SPECIALS}')))"
    )


def sql_valid(spec: TableSpec) -> str:
    """SQL condition that holds exactly for the raw rows that break no rule."""
    conds = []
    for f in spec.fields:
        if f.kind == "text":
            conds.append(f"NOT {_sql_blank(f.header)}")
        elif f.kind in ("long", "double"):
            if f.required:
                conds.append(f"(NOT {_sql_blank(f.header)} AND {sql_parses(f)})")
            else:
                conds.append(f"({_sql_blank(f.header)} OR {sql_parses(f)})")
    return " AND ".join(conds) or "TRUE"


def sql_typed(spec: TableSpec) -> str:
    """SQL select list giving the typed columns of a raw row."""
    out = []
    for f in spec.fields:
        t = _sql_text(f.header)
        expr = {
            "long": f"TRY_CAST({t} AS BIGINT)",
            "double": f"CASE WHEN {sql_parses(f)} THEN TRY_CAST({t} AS DOUBLE) END",
            "text": t,
            "opt_text": f"NULLIF({t}, '')",
            "yes_flag": f"coalesce(lower({t}) = 'yes', false)",
            "one_flag": f"coalesce({t} = '1', false)",
            "keywords": f"list_filter(string_split(coalesce({t}, ''), ','), lambda k: k <> '')",
        }[f.kind]
        out.append(f'{expr} AS "{f.name}"')
    return ", ".join(out)


def sql_valid_rows(spec: TableSpec) -> str:
    """SQL query for the typed valid rows of the raw table named ``spec.name``."""
    return f"SELECT {sql_typed(spec)} FROM {spec.name} WHERE {sql_valid(spec)}"
