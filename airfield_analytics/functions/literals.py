"""Typed literal columns for small values known on the driver."""

from __future__ import annotations

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal(value, data_type: T.DataType) -> Column:
    """A literal of ``data_type`` holding ``value`` (structs, arrays, scalars)."""
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.StructType):
        return F.struct(
            *[literal(value[f.name], f.dataType).alias(f.name) for f in data_type.fields]
        )
    if isinstance(data_type, T.ArrayType):
        return F.array(*[literal(v, data_type.elementType) for v in value]).cast(data_type)
    return F.lit(value).cast(data_type)


def row_literal(row: Row | None, schema: T.StructType) -> Column:
    """One row (or null) as a struct literal with the given schema."""
    return literal(row, schema)
