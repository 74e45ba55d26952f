"""Small raw tables for tests, and the comparison of results with reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
from pyspark.sql import types as T

from airfield_analytics.schemas import AIRPORTS, COUNTRIES, EDIT_HEADERS, RUNWAYS

# -- raw tables built by hand ------------------------------------------------------
#
# Countries, airfields, runways and edits below are made up for the tests.


def _raw(spark, headers, rows, long_headers=()):
    fields = [
        T.StructField(h, T.LongType() if h in long_headers else T.StringType()) for h in headers
    ]
    data = [tuple(r.get(h) for h in headers) for r in rows]
    return spark.createDataFrame(data, T.StructType(fields))


def raw_countries(spark, rows):
    return _raw(spark, COUNTRIES.headers, rows, {"id"})


def raw_airports(spark, rows):
    return _raw(spark, AIRPORTS.headers, rows, {"id"})


def raw_runways(spark, rows):
    return _raw(spark, RUNWAYS.headers, rows, {"id", "airport_ref"})


def raw_edits(spark, rows):
    fields = [
        T.StructField(
            h,
            T.LongType()
            if h in ("edit_id", "id")
            else T.TimestampType()
            if h == "edited_at"
            else T.StringType(),
        )
        for h in EDIT_HEADERS
    ]
    return spark.createDataFrame([tuple(r.get(h) for h in EDIT_HEADERS) for r in rows], T.StructType(fields))


def country(id, code, name, continent="EU", wiki="https://example.org/w", keywords=None):
    return {
        "id": id,
        "code": code,
        "name": name,
        "continent": continent,
        "wikipedia_link": wiki,
        "keywords": keywords,
    }


def airport(id, ident, iso_country, **kw):
    row = {
        "id": id,
        "ident": ident,
        "type": "small_airport",
        "name": f"Field {ident}",
        "latitude_deg": "10.5",
        "longitude_deg": "-20.25",
        "elevation_ft": "100",
        "continent": "EU",
        "iso_country": iso_country,
        "iso_region": f"{iso_country}-01",
        "scheduled_service": "no",
    }
    row.update(kw)
    return row


def runway(id, airport_ident, airport_ref=1, **kw):
    row = {
        "id": id,
        "airport_ref": airport_ref,
        "airport_ident": airport_ident,
        "lighted": "0",
        "closed": "0",
    }
    row.update(kw)
    return row


# -- comparing a DataFrame with reference SQL --------------------------------------


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def normalized(rows):
    return sorted((_norm(tuple(r)) for r in rows), key=repr)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("countries", "airports", "runways", "airport_edits", "edit_receipts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [c[0] for c in res.description], res.fetchall()


def assert_same_rows(df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    got = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert normalized(got) == normalized(expected)
