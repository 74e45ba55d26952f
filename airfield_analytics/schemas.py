"""Field lists for the three source tables.

Each table is described once, as an ordered list of fields. The same list
drives header checking, typing, validation and the typed output schema, so
the loaders, the validator and the documentation cannot drift apart.

Kinds of field:

``long``      required whole number (Java ``Long.parseLong`` syntax)
``double``    decimal number; required, or optional when ``required=False``
``text``      required text, kept verbatim; must not be empty
``opt_text``  optional text, kept verbatim; ``""`` and null become null
``yes_flag``  true exactly when the text is ``yes`` in any case
``one_flag``  true exactly when the text is ``1``
``keywords``  comma separated list; empty pieces dropped, pieces untrimmed
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    header: str
    name: str
    kind: str
    required: bool = True

    @property
    def spark_type(self) -> T.DataType:
        return {
            "long": T.LongType(),
            "double": T.DoubleType(),
            "text": T.StringType(),
            "opt_text": T.StringType(),
            "yes_flag": T.BooleanType(),
            "one_flag": T.BooleanType(),
            "keywords": T.ArrayType(T.StringType(), containsNull=False),
        }[self.kind]


@dataclass(frozen=True)
class TableSpec:
    name: str
    fields: tuple[Field, ...]

    @property
    def headers(self) -> list[str]:
        return [f.header for f in self.fields]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def typed_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, f.spark_type, True) for f in self.fields]
        )

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


COUNTRIES = TableSpec(
    "countries",
    (
        Field("id", "id", "long"),
        Field("code", "code", "text"),
        Field("name", "name", "text"),
        Field("continent", "continent", "text"),
        Field("wikipedia_link", "wikipediaLink", "text"),
        Field("keywords", "keywords", "keywords", required=False),
    ),
)

AIRPORTS = TableSpec(
    "airports",
    (
        Field("id", "id", "long"),
        Field("ident", "identifier", "text"),
        Field("type", "airportType", "text"),
        Field("name", "name", "text"),
        Field("latitude_deg", "latitude", "double"),
        Field("longitude_deg", "longitude", "double"),
        Field("elevation_ft", "elevation", "double", required=False),
        Field("continent", "continent", "text"),
        Field("iso_country", "isoCountry", "text"),
        Field("iso_region", "isoRegion", "text"),
        Field("scheduled_service", "scheduledService", "yes_flag", required=False),
        Field("municipality", "municipality", "opt_text", required=False),
        Field("gps_code", "gpsCode", "opt_text", required=False),
        Field("iata_code", "iataCode", "opt_text", required=False),
        Field("local_code", "localCode", "opt_text", required=False),
        Field("home_link", "homeLink", "opt_text", required=False),
        Field("wikipedia_link", "wikipediaLink", "opt_text", required=False),
        Field("keywords", "keywords", "keywords", required=False),
    ),
)


def _runway_end(prefix: str) -> tuple[Field, ...]:
    """The six fields of one runway end: ``le`` (low) or ``he`` (high)."""
    return (
        Field(f"{prefix}_ident", f"{prefix}Ident", "opt_text", required=False),
        Field(f"{prefix}_latitude_deg", f"{prefix}Latitude", "double", required=False),
        Field(f"{prefix}_longitude_deg", f"{prefix}Longitude", "double", required=False),
        Field(f"{prefix}_elevation_ft", f"{prefix}Elevation", "double", required=False),
        Field(f"{prefix}_heading_degT", f"{prefix}Heading", "double", required=False),
        Field(
            f"{prefix}_displaced_threshold_ft",
            f"{prefix}DisplacedThreshold",
            "double",
            required=False,
        ),
    )


RUNWAYS = TableSpec(
    "runways",
    (
        Field("id", "id", "long"),
        Field("airport_ref", "airportReference", "long"),
        Field("airport_ident", "airportIdentifier", "text"),
        Field("length_ft", "length", "double", required=False),
        Field("width_ft", "width", "double", required=False),
        Field("surface", "surface", "opt_text", required=False),
        Field("lighted", "lighted", "one_flag", required=False),
        Field("closed", "closed", "one_flag", required=False),
    )
    + _runway_end("le")
    + _runway_end("he"),
)

SPECS = {s.name: s for s in (COUNTRIES, AIRPORTS, RUNWAYS)}

# Columns of the airport edit feed, in file order. The record fields after
# ``change`` are the airport's full raw record after the edit.
EDIT_HEADERS = ["edit_id", "edited_at", "change"] + AIRPORTS.headers


class MissingHeaderError(ValueError):
    """A source file lacks a column the table needs."""


def require_headers(df: DataFrame, headers: Iterable[str], table: str) -> None:
    """Raise ``MissingHeaderError`` naming every listed header ``df`` lacks."""
    present = set(df.columns)
    missing = [h for h in headers if h not in present]
    if missing:
        raise MissingHeaderError(
            f"{table}: missing header(s) {', '.join(missing)}; found {', '.join(df.columns)}"
        )
