"""Ready-to-run jobs: each takes a session and a data folder, returns a DataFrame.

A data folder holds one Parquet file per table (``countries.parquet``,
``airports.parquet``, ``runways.parquet``, ``airport_edits.parquet``) with
the raw text columns. Every job reads whole tables; parameters have the
defaults shown. Jobs that write (loads, exports, materializations, streams)
put their output in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Nested results (structs and arrays of structs) are offered flat where a
table of scalars says the same thing, which makes them easy to compare and
to store.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfield_analytics import functions as fn
from airfield_analytics import sinks, streaming
from airfield_analytics.operators import aggregates, edits, history, joins, lookup, nearest, quality, quantiles, regions, search, similar, topk, validate
from airfield_analytics.plans.country_query import country_query as _country_query
from airfield_analytics.plans.report import report as _report
from airfield_analytics.schemas import AIRPORTS, COUNTRIES, RUNWAYS
from airfield_analytics.session import new_run_dir
from airfield_analytics.sources import loaders
from airfield_analytics.sources.raw import read_table
from airfield_analytics.streaming.sources import table_stream_source

DEFAULT_CODE = "us"
DEFAULT_NAME = "union of meridian states"
DEFAULT_K = 10
DEFAULT_SEARCH = "Old Seaplane Base"
DEFAULT_MOMENT = "2026-04-01T00:00:00+00:00"

# -- reference SQL for the flat views below (DuckDB dialect, raw tables) ------------

_VALID_COUNTRIES = f"({validate.sql_valid_rows(COUNTRIES)})"
_VALID_AIRPORTS = f"({validate.sql_valid_rows(AIRPORTS)})"
_VALID_RUNWAYS = f"({validate.sql_valid_rows(RUNWAYS)})"
# Every text that matches the default code "us" by the character-wise rule
# (the long s "ſ" upper-cases to "S").
_US_VARIANTS = "('US', 'Us', 'Uſ', 'uS', 'us', 'uſ')"

COUNTRY_BY_CODE_SQL = f"""
SELECT * FROM {_VALID_COUNTRIES} c WHERE code IN {_US_VARIANTS} ORDER BY code, id LIMIT 1
"""

# DuckDB's upper/lower map one code point at a time with Unicode's simple
# mappings, so lower(upper(text)) is the character-wise fold of the lookup
# rule (it keeps the length, so equal folds also mean equal lengths).
COUNTRY_BY_NAME_SQL = f"""
SELECT * FROM {_VALID_COUNTRIES} c
WHERE lower(upper(name)) = lower(upper('{DEFAULT_NAME}'))
ORDER BY code, id LIMIT 1
"""

COUNTRY_NAME_COLLISIONS_SQL = f"""
WITH c AS (SELECT DISTINCT id, code, name FROM {_VALID_COUNTRIES} v),
keyed AS (
  SELECT 'name' AS kind, id, code, lower(upper(name)) AS k FROM c
  UNION ALL
  SELECT 'code' AS kind, id, code, lower(upper(code)) AS k FROM c
),
winners AS (
  SELECT kind, k, first(id ORDER BY code, id) AS winner_id FROM keyed GROUP BY kind, k
)
SELECT a.kind, a.id AS first_id, b.id AS second_id, w.winner_id
FROM keyed a
JOIN keyed b ON a.kind = b.kind AND a.k = b.k AND a.id < b.id
JOIN winners w ON w.kind = a.kind AND w.k = a.k
"""

AIRPORTS_IN_COUNTRY_SQL = f"""
SELECT a.* FROM {_VALID_AIRPORTS} a
WHERE a.isoCountry IN {_US_VARIANTS}
  AND EXISTS (SELECT 1 FROM {_VALID_COUNTRIES} c WHERE c.code IN {_US_VARIANTS})
"""

# The country query for the default code, reduced to ids: one row per
# airport row of the country with the ids of its ident's runways, in order.
COUNTRY_QUERY_IDS_SQL = f"""
WITH lists AS (
  SELECT airportIdentifier, list(id ORDER BY id) AS runway_ids
  FROM {_VALID_RUNWAYS} r GROUP BY airportIdentifier
)
SELECT a.id AS airport_id, coalesce(l.runway_ids, CAST([] AS BIGINT[])) AS runway_ids
FROM {_VALID_AIRPORTS} a LEFT JOIN lists l ON a.identifier = l.airportIdentifier
WHERE a.isoCountry IN {_US_VARIANTS}
  AND EXISTS (SELECT 1 FROM {_VALID_COUNTRIES} c WHERE c.code IN {_US_VARIANTS})
"""

# Every airport row with the ids of its ident's runways, in order ([] when
# it has none): airports_with_runways reduced to ids.
AIRPORTS_WITH_RUNWAYS_IDS_SQL = f"""
WITH lists AS (
  SELECT airportIdentifier, list(id ORDER BY id) AS runway_ids
  FROM {_VALID_RUNWAYS} r GROUP BY airportIdentifier
)
SELECT a.id AS airport_id, coalesce(l.runway_ids, CAST([] AS BIGINT[])) AS runway_ids
FROM {_VALID_AIRPORTS} a LEFT JOIN lists l ON a.identifier = l.airportIdentifier
"""

COUNTRY_AIRPORT_COUNTS_SQL = f"""
SELECT c.id, c.code, c.name, c.continent, coalesce(n.count, 0) AS count
FROM {_VALID_COUNTRIES} c
LEFT JOIN (SELECT isoCountry, count(*) AS count FROM {_VALID_AIRPORTS} a GROUP BY isoCountry) n
  ON c.code = n.isoCountry
"""


def _ranked_countries_sql(order: str) -> str:
    return f"""
SELECT CAST(rank AS INTEGER) AS rank, id, code, name, continent, count FROM (
  SELECT row_number() OVER (ORDER BY {order}) AS rank, * FROM ({COUNTRY_AIRPORT_COUNTS_SQL}) t
) r WHERE rank <= {DEFAULT_K}
"""


MOST_AIRPORTS_SQL = _ranked_countries_sql("count DESC, code, id")
FEWEST_AIRPORTS_SQL = _ranked_countries_sql("count, code, id")

SURFACES_PER_COUNTRY_SQL = f"""
WITH per_code AS (
  SELECT DISTINCT a.isoCountry, r.surface
  FROM {_VALID_AIRPORTS} a JOIN {_VALID_RUNWAYS} r ON a.identifier = r.airportIdentifier
)
SELECT c.id, c.code, c.name, c.continent, p.surface
FROM (SELECT DISTINCT * FROM {_VALID_COUNTRIES} c0) c JOIN per_code p ON c.code = p.isoCountry
WHERE p.surface IS NOT NULL
   OR p.isoCountry NOT IN (SELECT isoCountry FROM per_code WHERE surface IS NOT NULL)
"""

AIRPORT_RUNWAYS_SQL = f"""
SELECT a.id AS airportId, a.isoCountry, r.*
FROM {_VALID_AIRPORTS} a JOIN {_VALID_RUNWAYS} r ON a.identifier = r.airportIdentifier
"""

COUNTRY_RUNWAYS_SQL = f"""
SELECT c.id AS countryId, c.code AS countryCode, a.id AS airportId, r.*
FROM {_VALID_AIRPORTS} a
JOIN {_VALID_RUNWAYS} r ON a.identifier = r.airportIdentifier
JOIN {_VALID_COUNTRIES} c ON a.isoCountry = c.code
"""

BLANKS_TO_NULL_SQL = "SELECT id, " + ", ".join(
    f"NULLIF({f.header}, '') AS {f.header}" for f in AIRPORTS.fields if f.kind == "opt_text"
) + " FROM airports"

CAST_NUMBERS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {validate.sql_parses(f)} THEN TRY_CAST({f.header} AS "
    f"{'BIGINT' if f.kind == 'long' else 'DOUBLE'}) END AS {f.header}"
    for f in RUNWAYS.fields
    if f.kind in ("long", "double")
) + " FROM runways"

DECODE_FLAGS_SQL = """
SELECT id, coalesce(lighted = '1', false) AS lighted, coalesce(closed = '1', false) AS closed
FROM runways
"""

SPLIT_KEYWORDS_SQL = """
SELECT id, list_filter(string_split(coalesce(keywords, ''), ','), lambda k: k <> '') AS keywords
FROM countries
"""



def _country_flat() -> list:
    """The scalar fields of the ``country`` struct as top-level columns."""
    return [F.col(f"country.{c}").alias(c) for c in ("id", "code", "name", "continent")]


# -- loading and validation ----------------------------------------------------


def _load(spark: SparkSession, data_dir: str, table: str, spec, strict: bool) -> DataFrame:
    out = new_run_dir(spark, f"load_{table}")
    return loaders.load_table(read_table(spark, data_dir, table), spec, out_dir=out, strict=strict)


def load_countries(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed countries; rejected rows go to the quarantine next to them, or fail a strict load."""
    return _load(spark, data_dir, "countries", COUNTRIES, strict)


def load_airports(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed airports; rejected rows go to the quarantine next to them, or fail a strict load."""
    return _load(spark, data_dir, "airports", AIRPORTS, strict)


def load_runways(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed runways; rejected rows go to the quarantine next to them, or fail a strict load."""
    return _load(spark, data_dir, "runways", RUNWAYS, strict)


# The raw rows ``validate_tables`` reports, as (table, id), over the raw tables.
REJECTED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS \"table\", CAST(id AS BIGINT) AS id FROM {s.name} "
    f"WHERE NOT coalesce(({validate.sql_valid(s)}), false)"
    for s in (COUNTRIES, AIRPORTS, RUNWAYS)
)


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule broken by any row of the three tables: table, id, violation, record."""
    raws = {s.name: read_table(spark, data_dir, s.name) for s in (COUNTRIES, AIRPORTS, RUNWAYS)}
    return validate.validate_tables(raws)


# -- column normalization ------------------------------------------------------


def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw airports with ``""`` turned into null in the optional text columns."""
    optional = [f.header for f in AIRPORTS.fields if f.kind == "opt_text"]
    raw = read_table(spark, data_dir, "airports")
    return fn.blanks_to_null(raw.select("id", *optional), optional)


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runway ids and measures parsed as numbers (null where they do not parse)."""
    longs = [f.header for f in RUNWAYS.fields if f.kind == "long"]
    doubles = [f.header for f in RUNWAYS.fields if f.kind == "double"]
    raw = read_table(spark, data_dir, "runways")
    return fn.cast_numbers(raw.select(*longs, *doubles), longs, doubles)


def decode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runway ``lighted``/``closed`` flags as booleans (true only for ``1``)."""
    raw = read_table(spark, data_dir, "runways")
    return fn.decode_flags(raw.select("id", "lighted", "closed"), one_columns=["lighted", "closed"])


def split_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country keyword text split into lists of non-empty, untrimmed pieces."""
    raw = read_table(spark, data_dir, "countries")
    return fn.split_keywords(raw.select("id", "keywords"))


# -- lookups -------------------------------------------------------------------


def country_by_code(spark: SparkSession, data_dir: str, ref: str = DEFAULT_CODE) -> DataFrame:
    """The country whose code matches ``ref`` ignoring case (zero or one row)."""
    return lookup.country_by_code(spark, loaders.countries(spark, data_dir), ref)


def country_by_name(spark: SparkSession, data_dir: str, ref: str = DEFAULT_NAME) -> DataFrame:
    """The country whose name matches ``ref`` ignoring case (zero or one row)."""
    return lookup.country_by_name(spark, loaders.countries(spark, data_dir), ref)


def country_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names or codes that only differ in case, with the lookup's pick."""
    return lookup.country_name_collisions(spark, loaders.countries(spark, data_dir))


def airports_in_country(spark: SparkSession, data_dir: str, ref: str = DEFAULT_CODE) -> DataFrame:
    """Typed airports of the country with code ``ref`` (codes compared ignoring case)."""
    return lookup.airports_of_country(
        spark, loaders.countries(spark, data_dir), loaders.airports(spark, data_dir), ref
    ).select(*AIRPORTS.names)


# -- aggregations and joins ----------------------------------------------------


def airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports per exact ``isoCountry`` text."""
    return aggregates.airport_counts(loaders.airports(spark, data_dir))


def runways_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport ident with the list of its runway records."""
    return aggregates.runways_per_airport(loaders.runways(spark, data_dir))


def runway_ident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runways per exact low-end identifier."""
    return aggregates.runway_ident_counts(loaders.runways(spark, data_dir))


def surface_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface texts that differ only in case or outer spaces."""
    return aggregates.surface_spelling_variants(loaders.runways(spark, data_dir))


def approx_top_runway_idents(spark: SparkSession, data_dir: str, s: float = 0.01) -> DataFrame:
    """Low-end identifiers of at least a share ``s`` of runways, counted by sketch."""
    return aggregates.approx_top_runway_idents(loaders.runways(spark, data_dir), s)


def surfaces_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw runway surfaces per country, a row for each."""
    rows = aggregates.surfaces_per_country(
        loaders.countries(spark, data_dir),
        loaders.airports(spark, data_dir),
        loaders.runways(spark, data_dir),
    )
    return rows.select(*_country_flat(), "surface")


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports and runways by region, with subtotals by country, continent and in all."""
    return regions.region_totals(loaders.airports(spark, data_dir), loaders.runways(spark, data_dir))


def country_airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country row with its airport count (0 when it has none)."""
    rows = joins.country_airport_counts(
        loaders.countries(spark, data_dir), loaders.airports(spark, data_dir)
    )
    return rows.select(*_country_flat(), "count")


def airport_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runways with the airport they belong to (unknown airports left out)."""
    rows = joins.airport_runways(loaders.airports(spark, data_dir), loaders.runways(spark, data_dir))
    return rows.select(
        F.col("airport.id").alias("airportId"),
        F.col("airport.isoCountry").alias("isoCountry"),
        "runway.*",
    )


def country_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runways with their airport and country (unknown ones left out)."""
    pairs = joins.airport_runways(loaders.airports(spark, data_dir), loaders.runways(spark, data_dir))
    rows = joins.country_runways(loaders.countries(spark, data_dir), pairs)
    return rows.select(
        F.col("country.id").alias("countryId"),
        F.col("country.code").alias("countryCode"),
        F.col("airport.id").alias("airportId"),
        "runway.*",
    )


def airports_with_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport with its runway list (``[]`` when it has none)."""
    rows = joins.airports_with_runways(
        loaders.airports(spark, data_dir), loaders.runways(spark, data_dir)
    )
    return rows.select("airport.*", "runways")


# -- top-k -----------------------------------------------------------------------


def _country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.country_airport_counts(
        loaders.countries(spark, data_dir), loaders.airports(spark, data_dir)
    )


def most_airports(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` countries with the most airports, ranked."""
    return topk.most_airports(_country_counts(spark, data_dir), k).select(
        "rank", *_country_flat(), "count"
    )


def fewest_airports(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` countries with the fewest airports, ranked."""
    return topk.fewest_airports(_country_counts(spark, data_dir), k).select(
        "rank", *_country_flat(), "count"
    )


def common_runway_idents(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most common low-end identifiers, ranked."""
    counts = aggregates.runway_ident_counts(loaders.runways(spark, data_dir))
    return topk.common_runway_idents(counts, k)


# -- end-to-end queries ----------------------------------------------------------


def country_query(
    spark: SparkSession, data_dir: str, ref: str = DEFAULT_CODE, is_code: bool = True
) -> DataFrame:
    """One country's airports with their runways: one row per airport."""
    return _country_query(
        spark,
        loaders.countries(spark, data_dir),
        loaders.airports(spark, data_dir),
        loaders.runways(spark, data_dir),
        ref,
        is_code,
    )


def country_query_by_name(
    spark: SparkSession, data_dir: str, ref: str = DEFAULT_NAME
) -> DataFrame:
    """The country query with the country named rather than coded (ignoring case)."""
    return country_query(spark, data_dir, ref, is_code=False)


def report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The four-section airfield report, a row for each entry."""
    return _report(
        loaders.countries(spark, data_dir),
        loaders.airports(spark, data_dir),
        loaders.runways(spark, data_dir),
        k,
    )


# -- edits -------------------------------------------------------------------------


def late_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits received after a later-made edit, with how late they are."""
    return edits.late_edits(loaders.airport_edits(spark, data_dir))


def airports_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw airports table with the whole edit feed applied."""
    return edits.apply_edits(
        read_table(spark, data_dir, "airports"), loaders.airport_edits(spark, data_dir)
    )


def runways_as_of_edit(spark: SparkSession, data_dir: str, at: str = DEFAULT_MOMENT) -> DataFrame:
    """Runways with their airport's record as the edit feed had left it at ``at`` (ISO 8601)."""
    return history.runways_as_of(
        loaders.runways(spark, data_dir),
        read_table(spark, data_dir, "airports"),
        loaders.airport_edits(spark, data_dir),
        datetime.datetime.fromisoformat(at),
    )


def nearest_airports(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other airports of every airport."""
    return nearest.nearest_airports(loaders.airports(spark, data_dir), k)


def similar_airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in one country that at most two letter edits turn into each other."""
    return similar.similar_names(loaders.airports(spark, data_dir))


def airport_search(spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` airports whose names and keywords fit ``text`` best.

    Writes the index first. To search often, write it once with
    ``operators.search.write_search_index`` and keep it.
    """
    airports = loaders.airports(spark, data_dir)
    index = new_run_dir(spark, "airport_search")
    search.write_search_index(airports, index)
    return search.airport_search(airports, index, text, k)


def runway_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of runway length in each country, from a stored sketch of the runways table.

    To keep them current, store each delivery of runways as a part of its own
    with ``operators.quantiles.add_runway_lengths``.
    """
    parts = new_run_dir(spark, "runway_length_quantiles")
    quantiles.add_runway_lengths(loaders.runways(spark, data_dir), loaders.airports(spark, data_dir), parts, "first")
    return quantiles.runway_length_quantiles(spark, parts)


def counts_kept_by_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports per country, brought up to date by what the edits change."""
    airports = read_table(spark, data_dir, "airports")
    counts = (
        airports.select("id", "iso_country").dropDuplicates(["id"])
        .groupBy("iso_country").agg(F.count("*").alias("airports"))
    )
    return edits.apply_country_changes(counts, edits.country_changes(airports, loaders.airport_edits(spark, data_dir)))


def edit_bursts(spark: SparkSession, data_dir: str, pause_hours: int = 24) -> DataFrame:
    """Runs of edits to one airport with less than ``pause_hours`` between them."""
    return history.edit_bursts(loaders.airport_edits(spark, data_dir), pause_hours)


# -- data quality across tables ---------------------------------------------------


def orphan_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runways whose airport ident names no airport."""
    return quality.orphan_runways(loaders.airports(spark, data_dir), loaders.runways(spark, data_dir))


def stale_airport_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runways whose numeric airport reference is not the airport their ident names."""
    return quality.stale_airport_refs(
        loaders.airports(spark, data_dir), loaders.runways(spark, data_dir)
    )


def unknown_country_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports whose country code matches no country exactly."""
    return quality.unknown_country_airports(
        spark, loaders.countries(spark, data_dir), loaders.airports(spark, data_dir)
    )


def continent_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports filed under another continent than their country's."""
    return quality.continent_mismatches(
        loaders.countries(spark, data_dir), loaders.airports(spark, data_dir)
    )


# -- sinks ---------------------------------------------------------------------------


def export_query_json(spark: SparkSession, data_dir: str, ref: str = DEFAULT_CODE) -> DataFrame:
    """Write the country query as JSON lines; returns the written lines."""
    out = new_run_dir(spark, "export_query_json")
    sinks.export_query_json(country_query(spark, data_dir, ref), out)
    return spark.read.text(out)


def export_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as JSON lines; returns the written lines."""
    out = new_run_dir(spark, "export_report_json")
    sinks.export_report_json(report(spark, data_dir), out)
    return spark.read.text(out)


def materialize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report for repeated reads; returns the stored report."""
    root = new_run_dir(spark, "materialize_report")
    doc = report(spark, data_dir)
    sinks.materialize_report(doc, root)
    return sinks.read_report(spark, root, doc.schema)


def materialize_country_results(
    spark: SparkSession, data_dir: str, ref: str = DEFAULT_CODE
) -> DataFrame:
    """Store every country's query rows by country; returns ``ref``'s rows."""
    root = new_run_dir(spark, "materialize_country_results")
    countries = loaders.countries(spark, data_dir)
    airports = loaders.airports(spark, data_dir)
    runways = loaders.runways(spark, data_dir)
    sinks.materialize_country_results(spark, countries, airports, runways, root)
    schema = sinks.country_results_table(spark, countries, airports, runways).schema
    return sinks.read_country_results(spark, countries, root, schema, ref)


# -- streams -------------------------------------------------------------------------
#
# Each job streams a table's file from the data folder as it stands, runs the
# stream until every file present has been processed, and returns the
# stream's output table. Output and checkpoint go to a fresh run folder. A batch
# takes up to ``files_per_batch`` files, so a long backlog is worked off in parts.

FILES_PER_BATCH = 1000


def stream_runway_ident_counts(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Runway counts per low-end identifier, kept by a streaming aggregation."""
    run = new_run_dir(spark, "stream_runway_ident_counts")
    source, glob = table_stream_source(spark, data_dir, "runways")
    return streaming.run_runway_ident_counts(
        spark, source, f"{run}/out", f"{run}/checkpoint", glob=glob, max_files_per_trigger=files_per_batch
    )


def stream_edit_dedup(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The airport edit feed streamed with re-delivered copies dropped."""
    run = new_run_dir(spark, "stream_edit_dedup")
    source, glob = table_stream_source(spark, data_dir, "airport_edits")
    return streaming.run_edit_dedup(
        spark, source, f"{run}/out", f"{run}/checkpoint", glob=glob, max_files_per_trigger=files_per_batch
    )


def stream_edit_counts_watermarked(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Edits per hour made, each hour final after a two-hour lateness allowance."""
    run = new_run_dir(spark, "stream_edit_counts_watermarked")
    source, glob = table_stream_source(spark, data_dir, "airport_edits")
    return streaming.run_hourly_edit_counts(
        spark, source, f"{run}/out", f"{run}/checkpoint", glob=glob, max_files_per_trigger=files_per_batch
    )


def stream_airports_after_edits(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The airports table kept current by streaming the edit feed onto it."""
    run = new_run_dir(spark, "stream_airports_after_edits")
    source, glob = table_stream_source(spark, data_dir, "airport_edits")
    return streaming.run_airports_after_edits(
        spark,
        read_table(spark, data_dir, "airports"),
        source,
        f"{run}/out",
        f"{run}/checkpoint",
        glob=glob,
        max_files_per_trigger=files_per_batch,
    )


def stream_edit_conflicts(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Edits that overwrite one of the same airport before it had arrived."""
    run = new_run_dir(spark, "stream_edit_conflicts")
    return streaming.run_edit_conflicts(
        spark,
        table_stream_source(spark, data_dir, "airport_edits"),
        table_stream_source(spark, data_dir, "edit_receipts"),
        f"{run}/out",
        f"{run}/checkpoint",
        max_files_per_trigger=files_per_batch,
    )


def stream_overdue_edits(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Edits that had not arrived an hour after they were made."""
    run = new_run_dir(spark, "stream_overdue_edits")
    return streaming.run_overdue_edits(
        spark,
        table_stream_source(spark, data_dir, "airport_edits"),
        table_stream_source(spark, data_dir, "edit_receipts"),
        f"{run}/out",
        f"{run}/checkpoint",
        max_files_per_trigger=files_per_batch,
    )
