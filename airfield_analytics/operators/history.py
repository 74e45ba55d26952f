"""What the edit feed tells about the past: records as they stood, conflicting edits, and bursts of edits."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airfield_analytics.operators.validate import sql_valid_rows
from airfield_analytics.schemas import AIRPORTS, RUNWAYS

_SHOWN = ("ident", "name", "type", "iso_country")

#: Runways with their airport's record at the end of March 2026, from every record's time of validity (DuckDB dialect).
RUNWAYS_AS_OF_EDIT_SQL = f"""
WITH changes AS (
  SELECT DISTINCT ON (edit_id) edit_id, edited_at, lower(change) AS change, id, {", ".join(_SHOWN)}
  FROM airport_edits WHERE lower(change) IN ('upsert', 'delete')
),
records AS (
  SELECT * FROM changes
  UNION ALL
  SELECT DISTINCT ON (id) -1, NULL, 'upsert', id, {", ".join(_SHOWN)} FROM airports
),
versions AS (
  SELECT *, edited_at AS valid_from,
    lead(edited_at) OVER (PARTITION BY id ORDER BY edited_at NULLS FIRST, edit_id) AS valid_to
  FROM records
)
SELECT r.id AS runway_id, v.id AS airport_id, v.ident AS airport_ident, v.name AS airport_name, v.type AS airport_type,
  v.iso_country, v.valid_from, v.valid_to
FROM ({sql_valid_rows(RUNWAYS)}) r JOIN versions v ON v.ident = r.airportIdentifier
WHERE v.change = 'upsert' AND coalesce(v.valid_from <= TIMESTAMPTZ '2026-04-01 00:00:00+00', true)
  AND coalesce(v.valid_to > TIMESTAMPTZ '2026-04-01 00:00:00+00', true)
"""

#: Every pair of edits of an airport compared (DuckDB dialect).
EDIT_CONFLICTS_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) edit_id, id, edited_at FROM airport_edits),
r AS (SELECT edit_id, min(received_at) AS received_at FROM edit_receipts GROUP BY edit_id)
SELECT a.id, a.edit_id, r.received_at, b.edit_id AS overwritten_by, b.edited_at AS overwritten_at
FROM e a JOIN r ON r.edit_id = a.edit_id JOIN e b ON b.id = a.id
WHERE (b.edited_at, b.edit_id) > (a.edited_at, a.edit_id) AND b.edited_at < r.received_at
"""

#: Each edit compared with the one before it (DuckDB dialect).
EDIT_BURSTS_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) edit_id, id, edited_at FROM airport_edits),
starts AS (
  SELECT *, coalesce(edited_at - lag(edited_at) OVER w >= INTERVAL 24 HOURS, true) AS new
  FROM e WINDOW w AS (PARTITION BY id ORDER BY edited_at, edit_id)
),
bursts AS (SELECT *, sum(new::INT) OVER (PARTITION BY id ORDER BY edited_at, edit_id) AS burst FROM starts)
SELECT id, min(edited_at) AS first_edit, max(edited_at) AS last_edit, count(*) AS edits
FROM bursts GROUP BY id, burst HAVING count(*) >= 2
"""


def airports_as_of(airports: DataFrame, edits: DataFrame, at: datetime.datetime) -> DataFrame:
    """The raw airports table as it stood at ``at``, with each record's time of validity.

    A record holds from the edit that made it (``valid_from``, null if no edit
    did) until the next edit of the airport (``valid_to``, null if there is
    none yet). Which edits apply, and in what order, is as for
    ``edits.apply_edits``. The edits of an airport are never gathered: its record
    and both times are aggregates, which combine in each task.
    """
    change, moment = F.lower("change"), F.lit(at)
    past = F.col("edited_at") <= moment
    columns = [c for c in AIRPORTS.headers if c != "id"]
    edited = (
        edits.where(change.isin("upsert", "delete"))
        .groupBy("id")
        .agg(
            F.max_by(F.struct(change.alias("change"), *columns), F.when(past, F.struct("edited_at", "edit_id"))).alias("edit"),
            F.max(F.when(past, F.col("edited_at"))).alias("valid_from"),
            F.min(F.when(~past, F.col("edited_at"))).alias("valid_to"),
        )
    )
    first = airports.select("id", F.struct(*columns).alias("first")).dropDuplicates(["id"])
    known = F.when(F.col("valid_from").isNull(), F.col("first")).otherwise(F.struct(*[F.col(f"edit.{c}").alias(c) for c in columns]))
    return (
        first.join(edited, "id", "full_outer")
        .where(F.when(F.col("valid_from").isNull(), F.col("first").isNotNull()).otherwise(F.col("edit.change") == "upsert"))
        .select("id", known.alias("record"), "valid_from", "valid_to")
        .select("id", "record.*", "valid_from", "valid_to")
    )


def runways_as_of(runways: DataFrame, airports: DataFrame, edits: DataFrame, at: datetime.datetime) -> DataFrame:
    """Runways with the record that their airport had at ``at``.

    ``runways`` is the typed table, the others are raw. An airport belongs to
    a runway if it had the runway's airport ident at that time; runways
    without one are left out.
    """
    then = airports_as_of(airports, edits, at).select(
        F.col("id").alias("airport_id"), *[F.col(c).alias(c if c == "iso_country" else f"airport_{c}") for c in _SHOWN],
        "valid_from", "valid_to",
    )
    ids = runways.select(F.col("id").alias("runway_id"), F.col("airportIdentifier").alias("airport_ident"))
    return ids.join(then, "airport_ident").select(
        "runway_id", "airport_id", "airport_ident", "airport_name", "airport_type", "iso_country", "valid_from", "valid_to"
    )


def edit_conflicts(edits: DataFrame, slot: str = "6 hours") -> DataFrame:
    """Edits that overwrite an earlier one whose arrival their editor could not have seen.

    ``edits`` has each edit once: ``edit_id``, ``id`` (the airport's),
    ``edited_at`` and ``received_at`` (null if it has not arrived). Returns a
    row for each pair of edits of one airport where the second, in order of
    ``edited_at`` and ``edit_id``, was made before the first arrived.

    Time is cut into slots, and edits meet by airport and slot: the first in
    all slots from its making to its arrival, the second in its own. So edits
    of a much-edited airport are only compared if they are close in time.
    """
    seconds = int(datetime.timedelta(**{slot.split()[1]: int(slot.split()[0])}).total_seconds())
    in_slot = lambda c: F.floor(F.unix_seconds(c) / seconds)
    first = edits.where("received_at > edited_at").select(
        "id", "edit_id", "edited_at", "received_at",
        F.explode(F.sequence(in_slot("edited_at"), in_slot("received_at"))).alias("slot"),
    )
    second = edits.select(
        "id", F.col("edit_id").alias("overwritten_by"), F.col("edited_at").alias("overwritten_at"), in_slot("edited_at").alias("slot")
    )
    later = F.struct("overwritten_at", "overwritten_by") > F.struct(F.col("edited_at").alias("overwritten_at"), F.col("edit_id").alias("overwritten_by"))
    return (
        first.join(second, ["id", "slot"]).where(later & (F.col("overwritten_at") < F.col("received_at")))
        .select("id", "edit_id", "received_at", "overwritten_by", "overwritten_at")
    )


def edit_bursts(edits: DataFrame, pause_hours: int = 24, least: int = 2) -> DataFrame:
    """Runs of edits to one airport without a pause: ``id, first_edit, last_edit, edits``.

    A pause is ``pause_hours`` or more without an edit; runs of fewer than
    ``least`` edits are left out. Copies of an edit count once.

    Edits are first counted by airport and slot of time. A slot is as long as
    the shortest pause, so all edits within one belong together, and only one
    row for each slot has to be put in order. An airport with a large share of
    all edits is no more than its slots.
    """
    pause = pause_hours * 3600 * 1_000_000
    slots = (
        edits.where("edited_at is not null").select("edit_id", "id", "edited_at").dropDuplicates(["edit_id"])
        .groupBy("id", F.floor(F.unix_micros("edited_at") / pause).alias("slot"))
        .agg(F.min("edited_at").alias("first"), F.max("edited_at").alias("last"), F.count("*").alias("n"))
    )
    in_order = Window.partitionBy("id").orderBy("slot")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (
        slots.withColumn("start", F.when(F.coalesce(since >= pause, F.lit(True)), F.col("first")))
        .withColumn("first_edit", F.last("start", ignorenulls=True).over(in_order))
        .groupBy("id", "first_edit").agg(F.max("last").alias("last_edit"), F.sum("n").alias("edits"))
        .where(F.col("edits") >= least)
    )
