"""License notices in documents, by voting on diagonals.

Every three-word hash of a document that also occurs in a template votes for
the place where the template would begin: its own place less its place in
the template, which is a diagonal in the grid of both texts. A phrase that
stands there word for word puts all its votes on one diagonal. A notice with
a word more or less spreads them over neighbouring diagonals, which are
merged before the span is checked for how much of the template it covers.

Definitions for odd rows: a null text counts as empty; every row gives a row,
repeated ones too; ids may be null. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airfield_analytics.llm import text_arrays as ta
from airfield_analytics.llm.components import broadcast_if_small, checkpointed

GRAM = 3  # words of a hash


@dataclass(frozen=True)
class Template:
    """A phrase that names a license; ``exact`` ones count only word for word."""

    label: str
    text: str
    exact: bool = False


#: Phrases that state a license by themselves.
PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)
#: Notices of common licenses, which may differ by a few words.
NOTICES = (
    Template("all-rights-reserved", "all rights reserved"),
    Template("gpl", "licensed under the gnu general public license"),
    Template("lgpl", "licensed under the gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license version 2"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu general public license as published by the free software foundation"),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the "
             "gnu lesser general public license as published by the free software foundation"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file "
             "except in compliance with the license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
             "permitted provided that the following conditions are met"),
)


def _grams(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    block = ta.Block(pa.RecordBatch.from_arrays([], []), data, np.array([0, len(data)]))
    return ta.shingles(ta.words(block, ta.LETTERS_AND_DIGITS), GRAM)[0]


def _gram_finder(wanted: np.ndarray):
    """Task function: word count and the places of template grams in each text."""
    wanted = np.unique(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            found = ta.words(block, ta.LETTERS_AND_DIGITS)
            grams, at = ta.shingles(found, GRAM)
            known = wanted[np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)] == grams
            grams, at = grams[known], at[known]
            row = ta.rows_of(at, found.first)
            hits = pa.StructArray.from_arrays(
                [pa.array(at - found.first[row]), pa.array(grams.view(np.int64))], ["word", "gram"]
            )
            bounds = np.searchsorted(row, np.arange(len(block) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(found.counts), pa.ListArray.from_arrays(pa.array(bounds), hits)],
                ["doc_id", "n_words", "hits"],
            )

    return find


def scan_licenses(
    documents: DataFrame,
    templates: tuple[Template, ...] = PHRASES + NOTICES,
    least_cover: float = 0.8,
    most_shift: int = 2,
) -> DataFrame:
    """The license notices of each document.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A notice counts if its span covers at least ``least_cover``
    of the template's three-word hashes on diagonals at most ``most_shift``
    apart, or if a word added within it explains what is missing. Where notices
    overlap that resemble each other, the one that covers more of its template
    stays. Templates need three words or more.

    Returns ``doc_id``, ``n_words`` and ``spans``: for each notice its
    ``label``, whether it is an ``exact`` phrase, its ``first`` word (from 0),
    the word where it ends (``end``, excluded) and the share it ``covers``.
    """
    spark = documents.sparkSession
    grams = [_grams(t.text) for t in templates]
    places = spark.createDataFrame(
        [(i, j, int(g)) for i, of in enumerate(grams) for j, g in enumerate(of.view(np.int64))],
        "template int, place int, gram long",
    )
    named = spark.createDataFrame(
        [(i, t.label, t.exact, len(g)) for i, (t, g) in enumerate(zip(templates, grams))],
        "template int, label string, exact boolean, size int",
    )
    scanned = checkpointed(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(
            _gram_finder(np.concatenate(grams)),
            "doc_id long, n_words long, hits array<struct<word: long, gram: long>>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    diagonals = (
        scanned.select("row", F.inline("hits"))
        .join(F.broadcast(places), "gram")  # the templates above, a few hundred rows
        .groupBy("row", "template", (F.col("word") - F.col("place")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min("word").alias("first"), F.max("word").alias("last"))
        .join(F.broadcast(named), "template")
    )
    # An exact phrase needs a diagonal of its own, so only notices are merged.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 40)).over(along) > most_shift)
    # An added word breaks all hashes across it but leaves at least one whole.
    size = F.col("size")
    least = F.least(F.lit(least_cover), F.greatest(size - GRAM + 1, F.lit(1)) / size)
    in_text = Window.partitionBy("row", "exact").orderBy("first", "end", "template")

    def beaten(neighbour) -> Column:
        """Whether the span before or after this one overlaps it and fits its own template better."""
        first, end, covers = (neighbour(c).over(in_text) for c in ("first", "end", "covers"))
        return F.coalesce((first < F.col("end")) & (end > F.col("first")) & (covers > F.col("covers")), F.lit(False))

    spans = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("merged", F.sum("apart").over(along))
        .groupBy("row", "template", "merged")
        .agg(
            F.first("label").alias("label"), F.first("exact").alias("exact"),
            F.min("first").alias("first"), (F.max("last") + GRAM).alias("end"),
            F.least(F.lit(1.0), F.sum("votes") / F.first("size")).alias("covers"), F.first("size").alias("size"),
        )
        .where(F.col("covers") >= F.when(F.col("exact"), 1.0).otherwise(least))
        .withColumn("beaten", beaten(F.lag) | beaten(F.lead))
        .where(F.col("exact") | ~F.col("beaten"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("first", "end", "label", "exact", "covers"))).alias("spans"))
    )
    spans = checkpointed(spans)
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.join(broadcast_if_small(spans, F.size("spans") * 64 + 64), "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", none).alias("spans")
    )
