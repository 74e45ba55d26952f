"""Airports ranked for a text, by an inverted index over their names and keywords.

The index is two tables. ``postings`` has a row for each word of each airport,
with how much the word says about that airport; ``words`` has how rare each word
is. A search reads the rows of its own words only: both tables are sorted by
word, so Parquet's statistics let Spark skip everything else. A word that a
third of all airports hold is many rows over many files, never one long list.

Scores are BM25's: rare words count more than common ones, repeated words count
less each time, and a word in a short entry counts more than one in a long entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airfield_analytics.operators.validate import sql_valid_rows
from airfield_analytics.schemas import AIRPORTS
from airfield_analytics.session import checkpointed

SATURATION = 1.2  # how soon a repeated word stops to add
LENGTH_SHARE = 0.75  # how much of the length of an entry counts
NAME_TIMES = 2  # a word of the name counts as so many of the keywords
_WORD = r"[\p{L}\p{N}]+"

#: The ten best airports for "Old Seaplane Base", scored without an index (DuckDB dialect).
AIRPORT_SEARCH_SQL = f"""
WITH a AS (SELECT DISTINCT ON (id) id, name, keywords FROM ({sql_valid_rows(AIRPORTS)}) v),
said AS (
  SELECT id, unnest(regexp_extract_all(lower(name), '{_WORD}')) AS word, {NAME_TIMES} AS n FROM a
  UNION ALL
  SELECT id, unnest(regexp_extract_all(lower(array_to_string(keywords, ' ')), '{_WORD}')), 1 FROM a
),
counted AS (SELECT id, word, sum(n) AS n FROM said GROUP BY id, word),
sized AS (SELECT *, sum(n) OVER (PARTITION BY id) AS size, count(*) OVER (PARTITION BY word) AS airports FROM counted),
total AS (SELECT count(DISTINCT id) AS airports, sum(n) / count(DISTINCT id) AS size FROM counted),
scored AS (
  SELECT id, string_agg(word, ' ' ORDER BY word) AS words,
    round(sum(ln(1 + (t.airports - s.airports + 0.5) / (s.airports + 0.5)) * n * {SATURATION + 1}
      / (n + {SATURATION} * ({1 - LENGTH_SHARE} + {LENGTH_SHARE} * s.size / t.size))), 6) AS score
  FROM sized s, total t WHERE word IN ('old', 'seaplane', 'base') GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, a.name, words, score
FROM scored JOIN a USING (id) QUALIFY rank <= 10
"""


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def write_search_index(airports: DataFrame, folder: str) -> None:
    """Write the index of the typed airports table to ``folder``, which must not exist yet.

    Rows that repeat an id count as one airport. An airport without any word
    is in no row and never found.
    """
    spark = airports.sparkSession
    known = airports.groupBy("id").agg(F.min(F.struct("name", "keywords")).alias("said"))
    name, keywords = _words(F.col("said.name")), _words(F.array_join("said.keywords", " "))
    said = F.concat(F.array_repeat(name, NAME_TIMES), F.array(F.coalesce(keywords, F.array().cast("array<string>"))))
    entries = known.select("id", F.flatten(said).alias("said")).select("id", "said", F.size("said").alias("size"))
    entries = checkpointed(entries.where("size > 0"))
    everything, average = entries.agg(F.count("*"), F.coalesce(F.avg("size"), F.lit(1.0))).first()
    times = F.count("*").cast("double")
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / average
    postings = (
        entries.select("id", "size", F.explode("said").alias("word")).groupBy("id", "size", "word")
        .agg(times.alias("n"))
        .select("word", "id", (F.col("n") * (SATURATION + 1) / (F.col("n") + SATURATION * length)).alias("weight"))
    )
    postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{folder}/postings")
    written = spark.read.schema(postings.schema).parquet(f"{folder}/postings")
    holders = written.groupBy("word").agg(F.count("*").alias("airports"))
    rarity = F.log(1 + (everything - F.col("airports") + 0.5) / (F.col("airports") + 0.5))
    words = holders.select("word", "airports", rarity.alias("rarity"))
    words.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{folder}/words")


def search(spark: SparkSession, folder: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` airports that fit ``text`` best: ``id, words, score``.

    ``folder`` holds an index. An airport fits if it has any word of the text;
    ``words`` are those it has, and equal scores go by id. Upper and lower case
    are the same, and repeated words count once.
    """
    wanted = spark.range(1).select(F.array_distinct(_words(F.lit(text)))).first()[0]
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(wanted))
    words = spark.read.parquet(f"{folder}/words").where(F.col("word").isin(wanted))
    return (
        postings.join(F.broadcast(words), "word")  # no more rows than the text has words
        .groupBy("id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("word")), " ").alias("words"),
            F.round(F.sum(F.col("weight") * F.col("rarity")), 6).alias("score"),
        )
        .orderBy(F.desc("score"), "id")
        .limit(k)
    )


def airport_search(airports: DataFrame, folder: str, text: str, k: int = 10) -> DataFrame:
    """What ``search`` finds, ranked and with the airports' names: ``rank, id, name, words, score``."""
    found = search(airports.sparkSession, folder, text, k)
    named = airports.join(F.broadcast(found), "id").groupBy("id", "words", "score").agg(F.min("name").alias("name"))
    best_first = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "name", "words", "score")))
    return named.agg(best_first.alias("found")).select(F.posexplode("found").alias("place", "a")).select(
        (F.col("place") + 1).alias("rank"), "a.id", "a.name", "a.words", "a.score"
    )
