"""URL filtering: host and path rules first, boosted trees for the rest.

Rules decide the urls they fit. Gradient-boosted trees judge the others by how
a url is written, as learnt from labelled urls. Where there are none, the
rules' own decisions take their place. The trees see a url's length, depth,
share of digits, entropy of its characters and number of parameters, and how
often urls of the same host suffix were blocked. Suffixes are counted over all
labelled urls. Where rules gave the labels, these are dealt into folds, and for
a labelled url its own fold is left out, so the trees don't see its label.
Leaving out only the url itself would show it: within a suffix, the blocked
urls would be those with one blocked url less.

All of it is built from Spark's own functions and its machine-learning
library.

Definitions for odd rows: a url that is null or has no ``://`` has an empty
host and path, fits no rule and is judged by its features like any other;
repeated rows each get a row. If the rules leave no example of one verdict,
the other is given to all, and ``allow`` if there are no examples at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airfield_analytics.llm.components import broadcast_if_small, checkpointed

ALLOW, BLOCK = "allow", "block"
FEATURES = (
    "length", "depth", "digits", "entropy", "parameters", "top_blocked", "top_seen", "site_blocked", "site_seen"
)
FOLDS = 10  # of the labelled urls


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path`` of column ``url``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.substring("url", at + 3, F.length("url"))).otherwise("")
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower()),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def _rule(rules: tuple[Rule, ...]) -> Column:
    """Name and verdict of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _with_features(urls: DataFrame) -> DataFrame:
    """Adds what the writing of a url tells, and its host's last one and two labels."""
    url, n = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / n
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.length("path") - F.length(F.replace("path", F.lit("/"))).cast("double"),
        "digits": F.length(F.regexp_replace(url, r"[^0-9]", "")) / n,
        "entropy": F.aggregate(
            F.array_remove(F.array_distinct(F.split(url, "")), ""), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c))
        ),
        "parameters": F.size(F.array_remove(F.split(query, "&"), "")).cast("double"),
        "top": F.substring_index("host", ".", -1),
        "site": F.substring_index("host", ".", -2),
    })


def _suffix_counts(labelled: DataFrame, suffix: str) -> DataFrame:
    """How many labelled urls a suffix has and how many of them are blocked, in all and by fold."""
    folds = labelled.groupBy(suffix, "fold").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("label")).alias("bad"))
    counts = checkpointed(folds.groupBy(suffix).agg(
        F.struct(F.sum("all").alias("all"), F.sum("bad").alias("bad")).alias(f"{suffix}_total"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("all", "bad")))).alias(f"{suffix}_folds"),
    ))
    return broadcast_if_small(counts, F.size(f"{suffix}_folds") * 48 + 96)


def _with_suffix_features(urls: DataFrame, counts: DataFrame, suffix: str) -> DataFrame:
    """Adds how often a url's suffix is seen and blocked, outside the url's own ``fold`` if it has one."""
    own = F.try_element_at(f"{suffix}_folds", F.col("fold"))
    others = lambda n: F.coalesce(F.col(f"{suffix}_total")[n] - F.coalesce(own[n], F.lit(0)), F.lit(0))
    return urls.join(counts, suffix, "left").withColumns({
        f"{suffix}_blocked": (others("bad") + 1) / (others("all") + 2),
        f"{suffix}_seen": F.log1p(others("all")),
    }).drop(f"{suffix}_total", f"{suffix}_folds")


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...],
    labels: DataFrame | None = None,
    most_labelled: int = 20_000,
    trees: int = 12,
    depth: int = 4,
) -> DataFrame:
    """A verdict for every url of ``pages`` (``page_id``, ``url``).

    The trees learn from ``labels``: ``url`` and ``blocked`` (whether the url is
    to be blocked; rows without it are left out). Without ``labels`` they learn
    from the urls that rules decided, and then only say which of these a url
    resembles. About ``most_labelled`` distinct urls are used, picked by a hash. Returns ``page_id``, ``host``, ``path``,
    ``rule`` (the longest rule that fits, or null), ``verdict`` and ``score``
    (how likely the trees find it that the url is to be blocked).
    """
    judged = with_host_and_path(pages.select("page_id", "url")).withColumn("fit", _rule(rules))
    if labels is None:
        taught = judged.where("fit is not null").withColumn("blocked", F.col("fit.verdict") == BLOCK)
    else:
        taught = with_host_and_path(labels.where("blocked is not null").select("url", "blocked"))
    labelled = checkpointed(
        taught.groupBy("url", "host", "path", F.col("blocked").cast("boolean").cast("double").alias("label"))
        .agg(F.count("*").alias("n"))
    )
    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    fold = F.pmod(F.xxhash64("url", F.lit("fold")), F.lit(FOLDS))
    urls = _with_features(judged).withColumn("fold", F.when(F.col("fit").isNotNull() & F.lit(labels is None), fold))
    if len(sizes) < 2:
        only = BLOCK if 1.0 in sizes else ALLOW
        scored = urls.withColumn("score", F.lit(1.0 if only == BLOCK else 0.0))
    else:
        known = _with_features(labelled).withColumn("fold", fold)
        tops, sites = _suffix_counts(known, "top"), _suffix_counts(known, "site")

        def assembled(df: DataFrame) -> DataFrame:
            df = _with_suffix_features(_with_suffix_features(df, tops, "top"), sites, "site")
            return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)

        share = min(1.0, most_labelled / sum(sizes.values()))
        taught = known.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) <= int(share * (1 << 30)))
        model = GBTClassifier(
            featuresCol="features", labelCol="label", weightCol="n", maxIter=trees, maxDepth=depth, seed=1
        ).fit(checkpointed(assembled(taught).select("features", "label", F.col("n").cast("double").alias("n"))))
        scored = model.transform(assembled(urls)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "score",
    )
