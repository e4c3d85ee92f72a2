"""URL filtering: prefix rules first, then boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.common import small_side, stored

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ("length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "hyphens", "suffix_rate")

# Words in host names of sites that a text corpus doesn't want; they label URLs where no labels are given.
UNWANTED_WORDS = ("adult", "bets", "casino", "poker", "porn", "spam", "xxx")


def host_of(url: str) -> Column:
    """The host with A-Z lower-cased; empty for NULL or without ``://``."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, else NULL.

    A rule fits its host and all subdomains if the path starts with its path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def _suffix(host: str) -> Column:
    """The top-level domain. It doesn't tell hosts apart, so the trees also judge hosts that no label names."""
    return F.substring_index(host, ".", -1)


def _with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of ``url``; ``suffix_rate`` comes from labelled URLs."""
    text = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length("text"), F.lit(1)).cast("double")
    share = lambda c: (F.length("text") - F.length(F.replace("text", c, F.lit("")))) / size
    entropy = F.aggregate(
        F.array_distinct(F.filter(F.split("text", ""), lambda c: c != "")), F.lit(0.0), lambda sum, c: sum - share(c) * F.log2(share(c)))
    return urls.withColumn("text", text).withColumns({
        "length": F.length("text").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]+")).cast("double"),
        "digit_ratio": F.regexp_count("text", F.lit("[0-9]")) / size,
        "entropy": entropy,
        "parameters": F.regexp_count("text", F.lit("[?&][^=&#]+=")).cast("double"),
        "host_labels": F.regexp_count("host", F.lit(r"[^.]+")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
    }).drop("text")


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


class UrlModel:
    """Boosted trees on FEATURES and how often labelled URLs of a host suffix are blocked."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: DataFrame, rate: float):
        self.trees, self.suffixes, self.rate = trees, suffixes, rate

    def blocked(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and others) with the model's ``blocked``."""
        if self.trees is None:
            return urls.withColumn("blocked", F.lit(self.rate >= 0.5))
        rated = urls.withColumn("suffix", _suffix("host")).join(
            self.suffixes.select("suffix", "suffix_rate"), "suffix", "left")
        rated = _with_features(rated.fillna(self.rate, ["suffix_rate"]))
        scored = self.trees.transform(_vectors(rated))
        return scored.withColumn("blocked", vector_to_array("probability")[1] >= 0.5).select(*urls.columns, "blocked")


def train(labelled: DataFrame, sample: int = 20_000, prior: float = 5.0, trees: int = 10, depth: int = 4) -> UrlModel:
    """Fit to ``labelled`` (url, host, path, blocked).

    Suffix statistics cover all labelled URLs: the blocked share of a top-level domain, drawn to the
    overall share as if by ``prior`` more URLs. The trees are fitted on at
    most ``sample`` URLs, those with the lowest hashes. With labels of one
    kind only, or none, there are no trees and the verdict is that kind (allow without labels).
    """
    rows = labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("label"), _suffix("host").alias("suffix"))
    counts = stored(rows.groupBy("suffix").agg(F.count("*").alias("urls"), F.sum("label").alias("blocked_urls")), "suffixes")
    urls, blocked = counts.agg(F.sum("urls"), F.sum("blocked_urls")).first()
    rate = blocked / urls if urls else 0.0
    suffixes = counts.withColumn("suffix_rate", (F.col("blocked_urls") + prior * rate) / (F.col("urls") + prior))
    if rate in (0.0, 1.0):
        return UrlModel(None, suffixes, rate)
    some = rows.orderBy(F.xxhash64("url", "label"), "url").limit(sample).join(suffixes, "suffix")
    train_rows = stored(_with_features(some).select("label", *FEATURES).coalesce(1), "labelled")
    gbt = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1)
    return UrlModel(gbt.fit(_vectors(train_rows)), small_side(suffixes), rate)


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], labelled: DataFrame | None = None, **options) -> DataFrame:
    """Host, path, rule and verdict (allow or block) of every row of ``pages`` (page_id, url).

    The longest fitting rule decides. Other URLs get the verdict of trees trained on ``labelled``
    (url, blocked; rows without a label are left out). Without that table, the crawl labels itself:
    URLs of hosts named with UNWANTED_WORDS count as blocked and all others as allowed. The former
    stay blocked. As the trees don't see names, only what URLs look like, they also block URLs that look
    alike on hosts without such a word. Rules don't label, as they may concern only a path.
    NULL URLs and those without ``://`` have an empty host and path. Repeated rows
    each return their row; an empty table gives an empty result. Other columns are ignored.
    """
    split = {"host": host_of("url"), "path": path_of("url")}
    parts = pages.select("page_id", "url").withColumns(split)
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block))  # also without rules that block
    named = F.lit(False)
    if labelled is None:
        named = F.col("host").rlike("|".join(UNWANTED_WORDS))
        labelled = parts.withColumn("blocked", named)
    else:
        labelled = labelled.select("url", "blocked").where(F.col("blocked").isNotNull()).withColumns(split)
    judged = train(labelled, **options).blocked(ruled)
    return judged.select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce(by_rule, named | F.col("blocked")), "block").otherwise("allow").alias("verdict"))
