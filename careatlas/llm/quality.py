"""Quality rules for texts, with cutoffs that wrongly reject few good documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.common import BLANK_CHARS, BLANKS, small_side, spare_names, stored, whole_text

# Each rule rejects a text whose measure is above the cutoff. Cutoffs are learnt,
# but never lower than this, whatever the labelled texts look like.
RULES = {
    "symbol_permille": 20,       # symbols per 1,000 characters of words
    "dup_line_permille": 300,    # repeated lines per 1,000 lines with words
    "repeat_permille": 300,      # words in repeated three-word windows per 1,000 words
    "word_length_tenths": 150,   # mean characters of a word, in tenths
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_measures(docs: DataFrame, into: str) -> DataFrame:
    """``docs`` with a struct column ``into`` of the measures of each whole text.

    Three-word windows are compared by 64-bit hashes: sorted by hash, repeated
    windows stand side by side.
    """
    body, words, lines, keys = spare_names(docs, "body", "words", "lines", "keys")
    empty_words = F.array().cast("array<string>")
    trimmed = F.btrim(F.col(body), F.lit(BLANK_CHARS))
    window = lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))
    twin = lambda x, i: F.coalesce(x["hash"] == F.get(keys, i - 1)["hash"], F.lit(False)) | F.coalesce(
        x["hash"] == F.get(keys, i + 1)["hash"], F.lit(False))
    covered = F.flatten(F.transform(
        F.filter(keys, twin), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    n_words, n_lines = F.size(words).cast("long"), F.size(lines).cast("long")
    parts = docs.withColumn(body, whole_text()).withColumns({
        words: F.when(trimmed == "", empty_words).otherwise(F.split(trimmed, BLANKS)),
        lines: F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANK_CHARS)) != ""),
    })
    return parts.withColumn(keys, F.sort_array(F.when(
        F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)).otherwise(
        F.array().cast("array<struct<hash:bigint,at:int>>")))).select(
        *docs.columns,
        F.struct(
            n_words.alias("n_words"),
            F.length(F.regexp_replace(body, BLANKS, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (n_lines - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
            n_lines.alias("n_lines"),
        ).alias(into),
    )


def base_failed(m: Column) -> Column:
    """Under 50 words, or over half of the words in repeated windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _rule_values(m: Column) -> dict[str, Column]:
    share = lambda part, whole, scale: F.least(
        F.floor(scale * part / F.greatest(whole, F.lit(1))), F.lit(1000)).cast("int")
    return {
        "symbol_permille": share(m["n_symbols"], m["word_chars"], 1000),
        "dup_line_permille": share(m["n_dup_lines"], m["n_lines"], 1000),
        "repeat_permille": share(m["n_repeat_words"], m["n_words"], 1000),
        "word_length_tenths": share(m["word_chars"], m["n_words"], 10),
    }


def log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1, by Stirling's series eight steps up."""
    up = x + 8
    series = (up - 0.5) * F.log(up) - up + 0.5 * math.log(2 * math.pi) + (
        1 / (12 * up) - 1 / (360 * up * up * up) + 1 / (1260 * F.pow(up, F.lit(5.0))))
    steps = x
    for i in range(1, 8):
        steps = steps * (x + i)
    return series - F.log(steps)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most k of n) at chance p; 1 where k is at or above the mean.

    Terms are summed from k down. Below the mean they fall fast, and those more
    than 40 and ten standard deviations away no longer change the sum.
    """
    k, n = k.cast("double"), n.cast("double")
    log_term = (log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    steps = F.least(k, F.ceil(40 + 10 * F.sqrt(n * p)).cast("double")).cast("int")
    ratio = lambda i: (k - i) * ((1 - p) / p) / (n - k + i + 1)
    total = F.aggregate(
        F.sequence(F.lit(0), steps),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct((s["term"] * ratio(i)).alias("term"), (s["sum"] + s["term"]).alias("sum")),
        lambda s: s["sum"],
    )
    return F.when(k >= n * p, 1.0).otherwise(F.exp(log_term) * total)


def _score() -> Column:
    """A text's highest measure among those above their rules' lowest cutoffs, else 0."""
    return F.greatest(*[F.when(F.col(rule) > least, F.col(rule)).otherwise(0) for rule, least in RULES.items()])


def risk_controlled_cutoffs(good: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff for each rule, from measures of good texts.

    ``good`` has stratum and one column per rule. All rules of a stratum share one
    cutoff on the texts' scores, so one test covers them together: the cutoff is the
    lowest value for which an exact binomial test shows that the rules reject under
    ``risk`` of the stratum's good texts. Tests share ``error`` over all strata, and
    strata proven down to the lowest cutoffs pass their part on (Holm), so with
    chance 1 - ``error`` no stratum loses more than ``risk`` of its good texts. Strata without enough labelled texts for such proof get no
    cutoffs and reject nothing; with four strata, 217 good texts can be enough.

    Values are whole numbers up to 1,000, so counts per value stay small.
    """
    counts = stored(good.groupBy("stratum", _score().alias("value")).count(), "values")
    texts, over = F.sum("count"), F.sum(F.when(F.col("value") > 0, F.col("count")).otherwise(0))
    chances = counts.groupBy("stratum").agg(texts.alias("texts"), over.alias("over")).select(
        binomial_tail(F.col("over"), F.col("texts"), risk).alias("p")).collect()
    left = len(chances)
    for (p,) in sorted(chances):
        if p > error / left:
            break
        left -= 1
    group = Window.partitionBy("stratum")
    above = F.sum("count").over(group.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1))
    tested = counts.select(
        "stratum", "value", F.coalesce(above, F.lit(0)).alias("rejected"), F.sum("count").over(group).alias("texts"))
    proven = binomial_tail(F.col("rejected"), F.col("texts"), risk) <= error / max(left, 1)
    lowest = tested.where(proven).groupBy("stratum").agg(F.min("value").alias("cutoff"))
    return lowest.select("stratum", *[F.greatest("cutoff", F.lit(least)).alias(rule) for rule, least in RULES.items()])


def _judged(measured: DataFrame, labels: DataFrame, measures: str, stratum: str, kept: str) -> DataFrame:
    """Stored rows with measures, and whether each passes the base rules and its stratum's cutoffs."""
    m = F.col(measures)
    good_ids = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    good = (
        measured.where(~base_failed(m)).select("doc_id", F.col(stratum).alias("stratum"), *[v.alias(k) for k, v in _rule_values(m).items()])
        .join(good_ids, "doc_id", "left_semi").drop("doc_id")
    )
    cutoffs = small_side(stored(risk_controlled_cutoffs(good), "cutoffs")).select(
        F.struct("*").alias("limits_of"))
    passes = ~base_failed(m)
    for rule, value in _rule_values(m).items():
        passes &= F.coalesce(value <= F.col(f"limits_of.{rule}"), F.lit(True))
    joined = measured.join(cutoffs, measured[stratum].eqNullSafe(F.col("limits_of.stratum")), "left")
    return joined.withColumn(kept, passes).drop("limits_of")


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text, lang).

    ``labels`` (doc_id, quality) marks good texts with 1; a document with
    differing labels doesn't count as good. The language is the stratum, NULL
    being one of its own. NULL texts count as empty and fail. Repeated rows each
    return their row. Without labels only the base rules reject. Other columns
    are ignored.
    """
    measured = stored(with_measures(docs.select("doc_id", "lang", "text"), "m").drop("text"), "measured")
    judged = _judged(measured, labels, "m", "lang", "kept")
    m = F.col("m")
    return judged.select(
        "doc_id", *[m[x].alias(x) for x in MEASURES], base_failed(m).alias("base_failed"), "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns."""
    measures, kept = spare_names(docs, "measures", "kept")
    measured = stored(with_measures(docs, measures), "measured")
    return _judged(measured, labels, measures, "lang", kept).where(F.col(kept)).select(*docs.columns)
