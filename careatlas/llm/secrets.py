"""Secrets in texts: labelled values, access ids and long hex strings, and weaker parts that confirm each other."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.common import whole_text

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Weak parts: common in harmless texts, and so reported only beside their complements.
ACCOUNT = r"""(?i)(?:access_?key_?id|client_?id|account|username|login)["']?\x20*[:=]\x20*["']?[a-z0-9@._-]{3,}"""
# Mixed letters and digits; where slashes make it look like a path, more of both.
OPAQUE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])"
    r"(?:(?=[A-Za-z0-9+_-]{32})|(?=(?:[a-z0-9+/_-]*[A-Z]){5})(?=(?:[A-Za-z+/_-]*[0-9]){3}))[A-Za-z0-9+/_-]{32,}"
)
ENDPOINT = r"""(?i)(?:https?|s3|ftp|jdbc|postgres|mysql|mongodb)[:a-z]*://[^\s"'<>]+"""

KINDS = ("assign", "access", "hex", "account", "opaque", "endpoint")
SCOPE = 200       # at most so many characters lie between parts that belong together


def running_sums(values: Column, block: int = 256) -> Column:
    """Sums of an array up to and with each place, in blocks so that long arrays stay cheap."""
    add = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    sums = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int")), lambda b: add(F.slice(values, b * block + 1, block)))
    before = lambda b: add(F.slice(sums, F.lit(1), b))
    return F.transform(values, lambda _, i: before(F.floor(i / block).cast("int")) + add(
        F.slice(values, F.floor(i / block).cast("int") * block + 1, i % block + 1)))


def spans(text: Column, pattern: str, kind: str, value_group: int = 0, least: int = 0) -> Column:
    """All matches of ``pattern`` as (start, rank, end), in code points, end exclusive.

    The texts between matches give the places. Matches whose ``value_group`` is
    shorter than ``least`` are left out.
    """
    rank = KINDS.index(kind)
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    lengths = F.zip_with(between, found, lambda a, b: F.length(a) + F.length(b))
    sized = F.arrays_zip(running_sums(lengths).alias("end"), found.alias("all"), values.alias("value"))
    kept = F.filter(sized, lambda m: F.length(m["value"]) >= least)
    return F.when(text.rlike(pattern), F.transform(kept, lambda m: F.struct(
        (m["end"] - F.length(m["all"])).alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))).otherwise(none)


def _last(kind: str, fits: Callable[[Column], Column]) -> Column:
    """The last part in the column ``kind`` that ``fits``, else NULL, by binary search.

    Parts of one kind are sorted and do not overlap; all that fit come before all others.
    """
    steps = F.filter(F.array(*[F.lit(1 << b) for b in range(30, -1, -1)]), lambda s: s <= F.size(kind))
    return F.get(kind, F.aggregate(steps, F.lit(0), lambda n, s: F.when(fits(F.get(kind, n + s - 1)), n + s).otherwise(n)) - 1)


def _any(found: list[Column]) -> Column:
    return reduce(Column.__or__, [F.coalesce(f, F.lit(False)) for f in found])


def _overlaps(part: Column, *kinds: str) -> Column:
    """Whether a part in the columns ``kinds`` has text in common with ``part``."""
    return _any([_last(kind, lambda p: p["start"] < part["end"])["end"] > part["start"] for kind in kinds])


def _near(part: Column, *kinds: str) -> Column:
    """Whether a part in the columns ``kinds`` lies before or after ``part``, with at most SCOPE characters between.

    A part that shares text with ``part`` doesn't count: nothing confirms itself.
    """
    return _any([near for kind in kinds for near in (
        _last(kind, lambda p: p["end"] <= part["start"])["end"] >= part["start"] - SCOPE,
        _last(kind, lambda p: p["start"] <= part["end"] + SCOPE)["start"] >= part["end"],
    )])


def _listed(parts: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(parts, lambda p: F.concat_ws(
        ":", F.get(names, p["rank"]), p["start"], p["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """The secrets in every row of ``docs`` (doc_id, text).

    Labelled values, access ids and long hex strings always count. Account
    names, opaque strings and endpoints count only within SCOPE characters of
    their complements: an opaque string beside an id, an account beside a
    secret, an endpoint beside both. An opaque string that is part of another span isn't reported again.

    Returns doc_id, the counts n_assign, n_access and n_hex, base_sha256 (of the
    listed strong spans) and spans: ``kind:start:end``, comma-joined by start
    and kind. NULL texts count as empty, with zero counts and no spans. Repeated
    rows each return their row; other columns are ignored. All work on a text
    stays inside its row, so nothing is shuffled.
    """
    body = F.col("body")
    strong = F.concat(spans(body, ASSIGN, "assign", 2, 6), spans(body, ACCESS, "access"), spans(body, HEX, "hex"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    ids = F.exists("strong", lambda p: p["rank"] == KINDS.index("access")) | (F.size("account") > 0)
    weak = lambda pattern, kind: F.when(ids, spans(body, pattern, kind)).otherwise(none).alias(kind)
    of_kind = lambda kind: F.filter("strong", lambda p: p["rank"] == KINDS.index(kind)).alias(kind)
    ids_of, keys_of = ("access", "account"), ("assign", "hex", "opaque")
    confirmed = F.concat(
        "strong",
        F.filter("account", lambda p: _near(p, *keys_of)),
        F.filter("opaque", lambda p: _near(p, *ids_of)),
        F.filter("endpoint", lambda p: _near(p, *ids_of) & _near(p, *keys_of)),
    )
    return (
        docs.select("doc_id", whole_text().alias("body"))
        .select("doc_id", "body", F.sort_array(strong).alias("strong"), spans(body, ACCOUNT, "account").alias("account"))
        .select("doc_id", "strong", "account", weak(OPAQUE, "opaque"), weak(ENDPOINT, "endpoint"), *[of_kind(k) for k in KINDS[:3]])
        .withColumn("opaque", F.filter("opaque", lambda p: ~_overlaps(p, "account", *KINDS[:3])))
        .select(
            "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
            F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
            _listed(F.sort_array(confirmed)).alias("spans"),
        )
    )
