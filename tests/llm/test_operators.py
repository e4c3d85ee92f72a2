"""The corpus operators against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import combinations
from math import comb
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from careatlas.llm import (
    attention, exact_dedup, html_text, language_model, mixing, packing, quality, secrets, simhash, token_counts, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, body string, fp string, size int"
BASE = " ".join(f"word{i}" for i in range(300))
# Made up for the tests: copies, near copies, blanks, NULLs, repeated rows, a long text and fake credentials.
TEXTS = [
    (1, BASE), (2, BASE.replace(" ", "\n ")), (3, BASE + " end"), (4, None), (5, ""), (6, " \t\n"), (7, "one two"),
    (7, "one two"), (None, "one  two"), (8, "é ½ ñandú, x.y\n\nZ  " * 40), (9, "a b c a b c d\nsame\nsame\n\nsame " * 3),
    (10, "password = 'hunter2hunter2' and secret=token: abcdefgh AKIA" + "Q7" * 9 + " 0123456789abcdef01234567"),
    (11, "key AKIA" + "Z" * 16 + " then qL7" + "x9Y" * 12 + " at https://host.example/x"), (12, BASE[:1500] * 40),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i == 3 else f"s{(i or 0) % 4}", 0, "clash", "clash", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def _words(text):
    return (text or "").encode().split()


def test_exact_duplicates(docs):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(norm(t), []).append(i)
    keep = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, keep[norm(t)], len(groups[norm(t)]), hashlib.sha256(norm(t).encode()).hexdigest()) for i, t in TEXTS)
    for digest in (F.md5, lambda c: F.lit("all collide")):
        got = exact_dedup.duplicate_groups(docs, digest).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in groups})
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(norm(r.text) for r in left.collect()) == sorted(groups)


def test_quality_measures(docs):
    def measures(text):
        text = text or ""
        w = _words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        return (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))

    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    got = quality.quality_verdicts(docs, labels).collect()
    assert Counter((r.doc_id, *(r[m] for m in quality.MEASURES)) for r in got) == Counter((i, *measures(t)) for i, t in TEXTS)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.kept == (not r.base_failed) for r in got)
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 10, 400, 3000) for k in (0, 1, 5, 20)]
    got = spark.createDataFrame([c for c in cases if c[0] < 0.02 * c[1]], "k long, n long").select(
        "k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for k, n, p in got:
        assert p == pytest.approx(sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_cutoffs_reject_junk_and_few_good_texts(spark):
    good = spark.range(4000).select(F.lit("en").alias("stratum"), (F.col("id") % 50).cast("int").alias("symbol_permille"),
                                    *[F.lit(1).alias(r) for r in quality.RULES if r != "symbol_permille"])
    cutoff = quality.risk_controlled_cutoffs(good).first()
    assert cutoff.symbol_permille == 49  # at 48 a fiftieth would go, more than a rule's share of the risk
    assert cutoff.repeat_permille == quality.RULES["repeat_permille"]
    assert quality.risk_controlled_cutoffs(good.limit(50)).count() == 0


def test_small_strata_get_cutoffs(spark):
    good = spark.range(1000).select((F.col("id") % 4).alias("stratum"), *[F.lit(1).alias(r) for r in quality.RULES])
    found = quality.risk_controlled_cutoffs(good).collect()
    assert {r.stratum: {k: r[k] for k in quality.RULES} for r in found} == {i: quality.RULES for i in range(4)}


def test_secret_spans(docs):
    kinds = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    want = {}
    for i, t in TEXTS:
        found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, g, n) in enumerate(kinds)
                 for m in re.finditer(p, t or "") if len(m[g]) >= n]
        want[i] = hashlib.sha256(",".join(x[2] for x in sorted(found)).encode()).hexdigest()
    got = {r.doc_id: r for r in secrets.secret_spans(docs).collect()}
    assert {i: r.base_sha256 for i, r in got.items()} == want
    assert (got[10].n_assign, got[10].n_access, got[10].n_hex) == (1, 1, 1)
    assert [s.split(":")[0] for s in got[11].spans.split(",")] == ["access", "opaque", "endpoint"]


def test_opaque_strings_alone_are_no_secrets(spark):
    # Made up: the same opaque string without an id beside it.
    rows = spark.createDataFrame([(1, "see qL7" + "x9Y" * 12 + " at https://host.example/x")], "doc_id long, text string")
    assert secrets.secret_spans(rows).first().spans == ""


def test_long_parts_belong_to_what_follows_them(spark):
    # Made-up credentials.
    opaque, url = "qL7" + "x9Y" * 100, "https://host.example/" + "x/" * 200
    texts = [f"{opaque} client_id=someone", f"client_id=someone {opaque}", f"{url} client_id=someone password=hunter2hunter2",
             f"{opaque}{' ' * 201}client_id=someone"]
    got = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kinds = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",")] for r in got}
    assert kinds == {0: ["opaque", "account"], 1: ["account", "opaque"], 2: ["endpoint", "account", "assign"], 3: [""]}


def test_running_sums_cross_blocks(spark):
    row = spark.range(1).select(secrets.running_sums(F.sequence(F.lit(1), F.lit(1000)), 7).alias("s")).first()
    assert row.s == list(np.cumsum(range(1, 1001)))


def test_mixture_meets_targets(docs):
    rows = mixing.mixture(docs).collect()
    assert len(rows) == len(TEXTS)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, free = {}, set(order)
    while True:  # cap, reshare, repeat
        rest = sum(sizes.values()) - sum(want.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            break
        want |= {s: 3 * sizes[s] for s in over}
        free -= over
    want |= share
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in order)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(_words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_target_just_below_a_whole_source_takes_it_all(spark):
    # The target of b is 999.6 of its 1,000 words.
    rows = spark.createDataFrame([(1, "w " * 1000, "a"), (2, "w " * 1000, "b")], "doc_id long, text string, source string")
    taken = {r.source: r.taken for r in mixing.mixture(rows, weights=(1000.4, 999.6)).collect()}
    assert taken == {"a": 1000, "b": 1000}


def test_packing_round_trip(docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = packing.packed(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text in {i: t for i, t in TEXTS if i is not None}.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for some in by_sequence.values():
        at = 0
        for p in sorted(some, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024


def test_items_that_fit_nowhere_fill_gaps():
    pieces = packing.assign(np.array([60, 60, 60, 20]), 100, 0.01)
    assert sum(n for _, _, n, _ in pieces) == 200
    assert all(sum(n for *_, n, at in pieces if at == s) == 100 for s in (0, 1))


def test_token_counts(docs, tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.token_counts(docs, path, limit=100).collect()
    assert Counter(map(tuple, got)) == Counter(
        (i, len((t or "").encode()), n := len(model.encode(t or "")), n > 100) for i, t in TEXTS)


def test_near_duplicate_components(spark, docs):
    rng = np.random.default_rng(0)
    near = [BASE.replace(f"word{i}", "other", 1) for i in rng.integers(0, 290, 30)]
    rows = [*TEXTS, *((100 + i, t) for i, t in enumerate(near))]
    got = simhash.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {int(r.fingerprint, 16) for r in got}
    root = {p: p for p in prints}
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 4 and root[a] != root[b]:
            root = {p: root[a] if r == root[b] else r for p, r in root.items()}
    first = {}
    for r in got:
        if r.doc_id is not None:
            group = root[int(r.fingerprint, 16)]
            first[group] = min(first.get(group, r.doc_id), r.doc_id)
    assert len(got) == len(rows)
    assert all(r.component_id == first[root[int(r.fingerprint, 16)]] for r in got)
    assert simhash.keep_one_of_each(docs).columns == docs.columns


def test_fingerprints_by_counting_bits(docs):
    """Each bit is set if more than half of the shingles' hashes have it."""
    for r in simhash.near_duplicate_components(docs).select("doc_id", "fingerprint").distinct().collect():
        options = []
        for text in [t for i, t in TEXTS if i == r.doc_id]:
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
            hashes = [xxhash.xxh64(x.encode(), seed=42).intdigest() for x in shingles]
            options.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        assert int(r.fingerprint, 16) in options and len(r.fingerprint) == 16


def test_one_row_of_each_component_stays_whatever_its_ids(spark):
    texts = [" ".join(f"{c}{i}" for i in range(200)) for c in "abcd"]
    # Made up: unlike texts without ids, and two with the same id, one of which has a copy.
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[3])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3])])


def test_crowded_blocks_lose_no_link(spark):
    # A chain in which each number differs from the next by four bits, and a distant one.
    chain = [sum(0xF << 4 * j for j in range(i)) for i in range(12)]
    rows = spark.createDataFrame([(x,) for x in [*chain, 0x7A5A5A5A5A5A5A5A]], "fp long")
    for crowd in (2, 4096):
        found = simhash.components(simhash.links(rows, crowd=crowd)).collect()
        assert {r.node for r in found} == set(chain[1:]) and {r.root for r in found} == {0}


def test_main_text_of_pages(spark):
    # Made-up pages; the last two have no article and share a notice with the first.
    notice = "All rights to these pages stay with their many owners for ever"
    pages = [
        (1, "http://a.example/1", f"<nav>Home</nav><article><h1>A &amp; B</h1><p>one<br> two<div class='ad'>buy</div></p><p>three</article><p>{notice}"),
        (2, "http://a.example/2", f"<body><ul class=menu><li>Home</ul><p>own words</p><p>{notice}</p>"),
        (3, "http://a.example/3", f"<!-- x --><p>other words<script>var a='<p>'</script><p>{notice}"),
        (4, None, None), (5, "x", "<article>cut &am"), (6, "x", ""),
    ]
    rows = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, text string")
    for shard_pages in (1000, 1):  # also with pages of a host in different shards
        got = {r.page_id: r.text for r in html_text.main_text(rows, shard_pages=shard_pages).collect()}
        assert got == {1: "A & B\none two\nthree", 2: "own words", 3: "other words", 4: "", 5: "cut &am", 6: ""}


@pytest.mark.parametrize("html, article", [
    ("<form><nav>Home</nav><article>one</article><div class=related><article>teaser</article></div></form>", ["one"]),
    ("<main><h1>title</h1><div class='has-sidebar'><article>one</article></div></main>", ["title", "one"]),
    ("<article><p class=notice>sign up<p>one</p><div><div class=ad>buy</div>two</div></article>", ["one", "two"]),
    ("<article><section><div class=ad>buy</section>one<ul><li class=share>x<li>two</ul></div>three</article>", ["one", "two", "three"]),
    ("<article>one<div class=comments><article>reply</article></div></article>", ["one"]),
    ("<head><meta a=b><body><article>one <span class=ad>buy</span> two</article>", ["one", "two"]),
])
def test_boilerplate_ends_with_what_holds_it(html, article):
    assert html_text.parse(html).article == article


def test_pages_with_the_same_or_no_id_keep_their_own_text(spark):
    # Made-up pages without articles.
    pages = [(None, "one text"), (None, "another text"), (1, "old text"), (1, "new text"), (2, "twice"), (2, "twice")]
    rows = spark.createDataFrame([(i, "http://a.example/", f"<p>{t}</p>") for i, t in pages], "page_id long, url string, html string")
    for shard_pages in (1000, 1):
        got = html_text.main_text(rows, shard_pages=shard_pages).collect()
        assert Counter((r.page_id, r.text) for r in got) == Counter(pages)


def test_url_rules_and_held_out_accuracy(spark):
    urls = [(1, "https://News.ORG/a"), (2, "http://x.example.org/es/1"), (3, "http://example.org/en/12?q"), (4, None),
            (5, "no host"), (6, "http://borg/x"), (7, "http://a.org"), (8, "http://a.org?x=/")]
    got = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(urls, "page_id long, url string"), ["org/"], ["example.org/es/", "example.org/en/1"]).collect()}
    assert [got[i].rule for i in range(1, 9)] == ["org/", "example.org/es/", "example.org/en/1", None, None, None, None, None]
    assert (got[1].host, got[1].path, got[3].verdict, got[4].host, got[8].path) == ("news.org", "/a", "block", "", "")
    # Made-up crawl: blocked URLs are long and full of digits.
    labelled = spark.range(2000).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("http://h"), F.col("id") % 97, F.lit(".net/p/"), F.sha2(F.col("id").cast("string"), 256)))
        .otherwise(F.concat(F.lit("http://h"), F.col("id") % 97, F.lit(".net/about/us"))).alias("url"), (F.col("id") % 3 == 0).alias("blocked"), "id"
    ).withColumns({"host": url_filter.host_of("url"), "path": url_filter.path_of("url")})
    model = url_filter.train(labelled.where("id < 1000"))
    test = labelled.where("id >= 1000").withColumnRenamed("blocked", "truth")
    assert model.blocked(test).where("blocked = truth").count() > 950


def test_urls_of_hosts_without_labels(spark):
    """Hosts are made up for the test: unwanted ones have hyphens in their names. None is in both parts."""
    urls = spark.range(3000).select("id", (F.col("id") % 4 == 0).alias("truth"), F.concat(
        F.lit("http://"), F.when(F.col("id") % 4 == 0, F.concat(F.lit("buy-"), F.col("id") % 7, F.lit("-now"))).otherwise(F.concat(F.lit("site"), F.col("id") % 50)),
        F.when(F.col("id") < 2000, "a").otherwise("b"), F.lit(".com/"),
        F.substring(F.sha2(F.col("id").cast("string"), 256), F.lit(1), F.col("id") % 37)).alias("url"))
    known = urls.where("id < 2000").select("url", F.when(F.col("id") % 10 != 1, F.col("truth")).alias("blocked"))
    pages = urls.where("id >= 2000").withColumnRenamed("id", "page_id")
    judged = url_filter.judge_urls(pages, [], [], known).join(pages, "page_id")
    assert judged.where((F.col("verdict") == "block") == F.col("truth")).count() == 1000


def test_url_rules_of_a_host_and_its_subdomains(spark):
    allow, block = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]
    hosts, paths = ["example.org", "m.example.org", "anexample.org", "org", "a.com", "a.net"], ["", "/", "/es/", "/es", "/en/1", "/en/17?x", "/en/2", "/fr/x", "/de/"]
    urls = [(i, f"http://{h}{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)]
    for r in url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), allow, block).collect():
        fitting = [x for x in allow + block if f".{r.host}".endswith("." + x.split("/", 1)[0]) and r.path.startswith("/" + x.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert r.rule == rule and (rule is None or r.verdict == ("block" if rule in block else "allow"))


def test_attention_gradients():
    rng = np.random.default_rng(1)
    w = attention.new_weights(np.zeros((attention.INPUTS + 1, attention.CLASSES), np.float32))
    w = {k: v.astype(np.float64) for k, v in w.items()}
    inputs, real, scored = attention.windows(rng.integers(0, 50, 70), np.array([50, 20]))
    assert sorted(scored[scored >= 0]) == list(range(70))
    classes = rng.integers(0, attention.CLASSES, scored.shape)
    loss = lambda: -attention.class_log_probs(attention.scoring_tables(w), inputs, real, classes)[scored >= 0].mean()
    for name, g in attention.gradients(w, inputs, real, classes, scored >= 0).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = w[name][at]
        w[name][at] = before + 1e-3
        up = loss()
        w[name][at] = before - 1e-3
        assert g[at] == pytest.approx((up - loss()) / 2e-3, rel=0.02)
        w[name][at] = before


def test_subword_shares_add_up_to_one():
    rng = np.random.default_rng(2)
    size = 300
    pairs = pd.DataFrame({"before": rng.integers(0, size + 1, 900), "id": rng.integers(150, size + 1, 900)}).drop_duplicates()
    pairs["n"] = rng.integers(1, 50, len(pairs))
    table = language_model.SubwordTable("", rng.integers(0, 99, size), np.arange(size) < 150, pairs)
    ids = np.arange(size)
    for before in (0, 7, 299):
        sums = np.bincount(table.classes, table.shares(np.full(size, before), ids), attention.CLASSES)
        assert np.allclose(sums[np.unique(table.classes)], 1)
    assert np.allclose(np.exp(table.log_next).sum(axis=1), 1, atol=1e-4)


def test_text_scores_token_by_token(tokenizers):
    """Every token on its own, with sums written out as loops."""
    rng = np.random.default_rng(3)
    pairs = pd.DataFrame({"before": rng.integers(0, 50_000, 500), "id": rng.integers(0, 50_000, 500), "n": 3})
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    size = language_model.word_encoder(path).tokenizer.get_vocab_size()
    table = language_model.SubwordTable(path, rng.integers(0, 99, size + 1).astype(float), rng.random(size + 1) < 0.5, pairs)
    w = {k: (v if k == "next" else rng.normal(0, 0.3, v.shape)) for k, v in attention.new_weights(table.log_next).items()}
    texts = [language_model.tokens_of(t) for t in ("", "One or two words", BASE[:700], "x" * 90)]
    got, _ = language_model.text_scores(table, attention.scoring_tables(w), texts, batch=3)
    for tokens, score in zip(texts, got):
        ranks, logs, _, _ = table.pieces([tokens])
        total = 0.0
        for i, (rank, log) in enumerate(zip(ranks, logs)):
            begin = max(-1, i // attention.SCORED * attention.SCORED - attention.CONTEXT - 1)
            inputs = [attention.BEGIN if p < 0 else min(ranks[p], attention.INPUTS - 1) for p in range(begin, i)]
            e = [w["embed"][x] for x in inputs]
            weights = [np.exp((e[-1] @ w["query"]) @ (x @ w["key"]) + w["distance"][len(e) - 1 - j]) for j, x in enumerate(e)]
            seen = sum(a * (x @ w["value"]) for a, x in zip(weights, e)) / sum(weights)
            logits = (e[-1] + seen @ w["mix"]) @ w["out"] + w["next"][inputs[-1]]
            total += log + logits[table.classes[rank]] - np.log(np.exp(logits).sum())
        assert score == pytest.approx(total / np.log(10), rel=1e-5)


def test_language_model_scores(spark, docs, tokenizers):
    got = language_model.language_model_scores(docs, os.path.join(tokenizers, "byte_bpe_50k.json")).collect()
    tokens = lambda t: [*(w.decode() for w in (t or "").encode().lower().split()), ""]
    held = lambda i: crc32(str("" if i is None else i).encode()) % 5 == 1
    c = Counter(w for i, t in TEXTS if not held(i) for w in tokens(t))
    n, v = sum(c.values()), len(c)
    want = sorted((i or 0, held(i), len(tokens(t)), sum(w in c for w in tokens(t)), n,
                   round(sum(np.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)), 6)) for i, t in TEXTS)
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_attention_trains_on_whole_texts(spark, tokenizers):
    texts = spark.createDataFrame([(1, BASE * 20), (2, "one two")], "doc_id long, text string")
    counts = language_model.token_counts(texts.select("text"))
    table, _ = language_model.subword_table(counts, os.path.join(tokenizers, "byte_bpe_50k.json"))
    lots = language_model.training_windows(texts, table).toPandas()
    classes = np.frombuffer(b"".join(lots["classes"]), np.uint8)
    _, _, sizes, _ = table.pieces([language_model.tokens_of(t) for t in (BASE * 20, "one two")])
    assert (classes < attention.CLASSES).sum() == sizes.sum()
    assert lots["n"].max() <= language_model.LOT


def test_texts_are_looked_up_once_for_training_and_scores(spark, tokenizers):
    """Windows stored for training give the same scores as the texts themselves."""
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = [BASE * 20, "", "one two", BASE]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table, _ = language_model.subword_table(language_model.token_counts(docs.select("text")), path)
    model = attention.scoring_tables(attention.new_weights(table.log_next))
    lots = language_model.training_windows(docs, table).persist()
    gains = {r.row: r.gain for r in language_model.lot_scores(lots, model).groupBy("row").agg(F.sum("gain").alias("gain")).collect()}
    first = lots.where("n_tokens > 0").collect()
    lots.unpersist()
    want, _ = language_model.text_scores(table, model, [language_model.tokens_of(t) for t in texts])
    got = {int(r.doc_id): r.share_logs / np.log(10) + gains[r.row] for r in first}
    assert [got[i] for i in range(len(texts))] == pytest.approx(want.tolist(), rel=1e-5)
    assert {int(r.doc_id): r.n_tokens for r in first} == {i: len(language_model.tokens_of(t)) for i, t in enumerate(texts)}


def test_rare_subword_pairs_count(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = [BASE, "zyxgrublet quorvixen " * 3, "the unseen wugglyfroth"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every, few = ({r.doc_id: r.score for r in language_model.language_model_scores(docs, path, share).collect()} for share in (1e-6, 0.02))
    assert few == pytest.approx(every, rel=1e-4)


def test_empty_tables(spark, docs, tokenizers):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    bpe, pieces = (os.path.join(tokenizers, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    for result in (
        exact_dedup.duplicate_groups(none), exact_dedup.drop_duplicates(none), quality.quality_verdicts(none, none.select("doc_id", F.lit(1).alias("quality"))),
        secrets.secret_spans(none), mixing.mixture(none), mixing.mixed_documents(none), packing.packed(none, bpe),
        token_counts.token_counts(none, pieces), simhash.near_duplicate_components(none), simhash.keep_one_of_each(none),
        html_text.main_text(pages), url_filter.judge_urls(pages, ["org/"], ["com/"]), language_model.language_model_scores(none, bpe),
    ):
        assert result.count() == 0
