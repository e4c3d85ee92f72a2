"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from careatlas.sources.store import default_store_root, list_children


def test_whole_pipeline(spark, scratch_dir):
    """Junk and copies go, every good document is packed whole, and only the result stays stored."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    good = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    near = [" ".join([*random.Random(2).choices(words, k=1200), end]) for end in ("one", "two")]  # one word of 1,201 differs
    texts = [*good, *near, good[1], good[2].replace(" ", "  "), "too short", "", None, "again and again " * 60]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 64), 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    stored = f"{default_store_root(spark)}/corpus"
    before = set(list_children(spark, stored))
    result = corpus_pipeline.run(spark, scratch_dir)
    assert len(set(list_children(spark, stored)) - before) == 1

    rows = result.collect()
    kept = {r.doc_id for r in rows}
    assert kept - {60, 61} == set(range(60)) and len(kept) == 61
    for i in kept:
        pieces = sorted({(r.start, r.length, r.doc_tokens) for r in rows if r.doc_id == i})
        assert sum(n for _, n, _ in pieces) == pieces[0][2]
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024
