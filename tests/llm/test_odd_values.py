"""Values that once came back changed: large ids beside missing ones, written-out space marks, and parts that are no secrets."""

from __future__ import annotations

import os
import random

import pytest

from careatlas.llm import html_text, language_model, packing, secrets, subwords, token_counts

LARGE = 1152921504606846977


@pytest.fixture(scope="module")
def files():
    return {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")}


def test_large_ids_beside_a_missing_one(spark, files):
    rows = [(LARGE, "some text"), (None, "other text"), (LARGE - 1, "third text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    want = {LARGE, LARGE - 1, None}
    for result in (packing.packed(docs, files["byte_bpe_50k.json"]), language_model.language_model_scores(docs, files["byte_bpe_50k.json"])):
        assert dict(result.dtypes)["doc_id"] == "bigint"
        assert {r.doc_id for r in result.collect()} == want
    pages = docs.selectExpr("doc_id AS page_id", "'http://a.example/' AS url", "concat('<p>', text) AS html")
    assert {r.page_id: r.text for r in html_text.main_text(pages).collect()} == {i: t for i, t in rows}


def test_token_counts_equal_the_library_on_made_up_texts(spark, files):
    import sentencepiece

    rng = random.Random(6)
    texts = ["▁ ß", "a▁ b", "▁", " ▁▁ x"] + ["".join(rng.choices(" ▁aßé.,\n\t1漢", k=rng.randint(0, 9))) for _ in range(4000)]
    model = sentencepiece.SentencePieceProcessor(model_file=files["piece_bpe_32k.model"])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, files["piece_bpe_32k.model"]).collect()}
    assert got == {i: len(model.encode(t)) for i, t in enumerate(texts)}


def test_words_encoded_together_equal_the_library_on_made_up_texts(files):
    encoder = subwords.WordEncoder(files["byte_bpe_50k.json"])
    rng = random.Random(7)
    texts = ["", " ", "a  b", "a \n b ", "\0 a\0b", " à\xa0 à", "x <|endoftext|> y"] + [
        "".join(rng.choices("  aßéàŁTh.,\n\t\0\xa01漢%", k=rng.randint(0, 30))) for _ in range(4000)]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    calls, alone = [], encoder._merged
    encoder._merged = lambda words, together: calls.append((len(words), together)) or alone(words, together)
    assert [[*memoryview(ids).cast("I")] for ids in encoder.encode(texts)] == want
    assert any(n > together > 1 for n, together in calls)


def test_words_that_would_merge_go_alone(files):
    encoder = subwords.WordEncoder(files["byte_bpe_50k.json"])
    words = ["t", "he", "an", "d"]
    assert encoder._merged(words, 4) == encoder._merged(words, 1)


# All values are made up.
KEY = "qL7x9YqL7x9YqL7x9YqL7x9YqL7x9YqL7x9Yabc"


@pytest.mark.parametrize("text, kinds", [
    (f"client_id={KEY}", []),                                   # an id is not its own secret
    ("AKIA" + "Q7" * 15, ["access"]),                           # an access id is not also an opaque string
    ("login=bob http://a.example/x /usr/Lib/python3/site-packages/careatlas/operators/text", []),
    (f"login=bob {KEY}", ["account", "opaque"]),
    (f"{KEY} login=bob", ["opaque", "account"]),
    ("login=bob wJalrXUtnFEMI/K7MDENG/bPxRfiCYzzEXAMP13KEY", ["account", "opaque"]),
    (f"login=bob secret={KEY}", ["account", "assign"]),
])
def test_which_parts_are_secrets(spark, text, kinds):
    (row,) = secrets.secret_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [s.split(":")[0] for s in row.spans.split(",") if s] == kinds
