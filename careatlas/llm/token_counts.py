"""Token counts of texts, looking up words that are one token and merging only the rest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.common import whole_text
from careatlas.llm.subwords import MAX_WORDS, chunks_of, spaced_parts

MARK = "▁"  # how pieces write a space


class TokenCounter:
    """Counts as the ``sentencepiece`` library gives them.

    The library puts a space before the text and merges neighbouring pieces into
    pieces of its vocabulary. If no piece has a space after another character,
    no merge crosses the start of a word, and words can be counted one by one.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.splits = not any(MARK in p.lstrip(MARK) for p in pieces)
        # Proof that a vocabulary word is one token: encode it alone.
        words = [p[1:] for p in pieces if len(p) > 1 and p[0] == MARK and p[1] != MARK]
        self.whole = {w: 1 for w, ids in zip(words, self._ids(words)) if len(ids) == 1}
        self.known = dict(self.whole)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def counts(self, texts: Sequence[str]) -> list[int]:
        if not self.splits:
            return [len(ids) for some in chunks_of(texts) for ids in self._ids(some)]
        out = []
        for some in chunks_of(texts):
            # The library reads MARK itself as a space, so texts with it aren't cut.
            cut = [[t] if MARK in t else spaced_parts(t) if t else [] for t in some]
            if len(self.known) > MAX_WORDS:
                self.known = dict(self.whole)
            new = list(set().union(*cut).difference(self.known))
            self.known.update(zip(new, map(len, self._ids(new))))
            get = self.known.__getitem__
            out += [sum(map(get, parts)) for parts in cut]
        return out


@cache
def token_counter(path: str) -> TokenCounter:
    """One counter for each worker process and model."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Size of every row of ``docs`` (doc_id, text) in bytes of UTF-8 and in tokens of ``model``.

    over_limit tells whether a text has more than ``limit`` tokens. Begin, end
    and special tokens are not added. NULL texts count as empty, with no tokens.
    Repeated rows each return their row; other columns are ignored.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(token_counter(model).counts(texts), index=texts.index, dtype="int64")

    counted = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
