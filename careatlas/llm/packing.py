"""Packing documents into training sequences of equal length and balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.common import whole_text
from careatlas.llm.subwords import word_encoder

PIECES = (
    "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, cost double"
)


def assign(lengths: np.ndarray, capacity: int, attention: float) -> list[tuple[int, int, int, int]]:
    """Pieces (item, start in it, length, sequence) that put all items into sequences.

    Items go in descending order, each whole to the sequence of lowest cost that has
    room. A piece of n tokens costs n + attention * n * n. There are only as many sequences as the
    tokens need, so the few items that fit nowhere are cut to fill the gaps.
    """
    sequences = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(sequences, capacity), np.zeros(sequences)
    pieces, unplaced = [], []
    for item in np.argsort(-lengths, kind="stable"):
        n = int(lengths[item])
        open_cost = np.where(room >= n, cost, np.inf)
        at = int(open_cost.argmin())
        if open_cost[at] == np.inf:
            unplaced.append((item, n))
            continue
        pieces.append((int(item), 0, n, at))
        room[at] -= n
        cost[at] += n + attention * n * n
    gaps = iter(np.flatnonzero(room)[np.argsort(cost[room > 0], kind="stable")])
    at = next(gaps, None)
    for item, n in unplaced:
        start = 0
        while start < n:
            if room[at] == 0:
                at = next(gaps)
            part = int(min(n - start, room[at]))
            pieces.append((int(item), start, part, int(at)))
            room[at] -= part
            start += part
    return pieces


def packed(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0,
           attention: float = 1 / 1024, window: int = 4096) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) in one piece of a sequence of at most ``capacity`` tokens.

    A document is its subword ids and ``end_id``. It is cut into full sequences and a
    rest; ``window`` rests at a time are packed by ``assign``, so a task holds few
    texts, nothing is shuffled, and at most one sequence's worth of padding
    comes with each window.

    Returns per piece doc_id, start (tokens of the document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id, offset in the sequence, and cost. NULL and empty texts are one
    ``end_id``. Repeated rows are packed each by themselves; other columns are
    ignored.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, rests = word_encoder(tokenizer), []
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"])):
                ids += end
                tokens = len(ids) // 4
                full = tokens // capacity * capacity
                for start in range(0, full, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, capacity, crc32(piece), tokens, sequence, 0))
                    sequence += 1
                if full < tokens:
                    rests.append((doc_id, full, ids[4 * full :], tokens))
                if len(rests) == window:
                    more, sequence = packed_rests(rests, sequence)
                    rows += more
                    rests = []
            yield frame(rows)
        if rests:
            yield frame(packed_rests(rests, sequence)[0])

    def packed_rests(rests: list, sequence: int) -> tuple[list, int]:
        lengths = np.array([len(ids) // 4 for _, _, ids, _ in rests])
        filled: dict[int, int] = {}
        rows = []
        for item, start, n, at in assign(lengths, capacity, attention):
            doc_id, before, ids, tokens = rests[item]
            offset = filled.get(at, 0)
            filled[at] = offset + n
            rows.append((doc_id, before + start, n, crc32(ids[4 * start : 4 * (start + n)]), tokens, sequence + at, offset))
        return rows, sequence + len(filled)

    def frame(rows: list) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        out["cost"] = out["length"] + attention * out["length"].astype(float) ** 2
        return out

    # Ids travel as text: in a batch with a NULL among them, pandas would round large numbers.
    kind = docs.schema["doc_id"].dataType
    pieces = docs.select(F.col("doc_id").cast("string"), whole_text().alias("text")).mapInPandas(pack, PIECES)
    return pieces.withColumn("doc_id", F.col("doc_id").cast(kind))
