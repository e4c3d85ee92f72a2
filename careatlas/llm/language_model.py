"""Scores of texts under word frequencies and under a self-attention model, both learnt from the corpus."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm import attention
from careatlas.llm.common import BLANK_CHARS, stored, whole_text
from careatlas.llm.subwords import MAX_WORDS, chunks_of, word_encoder

END = ""                   # the token after a text's last word; no word is empty
COMMON_SHARE = 1e-6        # words and subword pairs with a higher share travel with the tasks: at most a million
SHARD_WINDOWS = 100_000    # windows that one task trains on
LOT = 64                   # windows of a text that are stored and dealt together
ROUNDS = 2
PRIOR = 5                  # weight of general shares against counts after a given subword
PIECE = np.dtype([("rank", np.uint32), ("log", np.float32), ("rare", np.bool_), ("first", np.bool_), ("word", np.float64)])
_TO_SPACE = bytes.maketrans(BLANK_CHARS.encode(), b" " * len(BLANK_CHARS))


def tokens_of(text: str) -> list[str]:
    """Words between ASCII white space, A-Z lower-cased, then END."""
    return [*filter(None, text.encode().lower().translate(_TO_SPACE).decode().split(" ")), END]


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: about a fifth, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def token_counts(texts: DataFrame) -> DataFrame:
    """(token, n) over all of ``texts`` (text), counted in each task before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(tokens_of(text))
                if len(found) > MAX_WORDS:
                    yield pd.DataFrame(found.items(), columns=["token", "n"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["token", "n"])

    return texts.mapInPandas(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where ``keys`` (sorted) lack it."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class SubwordTable:
    """Subword ids of tokens, numbered by frequency, with their classes and shares in them.

    Classes hold about equal shares of the corpus. Ids that ``starts`` a word and others that
    go on with one have different classes, so the model learns where words end. The share of
    an id in its class depends on the id before it in the word, as far as ``pairs`` (before,
    id, n) tells; there, the number after the last id stands for the edge of a word. If more
    pairs exist than are given, ``sum_up`` takes the sums over all, and ``gains`` tells what
    the others add to the log shares. ``word_logs`` may hold a number for each common token.
    """

    def __init__(self, tokenizer: str, counts: np.ndarray, starts: np.ndarray, pairs: pd.DataFrame):
        self.tokenizer = tokenizer
        self.size = len(counts)
        order = np.argsort(-counts, kind="stable")
        self.rank = np.append(np.empty(self.size, np.int64), self.size)
        self.rank[order] = np.arange(self.size)
        share = (counts[order] + 0.5) / (counts + 0.5).sum()
        self.classes = np.empty(self.size, np.int64)
        starting = share[starts[order]].sum()
        first_classes = int(np.clip(round(starting * attention.CLASSES), 1, attention.CLASSES - 1))
        for some, begin, end in ((starts[order], 0, first_classes), (~starts[order], first_classes, attention.CLASSES)):
            middle = np.cumsum(share[some]) - share[some] / 2
            self.classes[some] = begin + np.minimum(middle / share[some].sum() * (end - begin), end - begin - 1).astype(np.int64)
        class_share = np.bincount(self.classes, share, attention.CLASSES)
        self.share = share / np.maximum(class_share, 1e-12)[self.classes]
        self.counts, self.class_share = counts[order], class_share
        before, after = (self.rank[pairs[c].to_numpy(np.int64)] for c in ("before", "id"))
        n = pairs["n"].to_numpy(np.float64)
        self.sum_up(before, self.next_classes(after), n)
        self.all_pairs = True
        inside = (before < self.size) & (after < self.size)
        keys, n = (before * self.size + after)[inside], n[inside]
        self.pairs, self.pair_counts = np.sort(keys), n[np.argsort(keys)]
        self.known: dict[str, bytes] = {}
        self.word_logs: Mapping[str, float] = {}

    def next_classes(self, after: np.ndarray) -> np.ndarray:
        """The class of each rank; the number after the last class for the edge of a word."""
        return np.append(self.classes, attention.CLASSES)[after]

    def sum_up(self, before: np.ndarray, classes: np.ndarray, n: np.ndarray) -> None:
        """Take how often each of ``classes`` follows the rank before it."""
        self.log_next = self._log_next(before, classes, n)
        inside = (before < self.size) & (classes < attention.CLASSES)
        self.groups, group = np.unique((before * attention.CLASSES + classes)[inside], return_inverse=True)
        self.group_counts = np.bincount(group, n[inside], len(self.groups))

    def _log_next(self, before: np.ndarray, classes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log share of each class after each input of the attention model."""
        row = np.where(before == self.size, attention.BEGIN, np.minimum(before, attention.INPUTS - 1))
        size, ends = (attention.INPUTS + 1, attention.CLASSES), classes == attention.CLASSES
        seen = np.zeros(size)
        np.add.at(seen, (row[~ends], classes[~ends]), n[~ends])
        ended = np.bincount(row[ends], n[ends], size[0])
        total = np.bincount(np.minimum(np.arange(self.size), attention.INPUTS - 1), self.counts, size[0])
        others = np.maximum(total - ended - seen.sum(axis=1), 0) + PRIOR
        first = seen[attention.BEGIN] + PRIOR * self.class_share
        expected = seen + np.outer(ended, first / first.sum()) + np.outer(others, self.class_share) + 1e-6
        return np.log(expected / expected.sum(axis=1, keepdims=True)).astype(np.float32)

    def gains(self, after: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What ``n`` sightings of a pair add to the log share that its last rank has without any."""
        return np.log1p(n / (PRIOR * self.share[after]))

    def shares(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The share of each id in its class, after the id before it in the same word."""
        pair = _looked_up(self.pairs, self.pair_counts, before * self.size + ids)
        group = _looked_up(self.groups, self.group_counts, before * attention.CLASSES + self.classes[ids])
        return (pair + PRIOR * self.share[ids]) / (group + PRIOR)

    def _learn(self, tokens: list[str]) -> None:
        found = subword_ids(self.tokenizer, tokens, self.size - 1)
        ends = np.cumsum([len(i) // 4 for i in found])
        ranks = self.rank[np.frombuffer(b"".join(found), np.uint32)]
        shares = self.shares(np.append(0, ranks[:-1]), ranks)
        first = np.append(0, ends[:-1])
        shares[first] = self.share[ranks[first]]
        pieces = np.empty(len(ranks), PIECE)
        pieces["rank"], pieces["log"], pieces["rare"], pieces["first"], pieces["word"] = ranks, np.log(shares), False, False, 0
        pieces["first"][first] = True
        pieces["word"][first] = [self.word_logs.get(t, math.nan) for t in tokens]
        if not self.all_pairs:
            pieces["rare"][1:] = _looked_up(self.pairs, self.pair_counts, ranks[:-1] * self.size + ranks[1:]) == 0
            pieces["rare"][first] = False
        data, ends = pieces.tobytes(), (PIECE.itemsize * ends).tolist()
        self.known.update((t, data[a:b]) for t, a, b in zip(tokens, [0, *ends], ends))

    def look_up(self, texts: Sequence[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """A PIECE for each subword of all texts, joined, and how many each text has.

        The first of a token has its number in ``word_logs``, NaN without one; others have 0.
        """
        if len(self.known) > MAX_WORDS:
            self.known = {}
        new = list(set().union(*texts).difference(self.known))
        if new:
            self._learn(new)
        joined = [b"".join(map(self.known.__getitem__, t)) for t in texts]
        return np.frombuffer(b"".join(joined), PIECE), np.array([len(j) // PIECE.itemsize for j in joined])

    def pieces(self, texts: Sequence[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All texts' numbered ids, joined, the log share of each in its class, how many each text has, and
        which ids make a pair with the one before that this table lacks."""
        found, sizes = self.look_up(texts)
        return found["rank"].astype(np.int64), found["log"].astype(np.float64), sizes, found["rare"]


def subword_ids(tokenizer: str, tokens: Sequence[str], end_id: int) -> list[bytes]:
    """Unsigned 32-bit ids of each token as it stands after a space; END is ``end_id``."""
    found = word_encoder(tokenizer).encode_parts([f" {t}" for t in tokens])
    return [ids if t else end_id.to_bytes(4, "little") for t, ids in zip(tokens, found)]


def subword_table(counts: DataFrame, tokenizer: str, common_share: float = COMMON_SHARE) -> tuple[SubwordTable, DataFrame]:
    """From the token counts (token, n): the table, and (pair, gain) of the pairs that it lacks.

    To the driver come one row per subword, the pairs of neighbours in words with more than
    ``common_share`` of all pairs, and sums over all pairs per subword and class after it. None
    of these grows with the corpus without bound.
    """
    encoder = word_encoder(tokenizer)
    size = encoder.tokenizer.get_vocab_size()
    space = encoder.letters[0x20]
    starts = np.array([encoder.tokenizer.id_to_token(i).startswith(space) for i in range(size)] + [True])
    edge = size + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mark = edge.to_bytes(4, "little")
        for batch in batches:
            ids = [mark + i for i in subword_ids(tokenizer, list(batch["token"]), size)]
            times = np.repeat(batch["n"].to_numpy(), [len(i) // 4 for i in ids])
            joined = np.frombuffer(b"".join(ids) + mark, np.uint32).astype(np.int64)
            keys, place = np.unique(joined[:-1] * (edge + 1) + joined[1:], return_inverse=True)
            n = np.zeros(len(keys), np.int64)
            np.add.at(n, place, times)
            yield pd.DataFrame({"before": keys // (edge + 1), "id": keys % (edge + 1), "n": n})

    pairs = stored(counts.mapInPandas(count, "before long, id long, n long").groupBy("before", "id").agg(F.sum("n").alias("n")), "pairs")
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = pairs.where(F.col("id") != edge).groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    is_common = F.col("n") > total * common_share
    table = SubwordTable(
        tokenizer, np.bincount(rows["id"].astype(int), rows["n"].astype(float), edge), starts, pairs.where(is_common).toPandas())

    def by_class(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            before, after = (table.rank[batch[c].to_numpy()] for c in ("before", "id"))
            yield pd.DataFrame({"before": before, "next": table.next_classes(after), "n": batch["n"]})

    def gains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            before, after = (table.rank[batch[c].to_numpy()] for c in ("before", "id"))
            yield pd.DataFrame({"pair": before * table.size + after, "gain": table.gains(after, batch["n"].to_numpy())})

    if total * common_share >= 1:  # else every pair is common
        sums = pairs.mapInPandas(by_class, "before long, next long, n long").groupBy("before", "next").agg(F.sum("n").alias("n")).toPandas()
        table.sum_up(*(sums[c].to_numpy() for c in ("before", "next", "n")))
        table.all_pairs = False
    rare = pairs.where(~is_common & (F.col("before") != edge) & (F.col("id") != edge))
    return table, rare.mapInPandas(gains, "pair long, gain double")


def text_windows(table: SubwordTable, ranks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and classes of the attention model's windows over joined texts, and how many each text has.

    The class of places beyond a text's end is CLASSES.
    """
    inputs, _, scored = attention.windows(ranks, sizes)
    classes = np.where(scored >= 0, table.classes[ranks[scored]], attention.CLASSES)
    return inputs.astype(np.uint16), classes.astype(np.uint8), -(-sizes // attention.SCORED)


def lacking_pairs(table: SubwordTable, ranks: np.ndarray, sizes: np.ndarray, rare: np.ndarray) -> list[np.ndarray]:
    """The pairs of each text whose gains the table lacks."""
    places = np.flatnonzero(rare)
    return np.split(ranks[places - 1] * table.size + ranks[places], np.searchsorted(places, np.cumsum(sizes)[:-1]))


def training_windows(texts: DataFrame, table: SubwordTable, word_logs: Broadcast | None = None) -> DataFrame:
    """The attention model's windows over the whole of each of ``texts`` (doc_id, text), in lots.

    Returns row (a number for each text), doc_id as text, held_out, order (a hash), n (windows),
    inputs and classes. So that texts are looked up only once, the first lot of each also has what
    its scores need beside the windows: n_tokens, the sum common_logs over tokens in ``word_logs``,
    the other tokens (rare), the sum share_logs of subwords' log shares in their classes, and the
    pairs whose gains the table lacks. Other lots have zeros and empty lists there.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if word_logs:
            table.word_logs = word_logs.value
        for batch in batches:
            for _, part in batch.groupby("held_out"):
                done = 0
                for some in chunks_of(part["text"]):
                    yield lots_of(part.iloc[done : done + len(some)], [tokens_of(t) for t in some])
                    done += len(some)

    def lots_of(rows: pd.DataFrame, tokens: list[list[str]]) -> pd.DataFrame:
        found, sizes = table.look_up(tokens)
        ranks, word_logs, ends = found["rank"].astype(np.int64), found["word"].copy(), np.cumsum(sizes)
        inputs, classes, counts = text_windows(table, ranks, sizes)
        unknown = np.flatnonzero(np.isnan(word_logs))
        word_logs[unknown] = 0
        joined = [*chain.from_iterable(tokens)]
        rare = [joined[i] for i in (np.cumsum(found["first"])[unknown] - 1).tolist()]
        rare_ends = np.searchsorted(unknown, ends).tolist()
        lots = -(-counts // LOT)
        text, lead = np.repeat(np.arange(len(rows)), lots), np.cumsum(lots) - lots
        begin = (np.cumsum(counts) - counts)[text] + (np.arange(len(text)) - lead[text]) * LOT
        end = np.minimum(begin + LOT, np.cumsum(counts)[text])
        out = rows[["row", "doc_id", "held_out", "order"]].iloc[text].reset_index(drop=True)
        out["n"] = end - begin
        for name, part in (("windows", inputs), ("inputs", inputs[:, attention.CONTEXT :]), ("classes", classes)):
            data, width = part.tobytes(), part.itemsize * part.shape[1]
            out[name] = [data[a:b] for a, b in zip((begin * width).tolist(), (end * width).tolist())]
        out["inputs"] = [i.tobytes() + rest for i, rest in zip(inputs[begin, : attention.CONTEXT], out["inputs"])]
        for name, values, empty in (
            ("n_tokens", [len(t) for t in tokens], 0),
            ("common_logs", np.add.reduceat(word_logs, ends - sizes), 0.0),
            ("rare", [rare[a:b] for a, b in zip([0, *rare_ends], rare_ends)], []),
            ("share_logs", np.add.reduceat(found["log"].astype(np.float64), ends - sizes), 0.0),
            ("pairs", lacking_pairs(table, ranks, sizes, found["rare"]), []),
        ):
            column = [empty] * len(text)
            for i, value in zip(lead.tolist(), values):
                column[i] = value
            out[name] = column
        return out

    # Ids travel as text: in a batch with a NULL among them, pandas would round large numbers.
    lots = texts.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), is_held_out(F.col("doc_id")).alias("held_out"),
        F.xxhash64("doc_id", "text").alias("order"), "text",
    ).mapInPandas(cut, "row long, doc_id string, held_out boolean, order long, n long, windows binary, inputs binary, classes binary, "
                       "n_tokens long, common_logs double, rare array<string>, share_logs double, pairs array<long>")
    return lots.withColumn("order", F.xxhash64("order", "windows", "classes")).drop("windows")


def windows_in(lots: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and classes of all windows in ``lots``, whose inputs leave out what a window shares with the one before."""
    n = lots["n"].to_numpy()
    begin = np.arange(n.sum()) * attention.SCORED + np.repeat(np.arange(len(n)), n) * attention.CONTEXT
    inputs = np.frombuffer(b"".join(lots["inputs"]), np.uint16)[begin[:, None] + np.arange(attention.SPAN)]
    return inputs, np.frombuffer(b"".join(lots["classes"]), np.uint8).reshape(-1, attention.SCORED)


def trained_weights(lots: DataFrame, table: SubwordTable) -> dict[str, np.ndarray]:
    """Train the attention model on all windows in ``lots``, a stored table.

    In each round, tasks train on shards of the windows from the same weights,
    and the results are averaged. The work grows with the corpus, a task's does not.
    """
    shards = max(1, -(-(lots.agg(F.sum("n")).first()[0] or 0) // (SHARD_WINDOWS * ROUNDS)))
    weights = attention.new_weights(table.log_next)

    def mean(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(n * np.frombuffer(w, np.float32) for w, n in zip(group["weights"], group["n"]))
        n = group["n"].sum()
        return pd.DataFrame({"shard": [group["shard"].iloc[0] // 32], "weights": [(total / n).astype(np.float32).tobytes()], "n": [n]})

    def fit_from(weights: dict[str, np.ndarray]):
        def fit(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["order", "inputs"])
            inputs, classes = windows_in(group)
            mixed = np.random.default_rng(0).permutation(len(inputs))  # a text's windows are alike
            fitted = attention.train_on(weights, inputs[mixed], classes[mixed])
            return pd.DataFrame({"shard": [group["shard"].iloc[0]], "weights": [attention.to_bytes(fitted)], "n": [len(inputs)]})

        return fit

    shape = "shard long, weights binary, n long"
    for turn in range(ROUNDS):
        mine = lots.select("order", "n", "inputs", "classes").where(F.pmod("order", F.lit(ROUNDS)) == turn).withColumn(
            "shard", F.pmod(F.xxhash64("order"), F.lit(shards)))
        found, left = mine.groupBy("shard").applyInPandas(fit_from(weights), shape), shards
        while left > 1:
            found = found.groupBy(F.floor(F.col("shard") / 32)).applyInPandas(mean, shape)
            left = -(-left // 32)
        for row in found.collect():  # one row; none without texts
            weights = attention.from_bytes(bytes(row.weights))
    return weights


def window_scores(model: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray, batch: int = 48) -> np.ndarray:
    """Natural log of the probability of the classes that each window scores.

    ``model`` has the attention model's scoring tables.
    """
    out = np.empty(len(inputs))
    for at in range(0, len(inputs), batch):
        some = slice(at, at + batch)
        found = attention.class_log_probs(
            model, inputs[some], attention.real_inputs(inputs[some]), np.minimum(classes[some], attention.CLASSES - 1))
        out[some] = np.where(classes[some] < attention.CLASSES, found, 0).sum(axis=1, dtype=np.float64)
    return out


def text_scores(table: SubwordTable, model: dict[str, np.ndarray], texts: Sequence[list[str]], batch: int = 48) -> tuple[np.ndarray, list[np.ndarray]]:
    """log10 of the probability of each text's tokens, and the pairs whose gains it lacks."""
    ranks, logs, sizes, rare = table.pieces(texts)
    inputs, classes, counts = text_windows(table, ranks, sizes)
    found = np.add.reduceat(window_scores(model, inputs, classes, batch), np.cumsum(counts) - counts)
    return (np.add.reduceat(logs, np.cumsum(sizes) - sizes) + found) / math.log(10), lacking_pairs(table, ranks, sizes, rare)


def lot_scores(lots: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """(row, gain): what the classes in each of ``lots`` add to the log10 probability of its text."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4 * LOT):
                some = batch.iloc[at : at + 4 * LOT]
                first = (np.cumsum(some["n"]) - some["n"]).to_numpy()
                yield pd.DataFrame({"row": some["row"], "gain": np.add.reduceat(window_scores(model, *windows_in(some)), first) / math.log(10)})

    return lots.select("row", "n", "inputs", "classes").mapInPandas(score, "row long, gain double")


def language_model_scores(docs: DataFrame, tokenizer: str, common_share: float = COMMON_SHARE) -> DataFrame:
    """Both models' log10 probabilities of every row of ``docs`` (doc_id, text).

    The models learn from all documents that aren't held out. base_score adds up
    log10((c + 0.5) / (N + 0.5 (V + 1))) over a text's tokens, c being the token's
    count, N that of all tokens and V that of distinct ones. Counts of common tokens and subword
    pairs, with over ``common_share`` of all, travel with the tasks; the rest are joined. score is that of the attention model over
    subwords, each scored once in overlapping windows.

    Returns doc_id, held_out, n_tokens, n_known (c > 0), train_tokens (N),
    base_score and score. NULL and empty texts have one token, their end.
    Documents without id train. Repeated rows each return their row; without
    documents the result is empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    whole = docs.select("doc_id", whole_text().alias("text"))
    train = whole.where(~is_held_out(F.col("doc_id")))
    counts = stored(token_counts(train.select("text")), "tokens")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = spark.sparkContext.broadcast({
        r.token: math.log10(r.n + 0.5) for r in counts.where(F.col("n") > total * common_share).toLocalIterator()
    } if total > 1 / common_share else {})
    table, rare_pairs = subword_table(counts, tokenizer, common_share)
    lots = stored(training_windows(whole, table, common), "windows", "zstd")
    model = attention.scoring_tables(trained_weights(lots.where(~F.col("held_out")), table))
    scored = lots.where(F.col("n_tokens") > 0)  # one lot of each text
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left").select(
        "row", F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("rare_logs"), F.col("n").isNull().cast("long").alias("unknown"), F.lit(0.0).alias("gain"))
    rare = rare.union(stored(lot_scores(lots, model), "scores").select("row", F.lit(0.0), F.lit(0).cast("long"), "gain"))
    if not table.all_pairs:
        rare = rare.union(scored.select("row", F.explode("pairs").alias("pair")).join(rare_pairs, "pair").select(
            "row", F.lit(0.0), F.lit(0).cast("long"), F.col("gain") / math.log(10)))
    rare = rare.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("rare_logs", "unknown", "gain")])
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_logs") + F.coalesce("rare_logs", zero) - F.col("n_tokens") * math.log10(total + 0.5 * (distinct + 1))).alias("base_score"),
        (F.col("share_logs") / math.log(10) + F.col("gain")).alias("score"),
    )
