"""Subword ids of texts, encoding each distinct word only once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# A single space before a word always starts a new token, for byte-level BPE and for
# vocabularies that write spaces only at the start of pieces. So the parts between
# such spaces can be encoded one by one. Runs of spaces stay with what follows.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_OTHER_SPACE = re.compile(r" \s")
# Byte-level BPE also starts a new token between a letter or digit and one of ``.,`` or a
# line end, and after a single line end. New words are cut there too, as they repeat more often without them.
_INNER_CUT = re.compile(r"(?<=[^\W_])(?=[.,\n])|(?<=[.,])(?=[^\W_]|\n)|(?<=\S\n)(?=[^\W_])")
_LATIN = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
MAX_WORDS = 1_000_000


def byte_letters() -> dict[int, str]:
    """How byte-level BPE writes bytes: printable Latin-1 as itself, others from U+0100 on in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(0x100 + i) for i, b in enumerate(b for b in range(0x100) if b not in plain)}


def _is_uneven(text: str) -> bool:
    """Whether the text has other spaces than single ones between words."""
    return text.startswith(" ") or text.endswith(" ") or _OTHER_SPACE.search(text) is not None


def spaced_parts(text: str) -> list[str]:
    """The text cut at each single space before a word; those spaces are left out."""
    return _CUT.split(text) if _is_uneven(text) else text.split(" ")


def whole_parts(text: str) -> list[str]:
    """The same parts, with the spaces before them."""
    if "\0" in text or _is_uneven(text):
        first, *rest = _CUT.split(text)
        return [first, *map(" ".__add__, rest)]
    return text.replace(" ", "\0 ").split("\0")


def chunks_of(texts: Sequence[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters, so that word lists stay small."""
    some, n = [], 0
    for text in texts:
        some.append(text)
        n += len(text)
        if n >= chars:
            yield some
            some, n = [], 0
    if some:
        yield some


class WordEncoder:
    """Ids as the ``tokenizers`` library gives them without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.written = np.array([ord(self.letters.get(b, chr(b))) for b in range(0x100)], "<u2")
        self.widths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[str, bytes] = {}

    def _merged(self, words: list[str], together: int) -> list[bytes]:
        """The ids of words of Latin letters after at most one space: each is one unit, so merging it is all.

        So many words go ``together`` to the library. If a token then spans two of them, all go alone.
        """
        lots = "\n".join("".join(words[i : i + together]) for i in range(0, len(words), together))
        written = self.written[np.frombuffer(lots.encode(), np.uint8)].tobytes().decode("utf-16-le")
        ids, tokenize = array("I"), self.tokenizer.model.tokenize
        for lot in written.split(self.letters[0x0A]) if words else []:
            ids.extend([t.id for t in tokenize(lot)])
        token_ends = np.cumsum(self.widths[np.frombuffer(ids, np.uint32)])
        word_ends = np.cumsum([len(w.encode()) for w in words], dtype=np.int64)
        ends = np.searchsorted(token_ends, word_ends) + 1
        if together > 1 and (token_ends[ends - 1] != word_ends).any():
            return self._merged(words, 1)
        data, ends = ids.tobytes(), (4 * ends).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn_latin(self, words: Iterable[str]) -> list[str]:
        """Learn the words of Latin letters; returns the others."""
        spaced, bare, others, latin = [], [], [], _LATIN.fullmatch
        for w in words:
            (others if not latin(w) else spaced if w[0] == " " else bare).append(w)
        self.known.update(zip(spaced, self._merged(spaced, 8)))
        self.known.update(zip(bare, self._merged(bare, 1)))
        return others

    def _learn(self, words: set[str]) -> None:
        known = self.known
        cut = {w: _INNER_CUT.split(w) for w in self._learn_latin(words)}
        others = self._learn_latin(set().union(*cut.values()).difference(known))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, found))
        known.update((w, b"".join([known[p] for p in parts])) for w, parts in cut.items() if len(parts) > 1)

    def encode_parts(self, parts: Sequence[str]) -> list[bytes]:
        """The ids of each part; the only space that a part may have is its first character."""
        if len(self.known) > MAX_WORDS // 4:  # callers keep the ids that they need again
            self.known.clear()
        self._learn(set(parts).difference(self.known))
        return [*map(self.known.__getitem__, parts)]

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for some in chunks_of(texts):
            cut, found, new = [], [], set()
            for text in some:
                parts = whole_parts(text)
                ids = [*map(self.known.get, parts)]
                if None in ids:
                    new.update([w for w, i in zip(parts, ids) if i is None])
                cut.append(parts)
                found.append(ids)
            if len(self.known) + len(new) > MAX_WORDS:
                self.known.clear()
            self._learn(new)
            for parts, ids in zip(cut, found):
                if None in ids:
                    ids = [self.known[w] if i is None else i for w, i in zip(parts, ids)]
                yield b"".join(ids)


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and file."""
    return WordEncoder(path)
