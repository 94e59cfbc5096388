"""Exact, fast token ids and counts for tokenizer JSON files.

Distinct pieces of text are encoded once per process by array merging; texts
in other scripts, and strings that may be special tokens, go to the tokenizers
library.  Results equal the library's for every text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import regex

from saldo.llm import pretokens as pre
from saldo.llm.pair_merges import PairMerger


class PieceEncoder:
    """Encodes the distinct pieces of texts and remembers a bounded number."""

    #: Words of lower-casing vocabularies: white space is dropped, digits stand alone.
    _WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str, max_pieces: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.merger = PairMerger(path)
        self.lower_cased = self.library.normalizer is not None
        self.max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes = self.starts = np.empty(0, np.int64)
        self.flat = np.empty(0, np.int32)

    def _words(self, piece: str) -> list[str]:
        if not self.lower_cased:
            return pre.pretokens(piece)
        word = piece[1:].lower()
        return [word] if word.isalpha() and piece[0] == " " else self._WORDS.findall(piece.lower())

    def encode(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all keys' pieces, one after another, and their number for each key."""
        texts = [pre.piece_of(k) for k in keys]
        words: list[list[str]] = []
        other = []
        for i, text in enumerate(texts):
            plain = "<|" not in text and pre.is_plain(text)
            words.append(self._words(text) if plain else [])
            if not plain:
                other.append(i)
        distinct: dict[str, int] = {}
        codes = np.array([distinct.setdefault(w, len(distinct)) for ws in words for w in ws], np.int64)
        flat, sizes = self.merger.encode([w.encode() for w in distinct])
        ids = flat[pre.gather((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
        owner = np.repeat(np.arange(len(keys)), np.fromiter(map(len, words), np.int64, len(words)))
        counts = np.bincount(owner, sizes[codes], len(keys)).astype(np.int64)
        if other:
            found = self.library.encode_batch([texts[i] for i in other], add_special_tokens=False)
            at = np.repeat((np.cumsum(counts) - counts)[other], [len(e.ids) for e in found])
            ids = np.insert(ids, at, [t for e in found for t in e.ids])
            counts[other] = [len(e.ids) for e in found]
        return ids, counts

    def _numbers(self, keys: list[str]) -> np.ndarray:
        """Where each key's ids are remembered; new keys are encoded first."""
        if len(self.known) > self.max_pieces:
            self._forget()
        new = [k for k in keys if k not in self.known]
        if new:
            ids, sizes = self.encode(new)
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.flat = np.concatenate([self.flat, ids])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text (null: empty)."""
        out = [np.empty(0, np.int64)]
        for part in pre.text_slices(texts):
            keys, codes, ends = pre.cut(part)
            numbers = self._numbers(keys)[codes]
            total = np.cumsum(self.sizes[numbers])[ends - 1]
            out.append(np.diff(total, prepend=0))
        return np.concatenate(out)

    def ids(self, texts: pa.Array):
        """For consecutive slices of the texts (null: empty): all token ids, one
        text after another, and where each text's ids end."""
        for part in pre.text_slices(texts):
            keys, codes, ends = pre.cut(part)
            numbers = self._numbers(keys)[codes]
            sizes = self.sizes[numbers]
            yield self.flat[pre.gather(self.starts[numbers], sizes)], np.cumsum(sizes)[ends - 1]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The process's encoder for a tokenizer file."""
    return PieceEncoder(path)
