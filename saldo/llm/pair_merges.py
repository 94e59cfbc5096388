"""Byte-pair merging of many words at once on ragged numpy arrays.

All words of a batch lie in one flat symbol array.  Each round finds every
word's lowest-ranked adjacent pair and merges all its occurrences in all words
together; words without a mergeable pair leave the array.  The number of
rounds is that of the slowest word, not the sum over words.
"""

from __future__ import annotations

import json

import numpy as np

_NEVER = np.int32(2**31 - 1)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: visible Latin-1 characters stand for themselves, the other
    bytes take the characters from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class PairMerger:
    """Merge table of a tokenizer file (``model.vocab`` and ``model.merges``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, ending = model["vocab"], model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + ending] for s in symbols], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._index(left << 32 | right)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _index(self, keys: np.ndarray) -> None:
        """Hash table from pair to rank with linear probing."""
        self.bits = max(4, int(len(keys)).bit_length() + 2)
        self.keys = np.full((1 << self.bits) + len(keys), -1, np.int64)
        self.ranks = np.full(len(self.keys), _NEVER, np.int32)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slot(keys).tolist())):
            while self.keys[slot] not in (-1, key):
                slot += 1
            if self.keys[slot] == -1:
                self.keys[slot], self.ranks[slot] = key, rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; a very large number where there is none."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        found = self.keys[slot]
        out = self.ranks[slot]
        todo = np.flatnonzero((found != keys) & (found != -1))
        while len(todo):
            slot[todo] += 1
            found = self.keys[slot[todo]]
            out[todo] = self.ranks[slot[todo]]
            todo = todo[(found != keys[todo]) & (found != -1)]
        return np.where(self.keys[slot] == keys, out, _NEVER)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all non-empty ``words``, one after another, and the
        number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        if not len(words):
            return np.empty(0, np.int32), lengths
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        ids[ends] = self.last[raw[ends]]
        last = np.zeros(len(ids), bool)
        last[ends] = True
        ranks = np.full(len(ids), _NEVER, np.int32)
        inside = np.flatnonzero(~last)
        ranks[inside] = self.rank(ids[inside], ids[inside + 1])
        word = np.arange(len(words))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(word):
            best = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            over = best == _NEVER
            if over.any():
                gone = np.repeat(over, lengths)
                done.append((word[over], lengths[over], ids[gone]))
                word, lengths, best = word[~over], lengths[~over], best[~over]
                ids, ranks, last = ids[~gone], ranks[~gone], last[~gone]
                if not len(word):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, lengths))
            # In a run such as "aaaa" every second pair merges, from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            last[at] = last[at + 1]
            owner = np.searchsorted(np.cumsum(lengths), at, side="right")
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, ranks, last = ids[keep], ranks[keep], last[keep]
            lengths = lengths - np.bincount(owner, minlength=len(word))
            at = at - np.arange(len(at))
            ranks[at] = _NEVER
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[~last[changed]]
            ranks[changed] = self.rank(ids[changed], ids[changed + 1])
        order = np.concatenate([d[0] for d in done])
        counts = np.empty(len(words), np.int64)
        counts[order] = np.concatenate([d[1] for d in done])
        flat = np.concatenate([d[2] for d in done])
        if len(done) > 1:  # back into the order of the words
            size = counts[order]
            to = np.repeat((np.cumsum(counts) - counts)[order] - (np.cumsum(size) - size), size) + np.arange(len(flat))
            out = np.empty_like(flat)
            out[to] = flat
            flat = out
        return flat, counts
