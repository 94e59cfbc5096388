"""Cutting texts into pieces that byte-pair encoders treat independently.

Byte-level tokenizers first split a text into pre-tokens and encode each one
alone.  A single space or line break between visible characters always starts
a new pre-token, so texts can be cut there and every distinct piece handled
once, which is what makes whole corpora affordable.  Splitting and finding the
distinct pieces run inside Arrow.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: The split pattern published with byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Two neighbouring characters that some library may take for white space.
_SPACES = r"[\s\v\x{1c}-\x{1f}\x{85}\pZ\pC]{2}"
#: Latin text without control characters: all regex libraries agree on its classes.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-\xac\xae-ɏ]*")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_of(key: str) -> str:
    """The text that a key of ``cut`` stands for: most pieces begin with a space,
    which their keys leave out; ``\\n\\n`` marks pieces that are given as they are."""
    if key[:1] != "\n":
        return " " + key
    return key[2:] if key[1:2] == "\n" else key


def _keys_by_rule(text: str) -> list[str]:
    """Keys of a text with runs of white space, cut only where a single space
    stands between visible characters."""
    return [p[1:] if p[:1] == " " and p[1:2].strip() else "\n\n" + p for p in _CUT.split(text)]


def cut(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct piece keys of all ``texts`` (no nulls), the code of every piece
    in reading order, and where each text's pieces end."""
    hard = np.flatnonzero(pc.match_substring_regex(texts, _SPACES).to_numpy(zero_copy_only=False))
    marked = pc.binary_join_element_wise(
        pa.scalar("\n\n", texts.type), pc.replace_substring(texts, "\n", " \n"), pa.scalar("", texts.type)
    )
    lists = pc.split_pattern(marked, " ")
    flat, ends = lists.flatten(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    if len(hard):
        parts, sizes, at = [], np.diff(ends, prepend=0), 0
        for i in hard.tolist():
            keys = _keys_by_rule(texts[i].as_py())
            parts += [flat[at : int(ends[i] - sizes[i])], pa.array(keys, flat.type)]
            at, sizes[i] = int(ends[i]), len(keys)
        flat, ends = pa.concat_arrays([*parts, flat[at:]]), np.cumsum(sizes)
    coded = flat.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), ends


def is_plain(piece: str) -> bool:
    """True if the piece can be split here; other scripts go to the tokenizer
    library whole, whose Unicode tables then decide."""
    return _PLAIN.fullmatch(piece) is not None


def pretokens(piece: str) -> list[str]:
    """The pre-tokens of a plain piece, in order."""
    word = piece[1:]
    if word.isalpha() and piece[0] == " ":
        return [piece]
    return _SPLIT.findall(piece)


def text_slices(texts: pa.Array, max_bytes: int = 16_000_000) -> Iterator[pa.Array]:
    """Consecutive slices of about ``max_bytes`` of ``texts`` (null: empty), so
    that working memory doesn't depend on the batch size."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
        yield texts[start:end]
        start = end


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the ranges (start, size), one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
