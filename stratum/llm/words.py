"""Words of many texts at once, as arrays: where they lie in the UTF-8 bytes, and a 64-bit hash of each.

Texts are worked on as one run of bytes, so the cost per word is a few array steps instead
of a Python string.  Separators are ASCII, which never occurs inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SLICE = 1 << 19  # bytes of text worked on at once; the arrays over them take up to about a hundred times as much memory
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))


@dataclass
class Words:
    """Words of a slice of texts: ``row[i]`` is the text of word ``i``, ``first[r]:first[r + 1]`` the words of text ``r``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(n, base, dtype=U64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(BASE), run(pow(BASE, -1, 1 << 64))


@lru_cache(maxsize=8)
def _tables(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    keep = np.ones(256, dtype=bool)
    keep[list(separators)] = False
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=U64)
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return keep, codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finaliser of SplitMix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offsets of its texts; a null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def substring_hashes(data: np.ndarray, fold_case: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to the hashes of those substrings of ``data``."""
    codes = _tables(b"", fold_case)[1]
    power, inverse = _powers(max(SLICE, 1 << int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(codes[data] * power[: len(data)], out=total[1:])
    return lambda start, end: mix((total[end] - total[start]) * inverse[start])


def find_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True, apart: bytes = b"", longest: int | None = None
) -> Words:
    """Words of ``texts``: longest runs without a separator; ``fold_case`` hashes A-Z like a-z.

    A last byte that is one of ``apart`` and follows an ASCII letter is a word of its own.
    Runs of more than ``longest`` bytes are cut into words of that length.
    """
    data, at = text_buffers(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(at), np.int64), none.astype(U64))
    keep, _ = _tables(separators, fold_case)
    inside = keep[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(data))]  # a word never runs on into the next text
    opens[edge], closes[edge - 1] = inside[edge], inside[edge - 1]
    if apart:
        own = np.flatnonzero(np.isin(data, np.frombuffer(apart, np.uint8)) & closes & ~opens)
        own = own[(data[own - 1] | 0x20 >= 0x61) & (data[own - 1] | 0x20 <= 0x7A)]
        closes[own - 1] = opens[own] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if longest and len(start) and (end - start).max() > longest:
        parts = -(-(end - start) // longest)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, end = np.repeat(start, parts) + number * longest, np.repeat(end, parts)
        end = np.minimum(start + longest, end)
    return Words(data, start, end, np.searchsorted(start, at), substring_hashes(data, fold_case)(start, end))


def slices(column: pa.Array, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to ``size`` bytes of text each; a longer text is a range of its own."""
    _, at = text_buffers(column)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield begin, min(end, len(column))
        begin = end


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the number of the first word of each."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    out = np.zeros(n, U64)
    for i in range(size):
        out = out * U64(BASE) + words.hash[i : i + n]
    row = words.row
    inside = row[:n] == row[size - 1 :]
    return mix(out[inside]), np.flatnonzero(inside)
