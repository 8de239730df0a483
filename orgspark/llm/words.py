"""Word and shingle hashes of whole Arrow columns of text, computed with numpy a batch at a time.

Words are maximal runs of bytes other than the six ASCII white space characters, so they can be cut from
UTF-8 bytes without decoding. A word's hash is a polynomial over its bytes, taken from one running sum over
the batch and then mixed; nothing is computed per word in Python.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
# Letters and digits of ASCII and every byte of other characters; the rest separates terms.
_TERM = np.zeros(256, dtype=bool)
_TERM[0x80:] = _TERM[0x30:0x3A] = _TERM[0x41:0x5B] = _TERM[0x61:0x7B] = True
# Bytes handled at once; powers of the base are kept for one block, and a block holds one text at least.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (a bijection on unsigned 64-bit integers)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CACHE: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_CACHE.get("up", ())) < n:
        _CACHE["up"], _CACHE["down"] = _powers(_BASE, n), _powers(_INVERSE, n)
    return _CACHE["up"], _CACHE["down"]


def give_back_memory() -> None:
    """Returns freed memory to the system. Python workers live on between tasks and would keep it from the next stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span [first, last) of bytes."""
    up, down = _tables(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64, out=running[1:])
    return mix((running[last] - running[first]) * down[first])


@dataclass
class Words:
    """The words of several texts: hash, first byte and end byte (within its text), and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.offsets[i] : self.offsets[i + 1]]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; NULL counts as the empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), ends


def hash_words(data: np.ndarray, ends: np.ndarray, terms: bool = False) -> Words:
    """Hashes every word, in lower case, of the texts that ``ends`` delimits in ``data``.

    With ``terms``, ASCII punctuation separates words like white space does.
    """
    base = int(ends[0])
    block = _LOWER[data[base : int(ends[-1])]]
    # One separator before each text keeps words of neighbouring texts apart.
    n_texts = len(ends) - 1
    begins = (ends[:-1] - base) + np.arange(n_texts) + 1
    padded = np.full(len(block) + n_texts + 1, 0x20, dtype=np.uint8)
    keep = np.ones(len(padded), dtype=bool)
    keep[begins - 1] = False
    keep[-1] = False
    padded[keep] = block
    inside = _TERM[padded] if terms else ~_SPACE[padded]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, last = edges[0::2], edges[1::2]
    hashes = span_hashes(padded, first, last)
    offsets = np.searchsorted(first, np.append(begins, len(padded)))
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    shift = begins[text] if len(text) else np.zeros(0, np.int64)
    return Words(hashes, first - shift, last - shift, offsets)


def cuts(ends: np.ndarray, size: int = BLOCK_BYTES):
    """Yields (first, end) row numbers of runs of texts of about ``size`` bytes."""
    at = 0
    while at < len(ends) - 1:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield at, end
        at = end


def blocks(column: pa.Array):
    """Yields (first row, end row, Words) for runs of texts of about BLOCK_BYTES."""
    data, ends = text_bytes(column)
    for at, end in cuts(ends):
        yield at, end, hash_words(data, ends[at : end + 1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(3) + words[k : k + n] + np.uint64(k + 1))
    return out


def shingle_set(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes and where each occurs; a shorter text is one shingle, one without words has none."""
    if 0 < len(words) < size:
        return shingles(np.append(words, np.uint64(len(words))), len(words) + 1), np.zeros(1, dtype=np.int64)
    return np.unique(shingles(words, size), return_index=True)
