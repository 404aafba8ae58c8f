"""Word and shingle hashes of many texts at once, computed on their bytes.

A word is a run of ASCII letters and digits and of all non-ASCII characters;
capitals count as small letters. The 64-bit hash of a word is a polynomial over its bytes, read off
one running sum over the whole batch, so the cost is a few array operations per
byte and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5  # words
CHUNK_BYTES = 1 << 19  # texts handled together; a longer text is handled alone
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a fixed bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


VALUE = _byte_values()
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return run(BASE), run(pow(BASE, -1, 1 << 64))


@dataclass
class Words:
    """All words of some texts in order: hashes, the text each belongs to, and where texts begin."""

    first_row: int
    texts: int
    hashes: np.ndarray
    text: np.ndarray
    begins: np.ndarray  # place of each text's first word; one more entry at the end


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and the offsets of each text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def hashed_words(column: pa.Array) -> Iterator[Words]:
    """The words of a column of texts, in chunks of bounded size."""
    for words, _, _, _ in located_words(column):
        yield words


def located_words(column: pa.Array, lower: Callable[[pa.Array], pa.Array] = pc.utf8_lower,
                  is_word: np.ndarray = IS_WORD) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """The same, with each chunk's bytes in small letters and where every word begins and ends in them.

    `is_word` tells for each byte whether it can stand in a word.
    """
    data, offsets = text_bytes(lower(column))
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield _chunk(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row, is_word)
        row = end


def _chunk(data: np.ndarray, offsets: np.ndarray, first_row: int,
           is_word: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    texts = len(offsets) - 1
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False           # no word crosses from one text to the next
    start = np.flatnonzero(inside & ~before)
    after = np.ones(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    power, inverse = _powers(max(19, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUE[data] * power[:len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    begins = np.searchsorted(start, offsets)
    words = Words(first_row, texts, hashes, np.repeat(np.arange(texts), np.diff(begins)), begins)
    return words, data, start, end


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, with the text of each.

    A text with fewer words than that has one shingle of all its words, and a
    text without words has none.
    """
    h, n = words.hashes, len(words.hashes)
    multiplier = np.uint64(BASE)
    full = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        full = full * multiplier + h[k:k + len(full)]
    inside = words.text[:len(full)] == words.text[size - 1:] if n >= size else np.zeros(0, bool)
    out, text = full[inside], words.text[:len(full)][inside]
    counts = np.diff(words.begins)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        joined = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            joined[has] = joined[has] * multiplier + h[words.begins[short[has]] + k]
        at = np.searchsorted(text, short)
        out, text = np.insert(out, at, joined), np.insert(text, at, short)
    return mix(out), text


def counted_cells(shingle: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One value per occurrence: the n-th copy of a shingle in a text gets its own.

    Weighted similarity of two texts (shared counts over the larger counts) is
    then plain set similarity of these values. Sorted by text.
    """
    order = np.lexsort((shingle, text))
    s, t = shingle[order], text[order]
    if not len(s):
        return s, t
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (t[1:] != t[:-1])
    first = np.flatnonzero(new)
    copy = np.arange(len(s)) - np.repeat(first, np.diff(np.append(first, len(s))))
    return mix(s + copy.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), t
