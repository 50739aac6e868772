"""Vectorised text helpers for tasks that work on Arrow batches.

A batch of texts is one run of UTF-8 bytes plus the bounds of each text, so
words of thousands of texts are found and hashed by a few array operations,
without a Python object per word. Work goes block by block: memory follows
the block size, not the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
LONG_WORD = 1 << 16

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
PLACE_VALUES = np.cumprod(np.full(LONG_WORD, 0x5851F42D4C957F2D, np.uint64), dtype=np.uint64)


class Alphabet:
    """Which bytes make up words, and which of them count as the same letter."""

    def __init__(self, is_word: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.is_word, self.values = is_word, values


def split_on_white_space() -> Alphabet:
    """Words are runs of anything but ASCII white space."""
    is_word = np.ones(256, bool)
    is_word[list(WHITE_SPACE)] = False
    return Alphabet(is_word)


def letters_and_digits() -> Alphabet:
    """Words are runs of ASCII letters (in any case), digits and all non-ASCII characters."""
    code = np.arange(256)
    upper = (code >= ord("A")) & (code <= ord("Z"))
    lower = (code >= ord("a")) & (code <= ord("z"))
    digit = (code >= ord("0")) & (code <= ord("9"))
    return Alphabet(upper | lower | digit | (code >= 128),
                    BYTE_VALUES[np.where(upper, code + 32, code)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and where each begins and ends; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def spans(bounds: np.ndarray, most_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts that together stay under a size (or are one text)."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def _block_end(data: np.ndarray, start: int, alphabet: Alphabet) -> int:
    """The end of a block from ``start`` that cuts no word."""
    end = start + BLOCK_BYTES
    while end < len(data):
        inside = alphabet.is_word[data[end:end + LONG_WORD]]
        if not inside.all():
            return end + int(np.argmin(inside))
        end += LONG_WORD
    return len(data)


def hash_words(data: np.ndarray, bounds: np.ndarray,
               alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words before each text."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begins = np.unique(bounds[:-1])
    at = 0
    while at < len(data):
        end = _block_end(data, at, alphabet)
        part = data[at:end]
        inside = alphabet.is_word[part]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        cut = begins[np.searchsorted(begins, at):np.searchsorted(begins, end)] - at
        opens[cut] = inside[cut]  # a text's first word never continues the text before it
        letters = part[inside]
        word_at = np.flatnonzero(opens[inside])
        if len(word_at):
            length = np.diff(word_at, append=len(letters))
            place = np.arange(len(letters)) - np.repeat(word_at, length)
            if length.max() > LONG_WORD:
                place %= LONG_WORD
            values = alphabet.values[letters] * PLACE_VALUES[place]
            hashes.append(mix(np.add.reduceat(values, word_at) ^ length.astype(np.uint64)))
            starts.append(np.flatnonzero(opens) + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    return mix(total)
