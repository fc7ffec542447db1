"""Words and word sequences of many texts at once, as NumPy arrays.

A word is a longest run of bytes other than ASCII white space.  Hashes are 64
bits wide and depend on the bytes alone, so they agree between machines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of some texts, in order: byte spans in ``data``, hashes, and the text of each."""

    data: np.ndarray
    space: np.ndarray
    text_start: np.ndarray  # first byte of each text in data, and the end of the last
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # first word of each text, and the number of all words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def bytes_in(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return np.diff(total[self.text_start])


def split_words(texts: Sequence[bytes]) -> Words:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    text_start = np.concatenate(([0], np.cumsum(sizes)))
    if not len(texts):
        data, text_start = data[:0], np.zeros(1, np.int64)
    space = IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)))
    total = np.concatenate((np.zeros(1, np.uint64), total))
    hashes = mix((total[end] - total[start]) * _powers(_INVERSE, len(data) + 1)[start])
    return Words(data, space, text_start, start, end, hashes, np.searchsorted(start, text_start))


def sequence_hashes(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring items, across text borders too."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, seed, np.uint64)
    for i in range(size):
        out += hashes[i:i + n] * np.uint64(_BASE * (2 * (i + seed) + 1) % (1 << 64))
    return mix(out)


def inside(words: Words, size: int) -> np.ndarray:
    """Positions at which a run of ``size`` words of one text starts."""
    text = words.text
    n = max(0, len(text) - size + 1)
    return np.flatnonzero(text[:n] == text[size - 1:])


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a run of ``size`` items from one of the starts."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:-1]) > 0


def text_blocks(texts: Sequence[str | None], most: int = 1 << 18) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in blocks of about ``most`` bytes, each with its first position; null is empty."""
    at, block, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if block and size + len(data) > most:
            yield at, block
            at, block, size = i, [], 0
        block.append(data)
        size += len(data)
    if block:
        yield at, block
