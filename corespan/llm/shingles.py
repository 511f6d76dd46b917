"""Sets of word shingles as 64-bit hashes, and minwise samples of them, in NumPy.

Everything works on the UTF-8 bytes of a block of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LETTERS = draws(256, 1)
LETTERS[65:91] = LETTERS[97:123]  # A-Z count as a-z
PLACES = draws(4096, 2) | np.uint64(1)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of consecutive texts and the bounds of each; null texts are empty.

    A block ends once it holds ``BLOCK_BYTES``; one longer text is a block of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and how many words each text has."""
    inside = ~SPACES[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    opens[first] |= inside[first]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    letters = np.flatnonzero(inside)
    word = np.cumsum(opens[letters]) - 1
    place = letters - starts[word]
    values = LETTERS[data[letters]] * (PLACES[place % len(PLACES)] + (place // len(PLACES)).astype(np.uint64))
    sums = np.add.reduceat(values, np.searchsorted(letters, starts))
    return mix(sums), np.diff(np.searchsorted(starts, bounds))


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted and joined end to end, and their counts.

    A text with fewer than ``width`` words has its whole sequence as one
    shingle; a text without words has none.
    """
    words, counts = word_hashes(data, bounds)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    factors = draws(width, 3) | np.uint64(1)
    joined = sum(padded[i:i + len(words)] * factors[i] for i in range(width))
    found, sizes = [], np.zeros(len(counts), np.int64)
    at = 0
    for i, n in enumerate(counts.tolist()):
        if n >= width:
            own = mix(joined[at:at + n - width + 1])
            own.sort()
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            own = own[keep]
        elif n:
            own = mix((words[at:at + n] * factors[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            continue
        found.append(own)
        sizes[i] = len(own)
        at += n
    return np.concatenate(found) if found else np.zeros(0, np.uint64), sizes


def minwise(values: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """For every non-empty set, ``n`` minima under independent hash orders (32 bits each)."""
    starts = np.cumsum(sizes) - sizes
    starts = starts[sizes > 0]
    out = np.empty((len(starts), n), np.uint32)
    if len(starts):
        for k, (flip, factor) in enumerate(zip(draws(n, 4), draws(n, 5) | np.uint64(1))):
            out[:, k] = np.minimum.reduceat((values ^ flip) * factor, starts) >> np.uint64(32)
    return out
