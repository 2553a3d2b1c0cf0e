"""Words of a text and hashes of its word n-grams, as arrays."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers that mix a 64-bit number.
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """`x` with every bit depending on all others."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


#: Bytes of a word that have random numbers of their own; longer words are hashed one by one.
SHORT = 64
#: A random number for each place in a word and each byte there, the same for A-Z and a-z and 0 for white space.
BYTES = mixed(np.arange(1, SHORT * 256 + 1, dtype=np.uint64) * STEP).reshape(SHORT, 256)
BYTES[:, 65:91] = BYTES[:, 97:123]
BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
BYTES[:, BLANK] = 0


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's words: runs of anything but ASCII white space, with A-Z in lower case.

    A word's hash is the sum of its bytes' random numbers, so all words of a text are hashed at once.
    """
    raw = (text or "").encode()
    chars = np.frombuffer(raw, np.uint8)
    blank = np.ones(len(chars) + 2, dtype=bool)
    blank[1:-1] = BLANK[chars]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    starts, ends = edges[::2], edges[1::2]
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.append(starts[1:], len(raw)) - starts)
    place &= SHORT - 1
    place <<= 8
    place += chars[starts[0]:]
    hashes = np.add.reduceat(BYTES.take(place), starts - starts[0])
    for i in np.flatnonzero(ends - starts > SHORT):
        hashes[i] = xxhash.xxh3_64_intdigest(raw[starts[i]:ends[i]].lower())
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of `n` words, in order; empty if there are fewer words."""
    count = max(0, len(words) - n + 1)
    out = np.full(count, n, dtype=np.uint64)
    for i in range(n):
        out = out * STEP + words[i:i + count]
    return mixed(out)
