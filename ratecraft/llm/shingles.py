"""Word shingles as hashes of 63 bits, computed with numpy inside Spark tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x >> np.uint64(1)).view(np.int64)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of the text's ``width``-word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words gives one shingle of all its words;
    a text without words, or a null, gives an empty array.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = rolled * _FACTOR + hashes[k : len(words) - width + 1 + k]
    return np.unique(_mixed(rolled))
