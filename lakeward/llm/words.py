"""Words of UTF-8 text, split and compared as bytes.

``bytes.split`` without arguments cuts at exactly the ASCII white space
characters (space and 0x09-0x0D), so byte words equal the matches of
``[^\\x20\\x09-\\x0D]+`` on the text.
"""

from __future__ import annotations

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FACTOR = np.uint64(0xD6E8FEB86659FD95)


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; none for a null or blank text."""
    return text.translate(LOWER).split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same as ``WordHashes`` gives. Faster than its cache where many words are rare."""
    import xxhash

    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)


class WordHashes(dict):
    """Cache of one 64-bit hash per distinct word; it forgets all words when it grows past ``limit``."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        z = values + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def shingle_hashes(word_hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one has none."""
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    size = min(size, n)
    rolled = word_hashes[: n - size + 1].copy()
    for k in range(1, size):  # a polynomial of random hashes; it wraps at 64 bits
        rolled *= FACTOR
        rolled += word_hashes[k : n - size + 1 + k]
    rolled.sort()
    new = np.ones(len(rolled), bool)
    np.not_equal(rolled[1:], rolled[:-1], out=new[1:])
    return rolled[new]
