"""Words of texts as bytes, and their 64-bit hashes.

Texts reach Python as UTF-8 bytes (``text.cast("binary")``): splitting and
folding bytes is several times faster than working on strings, and bytes from
0x80 up belong to letters outside ASCII, which always count as word characters.
"""

from __future__ import annotations

import numpy as np
import xxhash

DIGITS_AND_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or b in DIGITS_AND_LETTERS else 32 for b in range(256)
)

#: ASCII white space, on which ``bytes.split()`` splits.
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def folded_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of digits and letters; none for a missing text."""
    return text.translate(FOLD).split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered; forgets all when it holds ``most`` words."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words; a shorter, non-empty text is one run."""
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    last = len(hashes) - length + 1
    total = np.zeros(last, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + last]
    return mixed(total)
