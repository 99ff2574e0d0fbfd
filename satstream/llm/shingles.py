"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

#: Random 64-bit value of each byte, and an odd multiplier for its place in the text.
_BYTES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of `words` words, and how many each text has.

    Texts are UTF-8 bytes with offsets. Words are separated by ASCII white space;
    A to Z count as lower case. A text with fewer words has one run of them all,
    a text without words has none. The amount of white space does not matter.
    """
    space = _SPACE[data]
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    before = np.empty(len(data), bool)
    before[:1], before[1:] = True, space[:-1]
    starts = np.flatnonzero(~space & (before | starts_text[:-1]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    # Spaces are left out; each word is led by one, so that "a b" is not "ab".
    kept = np.cumsum(~space)
    place = kept[starts] - 1 + np.arange(len(starts))  # of the space that leads the word
    size = int(kept[-1]) + len(starts)
    squeezed = np.full(size, 32, np.uint8)
    leads = np.zeros(size, bool)
    leads[place] = True
    squeezed[~leads] = _LOWER[data[~space]]
    sums, inverse = rolling(squeezed)
    ends = np.append(place[1:], size)

    in_text = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(in_text, minlength=len(offsets) - 1)
    runs = np.where(counts >= words, counts - words + 1, counts > 0)
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    last = first + np.repeat(np.minimum(counts, words), runs) - 1
    return mixed((sums[ends[last]] - sums[place[first]]) * inverse[place[first]]), runs


def rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, inverse): the bytes from a to b have the hash (sums[b] - sums[a]) * inverse[a]."""
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[: len(data)], out=sums[1:])
    return sums, inverse


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads hashes evenly over 64 bits, one to one."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _powers(size: int, known: list[np.ndarray] = []) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least `size`."""
    if not known or len(known[0]) < size:
        inverse = np.uint64(pow(int(_STEP), -1, 2**64))
        length = 1 << max(20, int(size).bit_length())
        known[:] = [np.cumprod(np.append(np.uint64(1), np.full(length, x, np.uint64))) for x in (_STEP, inverse)]
    return known[0], known[1]
