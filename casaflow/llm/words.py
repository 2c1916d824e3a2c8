"""Words of a text as 64-bit hashes, shared by the text operators.

A word is a run of bytes other than the six ASCII white-space characters
(blank, tab, line feed, vertical tab, form feed, carriage return), as
``bytes.split()`` cuts. Texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = 0x9E3779B97F4A7C13
_U64 = np.uint64

_powers = [np.ones(1, _U64), np.ones(1, _U64)]


def _powers_upto(size: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, kept for the longest text so far."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(max(size, 1 << 16), base, _U64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def as_bytes(text: str | None, lower: bool = False) -> bytes:
    """UTF-8 of a text; ``lower`` changes A-Z only. Null is empty."""
    data = (text or "").encode("utf-8", "replace")
    return data.lower() if lower else data


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text and the word's length in bytes.

    A word's hash is a polynomial in its bytes, taken as the difference of two
    running sums over the text, so that all words are hashed at once.
    """
    letters = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(letters) + 2, bool)
    # white space is 9 to 13 and 32; smaller bytes wrap around to large ones
    np.logical_and(letters != 32, letters - np.uint8(9) > 4, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers_upto(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, _U64)
    np.cumsum((letters + _U64(1)) * powers[:len(letters)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), ends - starts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a permutation)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, in order of its start.

    Runs are joined from runs of 1, 2, 4, ... words, so the cost grows with
    the logarithm of the length.
    """
    if len(hashes) < length:
        return np.empty(0, _U64)
    done, done_length = None, 0
    block, size = hashes, 1
    while True:
        if length & size:
            if done is None:
                done = block
            else:
                tail = block[done_length:]
                done = done[:len(tail)] * _U64(pow(_MULTIPLIER, size, 1 << 64)) + tail
            done_length += size
        if done_length == length:
            return mix(done[:len(hashes) - length + 1])
        tail = block[size:]
        block = block[:len(tail)] * _U64(pow(_MULTIPLIER, size, 1 << 64)) + tail
        size *= 2


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``length`` that starts at a marked word."""
    change = np.zeros(total + 1, np.int64)
    change[:len(starts)] += starts
    change[length:length + len(starts)] -= starts
    return np.cumsum(change[:total]) > 0
