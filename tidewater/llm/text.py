"""Words, shingles and their hashes, computed on batches of whole texts inside tasks.

A word is a maximal run of characters other than space and the control
characters tab to carriage return; ``bytes.split()`` cuts UTF-8 text at exactly
those. A null text has no words.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Entries a task remembers before it starts over; bounds the memory of one Python worker.
MEMO_ENTRIES = 200_000
#: Bytes of one text that are hashed at a time; cuts lie between words.
BLOCK_BYTES = 1 << 17

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0xD1342543DE82EF97
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return tuple(np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size, x, np.uint64)))) for x in (_BASE, pow(_BASE, -1, 2**64)))


def stretch_sums(units: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` gets the hash of any stretch of bytes or word hashes."""
    values = _BYTE_VALUES[units] if units.dtype == np.uint8 else units
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(values * _powers(1 << max(BLOCK_BYTES, len(units)).bit_length())[0][: len(units)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches from ``starts`` to ``ends``; equal ones hash alike anywhere."""
    inverse = _powers(1 << max(BLOCK_BYTES, len(sums) - 1).bit_length())[1]
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and length in bytes of every word of a text, in order."""
    hashes, lengths, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        end = len(data)
        if end - at > BLOCK_BYTES:
            found = re.compile(rb"[ \t-\r]").search(data, at + BLOCK_BYTES)
            end = found.start() if found else end
        raw = np.frombuffer(data, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(_SPACES[raw], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        hashes.append(run_hashes(stretch_sums(raw), starts, ends))
        lengths.append(ends - starts)
        at = end
    return np.concatenate(hashes), np.concatenate(lengths)


def utf8(text: str | bytes | None) -> bytes:
    """The text as UTF-8 bytes; nothing for a null."""
    if text is None:
        return b""
    return text if isinstance(text, bytes) else bytes(text) if isinstance(text, (bytearray, memoryview)) else text.encode()


def terms_of(text: str | bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    return utf8(text).translate(_TERM_BYTES).split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    values ^= values >> np.uint64(29)
    values *= _ODD
    return values ^ (values >> np.uint64(32))


def gram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; empty if there are fewer."""
    count = len(word_hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _ODD + word_hashes[i : i + count]
    return mixed(out)


def shingle_set(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles; the whole sequence is one if it is shorter."""
    if not len(word_hashes):
        return word_hashes
    return np.unique(gram_hashes(word_hashes, min(n, len(word_hashes))))


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Mask of ``size`` positions, true where a run of ``width`` from one of ``starts`` lies."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, size), -1)
    return np.cumsum(steps[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]
