"""Word hashes of whole texts, computed on byte arrays.

Words are runs of anything but space, tab, line feed, vertical tab, form feed
and carriage return; the letters A-Z count as a-z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CHUNK = 1 << 20  # bytes hashed at once; longer texts are cut between words
_BASE = np.uint64(0x9E3779B97F4A7C13)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTES = _byte_values()
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _hash_chunk(raw: np.ndarray) -> np.ndarray:
    bounds = np.ones(len(raw) + 2, np.int8)
    bounds[1:-1] = _SPACE[raw]
    edges = np.flatnonzero(np.diff(bounds))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(CHUNK, 1 << (len(raw) - 1).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * up[:len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    parts, at = [], 0
    while at < len(raw):
        end = at + CHUNK
        while end < len(raw) and not _SPACE[raw[end]]:
            end += 1
        parts.append(_hash_chunk(raw[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
