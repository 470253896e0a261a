"""Texts of Arrow batches as NumPy byte arrays, and hashes over them.

Tasks that scan every byte of a corpus work on blocks of a few million bytes,
so memory stays the same however long a batch is; only a single text longer
than a block makes a longer one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# Odd 64-bit constants: the base of the polynomial hashes and the mixing steps.
BASE = 0x9E3779B97F4A7C15
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows (first, end, UTF-8 bytes, offsets of the rows in them) whose
    texts have at most ``most`` bytes together, or a single longer text each.
    ``texts`` holds no nulls."""
    texts = texts.cast(pa.large_string())
    n = len(texts)
    _, offsets, data = texts.buffers()
    if not n:
        return
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        end = min(end, n)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all others (the SplitMix64 finish)."""
    h = (h ^ (h >> np.uint64(30))) * MIX_A
    h = (h ^ (h >> np.uint64(27))) * MIX_B
    return h ^ (h >> np.uint64(31))


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` bytes from each position on, for every
    position that has so many; n at most 8, whose hashes never collide."""
    m = len(data) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(m, np.uint64)
    for k in range(n):
        h = (h << np.uint64(8)) | data[k:k + m]
    return mix(h + np.uint64(n))


class Powers:
    """Powers of BASE modulo 2^64 and of its inverse, as far as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """A 64-bit hash of the bytes of each span [start, end), the same for equal
    bytes wherever they stand."""
    up, down = powers.of(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
