"""E8 lattice cells of randomly projected vectors.

The E8 lattice packs eight dimensions more densely than any grid, so a cell
is rounder than a cube of equal volume: two close points fall into one cell
more often at the same selectivity. A vector is projected onto random
directions in groups of eight; the cells of a table's groups together are
its key in that table.
"""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _nearest_even_sum(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even coordinate sum (the D8 lattice):
    round, and where the sum is odd, round the worst coordinate the other way."""
    r = np.rint(x)
    odd = (r.sum(axis=-1) % 2).astype(bool)
    gap = x - r
    worst = np.abs(gap).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(gap, worst, -1) >= 0, 1.0, -1.0)
    fixed = r.copy()
    np.put_along_axis(fixed, worst, np.take_along_axis(r, worst, -1) + step, -1)
    return np.where(odd[..., None], fixed, r)


def decode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of every row of ``x`` (last axis 8) and a
    neighbouring one, both doubled so that half coordinates are integers.

    E8 is D8 joined with D8 shifted by one half. The better of the two is the
    cell; the other is the neighbouring cell across the nearest deep wall.
    """
    a = _nearest_even_sum(x)
    b = _nearest_even_sum(x - 0.5) + 0.5
    near = (((x - a) ** 2).sum(-1) <= ((x - b) ** 2).sum(-1))[..., None]
    return (np.where(near, a, b) * 2).astype(np.int64), (np.where(near, b, a) * 2).astype(np.int64)


def table_keys(unit: np.ndarray, tables: int, blocks: int, scale: float, seed: int) -> np.ndarray:
    """Keys of unit vectors (n x d): n x tables x (1 + blocks) 64-bit values.

    The first key of a table is the vector's own cell, the others each move one
    block to its neighbouring cell.
    """
    n, d = unit.shape
    directions = np.random.default_rng([seed, d]).standard_normal((d, tables * blocks * 8))
    cells = (unit @ directions * scale).reshape(n, tables, blocks, 8)
    own, next_to = decode(cells)
    weights = np.random.default_rng([seed, 8]).integers(1, 2**63, (blocks, 8), dtype=np.uint64) | np.uint64(1)
    own_hash = (own.astype(np.uint64) * weights).sum(-1, dtype=np.uint64)
    next_hash = (next_to.astype(np.uint64) * weights).sum(-1, dtype=np.uint64)
    base = own_hash.sum(-1, dtype=np.uint64)
    table = (np.arange(tables, dtype=np.uint64) * MIX)[None, :]
    keys = [base] + [base - own_hash[:, :, b] + next_hash[:, :, b] for b in range(blocks)]
    return np.stack([mix64(k + table) for k in keys], axis=-1)
