"""The local step of DBSCAN: compute density and connectivity within a single map tile.

Coordinates are in units of the clustering radius. Grid cells are small enough that all points in a
cell are neighbours. Every point in a *dense* cell, one that reaches ``min_samples`` on its own, is
therefore core without any distance checks, and all core points in a cell share a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cabflow.functions.vectorized import (
    Records,
    concat_records,
    expand_ranges,
    select_records,
    unpack,
)
from cabflow.operators.components import find_component_roots

CELL_SIDE = 0.7071
TILE_CELLS = 24

# One radius spans up to two cells. A tile's halo extends two radii beyond its edge, covering
# neighbouring points and the points that determine whether those are core.
REACH_CELLS = 2
HALO_CELLS = 3

LABEL_FIELDS = {
    "kind": "int",
    "lat": "double",
    "lon": "double",
    "points": "bigint",
    "cell_number": "bigint",
    "root": "bigint",
}

# Values of the "kind" label field.
NOISE, BORDER, CORE, LINK = range(4)

_GRID_WIDTH = TILE_CELLS + 2 * (HALO_CELLS + REACH_CELLS)
_MAX_PAIRS_PER_CHUNK = 1 << 15

IndexPairs = tuple[np.ndarray, np.ndarray]


def label_tiles(batch: pa.RecordBatch) -> Records:
    """Cluster each tile's ``members``, which carry their cell's tile-local ``column`` and ``row``.

    Each position inside the tile is labelled ``NOISE``, or ``CORE`` or ``BORDER`` of the local
    cluster identified by cell ``root``. A border position is emitted once per cluster within the
    radius. A ``LINK`` row records the cluster of a cell that also appears outside this tile's data.
    """
    grid = _TileGrid(unpack(batch["members"])[0])
    is_core = _find_core_points(grid)
    in_tile = grid.inside(0)
    root = _connect_core_cells(grid, np.flatnonzero(is_core))

    non_core = np.flatnonzero(in_tile & ~is_core)
    position, neighbour_cell = grid.cells_reached(
        non_core, among=np.flatnonzero(is_core)
    )
    border, border_root = _unique_pairs(position, root[neighbour_cell])
    noise = np.setdiff1d(non_core, border)
    is_shared = ~grid.inside(REACH_CELLS) | grid.members["thinned"]
    shared_cells = np.unique(grid.cell[is_core & is_shared])
    labels_by_kind = {
        NOISE: (noise, grid.cell[noise]),
        BORDER: (border, border_root),
        CORE: (np.flatnonzero(in_tile & is_core), root[grid.cell[in_tile & is_core]]),
        LINK: (grid.bounds[shared_cells], root[shared_cells]),
    }
    cell_numbers = grid.members["cell_number"][grid.bounds[:-1]]
    return concat_records(
        select_records(grid.members, rows)
        | {"kind": np.full(len(rows), kind), "root": cell_numbers[roots]}
        for kind, (rows, roots) in labels_by_kind.items()
    )


class _TileGrid:
    """Grid index for a batch of tiles. Occupied cell i has members ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, members: Records) -> None:
        code = (
            members["owner"] * _GRID_WIDTH + members["column"]
        ) * _GRID_WIDTH + members["row"]
        order = np.argsort(code)
        self.members = select_records(members, order)
        self.points = self.members["x"] + 1j * self.members["y"]
        is_cell_start = np.append(True, np.diff(code[order]) != 0)
        self.codes = code[order][is_cell_start]
        self.cell = np.cumsum(is_cell_start) - 1
        self.bounds = np.append(np.flatnonzero(is_cell_start), len(code))

    def inside(self, margin: int) -> np.ndarray:
        """Return a mask of members at least ``margin`` cells inside the edge of their tile."""
        column = self.members["column"]
        row = self.members["row"]
        return (np.minimum(column, row) >= margin) & (
            np.maximum(column, row) < TILE_CELLS - margin
        )

    def cells_around(self, cells: np.ndarray) -> Iterator[IndexPairs]:
        """For each column offset, yield the range of occupied cells within reach of each cell."""
        for offset in range(-REACH_CELLS, REACH_CELLS + 1):
            centre = self.codes[cells] + offset * _GRID_WIDTH
            yield np.searchsorted(
                self.codes, [centre - REACH_CELLS, centre + REACH_CELLS + 1]
            )

    def neighbours(self, probes: np.ndarray, among: np.ndarray) -> Iterator[IndexPairs]:
        """Yield (probe, member) index pairs within one radius, in chunks of bounded size."""
        candidates = self.points[among]
        bounds = np.searchsorted(among, self.bounds)
        for first_cell, end_cell in self.cells_around(self.cell[probes]):
            starts = bounds[first_cell]
            stops = bounds[end_cell]
            splits = (
                np.flatnonzero(
                    np.diff(np.cumsum(stops - starts) // _MAX_PAIRS_PER_CHUNK)
                )
                + 1
            )
            for chunk in np.split(np.arange(len(probes)), splits):
                source, target = expand_ranges(starts[chunk], stops[chunk])
                probe = probes[chunk][source]
                matches = np.flatnonzero(
                    _within_radius(self.points[probe] - candidates[target])
                )
                yield probe[matches], among[target[matches]]

    def cells_reached(self, probes: np.ndarray, among: np.ndarray) -> IndexPairs:
        """Return (probe, cell) pairs where the cell holds a probe's neighbour from ``among``."""
        chunks = [
            _unique_pairs(a, self.cell[b]) for a, b in self.neighbours(probes, among)
        ]
        return tuple(np.concatenate(parts) for parts in zip(*chunks))


def _find_core_points(grid: _TileGrid) -> np.ndarray:
    """Return a mask of core points, counting neighbours only where cell totals are inconclusive."""
    weight = grid.members["points"]
    min_samples = grid.members["min_samples"]
    prefix_sums = np.append(0, np.cumsum(weight))[grid.bounds]
    is_dense = (np.diff(prefix_sums)[grid.cell] >= min_samples) | grid.members[
        "thinned"
    ]
    nearby_weight = sum(
        prefix_sums[b] - prefix_sums[a]
        for a, b in grid.cells_around(np.arange(len(grid.codes)))
    )
    is_candidate = (
        ~is_dense
        & (nearby_weight[grid.cell] >= min_samples)
        & grid.inside(-REACH_CELLS)
    )

    density = np.zeros_like(weight)
    for probe, neighbour in grid.neighbours(
        np.flatnonzero(is_candidate), among=np.arange(len(weight))
    ):
        np.add.at(density, probe, weight[neighbour])
    return is_dense | (density >= min_samples)


def _connect_core_cells(grid: _TileGrid, cores: np.ndarray) -> np.ndarray:
    """Return the smallest cell index in each cell's cluster.

    Probing one core point per cell finds most links. Only cells that remain disconnected are
    compared exhaustively.
    """
    bounds = np.searchsorted(cores, grid.bounds)
    has_core = np.diff(bounds) > 0
    cells = np.flatnonzero(has_core)
    probe, neighbour_cell = grid.cells_reached(cores[bounds[cells]], among=cores)
    root = find_component_roots(len(has_core), grid.cell[probe], neighbour_cell)

    def are_connected(*pair: int) -> bool:
        return _any_pair_within_radius(
            *(grid.points[cores[bounds[c] : bounds[c + 1]]] for c in pair)
        )

    for first_cell, end_cell in grid.cells_around(cells):
        source, b = expand_ranges(first_cell, end_cell)
        a = cells[source]
        candidates = np.flatnonzero(has_core[b] & (a < b) & (root[a] != root[b]))
        connected = [pair for pair in candidates if are_connected(a[pair], b[pair])]
        root = find_component_roots(len(root), root[a[connected]], root[b[connected]])[
            root
        ]
    return root


def _any_pair_within_radius(a: np.ndarray, b: np.ndarray) -> bool:
    """Return whether two point sets are within one radius, by bounding-box pruning and bisection."""
    for _ in range(2):
        closest = np.clip(a.real, b.real.min(), b.real.max())
        closest = closest + 1j * np.clip(a.imag, b.imag.min(), b.imag.max())
        a, b = b, a[_within_radius(a - closest)]
        if not len(b):
            return False
    if len(a) * len(b) <= _MAX_PAIRS_PER_CHUNK:
        return bool(_within_radius(a[:, None] - b).any())
    small, large = sorted((a, b), key=len)
    sorted_large = large[np.argsort(max(large.real, large.imag, key=np.ptp))]
    return any(
        _any_pair_within_radius(half, small) for half in np.array_split(sorted_large, 2)
    )


def _within_radius(offsets: np.ndarray) -> np.ndarray:
    return offsets.real**2 + offsets.imag**2 <= 1


def _unique_pairs(a: np.ndarray, b: np.ndarray) -> IndexPairs:
    codes = a << 32 | b
    codes = np.unique(codes[np.diff(codes, prepend=-1) != 0])
    return codes >> 32, codes & 0xFFFFFFFF
