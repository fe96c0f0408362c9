"""Exact neighbour searches that avoid all-pairs comparisons in dense areas.

Over half of all stops happen at a few taxi stands, where a plain grid join grows quadratically with
fleet size. Each search here uses several grid resolutions and compares individual points only when
few candidates remain. Coordinates are stored in a struct column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from cabflow.functions import boxes
from cabflow.functions.arrays import record
from cabflow.functions.vectorized import (
    Records,
    concat_records,
    expand_ranges,
    flat_map,
    select_records,
)
from cabflow.operators.joins import measured
from cabflow.operators.sequences import Sequences
from cabflow.runtime import materialize, max_group_rows

PLANE, SPACE = ("x", "y"), ("x", "y", "z")

# Cell size ratio between successive grid levels. A power of two makes the cells nest exactly.
_REFINEMENT_FACTOR = 4

# Boxes smaller than this fraction of the radius are not subdivided, regardless of stop count.
_MIN_RADIUS_RATIO = 1e-5

# A box is dense if its row count exceeds this fraction of the per-key row limit for a task.
_DENSE_FRACTION = 0.1

_MAX_PAIRS_PER_CHUNK = 1 << 15

# Tile width in radii. Large enough that few probes near an edge are replicated to a second tile.
_TILE_SIZE_RADII = 32

# Grid levels are cheap within a task, so the in-task search starts this many levels finer.
_IN_TASK_REFINEMENTS = 3

# Odd multiplier for hashing grid cell coordinates.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Takes aligned probe and target arrays and returns a boolean mask of the pairs allowed to match.
PairPredicate = Callable[[pa.StructArray, pa.StructArray], np.ndarray]

# Maximum offset of a stop from its ``home`` point on any axis, as a fraction of the radius.
HOME_RADIUS_RATIO = 0.5


def choose_search_radii(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    radius: float,
    finest: float,
) -> list[float]:
    """Return ascending radii up to ``radius``, starting at one that needs few comparisons per row."""
    radii = [radius]
    cells_per_probe = lit(2.0 ** len(axes))
    probe_count, target_count = col("a"), col("b")
    while radii[0] > finest:
        cell_size = boxes.cell_size_for_radius(radii[0])
        cell = xxhash64(
            *keys, boxes.point_to_cell(col("point"), axes, cell_size)
        ).alias("cell")
        probe_cells = probes.withColumnRenamed("probe", "point").select(
            cell, cells_per_probe, lit(0)
        )
        target_cells = targets.withColumnRenamed("target", "point").select(
            cell, lit(0), lit(1)
        )
        by_cell = probe_cells.union(target_cells).toDF("cell", "a", "b").groupBy("cell")
        counts = by_cell.agg(
            F.sum(probe_count).alias("a"), F.sum(target_count).alias("b")
        )
        pairs_per_row = (
            counts.agg(
                F.sum(probe_count * target_count) / F.sum(probe_count + target_count)
            ).first()[0]
            or 0
        )
        if pairs_per_row <= _comparison_budget(targets):
            break
        radii.insert(0, radii[0] / _REFINEMENT_FACTOR**2)
    return radii


def nearest(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    radii: Sequence[float],
    allowed: PairPredicate,
    slack: float = 0.0,
) -> DataFrame:
    """Return the nearest ``target`` with matching keys, and its ``distance``, per distinct ``probe``.

    Probes and targets are shuffled once, by tile. Within a tile the search expands through ``radii``
    (see :func:`choose_search_radii`), stopping for each probe once it has a match. Probes with no
    match within the largest radius are dropped. A probe may appear under several key values.

    Args:
        allowed: additional predicate that a probe-target pair must satisfy.
        slack: distances within this tolerance of the minimum are ties; the smallest target is chosen.
    """
    probe = col("probe")
    target = col("target")
    distance = col("distance")
    tile_size = radii[-1] * _TILE_SIZE_RADII or 1
    margin = boxes.cell_size_for_radius(radii[-1]) / 2
    for axis in axes:
        tile_range = (
            floor((probe[axis] + offset) / tile_size) for offset in (-margin, margin)
        )
        probes = probes.withColumn(f"tile_{axis}", explode(sequence(*tile_range)))
        targets = targets.withColumn(f"tile_{axis}", floor(target[axis] / tile_size))
    lists = _join_cell_lists(
        probes.withColumns(
            {"low": probe[axes[-1]] - margin, "high": probe[axes[-1]] + margin}
        ),
        targets.withColumns({"low": target[axes[-1]], "high": target[axes[-1]]}),
        [*keys, *(f"tile_{axis}" for axis in axes)],
    )

    task_radii = [radii[-1]]
    while task_radii[0] > radii[0] / _REFINEMENT_FACTOR**_IN_TASK_REFINEMENTS:
        task_radii.insert(0, task_radii[0] / _REFINEMENT_FACTOR)
    kernel = partial(
        _nearest_in_lists, axes=axes, reaches=task_radii, allowed=allowed, slack=slack
    )
    output_types = dict(probes.select("probe").dtypes + targets.select("target").dtypes)
    return (
        flat_map(lists, [], kernel, output_types | {"distance": "double"})
        .withColumn("least", F.min(distance).over(Window.partitionBy("probe")))
        .where(distance <= col("least") + slack)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("probe").orderBy("target"))
        )
        .where("rank = 1")
        .select("probe", "target", "distance")
    )


def find_set_pairs_within_radius(
    left: DataFrame, right: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Return pairs of left and right point sets with matching keys that come within ``radius``.

    Each input row has a 2D ``point`` and a ``member`` column identifying its set. The result has
    ``left_member`` and ``right_member``, plus one ``left_point`` and ``right_point`` within range.
    Bounding boxes are compared instead of points, and only unresolved ones are subdivided.
    """
    pair_keys = [*keys, "left_member", "right_member"]
    points_by_side, cell_size = {"left": left, "right": right}, radius * 1.001

    def build_boxes(side: str, cell_size: float) -> DataFrame:
        point = col("point")
        cell, parent = (
            boxes.point_to_cell(point, PLANE, s)
            for s in (cell_size, cell_size * _REFINEMENT_FACTOR)
        )
        westernmost = record(x=F.min(point["x"]), y=min_by(point["y"], point["x"]))
        cell_boxes = (
            points_by_side[side]
            .groupBy(*keys, "member", cell.alias("cell"), parent.alias("parent"))
            .agg(
                boxes.bounding_box(point, PLANE).alias("box"),
                westernmost.alias("point"),
            )
        )
        return cell_boxes.toDF(
            *keys, *(f"{side}_{column}" for column in cell_boxes.columns[len(keys) :])
        )

    x, y = col("left_cell.x"), col("left_cell.y")
    adjacent_cells = array(
        *(record(x=x + dx, y=y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1))
    )
    pairs = build_boxes("left", cell_size).withColumn(
        "right_cell", explode(adjacent_cells)
    )
    pairs = pairs.join(build_boxes("right", cell_size), [*keys, "right_cell"])

    matches_by_level = []
    box_distance = boxes.min_box_distance(col("left_box"), col("right_box"), PLANE)
    is_match = boxes.distance(col("left_point"), col("right_point"), PLANE) <= radius
    while True:
        pairs = materialize(pairs.where(box_distance <= radius))
        point_pair = F.min(struct("left_point", "right_point")).alias("proof")
        matched = (
            pairs.where(is_match)
            .groupBy(*pair_keys)
            .agg(point_pair)
            .select(*pair_keys, "proof.*")
        )
        matches_by_level.append(matched)
        parent_cols = (
            col(f"{side}_cell").alias(f"{side}_parent") for side in points_by_side
        )
        unresolved = materialize(
            pairs.join(matched, pair_keys, "anti").select(*pair_keys, *parent_cols)
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, matches_by_level)

        pairs = unresolved
        for side, points in points_by_side.items():
            parent_keys = [*keys, f"{side}_member", f"{side}_parent"]
            cells_to_split = measured(
                unresolved.select(*parent_keys).distinct().toDF(*keys, "member", "cell")
            )
            with_cell = points.withColumn(
                "cell", boxes.point_to_cell(col("point"), PLANE, cell_size)
            )
            points_by_side[side] = with_cell.join(
                cells_to_split, cells_to_split.columns, "semi"
            ).drop("cell")
            pairs = pairs.join(
                build_boxes(side, cell_size / _REFINEMENT_FACTOR), parent_keys
            )
        cell_size /= _REFINEMENT_FACTOR


def count_active_stops(
    probes: DataFrame, stops: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Count the stops within ``radius`` that are active at each ``probe``'s time, per ``owner``.

    The count is returned as ``present``. A ``probe`` is a 3D point with a ``second``. A ``stop`` is
    a point active from ``start`` (inclusive) to ``end`` (exclusive). Stops are grouped into boxes by
    ``layer`` and the cell of their ``home``. Stops in sparse boxes are counted individually, by
    ``owner``. A dense box that crosses a probe's search boundary is subdivided. One fully inside is
    counted with a running total over time, with its layer as the owner; in that case a stop counts
    only from ``adds_from``, so overlapping stops with the same home can be counted once.
    """
    probe, stop = col("probe"), col("stop")
    cell_size = boxes.cell_size_for_radius(radius * (1 + HOME_RADIUS_RATIO))
    null_layer = lit(None).cast(stops.schema["stop"].dataType["layer"].dataType)
    root_nodes = transform(
        boxes.neighbor_cells(probe, SPACE, cell_size),
        lambda c: _tree_node(null_layer, c),
    )
    repartitioned = probes.repartition(
        probes.sparkSession.sparkContext.defaultParallelism, "probe"
    )
    pending_probes = repartitioned.select(
        *keys, "probe", explode(root_nodes).alias("parent")
    )
    stops = stops.withColumn(
        "node",
        _tree_node(null_layer, boxes.point_to_cell(stop["home"], SPACE, cell_size)),
    )

    is_enclosed = (
        boxes.max_box_distance(boxes.point_to_box(probe), col("box"), SPACE) <= radius
    )
    # Stops with a null owner aggregate to one row per probe, so a box can hold many more of them.
    is_large = col("size") > max_group_rows(stops.sparkSession) * _DENSE_FRACTION
    is_large |= col("owned") > _comparison_budget(stops)
    counts = []
    while True:
        cell_size /= _REFINEMENT_FACTOR
        is_dense = is_large & lit(cell_size > radius * _MIN_RADIUS_RATIO)
        node = _tree_node(
            stop["layer"], boxes.point_to_cell(stop["home"], SPACE, cell_size)
        )
        stops = stops.withColumns({"parent": col("node"), "node": node})
        nodes = stops.groupBy(*keys, "parent", "node").agg(
            count("*").alias("size"),
            count(stop["owner"]).alias("owned"),
            *_stop_bounds_aggregates(),
        )
        dense_nodes = measured(nodes.where(is_dense))
        sparse_stops = stops.join(dense_nodes, [*keys, "node"], "anti")
        counts.append(_count_pairwise(pending_probes, sparse_stops, keys, radius))
        if dense_nodes.isEmpty():
            break
        candidates = pending_probes.join(dense_nodes, [*keys, "parent"]).where(
            _is_near_stop_bounds(radius)
        )
        stops = materialize(stops.join(dense_nodes, [*keys, "node"], "semi"))
        counts.append(_count_over_time(candidates.where(is_enclosed), stops, keys))
        on_boundary = candidates.where(~is_enclosed).select(
            *keys, "probe", col("node").alias("parent")
        )
        pending_probes = materialize(on_boundary)
        if pending_probes.isEmpty():
            break
    by_owner = reduce(DataFrame.union, counts).groupBy(*keys, "probe", "owner")
    return by_owner.agg(F.sum("present").alias("present"))


def _comparison_budget(rows: DataFrame) -> float:
    """Return the number of comparisons per row that is cheaper than another pass over the data."""
    return max(max_group_rows(rows.sparkSession) / 200, 8)


def _join_cell_lists(
    probes: DataFrame, targets: DataFrame, cell: list[str]
) -> DataFrame:
    """Collect ``probes`` and ``targets`` into bounded-size lists and join them on ``cell``.

    A ``probe`` and a ``target`` in the same cell share exactly one output row if their ``low`` to
    ``high`` ranges overlap. Oversized cells are split into several lists along those ranges.
    """

    def collect_lists(rows: DataFrame, item_col: str) -> DataFrame:
        groups = Sequences.of(
            rows.select(*cell, item_col, "low", "high"), cell, ["low"]
        )
        return groups.rows.groupBy(*groups.piece_keys).agg(
            collect_list(item_col).alias(f"{item_col}s"),
            F.min("low").alias(f"{item_col}_low"),
            F.max("high").alias(f"{item_col}_high"),
        )

    pairs = collect_lists(probes, "probe").join(
        collect_lists(targets, "target").hint("merge"), cell
    )
    overlapping = pairs.where("probe_low <= target_high AND target_low <= probe_high")
    return overlapping.select(*cell, "probes", "targets")


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened list elements and the source row index of each."""
    return lists.flatten(), np.arange(len(lists)).repeat(lists.value_lengths())


def _chunk_by_pair_count(pair_counts: np.ndarray) -> list[np.ndarray]:
    """Split item indices into consecutive chunks with a bounded total pair count."""
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _MAX_PAIRS_PER_CHUNK)) + 1
    )
    return np.split(np.arange(len(pair_counts)), split_indices)


def _nearest_in_lists(
    batch: pa.RecordBatch,
    axes: Sequence[str],
    reaches: Sequence[float],
    allowed: PairPredicate,
    slack: float,
) -> Records:
    """Find each probe's nearest targets in its row, keeping the smallest target per tied distance."""
    (probes, probe_row), (targets, target_row) = (
        _flatten_lists(batch[n]) for n in ("probes", "targets")
    )
    probe_coords, target_coords = (
        np.stack([s.field(axis).to_numpy() for axis in axes]) for s in (probes, targets)
    )
    min_distance = np.full(len(probes), np.inf)
    pending = np.arange(len(probes))
    matches = []
    sort_keys = [(name, "ascending") for name in targets.type.names]
    for radius in reaches:
        cutoff = min(radius + slack, reaches[-1])
        for pairs in _iter_pairs_within_radius(
            probe_coords[:, pending],
            probe_row[pending],
            target_coords,
            target_row,
            cutoff,
        ):
            pairs["probe"] = pending[pairs["probe"]]
            pairs = select_records(
                pairs,
                allowed(probes.take(pairs["probe"]), targets.take(pairs["target"])),
            )
            np.minimum.at(min_distance, pairs["probe"], pairs["distance"])
            best = min_distance[pairs["probe"]]
            tied = select_records(
                pairs, (best <= radius) & (pairs["distance"] <= best + slack)
            )
            tied_targets = pa.RecordBatch.from_struct_array(
                targets.take(tied["target"])
            )
            tied = select_records(
                tied, pc.sort_indices(tied_targets, sort_keys).to_numpy()
            )
            _, first_indices = np.unique(
                tied["probe"] + 1j * tied["distance"], return_index=True
            )
            matches.append(select_records(tied, first_indices))
        if not len(pending := pending[min_distance[pending] > radius]):
            break
    matches = concat_records(matches)
    matched_points = {
        "probe": probes.take(matches["probe"]),
        "target": targets.take(matches["target"]),
    }
    return matches | matched_points | {"owner": probe_row[matches["probe"]]}


def _iter_pairs_within_radius(
    probe_coords: np.ndarray,
    probe_row: np.ndarray,
    target_coords: np.ndarray,
    target_row: np.ndarray,
    radius: float,
) -> Iterator[Records]:
    """Yield same-row pairs within ``radius`` in chunks, keeping each probe's pairs in one chunk."""

    def hash_cell(row: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Hash cells so that neighbours along the last axis get consecutive values."""
        prefix_hash = reduce(
            lambda acc, index: (acc + index) * _HASH_MULTIPLIER,
            cell[:-1],
            row * _HASH_MULTIPLIER,
        )
        return (prefix_hash >> 2) + cell[-1]

    cell_size = boxes.cell_size_for_radius(radius) or 1
    target_hashes = hash_cell(
        target_row, np.floor(target_coords / cell_size).astype(np.int64)
    )
    order = np.argsort(target_hashes)
    corner = np.floor(probe_coords / cell_size - 0.5).astype(np.int64)
    offsets = [
        np.array([*offset, 0])[:, None]
        for offset in product((0, 1), repeat=len(probe_coords) - 1)
    ]
    probe_hashes = np.column_stack(
        [hash_cell(probe_row, corner + offset) for offset in offsets]
    )
    starts, ends = np.searchsorted(
        target_hashes[order], [probe_hashes, probe_hashes + 2]
    )
    for chunk in _chunk_by_pair_count((ends - starts).sum(axis=1)):
        range_idx, sorted_idx = expand_ranges(
            starts[chunk].ravel(), ends[chunk].ravel()
        )
        probe_idx, target_idx = chunk[range_idx // len(offsets)], order[sorted_idx]
        distance = np.sqrt(
            sum(
                (a[probe_idx] - b[target_idx]) ** 2
                for a, b in zip(probe_coords, target_coords)
            )
        )
        is_match = (distance <= radius) & (
            probe_row[probe_idx] == target_row[target_idx]
        )
        yield select_records(
            {"probe": probe_idx, "target": target_idx, "distance": distance}, is_match
        )


def _tree_node(layer: Column, cell: Column) -> Column:
    return record(layer=layer, cell=cell)


def _stop_bounds_aggregates() -> list[Column]:
    stop = col("stop")
    box = boxes.bounding_box(stop, SPACE).alias("box")
    return [
        F.min(stop["start"]).alias("opens"),
        F.max(stop["end"]).alias("closes"),
        box,
    ]


def _is_near_stop_bounds(radius: float) -> Column:
    probe = col("probe")
    in_time_range = (col("opens") <= probe["second"]) & (
        probe["second"] < col("closes")
    )
    return in_time_range & (
        boxes.min_box_distance(boxes.point_to_box(probe), col("box"), SPACE) <= radius
    )


def _count_pairwise(
    probes: DataFrame, stops: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Count stops per probe, joining both as lists per ``parent`` to avoid shuffling pairs."""
    join_keys = [*keys, "parent"]
    stop_bounds = measured(stops.groupBy(*join_keys).agg(*_stop_bounds_aggregates()))
    nearby_probes = materialize(
        probes.join(stop_bounds, join_keys)
        .where(_is_near_stop_bounds(radius))
        .select(*join_keys, "probe")
    )
    second = col("probe.second")
    stop = col("stop")
    pruned_stop = record(
        **{field: stop[field] for field in (*SPACE, "start", "end", "owner")}
    )
    lists = _join_cell_lists(
        nearby_probes.withColumns({"low": second, "high": second}),
        stops.withColumns(
            {"target": pruned_stop, "low": stop["start"], "high": stop["end"]}
        ),
        join_keys,
    )
    output_types = dict(
        nearby_probes.select("probe").dtypes
        + stops.select(stop["owner"].alias("whose")).dtypes
    )
    kernel = partial(_count_in_lists, radius=radius)
    counts = flat_map(lists, keys, kernel, output_types | {"present": "bigint"})
    return counts.withColumnRenamed("whose", "owner")


def _count_in_lists(batch: pa.RecordBatch, radius: float) -> Records:
    """Count nearby stops, comparing each only with same-row probes inside its active interval."""
    (probes, probe_row), (stops, stop_row) = (
        _flatten_lists(batch[n]) for n in ("probes", "targets")
    )
    time_keys = (probe_row << 32) + probes.field("second").to_numpy()
    order = np.argsort(time_keys)
    intervals = [
        (stop_row << 32) + stops.field(bound).to_numpy() for bound in ("start", "end")
    ]
    starts, ends = np.searchsorted(time_keys[order], intervals)
    coords = [
        (probes.field(axis).to_numpy()[order], stops.field(axis).to_numpy())
        for axis in SPACE
    ]
    encoded_owners = stops.field("owner").dictionary_encode()
    owner_values = encoded_owners.dictionary
    owner_codes = encoded_owners.indices.fill_null(-1).to_numpy()

    null_owner_counts = np.zeros(len(probes), np.int64)
    probe_owner_keys = []
    for chunk in _chunk_by_pair_count(np.maximum(ends - starts, 0)):
        stop_idx, probe_idx = expand_ranges(starts[chunk], ends[chunk])
        is_near = (
            np.sqrt(sum((p[probe_idx] - s[chunk][stop_idx]) ** 2 for p, s in coords))
            <= radius
        )
        probe_idx, owner_idx = probe_idx[is_near], owner_codes[chunk][stop_idx[is_near]]
        np.add.at(null_owner_counts, probe_idx[owner_idx < 0], 1)
        probe_owner_keys.append(
            probe_idx[owner_idx >= 0] << 32 | owner_idx[owner_idx >= 0]
        )

    unique_keys, owner_counts = np.unique(
        np.concatenate(probe_owner_keys), return_counts=True
    )
    null_owner_probes = np.flatnonzero(null_owner_counts)
    probe_idx = order[np.append(null_owner_probes, unique_keys >> 32)]
    matched_owners = owner_values.take(unique_keys & 0xFFFFFFFF)
    return {
        "owner": probe_row[probe_idx],
        "probe": probes.take(probe_idx),
        "whose": pa.concat_arrays(
            [pa.nulls(len(null_owner_probes), owner_values.type), matched_owners]
        ),
        "present": np.append(null_owner_counts[null_owner_probes], owner_counts),
    }


def _count_over_time(
    probe_nodes: DataFrame, stops: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each probe to its box's running total of stops, which has at most one row per second."""
    join_keys = [*keys, "node", "second"]
    arrival = record(second=col("stop.adds_from"), change=1)
    departure = record(second=col("stop.end"), change=-1)
    probe_times = probe_nodes.select(*keys, "node", "probe.second", "probe")
    deltas = (
        stops.select(*keys, "node", inline(array(arrival, departure)))
        .union(probe_times.select(*join_keys, lit(0)))
        .groupBy(*join_keys)
        .agg(F.sum("change").alias("change"))
    )
    active_count = F.sum("change").over(
        Window.partitionBy(*keys, "node").orderBy("second")
    )
    probe_counts = probe_times.join(
        deltas.withColumn("present", active_count), join_keys
    )
    return probe_counts.select(*keys, "probe", "node.layer", "present")
