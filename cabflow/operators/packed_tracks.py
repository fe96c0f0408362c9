"""Daily tracks packed into bounded-length arrays, for logic that must process pings in order.

A typical vehicle-day is one row. An oversized one, such as an ID shared by many cars, is split
into several rows (pieces) that are processed in parallel; :meth:`PackedTracks.settle` computes the
initial state that each piece would have in a sequential pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from cabflow.functions import vectorized
from cabflow.functions.vectorized import (
    Fields,
    Records,
    expand_ranges,
    unpack_struct,
    unpack,
)
from cabflow.operators.joins import broadcast_if_small
from cabflow.operators.sequences import PIECE, earlier_rows
from cabflow.operators.tracks import (
    PING_ORDER,
    VEHICLE_DAY_KEYS,
    build_day_tracks,
    select_usable_pings,
)
from cabflow.runtime import materialize, max_group_rows

PIECE_KEYS = [*VEHICLE_DAY_KEYS, PIECE]

# Parquet is read in batches of thousands of rows, so only a file size limit bounds memory use.
_PINGS_PER_FILE = 400_000


class PieceBatch:
    """A batch of :class:`PackedTracks` rows, unpacked as input to a kernel.

    ``pings`` holds the concatenated pings of all pieces, each with its point ``index``. The other
    attributes have one value per piece; ``starts`` and ``stops`` are offsets into ``pings``.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.batch = batch
        self.pings, offsets = unpack(batch["pings"])
        self.starts = offsets[:-1]
        self.stops = offsets[1:]
        self.first_index = batch["first_index"].to_numpy()
        self.own_from = self.first_index + batch["borrowed"].to_numpy()
        self.last_index = self.first_index + (self.stops - self.starts - 1)
        self.ends_day = batch["ends_day"].to_numpy(zero_copy_only=False)
        self._shift = self.starts - self.first_index
        self.pings["index"] = np.arange(offsets[-1]) - self._shift[self.pings["owner"]]

    def __len__(self) -> int:
        return len(self.starts)

    def place(self, piece_ids: np.ndarray, point_indexes: np.ndarray) -> np.ndarray:
        """Convert point indexes to offsets into ``pings``, clamped to each piece's bounds."""
        return np.clip(
            point_indexes + self._shift[piece_ids],
            self.starts[piece_ids],
            self.stops[piece_ids] - 1,
        )

    def own_pings(
        self, piece_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand inclusive point index ranges to the range ID and offset of each piece's pings.

        The overlap ping copied from the previous piece is excluded.
        """
        low = np.maximum(low, self.own_from[piece_ids])
        high = np.minimum(high, self.last_index[piece_ids])
        return expand_ranges(
            low + self._shift[piece_ids], high + self._shift[piece_ids] + 1
        )

    def context(self, name: str) -> Records | None:
        """Return the named context column of split days' pieces, or ``None`` for unsplit days."""
        if name not in self.batch.schema.names:
            return None
        column = self.batch[name]
        return (
            unpack(column)[0]
            if pa.types.is_list(column.type)
            else unpack_struct(column)
        )


@dataclass(frozen=True)
class PackedTracks:
    """Tracks stored as one row per piece of a vehicle-day.

    ``pings`` holds the piece's pings in order, prefixed with the last ping of the previous piece,
    so every pair of consecutive pings is in exactly one piece. ``first_index`` is the point index
    of ``pings[0]``, ``borrowed`` is 1 if that ping belongs to the previous piece, and ``ends_day``
    flags the day's last piece.

    Attributes:
        whole: the unsplit vehicle-days, each a single piece.
        cut: the pieces of split vehicle-days, or ``None`` if there are none.
        cut_rows: an upper bound on the row count of ``cut``.
    """

    whole: DataFrame
    cut: DataFrame | None = None
    cut_rows: int = 0

    @classmethod
    def of(cls, pings: DataFrame) -> PackedTracks:
        """Build packed tracks from the usable pings in a ping table."""
        tracks = build_day_tracks(pings)
        if not tracks.pieces:
            return cls(_pack_unsplit_days(tracks.rows))

        unsplit_days = _pack_unsplit_days(tracks.rows.where(col(PIECE) == 0))
        split_pings = tracks.rows.where(col(PIECE) > 0)
        piece_offsets = broadcast_if_small(
            _compute_piece_offsets(split_pings), tracks.pieces
        )
        pings_with_overlap = concat(array_compact(array("_before")), col("pings"))
        packed = (
            _pack_pings(split_pings, PIECE_KEYS)
            .join(piece_offsets, PIECE_KEYS)
            .withColumn("pings", pings_with_overlap)
        )
        return cls(unsplit_days, materialize(packed.drop("_before")), tracks.pieces)

    def flat_map(
        self, kernel: Callable[[PieceBatch], Records], fields: Fields
    ) -> DataFrame:
        """Apply a kernel to all pieces and return its records with their vehicle-day keys."""
        result = map_pieces(self.whole, kernel, fields)
        if self.cut is not None:
            result = result.union(map_pieces(self.cut, kernel, fields))
        return result.drop(PIECE)

    def filed_by_day(self, path: str) -> PackedTracks:
        """Write the split pieces and their context to a new directory, partitioned by date."""
        if self.cut is None:
            return self
        spark = self.cut.sparkSession
        records_per_file = max(_PINGS_PER_FILE // max_group_rows(spark), 1)
        writer = self.cut.write.option("maxRecordsPerFile", records_per_file)
        writer.partitionBy("trip_date").parquet(path)
        return replace(self, cut=spark.read.schema(self.cut.schema).parquet(path))

    def of_day(self, day: date, pings: DataFrame) -> PackedTracks:
        """Build one day's tracks from its pings, reusing the split pieces and their context."""
        usable_pings = select_usable_pings(pings)
        if self.cut is None:
            return PackedTracks(_pack_unsplit_days(usable_pings))
        split_pieces = self.cut.where(col("trip_date") == day)
        split_keys = broadcast_if_small(
            split_pieces.select(*VEHICLE_DAY_KEYS), self.cut_rows
        )
        return replace(
            self,
            whole=_pack_unsplit_days(
                usable_pings.join(split_keys, VEHICLE_DAY_KEYS, "anti")
            ),
            cut=split_pieces,
        )

    def attach(
        self, context: DataFrame, max_records: int | None = None
    ) -> PackedTracks:
        """Left-join a context table, keyed by piece or by vehicle-day, onto the split pieces.

        Args:
            max_records: an upper bound on the records in ``context``, if it has several per piece.
        """
        join_keys = [key for key in PIECE_KEYS if key in context.columns]
        hinted_context = broadcast_if_small(context, max_records or self.cut_rows)
        return replace(self, cut=self.cut.join(hinted_context, join_keys, "left"))

    def settle(
        self,
        name: str,
        transition: Callable[[PieceBatch], tuple[Records, Records]],
        fields: Fields,
    ) -> PackedTracks:
        """Compute each piece's initial state by fixed-point iteration; attach it as ``name``.

        All pieces first run in parallel from a guessed state. Each then inherits the fields that
        earlier pieces changed, and is recomputed if that differs from the state it assumed. At
        convergence, the states exactly match those of one sequential pass. The initial state has
        only a short-lived effect on a track, so two passes are usually enough.

        Args:
            transition: returns each piece's initial and final state. Without the context it
                guesses the initial state, which must be correct for the first piece of a day.
        """
        if self.cut is None:
            return self
        field_names = list(fields)
        state_schema = dict.fromkeys(
            ("entered", "left"), vectorized.struct_type_ddl(fields)
        )

        def compute_states(pieces: PieceBatch) -> Records:
            initial_state, final_state = (
                pa.StructArray.from_arrays([state[n] for n in field_names], field_names)
                for state in transition(pieces)
            )
            return {
                "owner": np.arange(len(initial_state)),
                "entered": initial_state,
                "left": final_state,
            }

        is_consistent = col(name) == col("entered")
        results = map_pieces(self.cut, compute_states, state_schema)
        while True:
            states = materialize(
                results.withColumn(name, _carry_forward_state(field_names))
            )
            corrected_states = states.where(~is_consistent).select(*PIECE_KEYS, name)
            if corrected_states.isEmpty():
                return self.attach(states.select(*PIECE_KEYS, name))
            stale_pieces = self.attach(corrected_states).cut.where(
                col(name).isNotNull()
            )
            results = (
                states.where(is_consistent)
                .drop(name)
                .union(map_pieces(stale_pieces, compute_states, state_schema))
            )


def map_pieces(
    pieces: DataFrame, kernel: Callable[[PieceBatch], Records], fields: Fields
) -> DataFrame:
    """Apply a kernel to the given pieces and return its records with their piece keys."""
    return vectorized.flat_map(
        pieces,
        PIECE_KEYS,
        lambda batch: kernel(PieceBatch(batch)),
        fields,
        long_array="pings",
    )


def vehicle_day_window() -> WindowSpec:
    """Return a window partitioned by vehicle-day and ordered by piece."""
    return Window.partitionBy(*VEHICLE_DAY_KEYS).orderBy(PIECE)


def _pack_pings(pings: DataFrame, keys: list[str]) -> DataFrame:
    sorted_pings = sort_array(collect_list(struct(*PING_ORDER)))
    return pings.groupBy(*keys).agg(sorted_pings.alias("pings"))


def _pack_unsplit_days(pings: DataFrame) -> DataFrame:
    # Repartition first: pings are not clustered by key, so map-side aggregation would not help.
    packed = _pack_pings(pings.repartition(*VEHICLE_DAY_KEYS), VEHICLE_DAY_KEYS)
    single_piece_defaults = {
        PIECE: 0,
        "borrowed": 0,
        "first_index": 1,
        "ends_day": True,
    }
    return packed.withColumns(
        {name: lit(value) for name, value in single_piece_defaults.items()}
    )


def _compute_piece_offsets(split_pings: DataFrame) -> DataFrame:
    piece_stats = split_pings.groupBy(*PIECE_KEYS).agg(
        count("*").alias("size"), F.max(struct(*PING_ORDER)).alias("last")
    )
    day_window = vehicle_day_window()
    preceding_ping_count = F.sum("size").over(earlier_rows(day_window)).cast("int")
    return piece_stats.select(
        *PIECE_KEYS,
        lag("last").over(day_window).alias("_before"),
        preceding_ping_count.isNotNull().cast("int").alias("borrowed"),
        coalesce(preceding_ping_count, lit(1)).alias("first_index"),
        lead(PIECE).over(day_window).isNull().alias("ends_day"),
    )


def _carry_forward_state(field_names: list[str]) -> Column:
    """Forward-fill each field's latest change in earlier pieces, or use the day's initial value."""
    day_window = vehicle_day_window()
    initial_state = col("entered")
    final_state = col("left")

    def forward_fill(field: str) -> Column:
        change = when(final_state[field] != initial_state[field], final_state[field])
        last_change = last(change, ignorenulls=True).over(earlier_rows(day_window))
        return coalesce(
            last_change, first(initial_state[field]).over(day_window)
        ).alias(field)

    return struct(*map(forward_fill, field_names))
