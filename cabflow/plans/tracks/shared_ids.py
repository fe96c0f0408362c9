"""Split the pings of an id shared by several vehicles into one track per vehicle.

Each ping's speed, heading and reporting period predict the position and time of the tracker's next
report. The ping is linked to the best match for that prediction, unless another ping matches that
candidate more closely. Unmatched pings are retried, allowing for missed reports, until no links are
added. The end of a chain is then linked to a chain that starts at the same position within an hour;
a later or more distant start is usually a different vehicle. Each connected component is a track.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    cos,
    explode,
    least,
    lit,
    radians,
    row_number,
    sin,
    struct,
    when,
)

from cabflow.functions.arrays import record
from cabflow.functions.clock import second_of_day
from cabflow.functions.geo import mercator_x, mercator_y, is_projectable_position
from cabflow.functions.kinematics import MAX_PLAUSIBLE_KMH
from cabflow.functions.kinematics_numpy import Positions
from cabflow.operators.components import connected_components
from cabflow.operators.joins import measured
from cabflow.operators.proximity import nearest, choose_search_radii
from cabflow.operators.sequences import Sequences
from cabflow.operators.tracks import VEHICLE_DAY_KEYS, is_usable, vehicle_day_columns
from cabflow.plans.tracks.quality import (
    SECONDS_RUNNING,
    reporting_period,
    shared_id_report,
)
from cabflow.runtime import materialize

_AXES = ("x", "y", "t")


class _MatchConfig(NamedTuple):
    """Parameters for matching a report to its successor.

    Attributes:
        worst_fit: maximum distance from the prediction, in metres.
        waits: expected delays in seconds; defaults to the tracker's reporting period.
        metres_per_second: weight that converts a time error in seconds to a distance in metres.
    """

    worst_fit: float
    waits: Sequence[int] = ()
    metres_per_second: float = 25.0


# The first pass is the cheapest and links most pings.
_CLOSE = _MatchConfig(200)
_LOOSE = _MatchConfig(700)
_MISSED_REPORTS_CONFIG = _MatchConfig(
    1200, [SECONDS_RUNNING * periods for periods in range(1, 7)]
)

# A stationary vehicle reappears within the GPS error of its last position.
_LONG_GAP_CONFIG = _MatchConfig(18, [0], metres_per_second=0.005)


def split_shared_tracks(pings: DataFrame) -> DataFrame:
    """Apply :func:`split_tracks` to the ids flagged by :func:`shared_id_report`."""
    suspected_ids = (
        shared_id_report(pings).where("suspected").select(col("id").alias("vehicle_id"))
    )
    return split_tracks(pings.join(measured(suspected_ids), "vehicle_id", "semi"))


def split_tracks(pings: DataFrame) -> DataFrame:
    """Return every usable ping with the ``track_id`` of the vehicle that most likely sent it.

    No track contains an implausibly fast step or crosses midnight. Position outliers and pings that
    cannot be projected each get their own track. With ``track_id`` as the vehicle id, the result is
    a ping table from which trips can be built.
    """
    report_keys = ["second", "lat", "lon"]
    usable_pings = pings.where(is_usable()).select(
        "*", *vehicle_day_columns(), second_of_day(col("date_time")).alias("second")
    )
    deduplicated = usable_pings.groupBy(*VEHICLE_DAY_KEYS, *report_keys).agg(
        F.max(when(col("speed") <= MAX_PLAUSIBLE_KMH, col("speed"))).alias("speed"),
        F.max("heading").alias("heading"),
        F.max("engine_acc").alias("engine_acc"),
    )
    numbered = Sequences.of(
        deduplicated, VEHICLE_DAY_KEYS, report_keys, sized_by=usable_pings
    ).numbered("node")
    reports = materialize(numbered.rows)

    projectable = reports.where(is_projectable_position(col("lat"), col("lon")))
    linker = _TrackLinker(projectable)
    linker.link(_CLOSE)
    linker.link(_LOOSE)
    linker.link(_MISSED_REPORTS_CONFIG, exhaustive=True)
    linker.set_lone_reports_aside()
    linker.link(_LONG_GAP_CONFIG, exhaustive=True)
    links = materialize(reduce(DataFrame.union, linker.links))

    components = reports.join(
        connected_components(links, VEHICLE_DAY_KEYS),
        [*VEHICLE_DAY_KEYS, "node"],
        "left",
    )
    track_id = concat_ws("/", "id", "trip_date", coalesce("component", "node"))
    tracks = components.select(
        *VEHICLE_DAY_KEYS, *report_keys, track_id.alias("track_id")
    )
    return usable_pings.join(tracks, [*VEHICLE_DAY_KEYS, *report_keys]).select(
        "track_id", *pings.columns
    )


class _TrackLinker:
    """Accumulates ``links`` and tracks the reports that still lack a successor or predecessor."""

    def __init__(self, reports: DataFrame) -> None:
        self.links = [
            reports.limit(0).selectExpr(*VEHICLE_DAY_KEYS, "node AS a", "node AS b")
        ]
        self._ends = self._starts = reports

    def link(self, config: _MatchConfig, exhaustive: bool = False) -> None:
        """Run one matching pass and add its links; if ``exhaustive``, repeat until none are found.

        The candidate set only shrinks, so a report is retried only if its best candidate was
        assigned to a closer match.
        """
        pending, link_batches = self._ends, []
        while not pending.isEmpty():
            matches = materialize(_find_best_matches(pending, self._starts, config))
            link_batches.append(
                new_links := matches.where("wins").select(*VEHICLE_DAY_KEYS, "a", "b")
            )
            self._starts = _exclude_reports(
                self._starts, new_links.withColumnRenamed("b", "node")
            )
            if not exhaustive:
                break
            rejected = matches.where("NOT wins").withColumnRenamed("a", "node")
            pending = materialize(
                pending.join(rejected, [*VEHICLE_DAY_KEYS, "node"], "semi")
            )
        if link_batches:
            self.links.append(new_links := reduce(DataFrame.union, link_batches))
            self._ends = _exclude_reports(
                self._ends, new_links.withColumnRenamed("a", "node")
            )

    def set_lone_reports_aside(self) -> None:
        """Exclude reports with no links from further matching, as they are most likely outliers."""
        ends, starts = self._ends, self._starts
        self._ends, self._starts = _exclude_reports(ends, starts), _exclude_reports(
            starts, ends
        )


def _exclude_reports(reports: DataFrame, excluded: DataFrame) -> DataFrame:
    return materialize(reports.join(excluded, [*VEHICLE_DAY_KEYS, "node"], "anti"))


def _find_best_matches(
    ends: DataFrame, starts: DataFrame, config: _MatchConfig
) -> DataFrame:
    """Match each end ``a`` to its best start ``b``; ``wins`` flags the best end for each start."""
    delays = config.waits or [reporting_period(~col("engine_acc").eqNullSafe(0))]
    probes = ends.withColumn("wait", explode(array(*map(lit, delays)))).select(
        *VEHICLE_DAY_KEYS, _extrapolate_report(col("wait"), config).alias("probe")
    )
    targets = starts.select(
        *VEHICLE_DAY_KEYS, _extrapolate_report(lit(0), config).alias("target")
    )

    probe, target = col("probe"), col("target")
    radii = choose_search_radii(
        probes, targets, VEHICLE_DAY_KEYS, _AXES, config.worst_fit, finest=1.0
    )
    fit = record(misfit=col("distance"), a=probe["node"], b=target["node"]).alias("fit")
    candidates = nearest(
        probes, targets, VEHICLE_DAY_KEYS, _AXES, radii, _is_plausible_successor
    ).select("probe.*", fit)
    best_per_end = candidates.groupBy(*VEHICLE_DAY_KEYS, "fit.a").agg(
        F.min("fit").alias("fit")
    )
    matches = best_per_end.select(*VEHICLE_DAY_KEYS, "fit.*")
    start_window = Window.partitionBy(*VEHICLE_DAY_KEYS, "b").orderBy("misfit", "a")
    return matches.select(
        *VEHICLE_DAY_KEYS,
        "a",
        "b",
        (row_number().over(start_window) == 1).alias("wins"),
    )


def _is_plausible_successor(ends: pa.StructArray, starts: pa.StructArray) -> np.ndarray:
    """Return whether each start is later than its end and reachable at a plausible speed."""
    elapsed = starts.field("second").to_numpy() - ends.field("second").to_numpy()
    positions = Positions(
        *(np.append(ends.field(axis), starts.field(axis)) for axis in ("lat", "lon"))
    )
    km = positions.km(slice(len(ends)), slice(len(ends), None))
    return (elapsed > 0) & (km * 3600 < elapsed * MAX_PLAUSIBLE_KMH)


def _extrapolate_report(seconds: Column, config: _MatchConfig) -> Column:
    """Extrapolate a report ``seconds`` ahead by dead reckoning.

    Travel time is capped at ``SECONDS_RUNNING``, beyond which speed and heading are unreliable.
    """
    metres = col("speed") / 3.6 * least(seconds, lit(SECONDS_RUNNING))
    east, north = (
        coalesce(metres * f(radians("heading")), lit(0.0)) for f in (sin, cos)
    )
    return struct(
        *(*VEHICLE_DAY_KEYS, "node", "second", "lat", "lon"),
        (mercator_x(col("lon")) + east).alias("x"),
        (mercator_y(col("lat")) + north).alias("y"),
        ((col("second") + seconds) * config.metres_per_second).alias("t"),
    )
