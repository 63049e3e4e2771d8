"""Rules that define which points are linked in a proximity search.

A rule's predicates compare a point's coordinates with a group's bounding box, given by the
``min_`` and ``max_`` columns of each coordinate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.geo import cartesian_m, chord_m

_SPACE = "xyz"


@dataclass(frozen=True)
class GridAxis:
    """A point's position and neighbour search range along one grid axis, in cell units."""

    place: Column
    lowest: Column
    highest: Column


@dataclass(frozen=True)
class SpatialLinkRule:
    """Links points, given by ``lat`` and ``lon``, that are at most ``radius_m`` apart.

    Points must also have equal values in the ``within`` columns.
    """

    radius_m: float
    within: tuple[str, ...] = field(default=(), kw_only=True)

    # Chosen so that splitting a cell yields a few dozen non-empty subcells.
    splits_per_axis: ClassVar[int] = 4

    def coordinates(self) -> dict[str, Column]:
        return cartesian_m()

    def axes(self) -> list[GridAxis]:
        positions = [F.col(name) / (2 * self.radius_m) for name in _SPACE]
        return [
            GridAxis(position, position - 0.5, position + 0.5) for position in positions
        ]

    def meeting_places(self) -> list[Column]:
        """Return arrays of bucket keys; points that share a key in every array are always linked.

        The spatial keys are the point's cells in two offset grids, with cubic cells just small
        enough to guarantee a link.
        """
        cell_size = 0.99 * self.radius_m / math.sqrt(3)

        def cell_key(grid: int) -> Column:
            return F.array(
                F.lit(grid), *(F.floor(F.col(c) / cell_size + grid / 2) for c in _SPACE)
            )

        return [*map(F.array, self.within), F.array(cell_key(0), cell_key(1))]

    def reaches_all(self) -> Column:
        """Check whether the point is linked to every point in the group."""
        return self._in_reach(
            [f"greatest({c} - min_{c}, max_{c} - {c})" for c in _SPACE]
        )

    def may_reach(self) -> Column:
        """Check whether the point could be linked to any point in the group."""
        return self._in_reach(
            [f"greatest(min_{c} - {c}, {c} - max_{c}, 0D)" for c in _SPACE]
        )

    def is_tight(self) -> Column:
        """Check whether the bounding box guarantees that the group's points are pairwise linked."""
        return self._in_reach([f"max_{c} - min_{c}" for c in _SPACE])

    def _in_reach(self, offsets: Sequence[str]) -> Column:
        squared_distance = sum(offset * offset for offset in map(F.expr, offsets))
        return squared_distance <= chord_m(self.radius_m) ** 2


@dataclass(frozen=True)
class SpatiotemporalLinkRule(SpatialLinkRule):
    """Links nearby points whose time intervals, from ``start`` to ``end``, also overlap.

    Every interval must have a positive duration of at most ``longest_seconds``.
    """

    start: str
    end: str
    longest_seconds: int

    splits_per_axis: ClassVar[int] = 2
    ticks_per_longest: ClassVar[int] = 24

    def coordinates(self) -> dict[str, Column]:
        interval = {
            "since": F.unix_micros(self.start),
            "until": F.unix_micros(self.end),
        }
        return {**super().coordinates(), **interval}

    def axes(self) -> list[GridAxis]:
        start, end = self._spell()
        duration_axis = GridAxis((end - start) / 2, F.lit(0), F.lit(0))
        return [*super().axes(), GridAxis(start, start - 1, end), duration_axis]

    def meeting_places(self) -> list[Column]:
        """Extend the bucket keys with the evenly spaced time ticks inside the interval."""
        start_tick, end_tick = (
            F.floor(bound * self.ticks_per_longest) for bound in self._spell()
        )
        return [
            *super().meeting_places(),
            F.when(start_tick < end_tick, F.sequence(start_tick + 1, end_tick)),
        ]

    def reaches_all(self) -> Column:
        return super().reaches_all() & F.expr("max_since < until AND since < min_until")

    def may_reach(self) -> Column:
        return super().may_reach() & F.expr("min_since < until AND since < max_until")

    def is_tight(self) -> Column:
        return super().is_tight() & F.expr("max_since < min_until")

    def _spell(self) -> list[Column]:
        """Return the interval's start and end, in units of ``longest_seconds``."""
        return [
            F.col(bound) / (self.longest_seconds * 1e6) for bound in ("since", "until")
        ]
