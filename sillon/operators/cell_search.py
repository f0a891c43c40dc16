"""Finds the nearest cases for the plots sent to one cell of history. Runs inside tasks.

Every input is an axis, and the distance adds up the differences along the axes. Names are spaced
out on their axis and their difference is capped at the weight of a mismatch.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Distances are compared in whole steps, that is at nine decimals.
STEPS_PER_UNIT = 1e9
NOT_FOUND = np.iinfo(np.int64).max
# Most pairs are ruled out on a grid that has at most so many steps along all sides of a box together.
GRID_STEPS = 30_000

MIN_BOX_CASES = 384
PAIRS_PER_BATCH = 32_768
COARSE_PAIRS_PER_BATCH = 131_072
PLOTS_PER_BATCH = 8_192
VALUES_PER_BATCH = 32_768


@dataclass(frozen=True)
class CellSearch:
    """The columns and weights of a search for ``count`` neighbours.

    A ``reach`` below 1 leaves out the boxes that lie beyond that share of a plot's limit.
    """

    scaled: Sequence[str]
    flags: Mapping[str, float]
    names: Mapping[str, float]
    label: str
    count: int
    reach: float

    def run(self, plots: pa.Table, cases: pa.Table) -> pa.Table:
        """Each ``plot`` and its ``neighbours`` in this cell, by distance and then ``row_id``."""
        cases = cases.sort_by("row_id")
        axes = [*self.scaled, *self.flags, *self.names]
        caps = np.array([self.names.get(axis, np.inf) for axis in axes])
        asked = np.empty((len(axes), len(plots)))
        known = np.empty((len(axes), len(cases)))
        for place, axis in enumerate(axes):
            asked[place], known[place] = np.split(
                self._coordinates(axis, plots, cases), [len(plots)]
            )
        radius = plots["radius"].to_numpy()
        measurable = plots["measurable"].to_numpy()
        usual = {
            axes.index(f): plots[f"usual_{f}"].to_numpy() * w
            for f, w in self.flags.items()
        }

        chosen = np.full((len(plots), self.count), -1)
        distances = np.full(chosen.shape, np.nan)
        for members, rows in _group_by_scope(plots, cases):
            chosen[members, : len(rows)] = rows[: self.count]
            members = members[measurable[members]]
            if not len(members) or not len(rows):
                continue
            eligible = known.take(rows, axis=1)
            for axis, fills in usual.items():
                eligible[axis, np.isnan(eligible[axis])] = fills[members[0]]
            # Small boxes take time to make, which only many plots repay.
            box_size = max(MIN_BOX_CASES, 64 * math.isqrt(len(rows) // len(members)))
            halving = _build_boxes(eligible, rows, caps, box_size, self.count)
            # This copy of the cases can then be freed as soon as it is halved.
            del eligible
            boxes = list(halving)
            for part in _split_into_chunks(members, PLOTS_PER_BATCH):
                found = _find_nearest(
                    asked.take(part, axis=1), radius[part], boxes, len(cases), self
                )
                chosen[part], distances[part] = found
        return pa.table(
            {"plot": plots["plot"], "neighbours": self._lists(chosen, distances, cases)}
        )

    def _coordinates(self, axis: str, plots: pa.Table, cases: pa.Table) -> np.ndarray:
        if axis in self.names:
            return _encode_categories(axis, plots, cases) * 2 * self.names[axis]
        return np.concatenate(
            (plots[axis].to_numpy(), cases[axis].to_numpy())
        ) * self.flags.get(axis, 1.0)

    def _lists(
        self, chosen: np.ndarray, distances: np.ndarray, cases: pa.Table
    ) -> pa.ListArray:
        found = chosen >= 0
        details = cases.select(["row_id", self.label]).take(chosen[found])
        fields = [
            pa.array(distances[found], from_pandas=True),
            *(column.combine_chunks() for column in details),
        ]
        neighbours = pa.StructArray.from_arrays(
            fields, ["distance", *details.column_names]
        )
        return pa.ListArray.from_arrays(
            np.r_[0, found.sum(axis=1).cumsum()], neighbours
        )


class _BoundingBox:
    """Some nearby cases and the smallest box around them, whose ``sides`` are each axis's ends and cap."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, caps: np.ndarray) -> None:
        self.rows, self._caps = rows, caps[:, None]
        self._low = points.min(axis=1)[:, None]
        self._high = points.max(axis=1)[:, None]
        self.sides = np.hstack([self._low, self._high, self._caps]).tolist()
        self._varying = (self._low < self._high).ravel()
        self._points = points[self._varying]
        self._gridded = self._varying & (caps == np.inf)
        self._grid_scale = GRID_STEPS / (
            (self._high - self._low)[self._gridded].sum() + 1
        )
        self._grid = self._on_grid(points)

    def distances(self, asked: np.ndarray) -> np.ndarray:
        """The distance from each plot to each case."""
        total = self._shared_distances(asked)[:, None].repeat(len(self.rows), axis=1)
        return self._added(
            total, map(np.subtract.outer, asked[self._varying], self._points)
        )

    def pairs_within(
        self, asked: np.ndarray, room: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The plot, row and distance of at least all pairs that are at most ``room`` farther than the box."""
        apart = self._on_grid(asked)[:, :, None] - self._grid[:, None, :]
        rough = np.abs(apart, out=apart).sum(axis=0, dtype=np.int16)
        # The grid overstates a difference by less than a step on each axis.
        allowed = np.fmin(
            room * self._grid_scale + len(apart) + 1, np.iinfo(np.int16).max
        ).astype(np.int16)
        plots, cases = np.divmod(
            np.flatnonzero(rough <= allowed[:, None]), len(self.rows)
        )
        differences = asked[self._varying].take(plots, axis=1) - self._points.take(
            cases, axis=1
        )
        return (
            plots,
            self.rows[cases],
            self._added(self._shared_distances(asked)[plots], differences),
        )

    def _on_grid(self, points: np.ndarray) -> np.ndarray:
        """The place in the box that is closest to each point."""
        low = self._low[self._gridded]
        high = self._high[self._gridded]
        return (
            (np.minimum(np.maximum(points[self._gridded], low), high) - low)
            * self._grid_scale
        ).astype(np.int16)

    def _shared_distances(self, asked: np.ndarray) -> np.ndarray:
        """Each plot's distance along the axes on which all the cases agree."""
        fixed = ~self._varying
        return np.minimum(
            np.abs(asked[fixed] - self._low[fixed]), self._caps[fixed]
        ).sum(axis=0)

    def _added(
        self, total: np.ndarray, differences: Iterable[np.ndarray]
    ) -> np.ndarray:
        for term, (cap,) in zip(differences, self._caps[self._varying].tolist()):
            total += np.abs(term, out=term) if cap == np.inf else (term != 0) * cap
        return total


def _split_into_chunks(items: np.ndarray, size: int) -> list[np.ndarray]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _encode_categories(name: str, plots: pa.Table, cases: pa.Table) -> np.ndarray:
    """A number for the name of each plot and then each case. Null is a name too."""
    names = pa.concat_arrays([*plots[name].chunks, *cases[name].chunks])
    return names.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _group_by_scope(
    plots: pa.Table, cases: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The plots of each scope and the cases in it."""
    asked, known = np.hsplit(
        np.array(
            [_encode_categories(name, plots, cases) for name in ("province", "culture")]
        ),
        [len(plots)],
    )
    restricted = [plots["same_province"].to_numpy(), plots["same_crop"].to_numpy()]
    scopes, scope_of = np.unique(
        np.where(restricted, asked, -1), axis=1, return_inverse=True
    )
    for scope_no, scope in enumerate(scopes.T[:, :, None]):
        inside = ((scope < 0) | (scope == known)).all(axis=0)
        yield np.flatnonzero(scope_of == scope_no), np.flatnonzero(inside)


def _build_boxes(
    points: np.ndarray, rows: np.ndarray, caps: np.ndarray, size: int, count: int
) -> Iterator[_BoundingBox]:
    """Halve the cases along their widest axis until each part has at most ``size`` of them."""
    pending = [(points, rows)]
    while pending:
        points, rows = pending.pop()
        if len(rows) <= size:
            yield _BoundingBox(points, rows, caps)
            continue
        few_axes = _split_into_chunks(points, VALUES_PER_BATCH // len(rows) + 1)
        spreads = np.concatenate(
            [(axes - axes[:, :1]).std(axis=1) for axes in few_axes]
        )
        widest = np.minimum(spreads, caps / 2).argmax()
        values = points[widest] - points[widest, 0]
        below = values < values.mean()
        if below.any():
            pending += [
                (points.compress(side, axis=1), rows[side]) for side in (below, ~below)
            ]
        else:
            # Identical cases tie for every plot, so only the earliest can ever be chosen.
            yield _BoundingBox(points[:, :count], rows[:count], caps)


def _box_distances(asked: np.ndarray, boxes: Sequence[_BoundingBox]) -> np.ndarray:
    """How far from each box each plot lies. A side that a box shares with the one before is not measured again."""
    gaps = np.empty((len(boxes), asked.shape[1]))
    by_axis = np.empty_like(asked)
    measured = [None] * len(asked)
    for total, box in zip(gaps, boxes):
        for values, gap, side, before in zip(asked, by_axis, box.sides, measured):
            if side != before:
                low, high, cap = side
                np.abs(
                    np.subtract(values.clip(low, high, out=gap), values, out=gap),
                    out=gap,
                )
                if cap < np.inf:
                    np.minimum(gap, cap, out=gap)
        by_axis.sum(axis=0, out=total)
        measured = box.sides
    return gaps


def _find_nearest(
    asked: np.ndarray,
    radius: np.ndarray,
    boxes: Sequence[_BoundingBox],
    n_cases: int,
    search: CellSearch,
) -> tuple[np.ndarray, np.ndarray]:
    """The rows of each plot's best cases within its radius (-1 for none), and their distances."""
    count = search.count
    gaps = _box_distances(asked, boxes)
    # A distance so vast that it has no decimals left is not scaled, lest it overflow.
    per_unit = np.where(gaps.min(axis=0) < 2**53, STEPS_PER_UNIT, 1.0)
    gaps *= per_unit
    closest = gaps.min(axis=0)
    home = (gaps == closest).argmax(axis=0)
    # Counted from the closest box, a distance and a row fit one integer that orders by both.
    origin = np.floor(closest)
    best = np.full((len(home), count), NOT_FOUND)
    limit = radius * per_unit + 1

    def ranked(
        plots: np.ndarray, rows: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        steps = np.rint(distances * per_unit[plots]) - origin[plots]
        return (
            steps.clip(0, NOT_FOUND // (2 * n_cases)).astype(np.int64) * n_cases + rows
        )

    def keep_best(plots: np.ndarray, offers: np.ndarray) -> None:
        best[plots] = kept = np.partition(np.hstack([best[plots], offers]), count - 1)[
            :, :count
        ]
        limit[plots] = np.minimum(
            limit[plots], origin[plots] + kept[:, -1] // n_cases + 1
        )

    # The closest box gives each plot a tight limit, which most other boxes and their cases then fail to meet.
    for number, box in enumerate(boxes):
        for part in _split_into_chunks(
            np.flatnonzero(home == number), PAIRS_PER_BATCH // len(box.rows) + 1
        ):
            keep_best(
                part,
                ranked(
                    part[:, None], box.rows, box.distances(asked.take(part, axis=1))
                ),
            )
    for number, (box, gap) in enumerate(zip(boxes, gaps)):
        visitors = np.flatnonzero(
            (home != number) & (gap - origin <= search.reach * (limit - origin))
        )
        for part in _split_into_chunks(
            visitors, COARSE_PAIRS_PER_BATCH // len(box.rows) + 1
        ):
            room = (limit[part] * (1 + 1e-12) + 1 - gap[part]) / per_unit[part]
            plots, rows, distances = box.pairs_within(asked.take(part, axis=1), room)
            if len(plots):
                n_offers = np.bincount(plots)
                (offered,) = n_offers.nonzero()
                offers = np.full((len(offered), n_offers.max()), NOT_FOUND)
                offers[np.arange(offers.shape[1]) < n_offers[offered, None]] = ranked(
                    part[plots], rows, distances
                )
                keep_best(part[offered], offers)
    best.sort(axis=1)
    steps = origin[:, None] + best // n_cases
    return (
        np.where((best < NOT_FOUND) & (steps <= limit[:, None]), best % n_cases, -1),
        steps / per_unit[:, None],
    )
