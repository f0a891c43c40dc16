"""Partition history into cells that each fit in one task.

A cell is a ``(root, node)`` pair. Small province-and-crop blocks are packed together under one
root. An oversized block gets its own root and is split recursively along the axis of greatest
spread; ``node`` encodes the path through the tree. Splits are stored as tables and applied with
joins, so neither they nor the sample they come from need to fit on one machine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sillon.functions.sql import (
    columns,
    comma_join,
    literal,
    to_aliased_columns,
    named_struct,
)
from sillon.runtime import lookup_table, materialize

CELL_KEY_COLUMNS = ["root", "node"]
TOP_NODE = "1L"
SPLIT_FANOUT = 4
MAX_LEVELS = 30
SAMPLE_PER_CELL = 64
PREFERRED_CELLS = 150_000
MAX_GROWTH = 16

# Distances are compared at nine decimals, so a case slightly beyond a limit can still tie.
TIE_MARGIN = 2e-9


@dataclass(frozen=True)
class CellSizes:
    """Target cases per packed cell, maximum cases per cell and maximum plots per task."""

    packed_cases: int = 8_192
    max_cases: int = 131_072
    max_plots: int = 16_384


def assign_block_roots(blocks: DataFrame, sizes: CellSizes) -> DataFrame:
    """Add each block's ``root``, identified by the root's first row ID, and an ``oversized`` flag."""
    crop_window = "PARTITION BY culture ORDER BY first_row_id"
    row_offset = f"sum(if(oversized, 0, n_rows)) OVER ({crop_window}) - n_rows"
    pack_id = f"if(oversized, -row_number() OVER ({crop_window}), ({row_offset}) DIV {sizes.packed_cases})"
    return (
        blocks.selectExpr("*", f"n_rows > {sizes.max_cases} AS oversized")
        .selectExpr("*", f"{pack_id} AS pack")
        .withColumns(
            columns(root="min(first_row_id) OVER (PARTITION BY culture, pack)")
        )
        .drop("pack")
    )


def sample_predicate(modulus: int) -> str:
    """Build a predicate that samples one in ``modulus`` cases. Any multiple of ``modulus`` selects a subset."""
    return f"pmod(xxhash64(row_id), {modulus}) = 0"


@dataclass(frozen=True)
class Subdivision:
    """The split tree of the oversized blocks. Every case lies in [0, ``extents[axis]``] on each axis."""

    extents: Mapping[str, float]
    levels: Sequence[DataFrame]

    @classmethod
    def fit(
        cls,
        cases: DataFrame,
        extents: Mapping[str, float],
        max_cases: int,
        modulus: int = 1,
    ) -> "Subdivision":
        """Choose split points from a sample. Sampling affects cell balance but not search results.

        The cases may already be filtered by ``sample_predicate(modulus)``.
        """
        # Use larger cells for a very large history so that even the deepest splits can usually be broadcast.
        max_cases = min(
            max(max_cases, cases.count() * modulus // PREFERRED_CELLS),
            MAX_GROWTH * max_cases,
        )
        stride = max(max_cases // SAMPLE_PER_CELL // modulus, 1) * modulus
        sample = cases.filter(sample_predicate(stride)).select(
            *CELL_KEY_COLUMNS, *extents
        )
        levels = []
        while extents and len(levels) < MAX_LEVELS:
            sample = materialize(sample)
            level = lookup_table(
                _compute_splits(sample, list(extents), max_cases // stride)
            )
            if level.isEmpty():
                break
            levels.append(level)
            sample = cls(extents, [level]).locate(
                sample.join(level, CELL_KEY_COLUMNS, "left_semi")
            )
        return cls(extents, levels)

    def locate(self, points: DataFrame) -> DataFrame:
        """Set each point's ``node`` to the leaf cell that contains it."""
        above_split = [
            f"if(get(cuts, {split_idx}) < {self._position}, 1, 0)"
            for split_idx in range(SPLIT_FANOUT - 1)
        ]
        updates = columns(
            node=f"if(cuts IS NULL, node, node * {SPLIT_FANOUT} + {' + '.join(above_split)})"
        )
        for level in self.levels:
            points = (
                points.join(level, CELL_KEY_COLUMNS, "left")
                .withColumns(updates)
                .drop("axis", "cuts")
            )
        return points

    def within(self, points: DataFrame, radius: str, reach: float = 1.0) -> DataFrame:
        """Explode each point into one row per cell under its ``node`` that is within ``radius``.

        ``reach`` scales down the part of the radius that lies inside the range of the cases.
        """
        gap_cols = [f"gap_{axis}" for axis in self.extents]
        initial_gaps = [
            f"greatest(0D, -{a}, {a} - {literal(extent)})"
            for a, extent in self.extents.items()
        ]
        child_gaps = f"get(cuts, slab - 1) - {self._position}, {self._position} - get(cuts, slab)"
        updates = {
            gap_col: f"if(axis = {axis_idx}, greatest({gap_col}, {child_gaps}), {gap_col})"
            for axis_idx, gap_col in enumerate(gap_cols)
        }
        updates["node"] = f"coalesce(node * {SPLIT_FANOUT} + slab, node)"
        limit = f"{literal(reach)} * ({radius}) + {literal(1 - reach)} * ({' + '.join(initial_gaps)})"
        points = points.withColumns(
            columns(**dict(zip(gap_cols, initial_gaps)), max_gap=limit)
        )
        for level in self.levels:
            points = (
                points.join(level, CELL_KEY_COLUMNS, "left")
                .selectExpr("*", "explode_outer(sequence(0, array_size(cuts))) AS slab")
                .withColumns(columns(**updates))
                .filter(
                    f"{' + '.join(gap_cols)} <= max_gap * (1 + 1e-12) + {literal(TIE_MARGIN)}"
                )
                .drop("axis", "cuts", "slab")
            )
        return points.drop(*gap_cols, "max_gap")

    @property
    def _position(self) -> str:
        branches = " ".join(
            f"WHEN {axis_idx} THEN {axis}" for axis_idx, axis in enumerate(self.extents)
        )
        return f"CASE axis {branches} END"


def _compute_splits(
    sample: DataFrame, axes: Sequence[str], max_points: int
) -> DataFrame:
    """Return each oversized cell's ``axis`` of greatest spread and split points (``cuts``) with no empty child."""
    axis_stats = [
        named_struct(
            width=f"if(min({axis}) < max({axis}), stddev_pop({axis}), -1)",
            axis=literal(axis_idx),
            low=f"min({axis})",
            high=f"max({axis})",
            quartiles=f"percentile_approx({axis}, array(0.25, 0.5, 0.75), 100)",
        )
        for axis_idx, axis in enumerate(axes)
    ]
    candidate_splits = (
        f"if(n_points > {2 * max_points}, quartiles, array(quartiles[1]))"
    )
    midpoint = "if((low + high) / 2 < high, (low + high) / 2, low)"
    return (
        sample.groupBy(*CELL_KEY_COLUMNS)
        .agg(
            *to_aliased_columns(
                n_points="count(*)",
                widest=f"array_max(array({comma_join(axis_stats)}))",
            )
        )
        .select(*CELL_KEY_COLUMNS, "n_points", "widest.*")
        .filter(f"n_points > {max_points} AND low < high")
        .selectExpr(
            "*", f"array_remove(array_distinct({candidate_splits}), high) AS useful"
        )
        .selectExpr(
            *CELL_KEY_COLUMNS,
            "axis",
            f"if(array_size(useful) > 0, useful, array({midpoint})) AS cuts",
        )
    )
