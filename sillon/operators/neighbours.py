"""An exact nearest-neighbour join between plots and history, both of any size.

1. Partition history into cells of bounded size (see ``cells``).
2. Route each plot to the most promising root in its search scope, then to the cell that contains it.
3. Use the distance to the farthest neighbour found so far as the search radius, and probe the other
   cells whose bounding box lies within it. A history with few cells is searched in a single pass
   instead.
4. Merge each plot's candidate lists. Most plots have a single cell in scope and need only one probe,
   so their list can be summarised in the task that produced it. A list also skips the shuffle when
   no other cell contributes candidates.

Skewed cells are salted, so that several tasks each search a share of the cell's plots. Plot-case pairs
are never materialised as rows, so shuffle size grows with the inputs rather than with their product.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sillon.domain import DISTANCE_WEIGHTS, LABEL, Roles
from sillon.functions import scopes
from sillon.functions.sql import columns, comma_join, literal, to_aliased_columns
from sillon.operators import cell_search
from sillon.operators.cells import (
    CELL_KEY_COLUMNS,
    SPLIT_FANOUT,
    TIE_MARGIN,
    TOP_NODE,
    CellSizes,
    Subdivision,
    assign_block_roots,
    sample_predicate,
)
from sillon.operators.copies import has_all_numeric_inputs
from sillon.operators.history import (
    summarize_history_blocks,
    searchable_scopes,
    with_search_scope,
)
from sillon.operators.joins import lookup_join, near_keys, with_prefilter_flag
from sillon.operators.ordering import first_rows, merge_sorted_lists
from sillon.operators.parcels import pack_batches_by_key
from sillon.operators.quantiles import summarize_columns
from sillon.runtime import (
    materialize_columnar,
    broadcast_if_small,
    run_concurrently,
    materialize,
    precompute,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(cell_search)

NEIGHBOURS = 25
ROOTS_IN_ONE_PASS = 64
# Cases sampled per cell when splitting oversized blocks. Does not affect exact search results.
SAMPLES_PER_CELL = 1024
SAMPLED_DUPLICATES_THRESHOLD = 4
NEIGHBOUR_LIST_TYPE = f"ARRAY<STRUCT<distance: DOUBLE, row_id: BIGINT, {LABEL}: INT>>"

# Probes with a finite radius return few neighbours, so this many count as one unbounded probe when salting.
VISIT_LIMIT = 4

# Extra cell holding the earliest rows of a subdivided block, for plots whose distances are undefined.
EARLIEST_NODE = "0L"

# Wrapping province and crop in a struct makes the join key null-safe.
_BLOCK = "struct(province, culture) AS block"
_IS_SINGLE_BLOCK = "(same_province AND same_crop)"


@dataclass(frozen=True)
class Axis:
    """A continuous input, scaled so that a coordinate difference equals its contribution to the distance."""

    name: str
    low: float
    high: float
    median: float

    @property
    def scale(self) -> float:
        """Distance per unit of the input. A range narrower than 1 counts as 1."""
        return DISTANCE_WEIGHTS[self.name] / max(self.high - self.low, 1.0)

    @property
    def extent(self) -> float:
        """The largest coordinate in history; the smallest is 0."""
        return (self.high - self.low) * self.scale

    def coordinate(self, value: str) -> str:
        """Return a SQL expression for the scaled coordinate of ``value``, imputing nulls with the median."""
        return f"(coalesce({value}, {literal(self.median)}) - {literal(self.low)}) * {literal(self.scale)}"


@dataclass(frozen=True)
class NeighbourIndex:
    """An index over history for finding ``count`` neighbours. Build it once and reuse it across queries.

    ``searchable`` (eligible scopes), ``routes`` (scope to roots) and ``roots`` (block to root) are
    precomputed lookup tables. ``cells`` holds the coordinates of the cases. If it is ``stored`` by cell, a
    search reads only the cells it needs. Otherwise it is computed and packed once for all searches.
    """

    roles: Roles
    count: int
    sizes: CellSizes
    axes: Sequence[Axis]
    searchable: DataFrame
    routes: DataFrame
    roots: DataFrame
    cells: DataFrame
    subdivision: Subdivision
    stored: bool = True

    @classmethod
    def build(
        cls, history: DataFrame, roles: Roles, count: int, sizes: CellSizes
    ) -> "NeighbourIndex":
        """Build the index from labelled cases: compute input ranges and blocks, then split oversized blocks."""
        spark = history.sparkSession
        axes, blocks = run_concurrently(
            spark,
            lambda: _fit_axes(history, roles),
            lambda: precompute(
                assign_block_roots(summarize_history_blocks(history), sizes)
            ),
        )
        searchable, routes, roots = run_concurrently(
            spark,
            lambda: searchable_scopes(blocks),
            lambda: precompute(_build_scope_roots(blocks, axes)),
            lambda: precompute(blocks.selectExpr(_BLOCK, "root", "oversized")),
        )
        cells = lookup_join(history.selectExpr("*", _BLOCK), roots, "block").selectExpr(
            "root",
            f"{TOP_NODE} AS node",
            "oversized",
            "row_id",
            LABEL,
            *_coordinates(axes, roles),
        )
        empty_subdivision = Subdivision({axis.name: axis.extent for axis in axes}, [])
        index = cls(
            roles,
            count,
            sizes,
            axes,
            searchable,
            routes,
            roots,
            cells,
            empty_subdivision,
            stored=False,
        )
        return index if roots.filter("oversized").isEmpty() else index._subdivided()

    def with_roots(self, cases: DataFrame) -> DataFrame:
        """Add the ``root`` that each case belongs to."""
        return lookup_join(cases.selectExpr("*", _BLOCK), self.roots, "block").select(
            *cases.columns, "root"
        )

    def roots_in_scope(self, plots: DataFrame) -> DataFrame:
        """Return each distinct ``root`` that holds cases in any of the plots' search scopes."""
        return self._route(plots).select("root").distinct()

    def nearest(
        self, plots: DataFrame, reach: float = 1.0, summary: str = "neighbours"
    ) -> DataFrame:
        """Return the ``neighbours`` (distance, row id, label) of each distinct ``plot``, nearest first.

        A plot with a missing numeric input has undefined distances and gets the earliest cases in its
        scope. The result is empty if there is no history.

        A ``reach`` below 1 makes the search approximate: it skips cells, and boxes within them, near
        the edge of a plot's search radius. These are the majority and rarely contain a neighbour.

        ``summary`` is a SQL expression over the list, returned in its place to avoid shuffling most lists.
        """
        probes = self._route(plots).withColumns(columns(radius="double('inf')"))
        if (
            not self.subdivision.levels
            and self.routes.filter(f"route_no > {ROOTS_IN_ONE_PASS}").isEmpty()
        ):
            return self._merge(self._visit(probes, reach), summary)

        root_order = f"root_rows < {self.count}, block_distance + box_distance, root_rows DESC, root"
        is_first_pass = f"NOT measurable OR row_number() OVER (PARTITION BY plot ORDER BY {root_order}) = 1"
        single_root_probes = probes.filter(
            f"{_IS_SINGLE_BLOCK} AND NOT settled"
        ).withColumns(columns(leads="true"))
        pending_probes = materialize(
            probes.filter(f"NOT {_IS_SINGLE_BLOCK}")
            .withColumns(columns(leads=is_first_pass))
            .union(single_root_probes)
        )
        first_pass = materialize_columnar(
            self._visit(self.subdivision.locate(pending_probes.filter("leads")), reach),
            "neighbours",
        )
        remaining_probes = materialize(
            self._route_further(pending_probes, first_pass, reach).drop("leads")
        )
        second_pass = self._visit(
            probes.filter("settled").unionByName(remaining_probes), reach
        ).withColumns(
            columns(
                summary=f"if(settled, {summary}, NULL)",
                neighbours="if(settled, NULL, neighbours)",
            )
        )
        second_pass = materialize_columnar(second_pass, "neighbours")
        candidates = second_pass.filter("NOT settled").select("plot", "neighbours")
        # A plot with undefined distances gets lists from several roots, so it also needs a merge.
        first_pass = with_prefilter_flag(first_pass, candidates, "plot")
        needs_merge = "_passed IS TRUE OR neighbours[0].distance IS NULL"
        merged = self._merge(
            first_pass.filter(needs_merge)
            .select(*candidates.columns)
            .union(candidates),
            summary,
        )
        first_pass_only = first_pass.filter(f"NOT ({needs_merge})").selectExpr(
            "plot", summary
        )
        return merged.union(first_pass_only).union(
            second_pass.filter("settled").select("plot", "summary")
        )

    def _subdivided(self) -> "NeighbourIndex":
        """Split the oversized blocks, using a sample so that only a few of their cases need sorting."""
        sample_interval = max(self.sizes.max_cases // SAMPLES_PER_CELL, 1)
        dedup_keys = ["root", *self.roles.inputs]
        cases = self.cells.selectExpr(
            "*", f"xxhash64({comma_join(dedup_keys)}) AS inputs"
        )
        sample = materialize(
            cases.filter(f"oversized AND {sample_predicate(sample_interval)}")
        )
        earliest_cases = self._earliest(sample)

        # Duplicate cases tie for every plot, so only the earliest ones can be selected. Dropping the
        # rest allows a block that consists mostly of duplicates to be split into small cells.
        is_frequent = f"count > {max(self.count // sample_interval, SAMPLED_DUPLICATES_THRESHOLD)}"
        frequent_inputs = precompute(
            sample.groupBy("inputs").count().filter(is_frequent)
        )
        if not frequent_inputs.isEmpty():
            with_counts = [
                lookup_join(df, frequent_inputs, "inputs", "left")
                for df in (cases, sample)
            ]
            earliest_duplicates = first_rows(
                with_counts[0].filter("count IS NOT NULL"),
                dedup_keys,
                "row_id",
                self.count,
            )
            earliest_duplicates = materialize(
                earliest_duplicates.select(*cases.columns)
            )
            cases, sample = (
                df.filter("count IS NULL")
                .drop("count")
                .unionByName(earliest_duplicates)
                for df in with_counts
            )
            cases, sample = (
                cases if frequent_inputs.isLocal() else materialize(cases)
            ), sample.filter(sample_predicate(sample_interval))
        subdivision = Subdivision.fit(
            sample.filter("oversized"),
            self.subdivision.extents,
            self.sizes.max_cases,
            sample_interval,
        )
        cells = earliest_cases.unionByName(subdivision.locate(cases.drop("inputs")))
        return replace(self, cells=cells, subdivision=subdivision)

    def _earliest(self, sample: DataFrame) -> DataFrame:
        """Return the first ``count`` cases of each oversized block, using the sample to bound their row ids."""
        cutoff_rows = first_rows(sample, ["root"], "row_id", self.count).filter(
            f"rank_no = {self.count}"
        )
        upper_bounds = precompute(cutoff_rows.selectExpr("root", "row_id AS latest"))
        candidates = lookup_join(
            self.cells.filter("oversized"), upper_bounds, "root", "left"
        )
        earliest_cases = first_rows(
            candidates.filter("latest IS NULL OR row_id <= latest"),
            ["root"],
            "row_id",
            self.count,
        )
        return materialize(
            earliest_cases.select(*self.cells.columns).withColumns(
                columns(node=EARLIEST_NODE)
            )
        )

    def _route(self, plots: DataFrame) -> DataFrame:
        """Return one probe per plot and root in its scope, with lower bounds on the distance to the root's cases."""
        measurable_expr = f"{has_all_numeric_inputs(self.roles)} AS measurable"
        points = plots.selectExpr(
            "plot", measurable_expr, *_coordinates(self.axes, self.roles)
        )
        scoped_points = with_search_scope(points, self.searchable)
        # A scope's earliest cases are in the roots with the lowest first row ids.
        probes = lookup_join(scoped_points, self.routes, "scope").filter(
            f"measurable OR route_no <= {self.count}"
        )
        # All blocks in a root have the same crop.
        match_conditions = {
            "province": "exists(provinces, name -> name <=> province)",
            "culture": "culture <=> crop",
        }
        mismatch_penalties = [
            f"if({match_conditions[name]}, 0D, {literal(DISTANCE_WEIGHTS[name])})"
            for name in match_conditions
            if name in self.roles.categorical
        ]
        axis_distances = [
            f"greatest(0D, lows[{i}] - {axis.name}, {axis.name} - highs[{i}])"
            for i, axis in enumerate(self.axes)
        ]
        return probes.selectExpr(
            "* EXCEPT (scope, scope_rows, provinces, crop, route_no, lows, highs)",
            f"if(oversized AND NOT measurable, {EARLIEST_NODE}, {TOP_NODE}) AS node",
            f"{' + '.join(['0D', *mismatch_penalties])} AS block_distance",
            f"{' + '.join(['0D', *axis_distances])} AS box_distance",
            "scope.province IS NOT NULL AS same_province",
            "scope.culture IS NOT NULL AS same_crop",
        ).withColumns(columns(settled=f"{_IS_SINGLE_BLOCK} AND NOT oversized"))

    def _route_further(
        self, probes: DataFrame, first_pass: DataFrame, reach: float
    ) -> DataFrame:
        """Return one probe per plot and unsearched cell that could improve on its first-pass neighbours."""
        radius_expr = (
            f"coalesce(get(neighbours, {self.count - 1}).distance, double('inf'))"
        )
        bounded_probes = (
            probes.filter("measurable")
            .drop("radius")
            .join(first_pass.selectExpr("plot", f"{radius_expr} AS radius"), "plot")
            .filter(
                f"block_distance + box_distance <= radius * (1 + 1e-12) + {literal(TIE_MARGIN)}"
            )
        )
        located_probes = self.subdivision.locate(bounded_probes)
        root_probes = located_probes.withColumns(
            columns(searched="if(leads, node, NULL)", node=TOP_NODE)
        )
        cell_probes = (
            self.subdivision.within(root_probes, "radius - block_distance", reach)
            if self.axes
            else root_probes
        )
        return cell_probes.filter("NOT node <=> searched").drop("searched")

    def _visit(self, probes: DataFrame, reach: float) -> DataFrame:
        """Search each probe's cell, salting the cell with one ``lane`` per ``max_plots`` weighted probes."""
        load_expr = f"sum(if(radius < double('inf'), 1 / {VISIT_LIMIT}, 1))"
        probed_cells = precompute(
            probes.groupBy(*CELL_KEY_COLUMNS).agg(
                *to_aliased_columns(
                    lanes=f"int(ceil({load_expr} / {self.sizes.max_plots}))"
                )
            )
        )
        salt_counts = broadcast_if_small(probed_cells)
        probes = probes.join(salt_counts, CELL_KEY_COLUMNS).selectExpr(
            "* EXCEPT (oversized, lanes, root_rows, block_distance, box_distance)",
            "int(pmod(xxhash64(plot), lanes)) AS lane",
        )
        packed_cells, unpack = (
            self._parcels_of(probed_cells) if self.stored else self._all_parcels
        )
        cases = packed_cells.join(salt_counts, CELL_KEY_COLUMNS).selectExpr(
            "* EXCEPT (lanes)", "explode(sequence(0, lanes - 1)) AS lane"
        )
        search = cell_search.CellSearch(
            scaled=[axis.name for axis in self.axes],
            flags={name: DISTANCE_WEIGHTS[name] for name in self.roles.binary},
            names={name: DISTANCE_WEIGHTS[name] for name in self.roles.categorical},
            label=LABEL,
            count=self.count,
            reach=reach,
        )

        def search_cell(cell_plots: pa.Table, cell_cases: pa.Table) -> pa.Table:
            return search.run(cell_plots, unpack(cell_cases)).append_column(
                "settled", cell_plots["settled"]
            )

        schema = probes.selectExpr(
            "plot", f"CAST(NULL AS {NEIGHBOUR_LIST_TYPE}) AS neighbours", "settled"
        ).schema
        # Plots and cases may share lineage. Re-alias the columns to avoid ambiguous references.
        cases = cases.toDF(*cases.columns)
        cogrouped = probes.groupBy(*CELL_KEY_COLUMNS, "lane").cogroup(
            cases.groupBy(*CELL_KEY_COLUMNS, "lane")
        )
        return cogrouped.applyInArrow(search_cell, schema).filter(
            "array_size(neighbours) > 0"
        )

    def _parcels_of(
        self, wanted: DataFrame
    ) -> tuple[DataFrame, Callable[[pa.Table], pa.Table]]:
        cells = near_keys(near_keys(self.cells, wanted, "root"), wanted, "node").drop(
            "oversized"
        )
        return pack_batches_by_key(
            cells.join(broadcast_if_small(wanted), CELL_KEY_COLUMNS, "left_semi"),
            CELL_KEY_COLUMNS,
            wanted.count(),
        )

    @cached_property
    def _all_parcels(self) -> tuple[DataFrame, Callable[[pa.Table], pa.Table]]:
        max_cells = self.roots.count() + (SPLIT_FANOUT - 1) * sum(
            splits.count() for splits in self.subdivision.levels
        )
        packed_cells, unpack = pack_batches_by_key(
            self.cells.drop("oversized"), CELL_KEY_COLUMNS, max_cells
        )
        return materialize(packed_cells), unpack

    def _merge(self, candidates: DataFrame, summary: str) -> DataFrame:
        merged = merge_sorted_lists(candidates, ["plot"], "neighbours", self.count)
        return merged.selectExpr("plot", f"{summary} AS neighbours")


def explode_neighbours(df: DataFrame, key: str) -> DataFrame:
    """Explode ``neighbours`` into one row per key and neighbour, ranked from 1."""
    return df.selectExpr(
        key, "posexplode_outer(neighbours) AS (place, one)"
    ).selectExpr(
        key, "place + 1 AS rank_no", "one.row_id", "one.distance", f"one.{LABEL}"
    )


def _fit_axes(history: DataFrame, roles: Roles) -> list[Axis]:
    """Fit an axis for each continuous input with at least one non-null value in history."""
    column_stats = (
        summarize_columns(history, roles.continuous).collect()
        if roles.continuous
        else []
    )
    axes = {
        row.colonne: Axis(row.colonne, row.min_value, row.max_value, row.q50)
        for row in column_stats
    }
    return [axes[name] for name in roles.continuous if name in axes]


def _coordinates(axes: Sequence[Axis], roles: Roles) -> list[str]:
    categorical_columns = dict.fromkeys((*roles.categorical, *scopes.PROVINCE_CROP))
    return [
        *(f"{axis.coordinate(axis.name)} AS {axis.name}" for axis in axes),
        *roles.binary,
        *categorical_columns,
    ]


def _build_scope_roots(blocks: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Return each scope's roots, ranked by first row id, with their size, provinces, crop and bounding box."""

    def bounds_expr(agg_func: str, scalar_func: str) -> str:
        bounds = []
        for axis in axes:
            imputed_value = (
                f"if(count_{axis.name} < n_rows, {literal(axis.median)}, NULL)"
            )
            block_bound = axis.coordinate(
                f"{scalar_func}({agg_func}_{axis.name}, {imputed_value})"
            )
            bounds.append(f"{agg_func}({block_bound}) OVER (PARTITION BY root)")
        return f"CAST(array({comma_join(bounds)}) AS ARRAY<DOUBLE>)"

    root_columns = columns(
        lows=bounds_expr("min", "least"),
        highs=bounds_expr("max", "greatest"),
        provinces="(collect_list(struct(province)) OVER (PARTITION BY root)).province",
        crop="culture",
        root_rows="sum(n_rows) OVER (PARTITION BY root)",
    )
    # All blocks in a root have the same crop, so in a scope without a province the first block
    # represents the whole root.
    return (
        blocks.withColumns(root_columns)
        .selectExpr("*", f"{scopes.explode_scopes()} AS scope")
        .filter("scope.province IS NOT NULL OR first_row_id = root")
        .withColumns(
            columns(
                route_no="row_number() OVER (PARTITION BY scope ORDER BY first_row_id)"
            )
        )
        .selectExpr("scope", "root", "oversized", "route_no", *root_columns)
    )
