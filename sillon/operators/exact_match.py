"""Find historical cases whose compared inputs equal a plot's, within a numeric tolerance.

The tolerance rules out a plain equi-join, and joining on categorical columns alone would pair every
plot with a whole province. The join key is therefore a hash of the inputs quantized to a fine grid,
and a plot within tolerance of a grid boundary also probes the adjacent grid cell.

The plots are the ``rows`` of a ``DistinctPlots``, and duplicates in history are collapsed before the
join, which avoids key skew on both sides.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from sillon.domain import LABEL, Roles
from sillon.functions.sql import columns, comma_join, literal, to_aliased_columns
from sillon.operators.copies import has_all_numeric_inputs
from sillon.operators.joins import KEYS_IN_FILTER, near_keys, sieved
from sillon.operators.ordering import first_rows

TOLERANCE = 1e-9
GRID_STEPS_PER_UNIT = 10_000


def with_grid_key(history: DataFrame, roles: Roles) -> DataFrame:
    """Add the ``grid_key`` join key required by ``with_exact_matches`` and ``first_matches``."""
    return history.selectExpr("*", _grid_key(map(_grid, roles.continuous), roles))


def with_exact_matches(plots: DataFrame, history: DataFrame, roles: Roles) -> DataFrame:
    """Add the count, success rate and first row ID of each plot's exact matches."""
    probes = _explode_probe_keys(plots, roles)
    case_counts = (
        _candidates(history, probes)
        .groupBy("grid_key", *roles.inputs)
        .agg(
            *to_aliased_columns(
                n_cases="count(*)", n_good=f"sum({LABEL})", row_id="min(row_id)"
            )
        )
    )
    aggregates = to_aliased_columns(
        n_matches="sum(n_cases)",
        match_rate="sum(n_good) / sum(n_cases)",
        first_row_id="min(row_id)",
    )
    matches = (
        _join_exact_matches(probes, case_counts, roles).groupBy("plot").agg(*aggregates)
    )
    return plots.join(matches, "plot", "left").withColumns(
        columns(n_matches="coalesce(n_matches, 0)")
    )


def first_matches(
    plots: DataFrame, history: DataFrame, roles: Roles, count: int
) -> DataFrame:
    """Return the ``row_id`` and ``rank_no`` of each plot's first ``count`` exact matches."""
    probes = _explode_probe_keys(plots, roles)
    earliest = first_rows(
        _candidates(history, probes), ["grid_key", *roles.inputs], "row_id", count
    )
    return first_rows(
        _join_exact_matches(probes, earliest, roles).select("plot", "row_id"),
        ["plot"],
        "row_id",
        count,
    )


def _grid(value: str) -> str:
    return f"rint(({value}) * {GRID_STEPS_PER_UNIT}D)"


def _grid_key(grid_coords: Iterable[str], roles: Roles) -> str:
    flags = [f"int({flag})" for flag in roles.binary]
    return f"xxhash64({comma_join([*roles.categorical, *flags, *grid_coords])}) AS grid_key"


def _explode_probe_keys(plots: DataFrame, roles: Roles) -> DataFrame:
    """Explode each plot into one row per ``grid_key`` that an exact match could have; nearly always one."""
    margin = literal(2 * TOLERANCE)
    probes = plots.filter(has_all_numeric_inputs(roles))
    for name in roles.continuous:
        lower = _grid(f"{name} - {margin}")
        upper = _grid(f"{name} + {margin}")
        grid_coords = f"if({lower} = {upper}, array({lower}), array({lower}, {upper}))"
        probes = probes.selectExpr("*", f"explode({grid_coords}) AS step_{name}")
    key = _grid_key((f"step_{name}" for name in roles.continuous), roles)
    return probes.selectExpr(
        "plot", f"struct({comma_join(roles.inputs)}) AS asked", key
    )


def _candidates(history: DataFrame, probes: DataFrame) -> DataFrame:
    """Drop most cases with non-matching keys before any shuffle. With few probes, push the filter to the scan."""
    prefilter = near_keys if probes.count() <= KEYS_IN_FILTER else sieved
    return prefilter(history, probes, "grid_key")


def _join_exact_matches(probes: DataFrame, cases: DataFrame, roles: Roles) -> DataFrame:
    match_conditions = [
        *(f"asked.{name} <=> {name}" for name in roles.categorical),
        *(
            f"abs(double(asked.{name}) - {name}) <= {literal(TOLERANCE)}"
            for name in roles.numeric
        ),
    ]
    return probes.join(cases, "grid_key").filter(" AND ".join(match_conditions))
