"""Stratified train/test splits and cross-validation folds with exact class counts.

Neither shuffles the full table. Only the boundary values are computed, and each row is then
assigned to a split or fold by comparison with them.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from sillon.domain import INPUTS, LABEL, SEED
from sillon.functions.numbers import id_buckets
from sillon.functions.sql import case_when, comma_join, literal, to_aliased_columns
from sillon.operators.history import filter_labelled
from sillon.operators.ordering import with_running_totals, with_rank
from sillon.runtime import lookup_table

TEST_FRACTION = Fraction(1, 5)
FOLDS = 5

# Each pass of the cutoff search extends the hash prefix by this many hex digits.
DIGITS_PER_PASS = 3
HASH_DIGITS = 32
# Prefix length and approximate per-class row limit for the first pass around the estimated cutoff.
ESTIMATED_PREFIX_DIGITS = 15
GUESSED_ROWS = 40_000


def stratified_split(
    harvests: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign each labelled row a ``split`` of 'train' or 'test', and drop columns that leak the target.

    Within each class the rows with the lowest id hashes are held out, so the result does
    not depend on the order or partitioning of the input.
    """
    labelled_df = filter_labelled(harvests)
    # Append the id to the hash as a tiebreaker, encoded so that it sorts lexicographically.
    sortable_id = "lpad(hex(row_id ^ shiftleft(1L, 63)), 16, '0')"
    digest = f"md5(concat('{seed}:', row_id))"
    sort_key = f"concat({digest}, {sortable_id})"
    prefixes = _find_test_cutoff_prefixes(
        labelled_df.selectExpr(LABEL, f"{digest} AS digest", f"{sort_key} AS ticket"),
        test_fraction,
    )
    # A tilde sorts after every hex digit, so this bound includes all keys that start with the prefix.
    test_conditions = [
        f"({LABEL} = {label} AND {digest if len(prefix) <= HASH_DIGITS else sort_key} < '{prefix}~')"
        for label, prefix in prefixes.items()
    ]
    split_expr = (
        f"if({' OR '.join(test_conditions) or 'false'}, 'test', 'train') AS split"
    )
    return labelled_df.selectExpr("row_id", split_expr, *INPUTS, LABEL)


def class_quotas(sizes: Mapping[int, int], fraction: Fraction) -> dict[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, across classes using the largest remainder method."""
    total = sum(sizes.values())
    sample_size = math.ceil(total * fraction)
    quotas = {label: sample_size * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_folds(harvests: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Assign labelled rows a ``fold_no`` by splitting each class into contiguous id ranges, larger folds first."""
    labelled_df = filter_labelled(harvests)
    *coarse_buckets, fine_bucket = id_buckets("row_id")
    ids_df = labelled_df.selectExpr(LABEL, "row_id", f"{fine_bucket} AS bucket")
    buckets_df = ids_df.groupBy(LABEL, "bucket").agg(
        *to_aliased_columns(size="count(*)", row_id="min(row_id)")
    )
    fold_size = f"(seen_overall DIV {n_folds})"
    remainder = f"pmod(seen_overall, {n_folds})"
    boundary_ranks = comma_join(
        f"{fold} * {fold_size} + least({fold}, {remainder}) - (seen - size)"
        for fold in range(1, n_folds)
    )
    boundary_buckets_df = (
        with_running_totals(
            buckets_df, [LABEL], coarse_buckets, "bucket", {"seen": "size"}
        )
        .selectExpr(
            LABEL,
            "bucket",
            f"filter(array({boundary_ranks}), place -> place BETWEEN 1 AND size) AS places",
        )
        .filter("array_size(places) > 0")
    )
    ranked_df = with_rank(
        ids_df.join(lookup_table(boundary_buckets_df), [LABEL, "bucket"]),
        [LABEL, "bucket"],
        [],
        "row_id",
    )
    boundaries = (
        ranked_df.filter("array_contains(places, rank_no)")
        .select(LABEL, "row_id")
        .collect()
    )
    past_boundary_exprs = [
        f"int({LABEL} = {label} AND row_id > {literal(boundary_id)})"
        for label, boundary_id in boundaries
    ]
    return labelled_df.selectExpr(
        "row_id",
        f"{' + '.join(['1', *past_boundary_exprs])} AS fold_no",
        *INPUTS,
        LABEL,
    )


def _find_test_cutoff_prefixes(
    tickets: DataFrame, fraction: Fraction
) -> dict[int, str]:
    """Find, for each class, the sort key (``ticket``) prefix with exactly its quota of rows at or below it.

    Hashes are uniformly distributed, so one fine-grained pass around ``fraction`` nearly always finds it.
    Otherwise each further pass counts rows by a longer prefix and narrows to the range containing the
    cutoff. Each such pass collects a few thousand counts, and four passes suffice for a trillion rows.
    """
    class_sizes = dict(tickets.groupBy(LABEL).count().collect())
    remaining_quotas = {
        label: quota
        for label, quota in class_quotas(class_sizes, fraction).items()
        if quota
    }
    prefixes = dict.fromkeys(remaining_quotas, "")
    if remaining_quotas:
        range_counts = _count_ranges(
            tickets,
            {
                label: _estimate_hash_ranges(class_sizes[label], fraction)
                for label in remaining_quotas
            },
        )
        for label, quota in remaining_quotas.items():
            prefix, remainder = _find_cutoff_range(range_counts[label], quota)
            if len(prefix) == ESTIMATED_PREFIX_DIGITS:
                prefixes[label], remaining_quotas[label] = prefix, remainder
    while remaining_quotas := {
        label: quota for label, quota in remaining_quotas.items() if quota
    }:
        prefix_exprs = {
            label: f"if(startswith(ticket, '{prefix}'), left(ticket, {len(prefix) + DIGITS_PER_PASS}), NULL)"
            for label, prefix in prefixes.items()
            if label in remaining_quotas
        }
        range_counts = _count_ranges(tickets, prefix_exprs)
        for label, quota in remaining_quotas.items():
            prefixes[label], remaining_quotas[label] = _find_cutoff_range(
                range_counts[label], quota
            )
    return prefixes


def _estimate_hash_ranges(size: int, fraction: Fraction) -> str:
    """Build SQL to bucket hashes by prefix within five standard deviations of ``fraction``, with one bucket per tail."""
    margin = (
        min(5 * math.sqrt(abs(fraction * (1 - fraction)) * size) + 2, GUESSED_ROWS / 2)
        / size
    )
    bounds = (
        min(
            max(int((fraction + offset) * 16**ESTIMATED_PREFIX_DIGITS), 0),
            16**ESTIMATED_PREFIX_DIGITS - 1,
        )
        for offset in (-margin, margin)
    )
    low, high = (f"{bound:0{ESTIMATED_PREFIX_DIGITS}x}" for bound in bounds)
    return f"CASE WHEN digest < '{low}' THEN '' WHEN digest < '{high}' THEN left(digest, {ESTIMATED_PREFIX_DIGITS}) ELSE '~' END"


def _find_cutoff_range(
    range_counts: Sequence[tuple[str, int]], quota: int
) -> tuple[str, int]:
    """Return the prefix of the range where ``quota`` is reached and the rows needed from it (0 if all are needed)."""
    cumulative_counts = list(accumulate(count for _, count in range_counts))
    cutoff_index = bisect_left(cumulative_counts, quota)
    prefix, count = range_counts[cutoff_index]
    return prefix, (quota - (cumulative_counts[cutoff_index] - count)) % count


def _count_ranges(
    tickets: DataFrame, prefixes: Mapping[int, str]
) -> Mapping[int, Sequence[tuple[str, int]]]:
    """Count each class's rows by its expression in ``prefixes``, sorted by prefix and excluding nulls."""
    prefix_expr = case_when(
        (f"{LABEL} = {label}", prefix) for label, prefix in prefixes.items()
    )
    counts = (
        tickets.groupBy(LABEL, *to_aliased_columns(prefix=prefix_expr))
        .count()
        .collect()
    )
    range_counts: dict[int, list[tuple[str, int]]] = {}
    for label, prefix, count in sorted(row for row in counts if row.prefix is not None):
        range_counts.setdefault(label, []).append((prefix, count))
    return range_counts
