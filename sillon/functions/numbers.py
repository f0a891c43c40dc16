"""Rounding, ratios, order-preserving buckets and quantile sketches."""

# 14 significant bits give a relative bucket width of about 0.01%.
BUCKET_BITS = 14


def round_even(value: str, decimals: int) -> str:
    """Round half-even to ``decimals`` places, normalizing negative zero to zero."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D)"


def percentage(count: str, total: str) -> str:
    """Compute a percentage with two decimals. Scaling before dividing keeps rounding ties exact."""
    return f"(rint(try_divide(1e4 * ({count}), {total})) / 100)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def magnitude_bucket(value: str, bits: int = BUCKET_BITS) -> str:
    """Round ``value`` to ``bits`` significant bits. The mapping is monotonically non-decreasing.

    Uses Veltkamp splitting. Values are clamped to [-1e290, 1e290] to prevent overflow.
    """
    clamped = f"least(greatest({value}, -1e290), 1e290)"
    scaled = f"{clamped} * {2 ** (53 - bits) + 1}D"
    return f"({scaled} - ({scaled} - {clamped}))"


def odds_bucket(probability: str, bits: int) -> str:
    """Apply ``magnitude_bucket`` to the odds, for equal resolution near probabilities of 0 and 1."""
    return magnitude_bucket(
        f"({probability} / greatest(1 - {probability}, 1e-300))", bits
    )


def id_buckets(unique_id: str) -> list[str]:
    """Return hierarchical range buckets for a 64-bit id, with a fan-out of at most 2^22 per level."""
    return [f"shiftright({unique_id}, 42)", f"shiftright({unique_id}, 20)"]


def quantile_sketch(value: str, rank_error: float) -> str:
    """Aggregate into a mergeable KLL sketch, sized so that ``rank_error`` exceeds ten standard deviations."""
    return f"kll_sketch_agg_double(double({value}), {round(16 / rank_error)})"


def quantile_from_sketch(sketch: str, fraction: float) -> str:
    """Return a quantile from a ``quantile_sketch``, or null if the sketch is empty."""
    quantile = f"kll_sketch_get_quantile_double({sketch}, {fraction}D)"
    return f"if(kll_sketch_get_n_double({sketch}) > 0, {quantile}, NULL)"
