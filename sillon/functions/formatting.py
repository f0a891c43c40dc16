"""Formatting expressions for reports, independent of the locale and the session time zone."""

from sillon.functions.sql import literal

# The ampersand comes first so that the other entities are not escaped twice.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def format_decimal(value: str, decimals: int = 1, thousands: str = "") -> str:
    """Format a number with fixed decimals, using half-even rounding on its exact binary value."""
    return f"replace(format_number({value}, {decimals}), ',', {literal(thousands)})"


def format_percent(fraction: str) -> str:
    """Format a fraction as a percentage, e.g. '93.4%', or '-' if null."""
    return f"coalesce(concat({format_decimal(f'({fraction}) * 100')}, '%'), '-')"


def format_quantity(value: str, unit: str) -> str:
    """Format a value with its unit, e.g. '1 204.5 mm', or '-' if null."""
    return f"coalesce(concat({format_decimal(value, thousands=' ')}, ' ', {literal(unit)}), '-')"


def format_percentage_points(delta: str) -> str:
    """Format a probability delta, e.g. '+2.5 pts', or '-' if null. The sign is taken before rounding."""
    points = format_decimal(f"abs({delta}) * 100")
    return f"coalesce(concat(if({delta} < 0, '-', '+'), {points}, ' pts'), '-')"


def format_timestamp(timestamp: str) -> str:
    """Format as 'YYYY-MM-DD HH:MM:SS'. ``date_format`` would shift times that fall in a DST transition."""
    return f"substring_index(string({timestamp}), '.', 1)"


def escape_html(value: str) -> str:
    """Cast a value to string and escape it for HTML content or attributes. Null becomes an empty string."""
    text = f"coalesce(string({value}), '')"
    for character, entity in HTML_ENTITIES.items():
        text = f"replace({text}, {literal(character)}, {literal(entity)})"
    return text
