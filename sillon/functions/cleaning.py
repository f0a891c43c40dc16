"""Parse and normalize user-entered values: crop names, numbers, boolean flags and CSV records."""

from sillon.domain import (
    MAIZE,
    MAIZE_DISPLAY,
    MAIZE_SPELLINGS,
    MOJIBAKE_REPLACEMENTS,
    FALSE_VALUES,
    TRUE_VALUES,
)
from sillon.functions.sql import case_when, is_in, literal

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_NEEDS_QUOTES_PATTERN = r'[",\r\n\ufeff]'
_CSV_RECORD_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"


def normalize_crop(crop: str) -> str:
    """Normalize known spellings of maize to the canonical form used by the models."""
    return f"if({is_in(crop, MAIZE_SPELLINGS)}, {literal(MAIZE)}, {crop})"


def format_crop(crop: str) -> str:
    """Format a crop name for export: maize in plain ASCII, and null as an empty string."""
    return f"if({is_in(crop, MAIZE_SPELLINGS)}, {literal(MAIZE_DISPLAY)}, coalesce({crop}, ''))"


def fix_mojibake(text: str) -> str:
    """Replace known mis-decoded words, including occurrences inside longer words."""
    for garbled, replacement in MOJIBAKE_REPLACEMENTS.items():
        text = f"replace({text}, {literal(garbled)}, {literal(replacement)})"
    return text


def parse_number(text: str) -> str:
    """Parse a finite decimal number, or return null. A plain cast would also accept 'NaN', '1f' and hex."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"if({text} RLIKE {literal(_NUMBER_PATTERN)} AND abs({number}) < double('inf'), {number}, NULL)"


def parse_binary(text: str) -> str:
    """Parse any numeric representation of 0 or 1; return null for anything else."""
    return f"try_element_at(map(0D, 0, 1D, 1), {parse_number(text)} + 0D)"


def parse_flag(text: str) -> str:
    """Parse a boolean string or number as 0 or 1. Invalid values become null rather than failing the job."""
    cases = [(is_in(text, TRUE_VALUES), "1"), (is_in(text, FALSE_VALUES), "0")]
    return case_when(cases, parse_binary(text))


def is_csv_record(line: str) -> str:
    """Check that every field either contains no quotes or is fully quoted."""
    return f"{line} RLIKE {literal(_CSV_RECORD_PATTERN)}"


def parse_csv_record(line: str) -> str:
    """Parse a CSV record into an array, with empty fields as null; return null if quoting is malformed.

    ``from_csv`` is unsuitable: it requires one schema for all rows and tolerates malformed quoting.
    """
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({_CSV_FIELD_PATTERN}),')}, 1)"
    unquoted = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    value = f"""nullif(if(startswith(cell, '"'), {unquoted}, cell), '')"""
    return f"if({is_csv_record(line)}, transform({raw_fields}, cell -> {value}), NULL)"


def format_csv_record(fields: str) -> str:
    """Serialize an array as a newline-terminated CSV record with minimal quoting. Nulls become empty fields."""
    quoted = """concat('"', replace(cell, '"', '""'), '"')"""
    escaped = f"transform({fields}, cell -> if(cell RLIKE {literal(_NEEDS_QUOTES_PATTERN)}, {quoted}, cell))"
    return rf"concat(array_join({escaped}, ',', ''), '\n')"
