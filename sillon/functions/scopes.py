"""Scopes: subsets of the data filtered by province, crop, both or neither.

A scope is a ``(province, culture)`` struct in which null is a wildcard. A null province or crop in
the data matches nothing, so such a row belongs to fewer scopes.
"""

from collections.abc import Sequence

from sillon.functions.sql import case_when, comma_join, literal, named_struct

# A scope level is defined by the columns it filters on.
ScopeLevel = tuple[str, ...]
PROVINCE_CROP: ScopeLevel = ("province", "culture")
CROP: ScopeLevel = ("culture",)
PROVINCE: ScopeLevel = ("province",)
GLOBAL_SCOPE: ScopeLevel = ()

# Level names used in reports, from most to least specific.
SCOPE_LEVEL_NAMES = {
    PROVINCE_CROP: "province_crop",
    CROP: "crop",
    PROVINCE: "province",
    GLOBAL_SCOPE: "all",
}


def scope_key(level: ScopeLevel) -> str:
    """Return the row's scope at the given level, or null if any of the level's columns is null."""
    scope = named_struct(
        **{name: name if name in level else "string(NULL)" for name in PROVINCE_CROP}
    )
    return f"if({_all_not_null(level)}, {scope}, NULL)"


def explode_scopes(levels: Sequence[ScopeLevel] = tuple(SCOPE_LEVEL_NAMES)) -> str:
    """Explode a row into one row per scope it belongs to at the given levels."""
    scopes = [
        f"if({_all_not_null(level)}, array({scope_key(level)}), array())"
        for level in levels
    ]
    return f"explode(concat({comma_join(scopes)}))"


def scope_name(scope: str) -> str:
    """Return the name of the scope's level."""
    return case_when(
        (_all_not_null([f"{scope}.{field}" for field in level]), literal(name))
        for level, name in SCOPE_LEVEL_NAMES.items()
    )


def _all_not_null(columns: Sequence[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"
