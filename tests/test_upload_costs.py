"""Performance regression tests for the transformations applied to every uploaded row."""

from sillon.functions.sql import literal
from sillon.operators.upload_export import with_export_cells
from tests.builders import DEFAULT_PLOT
from tests.compare import physical_plan


def test_export_avoids_a_linear_column_search_per_cell(spark):
    header = ["annee", "annee", "saison,province", "cible_observee", "score"]
    record = {
        **DEFAULT_PLOT,
        "header": header,
        "cells": list("abcde"),
        "score": 0.25,
        "cible_observee": "Bonne",
    }
    scored_df = spark.range(1).selectExpr(
        *(f"{literal(value)} AS {name}" for name, value in record.items())
    )
    export_df = with_export_cells(
        scored_df.localCheckpoint(), ["score", "cible_observee"]
    )
    assert "array_position(export_names" not in physical_plan(export_df)
    row = export_df.first()
    assert row.export_cells[:6] == [
        str(DEFAULT_PLOT["annee"]),
        "b",
        "c",
        "d",
        "0.25",
        DEFAULT_PLOT["saison"],
    ]
    assert row.extra_cells == ["b", "c", "d"]
