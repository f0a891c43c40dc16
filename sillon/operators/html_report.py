"""Self-contained HTML reports, one per request, rendered in the JVM with SQL string expressions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from sillon.domain import MODEL_NAMES, PROBABILITY_COLUMNS, probability_column
from sillon.functions.cleaning import format_crop
from sillon.functions.formatting import format_decimal, escape_html, format_percent
from sillon.functions.labels import prediction_label
from sillon.functions.sql import comma_join, literal, to_aliased_columns
from sillon.operators.advice import with_advice
from sillon.operators.forms import AUDIT_FIELDS

# Page template. The @name@ placeholders are substituted for each request.
PAGE = """<!DOCTYPE html>
<html lang="fr">
<head>
<meta charset="utf-8">
<title>Fiche de parcelle</title>
<style>
main { max-width: 52rem; margin: auto; font: 1rem/1.4 system-ui, sans-serif }
dt, th { font-weight: 600; text-align: start }
td, th { padding: .2rem 1rem .2rem 0; border-bottom: thin solid silver }
</style>
</head>
<body>
<main>
<h1>Fiche de parcelle</h1>
<p>Demande du <time>@saved_at@</time></p>
<dl>
<dt>Verdict</dt><dd>@prediction@</dd>
<dt>Chances de réussite</dt><dd>@probability@</dd>
<dt>AUC du modèle choisi</dt><dd>@auc@</dd>
</dl>
<h2>Avis de chaque modèle</h2>
<table>
<tr><th>Modèle</th><th>Verdict</th><th>Réussite</th><th>Échec</th></tr>
@models@</table>
<h2>À faire</h2>
<table>
<tr><th>Urgence</th><th>Conseil</th><th>Motif</th></tr>
@advice@</table>
<h2>Enregistrement</h2>
<table>
@fields@</table>
</main>
</body>
</html>
"""


def report_pages(assessed: DataFrame, model_aucs: DataFrame) -> DataFrame:
    """Return summary metrics and the ``html`` report for each assessed request, given the AUC per ``model_key``."""
    records = with_advice(assessed.join(model_aucs, "model_key", "left")).select(
        *to_aliased_columns(**AUDIT_FIELDS), *PROBABILITY_COLUMNS, "auc", "advice"
    )
    model_rows = [
        _table_row(
            literal(name),
            prediction_label(probability_column(key), "seuil"),
            format_percent(probability_column(key)),
            format_percent(f"1 - {probability_column(key)}"),
        )
        for key, name in MODEL_NAMES.items()
    ]
    advice_row = _table_row(
        *(
            escape_html(f"item.{field}")
            for field in ("priority", "action_text", "reason_text")
        )
    )
    dtypes = dict(records.dtypes)
    field_rows = [
        _table_row(literal(name), _field_text(name, dtypes[name]))
        for name in AUDIT_FIELDS
    ]
    html = _render_template(
        PAGE,
        saved_at="saved_at",
        prediction="prediction",
        probability=format_percent("probabilite_bonne"),
        auc=f"coalesce({format_decimal('auc', 3)}, '-')",
        models=_concat(model_rows),
        advice=f"array_join(transform(advice, item -> {advice_row}), '')",
        fields=_concat(field_rows),
    )
    return records.selectExpr(
        "request_id",
        "prediction",
        "probabilite_bonne",
        "auc",
        "array_size(advice) AS n_advice",
        f"{html} AS html",
    )


def extract_verdict(html: str) -> str:
    """Build a SQL expression that extracts the verdict from a report page."""
    return f"regexp_extract({html}, '<dt>Verdict</dt><dd>([^<]*)')"


def _field_text(name: str, dtype: str) -> str:
    if dtype == "double":
        return f"coalesce(format_number({name}, '0.0{'#' * 16}'), '')"
    if dtype != "string":
        return f"coalesce(string({name}), '')"
    return escape_html(format_crop(name) if name == "culture" else name)


def _table_row(*cells: str) -> str:
    return _concat(
        [
            "'<tr><td>'",
            f"concat_ws('</td><td>', {comma_join(cells)})",
            r"'</td></tr>\n'",
        ]
    )


def _render_template(template: str, **substitutions: str) -> str:
    parts = enumerate(template.split("@"))
    return _concat(
        substitutions[part] if index % 2 else literal(part) for index, part in parts
    )


def _concat(exprs: Iterable[str]) -> str:
    return f"concat({comma_join(exprs)})"
