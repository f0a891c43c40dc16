"""Edge-case tests for row-level SQL expressions."""

import csv
import html
import io
import random

import pyarrow as pa
import pytest

from sillon.domain import MAIZE_SPELLINGS
from sillon.functions import cleaning, formatting, labels, numbers
from sillon.functions.sql import literal


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a SQL expression over the given values as column ``x``."""

    def evaluate(expression, values):
        df = spark.createDataFrame(pa.table({"x": list(values)}))
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that asserts a SQL expression on column ``x`` maps each dict key to its value."""

    def assert_results(expression, expected):
        assert dict(zip(expected, apply(expression, expected))) == expected

    return assert_results


@pytest.mark.parametrize(
    "value",
    [
        "l'eau",
        "a\\b\\u0041",
        "${java.home}",
        "\0\n\t",
        "😀",
        "",
        -1e-9,
        0.1,
        -(2**63),
        ["a", "'"],
    ],
)
def test_literals_round_trip_through_sql_parser(apply, value):
    assert apply(literal(value), [0]) == [value]


def test_rounds_half_to_even(check):
    check(numbers.round_even("x", 4), {0.03125: 0.0312, 0.09375: 0.0938, 2 / 3: 0.6667})
    check(numbers.percentage("x", "20000"), {201: 1.0, 203: 1.02, 0: 0.0})
    check(numbers.percentage("x", "1620"), {1471: 90.8, 105: 6.48, 44: 2.72})


@pytest.mark.parametrize("bits", [14, 34])
def test_magnitude_buckets_are_monotonic(apply, bits):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-320, 308) for _ in range(3000)]
    values += [1 + step * 2.0 ** -(bits + 3) for step in range(-500, 500)] + [
        0.0,
        5e-324,
    ]
    buckets = apply(numbers.magnitude_bucket("x", bits), sorted(values))
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > 2500


def test_risk_level_thresholds(check):
    low = "Risque faible"
    medium = "Risque moyen"
    high = "Risque eleve"
    check(labels.risk_level("x"), {0.75: low, 0.7499: medium, 0.55: medium, 0.52: high})


def test_confidence_bands_use_double_arithmetic(check):
    confident = "Confiance elevee"
    likely = "Signal positif a confirmer"
    uncertain = "Zone incertaine"
    check(
        labels.confidence_band("x", "0.5D"),
        {
            0.75: confident,
            0.749: likely,
            0.5: likely,
            0.499: uncertain,
            0.35: uncertain,
            0.349: "Risque eleve",
        },
    )
    check(labels.confidence_band("x", "0.8D"), {0.95: likely, 0.951: confident})


def test_feature_class_and_model_display_names(check):
    check(
        labels.feature_label("x"), {"categorical__culture_Blé_dur": "culture Blé dur"}
    )
    check(labels.class_name("x"), {1: "Bonne", 0: "Mauvaise", None: "Manquante"})
    check(labels.model_name("x"), {"random_forest": "Foret aleatoire", "other": None})


def test_normalizes_only_known_maize_spellings(check):
    unchanged = {name: name for name in ("MAÏS", "Manioc", "Mais ", "Mai\u0308s")}
    check(
        cleaning.normalize_crop("x"),
        dict.fromkeys(MAIZE_SPELLINGS, "Maïs") | unchanged | {None: None},
    )
    check(
        cleaning.format_crop("x"),
        dict.fromkeys(MAIZE_SPELLINGS, "Mais") | unchanged | {None: ""},
    )


def test_parse_number_accepts_only_finite_decimals(check):
    accepted = {" 12 ": 12.0, "-.5": -0.5, "+3.": 3.0, "2024.0": 2024.0, "1E-2": 0.01}
    rejected = [
        "",
        ".",
        "1,5",
        "NaN",
        "inf",
        "1e999",
        "1f",
        "0x1p3",
        "1\n",
        "\t1",
        "١",
        "1 2",
        "e3",
    ]
    check(cleaning.parse_number("x"), accepted | dict.fromkeys(rejected))


def test_parse_flag_accepts_only_exact_keywords_or_0_and_1(check):
    expected = {
        "Oui": 1,
        "True": 1,
        "no": 0,
        "1.0": 1,
        " -0 ": 0,
        "OUI": None,
        "oui ": None,
        "2": None,
    }
    check(cleaning.parse_flag("x"), expected)


def test_parse_csv_record_edge_cases(check):
    check(
        cleaning.parse_csv_record("x"),
        {
            'a,,"b,""c""\n",""': ["a", None, 'b,"c"\n', None],
            " a ,": [" a ", None],
            '""""': ['"'],
            "x," * 20_000: ["x"] * 20_000 + [None],
            **dict.fromkeys(['a"b', '"a"b', '"a', ' "a"', '"a""']),
        },
    )


def test_fix_mojibake_is_idempotent(check):
    # Synthetic test strings; the mojibake is intentional.
    expected = {
        "rÃ©coltes de maÃ¯s": "recoltes de mais",
        "RÃ©colte, récolte": "RÃ©colte, récolte",
    }
    check(cleaning.fix_mojibake(cleaning.fix_mojibake("x")), expected | {None: None})


def test_number_formatting_matches_exact_binary_rounding(apply):
    values = [step / 2000 for step in range(-2100, 2100)] + [
        1204.45,
        999.95,
        1e15,
        -1e-12,
        0.25,
    ]
    assert apply(formatting.format_percent("x"), values) == [
        f"{x * 100:.1f}%" for x in values
    ]
    assert apply(formatting.format_percentage_points("x"), values) == [
        f"{x * 100:+.1f} pts" for x in values
    ]
    quantities = [f"{x:,.1f} mm".replace(",", " ") for x in values]
    assert apply(formatting.format_quantity("x", "mm"), [*values, None]) == [
        *quantities,
        "-",
    ]


def test_html_text_is_escaped_once(check):
    text = """<a href="x">&amp;'"""
    check(formatting.escape_html("x"), {text: html.escape(text), None: ""})


def test_parse_csv_record_matches_stdlib_on_random_fields(apply):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('a ,"\n\ré😀', k=rng.randint(0, 6)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(2000)
    ]

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    expected = [[field or None for field in fields] for fields in records]
    assert apply(cleaning.parse_csv_record("x"), map(to_csv_line, records)) == expected
