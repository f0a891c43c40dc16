"""Row and table builders for tests. All plots, files and chat messages here are synthetic."""

import csv
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sillon.domain import INPUTS
from sillon.sources.tables import SCHEMAS, table_path

csv.field_size_limit(1 << 30)

NAN = float("nan")
BIG_ID = 5_000_000_000
# This local time does not exist in Europe/Paris: it falls in the daylight saving gap.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30, 0, 999_999)

DEFAULT_PLOT = {
    "saison": "A",
    "province": "Valdorine",
    "culture": "Maïs",
    "annee": 2020,
    "altitude_m": 1500.0,
    "pluviometrie_mm": 900.0,
    "temperature_moy_c": 20.0,
    "superficie_ha": 2.0,
    "nb_menages": 70,
    "utilisation_engrais": 1,
    "acces_irrigation": 0,
}
DEFAULT_HARVEST = {
    **DEFAULT_PLOT,
    "rendement_t_ha": 2.0,
    "production_totale_t": 4.0,
    "bonne_recolte": 1,
}
DEFAULT_REQUEST = {
    **DEFAULT_PLOT,
    "submitted_at": DST_GAP_TIMESTAMP,
    "model_key": "random_forest",
    "seuil": 0.5,
    "rain_delta": 0.0,
    "temp_delta": 0.0,
}


def make_rows(id_column, defaults, overrides, first=1):
    """Build one row per dict in ``overrides``, applied on top of ``defaults``, with consecutive ids."""
    return [
        {id_column: row_id, **defaults, **override}
        for row_id, override in enumerate(overrides, first)
    ]


def make_harvests(overrides, first=1):
    return make_rows("row_id", DEFAULT_HARVEST, overrides, first)


def make_requests(overrides, first=1):
    return make_rows("request_id", DEFAULT_REQUEST, overrides, first)


def make_arrow_table(name, rows):
    """Convert dict rows to an Arrow table with the declared schema of the table ``name``."""
    columns = (
        SCHEMAS[name]
        .replace("ARRAY<STRING>", "STRING[]")
        .replace("ARRAY<DOUBLE>", "DOUBLE[]")
    )
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE t ({columns.replace('_NTZ', '')})")
    return pa.Table.from_pylist(rows, connection.table("t").to_arrow_table().schema)


def write_tables(folder, models_from=None, **tables):
    """Write each list of rows as a Parquet table, optionally copy the model tables, and return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(folder, name))
    for name in ("model_inputs", "model_nodes") if models_from else ():
        shutil.copyfile(table_path(models_from, name), table_path(folder, name))
    return str(folder)


def read_parquet_rows(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


def read_csv_rows(folder):
    """Read all CSV files under ``folder`` as dicts, using the standard library parser."""
    rows = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def collect_rows(df, *sort_columns):
    """Collect a DataFrame as a list of dicts, sorted by ``sort_columns``."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])


EDGE_CASE_PLOTS = [
    *({name: None} for name in INPUTS),
    dict.fromkeys(INPUTS),
    {"pluviometrie_mm": NAN, "superficie_ha": NAN},
    {"saison": "", "province": "", "culture": ""},
    {"province": "l'Île \\ ${java.home} <b>", "culture": 'dit "bleu",\nen bas '},
    {"province": "😀", "culture": "～"},
    {"culture": "MaÃ¯s"},
    {"culture": "MAÏS"},
    {"superficie_ha": -0.0, "temperature_moy_c": 0.5, "pluviometrie_mm": 50.0},
    {"altitude_m": -20.0, "temperature_moy_c": -3.0},
    *({"superficie_ha": 2.00005 + delta} for delta in (-4e-10, 4e-10, 1e-8)),
]

# Synthetic CSV uploads, with deliberately malformed headers and lines.
_CSV_HEADER = ",".join(INPUTS)
_VALID_CSV_LINE = "A,Valdorine,Mais,2020,1500,900,20,2,70,Oui,Non"
EDGE_CASE_FILES = {
    _CSV_HEADER: [
        *[_VALID_CSV_LINE] * 120,
        "",
        " ",
        ",,,,,,,,,,",
        _VALID_CSV_LINE + ",",
        'A,"Val""dorine","Ma\nïs"',
        'A,Val"dorine',
        'A,"Valdorine',
        'A,"Valdorine" ,Riz',
        "B,Valdorine,Riz, +2.02e3 ,.5e3,900.,1e999,0x10,7d,-0,1e0",
        'B,Valdorine,Riz,NaN,inf,"9,5",\t20,２,"70\n",OUI,2',
        "A,Valdorine,Riz,2020,1e7,900,20,2,70,True,False",
        *(f"A,inconnue {number},Riz" for number in range(7)),
    ],
    '\ufeff"culture",culture,,bonne_recolte,a,b,a,c,d,e,f,g,h,i': [
        "mais,Riz,x,0.0",
        "Riz,,,1",
        ",,,2",
    ],
    "remarque": ['"' + 'mot "", ' * 4000 + '"'],
    "": [_VALID_CSV_LINE],
    "\ufeff": [_VALID_CSV_LINE],
    'sai"son': ["A"],
    _CSV_HEADER.replace(",", ";"): [_VALID_CSV_LINE.replace(",", ";")],
    "province": [],
}

# Synthetic chat messages, one of them with deliberate mojibake.
EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    "ÇA ça\u00a0va_t'il 42",
    "pluie, PLUIE !",
    "e\u0301te\u0301 rÃ©coltes",
]


def write_edge_case_tables(source_dir, folder):
    """Copy the tables in ``source_dir``, adding edge-case rows and a skewed group with a third of all rows."""
    outcomes = [
        {"bonne_recolte": 0},
        {},
        {},
        {"bonne_recolte": None, "rendement_t_ha": NAN},
    ]
    request_overrides = [
        {
            "rain_delta": -2000.0,
            "temp_delta": -30.0,
            "sim_engrais": 0,
            "sim_irrigation": 1,
        },
        {"province": "nulle part", "culture": "rien", "model_key": "decision_tree"},
        {"altitude_m": 90_000.0, "model_key": "logistic_regression", "seuil": 0.8},
    ]
    files = list(enumerate(EDGE_CASE_FILES, BIG_ID))
    lines = [
        {"upload_id": n, "csv_line": line}
        for n, header in files
        for line in EDGE_CASE_FILES[header]
    ]
    filters = [
        {"provinces": [None]},
        {"provinces": ["Valdorine", None, "Valdorine", ""], "cultures": []},
        {"cultures": ["rien"]},
        {"year_from": 2024, "year_to": 2015},
        {"year_from": -(2**31), "year_to": 2**31 - 1},
    ]
    log_overrides = [
        {
            "saved_at": DST_GAP_TIMESTAMP,
            "consensus": NAN,
            "pluviometrie_mm": 1_234_567.25,
        },
        {
            "probabilite_bonne": 0.0005,
            "probabilite_modele_brut": 0.0006,
            "culture": None,
        },
        {"probabilite_modele_brut": NAN, "probabilite_historique_csv": None},
    ]
    turns = [
        *EDGE_CASE_TEXTS,
        " quit",
        *["va-t-il pleuvoir"] * 150,
        "QUIT",
        "encore",
        "quit",
    ]
    messages = [
        {
            "body": body,
            "sent_at": DST_GAP_TIMESTAMP + timedelta(minutes=20 * (turn // 2 - 9)),
        }
        for turn, body in enumerate(turns)
    ]
    extra_rows = {
        "harvests": make_harvests(EDGE_CASE_PLOTS, -100)
        + make_harvests(outcomes * 390, BIG_ID),
        "plot_requests": make_requests(
            [*EDGE_CASE_PLOTS, *request_overrides, *[{}] * 50], BIG_ID
        )
        * 2,
        "uploads": [
            {
                "upload_id": n,
                "file_name": "x.csv",
                "received_at": DST_GAP_TIMESTAMP,
                "header_line": header,
            }
            for n, header in files
        ],
        "upload_lines": make_rows(
            "line_id", {}, [*lines, {"upload_id": -1, "csv_line": "A"}], BIG_ID
        ),
        "scenarios": make_rows(
            "scenario_id", {**DEFAULT_PLOT, "scenario": ""}, EDGE_CASE_PLOTS, BIG_ID
        ),
        "data_filters": make_rows(
            "filter_id", {"year_from": 2015, "year_to": 2024}, filters, BIG_ID
        ),
        "prediction_log": [
            {
                **read_parquet_rows(source_dir, "prediction_log")[0],
                **override,
                "log_id": log_id,
            }
            for log_id, override in enumerate(log_overrides, BIG_ID)
        ],
        "utterances": make_rows(
            "utterance_id",
            {"intent": "pluie"},
            [{"question": text} for text in EDGE_CASE_TEXTS],
            BIG_ID,
        ),
        "chat_messages": make_rows("message_id", {"session_id": -1}, messages, BIG_ID)
        * 2,
        "intent_replies": [],
    }
    tables = {
        name: rows + read_parquet_rows(source_dir, name)
        for name, rows in extra_rows.items()
    }
    return write_tables(folder, models_from=source_dir, **tables)
