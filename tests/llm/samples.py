"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba co di fu ga he ji ko lu ma né ño pü ra si to vu wa xe zo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "naïve café 漢字かな 🙂👩\u200d🌾 e\u0301",
    "no\u00a0break\u2003space\u0085next\u2028line\x1c\x1f",
    "nul\x00byte <|endoftext|> it's we'll 12345 ...\n\n",
    "a" * 3000,
    "ab " * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key range_no kept content size copies score class_id count start borrowed".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables, with Zipf-distributed syllable frequencies."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(SYLLABLES) + 1)]
    return " ".join(
        "".join(rng.choices(SYLLABLES, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate short random strings from characters that are edge cases for tokenization."""
    rng = random.Random(0)
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x00''stdm1.!_é×²漢🙂\x85\xa0\u1680\u2003\u2028\u3000\u0301",
        "re",
        "ll",
        "the",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id LONG, text STRING"
) -> DataFrame:
    """Build a DataFrame coalesced to three partitions, with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, a duplicate, a null id and min/max int64 ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 60_000)]))
    duplicate = (50, generate_prose(1, 150))
    return [
        *rows,
        duplicate,
        duplicate,
        (None, generate_prose(2, 90)),
        (-(2**63), generate_prose(3, 7)),
        (2**63 - 1, generate_prose(4, 120)),
    ]
