"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    transform,
)

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB for the rest of the session. Results are unaffected.

    By default a batch holds 10,000 documents, and several copies of it are held off-heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as bytes for Python tasks, and enable small Arrow batches."""
    use_small_batches(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))


def words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def assign_fold(n_folds: int) -> Column:
    """Assign a zero-based fold that depends only on the document id and is reproducible across engines."""
    return crc32(text_bytes("doc_id")) % n_folds


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it repeatedly."""
    return transform(array(value), func)[0]
