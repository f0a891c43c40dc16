"""TF-IDF weights as DataFrames. The vocabulary stays distributed, so it can be any size."""

from pyspark.sql import DataFrame

from sillon.functions.sql import columns, literal, to_aliased_columns, named_struct
from sillon.operators.joins import lookup_join
from sillon.runtime import precompute, num_compute_partitions

# A term is a sequence of at least two Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def count_terms(documents_df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Count occurrences of each ``term`` per document. Counting within each row avoids a shuffle."""
    run_starts = "filter(sequence(0, array_size(terms)), i -> NOT get(terms, i) <=> get(terms, i - 1))"
    count_struct = named_struct(
        term="terms[starts[i]]", term_count="bigint(next - starts[i])"
    )
    return (
        documents_df.selectExpr(key_col, f"sort_array({_tokenize(text_col)}) AS terms")
        .selectExpr("*", f"{run_starts} AS starts")
        .selectExpr(
            key_col,
            f"inline(transform(slice(starts, 2, array_size(starts)), (next, i) -> {count_struct}))",
        )
    )


def fit_vocabulary(corpus_df: DataFrame, text_col: str) -> DataFrame:
    """Compute the document frequency and smoothed ``idf`` of each term."""
    terms_df = corpus_df.selectExpr(
        f"explode(array_distinct({_tokenize(text_col)})) AS term"
    )
    idf = f"ln((1 + {corpus_df.count()}L) / (1 + count(*))) + 1"
    return precompute(
        terms_df.groupBy("term").agg(*to_aliased_columns(doc_count="count(*)", idf=idf))
    )


def count_known_terms(
    documents_df: DataFrame, key_col: str, text_col: str, vocabulary_df: DataFrame
) -> DataFrame:
    """Join the output of ``count_terms`` to a precomputed vocabulary, dropping out-of-vocabulary terms.

    Documents are repartitioned by key first because they are smaller than their exploded term rows. Unless
    the vocabulary is too large to broadcast, per-document aggregations then need no further shuffle.
    """
    partitioned_df = documents_df.select(key_col, text_col).repartition(
        num_compute_partitions(documents_df.sparkSession), key_col
    )
    return lookup_join(
        count_terms(partitioned_df, key_col, text_col), vocabulary_df, "term"
    )


def compute_tfidf(
    documents_df: DataFrame, key_col: str, text_col: str, vocabulary_df: DataFrame
) -> DataFrame:
    """Return the output of ``count_known_terms`` with a TF-IDF ``weight``, L2-normalized per document."""
    # Sum in term order so identical texts get bit-for-bit identical weights.
    window_frame = (
        "ORDER BY term ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    l2_norm = f"sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY {key_col} {window_frame}))"
    term_counts_df = count_known_terms(documents_df, key_col, text_col, vocabulary_df)
    return term_counts_df.withColumns(columns(weight=f"term_count * idf / {l2_norm}"))


def _tokenize(text_col: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text_col}, '')), {literal(TERM_PATTERN)}, 0)"
