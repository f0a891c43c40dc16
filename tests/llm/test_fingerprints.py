"""Tests for bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from sillon.llm.fingerprints import (
    estimate_containment,
    estimate_cardinality,
    merge_fingerprints,
    estimate_jaccard,
    sketch,
    with_fingerprints,
)
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose


def get_shingles(text):
    words = (text or "").encode().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_sketch_estimates(spark, pairs):
    sketches = spark.createDataFrame(pairs, "a STRING, b STRING").select(
        sketch(col("a")).alias("a"), sketch(col("b")).alias("b")
    )
    a, b = col("a"), col("b")
    return [
        tuple(row)
        for row in sketches.select(
            estimate_jaccard(a, b), estimate_containment(a, b), estimate_cardinality(a)
        ).collect()
    ]


def test_small_set_estimates_are_exact(spark):
    a = generate_prose(1, 40) + " " + generate_prose(2, 20)
    b = generate_prose(1, 40) + "\n" + generate_prose(3, 30)
    intersection_size = len(get_shingles(a) & get_shingles(b))
    a_size = len(get_shingles(a))
    assert compute_sketch_estimates(
        spark, [(a, b), (None, " "), ("", a), (a, None), ("one two", "one  two")]
    ) == [
        (
            intersection_size / len(get_shingles(a) | get_shingles(b)),
            intersection_size / a_size,
            a_size,
        ),
        (1.0, 1.0, 0.0),
        (0.0, 1.0, 0.0),
        (0.0, 0.0, a_size),
        (1.0, 1.0, 1.0),
    ]


def test_large_set_estimates_are_within_tolerance(spark):
    pairs = [
        (
            f"{generate_prose(n, 3000 * n)} {generate_prose(7, 3000)}",
            f"{generate_prose(n, 3000 * n)} {generate_prose(8, 4000)}",
        )
        for n in range(5)
    ]
    for (a, b), (jaccard, containment, cardinality) in zip(
        pairs, compute_sketch_estimates(spark, pairs)
    ):
        a, b = get_shingles(a), get_shingles(b)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=0.14)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.14)
        assert cardinality == pytest.approx(len(a), rel=0.3)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_prose(1, 10_000).split()
    chunks = [(None, " ".join(words[i : i + 504])) for i in range(0, len(words), 500)]
    sketches = with_fingerprints(
        make_documents_df(spark, [*chunks, (1, " ".join(words)), (2, None)])
    )
    merged = dict(merge_fingerprints(sketches, ["doc_id"]).collect())
    assert merged[None] == merged[1] and len(merged[1]) == 128
    assert merged[2] == []


def test_edge_case_rows_and_empty_table(spark):
    docs = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "sketch", lit("taken")
    )
    actual = with_fingerprints(docs).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        assert row.sketch == sorted(set(row.sketch))
        assert len(row.sketch) == min(len(get_shingles(row.text)), 128)
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
