"""Tests for the compression-based quality classifier on held-out documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from sillon.llm import jobs
from sillon.llm.expressions import assign_fold
from sillon.llm.quality import QualitySettings, fit_quality
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose

LABELS_SCHEMA = "doc_id LONG, quality INT"


def make_document_text(doc_id):
    """Return prose for odd IDs and synthetic low-quality uppercase text for even IDs."""
    text = generate_prose(doc_id, 50 + doc_id % 200)
    return text if doc_id % 2 else text.upper().replace(" ", "!! ")


def test_job_is_accurate_and_calibrated_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores = jobs.quality_scores(spark, medium_dir)
    held_out_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert (
        sum(row.predicted == row.quality for row in held_out_rows) / len(held_out_rows)
        > 0.94
    )
    assert (
        sum((row.score - row.quality) ** 2 for row in held_out_rows)
        / len(held_out_rows)
        < 0.05
    )

    flipped_label = when(assign_fold(5) == 0, 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    rerun_scores = jobs.quality_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(rerun_scores.collect()) == pytest.approx(
        dict(scores.select("doc_id", "score").collect())
    )


def test_model_fit_on_small_sample_scores_all_rows_and_filter_preserves_schema(spark):
    docs = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *((n, make_document_text(n)) for n in range(100, 500)),
        ],
    )
    label_rows = [
        *((n, n % 2) for n in range(100, 300)),
        (0, 0),
        (50, 1),
        (50, 1),
        (None, 1),
        (3, None),
        (10**9, 0),
    ]
    model = fit_quality(
        docs,
        spark.createDataFrame(label_rows, LABELS_SCHEMA),
        QualitySettings(sample_rows=60, sample_bytes=20_000),
    )
    scored = model.score(docs).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in scored
        if row.doc_id in range(300, 500)
    )
    assert len({row.score for row in scored if not row.text}) == 1

    filtered_df = model.keep_good(docs, 0.5)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in scored if row.score >= 0.5
    )


def test_balanced_sampling_does_not_bias_scores(spark):
    docs = make_documents_df(spark, [(n, "the same text for all") for n in range(1000)])
    labels = spark.createDataFrame(
        [(n, int(n >= 100)) for n in range(1000)], LABELS_SCHEMA
    )
    model = fit_quality(docs, labels, QualitySettings(sample_rows=50))
    assert model.score(docs).first().score == pytest.approx(0.9)


@pytest.mark.parametrize(
    "labels", [[], [(n, 1) for n in range(9)]], ids=["no labels", "one class"]
)
def test_scores_default_to_one_half_when_a_class_is_missing(spark, labels):
    docs = make_documents_df(spark, make_edge_case_rows())
    model = fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert {row.score for row in model.score(docs).collect()} == {0.5}


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert (
        fit_quality(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )
