"""Tests for each corpus pipeline stage, using injected test documents and edge-case rows."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from sillon.llm.scratch import stored
from tests.llm.samples import CONFLICTING_COLUMNS, make_edge_case_rows


def write_corpus(output_dir, rows, source_dir):
    schema = pq.read_schema(f"{source_dir}/documents.parquet")
    table = pa.Table.from_pylist(rows, schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    (output_dir / "labels.parquet").symlink_to(f"{source_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(
    spark, medium_dir, tmp_path, monkeypatch
):
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    good_ids = {
        label["doc_id"]
        for label in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
        if label["quality"]
    }
    # Synthetic documents: a unique clean text, a whitespace variant, a near duplicate and a low-quality text.
    clean_text = " ".join(
        row["text"].split()[0]
        for row in rows
        if row["doc_id"] in good_ids and row["lang"] == "en"
    ).lower()
    injected_texts = [
        clean_text.replace(" ", "\n", 3),
        clean_text,
        f"{clean_text} and more",
        clean_text.upper().replace(" ", "!! "),
    ]
    edge_cases = [
        (doc_id and -abs(doc_id), text) for doc_id, text in make_edge_case_rows()
    ]
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*enumerate(injected_texts, 5000), *edge_cases]
    ]

    stage_dfs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda docs, name: stage_dfs.setdefault(name, stored(docs, name)),
    )
    token_rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, medium_dir)
    ).collect()

    before = set(spark.read.parquet(f"{tmp_path}/documents.parquet").collect())
    for stage, expected_ids in (
        ("quality", {5000, 5001, 5002}),
        ("exact_dedup", {5000, 5002}),
        ("near_dedup", {5000}),
    ):
        after = set(stage_dfs[stage].collect())
        assert after < before
        assert {row.doc_id for row in after} & {*range(5000, 5004)} == expected_ids
        before = after
    assert len(
        good_ids - {row.doc_id for row in stage_dfs["quality"].collect()}
    ) <= 0.01 * len(good_ids)

    mixed_counts = Counter(stage_dfs["mix"].collect())
    assert mixed_counts.keys() <= before and set(mixed_counts.values()) == {1, 2}
    assert Counter((row.doc_id, row.decoded_sha256) for row in token_rows) == Counter(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in mixed_counts.elements()
    )


def test_empty_table(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], small_dir)).collect()
        == []
    )
