"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

import math
from collections import Counter, defaultdict

import pytest

from sillon.llm.mixing import MixSettings, assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose

SCHEMA = "doc_id LONG, text STRING, source STRING"


def make_corpus():
    sources = ["hot", "hot", "hot", "Z", "é", "", None, "𝔞", "\uffff"]
    prose_rows = [
        (100 + n, generate_prose(n, 1 + n * 37 % 90), sources[n % len(sources)])
        for n in range(900)
    ]
    return [
        *prose_rows,
        *((*row, "odd") for row in make_edge_case_rows()),
        (5000, None, "silent"),
    ]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    weights = dict(
        assign_cyclic_weights(
            make_documents_df(spark, make_corpus(), SCHEMA), (3, 1, 2)
        ).collect()
    )
    expected_order = ["", "Z", "hot", "odd", "silent", "é", "\uffff", "𝔞", None]
    assert [weights[name] for name in expected_order] == [3, 1, 2] * 3


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 40, "d": 50, "e": 200}
    docs = make_documents_df(
        spark,
        [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())],
        SCHEMA,
    )
    targets_df = (
        plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)))
        .join(docs, "doc_id")
        .select("source", "target")
    )
    # With a 600-word budget, a, c and d hit their caps immediately; b's half of the remaining 400 equals its cap.
    assert dict(targets_df.collect()) == {
        "a": 20,
        "b": 200,
        "c": 80,
        "d": 100,
        "e": 200,
    }


def test_sources_without_a_valid_weight_are_excluded(spark):
    docs = make_documents_df(
        spark, [(n, "w " * 10, name) for n, name in enumerate("abcd")], SCHEMA
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", None), ("c", -1.0)], "source STRING, weight DOUBLE"
    )
    assert [
        row.source
        for row in mix_sources(docs, weights, MixSettings(max_epochs=3)).collect()
    ] == ["a"] * 3


def test_sampled_source_size_is_within_one_document_of_target(spark):
    docs = make_documents_df(spark, make_corpus(), SCHEMA)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    settings = MixSettings(budget=0.6)
    plan_rows = plan_mix(docs, weights, settings).collect()
    assert len(plan_rows) == len(make_corpus())
    rows_by_source = defaultdict(list)
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    for row in plan_rows:
        assert row.size == len((docs_by_id[row.doc_id].text or "").encode().split())
        rows_by_source[docs_by_id[row.doc_id].source].append(row)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        0.6 * sum(r.size for r in plan_rows)
    )
    for rows in rows_by_source.values():
        size = sum(row.size for row in rows)
        target = rows[0].target
        rate = target / size if size else 0
        assert rows[0].source_size == size and rate <= 2
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - target) <= max(
            row.size for row in rows
        )

    mixed_df = mix_sources(docs.repartition(5), weights, settings)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(mixed_df.collect()) == Counter(
        docs_by_id[row.doc_id] for row in plan_rows for _ in range(row.copies)
    )


def test_empty_table(spark):
    docs = make_documents_df(spark, [], SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2))).collect() == []
