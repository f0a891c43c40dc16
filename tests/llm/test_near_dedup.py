"""Tests for DartMinHash signatures, connected components and near-duplicate clustering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sillon.llm import darts, near_dedup, shingles
from sillon.llm.components import connected_components
from sillon.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from sillon.operators import joins
from sillon.runtime import setting
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(rows):
    multisets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        multisets[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    multisets.pop(None, None)
    totals = {doc_id: counts.total() for doc_id, counts in multisets.items()}

    def is_near_duplicate(a, b):
        overlap = sum(
            min(multisets[a][shingle], multisets[b][shingle])
            for shingle in multisets[a].keys() & multisets[b].keys()
        )
        return overlap / (totals[a] + totals[b] - overlap) >= 0.8

    return label_connected_components(
        multisets,
        [pair for pair in combinations(multisets, 2) if is_near_duplicate(*pair)],
    )


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_signature_collision_rate_matches_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    left, right = rng.exponential(scale, (2, 40)) + [[0], [scale / 2]]
    elements = np.concatenate((np.arange(40), np.arange(5, 45))).astype(np.uint64)
    sets = shingles.WeightedSets(
        elements, np.concatenate((left, right)), np.array([0, 40, 80])
    )
    overlap = np.minimum(left[5:], right[:-5]).sum()
    assert shingles.weighted_jaccard(sets, 0, 1) == pytest.approx(
        overlap / (left.sum() + right.sum() - overlap)
    )
    left_signature, right_signature = darts.compute_signatures(sets, 8192)
    assert (left_signature == right_signature).mean() == pytest.approx(
        shingles.weighted_jaccard(sets, 0, 1), abs=0.02
    )


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 9000), 400)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(-200, 0)),
        *((900, n) for n in range(300, 600)),
    ]
    edges += [(rng.randrange(1, 290), rng.randrange(1, 290)) for _ in range(150)]
    actual = connected_components(
        spark.createDataFrame(edges, "a LONG, b LONG"), edges_per_task=200
    ).collect()
    assert sorted(actual) == sorted(
        label_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


@pytest.mark.parametrize(
    "crowd_blocks", [0, 2, 10**6], ids=["all crowded", "some crowded", "none crowded"]
)
def test_clusters_match_brute_force(spark, monkeypatch, crowd_blocks):
    monkeypatch.setattr(near_dedup, "CROWD_BLOCKS", crowd_blocks)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 30)
    edit_chain = [generate_prose(10, 300)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 5))
    near_threshold = [
        apply_random_edits(generate_prose(11, 200), seed, 1 + seed % 6)
        for seed in range(120)
    ]
    templated_texts = [
        f"{generate_prose(12, 100)} {generate_prose(100 + n, 5 + n)}" for n in range(60)
    ]
    duplicates = [
        generate_prose(13, 50),
        generate_prose(13, 50).replace("ba", "BA").replace(" ", "\n"),
    ] * 50
    texts = [
        *edit_chain,
        *near_threshold,
        *templated_texts,
        *duplicates,
        "ab " * 600,
        "ab " * 300,
    ]
    random.Random(0).shuffle(texts)
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]

    labels = brute_force_clusters(rows)
    actual = near_duplicate_classes(
        make_documents_df(spark, rows), NearDedupSettings(block_bytes=32_000)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, labels.get(i), labels.get(i) == i) for i, _ in rows
    )


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    # Pairwise similarity between these pages is about 0.72. A few also have a true near duplicate.
    pages = [
        f"{generate_prose(20, 160)} {generate_prose(1000 + n, 30)}" for n in range(1500)
    ]
    duplicates = [
        (5000 + n, f"{pages[n]} and some more words") for n in range(0, 1500, 300)
    ]
    # ID 1 has a second text that is a near duplicate of ID 2, and the row for ID 3 appears twice.
    rows = [*enumerate(pages), *duplicates, (1, f"{pages[2]} once more"), (3, pages[3])]

    candidate_dfs = []
    original_fn = near_dedup._meetings
    monkeypatch.setattr(
        near_dedup,
        "_meetings",
        lambda *dfs: candidate_dfs.append(original_fn(*dfs)) or candidate_dfs[0],
    )
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, rows), NearDedupSettings(block_bytes=64_000)
    )
    assert dict(clusters_df.filter("NOT kept").drop("kept").collect()) == {
        2: 1,
        **{n: n - 5000 for n, _ in duplicates},
    }
    assert candidate_dfs[0].count() < 8 * len(rows)


def test_drop_near_duplicates_preserves_all_columns(spark):
    rows = [
        (7, apply_random_edits(generate_prose(1, 200), 0, 2)),
        (9, generate_prose(1, 200)),
        (None, generate_prose(1, 200)),
        (8, generate_prose(2, 200)),
    ]
    docs = make_documents_df(spark, rows).select("count", "text", "class_id", "doc_id")
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        docs.filter("NOT doc_id <=> 9").collect()
    )


def test_empty_table(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []


def test_candidate_text_lookup_uses_broadcast_join(spark, monkeypatch, capsys):
    texts = [generate_prose(seed, 200) for seed in range(20)]
    docs = spark.createDataFrame(
        list(enumerate([*texts, apply_random_edits(texts[3], 0, 1)])),
        "doc_id LONG, text STRING",
    )
    stage_dfs, original_stored = {}, near_dedup.stored
    monkeypatch.setattr(
        near_dedup,
        "stored",
        lambda df, name: stage_dfs.update({name: df}) or original_stored(df, name),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert near_duplicate_classes(docs).filter("NOT kept").collect() == [
            (20, 3, False)
        ]
        stage_dfs["texts"].explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
