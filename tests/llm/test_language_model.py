"""Tests for Elias-Fano sequences against NumPy arrays, and for the n-gram model against a reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies

from sillon.llm import elias_fano, jobs, language_model, ngram_trie
from sillon.llm.language_model import fit_ngram_model, load_ngram_model, score_texts
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose

PARAMETRIZE_PLANS = pytest.mark.parametrize(
    "mapped_bytes", [language_model.MAPPED_BYTES, -1], ids=["mapped", "shuffled"]
)


def tokens(text):
    return [b"", *(text or "").encode().lower().split(), b""]


class ReferenceLanguageModel:
    """Pure-Python reference implementation of interpolated absolute discounting."""

    def __init__(self, texts, order=3):
        sequences = list(map(tokens, texts))
        self.words = Counter(token for sequence in sequences for token in sequence[1:])
        self.n_tokens = self.words.total()
        self.order = order
        self.kept = Counter()
        self.freed = Counter()
        self.totals = Counter()
        for size in range(2, order + 1):
            counts = Counter(
                ngram
                for sequence in sequences
                for ngram in zip(*(sequence[i:] for i in range(size)))
            )
            count_freqs = Counter(counts.values()) + Counter(range(1, 5))
            for ngram, count in counts.items():
                bucket = min(count, 3)
                estimate = (
                    bucket
                    - (bucket + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[bucket + 1]
                    / count_freqs[bucket]
                )
                discount = min(max(estimate, 0.1), bucket - 0.02)
                self.kept[ngram] = count - discount
                self.freed[ngram[:-1]] += discount
                self.totals[ngram[:-1]] += count

    def check(self, text, row):
        sequence, base_score, score = tokens(text), 0, 0
        for i, token in enumerate(sequence[1:], 1):
            prob = (self.words[token] + 1) / (self.n_tokens + len(self.words) + 1)
            base_score += math.log10(prob)
            for context in (
                tuple(sequence[i - size : i])
                for size in range(1, min(i + 1, self.order))
            ):
                if self.totals[context]:
                    prob = (
                        self.kept[*context, token] + self.freed[context] * prob
                    ) / self.totals[context]
            score += math.log10(prob)
        assert (row.n_tokens, row.n_known) == (
            len(sequence) - 1,
            sum(token in self.words for token in sequence[1:]),
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(score, abs=0.02 + 0.005 * row.n_tokens)


@given(
    strategies.lists(
        strategies.integers(0, 40) | strategies.integers(0, 2**62),
        min_size=1,
        max_size=300,
    )
)
def test_elias_fano_indexing_and_search_match_numpy(values):
    values = np.sort(values)
    sequence = elias_fano.EliasFanoSequence(elias_fano.encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    assert np.array_equal(
        sequence.pairs(np.arange(len(values) - 1)), (values[:-1], values[1:])
    )
    targets = np.concatenate((values, values + 1, values // 2, [0, 2**60]))
    indices, is_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@given(
    strategies.lists(
        strategies.integers(0, 5) | strategies.integers(2**56, 2**62),
        min_size=1,
        max_size=50,
    )
)
def test_trie_level_deduplicates_small_and_large_word_ids(word_ids):
    ((_, level_word_ids, node_indices),) = ngram_trie.build_levels(np.array([word_ids]))
    assert (
        level_word_ids.tolist() == sorted(set(word_ids))
        and level_word_ids[node_indices].tolist() == word_ids
    )


@pytest.mark.parametrize("order", [2, 4])
def test_edge_case_scores_match_reference_model(spark, tmp_path, order):
    fit_ngram_model(
        make_documents_df(spark, make_edge_case_rows()), str(tmp_path / "model"), order
    )
    reference = ReferenceLanguageModel(
        (text for _, text in make_edge_case_rows()), order
    )
    rows = [
        *make_edge_case_rows(),
        (60, generate_prose(9, 500).upper()),
        (61, "never seen ba ba"),
    ]
    scored = score_texts(
        make_documents_df(spark, rows), load_ngram_model(spark, str(tmp_path / "model"))
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        reference.check(dict(rows)[row.doc_id], row)


@PARAMETRIZE_PLANS
def test_splitting_frequent_word_across_shards_preserves_scores(
    spark, tmp_path, monkeypatch, mapped_bytes
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5000)
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choice(["the", word, word]) for word in generate_prose(n, 300).split()
        )
        for n in range(420)
    ]
    fit_options = {
        "tokens_per_shard": 20_000,
        "words_per_part": 1000,
        "mapped_bytes": mapped_bytes,
    }
    model = fit_ngram_model(
        make_documents_df(spark, enumerate(texts[20:])),
        str(tmp_path / "model"),
        **fit_options,
    )
    sizes = [path.stat().st_size for path in (tmp_path / "model").glob("trie-*")]
    assert len(sizes) == 7 and max(sizes) < 1.5 * min(sizes)
    assert (
        model.n_parts > 1
        and model.spread_words
        and 0.9 * sum(sizes) < model.trie_bytes <= sum(sizes)
    )
    reference = ReferenceLanguageModel(texts[20:])
    for row in score_texts(
        make_documents_df(spark, enumerate(texts[:20])), model, mapped_bytes
    ).collect():
        reference.check(texts[row.doc_id], row)


@pytest.mark.parametrize(
    "training",
    [make_edge_case_rows(), [(1, "ba co " * 50)]],
    ids=["odd rows", "mostly empty files"],
)
def test_shuffled_and_memory_mapped_lookups_give_identical_scores(
    spark, tmp_path, training
):
    n_tokens = ReferenceLanguageModel((text for _, text in training), 2).n_tokens
    fit_options = {"tokens_per_shard": n_tokens // 8, "words_per_part": n_tokens // 100}
    model = fit_ngram_model(
        make_documents_df(spark, training), str(tmp_path / "model"), **fit_options
    )
    docs = make_documents_df(spark, make_edge_case_rows())
    mapped_scores = Counter(score_texts(docs, model).collect())
    for mapped_bytes in (
        0,
        min(model.trie_bytes, model.n_words * language_model.WORD_BYTES),
    ):
        assert (
            Counter(score_texts(docs, model, mapped_bytes).collect()) == mapped_scores
        )


@PARAMETRIZE_PLANS
def test_empty_tables(spark, tmp_path, mapped_bytes):
    model = fit_ngram_model(
        make_documents_df(spark, []), str(tmp_path / "model"), mapped_bytes=mapped_bytes
    )
    assert (
        score_texts(make_documents_df(spark, []), model, mapped_bytes).collect() == []
    )
    assert score_texts(
        make_documents_df(spark, [(1, "two words")]), model, mapped_bytes
    ).collect() == [(1, 3, 0, 0.0, 0.0)]


def test_job_fits_on_training_folds_and_beats_unigram_baseline(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceLanguageModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    scored = jobs.language_scores(spark, small_dir).collect()
    assert len(scored) == len(texts)
    for row in scored:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.n_tokens,
        )
        reference.check(texts[row.doc_id], row)
    assert sum(
        row.score > row.base_score for row in scored if row.held_out
    ) > 0.7 * len(held_out)
