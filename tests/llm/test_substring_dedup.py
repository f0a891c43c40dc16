"""Tests for substring deduplication against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from sillon.llm import bwt_merge, jobs, minimizers
from sillon.llm.substring_dedup import remove_repeated_strings
from sillon.operators import joins
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose

TEXTS_STRATEGY = strategies.lists(
    strategies.lists(strategies.sampled_from(b"\x00a\xff"), min_size=9).map(bytes),
    min_size=1,
)


def sliding_windows(text, length):
    return [text[offset : offset + length] for offset in range(len(text) - length + 1)]


def repeated_byte_masks(texts, length):
    """Return a mask for each text, with 1 for every byte covered by a repeated window."""
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for offset, window in enumerate(sliding_windows(text, length)):
            if counts[window] > 1:
                mask[offset : offset + length] = b"\x01" * length
    return masks


@settings(deadline=None)
@given(TEXTS_STRATEGY, strategies.integers(1, 9))
def test_bwt_merge_finds_all_repeated_spans(texts, length):
    copy_counts = np.array([2] + [1] * (len(texts) - 1))
    masks = [bytearray(len(text)) for text in texts]
    for row, start, end in zip(
        *bwt_merge.find_repeated_spans(pa.array(texts), copy_counts, length)
    ):
        masks[row][start:end] = b"\x01" * (end - start)
    assert masks == repeated_byte_masks([*texts, texts[0]], length)[:-1]


@settings(deadline=None)
@given(TEXTS_STRATEGY, strategies.integers(1, 6))
def test_segments_cover_each_window_once_with_content_defined_anchors(
    texts, max_windows
):
    segments = minimizers.compute_segments(pa.array(texts), 6, max_windows)
    anchors = {}
    seen = []
    for row, start, size, anchor, may_repeat, _ in zip(*segments.values()):
        windows = sliding_windows(texts[row][start : start + size], 6)
        assert len(windows) <= max_windows and (
            may_repeat or len(set(windows)) == len(windows)
        )
        for offset, window in enumerate(windows, start):
            assert anchors.setdefault(window, anchor) == anchor
            seen.append((row, offset))
    assert seen == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 5)
    ]


@pytest.mark.parametrize("segments_per_anchor", [2048, 8], ids=["roomy", "crowded"])
def test_removal_matches_brute_force(spark, monkeypatch, segments_per_anchor):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", segments_per_anchor * 4)
    random_text = "".join(random.Random(0).choices("abcdefgh", k=1200))
    texts = [
        *(
            f"{generate_prose(100 + n, n)} {generate_prose(20, 130)} {generate_prose(200 + n, 60 - n)}"
            for n in range(60)
        ),
        *[generate_prose(21, 200)] * 40,
        f"<{random_text[:400]}|{random_text[800:1199]}>",
        f"({random_text[:400]}{random_text[400:800]}/{random_text[800:1199]})",
        f"é{random_text[400:800]}",
        f"©{random_text[400:800]}",
        f"{generate_prose(22, 100)} once more {generate_prose(22, 100)}",
        *((f"loop{size} " * 100)[:size] for size in (407, 408, 500, 719, 720)),
        generate_prose(23, 200)[:300],
        generate_prose(23, 200)[300:600],
        generate_prose(23, 200),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (100, generate_prose(24, 300)),
    ]
    encoded_texts = [(text or "").encode() for _, text in rows]
    expected = Counter(
        (
            row[0],
            len(text),
            tuple(run.span() for run in re.finditer(b"\x01+", mask)),
            bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
        )
        for row, text, mask in zip(
            rows, encoded_texts, repeated_byte_masks(encoded_texts, 400)
        )
    )
    actual = remove_repeated_strings(
        make_documents_df(spark, rows), 400, segments_per_anchor
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
            for row in actual
        )
        == expected
    )


def test_empty_table(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    texts = [text.encode() for text in table["text"].to_pylist()]
    expected = []
    for doc_id, text, mask in zip(
        table["doc_id"].to_pylist(), texts, repeated_byte_masks(texts, 400)
    ):
        digest = hashlib.sha256(
            bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated)
        ).hexdigest()
        expected.append(
            (doc_id, len(text), sum(mask), len(re.findall(b"\x01+", mask)), digest)
        )
    assert sorted(jobs.repeated_passages(spark, small_dir).collect()) == expected
