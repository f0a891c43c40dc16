"""Tests for BPE encoding against tiktoken, and for round-trip decoding."""

import base64
import hashlib
import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken

from sillon.llm import bpe, jobs
from sillon.llm.merge_replay import MergeTable, MergeReplay
from sillon.llm.pieces import SPLIT_PATTERN, split_into_pieces
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_fuzz_texts,
)


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_pieces_split_only_at_pattern_boundaries():
    texts = generate_fuzz_texts(20_000)
    pieces, offsets = split_into_pieces(pa.array(texts, pa.binary()))
    pieces, split = pieces.to_pylist(), regex.compile(SPLIT_PATTERN).findall
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert [
            word for piece in pieces[start:stop] for word in split(piece.decode())
        ] == split(text)


@pytest.mark.parametrize("seed", range(20))
def test_merge_replay_matches_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, 35),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    words = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(300)]
    actual = MergeReplay(MergeTable(ranks), pa.array(words, pa.binary())).run()
    assert actual.to_pylist() == list(map(make_tiktoken_encoder(ranks), words))


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, rank_file, expected_ids):
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_fuzz_texts(2000), 100),
        (99, "=" * 20_001 + " " * 5001),
    ]
    merges = bpe.load_ranks(rank_file)
    encoded = bpe.encode(make_documents_df(spark, rows), merges)
    assert Counter((doc_id, *ids) for doc_id, ids in encoded.collect()) == Counter(
        (doc_id, *expected_ids(text or "")) for doc_id, text in rows
    )
    assert Counter(
        (doc_id, data.decode())
        for doc_id, data in bpe.decode(encoded, merges).collect()
    ) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_handles_unknown_ids_and_empty_input(spark, rank_file, expected_ids):
    merges = bpe.load_ranks(rank_file)
    rows = [(1, None), (2, [*expected_ids("ok"), None, -4, 10**6])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id LONG, token_ids ARRAY<INT>"), merges
    )
    assert [data.decode() for _, data in decoded.collect()] == [
        "",
        "ok" + "\N{REPLACEMENT CHARACTER}" * 3,
    ]
    assert bpe.encode_and_decode(make_documents_df(spark, []), merges).collect() == []
    assert bpe.encode_and_decode(
        make_documents_df(spark, [(1, None)]), merges
    ).collect() == [(1, [], b"", b"")]


def test_job_digests(spark, small_dir, expected_ids):
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = np.array(expected_ids(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(jobs.bpe_tokens(spark, small_dir).collect()) == sorted(expected)
