"""Tests that token files match the tokenizers library when read with Spark or memory-mapped for training."""

import os
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sillon.llm import jobs
from sillon.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_fuzz_texts,
)


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_stream(rows, path, end_id):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, sequences)
    ]


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"),
    [(jobs.TOKENIZER_FILE, 0, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")],
)
def test_token_ids_match_reference_tokenizer_in_document_order(
    spark, tmp_path, name, end_id, dtype
):
    rows = [*enumerate(generate_fuzz_texts(2000), 100), *make_edge_case_rows()][::-1]
    output_dir = tmp_path / "token files é"
    write_token_files(
        make_documents_df(spark, rows), tokenizer_path(name), end_id, str(output_dir)
    )
    expected = expected_token_stream(rows, tokenizer_path(name), end_id)
    assert (
        sorted(
            read_token_files(spark, str(output_dir)).collect(),
            key=lambda row: row.start,
        )
        == expected
    )

    shards = [
        np.memmap(path, dtype, "r") for path in sorted(output_dir.glob("*.tokens"))
    ]
    assert len(shards) > 4
    assert np.concatenate(shards).tolist() == list(
        chain.from_iterable(row[3] for row in expected)
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "null"])
def test_empty_or_null_input(spark, tmp_path, rows):
    write_token_files(
        make_documents_df(spark, rows), tokenizer_path(), 7, str(tmp_path / "out")
    )
    assert read_token_files(spark, str(tmp_path / "out")).collect() == [
        (None, 0, 1, [7])
    ] * len(rows)


def test_write_rejects_existing_directory_and_read_rejects_incomplete_output(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), tokenizer_path(), 0, str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_job_checksums(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    stream = expected_token_stream(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), tokenizer_path(), 0
    )
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in stream]
    assert sorted(jobs.token_stream(spark, small_dir).collect()) == expected
