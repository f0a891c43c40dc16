"""Jobs that run each corpus operator on the tables in a data directory, with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    sha2,
    size,
    substring_index,
)

from sillon.llm import (
    bpe,
    exact_dedup,
    language_model,
    mixing,
    near_dedup,
    quality,
    substring_dedup,
    token_files,
    warc,
)
from sillon.llm.expressions import assign_fold
from sillon.llm.tables import read_documents, read_labels, read_pages
from sillon.runtime import new_shared_path

QUALITY_FOLDS = 5
QUALITY_HELD_OUT = 0
QUALITY_THRESHOLD = 0.3
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 7, 2
SOURCE_WEIGHTS = (3, 1, 2)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_labels(docs.sparkSession, data_dir)
    return quality.fit_quality(
        docs, labels.filter(assign_fold(QUALITY_FOLDS) != QUALITY_HELD_OUT)
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token ids, with SHA-256 checksums of the ids and the decoded bytes."""
    return bpe.encode_and_decode(
        docs, bpe.load_ranks(_vocabulary(RANK_FILE, tokenizer_dir))
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. One of five folds is held out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    return (
        train_quality_model(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            (assign_fold(QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"),
            "score",
            (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def language_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model of the corpus. One of seven folds is held out of training."""
    docs = read_documents(spark, data_dir)
    is_held_out = assign_fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = language_model.fit_ngram_model(
        docs.filter(~is_held_out), output_dir or new_shared_path(spark, "ngrams")
    )
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication, ignoring whitespace."""
    return exact_dedup.exact_duplicate_groups(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using five-word shingles and a minimum similarity of 0.8."""
    return near_dedup.near_duplicate_classes(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report removal statistics for each document."""
    return substring_dedup.remove_repeated_strings(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix sized at 150% of the corpus, capped at two epochs."""
    docs = read_documents(spark, data_dir)
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = col("size") * col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def bpe_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level BPE vocabulary."""
    return tokenize_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset and checksum."""
    output_path = output_dir or new_shared_path(spark, "tokens")
    tokenizer_path = _vocabulary(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), tokenizer_path, END_ID, output_path
    )
    tokenized_docs = token_files.read_token_files(spark, output_path, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files with deduplicated payloads, then read back and list the records.

    The job fails if any record does not read back intact.
    """
    output_path = output_dir or new_shared_path(spark, "archive")
    warc.write_warc(read_pages(spark, data_dir), output_path)
    headers = col("headers")
    integrity_check = assert_true(
        isnull("problem"), concat_ws(" ", "problem", lit("in"), "file")
    ).isNull()
    return (
        warc.read_warc(spark, output_path)
        .filter(integrity_check)
        .select(
            warc.parse_page_id(headers["warc-record-id"]).alias("page_id"),
            col("http_headers")["content-length"].cast("long").alias("payload_bytes"),
            substring_index(headers["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            headers["warc-type"].alias("record_type"),
            warc.parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        )
    )


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
