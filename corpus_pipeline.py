"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns. Null text is treated as empty throughout, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sillon.llm import exact_dedup, jobs, mixing, near_dedup
from sillon.llm.scratch import stored
from sillon.llm.tables import read_documents


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return jobs.train_quality_model(docs, sf_dir).keep_good(
        docs, jobs.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences. Fully duplicated rows also collapse to one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, so that each document appears zero, one or two times."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and of the decoded text."""
    return jobs.tokenize_with_checksums(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
