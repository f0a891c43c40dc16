"""Tests for exact deduplication against a brute-force reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sillon.llm import jobs, jobs_sql
from sillon.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from sillon.llm.ranges import number_key, with_ranges
from tests.compare import assert_matches_sql, physical_plan
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_prose


def make_corpus():
    """Return edge-case rows, a skewed duplicate group, and texts that differ only after a long header."""
    skewed_group = [
        (1000 + n, "the same " + " " * (n % 7) + "text") for n in range(900)
    ]
    header = generate_prose(5, 80)
    return [
        *make_edge_case_rows(),
        *skewed_group,
        *((3000 + n, f"{header} {n // 2}") for n in range(300)),
        (4000, "Twowords"),
    ]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    )


def test_groups_that_span_ranges_match_brute_force(spark):
    actual = exact_duplicate_groups(make_documents_df(spark, make_corpus())).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(make_corpus())


def test_dedup_keeps_one_full_row_per_group_with_single_shuffle(spark):
    docs = make_documents_df(spark, make_corpus())
    deduplicated = drop_exact_duplicates(docs)
    plan = physical_plan(deduplicated)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "EvalPython" not in plan
    assert deduplicated.dtypes == docs.dtypes
    assert deduplicated.exceptAll(docs).isEmpty()
    expected_ids = Counter(row[0] for row in brute_force_dedup(make_corpus()) if row[3])
    assert Counter(row.doc_id for row in deduplicated.collect()) == expected_ids


def test_ranges_are_ordered_and_balanced(spark):
    partitioned = with_ranges(spark.range(-5000, 5000), number_key(col("id")))
    ranges = sorted(
        partitioned.groupBy("range_no")
        .agg(F.min("row.id"), F.max("row.id"), count("*"))
        .collect()
    )
    assert [row[0] for row in ranges] == list(range(8))
    assert all(
        previous[2] + 1 == current[1] for previous, current in zip(ranges, ranges[1:])
    )
    assert max(row[3] for row in ranges) < 2500


def test_empty_table(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, medium_dir), medium_dir, jobs_sql.EXACT_DUPLICATES
    )
