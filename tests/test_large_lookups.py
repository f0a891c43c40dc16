"""The paths that jobs take when no lookup table is small enough to broadcast."""

import pytest

from sillon import runtime
from sillon.operators import exact_match, joins
from sillon.plans import chat, evidence, exploration, predictions, quality
from tests.builders import (
    make_harvests,
    make_rows,
    make_requests,
    collect_rows,
    write_tables,
)
from tests.compare import intermediate_results, shuffled_rows


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_ROWS", 0)
    monkeypatch.setattr(exact_match, "KEYS_IN_FILTER", 0)
    monkeypatch.setattr(joins, "KEYS_IN_FILTER", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 2)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize(
    ("n_rows", "width", "small"),
    [(0, 1, True), (9, 9, True), (11, 1, False), (2, 999, False)],
)
def test_a_summary_is_fetched_only_if_both_its_rows_and_its_bytes_are_few(
    spark, monkeypatch, n_rows, width, small
):
    monkeypatch.setattr(runtime, "SMALL_ROWS", 10)
    monkeypatch.setattr(runtime, "SMALL_BYTES", 1000)
    summary = runtime.precompute(
        spark.range(n_rows).selectExpr("id", f"repeat('x', {width}) AS text")
    )
    assert (summary.isLocal(), summary.count()) == (small, n_rows)


@pytest.mark.parametrize("crowded_key", ["7", "NULL"])
def test_salting_spreads_a_key_that_holds_half_of_the_rows(
    without_broadcasts, crowded_key
):
    without_broadcasts.conf.set("spark.sql.adaptive.enabled", False)
    ids = without_broadcasts.range(8000)
    rows = ids.selectExpr("id", f"if(id % 2 = 0, {crowded_key}, id) AS key")
    joined = joins.salted_join(
        rows, ids.selectExpr("id AS key", "-id AS partner"), "key", "left"
    )
    tasks = joined.filter("partner <=> -key").selectExpr("spark_partition_id() AS task")
    sizes = [row["count"] for row in collect_rows(tasks.groupBy("task").count())]
    assert sum(sizes) == 8000
    assert max(sizes) < 1400


def test_a_vocabulary_too_large_to_fetch_gives_the_same_model(
    spark, small_dir, monkeypatch
):
    def probabilities():
        classified = collect_rows(
            chat.intent_classifier(spark, small_dir), "utterance_id"
        )
        return [row["probability"] for row in classified]

    fetched = probabilities()
    monkeypatch.setattr(runtime, "SMALL_ROWS", 0)
    assert probabilities() == pytest.approx(fetched, abs=1e-6)


@pytest.fixture(scope="module")
def many_crops_dir(tmp_path_factory):
    crops = [
        {"culture": f"essai {number * 7919 % 64_000}", "altitude_m": number % 997.0}
        for number in range(80_000)
    ]
    folder = tmp_path_factory.mktemp("crops")
    return write_tables(
        folder, harvests=make_harvests(crops), plot_requests=make_requests(crops[::500])
    )


@pytest.mark.parametrize(
    "job",
    [exploration.slice_preview, evidence.supporting_cases],
    ids=lambda job: job.__name__,
)
def test_showing_a_few_cases_does_not_shuffle_the_others(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(runtime, "SMALL_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def shuffled_among(n_others):
        folder = write_tables(
            tmp_path / str(n_others),
            harvests=make_harvests(
                [{"altitude_m": float(n)} for n in range(40)]
                + [{"culture": "Riz"}] * n_others
            ),
            plot_requests=make_requests([{}]),
            data_filters=make_rows(
                "filter_id", {"year_from": 2015, "year_to": 2024}, [{}]
            ),
        )
        with intermediate_results() as steps:
            job(session, folder).collect()
        return sum(map(shuffled_rows, steps))

    assert 0 < shuffled_among(20_000) <= shuffled_among(1000)
