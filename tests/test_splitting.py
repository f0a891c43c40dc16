"""Tests for the boundary search in the stratified train/test split."""

from fractions import Fraction
from hashlib import md5

import pytest

from sillon.operators import splitting
from sillon.sources.tables import read_harvests
from tests.builders import make_harvests, write_tables


@pytest.mark.parametrize(
    "share", [Fraction(1, 5), Fraction(1, 3000), Fraction(1)], ids=str
)
def test_split_is_exact_and_takes_one_pass_unless_estimate_misses(
    spark, tmp_path, monkeypatch, share
):
    rows = make_harvests([{"bonne_recolte": i % 3 % 2} for i in range(30_000)])
    survey = read_harvests(spark, write_tables(tmp_path, harvests=rows))
    labels = dict(survey.select("row_id", "bonne_recolte").collect())
    sorted_ids = sorted(
        labels, key=lambda row_id: md5(f"42:{row_id}".encode()).hexdigest()
    )
    expected = set()
    for label, quota in splitting.class_quotas({0: 20_000, 1: 10_000}, share).items():
        expected.update(
            [row_id for row_id in sorted_ids if labels[row_id] == label][:quota]
        )

    def get_holdout_ids():
        return set(
            splitting.stratified_split(survey, share)
            .filter("split = 'test'")
            .toArrow()["row_id"]
            .to_pylist()
        )

    calls, count_ranges = [], splitting._count_ranges
    monkeypatch.setattr(
        splitting,
        "_count_ranges",
        lambda *args: calls.append(args) or count_ranges(*args),
    )
    assert get_holdout_ids() == expected
    assert len(calls) == 1
    monkeypatch.setattr(splitting, "GUESSED_ROWS", 0)
    assert get_holdout_ids() == expected
    assert len(calls) > 2
