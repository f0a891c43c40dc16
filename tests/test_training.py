"""End-to-end tests for training jobs, using small models. Model quality is covered by the learner tests."""

import inspect
import json
from pathlib import Path

import numpy as np
import pytest
from sillon.domain import FOREST
from sillon.operators.learners import TrainingSettings
from sillon.plans import experiments, predictions
from sillon.sources import releases
from tests.builders import read_csv_rows, read_parquet_rows, write_tables

SMALL_TRAINING_SETTINGS = TrainingSettings(
    forest_trees=6, forest_depth=5, swept_depths=(1, 3), swept_forests=(2, 9)
)


@pytest.mark.parametrize(
    "job",
    [
        experiments.depth_sweep,
        experiments.forest_size_sweep,
        experiments.feature_importance,
    ],
)
def test_experiment_csv_matches_result_columns_and_row_count(
    spark, small_dir, tmp_path, job
):
    result_df = job(spark, small_dir, str(tmp_path), SMALL_TRAINING_SETTINGS)
    csv_rows = [row for report in tmp_path.iterdir() for row in read_csv_rows(report)]
    assert len(csv_rows) == result_df.count() > 0
    assert list(csv_rows[0]) == result_df.columns


def test_missing_models_raise_a_descriptive_error(spark, small_dir, tmp_path):
    with pytest.raises(releases.MissingModelError, match="no table model_inputs"):
        predictions.score_long(spark, str(tmp_path))
    write_tables(
        tmp_path,
        model_inputs=read_parquet_rows(small_dir, "model_inputs"),
        model_nodes=[
            n
            for n in read_parquet_rows(small_dir, "model_nodes")
            if n["model_key"] != FOREST
        ],
    )
    with pytest.raises(releases.MissingModelError, match=FOREST):
        predictions.score_long(spark, small_dir, models_dir=str(tmp_path))
