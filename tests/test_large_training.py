"""Large-scale training builds the same trees with bounded work per task and on the driver."""

import pickle

import numpy as np
import pytest

from seriesforge.columns import TARGET
from seriesforge.ml.examples import TrainingExamples
from seriesforge.operators import quartiles
from seriesforge.operators.quartiles import quantile_edges
from seriesforge.plans import experiments
from tests import brute_force
from tests.support import dataset_path

COLUMNS = {name: name for name in "abc"}


def make_grid_examples(spark, num_rows):
    """Generate training rows with low-cardinality features so that binning is lossless."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS station_id",
        "TIMESTAMP_NTZ'2024-01-01' AS datetime",
        *(f"pmod(hash(id, '{name}'), 6) / 8 AS {name}" for name in COLUMNS),
        "sin(9 * a) + 6 * b * c + sin(id * id) / 10 AS aqi",
    )


def collect_examples(examples):
    hashes, matrix = map(np.concatenate, zip(*examples.blocks.collect(), strict=True))
    return hashes, matrix[:, :-1], matrix[:, -1]


@pytest.fixture(scope="module")
def examples(spark):
    with TrainingExamples(make_grid_examples(spark, 400), 400, COLUMNS) as cached:
        yield cached


def test_day_ahead_forest_beats_persistence_baseline_on_large_dataset(spark):
    predictions = experiments.next_day_aqi_model(
        spark, dataset_path("sf0.01")
    ).toPandas()
    assert predictions.prediction.between(1, 5).all()
    errors = (
        predictions[TARGET] - predictions[name] for name in ("prediction", "baseline")
    )
    model_rmse, baseline_rmse = map(brute_force.rmse, errors)
    assert model_rmse < baseline_rmse


def test_large_training_set_partition_count_is_multiple_of_parallelism(examples):
    assert (
        TrainingExamples(
            examples.rows, 7_300_000, COLUMNS, "label"
        ).rows.rdd.getNumPartitions()
        == 12
    )


def test_block_size_is_limited_to_arrow_batch_size(spark):
    with TrainingExamples(
        make_grid_examples(spark, 50_000), 50_000, COLUMNS
    ) as large_examples:
        block_sizes = large_examples.blocks.values().map(len).collect()
    assert sum(block_sizes) == 50_000
    assert max(block_sizes) == int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )


def test_value_counts_are_reused_across_bin_counts(examples, monkeypatch):
    expected = {
        bins: quantile_edges(examples.rows, examples.inputs, bins) for bins in (3, 40)
    }
    calls = []
    original_materialise = quartiles.materialise

    def materialise_spy(counts_df):
        calls.append(counts_df)
        return original_materialise(counts_df)

    monkeypatch.setattr(quartiles, "materialise", materialise_spy)
    new_examples = TrainingExamples(examples.rows, 400, COLUMNS, "label")
    np.testing.assert_equal(
        {bins: new_examples.edges(bins) for bins in expected}, expected
    )
    assert len(calls) == 1
