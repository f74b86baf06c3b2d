"""Check quartiles, outliers, distributions and moments against NumPy."""

import numpy as np
import pandas as pd
import pytest

from seriesforge.columns import AIR_MEASURES
from seriesforge.operators.correlation import pairwise_correlations, ranked_correlations
from seriesforge.operators.distributions import histograms, kernel_densities
from seriesforge.operators.outliers import clip_to_bounds, count_outliers, pooled_fences
from seriesforge.operators.quartiles import (
    QUARTILES,
    approximate_quartiles,
    global_quartiles,
)
from seriesforge.plans import profiling
from tests.support import dataset_path, to_sorted_pandas, read_landed


@pytest.fixture(scope="module")
def awkward(spark):
    """Return edge-case columns: all distinct, constant, all null and one with an extreme outlier."""
    return spark.range(501, numPartitions=4).selectExpr(
        "IF(id % 10 = 3, NULL, 1e9 + sin(id)) AS unique",
        "0.1D AS constant",
        "double(NULL) AS absent",
        "IF(id = 0, -9999, id % 17) AS spiked",
    )


def compute_exact_kde(values, grid):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi)), bandwidth


def assert_densities_match(curves_df, values_by_measure):
    actual = dict(list(to_sorted_pandas(curves_df, "grid_index").groupby("measure")))
    assert actual.keys() == values_by_measure.keys()
    for measure, curve in actual.items():
        values = values_by_measure[measure].dropna().to_numpy(float)
        np.testing.assert_allclose(
            curve.x, np.linspace(values.min(), values.max(), 200)
        )
        density, bandwidth = compute_exact_kde(values, curve.x.to_numpy())
        np.testing.assert_allclose(curve.bandwidth, bandwidth, rtol=1e-6)
        np.testing.assert_allclose(
            curve.density, density, atol=0.0005 * density.max(), rtol=0
        )


def assert_quantile_within_tolerance(values, estimate, probability):
    lower_bound = np.quantile(values, probability - 0.001, method="lower")
    assert (
        lower_bound
        <= estimate
        <= np.quantile(values, probability + 0.001, method="higher")
    )


@pytest.mark.usefixtures("as_if_huge")
def test_quartiles_are_exact_across_chunks(awkward):
    actual = global_quartiles(awkward, awkward.columns)
    pdf = awkward.toPandas()
    assert actual.keys() == {"unique", "constant", "spiked"}
    for measure, row in actual.items():
        expected = pdf[measure].quantile(list(QUARTILES.values()))
        np.testing.assert_allclose(
            [row[name] for name in QUARTILES], expected, rtol=1e-15
        )


def test_constant_and_all_null_measures_have_no_outliers(awkward):
    bounds = pooled_fences(global_quartiles(awkward, awkward.columns), awkward.columns)
    report = count_outliers(awkward, bounds, total=True).toPandas().set_index("measure")
    assert report.outliers[report.outliers > 0].to_dict() == {"spiked": 1, "total": 1}
    assert report.loc[["absent", "total"], "lower_bound"].isna().all()
    capped = clip_to_bounds(awkward, bounds).toPandas()
    assert capped.spiked.min() == report.lower_bound["spiked"]
    assert capped.isna().sum().equals(awkward.toPandas().isna().sum())


def test_approximate_quartiles_are_within_rank_tolerance(spark):
    data_dir = dataset_path("sf0.1")
    readings = read_landed(data_dir, "readings").to_pandas()
    rows = profiling.approx_reading_quartiles(spark, data_dir).collect()
    assert len(rows) == 11
    for row in rows:
        values = readings[row.measure].dropna()
        assert row.value_count == len(values)
        for name, probability in QUARTILES.items():
            assert_quantile_within_tolerance(values, row[name], probability)


def test_approximate_quartiles_of_all_null_column_are_null(awkward):
    assert approximate_quartiles(awkward, ["absent"]).first() == (
        "absent",
        0,
        None,
        None,
        None,
    )


def test_approximate_outlier_counts_are_exact_for_reported_iqr_bounds(
    spark, rough_data
):
    readings = read_landed(rough_data, "readings").to_pandas()
    rows = profiling.approx_outlier_report(spark, rough_data).collect()
    assert [row.measure for row in rows] == list(AIR_MEASURES)
    for row in rows:
        values = readings[row.measure].dropna()
        assert_quantile_within_tolerance(values, row.q1, 0.25)
        assert_quantile_within_tolerance(values, row.q3, 0.75)
        assert row.below == (values < row.q1 - 1.5 * (row.q3 - row.q1) - 1e-9).sum()
        assert row.above == (values > row.q3 + 1.5 * (row.q3 - row.q1) + 1e-9).sum()
        assert row.outlier_pct == pytest.approx(100 * row.outliers / len(readings))


def test_histograms_match_numpy(awkward):
    bins = {"constant": 5, "absent": 3, "spiked": 7}
    actual = to_sorted_pandas(histograms(awkward, bins), "bin")
    pdf = awkward.toPandas()
    assert set(actual.measure) == {"constant", "spiked"}
    for measure, histogram in actual.groupby("measure"):
        counts, edges = np.histogram(pdf[measure], bins[measure])
        np.testing.assert_array_equal(histogram.value_count, counts)
        np.testing.assert_allclose(
            [*histogram.bin_low, histogram.bin_high.iloc[-1]], edges
        )


def test_densities_skip_constant_measures_and_handle_outliers(awkward):
    pdf = awkward.toPandas()
    curves_df = kernel_densities(awkward, awkward.columns)
    assert_densities_match(
        curves_df, {name: pdf[name] for name in ("unique", "spiked")}
    )


def test_density_reports_match_exact_kde(spark, rough_data):
    readings = read_landed(rough_data, "readings").to_pandas()
    curves_df = profiling.density_curves(spark, rough_data)
    assert_densities_match(curves_df, {name: readings[name] for name in AIR_MEASURES})

    capped = {}
    for name in profiling.CAPPED_POLLUTANTS:
        q1, q3 = readings[name].quantile([0.25, 0.75])
        capped[name] = readings[name].clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert_densities_match(profiling.capped_density_curves(spark, rough_data), capped)


def test_correlations_use_pairwise_complete_rows(awkward):
    variables = {name: name for name in awkward.columns}
    variables["shared"] = "IF(unique IS NULL, spiked, 1)"
    pdf = awkward.selectExpr(
        *(f"{sql} AS {name}" for name, sql in variables.items())
    ).toPandas()
    actual = pairwise_correlations(awkward, variables).toPandas()
    matrix = actual.pivot(index="column_a", columns="column_b", values="correlation")
    expected = pdf.astype(float).corr()
    pd.testing.assert_frame_equal(
        matrix, expected, check_like=True, check_names=False, atol=1e-6
    )


def test_undefined_correlations_rank_last(awkward):
    variables = {"a": "constant", "b": "spiked", "c": "unique"}
    ranked = to_sorted_pandas(
        ranked_correlations(awkward, "spiked", variables, "name"), "sort_order"
    )
    assert list(ranked.name) == ["c", "b", "a"]
    assert list(ranked.correlation.isna()) == [False, False, True]
