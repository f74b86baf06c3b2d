"""Tests for projected cosine search against brute force: recall, scores, ties and invalid vectors."""

import numpy as np
import pytest

from seriesforge.llm import jobs
from seriesforge.llm.cosine_search import IndexSettings, find_nearest_vectors
from seriesforge.llm.kd_tree import KdTree
from seriesforge.llm.projected_search import Projection, chi_square_quantile
from seriesforge.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import dataset_path, to_sorted_pandas, read_landed

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(result_pdf, vectors, query_ids, k):
    """Return recall@k, asserting that ranks follow scores and scores are exact cosine similarities."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert list(result_pdf["rank"]) == list(range(1, k + 1)) * len(query_ids)
    hits = 0
    for query_id in query_ids:
        neighbours = result_pdf[result_pdf.query_id == query_id]
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -np.inf
        np.testing.assert_allclose(
            neighbours.score, cosines[neighbours.vec_id], rtol=0, atol=1e-14
        )
        assert neighbours.score.is_monotonic_decreasing
        hits += (neighbours.score >= np.sort(cosines)[-k] - 1e-14).sum()
    return hits / (k * len(query_ids))


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 32))
    return centres[rng.integers(0, 30, count)] + 0.1 * rng.normal(size=(count, 32))


def test_cosine_neighbours_job_meets_recall_target(spark):
    embeddings = read_landed(dataset_path("sf0.1"), "embeddings").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    result_pdf = to_sorted_pandas(
        jobs.cosine_neighbours(spark, dataset_path("sf0.1")), "query_id", "rank"
    )
    assert recall(result_pdf, vectors, range(0, len(vectors), 50), 5) >= 0.95


def test_recall_with_split_cells_and_duplicate_vectors(spark):
    vectors = make_clustered_vectors(3_000)
    vectors[::3] = vectors[0]
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    settings = IndexSettings(sample_rows=100, shard_values=32 * 150)
    result_df = find_nearest_vectors(df, df.where("vec_id % 20 = 0"), 4, settings)
    result_pdf = to_sorted_pandas(result_df, "query_id", "rank")
    assert recall(result_pdf, vectors, range(0, 3_000, 20), 4) >= 0.95
    assert list(result_pdf.vec_id[result_pdf.query_id == 0]) == [3, 6, 9, 12]
    assert list(result_pdf.vec_id[result_pdf.query_id == 60]) == [0, 3, 6, 9]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = (
        list(enumerate([[1e300, 0.0], [0.0, 2.0], [0.0, -1e-300], [-1.0, 0.0]])) * 2
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 1.0])]
    df = with_conflicting_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
    result_df = find_nearest_vectors(df, df.where("vec_id = 0 OR vec_id >= 10"), 5)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 0.0),
        (0, 3, 3, -1.0),
    ]
    assert find_nearest_vectors(df.limit(0), df, 5).isEmpty()
    assert find_nearest_vectors(
        df.where("vec_id = 3"), df.where("vec_id >= 3"), 5
    ).isEmpty()


def test_stopping_criterion_prunes_most_leaves_on_clustered_data():
    directions = np.random.default_rng(1).normal(size=(32, 12))
    projection = Projection(directions, chi_square_quantile(0.98, 12))
    points = projection.of(make_clustered_vectors(4_000))
    tree = KdTree(points, 32)
    lower_bounds = tree.gaps(points[:50])
    for leaf, members in enumerate(tree.members):
        assert (tree.leaf_of(points[members]) == leaf).all()
        assert (
            lower_bounds[:, leaf, None]
            <= ((points[:50, None] - points[members]) ** 2).sum(2)
        ).all()
    assert (lower_bounds <= projection.radius(np.array(0.99))).mean() < 0.25


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)
