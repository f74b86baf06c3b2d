"""Tests for toxicity features against hand-computed values, and for held-out classifier accuracy.

All offensive texts in this module are synthetic test data.
"""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from seriesforge.llm import jobs
from seriesforge.llm.toxicity import (
    ToxicityModel,
    TrainingSettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from seriesforge.llm.toxicity_features import FEATURES, extract_dense_features
from seriesforge.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.support import assert_same_rows, dataset_path, read_landed

LABEL_SCHEMA = "doc_id long, toxic int"


def extract_features(texts, lexicon):
    terms = pa.array(list(lexicon), pa.string())
    weights = np.array(list(lexicon.values()))
    return [
        dict(zip(FEATURES, row))
        for row in extract_dense_features(pa.array(texts), terms, weights)
    ]


def make_labelled_text(seed, is_toxic):
    """Generate a text, appending three words with the stem "grolm" if it is toxic."""
    insults = [f"grolm{suffix}" for suffix in make_words(3 * is_toxic, -seed)]
    return " ".join([make_text(20 + seed % 50, seed), *insults])


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents(
        spark, [make_labelled_text(i, i % 4 == 0) for i in range(400)]
    )
    labels = [(i, int(i % 4 == 0)) for i in range(500)]
    labels_df = create_local_df(
        spark, [*labels, *labels, (1, None), (None, 1), (2, 7)], LABEL_SCHEMA
    )
    return fit_toxicity(
        docs_df.union(docs_df), labels_df, TrainingSettings(max_examples=300, trees=8)
    )


def test_features_match_hand_computed_values():
    texts = [
        "YOU are an 1d10t!!",
        "",
        "you",
        "Stuuuupid s.c.u.m of grolmish make",
        "calm words",
    ]
    shouted, empty, _, obfuscated, calm = extract_features(
        texts, {"grolm ": 1.0, "calm": 0.25}
    )
    assert (shouted["words"], shouted["seed_density"], shouted["capital_rate"]) == (
        4,
        0.25,
        0.25,
    )
    assert (shouted["second_person_proximity"], shouted["exclamation_rate"]) == (
        0.25,
        0.5,
    )
    assert not any(empty.values())
    assert (obfuscated["seed_hits"], obfuscated["obfuscation_rate"]) == (2, 0.4)
    assert (obfuscated["stem_density"], obfuscated["strong_words"]) == (0.2, 3)
    assert (obfuscated["second_person_proximity"], obfuscated["peak_evidence"]) == (
        0,
        1.5,
    )
    assert (calm["strongest_weight"], calm["strong_words"]) == (0.25, 0)


def test_features_are_independent_of_batching():
    texts = [make_labelled_text(i, i % 2) for i in range(20)]
    lexicon = {"grolm ": 0.7}
    assert extract_features(texts, lexicon) == [
        extract_features([text], lexicon)[0] for text in texts
    ]


def test_detects_unseen_words_with_learned_stem(spark, model):
    unseen_df = make_documents(
        spark, [make_labelled_text(1_000 + i, i % 2) for i in range(100)]
    )
    non_toxic_rows = drop_toxic(
        with_conflicting_columns(unseen_df), model, jobs.TOXICITY_THRESHOLD
    ).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == list(range(0, 100, 2))
    assert_conflicting_columns_preserved(non_toxic_rows)


def test_model_save_and_load_preserves_scores(spark, model, tmp_path):
    docs_df = make_documents(
        spark, [make_labelled_text(2_000 + i, i % 2) for i in range(10)]
    )
    for name, original in {"trained": model, "constant": ToxicityModel(0.25)}.items():
        original.save(spark, f"{tmp_path}/{name}")
        loaded = ToxicityModel.load(spark, f"{tmp_path}/{name}")
        assert_same_rows(
            score_toxicity(docs_df, loaded), score_toxicity(docs_df, original)
        )


def test_scores_edge_case_rows(spark, model):
    texts = [None, "", " \n", "!!!", "same", "same", make_text(200_000, "long")]
    docs_df = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "score", lit("replaced")
    )
    rows = sorted(score_toxicity(docs_df, model).collect())
    assert [row.text for row in rows] == texts
    assert all(0 <= row.score < jobs.TOXICITY_THRESHOLD for row in rows[:-1])
    assert 0 <= rows[-1].score <= 1
    assert rows[0].score == rows[1].score
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_single_class_labels_produce_constant_score(spark, marks, score):
    docs_df = make_documents(spark, ["one", None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_local_df(spark, marks, LABEL_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == [score, score]


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark):
    scores = jobs.toxicity_scores(spark, dataset_path("sf0.1")).toPandas()
    assert len(scores) == len(read_landed(dataset_path("sf0.1"), "documents"))
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        read_landed(dataset_path("sf0.1"), "labels").to_pandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.9
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_training_excludes_held_out_labels(spark, monkeypatch):
    monkeypatch.setattr(jobs, "fit_toxicity", lambda docs, labels: labels.collect())
    training_labels = jobs.train_toxicity_model(spark, dataset_path("sf0.01"))
    assert {zlib.crc32(b"%d" % row.doc_id) % 4 for row in training_labels} == {0, 1, 3}
