"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration.

The features use a lexicon learned from the labels. Training features are computed out-of-fold to
prevent target leakage: otherwise the trees would overfit to words unique to a single example.
One fold is also held out from tree training and used for calibration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    greatest,
    length,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from seriesforge.functions.vectors import to_vectors
from seriesforge.llm.batches import (
    limit_arrow_batch_size,
    apply_arrow_udf,
    sanitize_text,
)
from seriesforge.llm.skew import broadcast_if_small
from seriesforge.llm.toxicity_features import (
    FEATURES,
    TokenizedBatch,
    extract_dense_features,
)
from seriesforge.session import create_local_df
from seriesforge.workspace import materialise, materialise_as_parquet

_LEXICON_SCHEMA = "base_rate double, terms array<string>, weights array<double>"
_FOLDS = 5
_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 25_000
# Term weights use a lower confidence bound on precision, with this z-score.
_WILSON_Z_SCORE = 2.0
_MIN_WEIGHT = 0.25
_CALIBRATION_ANCHORS = 21
_ANCHOR_WEIGHT = 0.25


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training on a seeded sample of at most ``max_examples`` labelled documents.

    The lexicon keeps the sample's ``max_terms`` most predictive words and stems. Each leaf needs
    ``min_leaf_rows`` examples (5% of a very small sample) to avoid fitting a single noisy label.
    """

    max_examples: int = 50_000
    max_terms: int = 20_000
    trees: int = 15
    depth: int = 3
    step: float = 0.3
    min_leaf_rows: int = 10
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, GBT model and calibrator. Predicts a constant ``base_rate`` if it has no trees."""

    base_rate: float
    terms: pa.Array | None = None
    weights: np.ndarray | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so it can be reused to score other corpora."""
        lexicon = None, None
        if self.trees is not None:
            lexicon = self.terms.to_pylist(), self.weights.tolist()
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        create_local_df(
            spark, [(self.base_rate, *lexicon)], _LEXICON_SCHEMA
        ).write.parquet(f"{path}/lexicon")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model."""
        base_rate, terms, weights = spark.read.parquet(f"{path}/lexicon").first()
        if terms is None:
            return cls(base_rate)
        return cls(
            base_rate,
            pa.array(terms, pa.string()),
            np.array(weights),
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels, including null, are ignored. Documents are deduplicated and count as toxic if any
    of their labels is 1. Returns a constant model unless the training folds contain both classes.
    """
    examples = _sample_examples(docs, labels, settings)
    counts = np.zeros((_FOLDS, 2))
    for fold, label, count in examples.groupBy("fold", "label").count().collect():
        counts[fold, label] = count
    base_rate = float(counts[:, 1].sum() / max(counts.sum(), 1))
    if not np.delete(counts, _CALIBRATION_FOLD, axis=0).sum(axis=0).all():
        return ToxicityModel(base_rate)

    terms, weights = _fit_lexicons(examples, base_rate, settings.max_terms)
    features_df = materialise(_out_of_fold_features(examples, terms, weights))
    # Use a deterministic order and partitioning so the model is independent of input partitioning.
    dataset = features_df.orderBy("draw").limit(settings.max_examples)
    dataset = dataset.repartition(math.ceil(counts.sum() / _EXAMPLES_PER_TASK))
    vectors = dataset.withColumn("features", array_to_vector("features"))
    gbt_model = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step,
        maxBins=128,
        minInstancesPerNode=min(settings.min_leaf_rows, math.ceil(counts.sum() / 20)),
        minWeightFractionPerNode=0.002,
        checkpointInterval=-1,
        seed=settings.seed,
    ).fit(vectors.filter(col("fold") != _CALIBRATION_FOLD))
    calibration = _fit_calibration(
        _predict_raw_scores(dataset.filter(col("fold") == _CALIBRATION_FOLD), gbt_model)
    )
    return ToxicityModel(base_rate, terms, weights[:, _FOLDS], gbt_model, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add each document's toxicity probability, computed from its full ``text`` only.

    Null text is scored as an empty string. Preserves all rows and does not shuffle.
    """
    if model.trees is None:
        return docs.withColumn(output_col, lit(model.base_rate))
    terms, weights = model.terms, model.weights

    def extract_features(texts: pa.Array) -> pa.ListArray:
        return to_vectors(extract_dense_features(texts, terms, weights))

    features = apply_arrow_udf(
        docs.sparkSession, extract_features, "array<double>", sanitize_text("text")
    )
    features_df = docs.select(struct("*").alias("row"), features.alias("features"))
    scored_df = model.calibration.transform(
        _predict_raw_scores(features_df, model.trees)
    )
    return scored_df.select(
        col("row").withField(output_col, col("score")).alias("row")
    ).select("row.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the original rows whose toxicity score is below ``threshold``."""
    scored_df = score_toxicity(
        docs.select("text", struct("*").alias("original")), model
    )
    return scored_df.filter(col("score") < threshold).select("original.*")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample labelled examples, selecting by ID only to avoid shuffling the corpus."""
    int_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    doc_labels = (
        int_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    hashed_df = matched_labels.withColumn(
        "draw", xxhash64(lit(settings.seed), "doc_id")
    )
    sample = materialise(hashed_df.orderBy("draw").limit(settings.max_examples))

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    examples = texts.join(broadcast_if_small(sample), "doc_id").groupBy("draw", "label")
    fold = pmod("draw", lit(_FOLDS)).alias("fold")
    return materialise_as_parquet(
        examples.agg(fold, F.max("text").alias("text")), "toxicity-examples"
    )


def _fit_lexicons(
    examples: DataFrame, base_rate: float, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return terms and weights: one out-of-fold column per fold, then one fitted on all folds."""
    count_cols = [
        f"{class_name}_{fold}"
        for fold in range(_FOLDS)
        for class_name in ("clean", "toxic")
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            terms, counts = TokenizedBatch(batch["text"]).votes(
                group_ids, len(count_cols)
            )
            yield pa.record_batch(
                [terms, *counts.T.astype(np.int32)], ["term", *count_cols]
            )

    def compute_weight(held_out_fold: int) -> Column:
        clean_count, toxic_count = (
            sum(
                F.sum(f"{class_name}_{fold}")
                for fold in range(_FOLDS)
                if fold != held_out_fold
            )
            for class_name in ("clean", "toxic")
        )
        lift = (_wilson_lower_bound(toxic_count, clean_count) - base_rate) / (
            1 - base_rate
        )
        return when(lift >= _MIN_WEIGHT, lift).otherwise(0.0)

    limit_arrow_batch_size(examples.sparkSession)
    term_counts = examples.mapInArrow(
        count_terms, ", ".join(["term string", *(f"{c} int" for c in count_cols)])
    )
    term_weights = term_counts.groupBy("term").agg(
        array(*map(compute_weight, range(_FOLDS + 1))).alias("weights")
    )
    predictive_terms = term_weights.filter(
        (array_max("weights") > 0) & length("term").between(2, 64)
    )
    top_terms = (
        predictive_terms.orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FOLDS + 1)
    )
    return top_terms["term"].combine_chunks(), weights


def _wilson_lower_bound(toxic_count: Column, clean_count: Column) -> Column:
    """Return the Wilson lower bound on the proportion of a term's occurrences that are toxic."""
    total = toxic_count + clean_count
    spread = sqrt(
        toxic_count * clean_count / greatest(total, lit(1)) + _WILSON_Z_SCORE**2 / 4
    )
    return (toxic_count + _WILSON_Z_SCORE**2 / 2 - _WILSON_Z_SCORE * spread) / (
        total + _WILSON_Z_SCORE**2
    )


def _out_of_fold_features(
    examples: DataFrame, terms: pa.Array, weights: np.ndarray
) -> DataFrame:
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.ListArray:
        features = np.zeros((len(texts), len(FEATURES)))
        for fold in folds.unique().to_pylist():
            fold_mask = folds.to_numpy() == fold
            features[fold_mask] = extract_dense_features(
                texts.filter(fold_mask), terms, weights[:, fold]
            )
        return to_vectors(features)

    inputs = col("text"), col("fold")
    features = apply_arrow_udf(
        examples.sparkSession, extract_features, "array<double>", *inputs
    )
    return examples.select("draw", "fold", "label", features.alias("features"))


def _predict_raw_scores(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    predictions = gbt_model.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return predictions.select(
        *features_df.columns, vector_to_array("probability")[1].alias("raw")
    )


def _fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit the calibrator. Low-weight anchors on y = x preserve raw scores where data is sparse."""
    grid = col("id") / (_CALIBRATION_ANCHORS - 1)
    anchor_ids = scored_df.sparkSession.range(_CALIBRATION_ANCHORS, numPartitions=1)
    anchors = anchor_ids.select(grid, grid, lit(_ANCHOR_WEIGHT))
    points = scored_df.select(
        "raw", col("label").cast("double"), lit(1.0).alias("weight")
    )
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="score"
    )
    return isotonic.fit(points.union(anchors))
