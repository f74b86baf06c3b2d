"""Single-machine reference implementations for testing the distributed model calculations."""

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd

from seriesforge.columns import MODEL_INPUTS
from tests.support import read_landed


def load_sorted_features(data_dir: str) -> pd.DataFrame:
    """Load deduplicated feature rows sorted by time and station, with nulls filled with 0."""
    pdf = read_landed(data_dir, "feature_store").to_pandas().drop_duplicates()
    return pdf.fillna(0).sort_values(["datetime", "station_id"], ignore_index=True)


def split_train_holdout(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split the rows in order into an 80% training set and a 20% holdout set."""
    split_idx = len(pdf) * 4 // 5
    return pdf[:split_idx], pdf[split_idx:]


def fit_ridge(train: pd.DataFrame, test: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge by augmented least squares; return coefficients (intercept first) and test residuals."""
    feature_cols = list(MODEL_INPUTS)
    feature_min = train[feature_cols].min()
    feature_range = (train[feature_cols].max() - feature_min).replace(0, 1)
    x_train, x_test = (
        np.c_[np.ones(len(pdf)), (pdf[feature_cols] - feature_min) / feature_range]
        for pdf in (train, test)
    )
    design = np.vstack([x_train, np.eye(len(feature_cols) + 1)[1:]])
    coefficients = np.linalg.lstsq(
        design, np.r_[train.aqi, np.zeros(len(feature_cols))]
    )[0]
    return coefficients, test.aqi.to_numpy() - x_test @ coefficients


def rmse(errors: np.ndarray) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(errors))))


def best_first_tree(features: np.ndarray, residual: np.ndarray, settings) -> np.ndarray:
    """Grow a tree leaf-wise using exhaustive split search and return each row's prediction."""

    def score(mask: np.ndarray) -> float:
        return residual[mask].sum() ** 2 / (mask.sum() + settings.leaf_penalty)

    leaves = [(np.ones(len(features), dtype=bool), 0)]
    while len(leaves) < settings.max_leaves:
        candidate_splits = [
            (score(mask & left) + score(mask & ~left) - score(mask), leaf_idx, left)
            for leaf_idx, (mask, depth) in enumerate(leaves)
            if depth != settings.max_depth
            for column in features.T
            for left in column <= np.unique(column)[:, None]
            if min((mask & left).sum(), (mask & ~left).sum()) >= settings.min_leaf_rows
        ]
        if not candidate_splits:
            break
        _, leaf_idx, left = max(candidate_splits, key=lambda split: split[0])
        mask, depth = leaves.pop(leaf_idx)
        leaves += [(mask & left, depth + 1), (mask & ~left, depth + 1)]
    return sum(
        mask * residual[mask].sum() / (mask.sum() + settings.leaf_penalty)
        for mask, _ in leaves
    )


def shapley_values(
    payoff_fn, feature_indices: list[int], num_features: int
) -> np.ndarray:
    """Compute exact Shapley values by evaluating the payoff of every feature subset."""
    values = np.zeros(num_features)
    subsets = (
        frozenset(s)
        for n in range(len(feature_indices) + 1)
        for s in combinations(feature_indices, n)
    )
    payoffs = {subset: payoff_fn(subset) for subset in subsets}
    for subset, base_payoff in payoffs.items():
        for feature_idx in set(feature_indices) - subset:
            weight = 1 / (
                len(feature_indices) * comb(len(feature_indices) - 1, len(subset))
            )
            values[feature_idx] += weight * (
                payoffs[subset | {feature_idx}] - base_payoff
            )
    return values


def tree_shapley_values(nodes: list[dict], row: np.ndarray) -> np.ndarray:
    """Compute Shapley values for one stored tree, weighting branches by cover for omitted features."""

    def expected_value(known_features: frozenset, node_idx: int = 0) -> float:
        node = nodes[node_idx]
        if node["left_child"] is None:
            return node["leaf_value"]
        children = (node["left_child"], node["right_child"])
        if node["input_index"] in known_features:
            return expected_value(
                known_features,
                children[int(row[node["input_index"]] > node["threshold"])],
            )
        return (
            sum(expected_value(known_features, c) * nodes[c]["cover"] for c in children)
            / node["cover"]
        )

    used_features = sorted({node["input_index"] for node in nodes} - {None})
    return shapley_values(expected_value, used_features, len(row))
