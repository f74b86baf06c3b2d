"""Fitted models represented as plain arrays for table storage and batch inference."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from seriesforge.ml.scaler import Scaler

LEAF = -1

_NETWORK_SLICE_ROWS = 128


@dataclass(frozen=True)
class LinearRegressor:
    """A linear model: an intercept plus a weighted sum of the inputs."""

    intercept: float
    weights: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one prediction per row. Unlike a BLAS product, the result is batch-invariant."""
        return self.intercept + np.einsum("ij,j->i", inputs, self.weights)


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as one array per node attribute, with the root at index 0.

    A row goes left if its input is at most the threshold. Leaves use ``LEAF`` as their input and
    child indices. ``cover`` is the number of training rows that reached each node.
    """

    input_index: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    @cached_property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.left_child == LEAF

    @cached_property
    def _next_node(self) -> np.ndarray:
        """Interleaved left and right child indices; leaves point to themselves."""
        children = np.stack([self.left_child, self.right_child], axis=1)
        return np.where(
            children == LEAF, np.arange(len(children))[:, None], children
        ).ravel()

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, using a vectorized level-by-level traversal."""
        flat_inputs = inputs.ravel()
        row_offsets = np.arange(0, flat_inputs.size, inputs.shape[1])
        node = np.zeros(len(inputs), dtype=np.intp)
        while not self.is_leaf[node].all():
            goes_right = (
                flat_inputs[row_offsets + self.input_index[node]] > self.threshold[node]
            )
            node = self._next_node[2 * node + goes_right]
        return node

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        return self.leaf_value[self.leaves(inputs)]


@dataclass(frozen=True)
class TreeEnsemble:
    """An intercept plus equally weighted trees, averaged for a forest or summed for boosting."""

    intercept: float
    tree_weight: float
    trees: tuple[Tree, ...]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        return self.intercept + self.tree_weight * sum(
            tree.predict(inputs) for tree in self.trees
        )


@dataclass(frozen=True)
class LstmNetwork:
    """An LSTM layer with ReLU units and a linear output, for single-step sequences.

    The initial state is zero, so the forget gate and the recurrent weights have no effect and are
    not stored. The columns of ``kernel`` and ``bias`` are ordered as input gates, output gates,
    then cell inputs.
    """

    intercept: float
    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    def activations(
        self, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input gates, output gates and cell inputs, whose product is the layer output."""
        num_units = len(self.output)
        preactivations = inputs @ self.kernel + self.bias
        with np.errstate(over="ignore"):
            gates = 1 / (1 + np.exp(-preactivations[:, : 2 * num_units]))
        return (
            gates[:, :num_units],
            gates[:, num_units:],
            np.maximum(preactivations[:, 2 * num_units :], 0),
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one prediction per row, batching so that activations fit in the CPU cache."""
        batches = np.array_split(inputs, len(inputs) // _NETWORK_SLICE_ROWS + 1)
        outputs = [
            math.prod(self.activations(batch)) @ self.output for batch in batches
        ]
        return self.intercept + np.concatenate(outputs)


Regressor = LinearRegressor | TreeEnsemble | LstmNetwork


@dataclass(frozen=True)
class Model:
    """A regressor and the scaler that defines its input names, order and scaling."""

    scaler: Scaler
    regressor: Regressor

    def is_sound(self) -> bool:
        """Check that parameters are finite, covers are positive, and child covers sum to their parent's."""
        params = [
            value for name, value in vars(self.regressor).items() if name != "trees"
        ]
        params += [(entry.data_min, entry.data_max) for entry in self.scaler.ranges]
        for tree in getattr(self.regressor, "trees", ()):
            is_internal = ~tree.is_leaf
            child_cover = (
                tree.cover[tree.left_child[is_internal]]
                + tree.cover[tree.right_child[is_internal]]
            )
            if (tree.cover <= 0).any() or (
                tree.cover[is_internal] != child_cover
            ).any():
                return False
            params += [tree.threshold, tree.leaf_value]
        return all(np.isfinite(values).all() for values in params)
