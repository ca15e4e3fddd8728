"""An array-backed boosted-tree model for batch inference on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from barcast.errors import ModelError
from barcast.schemas import FEATURES

MAX_DEPTH = 5
MAX_LEAVES = 2**MAX_DEPTH
NODE_NUMBERS = 2 * MAX_LEAVES
TOP_FACTORS = 3

LEAF, UNUSED = -1, -2
ROWS_PER_STEP = 512


class Node(NamedTuple):
    """A tree node. The root is node 1, and node n has children 2n (left) and 2n + 1 (right)."""

    tree_no: int
    node_no: int
    slot: int = LEAF
    threshold: float = 0.0
    missing_left: bool = False
    leaf_value: float = 0.0


class Ensemble:
    """A tree ensemble whose leaf values sum to a score. Each node field is a (tree, node number) array.

    A row goes left if its feature value is at most the threshold, or if the value is missing (NaN) and
    ``missing_left`` is set on the node.
    """

    def __init__(self, version: str, nodes: Iterable[Node]):
        nodes = list(nodes)
        self.version = version
        self.tree_numbers = sorted({node.tree_no for node in nodes})
        if not nodes:
            raise ModelError(f"model {version} has no trees")
        if not all(
            0 < node.node_no < NODE_NUMBERS and LEAF <= node.slot < len(FEATURES)
            for node in nodes
        ):
            raise ModelError(
                f"model {version} is deeper than {MAX_DEPTH} splits or tests an unknown slot"
            )

        tree_no, node_no, *fields = zip(*nodes, strict=True)
        arrays = [
            np.full((len(self), NODE_NUMBERS), fill_value)
            for fill_value in (UNUSED, 0.0, False, 0.0)
        ]
        for array, values in zip(arrays, fields, strict=True):
            array[np.searchsorted(self.tree_numbers, tree_no), node_no] = values
        self.slot, self.threshold, self.missing_left, self.leaf_value = arrays

        expected = self.slot[:, np.arange(NODE_NUMBERS) // 2] >= 0
        expected[:, 1] = True
        if not np.array_equal(expected, self.slot != UNUSED):
            raise ModelError(
                f"model {version} has a tree with a missing or unreachable node"
            )

    def __len__(self) -> int:
        return len(self.tree_numbers)

    def nodes(self) -> Iterator[Node]:
        arrays = (self.slot, self.threshold, self.missing_left, self.leaf_value)
        for tree, node_no in np.argwhere(self.slot != UNUSED).tolist():
            yield Node(
                self.tree_numbers[tree],
                node_no,
                *(array[tree, node_no].item() for array in arrays),
            )

    def trees(self, start: int, stop: int) -> Ensemble:
        """Return an ensemble of the trees in the slice ``start:stop``, in boosting order."""
        selected_trees = set(self.tree_numbers[start:stop])
        return Ensemble(
            self.version,
            (node for node in self.nodes() if node.tree_no in selected_trees),
        )

    def split_counts(self) -> dict[str, int]:
        """Return the split count per feature in descending order, breaking ties by lower slot."""
        counts = {
            name: int((self.slot == slot).sum()) for slot, name in enumerate(FEATURES)
        }
        return dict(sorted(counts.items(), key=lambda entry: -entry[1]))

    def top_weights(self, count: int = TOP_FACTORS) -> dict[str, float | None]:
        """Return the most used features with their share of all splits; shares are None if there are no splits."""
        counts = self.split_counts()
        total = sum(counts.values())
        return {
            name: counts[name] / total if total else None
            for name in list(counts)[:count]
        }

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf node number for each row and tree, given a (row, slot) feature array."""
        return np.concatenate(
            [
                self._leaf_above.take(exit_indices)
                for exit_indices in self._exits(features)
            ]
        )

    def tree_scores(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's contribution to each row's score."""
        return np.concatenate(
            [
                self._value_above.take(exit_indices)
                for exit_indices in self._exits(features)
            ]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each row's score: the log-odds of "up" for a classifier, the prediction for a regressor."""
        return np.concatenate(
            [
                self._value_above.take(exit_indices).sum(axis=1)
                for exit_indices in self._exits(features)
            ]
        )

    def _exits(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the flat exit-leaf index for each row and tree, in chunks that fit the CPU cache.

        Uses QuickScorer (Lucchese et al., SIGIR 2015): one lookup per feature masks out, across all trees,
        the leaf positions left of that value's path. The leftmost unmasked position is the exit leaf.
        """
        tree_offsets = np.arange(len(self)) * MAX_LEAVES
        for chunk in np.array_split(features, 1 + len(features) // ROWS_PER_STEP):
            excluded_mask = np.zeros((len(chunk), len(self)), np.uint32)
            for slot, (thresholds, masks) in enumerate(self._lookups):
                excluded_mask |= masks.take(
                    thresholds.searchsorted(chunk[:, slot]), axis=0
                )
            yield tree_offsets + np.bitwise_count(excluded_mask & ~(excluded_mask + 1))

    @cached_property
    def _lookups(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each slot's sorted thresholds and the bitmasks of leaf positions excluded per interval; NaN sorts last."""
        left_masks = np.array(
            [
                0,
                *(
                    sum(1 << bit for bit in _leaf_positions(2 * n))
                    for n in range(1, MAX_LEAVES)
                ),
            ]
        )
        lookups = []
        for slot in range(len(FEATURES)):
            splits = trees, node_numbers = np.nonzero(self.slot == slot)
            bits = left_masks[node_numbers].astype(np.uint32)
            thresholds = np.unique([*self.threshold[splits], np.inf])
            masks = np.zeros((len(thresholds) + 1, len(self)), np.uint32)
            np.bitwise_or.at(
                masks,
                (thresholds.searchsorted(self.threshold[splits]) + 1, trees),
                bits,
            )
            masks = np.bitwise_or.accumulate(masks)
            masks[-1] = 0
            np.bitwise_or.at(masks[-1], trees, bits * ~self.missing_left[splits])
            lookups.append((thresholds, masks))
        return lookups

    @cached_property
    def _leaf_above(self) -> np.ndarray:
        leaf_numbers = np.zeros((len(self), MAX_LEAVES), np.int8)
        for node_no in range(1, NODE_NUMBERS):
            leaf_numbers[
                np.ix_(self.slot[:, node_no] == LEAF, _leaf_positions(node_no))
            ] = node_no
        return leaf_numbers

    @cached_property
    def _value_above(self) -> np.ndarray:
        return np.take_along_axis(self.leaf_value, self._leaf_above, axis=1)


def _leaf_positions(node_no: int) -> range:
    """Return the leaf positions under a node in a complete tree, indexed from the left."""
    width = NODE_NUMBERS >> node_no.bit_length()
    return range(node_no * width - MAX_LEAVES, (node_no + 1) * width - MAX_LEAVES)
