"""NumPy kernels for tree scoring, log loss and SHAP values, run by executors on Arrow batches of flights.

A batch holds one float array per model feature, with NaN for missing values.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PROBABILITY = 1e-15

# Link functions that convert multiclass margins to probabilities: softmax for jointly fitted classes,
# or sigmoids normalized to sum to 1 for one-vs-rest models.
SOFTMAX = "softmax"
ONE_AGAINST_REST = "one_against_rest"

# Trees up to this depth are padded to perfect binary trees and evaluated in chunks of this size.
_FULL_DEPTH = 8
_TREES_PER_CHUNK = 6

# A subtree shares one SHAP lookup table if its path features and splits fit in this many bits.
_TABLE_BITS = 8
# Per-task budget for caching SHAP tables across batches. Uncached tables are recomputed for each batch.
_KEPT_TABLE_BYTES = 128 << 20


class Node(NamedTuple):
    """A split on the feature at index ``feature``, or a leaf if that is None. Children are node indices."""

    feature: int | None
    threshold: float | None
    yes_node: int | None
    no_node: int | None
    missing_node: int | None
    leaf_value: float | None
    cover: float


class Tree(NamedTuple):
    round_no: int
    class_no: int
    nodes: tuple[Node, ...]


class Forest:
    """A tree ensemble optimized for scoring. Split conditions are deduplicated and evaluated as bitmaps."""

    def __init__(self, trees: Sequence[Tree]):
        self.round_nos = [tree.round_no for tree in trees]
        self.class_nos = [tree.class_no for tree in trees]
        self._questions, self._runs = {}, []
        for is_shallow, group in groupby(
            (tree.nodes for tree in trees), lambda x: 0 < _depth(x) <= _FULL_DEPTH
        ):
            while chunk := list(islice(group, _TREES_PER_CHUNK)):
                if is_shallow:
                    depth = max(map(_depth, chunk))
                    split_ids, values = zip(
                        *[self._completed(nodes, 0, depth) for nodes in chunk]
                    )
                    self._runs.append((np.array(split_ids).T, np.array(values, float)))
                else:
                    self._runs.append((None, chunk))

    def leaf_values(self, batch: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the leaf value for each flight, one tree at a time."""
        split_bitmaps = np.array(
            [to_bitmap(_goes_yes(split, batch)) for split in self._questions]
        )
        for split_ids, chunk in self._runs:
            if split_ids is None:
                yield from (leaf_values(nodes, batch) for nodes in chunk)
                continue
            subtree, leaves = split_bitmaps.take(split_ids, axis=0), np.zeros(
                (len(chunk), len(batch[0])), np.uint8
            )
            while len(subtree):
                # Use the root's bitmap as a mask to select each flight's results from the 'yes' or 'no' subtree.
                root = subtree[0]
                if_no = subtree[1 : len(subtree) // 2 + 1]
                if_yes = subtree[len(subtree) // 2 + 1 :]
                leaves += leaves
                leaves += from_bitmap(root, leaves.shape[1])
                if_yes ^= if_no
                if_yes &= root
                if_no ^= if_yes
                subtree = if_no
            yield from (
                values.take(leaf_indices) for values, leaf_indices in zip(chunk, leaves)
            )

    def _completed(
        self, nodes: Sequence[Node], position: int, depth: int
    ) -> tuple[list[int], list[float]]:
        """Pad a subtree to ``depth`` by repeating leaves. Return split IDs (preorder, 'no' first) and leaf values."""
        node = nodes[position]
        if node.feature is None:
            return [0] * (2**depth - 1), [node.leaf_value or 0.0] * 2**depth
        split = Node(
            node.feature,
            node.threshold,
            1,
            0,
            int(node.missing_node == node.yes_node),
            None,
            0.0,
        )
        split_id = self._questions.setdefault(split, len(self._questions))
        no, yes = (
            self._completed(nodes, child, depth - 1)
            for child in (node.no_node, node.yes_node)
        )
        return [split_id, *no[0], *yes[0]], no[1] + yes[1]


def from_arrow(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def from_arrow_lists(lists: pa.Array, width: int) -> np.ndarray:
    """Convert Arrow lists of ``width`` values per flight to a matrix with one column per flight."""
    return np.ascontiguousarray(
        lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width).T
    )


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix with one column per flight to one Arrow list per flight."""
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags into a bitmap of 64-bit words."""
    packed = np.packbits(flags)
    return np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view(
        np.uint64
    )


def from_bitmap(words: np.ndarray, size: int) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, count=size)


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute log(1 + exp(values)) without overflow. Several times faster than ``logaddexp``."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def leaf_labels(
    nodes: Sequence[Node],
    labels: np.ndarray,
    batch: Sequence[np.ndarray],
    position: int = 0,
):
    """Return each flight's leaf label. ``labels`` holds one small signed integer per node."""
    node = nodes[position]
    if node.feature is None:
        return labels[position]
    if_yes, if_no = (
        leaf_labels(nodes, labels, batch, child)
        for child in (node.yes_node, node.no_node)
    )
    return if_no + _goes_yes(node, batch).view(np.int8) * (if_yes - if_no)


def leaf_values(nodes: Sequence[Node], batch: Sequence[np.ndarray]) -> np.ndarray:
    positions = np.arange(len(nodes), dtype=np.min_scalar_type(-len(nodes)))
    return np.array([node.leaf_value or 0.0 for node in nodes]).take(
        leaf_labels(nodes, positions, batch)
    )


def margins(forest: Forest, num_classes: int, batch: list[np.ndarray]) -> np.ndarray:
    """Sum leaf values across trees, returning one row per class."""
    scores = np.zeros((num_classes, len(batch[0])))
    for class_no, values in zip(forest.class_nos, forest.leaf_values(batch)):
        scores[class_no] += values
    return scores


def staged_losses(
    forest: Forest,
    num_classes: int,
    link: str,
    batch: list[np.ndarray],
    labels: np.ndarray,
) -> dict[int, float]:
    """Return the batch's total log loss after each boosting round. Trees must be sorted by round."""
    # Treat binary classification as a softmax with the margin of class 0 fixed at zero.
    scores = np.zeros((max(num_classes, 2), len(labels)))
    class_offset = 1 if num_classes == 1 else 0
    label_indices = np.arange(scores.size).reshape(scores.shape)[
        labels, np.arange(len(labels))
    ]
    losses = {}
    rounds = zip(forest.round_nos, [*forest.round_nos[1:], None])
    for (round_no, next_round_no), class_no, values in zip(
        rounds, forest.class_nos, forest.leaf_values(batch)
    ):
        scores[class_offset + class_no] += values
        if next_round_no != round_no:
            logits = (
                -softplus(-scores)
                if link == ONE_AGAINST_REST and num_classes > 1
                else scores
            )
            exp_logits = np.exp(logits - logits.max(axis=0))
            probability = exp_logits.take(label_indices) / exp_logits.sum(axis=0)
            losses[round_no] = -np.log(np.maximum(probability, MIN_PROBABILITY)).sum()
    return losses


def expected_margin(trees: Sequence[Tree]) -> float:
    """Return the SHAP base value: the sum of each tree's cover-weighted mean leaf value."""
    leaves = (
        (node, tree.nodes[0])
        for tree in trees
        for node in tree.nodes
        if node.feature is None
    )
    return float(
        sum(leaf.leaf_value * leaf.cover / root.cover for leaf, root in leaves)
    )


def compute_shap_values(
    trees: Sequence[Tree], batches: Iterable[list[np.ndarray]]
) -> Iterator[np.ndarray]:
    """Yield exact path-dependent Tree SHAP values (Lundberg, Erion and Lee, 2018) per batch, one row per feature.

    A small subtree's contribution depends only on which features satisfy the conditions on its path and on the
    results of its own splits. Contributions are therefore precomputed for every such bit pattern and then looked
    up for each flight.
    """
    grid = cache(_pattern_grid)
    table_cache = {}
    cached_bytes = 0
    splits = [
        [_split_positions(tree.nodes, position) for position in range(len(tree.nodes))]
        for tree in trees
    ]
    for batch in batches:
        shap_values = np.zeros((len(batch), len(batch[0])))
        for tree_no, (tree, subtree_splits) in enumerate(zip(trees, splits)):
            answers = {
                split: _goes_yes(tree.nodes[split], batch)
                for split in subtree_splits[0]
            }
            for position, path in _iter_leaf_paths(
                tree.nodes, 0, {}, answers, subtree_splits
            ):
                table = table_cache.get((tree_no, position))
                if table is None:
                    table = _branch_contributions(tree.nodes, position, path, grid)
                    if cached_bytes < _KEPT_TABLE_BYTES:
                        table_cache[tree_no, position] = table
                        cached_bytes += sum(
                            contributions.nbytes for contributions in table.values()
                        )
                bits = [
                    *(mask for mask, _ in path.values()),
                    *(answers[split] for split in subtree_splits[position]),
                ]
                pattern = _bits_to_pattern(bits)
                for feature, contributions in table.items():
                    shap_values[feature] += contributions.take(pattern)
        yield shap_values


def _goes_yes(node: Node, batch: list[np.ndarray]) -> np.ndarray:
    values = batch[node.feature]
    return (
        ~(values >= node.threshold)
        if node.missing_node == node.yes_node
        else values < node.threshold
    )


def _depth(nodes: Sequence[Node], position: int = 0) -> int:
    node = nodes[position]
    return (
        0
        if node.feature is None
        else 1 + max(_depth(nodes, node.yes_node), _depth(nodes, node.no_node))
    )


def _split_positions(nodes: Sequence[Node], position: int) -> list[int]:
    node = nodes[position]
    return (
        []
        if node.feature is None
        else [
            position,
            *_split_positions(nodes, node.yes_node),
            *_split_positions(nodes, node.no_node),
        ]
    )


def _iter_leaf_paths(
    nodes: Sequence[Node],
    position: int,
    path: dict,
    answers: dict,
    subtree_splits: Sequence[list[int]] = (),
) -> Iterator[tuple[int, dict]]:
    """Yield each leaf's position and path, which maps each split feature to (matching rows mask, cover fraction).

    If ``subtree_splits`` lists the splits under each node, stop early at any subtree that fits in one lookup table.
    """
    node = nodes[position]
    if node.feature is None or (
        subtree_splits and len(path) + len(subtree_splits[position]) <= _TABLE_BITS
    ):
        yield position, path
        return
    for child, mask in (
        (node.yes_node, answers[position]),
        (node.no_node, ~answers[position]),
    ):
        fraction = nodes[child].cover / node.cover
        if node.feature in path:
            mask = mask & path[node.feature][0]
            fraction = fraction * path[node.feature][1]
        yield from _iter_leaf_paths(
            nodes,
            child,
            {**path, node.feature: (mask, fraction)},
            answers,
            subtree_splits,
        )


def _branch_contributions(
    nodes: Sequence[Node], position: int, path: dict, grid: Callable
) -> dict[int, np.ndarray]:
    """Build a subtree's SHAP lookup table: the summed leaf contributions per feature and bit pattern."""
    splits = _split_positions(nodes, position)
    table = {}
    if not path and not splits:
        return table
    bits = iter(grid(len(path) + len(splits))[0].astype(bool))
    path_prefix = {
        feature: (next(bits), fraction) for feature, (_, fraction) in path.items()
    }
    for leaf, full_path in _iter_leaf_paths(
        nodes, position, path_prefix, dict(zip(splits, bits))
    ):
        masks, fractions = zip(*full_path.values())
        weights = _shapley_weights(np.array(fractions), *grid(len(fractions)))
        for feature, values in zip(
            full_path, nodes[leaf].leaf_value * weights[:, _bits_to_pattern(masks)]
        ):
            table[feature] = table.get(feature, 0) + values
    return table


def _bits_to_pattern(bits: Sequence[np.ndarray]) -> np.ndarray:
    """Pack bit arrays into integers, least significant bit first."""
    pattern = np.zeros(1, np.min_scalar_type(2 ** len(bits) - 1))
    for bit in reversed(bits):
        pattern = pattern + pattern + bit.view(np.uint8)
    return pattern.astype(np.intp)


def _pattern_grid(inputs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all bit patterns of length ``inputs``, plus Gauss-Legendre points and weights on [0, 1]."""
    bits = (np.arange(2**inputs) >> np.arange(inputs)[:, None]) & 1
    points, weights = np.polynomial.legendre.leggauss((inputs + 1) // 2)
    return bits, (points + 1) / 2, weights / 2


def _shapley_weights(
    shares: np.ndarray, bits: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for the probability of reaching a leaf, per feature and bit pattern.

    The probability is a product with one factor per feature: its bit if known, otherwise its cover fraction. The
    Shapley value of a product is a polynomial integral (Owen, 1972), which the quadrature evaluates exactly.
    """
    delta = bits - shares[:, None]
    factors = shares[:, None, None] + delta[:, :, None] * points
    return delta * ((factors.prod(axis=0) / factors) @ weights)
