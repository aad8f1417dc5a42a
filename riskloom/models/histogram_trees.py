"""Histogram-based gradient boosting: per-task histogram aggregation and tree construction.

Follows MLlib: the first tree fits -1/1 labels and later trees fit the negative log loss gradient.
Splits minimise variance and leaves predict means, matching ``GBTClassifier`` given the same bins.
"""

import math
import sys
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Variance reductions below this threshold are floating-point noise.
_MIN_GAIN = 1e-15
# Cap the patterns per feature bundle so its sums fit in the CPU cache during aggregation.
_MAX_PATTERNS = 1024
# Skip bundling up to this row count, as too few rows share a pattern for it to help.
_MAX_PLAIN_ROWS = 4096
# Nodes with fewer rows are aggregated directly into bins, in batches that fit in the CPU cache.
_MIN_PATTERN_ROWS = 400
_ROW_BATCH_SIZE = 128
_CELL_BATCH_SIZE = 8192
_NODE_BATCH_SIZE = 65_536


def compute_cut_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values that define at most ``max_bins`` quantile bins."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    bin_ends = np.arange(max(len(distinct) - 1, 0))
    if len(distinct) > max_bins:
        # Limit each frequent value to one bin, leaving the remaining bins for the other values.
        top_counts = np.sort(counts)[::-1][:max_bins]
        remaining = len(values) - (np.cumsum(top_counts) - top_counts)
        bin_size = np.min(remaining / np.arange(max_bins, 0, -1))
        cum_bins = np.cumsum(np.minimum(counts, bin_size)) / bin_size
        bin_ends = np.unique(
            np.searchsorted(cum_bins[:-2], np.arange(1, max_bins) - 1e-9)
        )
    return (distinct[bin_ends] + distinct[bin_ends + 1]) / 2


class TreeEnsemble(NamedTuple):
    """Trees stored as flat node arrays. A row moves to node ``left``, or to ``left + 1`` if its
    ``feature`` value exceeds ``threshold``. Leaves point to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def depth(self) -> int:
        """Return the maximum number of splits on any root-to-leaf path."""
        nodes, depth = self.roots, 0
        while len(left_children := self.left[nodes][self.left[nodes] != nodes]):
            nodes = np.concatenate([left_children, left_children + 1])
            depth = depth + 1
        return depth

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        margins, n_steps = [], max(self.depth(), 1)
        for batch in np.array_split(
            features, len(features) * len(self.roots) // _NODE_BATCH_SIZE + 1
        ):
            flat_values = batch.ravel()
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            nodes = self.roots
            for _ in range(n_steps):
                values = flat_values.take(self.feature.take(nodes) + row_offsets)
                nodes = self.left.take(nodes) + (values > self.threshold.take(nodes))
            margins.append(self.value.take(nodes).sum(axis=1))
        return 1 / (1 + np.exp(-2 * np.concatenate(margins)))


class BinnedRows(NamedTuple):
    """Binned rows with adjacent features bundled, so one addition updates a whole bundle.

    A pattern is a combination of bins within a bundle. ``codes`` holds the pattern index for each
    bundle and row. Each feature has a contiguous range of lookup cells that map its bundle's
    patterns to global bin indices. ``pattern_rows`` holds the row count of each pattern.
    """

    codes: np.ndarray | list[np.ndarray]
    bundle_of: np.ndarray
    first_patterns: np.ndarray
    first_cells: np.ndarray
    cell_patterns: np.ndarray
    cell_bins: np.ndarray
    n_bins: int
    pattern_rows: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray, bins_per_feature: Sequence[int]) -> "BinnedRows":
        """Build feature bundles from each feature's bin indices and number of bins."""
        codes, bundles = [], []
        for bins, n_bins in zip(columns, bins_per_feature):
            if (
                bundles
                and bundles[-1].shape[1] <= _MAX_PATTERNS
                and len(bins) > _MAX_PLAIN_ROWS
            ):
                joint_codes = codes[-1].astype(np.intp) * n_bins + bins
                is_observed = np.bincount(joint_codes) > 0
                if is_observed.sum() <= _MAX_PATTERNS:
                    prev_codes, feature_bins = np.divmod(
                        np.flatnonzero(is_observed), n_bins
                    )
                    bundles[-1] = np.vstack([bundles[-1][:, prev_codes], feature_bins])
                    codes[-1] = (
                        (np.cumsum(is_observed) - 1).astype(np.uint16).take(joint_codes)
                    )
                    continue
            bundles.append(np.arange(n_bins)[None])
            codes.append(bins.astype(np.uint16))
        bin_offsets = np.cumsum([0, *bins_per_feature])
        pattern_offsets = np.cumsum([0, *(bundle.shape[1] for bundle in bundles)])
        bundle_ids = np.repeat(np.arange(len(bundles)), list(map(len, bundles)))
        lookups = [lookup for bundle in bundles for lookup in bundle]
        patterns = [np.arange(*pattern_offsets[i : i + 2]) for i in bundle_ids]
        counts = [
            np.bincount(c, minlength=n) for c, n in zip(codes, np.diff(pattern_offsets))
        ]
        return cls(
            np.stack(codes),
            bundle_ids,
            pattern_offsets,
            np.cumsum([0, *map(len, lookups)]),
            np.concatenate(patterns, dtype=np.int32),
            np.concatenate(
                [lookup + offset for lookup, offset in zip(lookups, bin_offsets)],
                dtype=np.int32,
            ),
            bin_offsets[-1],
            np.concatenate(counts, dtype=np.int32),
        )

    def _codes_of(self, row_ids: np.ndarray) -> np.ndarray:
        if isinstance(self.codes, np.ndarray):
            return self.codes.take(row_ids, axis=1)
        return np.array([bundle.take(row_ids) for bundle in self.codes])

    def _pattern_sums(self, row_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum weights per pattern. The root reuses precomputed counts and sums only the targets."""
        sums = np.zeros(self.first_patterns[-1], complex)
        bundles = zip(
            self.codes, (sums[a:b] for a, b in pairwise(self.first_patterns.tolist()))
        )
        if len(row_ids) == len(self.codes[0]):
            sums.real, targets = self.pattern_rows, weights.imag.copy()
            for codes, bundle_sums in bundles:
                bundle_sums.imag = np.bincount(codes, targets, len(bundle_sums))
        else:
            for codes, bundle_sums in bundles:
                np.add.at(bundle_sums, codes.take(row_ids).astype(np.intp), weights)
        return sums

    def histogram(self, row_ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute per-bin row counts (real part) and target sums (imaginary part) in one pass."""
        weights = 1 + 1j * targets.take(row_ids)
        sums = np.zeros(self.n_bins, complex)
        if len(row_ids) < _MIN_PATTERN_ROWS:
            for start in range(0, len(row_ids), _ROW_BATCH_SIZE):
                batch = slice(start, start + _ROW_BATCH_SIZE)
                codes = self._codes_of(row_ids[batch]).T.take(self.bundle_of, axis=1)
                bins = self.cell_bins.take(codes + self.first_cells[:-1])
                np.add.at(
                    sums, bins.ravel(), weights[batch].repeat(len(self.bundle_of))
                )
            return sums
        pattern_sums = self._pattern_sums(row_ids, weights)
        for start in range(0, len(self.cell_bins), _CELL_BATCH_SIZE):
            batch = slice(start, start + _CELL_BATCH_SIZE)
            np.add.at(
                sums,
                self.cell_bins[batch],
                pattern_sums.take(self.cell_patterns[batch]),
            )
        return sums

    def split(
        self, row_ids: np.ndarray, feature: int, last_bin: int
    ) -> list[np.ndarray]:
        """Split row indices on a feature into left (bin <= ``last_bin``) and right children."""
        is_right = (
            self.cell_bins[slice(*self.first_cells[feature : feature + 2])] > last_bin
        )
        right_mask = is_right.take(self.codes[self.bundle_of[feature]].take(row_ids))
        return [row_ids.compress(~right_mask), row_ids.compress(right_mask)]


class Node(NamedTuple):
    """A tree node: sampled row count, mean target and, if ``gain`` is nonzero, its split."""

    n_rows: float
    mean: float
    gain: float = 0.0
    feature: int = 0
    last_bin: int = 0
    threshold: float = math.inf


# A tree's nodes grouped by level. The two children of each split appear in order on the next level.
Levels = list[list[Node]]


class BoostingRound:
    """Track row-to-node assignments for one tree. Histograms use only the ``drawn`` sample."""

    def __init__(
        self,
        binned: BinnedRows,
        targets: np.ndarray,
        sample_mask: np.ndarray | None = None,
    ):
        self.binned = binned
        self.targets = targets
        self.drawn = sample_mask
        self.reached = [[np.arange(len(targets))]]

    def _descend(self, levels: Levels) -> None:
        for level in levels[len(self.reached) - 1 :]:
            children = []
            for node, row_ids in zip(level, self.reached[-1]):
                if node.gain:
                    children += self.binned.split(row_ids, node.feature, node.last_bin)
            self.reached.append(children)

    def histograms(
        self, levels: Levels, node_indices: Sequence[int]
    ) -> list[np.ndarray]:
        """Compute histograms for the nodes at ``node_indices`` on the level after ``levels``."""
        self._descend(levels)
        node_rows = [self.reached[len(levels)][idx] for idx in node_indices]
        if self.drawn is not None:
            node_rows = [
                row_ids.compress(self.drawn.take(row_ids)) for row_ids in node_rows
            ]
        return [self.binned.histogram(row_ids, self.targets) for row_ids in node_rows]

    def predictions(self, levels: Levels) -> np.ndarray:
        """Return the mean target of each row's leaf in a fitted tree."""
        self._descend(levels)
        means = np.empty(len(self.targets))
        for level, node_rows in zip(levels, self.reached):
            for node, row_ids in zip(level, node_rows):
                if not node.gain:
                    means[row_ids] = node.mean
        return means


class TreeGrower:
    """Grow regression trees level by level from local or distributed histograms."""

    def __init__(self, cuts: list[np.ndarray], settings: dict, seed: int):
        self.widths = [len(feature_cuts) + 1 for feature_cuts in cuts]
        self.first_bins = np.cumsum(self.widths) - self.widths
        self.feature_of = np.repeat(np.arange(len(cuts)), self.widths)
        self.thresholds = np.concatenate(
            [np.append(feature_cuts, np.inf) for feature_cuts in cuts]
        )
        self.settings = settings
        self.random = np.random.default_rng(seed % 2**64)

    def _left_sums(self, histogram: np.ndarray) -> np.ndarray:
        """Return cumulative row counts and target sums over each feature's bins."""
        sums = histogram.copy()
        sums[self.first_bins[1:]] -= histogram[: self.widths[0]].cumsum()[-1]
        return np.cumsum(sums, out=sums)

    def _best_split(self, sums: np.ndarray) -> Node:
        """Build a node from its cumulative sums, using the highest-gain split if there is one."""
        n_left = sums.real.copy()
        n_rows = sums[-1].real
        mean = sums[-1].imag / sums[-1].real
        min_rows = self.settings["min_leaf_rows"]
        n_features = len(self.widths)
        size_product = n_left * (n_rows - n_left)
        size_product[size_product < min_rows * max(n_rows - min_rows, min_rows)] = (
            np.inf
        )
        gains = (sums.imag - n_left * mean) ** 2 / size_product
        if (
            n_sampled := math.ceil(self.settings["feature_share"] * n_features)
        ) < n_features:
            rand = self.random.random(n_features)
            gains *= (rand < np.partition(rand, n_sampled)[n_sampled]).take(
                self.feature_of
            )
        best = int(gains.argmax())
        split = (
            gains.item(best),
            self.feature_of.item(best),
            best,
            self.thresholds.item(best),
        )
        return Node(
            float(n_rows), float(mean), *(split if gains[best] > _MIN_GAIN else ())
        )

    def grow(
        self, histogram_fn: Callable[[Levels, list[int]], Sequence[np.ndarray]]
    ) -> Levels:
        """Grow one tree. ``histogram_fn`` acts as ``BoostingRound.histograms`` over all rows."""
        levels, level_sums = [], [self._left_sums(*histogram_fn([], [0]))]
        while True:
            levels.append(list(map(self._best_split, level_sums)))
            parents = [
                (sums, sums[n.last_bin])
                for n, sums in zip(levels[-1], level_sums)
                if n.gain
            ]
            if not parents or not self.settings["max_depth"]:
                return [
                    *levels[:-1],
                    [Node(node.n_rows, node.mean) for node in levels[-1]],
                ]
            if len(levels) == self.settings["max_depth"]:
                leaves = [
                    side.item()
                    for sums, left in parents
                    for side in (left, sums[-1] - left)
                ]
                return [
                    *levels,
                    [Node(leaf.real, leaf.imag / leaf.real) for leaf in leaves],
                ]
            # Aggregate only the smaller child and derive its sibling by histogram subtraction.
            child_indices = [
                2 * i + int(2 * left.real > sums[-1].real)
                for i, (sums, left) in enumerate(parents)
            ]
            level_sums = []
            for (sums, _), idx, hist in zip(
                parents, child_indices, histogram_fn(levels, child_indices)
            ):
                child = self._left_sums(hist)
                level_sums += (
                    [sums - child, child] if idx % 2 else [child, sums - child]
                )


def flatten_tree(levels: Levels) -> list[tuple[int, Node]]:
    """Return ``(left child index, node)`` pairs in level order. Leaves point to themselves."""
    nodes, next_child_id = [], 1
    for node_id, node in enumerate(node for level in levels for node in level):
        nodes.append((next_child_id if node.gain else node_id, node))
        next_child_id += 2 * bool(node.gain)
    return nodes


def negative_gradients(signed_labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Compute the negative gradient of the log loss for -1/1 labels."""
    return 2 * (signed_labels - np.tanh(margins))


def tree_weights(settings: dict) -> list[float]:
    """Return tree weights: 1.0 for the first, which fits the labels, then the learning rate."""
    return [1.0] + [settings["learning_rate"]] * (settings["n_rounds"] - 1)


def boost(
    bins: np.ndarray,
    cuts: list[np.ndarray],
    labels: np.ndarray,
    settings: dict,
    seed: int,
) -> TreeEnsemble:
    """Fit trees to binned rows and 0/1 labels. ``settings`` holds the ``BoostingParams`` fields."""
    grower = TreeGrower(cuts, settings, seed)
    signed_labels = 2.0 * labels - 1
    binned = BinnedRows.of(bins.T, grower.widths)
    margins = np.zeros(len(signed_labels))
    targets = signed_labels
    roots = [0]
    trees = []
    for weight in tree_weights(settings):
        mask = grower.random.random(len(signed_labels)) < settings["row_share"]
        state = BoostingRound(
            binned, targets, mask if 0 < mask.sum() < len(signed_labels) else None
        )
        levels = grower.grow(state.histograms)
        nodes = [
            (node.feature, node.threshold, roots[-1] + left, weight * node.mean)
            for left, node in flatten_tree(levels)
        ]
        trees.append(tuple(map(np.array, zip(*nodes))))
        roots.append(roots[-1] + len(nodes))
        margins += weight * state.predictions(levels)
        targets = negative_gradients(signed_labels, margins)
    return TreeEnsemble(np.array(roots[:-1]), *map(np.concatenate, zip(*trees)))
