"""Hyperparameters and MLlib estimators for the supported tree ensembles."""

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

DEFAULT_SEED = 42

# Maximum number of training rows for a random forest or a model fitted within a single task.
MAX_FIT_ROWS = 250_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees with log loss. Defaults give the untuned model.

    ``row_share`` is the fraction of rows sampled per tree, and ``feature_share`` the fraction of
    features sampled per split. Each feature is discretised into at most ``max_bins`` quantile bins.
    """

    n_rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    max_bins: int = 32

    @property
    def passes(self) -> int:
        """Maximum number of passes over the training data: one per level of each tree."""
        return self.n_rounds * self.max_depth

    def estimator(self, seed: int) -> Estimator:
        """Build the MLlib estimator with these hyperparameters."""
        return GBTClassifier(
            maxIter=self.n_rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=seed,
        )


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a random forest with bootstrap sampling and sqrt(n) features per split.

    Fully grown trees get larger with the data, and the model must fit in one process's memory.
    Training therefore uses at most ``max_fit_rows`` rows, sampled by key; all rows are still scored.
    """

    n_trees: int = 100
    max_depth: int = 30
    max_bins: int = 32
    max_fit_rows: int = MAX_FIT_ROWS

    @property
    def passes(self) -> int:
        """Approximate number of passes over the training data: one per level across all trees."""
        return self.max_depth

    def estimator(self, seed: int) -> Estimator:
        """Build the MLlib estimator with these hyperparameters."""
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            maxBins=self.max_bins,
            cacheNodeIds=True,
            seed=seed,
        )


Learner = BoostingParams | ForestParams

RANDOM_FOREST = ForestParams()
SHALLOW_BOOSTING = BoostingParams(max_depth=3, learning_rate=0.1)
DEEP_BOOSTING = BoostingParams()
# MLlib limits depth, not leaf count; 4 is the largest depth that guarantees at most 31 leaves.
LEAF_LIMITED_BOOSTING = BoostingParams(max_depth=4, learning_rate=0.1, min_leaf_rows=20)

BASE_LEARNERS = {
    "random_forest": RANDOM_FOREST,
    "boosted_trees_shallow": SHALLOW_BOOSTING,
    "boosted_trees_deep": DEEP_BOOSTING,
    "boosted_trees_leaf_limited": LEAF_LIMITED_BOOSTING,
}
