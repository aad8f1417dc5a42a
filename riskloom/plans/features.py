"""Stage 2: clean the tables, apply PCA to the anonymized vN columns, and add derived features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import columns_matching
from riskloom.operators.components import PrincipalComponents
from riskloom.plans.clean import clean, fit_split_cleanings
from riskloom.plans.derived import COMMERCIAL_DOMAINS, DerivedFeatures
from riskloom.plans.prepare import make_row_count_check
from riskloom.session import run_concurrently
from riskloom.sources.outputs import read_splits, write_splits
from riskloom.splits import Splits

V_COLUMN_PATTERN = r"v\d+"
N_COMPONENTS = 32
COMPONENT_NAMES = [f"pca_v_{i}" for i in range(1, N_COMPONENTS + 1)]


def fit_v_components(train: DataFrame) -> PrincipalComponents:
    """Fit PCA on the vN columns present in ``train``, whose nulls must already be imputed."""
    return PrincipalComponents.fit(
        train, columns_matching(train.columns, V_COLUMN_PATTERN), COMPONENT_NAMES
    )


def engineer_features(
    spark: SparkSession,
    source: str,
    output: str,
    recipe: str = "",
    commercial_domains: Sequence[str] = COMMERCIAL_DOMAINS,
) -> Splits:
    """Build and publish feature tables from the prepared tables at ``source``.

    Column selection and PCA are fitted on train. Outlier fences and group aggregates are computed
    per split; see ``riskloom.plans.scorer`` for the variant that fits everything on train.
    """
    prepared = read_splits(spark, source)
    cleaned = clean(prepared, fit_split_cleanings(prepared))
    pca, train_derived, test_derived = run_concurrently(
        spark,
        [
            lambda: fit_v_components(cleaned.train),
            lambda: DerivedFeatures.fit(cleaned.train, commercial_domains),
            lambda: DerivedFeatures.fit(cleaned.test, commercial_domains),
        ],
    )
    reduced = cleaned.map(pca.transform)
    features = run_concurrently(
        spark,
        [
            lambda: train_derived.transform(reduced.train),
            lambda: test_derived.transform(reduced.test),
        ],
    )
    return write_splits(
        Splits(*features), output, make_row_count_check(prepared), recipe
    )
