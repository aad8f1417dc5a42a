"""Clean the joined tables: drop sparse and redundant columns, cap outliers, fill nulls.

Order matters: correlations and outlier fences are computed before nulls are filled.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from riskloom.operators.columns import (
    DropColumns,
    columns_matching,
    with_expressions,
    exclude_columns,
)
from riskloom.operators.correlation import Redundancy, find_redundant_columns
from riskloom.operators.levels import level_counts, numeric_role_columns
from riskloom.operators.missing import (
    SPARSE_PERCENT,
    FillSentinel,
    columns_above_missing_pct,
    fill_sentinel,
    aggregate_missing_counts,
)
from riskloom.operators.outliers import CapOutliers, collect_fences, exact_fences
from riskloom.operators.summaries import number_counts
from riskloom.schema import AMOUNT, KEY, TIME
from riskloom.session import run_concurrently
from riskloom.sources.inputs import Payments
from riskloom.sources.scratch import materialize
from riskloom.splits import Splits

# Only count (c), day delta (d) and anonymized (v) columns can be dropped as redundant.
PRUNABLE_COLUMN_PATTERN = r"[cdv]\d+"

# Extreme values of these columns are meaningful, so they are never capped.
UNCAPPED_COLUMNS = [KEY, TIME, AMOUNT]
CAP_TAIL_PERCENT = 1


class CleaningSteps(NamedTuple):
    """The fitted cleaning steps, in execution order."""

    dropping: DropColumns
    capping: CapOutliers
    filling: FillSentinel

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply all three steps."""
        return PipelineModel(list(self)).transform(df)

    def cap_and_fill(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Cap outliers and fill nulls in the given retained columns before the rest are cleaned."""
        fences = {
            name: bounds
            for name, bounds in self.capping.fences.items()
            if name in columns
        }
        return fill_sentinel(
            CapOutliers(fences, self.capping.tolerance).transform(df), columns
        )


def screen_columns(
    train: DataFrame, counts: DataFrame
) -> tuple[list[str], list[Redundancy]]:
    """Find sparse columns from level counts and check other numeric-role columns for redundancy."""
    sparse = columns_above_missing_pct(aggregate_missing_counts(counts), SPARSE_PERCENT)
    candidates = numeric_role_columns(counts, exclude_columns(train.columns, sparse))
    return sparse, find_redundant_columns(train, candidates)


def columns_to_prune(results: Iterable[Redundancy]) -> list[str]:
    """Return the columns flagged as redundant that are eligible for pruning."""
    return columns_matching(
        (result.column_name for result in results if result.picked),
        PRUNABLE_COLUMN_PATTERN,
    )


def fit_capping(counts: DataFrame) -> CapOutliers:
    """Fit outlier fences for columns eligible for capping, from materialized level counts."""
    eligible_counts = counts.filter(
        ~counts.is_text & ~counts.column_name.isin(UNCAPPED_COLUMNS)
    )
    return CapOutliers(collect_fences(exact_fences(eligible_counts, CAP_TAIL_PERCENT)))


def _fit_from_levels(train: DataFrame, levels: DataFrame) -> CleaningSteps:
    counts = materialize(levels.drop("level"))
    (sparse, results), capping = run_concurrently(
        train.sparkSession,
        [lambda: screen_columns(train, counts), lambda: fit_capping(counts)],
    )
    return CleaningSteps(
        DropColumns(sparse + columns_to_prune(results)), capping, FillSentinel()
    )


def fit_cleaning(train: DataFrame) -> CleaningSteps:
    """Fit column dropping and outlier capping in two scans: level counts, then correlations."""
    return _fit_from_levels(train, level_counts(train, train.columns))


def fit_payment_cleaning(train: Payments) -> CleaningSteps:
    """Fit the same steps as ``fit_cleaning`` on the joined table, without the wide join.

    Join keys must be unique. A column can only be redundant with an earlier one, and identity
    columns follow all prunable columns, so pruning depends only on transaction correlations.
    """
    return _fit_from_levels(train.transactions, train.per_column(level_counts))


def fit_split_cleanings(prepared: Splits) -> tuple[CleaningSteps, CleaningSteps]:
    """Fit train and test cleaning steps that drop the same columns but use per-split fences."""
    test_counts = number_counts(
        prepared.test, exclude_columns(prepared.test.columns, UNCAPPED_COLUMNS)
    )
    train_steps, test_capping = run_concurrently(
        prepared.train.sparkSession,
        [
            lambda: fit_cleaning(prepared.train),
            lambda: fit_capping(materialize(test_counts)),
        ],
    )
    return train_steps, train_steps._replace(capping=test_capping)


def align_column_types(splits: Splits) -> Splits:
    """Cast an integer column to double in both splits if capping widened it in only one."""
    test_types = dict(splits.test.dtypes)
    to_cast = [
        name
        for name, dtype in splits.train.dtypes
        if test_types.get(name, dtype) != dtype
    ]
    casts = {name: f"CAST({name} AS double)" for name in to_cast}
    return splits.map(lambda df: with_expressions(df, casts)) if casts else splits


def clean(prepared: Splits, split_steps: tuple[CleaningSteps, CleaningSteps]) -> Splits:
    """Apply each split's cleaning steps and align the resulting column types."""
    return align_column_types(
        Splits(*map(CleaningSteps.transform, split_steps, prepared))
    )
