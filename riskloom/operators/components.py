"""Standardisation and principal component analysis (PCA) for a block of columns.

The columns must not contain nulls. Means and the covariance matrix are computed in a single scan.
The eigendecomposition runs on that matrix, whose size depends only on the number of columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import double_array, literal, quoted
from riskloom.operators.columns import (
    create_literal_table,
    with_expressions,
    exclude_columns,
)
from riskloom.operators.correlation import pairwise_moments
from riskloom.operators.steps import FittedStep
from riskloom.operators.summaries import aggregate_columns

_BLOCK_COLUMN = "_block"


class Covariance(NamedTuple):
    """Means and population covariances of a block of columns."""

    means: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Covariance":
        """Compute the means and covariance matrix in a single scan."""
        covariance = (F.col("ab") / F.col("n")).alias("covariance")
        moments = pairwise_moments(df, columns).filter(F.col("n") > 0)
        pairs = moments.select("a", "b", "mean_a", covariance).toArrow()
        a, b, mean_a, values = (column.to_numpy() for column in pairs.columns)
        means = np.zeros(len(columns))
        matrix = np.zeros((len(columns), len(columns)))
        means[a[a == b]] = mean_a[a == b]
        matrix[a, b] = matrix[b, a] = values
        return cls(means, matrix)

    @property
    def scales(self) -> np.ndarray:
        """Standard deviations, with 1 for a constant column."""
        variances = np.diag(self.matrix)
        return np.sqrt(np.where(variances > 0, variances, 1.0))

    @property
    def standardized(self) -> np.ndarray:
        """Covariance matrix of the standardised columns."""
        return self.matrix / np.outer(self.scales, self.scales)


def explained_variance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the cumulative explained variance ratio per component, raw and standardised."""
    covariance = Covariance.of(df, columns)
    rows = []
    for basis, matrix in (
        ("raw", covariance.matrix),
        ("standardized", covariance.standardized),
    ):
        cumulative = np.cumsum(np.linalg.eigvalsh(matrix).clip(min=0)[::-1]).tolist()
        rows += [
            (basis, component, explained / cumulative[-1] if cumulative[-1] else None)
            for component, explained in enumerate(cumulative, 1)
        ]
    schema = "basis string, component int, cumulative_ratio double"
    return create_literal_table(df.sparkSession, rows, schema)


@dataclass(eq=False)
class Standardize(FittedStep):
    """Centre columns and scale them by their population standard deviation (1 if constant)."""

    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardize":
        """Compute means and standard deviations in a single scan."""
        is_constant = F.min("value") == F.max("value")
        rows = aggregate_columns(
            df,
            columns,
            mean=F.when(is_constant, F.min("value")).otherwise(F.avg("value")),
            scale=F.when(is_constant, 1.0).otherwise(F.stddev_pop("value")),
        ).collect()
        return cls(
            {row.column_name: row.mean for row in rows},
            {row.column_name: row.scale for row in rows},
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        z_scores = {
            name: f"({quoted(name)} - {literal(mean)}) / {literal(self.scales[name])}"
            for name, mean in self.means.items()
        }
        return with_expressions(dataset, z_scores)


def pack_block(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the columns with a single array, so joins copy one field instead of many."""
    return df.select("*", double_array(columns).alias(_BLOCK_COLUMN)).drop(*columns)


@dataclass(eq=False)
class PrincipalComponents(FittedStep):
    """Replace a block of columns with the top principal components of their standardised values.

    ``weights`` has shape (n_columns, n_components) and includes the per-column scaling. Components
    are appended after the remaining columns; any beyond the number of input columns are 0.
    """

    columns: list[str]
    names: list[str]
    means: list[float]
    weights: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], names: Sequence[str]
    ) -> "PrincipalComponents":
        """Fit one component per output name, in descending order of explained variance."""
        covariance = Covariance.of(df, columns)
        eigenvectors = np.linalg.eigh(covariance.standardized)[1][:, ::-1][
            :, : len(names)
        ]
        # Eigenvector signs are arbitrary. Align each with a fixed, non-uniform reference vector
        # so that results are reproducible.
        reference = np.sqrt(np.arange(2, len(columns) + 2))
        eigenvectors = eigenvectors * np.where(reference @ eigenvectors < 0, -1, 1)
        weights = np.zeros((len(columns), len(names)))
        weights[:, : eigenvectors.shape[1]] = eigenvectors / covariance.scales[:, None]
        return cls(
            list(columns), list(names), covariance.means.tolist(), weights.tolist()
        )

    def _components(self) -> Column:
        means = np.array(self.means)
        weights = np.array(self.weights).reshape(len(self.columns), len(self.names))

        @F.arrow_udf("array<double>")
        def project(rows: pa.Array) -> pa.Array:
            values = (
                rows.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(rows), len(means))
            )
            components = (values - means) @ weights
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * weights.shape[1]
            return pa.ListArray.from_arrays(offsets, components.ravel())

        return project(_BLOCK_COLUMN)

    def transform_packed(self, packed_df: DataFrame) -> DataFrame:
        """Transform a DataFrame whose input columns were already packed by ``pack_block``."""
        passthrough = map(quoted, exclude_columns(packed_df.columns, [_BLOCK_COLUMN]))
        components = (
            f"_components[{i}] AS {quoted(name)}" for i, name in enumerate(self.names)
        )
        projected_df = packed_df.select("*", self._components().alias("_components"))
        return projected_df.selectExpr(*passthrough, *components)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transform_packed(pack_block(dataset, self.columns))
