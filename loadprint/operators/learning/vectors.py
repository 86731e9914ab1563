"""Standardised feature vectors and principal component analysis (PCA)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from loadprint.functions.arrays import OVERFLOW_SCALE_FACTOR, double, safe_scale_factor
from loadprint.functions.columns import to_aliased_columns
from loadprint.functions.vectors import as_matrix
from loadprint.storage import create_small_dataframe


def hash_sample(points: DataFrame, keys: Sequence[str], sample_size: int) -> np.ndarray:
    """Return a deterministic sample of up to ``sample_size`` vectors, selected by a hash of ``keys``."""
    sample = (
        points.orderBy(xxhash64(*keys), *keys).limit(sample_size).toArrow()["vector"]
    )
    return as_matrix(sample) if len(sample) else np.zeros((0, 0))


def _stddev_pop_sql(name: str) -> str:
    """Return overflow-safe aggregate SQL for the population standard deviation, exactly 0 for a constant column."""
    min_expr = f"min({name})"
    max_expr = f"max({name})"
    rescaled_stddev = (
        f"stddev_pop({name} / {OVERFLOW_SCALE_FACTOR}) * {OVERFLOW_SCALE_FACTOR}"
    )
    return f"if({min_expr} < {max_expr}, if({safe_scale_factor(min_expr, max_expr)} = 1, stddev_pop({name}), {rescaled_stddev}), 0D)"


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and population standard deviation (0 for a constant column), fitted on ``count`` rows."""

    columns: tuple[str, ...]
    count: int
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler to ``columns``, which must not contain nulls."""
        means = ", ".join(f"coalesce(avg({name}), 0D)" for name in columns)
        stddevs = ", ".join(map(_stddev_pop_sql, columns))
        stats = df.agg(
            *to_aliased_columns(
                rows="count(*)", means=f"array({means})", deviations=f"array({stddevs})"
            )
        ).first()
        if not np.isfinite([stats.means, stats.deviations]).all():
            raise ValueError(
                "A feature is too large to standardise; look for corrupt readings"
            )
        return cls(
            tuple(columns),
            stats.rows,
            np.array(stats.means),
            np.array(stats.deviations),
        )

    @property
    def scores(self) -> list[str]:
        """SQL for each column's z-score, which is 0 for a constant column."""
        return [
            f"(({name} - {double(mean)}) / {double(stddev)})" if stddev else "0D"
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]

    def points(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys`` and a ``vector`` column of z-scores."""
        return df.selectExpr(*keys, f"array({', '.join(self.scores)}) AS vector")

    def restore(self, vectors: np.ndarray) -> np.ndarray:
        """Inverse-transform standardised vectors to their original units."""
        return self.means + vectors * self.deviations


@dataclass(frozen=True)
class PrincipalComponents:
    """The leading eigenvectors of the standardised columns' covariance matrix, one per row of ``loadings``."""

    scaler: Scaler
    loadings: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], num_components: int
    ) -> "PrincipalComponents":
        """Fit PCA. Each component's largest absolute loading is made positive, with ties broken by column name."""
        scaler = Scaler.fit(df, sorted(columns))
        rows, cols = np.tril_indices(len(columns))
        cross_products = ", ".join(
            f"coalesce(sum(s{row} * s{col}), 0D)" for row, col in zip(rows, cols)
        )
        standardised = df.selectExpr(
            *(f"{z_score} AS s{index}" for index, z_score in enumerate(scaler.scores))
        )
        scatter = np.zeros((len(columns), len(columns)))
        scatter[rows, cols] = standardised.agg(
            expr(f"array({cross_products})")
        ).first()[0]

        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        loadings = eigenvectors.T[::-1][:num_components]
        is_largest = np.isclose(
            np.abs(loadings),
            np.abs(loadings).max(axis=1, keepdims=True),
            rtol=1e-12,
            atol=0,
        )
        signs = np.sign(loadings[np.arange(num_components), is_largest.argmax(axis=1)])
        return cls(
            scaler,
            loadings * signs[:, None],
            eigenvalues[::-1][:num_components] / (eigenvalues.sum() or 1),
        )

    def project(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Project rows onto the components, returning ``keys`` and ``pc1``, ``pc2`` and so on."""
        z_scores = self.scaler.scores
        coordinates = {
            f"pc{component}": " + ".join(
                f"{double(weight)} * {z_score}"
                for weight, z_score in zip(weights, z_scores)
            )
            for component, weights in enumerate(self.loadings, 1)
        }
        return df.select(*keys, *to_aliased_columns(**coordinates))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings and explained variance ratios, with one row per component and feature."""
        rows = [
            (component, float(variance_share), feature, float(weight))
            for component, (weights, variance_share) in enumerate(
                zip(self.loadings, self.variance_shares), 1
            )
            for feature, weight in zip(self.scaler.columns, weights)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "component int, variance_share double, feature string, loading double",
        )
