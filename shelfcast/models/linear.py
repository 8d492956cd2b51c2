"""Ordinary least squares regression computed from a single aggregation.

MLlib's `LinearRegression` scans its input twice, which would require recomputing or persisting all
features. It also returns only an approximate solution for collinear features, and calendar features
are often collinear over a few weeks of sales.

Sums of products lose precision when features are nearly collinear or one sale is an extreme
outlier. In those cases a second aggregation recovers the precision by centring the data and
projecting it onto the principal axes found by the first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import NotEnoughDataError
from shelfcast.scaling.frames import create_small_df

# Both thresholds are relative to the scale of the inputs. Sums of products are too imprecise for a
# variance below the first, and a standard deviation below the second is rounding error.
_MIN_RELIABLE_VARIANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-14

_RESULT_ROWS = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per unscaled input column."""

    intercept: float
    coefficients: Mapping[str, float]
    train_rows: int

    @classmethod
    def fit(cls, rows: DataFrame, inputs: Sequence[str], target: str) -> LinearModel:
        """Fit unregularised least squares. Only sums of products are shuffled and collected."""
        numeric_cols = [F.col(name).cast("double") for name in (*inputs, target)]
        row_count, means, covariance = _compute_moments(rows, numeric_cols)
        scales = np.sqrt(covariance.diagonal() + means**2)
        basis = np.diag(1 / np.where(scales > 0, scales, 1))
        covariance = basis @ covariance @ basis

        eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-1, :-1])
        if eigenvalues[0] < _MIN_RELIABLE_VARIANCE:
            basis[:-1, :-1] = basis[:-1, :-1] @ eigenvectors
            centred_df = rows.select(
                *(column - mean for column, mean in zip(numeric_cols, means.tolist()))
            )
            centred_df = centred_df.toDF(*inputs, target)
            columns = list(map(F.col, (*inputs, target)))
            projections = [sum(map(mul, columns, axis)) for axis in basis.T.tolist()]
            _, _, covariance = _compute_moments(centred_df, projections)

        slopes = basis[:-1, :-1] @ _solve_coefficients(covariance) / basis[-1, -1]
        intercept = means[-1] - means[:-1] @ slopes
        return cls(float(intercept), dict(zip(inputs, slopes.tolist())), row_count)

    @classmethod
    def from_terms(cls, terms: DataFrame) -> LinearModel:
        """Rebuild a model from the DataFrame returned by `terms`."""
        rows = terms.collect()
        coefficients = {row.term: row.coefficient for row in rows}
        return cls(coefficients.pop("intercept"), coefficients, rows[0].train_rows)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row for the intercept and one per input."""
        values = {"intercept": self.intercept, **self.coefficients}
        rows = [(term, value, self.train_rows) for term, value in values.items()]
        return create_small_df(
            spark, rows, "term string, coefficient double, train_rows bigint"
        )

    def prediction(self, **inputs: Column) -> Column:
        """Build the prediction expression. Omitted inputs default to the column of the same name."""
        weighted_inputs = [
            inputs.get(name, F.col(name)) * self.coefficients[name]
            for name in sorted(self.coefficients)
        ]
        return sum(weighted_inputs, F.lit(self.intercept))


def _compute_moments(
    rows: DataFrame, columns: list[Column]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and covariance matrix of `columns`."""
    names = [f"term_{i}" for i in range(len(columns) + 1)]
    pairs = np.triu_indices(len(names))
    cross_products = [
        F.col(names[left]) * F.col(names[right]) for left, right in zip(*pairs)
    ]
    # Spread the sums over several result rows, because Spark skips codegen for a single wide row.
    sum_exprs = [
        F.sum(
            F.coalesce(
                *(
                    F.when(F.col("row") == row, product)
                    for row, product in enumerate(chunk)
                )
            )
        )
        for chunk in batched(cross_products, _RESULT_ROWS)
    ]
    terms_df = rows.select(F.lit(1.0), *columns).toDF(*names)
    exploded_df = terms_df.withColumn(
        "row", F.explode(F.lit(list(range(_RESULT_ROWS))))
    )
    sums = sorted(exploded_df.groupBy("row").agg(*sum_exprs).collect())
    if not sums:
        raise NotEnoughDataError("There are no rows to train on.")
    totals = np.array(sums, float)[:, 1:].T.ravel()[: len(cross_products)]
    moments = np.empty((len(names), len(names)))
    moments[pairs] = moments.T[pairs] = totals / totals[0]
    means = moments[0, 1:]
    return int(totals[0]), means, moments[1:, 1:] - np.outer(means, means)


def _solve_coefficients(covariance: np.ndarray) -> np.ndarray:
    """Regress the last variable on the others, dropping only singular values within rounding error.

    The SVD uses a square root of the covariance matrix to keep low-variance directions accurate.
    """
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), _ROUNDING_TOLERANCE**2 / 100))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    covariance_sqrt = (
        np.sqrt(np.maximum(eigenvalues, 0))[:, None] * eigenvectors.T * stddevs
    )
    u, singular_values, vt = np.linalg.svd(covariance_sqrt[:, :-1], full_matrices=False)
    return vt.T @ (
        u.T
        @ covariance_sqrt[:, -1]
        / np.where(singular_values > _ROUNDING_TOLERANCE, singular_values, np.inf)
    )
