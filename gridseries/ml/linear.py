"""Linear regression on standardized features, with an unpenalized intercept.

Each solver takes the :class:`Moments` of the features followed by the label, so its cost does
not depend on the number of rows. Constant features get a weight of 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame

from gridseries.ml.arrays import ArrayAggregator, map_rows
from gridseries.ml.examples import (
    FEATURES_COL,
    FEATURES_AND_LABEL_EXPR,
    PREDICTION_COL,
    Examples,
)
from gridseries.ml.moments import Moments
from gridseries.session import LOG

# Eigenvalues below this fraction of the largest one are treated as rounding error.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts ``intercept + weights . ((features - center) * scale)``.

    ``extras`` holds additional solver outputs, such as a noise estimate.
    """

    center: list[float]
    scale: list[float]
    weights: list[float]
    intercept: float
    extras: dict[str, float] = field(default_factory=dict)

    @property
    def raw_weights(self) -> np.ndarray:
        """The weights on the original, unstandardized feature scale."""
        return np.multiply(self.weights, self.scale)

    @property
    def raw_intercept(self) -> float:
        """The intercept corresponding to :attr:`raw_weights`."""
        return self.intercept - float(self.raw_weights @ self.center)

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of a feature matrix."""
        return (matrix - np.asarray(self.center)) @ self.raw_weights + self.intercept

    def score(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        """Add the model's prediction to each row."""
        return df.withColumn(output_col, map_rows(FEATURES_COL, self.predict))

    def terms(self, feature_names: Sequence[str]) -> list[tuple[str, float]]:
        """Return ``(name, value)`` pairs for the weights, intercept and extras."""
        return [
            *zip(feature_names, self.weights),
            ("intercept", self.intercept),
            *self.extras.items(),
        ]


def predictions(models: Sequence[LinearModel]) -> Column:
    """Return an array column with one prediction per model."""
    return map_rows(
        FEATURES_COL,
        lambda matrix: np.column_stack([model.predict(matrix) for model in models]),
        many=True,
    )


def least_squares(moments: Moments) -> LinearModel:
    """Fit ordinary least squares, returning the minimum-norm solution if features are collinear."""
    gram, xty = _normal_equations(moments)
    basis = whitening_matrix(gram)
    return _build_model(moments, basis @ (basis.T @ xty))


def ridge(moments: Moments, penalty: float = 1.0) -> LinearModel:
    """Minimize the sum of squared errors plus ``penalty`` times the squared L2 norm of the weights."""
    gram, xty = _normal_equations(moments)
    return _build_model(
        moments, np.linalg.solve(gram + penalty * np.eye(len(xty)), xty)
    )


def elastic_net(
    moments: Moments,
    penalty: float = 1.0,
    l1_share: float = 0.5,
    max_sweeps: int = 10_000,
) -> LinearModel:
    """Minimize half the mean squared error plus a mix of the weights' L1 norm and half their squared L2 norm.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani 2010).
    """
    gram, residual_cov = (
        term / max(moments.count, 1) for term in _normal_equations(moments)
    )
    l1_reg = penalty * l1_share
    l2_reg = penalty * (1 - l1_share)
    weights = np.zeros(len(residual_cov))
    for _ in range(max_sweeps):
        max_step = 0.0
        for j in np.flatnonzero((weights != 0) | (np.abs(residual_cov) > l1_reg)):
            rho = residual_cov[j] + gram[j, j] * weights[j]
            step = (
                np.sign(rho) * max(abs(rho) - l1_reg, 0) / (gram[j, j] + l2_reg)
                - weights[j]
            )
            weights[j] += step
            residual_cov -= step * gram[j]
            max_step = max(max_step, abs(step))
        if max_step < 1e-9:
            break
    else:
        LOG.warning("the elastic net has not converged after %d sweeps", max_sweeps)
    return _build_model(moments, weights)


def lasso(moments: Moments, penalty: float = 1.0) -> LinearModel:
    """Minimize half the mean squared error plus ``penalty`` times the L1 norm of the weights."""
    return elastic_net(moments, penalty, l1_share=1.0)


def bayesian_ridge(
    moments: Moments, prior: float = 1e-6, max_iter: int = 300, tolerance: float = 1e-6
) -> LinearModel:
    """Fit ridge regression, estimating the penalty by evidence maximization (MacKay 1992).

    The model's ``extras`` hold the final ``noise_precision`` and ``weight_precision``.
    """
    gram, xty = _normal_equations(moments)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = np.maximum(eigenvalues, 0)
    xty = eigenvectors.T @ xty
    total_sum_squares = moments.scatter[-1, -1]
    noise_precision = 1 / max(moments.variance[-1], np.finfo(float).eps)
    weight_precision = 1.0
    weights = xty / (eigenvalues + weight_precision / noise_precision)
    prev_weights = None
    for _ in range(max_iter):
        effective_dof = np.sum(
            eigenvalues / (eigenvalues + weight_precision / noise_precision)
        )
        sse = max(total_sum_squares - weights @ (2 * xty - eigenvalues * weights), 0)
        weight_precision = (effective_dof + 2 * prior) / (weights @ weights + 2 * prior)
        noise_precision = (moments.count - effective_dof + 2 * prior) / (
            sse + 2 * prior
        )
        converged = (
            prev_weights is not None
            and np.abs(eigenvectors @ (weights - prev_weights)).sum() < tolerance
        )
        weights, prev_weights = (
            xty / (eigenvalues + weight_precision / noise_precision),
            weights,
        )
        if converged:
            break
    return _build_model(
        moments,
        eigenvectors @ weights,
        noise_precision=noise_precision,
        weight_precision=weight_precision,
    )


def huber(
    examples: Examples,
    epsilon: float = 1.35,
    penalty: float = 1e-4,
    max_iter: int = 100,
    tolerance: float = 1e-4,
) -> LinearModel:
    """Jointly fit Huber weights and a residual ``scale``, with linear loss beyond ``epsilon * scale``.

    Uses Owen's (2007) convex formulation, solved by iteratively reweighted least squares. Unlike
    the other solvers, it needs one pass over the data per iteration.
    """
    moments = examples.moments
    initial_model = ridge(moments, penalty)
    if not moments.count:
        return _build_model(moments, initial_model.weights, scale=1.0)
    min_scale = 1e-9
    coefs = np.append(initial_model.weights, initial_model.intercept)
    sse = moments.scatter[-1, -1] - coefs[:-1] @ _normal_equations(moments)[1]
    scale = max(np.sqrt(max(sse, 0) / moments.count) / 2, min_scale)
    penalty_matrix = np.diag(np.append(np.full(len(initial_model.weights), penalty), 0))
    best = (np.inf, coefs, scale)
    for _ in range(max_iter):
        sums = _huber_reduction(initial_model, coefs, scale, epsilon).collect(
            examples.rows, FEATURES_AND_LABEL_EXPR
        )[0]
        loss = sums[0]
        clipped_sse = sums[1]
        system = sums[2:].reshape(len(coefs) + 1, -1)[:-1]
        objective = loss + coefs @ penalty_matrix @ coefs
        improvement = best[0] - objective
        if improvement > 0:
            best = (objective, coefs, scale)
        if abs(improvement) < tolerance * objective:
            break
        coefs = np.linalg.lstsq(
            system[:, :-1] + scale * penalty_matrix, system[:, -1], rcond=RANK_TOLERANCE
        )[0]
        scale = max(np.sqrt(clipped_sse / moments.count), min_scale)
    else:
        LOG.warning("the Huber fit has not converged after %d passes", max_iter)
    _, coefs, scale = best
    return _build_model(moments, coefs[:-1], intercept=coefs[-1], scale=scale)


def whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return a matrix ``B`` of full column rank such that ``B B'`` is the pseudo-inverse of ``gram``."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0)
    return eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def leverage(moments: Moments) -> tuple[Column, int]:
    """Return each row's leverage (the least-squares hat matrix diagonal) and the rank of the design matrix."""
    basis = whitening_matrix(_normal_equations(moments)[0]) * moments.scale[:-1, None]
    center = moments.mean[:-1]
    inv_count = 1 / max(moments.count, 1)
    hat_diagonal = map_rows(
        FEATURES_COL,
        lambda matrix: inv_count + np.square((matrix - center) @ basis).sum(axis=1),
    )
    return hat_diagonal, basis.shape[1] + 1


def mean_abs_contributions(model: LinearModel, examples: Examples) -> np.ndarray:
    """Return each feature's mean absolute contribution to the model's predictions."""
    center = np.asarray(model.center)
    abs_dev_sums = ArrayAggregator(
        lambda matrix: np.abs(matrix - center).sum(axis=0)
    ).collect(examples.rows, FEATURES_COL)
    return (
        np.abs(model.raw_weights)
        * abs_dev_sums.get(0, 0)
        / max(examples.moments.count, 1)
    )


def _huber_reduction(
    initial_model: LinearModel, coefs: np.ndarray, scale: float, epsilon: float
) -> ArrayAggregator:
    """Build an aggregator that sums the loss, the squared clipped residuals and the weighted normal equations."""

    def summarize(matrix: np.ndarray) -> np.ndarray:
        standardized = (matrix[:, :-1] - initial_model.center) * initial_model.scale
        system = np.column_stack([standardized, np.ones(len(matrix)), matrix[:, -1]])
        abs_residuals = np.abs(system @ np.append(-coefs, 1)) / scale
        clipped = np.minimum(abs_residuals, epsilon)
        system *= np.sqrt(epsilon / np.maximum(abs_residuals, epsilon))[:, None]
        loss = scale * np.sum(1 + clipped * (2 * abs_residuals - clipped))
        return np.concatenate(
            [[loss, scale**2 * (clipped @ clipped)], (system.T @ system).ravel()]
        )

    return ArrayAggregator(summarize)


def _normal_equations(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    scale = moments.scale[:-1]
    return (
        moments.scatter[:-1, :-1] * np.outer(scale, scale),
        moments.scatter[:-1, -1] * scale,
    )


def _build_model(
    moments: Moments,
    weights: Sequence[float],
    intercept: float | None = None,
    **extras: float,
) -> LinearModel:
    scale = moments.scale[:-1]
    return LinearModel(
        center=moments.mean[:-1].tolist(),
        scale=scale.tolist(),
        weights=np.where(scale > 0, weights, 0.0).tolist(),
        intercept=float(moments.mean[-1] if intercept is None else intercept),
        extras={name: float(value) for name, value in extras.items()},
    )
