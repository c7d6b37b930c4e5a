"""Linear and quadratic discriminant analysis, fitted from each class's covariance matrix.

Features differ in scale by many orders of magnitude, so matrices are inverted in standardised
units. This also makes the results invariant to feature scaling.
"""

import math
from dataclasses import dataclass

import numpy as np

from fraudsift.models.base import NonIterativeClassifier
from fraudsift.models.formulas import LinearModel, QuadraticModel
from fraudsift.models.moments import Moments
from fraudsift.models.training import TrainingSet

# Standardised covariance eigenvalues are clipped to this minimum so singular matrices can be inverted.
MIN_EIGENVALUE = 1e-12


@dataclass(eq=False, kw_only=True)
class LinearDiscriminant(NonIterativeClassifier):
    """Linear discriminant analysis: Gaussian classes with a shared covariance matrix."""

    def fit_subsets(self, training_set: TrainingSet) -> list[LinearModel]:
        models = []
        for legit, fraud in training_set.class_moments(covariances=True, min_rows=2):
            pooled = Moments.pooled([legit, fraud])
            scatter = legit.n * legit.covariance + fraud.n * fraud.covariance
            precision, _ = _invert_covariance(scatter / (pooled.n - 2), pooled)
            models.append(
                LinearModel(
                    training_set.features,
                    centre=(legit.mean + fraud.mean) / 2,
                    weights=precision @ (fraud.mean - legit.mean),
                    intercept=math.log(fraud.n / legit.n),
                    output="log_odds",
                )
            )
        return models


@dataclass(eq=False, kw_only=True)
class QuadraticDiscriminant(NonIterativeClassifier):
    """Quadratic discriminant analysis: Gaussian classes, each with its own covariance matrix."""

    def fit_subsets(self, training_set: TrainingSet) -> list[QuadraticModel]:
        models = []
        for class_moments in training_set.class_moments(covariances=True, min_rows=2):
            pooled = Moments.pooled(class_moments)
            legit, fraud = (
                _log_joint_coefficients(moments, pooled) for moments in class_moments
            )
            differences = (
                fraud_coef - legit_coef for legit_coef, fraud_coef in zip(legit, fraud)
            )
            models.append(
                QuadraticModel(training_set.features, pooled.mean, *differences)
            )
        return models


def _log_joint_coefficients(
    moments: Moments, pooled: Moments
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the quadratic, linear and constant coefficients of a class's log joint density.

    The coefficients apply to features centred on the pooled mean.
    """
    precision, log_det = _invert_covariance(
        moments.covariance * moments.n / (moments.n - 1), pooled
    )
    offset = moments.mean - pooled.mean
    constant = math.log(moments.n) - (log_det + offset @ precision @ offset) / 2
    return -precision / 2, precision @ offset, float(constant)


def _invert_covariance(
    covariance: np.ndarray, pooled: Moments
) -> tuple[np.ndarray, float]:
    """Return the inverse, and the log determinant up to a term that depends only on ``pooled``."""
    scale = np.outer(pooled.inverse_std, pooled.inverse_std)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance * scale)
    eigenvalues = np.maximum(eigenvalues, MIN_EIGENVALUE)
    return (eigenvectors / eigenvalues) @ eigenvectors.T * scale, float(
        np.log(eigenvalues).sum()
    )
