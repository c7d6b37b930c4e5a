"""Models that are a formula in the features, and so are scored by generated JVM code."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from fraudsift.functions.sql import number
from fraudsift.models.base import FittedModel, with_prediction
from fraudsift.models.moments import Moments


def centre_features(features: Sequence[str], centre: np.ndarray) -> list[str]:
    """Each feature minus its central value, which keeps huge features from swamping a sum."""
    return [
        f"({name} - {number(value)})"
        for name, value in zip(features, centre, strict=True)
    ]


def dot_product(terms: Sequence[str], weights: np.ndarray) -> str:
    """The weighted sum of the terms."""
    products = (
        f"{term} * {number(weight)}"
        for term, weight in zip(terms, weights, strict=True)
    )
    return f"({' + '.join(products)})"


@dataclass(eq=False)
class LinearModel(FittedModel):
    """Adds ``weights . (x - centre) + intercept`` as ``output``, after any ``tuned`` settings."""

    centre: np.ndarray
    weights: np.ndarray
    intercept: float
    output: str = "margin"
    tuned: dict[str, float] = field(default_factory=dict)

    @classmethod
    def on_z_scores(
        cls,
        features: Sequence[str],
        moments: Moments,
        coefficients: np.ndarray,
        **tuned: float,
    ) -> "LinearModel":
        """The model with these weights on standardised features; the last one is the intercept."""
        weights = coefficients[:-1] * moments.inverse_std
        return cls(
            features, moments.mean, weights, float(coefficients[-1]), tuned=tuned
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        offsets = centre_features(self.features, self.centre)
        value = f"{dot_product(offsets, self.weights)} + {number(self.intercept)}"
        settings = (
            f"{number(setting)} AS {name}" for name, setting in self.tuned.items()
        )
        scored = dataset.selectExpr("*", *settings, f"{value} AS {self.output}")
        return with_prediction(scored, self.output)


@dataclass(eq=False)
class QuadraticModel(FittedModel):
    """Adds ``log_odds = d' curvature d + weights . d + intercept``, where ``d = x - centre``."""

    centre: np.ndarray
    curvature: np.ndarray
    weights: np.ndarray
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        offsets = centre_features(self.features, self.centre)
        upper = np.triu(self.curvature) + np.tril(self.curvature, -1).T
        terms = (
            f"{offset} * ({dot_product(offsets[i:], upper[i, i:])} + {number(self.weights[i])})"
            for i, offset in enumerate(offsets)
        )
        log_odds = f"{' + '.join(terms)} + {number(self.intercept)}"
        return with_prediction(
            dataset.selectExpr("*", f"{log_odds} AS log_odds"), "log_odds"
        )
