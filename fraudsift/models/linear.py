"""Regularised linear classifiers on unscaled features.

The penalties apply to the weights of the raw features. The solvers work on z-scores, where the
problems are well conditioned, so each feature's penalty is divided by its variance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fraudsift.models.base import Classifier, NonIterativeClassifier
from fraudsift.models.formulas import LinearModel
from fraudsift.models.moments import Moments
from fraudsift.models.newton import (
    Expansion,
    log_loss,
    loss_sums,
    loss_sums_at,
    minimise,
    squared_hinge,
)
from fraudsift.models.training import TrainingBlock, TrainingSet

# Absolute tolerance: with separable classes the objective tends to 0, so a relative one is never met.
MIN_IMPROVEMENT = 1e-15


def signed_z_scores(block: TrainingBlock, moments: Moments) -> np.ndarray:
    """Standardise the features, append an intercept column and multiply by each label's sign."""
    sign = block.sign[:, None]
    return np.hstack([moments.standardise(block.x) * sign, sign])


def _unit_penalties(moments: Sequence[Moments]) -> np.ndarray:
    """Return z-score weight penalties equivalent to 1 on raw weights, with 0 for the intercept."""
    return np.array(
        [np.append(subset_moments.inverse_std**2, 0.0) for subset_moments in moments]
    )


@dataclass(eq=False, kw_only=True)
class LinearSVC(Classifier):
    """Minimises ``|w|^2 / 2 + c * sum(max(0, 1 - y * margin)^2)``."""

    c: float = 1.0
    tolerance: float = 1e-6

    def fit_subsets(self, training_set: TrainingSet) -> list[LinearModel]:
        moments = [
            Moments.pooled(class_moments)
            for class_moments in training_set.class_moments()
        ]
        penalty = _unit_penalties(moments) / self.c

        def evaluate_objective(coefficients: np.ndarray) -> Expansion:
            def compute_loss_sums(subset: int, block: TrainingBlock) -> np.ndarray:
                signed_z = signed_z_scores(block, moments[subset])
                return loss_sums(signed_z, coefficients[subset], squared_hinge)

            sums = training_set.sum_blocks(
                compute_loss_sums, (coefficients.shape[-1] + 1,) * 2
            )
            return Expansion.of(sums, coefficients, penalty)

        solutions = minimise(
            evaluate_objective, np.zeros_like(penalty), self.tolerance, MIN_IMPROVEMENT
        )
        return [
            LinearModel.on_z_scores(training_set.features, *args)
            for args in zip(moments, solutions)
        ]


@dataclass(eq=False, kw_only=True)
class LogisticRegressionCV(Classifier):
    """Minimises ``|w|^2 / 2 + c * sum(log loss)``, selecting ``c`` by stratified cross-validation.

    The per-fold fits and full-data fits of all candidates share the same passes over the data. The
    most accurate candidate is selected, with ties going to the smallest. Models add it as column
    ``c``.
    """

    candidates: tuple[float, ...] = tuple(np.logspace(-4, 4, 10).tolist())
    n_folds: int = 3
    tolerance: float = 1e-9

    def fit_subsets(self, training_set: TrainingSet) -> list[LinearModel]:
        moments = [
            Moments.pooled(class_moments)
            for class_moments in training_set.class_moments()
        ]
        candidates = np.sort(self.candidates)
        n_folds = self.n_folds

        # Axes: subset, held-out fold (the last index trains on all rows), candidate, coefficient.
        penalty = _unit_penalties(moments)[:, None, None, :] / candidates[:, None]
        penalty = np.repeat(penalty, n_folds + 1, axis=1)

        def evaluate_objective(coefficients: np.ndarray) -> Expansion:
            def compute_loss_sums(subset: int, block: TrainingBlock) -> np.ndarray:
                signed_z = signed_z_scores(block, moments[subset])
                fold_ids = _assign_stratified_folds(block, n_folds)
                train_splits = (
                    signed_z[fold_ids != fold] for fold in range(n_folds + 1)
                )
                return np.array(
                    [
                        loss_sums_at(*args, log_loss)
                        for args in zip(train_splits, coefficients[subset])
                    ]
                )

            size = coefficients.shape[-1] + 1
            sums = training_set.sum_blocks(
                compute_loss_sums, (*coefficients.shape[1:3], size, size)
            )
            return Expansion.of(sums, coefficients, penalty)

        solutions = minimise(
            evaluate_objective, np.zeros_like(penalty), self.tolerance, MIN_IMPROVEMENT
        )
        best_indices = (
            _fold_accuracies(training_set, moments, solutions[:, :-1])
            .round(12)
            .argmax(axis=1)
        )
        return [
            LinearModel.on_z_scores(
                training_set.features,
                moments[s],
                solutions[s, -1, best],
                c=float(candidates[best]),
            )
            for s, best in enumerate(best_indices)
        ]


def _assign_stratified_folds(block: TrainingBlock, n_folds: int) -> np.ndarray:
    """Assign rows to folds round-robin, class by class. A block's rows are already shuffled."""
    fold_ids = np.empty(len(block.y), dtype=np.int64)
    first_fold = int(block.row_id[0]) % n_folds
    fold_ids[np.argsort(block.y, kind="stable")] = (
        first_fold + np.arange(len(fold_ids))
    ) % n_folds
    return fold_ids


def _fold_accuracies(
    training_set: TrainingSet, moments: Sequence[Moments], solutions: np.ndarray
) -> np.ndarray:
    """Return the mean accuracy on the held-out folds for each subset and candidate."""
    n_folds, n_candidates = solutions.shape[1:3]

    def count_correct_and_total(subset: int, block: TrainingBlock) -> np.ndarray:
        signed_z = signed_z_scores(block, moments[subset])
        fold_ids = _assign_stratified_folds(block, n_folds)
        counts = np.zeros((2, n_folds, n_candidates))
        for fold in range(n_folds):
            is_held_out = fold_ids == fold
            margins = signed_z[is_held_out] @ solutions[subset, fold].T
            is_correct = (margins > 0) | (
                (margins == 0) & (block.y[is_held_out, None] == 0)
            )
            counts[0, fold], counts[1, fold] = is_correct.sum(axis=0), is_held_out.sum()
        return counts

    n_correct, n_rows = training_set.sum_blocks(
        count_correct_and_total, (2, n_folds, n_candidates)
    ).swapaxes(0, 1)
    return (n_correct / np.maximum(n_rows, 1)).mean(axis=1)


@dataclass(eq=False, kw_only=True)
class RidgeClassifierCV(NonIterativeClassifier):
    """Ridge regression on labels -1 and 1, selecting the penalty by leave-one-out error.

    Every candidate is fitted from the covariances, and a single pass computes the exact
    leave-one-out errors from each row's leverage. The smallest candidate whose error is within
    ``tie_factor`` of the minimum is selected. Models add it as column ``alpha``.
    """

    candidates: tuple[float, ...] = (0.1, 1.0, 10.0)
    tie_factor: float = 1.000001

    def fit_subsets(self, training_set: TrainingSet) -> list[LinearModel]:
        alphas = sorted(self.candidates)
        subset_class_moments = training_set.moments_by_label(covariances=True)
        moments = training_set.moments
        fits = [
            [_fit_ridge(class_moments, alpha) for alpha in alphas]
            for class_moments in subset_class_moments
        ]

        def compute_loo_errors(subset: int, block: TrainingBlock) -> np.ndarray:
            z = moments[subset].standardise(block.x)
            errors = []
            for coefficients, inverse_scatter in fits[subset]:
                residual = block.sign - z @ coefficients[:-1] - coefficients[-1]
                leverage = 1 / moments[subset].n + ((z @ inverse_scatter) * z).sum(
                    axis=1
                )
                errors.append(((residual / np.maximum(1 - leverage, 1e-15)) ** 2).sum())
            return np.array(errors)

        errors = training_set.sum_blocks(
            compute_loo_errors, (len(alphas),), packed=False
        )
        best_indices = (
            errors <= self.tie_factor * errors.min(axis=1, keepdims=True)
        ).argmax(axis=1)
        return [
            LinearModel.on_z_scores(
                training_set.features, moments[s], fits[s][i][0], alpha=alphas[i]
            )
            for s, i in enumerate(best_indices)
        ]


def _fit_ridge(
    class_moments: dict[int, Moments], alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ridge coefficients on z-scores and the inverse of the penalised scatter matrix."""
    pooled = Moments.pooled(list(class_moments.values()))
    inverse_std = pooled.inverse_std
    scatter = pooled.n * pooled.covariance * np.outer(inverse_std, inverse_std)
    inverse_scatter = np.linalg.pinv(
        scatter + np.diag(alpha * inverse_std**2), hermitian=True
    )
    signed_counts = np.array(
        [(2 * label - 1) * moments.n for label, moments in class_moments.items()]
    )
    class_means = np.array(
        [pooled.standardise(moments.mean) for moments in class_moments.values()]
    )
    weights = inverse_scatter @ (signed_counts @ class_means)
    return np.append(weights, signed_counts.sum() / pooled.n), inverse_scatter
