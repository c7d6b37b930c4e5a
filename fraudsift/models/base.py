"""Base classes for estimators and fitted models."""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame

from fraudsift.models.stages import FieldParams, PersistableStage
from fraudsift.models.training import TrainingSet
from fraudsift.schema import FEATURES, LABEL


@dataclass(eq=False)
class FittedModel(Model, PersistableStage):
    """A model whose ``transform`` adds columns to a DataFrame with its numeric ``features``."""

    features: tuple[str, ...]

    def __post_init__(self) -> None:
        super().__init__()
        self.features = tuple(self.features)

    def prediction_column(self) -> Column | None:
        """Return the prediction column if the model scores in Python, otherwise ``None``.

        Exposing the column lets several models share one Python worker.
        """
        return None


@dataclass(eq=False, kw_only=True)
class Learner(FieldParams, Estimator, PersistableStage):
    """An estimator for rows with a unique bigint id and finite numeric features."""

    id_col: str = "txn_id"
    features: tuple[str, ...] = FEATURES
    seed: int = 0

    def __post_init__(self) -> None:
        super().__init__()


@dataclass(eq=False, kw_only=True)
class Classifier(Learner):
    """An estimator for a binary 0/1 label, whose models add at least a 0/1 ``prediction``."""

    label: str = LABEL

    def _fit(self, dataset: DataFrame) -> FittedModel:
        with TrainingSet(
            dataset, self.id_col, self.features, self.label
        ) as training_set:
            return self.fit_subsets(training_set)[0]

    @abstractmethod
    def fit_subsets(self, training_set: TrainingSet) -> list[FittedModel]:
        """Fit one model per subset, using the columns that the training set was built from."""

    def prepare(self, training_set: TrainingSet) -> object:
        """Precompute the training set's shared results that this classifier needs."""
        return training_set.moments, training_set.shuffled

    def fit_prepared(self, training_set: TrainingSet) -> list[FittedModel]:
        """Run the rest of :meth:`fit_subsets` after :meth:`prepare`: the passes over packed rows."""
        return self.fit_subsets(training_set)


class NonIterativeClassifier(Classifier):
    """A classifier that makes no passes over packed rows, so it is fitted in :meth:`prepare`."""

    def prepare(self, training_set: TrainingSet) -> list[FittedModel]:
        return training_set.shared.once(
            repr(self), lambda: self.fit_subsets(training_set)
        )

    def fit_prepared(self, training_set: TrainingSet) -> list[FittedModel]:
        return self.prepare(training_set)


def with_prediction(df: DataFrame, score_col: str, threshold: float = 0) -> DataFrame:
    """Add ``prediction``, which is 1 where ``score_col`` exceeds the threshold."""
    return df.selectExpr("*", f"int({score_col} > {threshold}) AS prediction")
