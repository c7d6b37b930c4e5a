"""Tree classifiers that average the leaf fraud rates of fully grown Gini trees."""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from fraudsift.models.base import Classifier, FittedModel, with_prediction
from fraudsift.models.training import TrainingSet
from fraudsift.models.trees.crown import TreeConfig
from fraudsift.models.trees.cuts import LEAF
from fraudsift.models.trees.growing import TOP_TREE_PART, grow_forests
from fraudsift.models.trees.scoring import ForestScorer

# Tree count for forests that are saved and deployed, rather than only used for model comparison.
LARGE_FOREST_TREES = 100

# Node IDs double at every level and must remain exactly representable as doubles.
DEPTH_LIMIT = 50


@dataclass(eq=False)
class ForestModel(FittedModel):
    """Fitted forest that adds ``score``, the row's leaf fraud rate averaged over all trees."""

    nodes: DataFrame
    tree_sizes: list[int]

    @cached_property
    def _scorer(self) -> ForestScorer:
        fraud_rates_df = self.nodes.selectExpr("*", "n_fraud / n_rows AS value")
        return ForestScorer(fraud_rates_df, self.features, self.tree_sizes)

    def prediction_column(self) -> Column | None:
        return (
            (self._scorer.mean > 0.5).cast("int")
            if self._scorer.fits_broadcast
            else None
        )

    def pruned(self, n_trees: int, max_depth: int) -> "ForestModel":
        """Return the first ``n_trees`` trees, with nodes at ``max_depth`` converted to leaves."""
        at_max_depth = col("node") >= 2**max_depth
        leaf_overrides = {
            "part": expr(f"IF(part = {TOP_TREE_PART}, node, part)"),
            "feature": LEAF,
            "threshold": math.nan,
        }
        nodes = self.nodes.filter(
            f"tree < {n_trees} AND node < {2 ** (max_depth + 1)}"
        ).withColumns(
            {
                name: when(at_max_depth, value).otherwise(col(name))
                for name, value in leaf_overrides.items()
            }
        )
        tree_sizes = [
            size for _, size in sorted(nodes.groupBy("tree").count().collect())
        ]
        return ForestModel(self.features, nodes, tree_sizes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_prediction(
            self._scorer.with_mean(dataset, "score"), "score", threshold=0.5
        )


@dataclass(eq=False, kw_only=True)
class RandomForest(Classifier):
    """Bootstrapped trees that choose each node's best split from a random subset of features.

    Each node considers ``sqrt(n_features)`` features, or all of them if ``all_features`` is set.
    """

    n_trees: int = 10
    bootstrap: bool = True
    all_features: bool = False
    random_cuts: bool = False
    max_depth: int = 30

    def fit_subsets(self, training: TrainingSet) -> list[ForestModel]:
        if self.max_depth > DEPTH_LIMIT:
            raise ValueError(f"max_depth must not exceed {DEPTH_LIMIT}")
        n_features = len(training.features)
        n_candidates = n_features if self.all_features else math.isqrt(n_features)
        config = TreeConfig(
            self.n_trees,
            n_candidates,
            self.bootstrap,
            self.random_cuts,
            self.max_depth,
            self.seed,
        )
        nodes = grow_forests(training, config)
        tree_sizes = dict(nodes.groupBy("tree").count().collect())

        models = []
        for first_tree in range(0, training.n_subsets * self.n_trees, self.n_trees):
            tree_ids = range(first_tree, first_tree + self.n_trees)
            subset_nodes = nodes.filter(
                f"tree BETWEEN {first_tree} AND {tree_ids[-1]}"
            ).selectExpr(f"tree - {first_tree} AS tree", "* EXCEPT (tree)")
            models.append(
                ForestModel(
                    training.features,
                    subset_nodes,
                    [tree_sizes[tree] for tree in tree_ids],
                )
            )
        return models


@dataclass(eq=False, kw_only=True)
class NestedForest(RandomForest):
    """A random forest pruned from a larger one, given as ``outer = (n_trees, max_depth)``.

    A node's split does not depend on the number of trees or the depth limit. This forest is
    therefore identical to the top levels of the ``outer`` forest's first trees, which are trained
    only once per training set. Each forest's fit time includes the full shared training time.
    """

    outer: tuple[int, int]

    def prepare(self, training: TrainingSet) -> list[ForestModel]:
        n_trees, max_depth = map(max, self.outer, (self.n_trees, self.max_depth))
        outer_forest = replace(self, n_trees=n_trees, max_depth=max_depth)
        return training.shared.once(
            repr(outer_forest), lambda: RandomForest.fit_subsets(outer_forest, training)
        )

    def fit_subsets(self, training: TrainingSet) -> list[ForestModel]:
        return [
            model.pruned(self.n_trees, self.max_depth)
            for model in self.prepare(training)
        ]


@dataclass(eq=False, kw_only=True)
class BaggedTrees(RandomForest):
    """Bootstrapped trees that choose each node's best split from all features."""

    all_features: bool = True


@dataclass(eq=False, kw_only=True)
class DecisionTree(BaggedTrees):
    """A single tree trained on all rows, choosing each node's best split from all features."""

    n_trees: int = 1
    bootstrap: bool = False


@dataclass(eq=False, kw_only=True)
class ExtraTrees(RandomForest):
    """Trees trained on all rows, using the best of a few random splits (Geurts et al., 2006)."""

    bootstrap: bool = False
    random_cuts: bool = True


@dataclass(eq=False, kw_only=True)
class ExtraTree(ExtraTrees):
    """A single tree with random splits."""

    n_trees: int = 1
