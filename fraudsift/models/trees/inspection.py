"""Model inspection queries over a fitted forest's node table."""

from pyspark.sql import DataFrame

from fraudsift.functions.sql import array, aliased_columns, ratio_or_zero
from fraudsift.models.trees.cuts import LEAF
from fraudsift.models.trees.forests import ForestModel
from fraudsift.models.trees.growing import NODE_DEPTH
from fraudsift.runtime import union_all

# T for the root, followed by L or R for each branch taken to reach the node.
_NODE_PATH = "concat('T', translate(substr(bin(node), 2), '01', 'LR'))"
_GINI = "2 * (n_fraud / n_rows) * (1 - n_fraud / n_rows)"
_PREDICTION = "int(2 * n_fraud > n_rows)"


def describe_nodes(model: ForestModel) -> DataFrame:
    """Return one row per node with its path, split, counts, impurity and prediction."""
    return model.nodes.select(
        *aliased_columns(
            tree_no="tree",
            node_path=_NODE_PATH,
            feature=_feature_name(model),
            threshold=f"IF(feature = {LEAF}, NULL, threshold)",
            n_rows="n_rows",
            n_fraud="n_fraud",
            gini=_GINI,
            prediction=_PREDICTION,
        )
    )


def tree_stats(model: ForestModel) -> DataFrame:
    """Return each tree's size and depth, plus the forest-wide means truncated to integers."""
    per_tree_df = model.nodes.groupBy(*aliased_columns(tree_no="tree")).agg(
        *aliased_columns(
            n_nodes="count(*)",
            n_leaves=f"count_if(feature = {LEAF})",
            tree_depth=f"max({NODE_DEPTH})",
        )
    )
    n_trees = len(model.tree_sizes)
    return per_tree_df.selectExpr(
        "*",
        f"sum(n_nodes) OVER () DIV {n_trees} AS mean_nodes",
        f"int(sum(tree_depth) OVER () DIV {n_trees}) AS mean_depth",
    )


def extract_leaf_rules(model: ForestModel) -> DataFrame:
    """Return one row per leaf, with a SQL predicate matching exactly the rows that reach it.

    If a path splits on a feature more than once, only the tightest bound on each side is kept.
    """
    path_steps = f"explode(transform(sequence(0, {NODE_DEPTH}), up -> shiftright(node, up))) AS step"
    leaf_columns = ["tree", "node", "n_rows", "n_fraud"]
    paths_df = model.nodes.filter(f"feature = {LEAF}").selectExpr(
        *leaf_columns, path_steps
    )
    bounds_df = (
        paths_df.selectExpr("*", "step DIV 2 AS parent", "step % 2 = 0 AS is_left")
        .join(_cuts(model), ["tree", "parent"], "left")
        .groupBy(*leaf_columns, "feature", "is_left")
        .agg(*aliased_columns(bound="IF(is_left, min(threshold), max(threshold))"))
    )
    condition = f"{_feature_name(model)} || IF(is_left, ' <= ', ' > ') || bound"
    sorted_conditions = (
        f"sort_array(collect_list(struct(feature, is_left, {condition} AS text))).text"
    )
    rules_df = bounds_df.groupBy(*leaf_columns).agg(
        *aliased_columns(
            rule=f"coalesce(nullif(array_join({sorted_conditions}, ' AND '), ''), 'true')"
        )
    )
    return rules_df.select(
        *aliased_columns(tree_no="tree", node_path=_NODE_PATH),
        "rule",
        "n_rows",
        "n_fraud",
        *aliased_columns(prediction=_PREDICTION),
    )


def feature_importance(model: ForestModel) -> DataFrame:
    """Return each feature's split count and its share of the total Gini impurity decrease."""
    weighted_impurity = f"n_rows * {_GINI}"
    parents_df = model.nodes.filter(f"feature != {LEAF}").selectExpr(
        "feature", "1 AS n_cuts", f"{weighted_impurity} AS removed"
    )
    children_df = (
        model.nodes.selectExpr(
            "tree", "node DIV 2 AS parent", f"-{weighted_impurity} AS removed"
        )
        .join(_cuts(model), ["tree", "parent"])
        .selectExpr("feature", "0 AS n_cuts", "removed")
    )
    aggregations = aliased_columns(n_cuts="sum(n_cuts)", removed="sum(removed)")
    all_features_df = model.nodes.sparkSession.range(
        len(model.features), numPartitions=1
    ).selectExpr("int(id) AS feature", "0 AS n_cuts", "0D AS removed")
    per_feature_df = (
        union_all([parents_df, children_df, all_features_df])
        .groupBy("feature")
        .agg(*aggregations)
    )
    return per_feature_df.selectExpr(
        f"{_feature_name(model)} AS feature",
        "n_cuts",
        f"{ratio_or_zero('removed', 'sum(removed) OVER ()')} AS importance",
    )


def _cuts(model: ForestModel) -> DataFrame:
    internal_nodes = model.nodes.filter(f"feature != {LEAF}")
    return internal_nodes.selectExpr("tree", "node AS parent", "feature", "threshold")


def _feature_name(model: ForestModel) -> str:
    names = array(f"'{name}'" for name in model.features)
    return f"get({names}, feature)"
