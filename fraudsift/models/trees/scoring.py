"""Distributed scoring for forests of any size."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from fraudsift.functions.arrow import apply_matrix_udf
from fraudsift.functions.sql import all_of, is_finite, aliased_columns
from fraudsift.models.trees.blocks import (
    pack_row_blocks,
    serialize_tree_chunks,
    with_leaf_sum,
)
from fraudsift.models.trees.growing import TOP_TREE_PART
from fraudsift.models.trees.routing import (
    to_column_major,
    predict_leaf_values,
    link_trees,
)
from fraudsift.operators.skew import salted_cogroup
from fraudsift.runtime import checkpoint

# A linked node takes 32 bytes, so a broadcast stays below 16 MB. Every Python worker holds its own
# copy, or one copy per split during cross-validation.
MAX_BROADCAST_NODES = 500_000

# Trees larger than this multiple of the broadcast limit are partitioned into subtrees for scoring.
MAX_WHOLE_TREE_BROADCASTS = 4

# A subtree is replicated once per slice of rows, so slices should be about as large as subtrees.
SLICE_ROWS = 250_000


class ForestScorer:
    """Scores each row with the ``value`` of its leaf, averaged over all trees.

    A forest within the broadcast limit is loaded once and applied in a map step, which also works
    for streaming. A larger forest stays in a DataFrame, and the rows are packed into blocks that
    are scored against a few trees at a time. If a single tree is too large even for that, each row
    is shuffled to the one subtree it reaches.
    """

    def __init__(
        self, nodes: DataFrame, features: Sequence[str], tree_sizes: Sequence[int]
    ):
        self._nodes = nodes.selectExpr(
            "tree", "part", "node", "feature", "threshold", "value"
        )
        self._features = tuple(features)
        self._tree_sizes = tree_sizes

    @property
    def fits_broadcast(self) -> bool:
        """Whether the forest is small enough to broadcast, as :attr:`mean` requires."""
        return sum(self._tree_sizes) <= MAX_BROADCAST_NODES

    @cached_property
    def mean(self) -> Column:
        """The mean leaf value, or null where a feature is not finite."""
        return self._leaf_sum(self._nodes) / len(self._tree_sizes)

    def with_mean(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the mean leaf value as column ``name``."""
        if self.fits_broadcast:
            return rows.withColumn(name, self.mean)
        rows = rows.drop(name)
        features = self._features
        n_trees = len(self._tree_sizes)
        sum_columns = []
        if self._whole_trees:
            sum_columns.append("sum_of_whole_trees")
            blocks_df = checkpoint(pack_row_blocks(rows, features))
            rows = with_leaf_sum(
                blocks_df, rows.schema, self._pieces, len(features), sum_columns[-1]
            )
        if partitioned_trees := [
            tree for tree in range(n_trees) if tree not in self._whole_trees
        ]:
            sum_columns.append("sum_of_divided_trees")
            rows = self._with_subtree_sum(rows, partitioned_trees, sum_columns[-1])
        mean_expr = f"IF({all_of(map(is_finite, features))}, ({' + '.join(sum_columns)}) / {n_trees}, NULL)"
        return rows.withColumn(name, expr(mean_expr)).drop(*sum_columns)

    @cached_property
    def _whole_trees(self) -> dict[int, int]:
        """Node counts by tree ID, for the trees small enough to score without partitioning."""
        max_nodes = MAX_WHOLE_TREE_BROADCASTS * MAX_BROADCAST_NODES
        return {
            tree: size
            for tree, size in enumerate(self._tree_sizes)
            if size <= max_nodes
        }

    @cached_property
    def _pieces(self) -> DataFrame:
        return serialize_tree_chunks(self._nodes, self._whole_trees)

    def _with_subtree_sum(
        self, rows: DataFrame, trees: Sequence[int], name: str
    ) -> DataFrame:
        """Add the sum of leaf values over ``trees``, routing each row to one subtree per tree."""
        features = self._features

        def score_group(group_rows: pa.Table, group_nodes: pa.Table) -> pa.Table:
            columns = np.array(
                [group_rows[feature].to_numpy() for feature in features], float
            )
            total = sum(
                predict_leaf_values(tree, columns)
                for tree in link_trees(group_nodes.to_pandas()).values()
            )
            return pa.table({"row_no": group_rows["row_no"], "total": total})

        subtrees_df = self._nodes.where(col("tree").isin(trees)).where(
            f"part != {TOP_TREE_PART}"
        )
        keyed_nodes_df = subtrees_df.selectExpr(
            "* EXCEPT (part)", "xxhash64(int(tree), part) AS piece"
        )
        subtree_keys = array(*map(self._subtree_reached, trees))

        indexed_df = checkpoint(
            rows.withColumn("row_no", monotonically_increasing_id())
        )
        valid_df = indexed_df.where(all_of(map(is_finite, features)))
        routed_df = valid_df.select("row_no", *features, subtree_keys.alias("route"))
        keyed_rows_df = routed_df.selectExpr(
            "row_no", *features, "explode(route) AS piece"
        )
        schema = "row_no bigint, total double"
        partial_sums_df = salted_cogroup(
            keyed_rows_df, keyed_nodes_df, "piece", score_group, schema, SLICE_ROWS
        )

        # Sum in sorted order so that identical rows get bit-identical scores.
        sum_expr = "aggregate(sort_array(collect_list(total)), 0D, (a, b) -> a + b)"
        sums_df = partial_sums_df.groupBy("row_no").agg(
            *aliased_columns(**{name: sum_expr})
        )
        return indexed_df.join(sums_df, "row_no", "left").drop("row_no")

    def _subtree_reached(self, tree: int) -> Column:
        top_nodes = self._nodes.where(
            f"tree = {tree} AND part IN ({TOP_TREE_PART}, node)"
        )
        subtree_root = self._leaf_sum(top_nodes.withColumn("value", col("node"))).cast(
            "bigint"
        )
        return xxhash64(lit(tree), subtree_root)

    def _leaf_sum(self, nodes: DataFrame) -> Column:
        linked_trees = list(
            link_trees(nodes.drop("part").toArrow().to_pandas()).values()
        )
        broadcast_trees = nodes.sparkSession.sparkContext.broadcast(linked_trees)

        def sum_leaf_values(x: np.ndarray) -> np.ndarray:
            columns = to_column_major(x)
            return sum(
                predict_leaf_values(tree, columns) for tree in broadcast_trees.value
            )

        return apply_matrix_udf(sum_leaf_values, self._features)
