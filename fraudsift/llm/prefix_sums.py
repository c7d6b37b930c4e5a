"""Exact global prefix sums, computed from the totals of range partitions."""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    lit,
    rand,
    row_number,
    sort_array,
    struct,
    when,
)

from fraudsift.llm.batches import spare_name
from fraudsift.runtime import checkpoint_as_parquet, create_local_df

MAX_PARTITIONS = 100_000
SAMPLES_PER_PARTITION = 40


class PrefixSums:
    """Running totals of a non-negative ``weight`` column, ordered by ``keys`` and then by weight.

    Rows are range-partitioned so that each partition has a total weight of about
    ``partition_weight``. A boundary can fall between any two rows that differ in a key or in
    weight, so a skewed value of the first key is spread over many tasks. Only one boundary and one
    total per partition are broadcast, and there are at most ``MAX_PARTITIONS`` partitions. The
    boundaries affect load balancing but never the result. Keys must be numbers or short strings,
    and nulls sort first.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], weight: str, partition_weight: int
    ):
        spark = rows.sparkSession
        self._order = list(dict.fromkeys([*keys, weight]))
        self._weight = weight
        self.weights = checkpoint_as_parquet(rows.select(self._order))
        self.total = self.weights.agg(F.sum(weight)).first()[0] or 0

        target_partitions = max(
            spark.sparkContext.defaultParallelism, self.total // partition_weight
        )
        boundaries = self._balanced_cuts(min(target_partitions, MAX_PARTITIONS))
        boundary_table = pa.table(
            {"cuts": pa.ListArray.from_arrays([0, len(boundaries)], boundaries)}
        )
        self._cuts = spark.createDataFrame(boundary_table).select(sort_array("cuts"))
        self._n_cuts = len(boundaries)
        self._part, self._weight_before, self._rows_before = map(
            spare_name, ("part", "weight_before", "rows_before")
        )
        by_partition = self._with_part(self.weights).groupBy(self._part)
        totals = sorted(by_partition.agg(F.sum(weight), count("*")).collect())
        self._offsets = create_local_df(
            spark,
            zip(
                (total[0] for total in totals),
                accumulate((total[1] for total in totals), initial=0),
                accumulate((total[2] for total in totals), initial=0),
            ),
            f"{self._part} int, {self._weight_before} long, {self._rows_before} long",
        )

    def attach(
        self,
        rows: DataFrame,
        start_col: str,
        row_number_col: str,
        tiebreakers: Sequence[str] = (),
    ) -> DataFrame:
        """Add the total weight and the count of all preceding rows, using a single shuffle.

        ``rows`` must be the rows passed to the constructor, and may have additional columns. Rows
        with equal keys are ordered by weight and then by ``tiebreakers``. The result is sorted
        within and across partitions.
        """
        sort_cols = [*self._order, *tiebreakers]
        partitioned = self._with_part(rows).join(
            broadcast(self._offsets), self._part, "left"
        )
        partitioned = partitioned.repartitionById(self._n_cuts + 1, self._part)
        window = Window.partitionBy(self._part).orderBy(*sort_cols)
        running_total = F.sum(self._weight).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_sums = partitioned.withColumns(
            {
                start_col: col(self._weight_before) + running_total - col(self._weight),
                row_number_col: col(self._rows_before) + row_number().over(window) - 1,
            }
        )
        sorted_rows = with_sums.sortWithinPartitions(self._part, *sort_cols)
        return sorted_rows.drop(self._part, self._weight_before, self._rows_before)

    def _balanced_cuts(self, n_partitions: int) -> pa.StructArray:
        """Pick boundaries from a weighted sample so that partitions have similar total weight."""
        sampling_rate = n_partitions * SAMPLES_PER_PARTITION / max(self.total, 1)
        sample = self.weights.filter(
            rand(0) < col(self._weight) * sampling_rate
        ).toArrow()
        columns = [column.combine_chunks() for column in sample.columns]
        sampled_keys = pa.StructArray.from_arrays(columns, self._order)
        stride = max(1, math.ceil(len(sampled_keys) / n_partitions))
        sorted_indices = pc.sort_indices(
            sample, [(name, "ascending") for name in sample.column_names]
        )
        return sampled_keys.take(sorted_indices[stride // 2 :: stride])

    def _with_part(self, rows: DataFrame) -> DataFrame:
        """Add each row's partition id by binary search over the boundaries, in Spark's sort order."""
        sort_key = struct(*self._order)
        partition_id = col(self._part)
        rows = rows.withColumn(self._part, lit(0))
        for bit in reversed(range(self._n_cuts.bit_length())):
            is_at_or_past_boundary = (
                get(self._cuts.scalar(), partition_id + (2**bit - 1)) <= sort_key
            )
            rows = rows.withColumn(
                self._part,
                partition_id + when(is_at_or_past_boundary, 2**bit).otherwise(0),
            )
        return rows
