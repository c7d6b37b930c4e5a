"""Exact-size random samples and splits, without sorting or shuffling the rows.

Uses bottom-k sampling: each row's random key is a hash of its unique id. The rows with the k
smallest keys are a uniform sample, so it is enough to find the k-th smallest key and filter by it.
Results depend on the ids and the seed, never on row order, partitioning or task retries.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from fraudsift.functions.sql import (
    array,
    is_binary,
    random_key_threshold,
    aliased_columns,
    random_key,
)
from fraudsift.functions.transactions import LABEL_COUNTS
from fraudsift.operators.ranks import ValueRange, values_at_ranks
from fraudsift.runtime import checkpoint
from fraudsift.schema import LABEL

# Use exact fractions: sizes are rounded up, and float error must not turn 0.3 * 10 into 4.
HOLDOUT_FRACTION = Fraction(3, 10)
VALIDATION_FRACTION_OF_HOLDOUT = Fraction(1, 2)
SHUFFLE_TEST_FRACTION = Fraction(1, 5)
N_SHUFFLE_SPLITS = 5

SPLITS = ("train", "validation", "test")


def sample_exact(
    df: DataFrame, size: int, seed: int = 0, id_col: str = "txn_id"
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement; raise if there are too few."""
    key = random_key(id_col, seed, "sample")
    population = df.count()
    _check_sample_size(size, population)
    [is_sampled] = _bottom_k_conditions(df, population, [(key, size)])
    return df.filter(is_sampled)


def balance_classes(
    df: DataFrame,
    seed: int = 0,
    id_col: str = "txn_id",
    clean: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Keep all fraud rows and undersample legitimate rows to match; raise if those are too few.

    Only rows retained by ``clean`` are counted. A label-only scan estimates a sampling fraction
    with a safety margin, so full rows are normally read just once and only that fraction is
    cleaned. The exact sample is then drawn from those candidates.
    """
    labelled_df = df.filter(is_binary(LABEL))
    key = random_key(id_col, seed, "sample")
    n_fraud, n_legit = _class_counts(labelled_df)
    fraction = min(1.0, _oversampling_factor(n_fraud, n_legit))
    while True:
        candidates_df = checkpoint(
            clean(
                labelled_df.filter(
                    f"{LABEL} = 1 OR {key} <= {random_key_threshold(fraction)}L"
                )
            )
        )
        n_fraud, n_legit = _class_counts(candidates_df)
        if n_legit >= n_fraud or fraction == 1:
            break
        fraction = min(1.0, fraction * _oversampling_factor(n_fraud, n_legit))
    _check_sample_size(n_fraud, n_legit)
    population = math.ceil(n_legit / fraction)
    [is_sampled] = _bottom_k_conditions(
        candidates_df.filter(f"{LABEL} = 0"), population, [(key, n_fraud)]
    )
    return candidates_df.filter(f"{LABEL} = 1 OR {is_sampled}")


def train_validation_test_split(
    df: DataFrame,
    seed: int = 0,
    id_col: str = "txn_id",
    holdout_share: Fraction = HOLDOUT_FRACTION,
    validation_share: Fraction = VALIDATION_FRACTION_OF_HOLDOUT,
) -> DataFrame:
    """Add ``data_split``: a random holdout is divided into validation and test, the rest is train.

    A ``validation_share`` of 0 gives a plain train/test split.
    """
    n_rows = df.count()
    n_holdout = math.ceil(holdout_share * n_rows)
    n_validation = math.ceil(validation_share * n_holdout)
    key = random_key(id_col, seed, "holdout")
    is_validation, is_holdout = _bottom_k_conditions(
        df, n_rows, [(key, n_validation), (key, n_holdout)]
    )
    return df.selectExpr(
        "*",
        f"""CASE WHEN {is_validation} THEN 'validation' WHEN {is_holdout} THEN 'test' ELSE 'train' END
            AS data_split""",
    )


def shuffle_split_conditions(
    df: DataFrame,
    seed: int = 0,
    id_col: str = "txn_id",
    n_splits: int = N_SHUFFLE_SPLITS,
    test_share: Fraction = SHUFFLE_TEST_FRACTION,
) -> list[str]:
    """Return one SQL predicate per independent split that selects its training rows."""
    n_rows = df.count()
    n_test = math.ceil(test_share * n_rows)
    sample_specs = [
        (random_key(id_col, seed, f"split {split_no}"), n_test)
        for split_no in range(n_splits)
    ]
    return [
        f"NOT ({is_test})" for is_test in _bottom_k_conditions(df, n_rows, sample_specs)
    ]


def shuffle_split(
    df: DataFrame,
    seed: int = 0,
    id_col: str = "txn_id",
    n_splits: int = N_SHUFFLE_SPLITS,
    test_share: Fraction = SHUFFLE_TEST_FRACTION,
) -> DataFrame:
    """Return each row once per ``split_no``, with its ``data_split``; test sets may overlap."""
    conditions = shuffle_split_conditions(df, seed, id_col, n_splits, test_share)
    split_labels = array(f"IF({is_train}, 'train', 'test')" for is_train in conditions)
    return df.selectExpr("*", f"posexplode({split_labels}) AS (split_no, data_split)")


def _class_counts(df: DataFrame) -> tuple[int, int]:
    return df.agg(*aliased_columns(**LABEL_COUNTS)).collect()[0]


def _oversampling_factor(n_required: int, n_available: int) -> float:
    """Return the factor that scales ``n_available`` to ``n_required`` plus a safety margin."""
    return (1.2 * n_required + 100) / max(n_available, 1)


def _check_sample_size(size: int, population: int) -> None:
    if not 0 <= size <= population:
        raise ValueError(
            f"cannot draw {size} rows from {population} without replacement"
        )


def _estimate_key_bounds(rank: int, population: int) -> tuple[int, int]:
    """Estimate bounds on the key at ``rank``, with a failure probability of about 1e-9."""
    margin = 6 * math.sqrt(rank) + 20
    return random_key_threshold((rank - margin) / population), random_key_threshold(
        (rank + margin) / population
    )


def _bottom_k_conditions(
    df: DataFrame, population: int, sample_specs: Sequence[tuple[str, int]]
) -> list[str]:
    """Return a SQL predicate per ``(key, size)`` for the ``size`` rows with the smallest keys."""
    full_key_range = random_key_threshold(0), random_key_threshold(1), population
    rank_queries = {
        (key, size): (
            ValueRange(
                key, *full_key_range, focus=_estimate_key_bounds(size, population)
            ),
            size - 1,
        )
        for key, size in sample_specs
        if size
    }
    thresholds = dict(
        zip(rank_queries, values_at_ranks(df, list(rank_queries.values())))
    )
    return [
        f"{key} <= {thresholds[key, size]}L" if size else "false"
        for key, size in sample_specs
    ]
