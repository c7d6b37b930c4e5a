"""Lookups between transactions and the results and messages that reference them by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudsift.operators.skew import salted_join


def filter_by_ids(
    df: DataFrame, ids_df: DataFrame, id_col: str = "txn_id"
) -> DataFrame:
    """Return the rows whose id occurs in ``ids_df``, using a semi join.

    The ids are deduplicated before the join, so a frequently repeated id does not cause skew.
    """
    return df.join(ids_df.select(id_col).distinct(), id_col, "left_semi")


def enrich_by_id(
    results: DataFrame,
    source_df: DataFrame,
    columns: Sequence[str],
    id_col: str = "txn_id",
) -> DataFrame:
    """Join ``columns`` from ``source_df`` onto the results, replacing columns of the same name."""
    return salted_join(
        results.drop(*columns), source_df.select(id_col, *columns), id_col
    )


def newest_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``txn_id``, keeping the one with the highest ``message_id``.

    Spark also applies the rank limit before the shuffle, so an id with many corrections does not
    become a hot key.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY txn_id ORDER BY message_id DESC NULLS LAST)"
    )
    return messages.selectExpr("*", f"{rank_expr} AS age").filter("age = 1").drop("age")
