"""Data profiling: summaries of a table's schema, numeric columns, classes and receiving accounts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from fraudsift.functions.sql import (
    array,
    finite_or_null,
    unpivot_finite_values,
    is_binary,
    aliased_columns,
    format_percent,
    inline_records,
)
from fraudsift.functions.transactions import (
    FLAG_COUNTS,
    FRAUD_RATE,
    IS_IN_ZOOM_RANGE,
    LABEL_COUNTS,
)
from fraudsift.operators.quantiles import (
    aggregate_with_quantiles,
    exact_quantiles,
    approx_summary,
)
from fraudsift.runtime import create_local_df
from fraudsift.schema import LABEL

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def preview(df: DataFrame, id_col: str = "txn_id", n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by id."""
    return df.orderBy(id_col).limit(n)


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, type and number of values that are neither null nor NaN."""

    def non_null_count_expr(name: str, data_type: str) -> str:
        is_floating = data_type in ("float", "double")
        return f"count(nanvl({name}, NULL))" if is_floating else f"count({name})"

    counts = df.selectExpr(
        "count(*) AS n_rows",
        f"{array(non_null_count_expr(*column) for column in df.dtypes)} AS n_values",
    )
    return counts.selectExpr(
        inline_records(
            {
                "column_name": f"'{name}'",
                "column_position": index + 1,
                "data_type": f"'{data_type}'",
                "n_rows": "n_rows",
                "n_non_null": f"n_values[{index}]",
            }
            for index, (name, data_type) in enumerate(df.dtypes)
        )
    )


def summary_aggregates(column: str) -> dict[str, str]:
    """Build SQL aggregates for the count, mean, sample stddev, min and max of non-null values."""
    return {
        "n": f"count({column})",
        "mean": f"avg({column})",
        "std": f"stddev_samp({column}) * int(min({column}) < max({column}))",
        "min_value": f"min({column})",
        "max_value": f"max({column})",
    }


def summarise_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect the :func:`summary_aggregates` of each column's finite values in one pass."""

    def summary_expr(column: str) -> str:
        fields = (
            f"{expr} AS {name}" for name, expr in summary_aggregates(column).items()
        )
        return f"struct({', '.join(fields)}) AS {column}"

    values = df.selectExpr(
        *(f"{finite_or_null(column)} AS {column}" for column in columns)
    )
    return values.selectExpr(*map(summary_expr, columns)).collect()[0].asDict()


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each column's finite values."""
    summaries = summarise_columns(df, columns)
    quartiles = exact_quantiles(df, summaries, list(QUARTILES.values()))
    return build_describe_table(df.sparkSession, summaries, quartiles)


def build_describe_table(
    spark: SparkSession,
    summaries: Mapping[str, Row],
    quartiles: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Build the output of :func:`describe` from precomputed statistics."""
    return create_local_df(
        spark,
        (
            (column, s.n, s.mean, s.std, s.min_value, *quartiles[column], s.max_value)
            for column, s in summaries.items()
        ),
        "column_name string, n bigint, mean double, std double, min_value double, "
        "p25 double, p50 double, p75 double, max_value double",
    )


def describe_by_class(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles per class and column in one pass."""
    values = df.filter(is_binary(LABEL)).selectExpr(
        LABEL, unpivot_finite_values(columns)
    )
    non_null = values.filter("value IS NOT NULL")
    return approx_summary(non_null, [LABEL, "column_name"], "value", QUARTILES)


def overview(transactions: DataFrame) -> DataFrame:
    """Return one row with the transaction log's size, mean amount and class imbalance."""
    n_columns = sum(name != "txn_id" for name in transactions.columns)
    totals = transactions.agg(
        *aliased_columns(
            n_rows="count(*)",
            n_columns=str(n_columns),
            mean_amount=f"avg({finite_or_null('amount')})",
            n_below_million=f"count_if({IS_IN_ZOOM_RANGE})",
            **LABEL_COUNTS,
            **FLAG_COUNTS,
        )
    )
    return totals.select(
        "*",
        *aliased_columns(
            fraud_share=FRAUD_RATE,
            fraud_to_legit="try_divide(n_fraud, n_legit)",
            fraud_to_legit_text=format_percent("n_fraud", "n_legit", decimals=4),
        ),
    )


def class_shares(transactions: DataFrame) -> DataFrame:
    """Compute the fraud/legitimate and flagged/unflagged proportions; each pair sums to 1."""
    return class_shares_from_counts(
        transactions.agg(*aliased_columns(**LABEL_COUNTS, **FLAG_COUNTS))
    )


def class_shares_from_counts(counts: DataFrame) -> DataFrame:
    """Compute :func:`class_shares` from a row with the four counts, such as the :func:`overview`."""
    label_total = "n_fraud + n_legit"
    flag_total = "n_flagged + n_unflagged"
    classes_expr = inline_records(
        [
            {"class_name": "'Fraud'", "n": "n_fraud", "total": label_total},
            {"class_name": "'Legitimate'", "n": "n_legit", "total": label_total},
            {"class_name": "'Flagged'", "n": "n_flagged", "total": flag_total},
            {"class_name": "'Unflagged'", "n": "n_unflagged", "total": flag_total},
        ]
    )
    share_cols = aliased_columns(
        class_share="try_divide(n, total)",
        share_text=format_percent("n", "total", decimals=1),
    )
    return counts.selectExpr(classes_expr).select("class_name", "n", *share_cols)


def class_sizes(df: DataFrame) -> DataFrame:
    """Count the rows per label."""
    return df.groupBy(LABEL).agg(*aliased_columns(n_rows="count(*)"))


def receiver_profile(transactions: DataFrame) -> DataFrame:
    """Compute the volume, fraud rate and exact amount quartiles of each receiving account."""
    amount = finite_or_null("amount")
    count_exprs = {"n_rows": "count(*)"} | LABEL_COUNTS
    aggregates = count_exprs | {
        "mean_amount": f"avg({amount})",
        "max_amount": f"max({amount})",
    }
    with_receiver = transactions.filter("name_dest IS NOT NULL").select(
        "name_dest", "amount", LABEL
    )
    profile = aggregate_with_quantiles(
        with_receiver, "name_dest", aggregates, "amount", QUARTILES
    )
    fraud_rate = f"{FRAUD_RATE} AS fraud_share"
    return profile.selectExpr(
        "name_dest", *count_exprs, fraud_rate, "mean_amount", *QUARTILES, "max_amount"
    )
