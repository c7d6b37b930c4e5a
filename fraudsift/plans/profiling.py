"""Data profiling for a transaction log: summary statistics and chart data."""

from pyspark.sql import DataFrame

from fraudsift.operators import profile
from fraudsift.operators.densities import kernel_density
from fraudsift.operators.features import encode_transactions
from fraudsift.operators.histograms import (
    amount_histogram,
    density_histogram,
    with_zoomed_amount,
)
from fraudsift.operators.quantiles import exact_quantiles
from fraudsift.runtime import run_concurrently
from fraudsift.schema import NUMERIC_COLUMNS, TRANSACTION_COLUMNS
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import validate_schema


def profile_log(transactions_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Validate the log's schema, write its profile and encoded copy, and return its ``overview``."""
    validate_schema(transactions_df, TRANSACTION_COLUMNS)

    def write_distributions() -> None:
        """Write the summary table and both histograms from shared column statistics."""
        summaries = profile.summarise_columns(
            with_zoomed_amount(transactions_df), [*NUMERIC_COLUMNS, "zoomed"]
        )
        numeric_summaries = {name: summaries[name] for name in NUMERIC_COLUMNS}
        quartiles = exact_quantiles(
            transactions_df, numeric_summaries, list(profile.QUARTILES.values())
        )
        summary_df = profile.build_describe_table(
            output.spark, numeric_summaries, quartiles
        )
        output.write_all(
            numeric_summary=lambda: summary_df,
            step_histogram=lambda: density_histogram(
                transactions_df, "step", summary_df
            ),
            amount_histogram=lambda: amount_histogram(
                transactions_df, summaries=summaries
            ),
        )

    def write_remaining_datasets() -> DataFrame:
        overview_df = output.write_all(
            step_density=lambda: kernel_density(transactions_df, "step"),
            encoded=lambda: encode_transactions(transactions_df),
            overview=lambda: profile.overview(transactions_df),
            column_info=lambda: profile.column_info(transactions_df.drop("txn_id")),
            preview=lambda: profile.preview(transactions_df),
        )["overview"]
        output.write("class_shares", profile.class_shares_from_counts(overview_df))
        return overview_df

    return run_concurrently(
        output.spark, [write_distributions, write_remaining_datasets]
    )[1]
