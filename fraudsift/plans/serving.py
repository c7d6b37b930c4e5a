"""Batch inference on new CSV exports with the saved best model, without refitting or reading the log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fraudsift.models.store import load_pipeline
from fraudsift.operators.features import select_unscorable_rows
from fraudsift.plans.comparison import BEST_PIPELINE_NAME
from fraudsift.plans.ingest import parse_exports
from fraudsift.runtime import union_all
from fraudsift.schema import TRANSACTION_COLUMNS
from fraudsift.sources.csv_exports import select_quarantined_records
from fraudsift.sources.csv_headers import wrong_headers
from fraudsift.sources.outputs import OutputFolder


def classify_exports(
    model_folder: OutputFolder, input_dir: str, output: OutputFolder
) -> DataFrame:
    """Parse every file under ``input_dir`` and apply :func:`classify_lines`."""
    return classify_lines(model_folder, parse_exports(input_dir, output), output)


def classify_lines(
    model_folder: OutputFolder, parsed_df: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write every record to ``predictions`` with status ``scored``, ``unscorable`` or ``invalid``.

    Unscorable and invalid records are also written to datasets of those names, with the reason
    they were rejected.
    """
    pipeline = load_pipeline(model_folder, BEST_PIPELINE_NAME)
    model_name = lit(pipeline.stages[0].tags["model"]).alias("model")
    records_df = parsed_df.filter("status = 'loaded'").selectExpr(
        "line_id", "file_name", "line_id AS txn_id", *TRANSACTION_COLUMNS
    )
    error_datasets = output.write_all(
        invalid=lambda: select_quarantined_records(parsed_df),
        unscorable=lambda: select_unscorable_rows(records_df).drop("txn_id"),
        wrong_headers=lambda: wrong_headers(parsed_df),
    )
    dfs_by_status = {"scored": pipeline.transform(records_df)} | {
        status: error_datasets[status].selectExpr("*", "int(NULL) AS prediction")
        for status in ("unscorable", "invalid")
    }
    predictions_df = union_all(
        df.select(
            "line_id",
            "file_name",
            lit(status).alias("status"),
            model_name,
            "prediction",
        )
        for status, df in dfs_by_status.items()
    )
    return output.write("predictions", predictions_df)
