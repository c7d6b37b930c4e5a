"""Pre-load validation queries for CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from fraudsift.plans.ingest import audit_export_headers
from fraudsift.sources import csv_exports
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import read_table


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to detect schema mismatches between files."""
    return csv_exports.infer_column_types(read_table(spark, data_dir, "export_lines"))


def csv_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every malformed export line with its rejection reason and the offending field."""
    return csv_exports.find_malformed_lines(
        read_table(spark, data_dir, "export_lines")
    ).drop("raw_line")


def csv_header_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each export header against the expected names and count the records under it."""
    lines = read_table(spark, data_dir, "export_lines")
    return audit_export_headers(lines, OutputFolder(spark, output_dir))
