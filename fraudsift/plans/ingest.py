"""Ingestion of a folder of CSV exports into a typed transaction table."""

import logging

from pyspark.sql import DataFrame

from fraudsift.sources.csv_exports import (
    select_loaded_records,
    parse_and_store,
    select_quarantined_records,
    read_export_lines,
)
from fraudsift.sources.csv_headers import (
    audit_headers,
    find_files_with_invalid_headers,
    wrong_headers,
)
from fraudsift.sources.line_ids import assign_line_ids
from fraudsift.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)


def parse_exports(input_dir: str, output: OutputFolder) -> DataFrame:
    """Read and parse every line under ``input_dir`` once, and assign it a stable ``line_id``.

    Each file's first id is recorded in ``export_files``, so ids do not change when files are added
    or removed. A file whose line count has changed is treated as a new export. Ids are never reused.
    """
    parsed_df = parse_and_store(read_export_lines(output.spark, input_dir))
    if not output.has("export_files"):
        lines_df, files_df = assign_line_ids(parsed_df)
    else:
        known_files_df = output.read("export_files")
        [[next_id]] = known_files_df.selectExpr("max(first_id + n_lines)").collect()
        lines_df, files_df = assign_line_ids(parsed_df, next_id or 1, known_files_df)
        files_df = files_df.unionByName(known_files_df).distinct()
    output.write("export_files", files_df)
    return lines_df


def load_exports(input_dir: str, output: OutputFolder) -> DataFrame:
    """Write valid records as ``loaded``, invalid ones as ``quarantined``, and ``wrong_headers``.

    A transaction's id is its ``line_id``. Fields are read by position even if the header is invalid.
    """
    lines_df = parse_exports(input_dir, output)
    datasets = output.write_all(
        loaded=lambda: select_loaded_records(lines_df),
        quarantined=lambda: select_quarantined_records(lines_df),
        wrong_headers=lambda: wrong_headers(lines_df),
    )
    if not datasets["wrong_headers"].isEmpty():
        logger.warning(
            "some exports lack the expected header; see %s/wrong_headers", output.path
        )
    return datasets["loaded"]


def audit_export_headers(lines_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write header validation results as ``headers``, and failing files as ``wrong_header_files``."""
    headers_df = output.write("headers", audit_headers(lines_df))
    output.write("wrong_header_files", find_files_with_invalid_headers(headers_df))
    return headers_df
