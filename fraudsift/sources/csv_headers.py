"""Header validation for CSV exports, whose fields are otherwise mapped by position only."""

from pyspark.sql import DataFrame

from fraudsift.functions.sql import array, aliased_columns
from fraudsift.runtime import checkpoint_as_parquet
from fraudsift.sources.csv_exports import HEADER_PREFIX

# The column names that an export's header must have, in this order.
EXPECTED_HEADER_NAMES = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)

# Files are processed in chunks of this many line ids, to spread a large file across many tasks.
STRETCH_IDS = 2**20

_HAS_HEADER_PREFIX = f"startswith(raw_line, '{HEADER_PREFIX}')"
_EXPECTED_NAMES_EXPR = array(f"'{name}'" for name in EXPECTED_HEADER_NAMES)
_HEADER_NAMES_EXPR = """transform(
    regexp_extract_all(',' || raw_line, ',("(?:[^"]++|"")*+"(?![^,])|[^,]*+)', 1),
    f -> IF(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f))"""


def audit_headers(lines: DataFrame) -> DataFrame:
    """Return one row per header with its status and ``n_records`` up to the file's next header.

    Empty lines are ignored. A file's first line is treated as a header regardless of its content,
    as is every later line that starts with the header prefix.
    """
    non_empty_lines = lines.filter("raw_line != ''")
    # Checkpointing gives the counts a known size, so Spark can join them without a shuffle.
    headers = checkpoint_as_parquet(_count_records_per_header(non_empty_lines)).join(
        non_empty_lines, "line_id"
    )
    return _validate_headers(headers).selectExpr(
        "line_id", "file_name", "n_fields", "status", "bad_position", "n_records"
    )


def find_files_with_invalid_headers(headers: DataFrame) -> DataFrame:
    """Count invalid headers and affected records per file from :func:`audit_headers` output."""
    invalid_by_file = headers.filter("status != 'ok'").groupBy("file_name")
    return invalid_by_file.agg(
        *aliased_columns(
            n_wrong_headers="count(*)",
            first_line_id="min(line_id)",
            n_records="sum(n_records)",
        )
    )


def wrong_headers(parsed: DataFrame) -> DataFrame:
    """Return the invalid headers in parsed lines, with status ``missing`` for an absent one.

    Unlike the full audit, this does not shuffle the records or need their raw text.
    """
    is_header = f"status = 'skipped' AND {_HAS_HEADER_PREFIX}"
    validated = _validate_headers(
        parsed.filter(is_header).select("line_id", "file_name", "raw_line")
    )
    first_line_ids = parsed.groupBy("file_name").agg(
        *aliased_columns(
            line_id="min(line_id) FILTER (WHERE status != 'skipped')",
            header_id=f"min(line_id) FILTER (WHERE {is_header})",
        )
    )
    missing_headers = first_line_ids.filter(
        "line_id < coalesce(header_id, line_id + 1)"
    ).selectExpr("line_id", "file_name", "'missing' AS status")
    return validated.filter("status != 'ok'").unionByName(
        missing_headers, allowMissingColumns=True
    )


def _validate_headers(headers: DataFrame) -> DataFrame:
    """Add ``n_fields``, the first ``bad_position`` and ``status`` (ok, reordered or different)."""
    name_matches = f"zip_with(names, {_EXPECTED_NAMES_EXPR}, (found, expected) -> found <=> expected)"
    validation_cols = aliased_columns(
        n_fields="size(names)",
        bad_position=f"nullif(int(array_position({name_matches}, false)), 0)",
        status=f"""CASE WHEN names = {_EXPECTED_NAMES_EXPR} THEN 'ok'
                        WHEN sort_array(names) = sort_array({_EXPECTED_NAMES_EXPR}) THEN 'reordered'
                        ELSE 'different' END""",
    )
    return headers.selectExpr("*", f"{_HEADER_NAMES_EXPR} AS names").select(
        *headers.columns, *validation_cols
    )


def _count_records_per_header(non_empty_lines: DataFrame) -> DataFrame:
    """Count the records under each header.

    A run of lines starts at each header and at each chunk boundary. Runs that start without a
    header are attributed to the preceding header, or to the file's first line if there is none.
    """
    flagged = non_empty_lines.selectExpr(
        "file_name", "line_id", f"{_HAS_HEADER_PREFIX} AS is_marked"
    )
    chunk_window = f"PARTITION BY file_name, line_id DIV {STRETCH_IDS}"
    run_starts = flagged.selectExpr(
        "*",
        f"row_number() OVER ({chunk_window} ORDER BY line_id) AS place",
        f"count(*) OVER ({chunk_window}) AS n_lines",
    ).filter("is_marked OR place = 1")
    next_run_start = (
        f"coalesce(lead(place) OVER ({chunk_window} ORDER BY line_id), n_lines + 1)"
    )
    runs = run_starts.selectExpr(
        "file_name", "line_id", "is_marked", f"{next_run_start} - place AS n"
    )
    runs = checkpoint_as_parquet(runs)

    chunks = runs.groupBy(
        "file_name", *aliased_columns(stretch=f"line_id DIV {STRETCH_IDS}")
    ).agg(
        *aliased_columns(
            first_id="min(line_id)",
            last_header="max(line_id) FILTER (WHERE is_marked)",
            n="sum(n) FILTER (WHERE NOT is_marked)",
        )
    )
    window_prefix = (
        "PARTITION BY file_name ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    header_id = f"""coalesce(max(last_header) OVER ({window_prefix} 1 PRECEDING),
                         min(first_id) OVER ({window_prefix} CURRENT ROW))"""
    carryover_runs = chunks.selectExpr(f"{header_id} AS line_id", "n").filter(
        "n IS NOT NULL"
    )
    header_runs = runs.filter("is_marked").select("line_id", "n")
    return (
        header_runs.unionByName(carryover_runs)
        .groupBy("line_id")
        .agg(*aliased_columns(n_records="sum(n) - 1"))
    )
