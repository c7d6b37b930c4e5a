"""Read and parse transaction log exports in CSV format with a header row.

Spark's CSV parser splits each record into strings. Types are cast afterwards, so a malformed
record keeps its raw text and can be reported with the offending field.
"""

from pyspark.sql import DataFrame, SparkSession

from fraudsift.functions.sql import is_finite, aliased_columns, inline_records
from fraudsift.runtime import checkpoint_as_parquet
from fraudsift.schema import LABEL, TRANSACTION_COLUMNS
from fraudsift.sources.files import file_stream_reader
from fraudsift.sources.line_ids import with_file_metadata, with_positions

# Field values that are parsed as null.
NULL_VALUES = ("", "NA", "NaN")

# Identifies a header line; resumed exports repeat the header mid-file.
HEADER_PREFIX = "step,"

# A quote is only special at the start of a field; an unclosed quote runs to the end of the line.
_QUOTED_FIELD_PATTERN = '(?<![^,])"(?:[^"]++|"")*+"?'

# Fast path: fields matching these patterns are always valid, and nearly all records match in full.
_SIMPLE_FIELD_PATTERNS = {
    "int": "[0-9]{0,9}+",
    "bigint": "[0-9]{0,18}+",
    "double": "[0-9]{1,99}+[.]?+[0-9]{0,99}+",
    "string": '(?:"[^"]*+"|[^,"]*+)',
}

_N_FIELDS = len(TRANSACTION_COLUMNS)
_COLUMN_POSITIONS = {
    name: position for position, name in enumerate(TRANSACTION_COLUMNS, start=1)
}


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of every file under a folder, as input for :func:`parse_and_store`."""
    return with_file_metadata(spark.read.text(str(folder), recursiveFileLookup=True))


def stream_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files as they arrive under a folder; see :func:`read_export_lines`."""
    return with_file_metadata(
        file_stream_reader(spark).text(str(folder), recursiveFileLookup=True)
    )


def parse_and_store(lines: DataFrame) -> DataFrame:
    """Parse lines in one scan and checkpoint them partitioned by ``status``.

    ``raw_line`` is set to null for valid records.
    """
    parsed = parse_lines(with_positions(lines))
    raw_line_expr = "IF(status = 'loaded', NULL, raw_line) AS raw_line"
    return checkpoint_as_parquet(
        parsed.selectExpr("* EXCEPT (raw_line)", raw_line_expr), ["status"]
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed transaction columns and a validation status.

    ``status`` is ``loaded``, ``quarantined`` or ``skipped`` (headers and empty lines). The
    ``reason`` for a quarantined line is ``field_count``, or ``bad_number`` at ``bad_position``.
    """
    casts = {
        name: _try_cast(f"text_{name}", data_type)
        for name, data_type in TRANSACTION_COLUMNS.items()
    }
    typed = _split_fields(lines).selectExpr("*", _pushdown_barrier(**casts))
    bad_number_clauses = " ".join(
        f"WHEN text_{name} IS NOT NULL AND {is_finite(name)} IS NOT TRUE THEN {position}"
        for name, position in _COLUMN_POSITIONS.items()
        if TRANSACTION_COLUMNS[name] != "string"
    )
    bad_position = (
        f"CASE WHEN n_fields != {_N_FIELDS} THEN NULL {bad_number_clauses} END"
    )
    validated = typed.selectExpr(
        "*", _pushdown_barrier(bad_position=bad_position)
    ).select(
        "*",
        *aliased_columns(
            reason=f"""CASE WHEN is_skipped THEN NULL
                            WHEN n_fields != {_N_FIELDS} THEN 'field_count'
                            WHEN bad_position IS NOT NULL THEN 'bad_number' END""",
            status="""CASE WHEN is_skipped THEN 'skipped'
                           WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END""",
        ),
    )
    return validated.selectExpr(
        *lines.columns,
        *TRANSACTION_COLUMNS,
        "status",
        "n_fields",
        "reason",
        "bad_position",
    )


def select_loaded_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records as transactions, using ``line_id`` as ``txn_id``."""
    return parsed.filter("status = 'loaded'").selectExpr(
        "line_id AS txn_id", *TRANSACTION_COLUMNS
    )


def select_quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid records with their source location, rejection reason and raw text."""
    return parsed.filter("status = 'quarantined'").selectExpr(
        "line_id", "file_name", "n_fields", "reason", "bad_position", "raw_line"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`select_quarantined_records`, but parse only lines that miss the fast path."""
    simple_pattern = ",".join(
        _SIMPLE_FIELD_PATTERNS[data_type] for data_type in TRANSACTION_COLUMNS.values()
    )
    return select_quarantined_records(
        parse_lines(lines.filter(rf"raw_line NOT RLIKE r'\A{simple_pattern}\z'"))
    )


def line_counts(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by status, and the fraud rows among its loaded records."""
    return parsed.groupBy("file_name").agg(
        *aliased_columns(
            n_loaded="count_if(status = 'loaded')",
            n_quarantined="count_if(status = 'quarantined')",
            n_skipped="count_if(status = 'skipped')",
            n_fraud=f"count_if(status = 'loaded' AND {LABEL} = 1)",
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column from all records with the right field count.

    As in readers without a nullable integer type, one null widens an integer column to ``double``.
    """
    unpivot_expr = inline_records(
        {"column_position": position, "field": f"text_{name}"}
        for name, position in _COLUMN_POSITIONS.items()
    )
    type_rank = f"""CASE WHEN {_try_cast("field", "bigint")} IS NOT NULL THEN 1
                         WHEN field IS NULL OR {is_finite(_try_cast("field", "double"))} THEN 2
                         ELSE 3 END"""
    return (
        _split_fields(lines)
        .filter(f"NOT is_skipped AND n_fields = {_N_FIELDS}")
        .selectExpr("file_name", unpivot_expr)
        .groupBy("file_name", "column_position")
        .agg(
            *aliased_columns(
                n_records="count(*)",
                n_null="count_if(field IS NULL)",
                inferred_type=f"elt(max({type_rank}), 'bigint', 'double', 'string')",
            )
        )
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    """Add ``is_skipped``, ``n_fields`` and a nullable ``text_<column>`` string for each field."""
    string_schema = ", ".join(f"{name} string" for name in TRANSACTION_COLUMNS)
    strip_quoted = f"regexp_replace(raw_line, '{_QUOTED_FIELD_PATTERN}', '')"
    outside_quotes = _pushdown_barrier(
        outside=f"""IF(contains(raw_line, '"'), {strip_quoted}, raw_line)"""
    )
    n_fields = "1 + octet_length(outside) - octet_length(replace(outside, ','))"
    with_counts = lines.selectExpr("*", outside_quotes).selectExpr(
        *lines.columns, f"{n_fields} AS n_fields"
    )

    # Check the field count first: one line with many thousands of fields would fail the whole job.
    safe_line = f"IF(n_fields = {_N_FIELDS}, raw_line, NULL)"
    fields = _pushdown_barrier(
        fields=f"""from_csv({safe_line}, '{string_schema}', map('escape', '"'))"""
    )
    return with_counts.selectExpr("*", fields).selectExpr(
        *with_counts.columns,
        f"raw_line = '' OR startswith(raw_line, '{HEADER_PREFIX}') AS is_skipped",
        *(
            f"IF(fields.{name} IN {NULL_VALUES}, NULL, fields.{name}) AS text_{name}"
            for name in TRANSACTION_COLUMNS
        ),
    )


def _try_cast(expr: str, data_type: str) -> str:
    """Build a SQL cast; for numeric types, anything but a plain, in-range number becomes null."""
    if data_type == "string":
        return expr
    # A cast alone would also accept padding, suffixes as in "1d", "Infinity" and hexadecimal.
    is_plain = f"{expr} >= '+' AND {expr} < ':' AND instr('0123456789.', substr({expr}, -1)) > 0"
    # An integer cast does reject fractional values, but via an exception, which is slow.
    for character in "xX" if data_type == "double" else ".eE":
        is_plain += f" AND NOT contains({expr}, '{character}')"
    return f"try_cast(IF({is_plain}, {expr}, NULL) AS {data_type})"


def _pushdown_barrier(**expressions: str) -> str:
    """Wrap expressions in a generator so Spark cannot inline them into downstream filters."""
    return inline_records([expressions])
