"""Tests for table readers, CSV export ingestion and output folders."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from fraudsift.plans.ingest import load_exports, parse_exports
from fraudsift.queries import load_reference_sql, streams
from fraudsift.queries.exports import csv_header_audit
from fraudsift.runtime import CHECKPOINT_DIR_KEY, clone_session
from fraudsift.schema import TRANSACTION_COLUMNS
from fraudsift.sources import csv_headers
from fraudsift.sources.csv_exports import (
    select_loaded_records,
    parse_lines,
    read_export_lines,
)
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, to_spark

HEADER = ",".join(csv_headers.EXPECTED_HEADER_NAMES)

_texts = st.text(
    st.characters(codec="utf-8", exclude_characters="\r\n"), min_size=1
) | st.text(' ,"\\#a', min_size=1)
_values = {
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "int": st.integers(-(2**31), 2**31 - 1),
    "double": st.floats(allow_nan=False, allow_infinity=False),
    "string": _texts.filter(lambda text: text not in ("NA", "NaN")),
}
_records = st.tuples(
    *(st.none() | _values[dtype] for dtype in TRANSACTION_COLUMNS.values())
)
_quoting = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


def _to_csv_line(record, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
    return buffer.getvalue()


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(_records, min_size=20, max_size=40), _quoting)
def test_records_round_trip_through_csv(spark, records, quoting):
    lines = {
        "line_id": range(len(records)),
        "raw_line": [_to_csv_line(r, quoting) for r in records],
    }
    parsed = sorted(
        select_loaded_records(parse_lines(to_spark(spark, lines))).collect()
    )
    assert [tuple(row)[1:] for row in parsed] == records


@pytest.fixture
def exports(tmp_path):
    # Synthetic exports, including a truncated record and text in a numeric field.
    export_dir = tmp_path / "exports"
    (export_dir / "day=2").mkdir(parents=True)
    valid_lines = [
        HEADER,
        *(f"{step},DEBIT,1.5,C1,0,0,C2,0,0,0,0" for step in range(300)),
    ]
    mixed_lines = [
        HEADER,
        "1,DEBIT",
        "",
        HEADER,
        "2,DEBIT,much,C1,0,0,C2,0,0,0,0",
        "3,,,,,,,,,1,",
    ]
    (export_dir / "a.csv").write_text("\r\n".join(valid_lines), encoding="utf-8-sig")
    (export_dir / "day=2" / "b c.csv").write_text("\n".join(mixed_lines) + "\n")
    (export_dir / "header only.csv").write_text(HEADER + "\n")
    return str(export_dir)


def test_every_record_is_loaded_or_quarantined(exports, output):
    loaded = {row.txn_id: row for row in load_exports(exports, output).collect()}
    assert sorted(loaded) == [*range(2, 302), 307]
    assert (loaded[301].step, loaded[307].is_fraud, loaded[307].txn_type) == (
        299,
        1,
        None,
    )
    quarantined_df = output.read("quarantined").select(
        "line_id", "reason", "bad_position", "raw_line"
    )
    assert sorted(map(tuple, quarantined_df.collect())) == [
        (303, "field_count", None, "1,DEBIT"),
        (306, "bad_number", 3, "2,DEBIT,much,C1,0,0,C2,0,0,0,0"),
    ]


def test_reload_overwrites_output_with_same_ids(exports, output):
    first_load = sorted(load_exports(exports, output).collect())
    load_exports(exports, output)
    assert sorted(output.read("loaded").collect()) == first_load


def test_line_ids_are_independent_of_input_partitioning(spark, exports, output):
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": 1000}
    )
    assert read_export_lines(small_split_session, exports).rdd.getNumPartitions() > 5
    lines_df = parse_exports(exports, OutputFolder(small_split_session))
    assert sorted(lines_df.collect()) == sorted(
        parse_exports(exports, output).collect()
    )


def test_new_files_preserve_existing_ids_and_invalid_headers_are_reported(
    exports, output
):
    first_load = sorted(load_exports(exports, output).collect())
    assert output.read("wrong_headers").isEmpty()

    # Synthetic exports that sort first by name: one with two columns swapped, one without a header.
    record = "9,DEBIT,1.5,C1,0,0,C2,0,0,0,0"
    swapped_header = HEADER.replace(
        "oldbalanceOrg,newbalanceOrig", "newbalanceOrig,oldbalanceOrg"
    )
    Path(exports, "0.csv").write_text(f"{swapped_header}\n{record}")
    Path(exports, "1.csv").write_text(f"\n{record}")
    second_load = sorted(load_exports(exports, output).collect())
    assert second_load[:-2] == first_load
    assert [row.txn_id for row in second_load[-2:]] == [310, 312]
    report_df = output.read("wrong_headers").selectExpr("right(file_name, 5)", "status")
    assert sorted(report_df.collect()) == [("0.csv", "reordered"), ("1.csv", "missing")]


def test_checkpoint_dir_can_be_set_on_active_session(spark, exports, output, tiny_dir):
    original_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    SparkSession.builder.config(
        CHECKPOINT_DIR_KEY, f"{output.path}-shared"
    ).getOrCreate()
    try:
        assert load_exports(exports, output).count() == 301
        assert streams.stream_describe(spark, tiny_dir).count() == 8
    finally:
        SparkSession.builder.config(CHECKPOINT_DIR_KEY, original_dir).getOrCreate()


def test_header_audit_counts_records_across_line_id_buckets(
    spark, odd_dir, output, monkeypatch
):
    monkeypatch.setattr(csv_headers, "STRETCH_IDS", 4)
    expected = run_sql(odd_dir, load_reference_sql("csv_header_audit"))
    assert_same_rows(csv_header_audit(spark, odd_dir, output.path), expected)
    report_df = output.read("wrong_header_files").filter("file_name = 'headers.csv'")
    assert report_df.select("n_wrong_headers", "n_records").collect() == [(4, 6)]


def test_read_table_rejects_schema_mismatch(spark, tmp_path):
    df = spark.range(1).selectExpr("int(id) AS line_id", "'a' AS raw_line")
    df.write.parquet(f"{tmp_path}/export_lines.parquet")
    with pytest.raises(
        ValueError, match="line_id should be bigint but is int.*file_name.*missing"
    ):
        read_table(spark, str(tmp_path), "export_lines")


def test_failed_write_preserves_previous_version(spark, output):
    output.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        output.write("numbers", spark.range(3).selectExpr("1 DIV (id - 2) AS id"))
    assert output.read("numbers").count() == 3
    assert (
        output.write("numbers", spark.range(5)).count()
        == output.read("numbers").count()
        == 5
    )


def test_write_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "numbers" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    output = OutputFolder(spark, tmp_path)
    output.write("numbers", spark.range(3))
    output.write("numbers", spark.range(4))
    assert unrelated_file.read_text() == "keep"
    assert Path(output.location("numbers")).name == "v000002"


def test_reading_missing_dataset_raises(output):
    assert not output.has("nothing")
    with pytest.raises(FileNotFoundError, match="nothing"):
        output.read("nothing")


def test_output_folder_rejects_conflicting_run_settings(output):
    output.claim(seed=1)
    output.claim(seed=1)
    with pytest.raises(ValueError, match="holds a run with"):
        output.claim(seed=2)
