"""Streaming ingestion of CSV exports and the message feed into transaction tables."""

from pyspark.sql import DataFrame

from fraudsift.functions.sql import aliased_columns
from fraudsift.operators.lookups import newest_messages
from fraudsift.runtime import run_concurrently, checkpoint_as_parquet
from fraudsift.schema import TRANSACTION_COLUMNS
from fraudsift.sources.csv_exports import (
    line_counts,
    select_loaded_records,
    parse_and_store,
    parse_lines,
    select_quarantined_records,
    stream_export_lines,
)
from fraudsift.sources.csv_headers import wrong_headers
from fraudsift.sources.line_ids import assign_line_ids
from fraudsift.sources.outputs import OutputFolder
from fraudsift.streaming.batches import MicroBatchDataset, process_batches
from fraudsift.streaming.keyed import KeyedTable

_LINE_COUNTS_SCHEMA = "file_name string, n_loaded bigint, n_quarantined bigint, n_skipped bigint, n_fraud bigint"


class _ExportSink:
    """Sink that writes export lines to ``loaded`` or ``quarantined``, plus per-file ``line_counts``."""

    def __init__(self, output: OutputFolder):
        self._loaded = MicroBatchDataset(output, "loaded")
        self._quarantined = MicroBatchDataset(output, "quarantined")
        self._counts = MicroBatchDataset(output, "line_counts")
        self._wrong_headers = MicroBatchDataset(output, "wrong_headers")
        self._next_ids = MicroBatchDataset(output, "next_id", are_states=True)

    def append(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Write a batch of parsed lines that already have ids."""
        write_tasks = [
            lambda: self._loaded.add(batch_id, select_loaded_records(parsed_df)),
            lambda: self._quarantined.add(
                batch_id, select_quarantined_records(parsed_df)
            ),
            lambda: self._counts.add(batch_id, line_counts(parsed_df)),
        ]
        run_concurrently(parsed_df.sparkSession, write_tasks)

    def number_and_append(self, raw_lines_df: DataFrame, batch_id: int) -> None:
        """Parse and write a batch of lines, assigning ids that continue from the previous batch."""
        [[first_id]] = self._next_ids.read_before(
            "next_id bigint", batch_id
        ).collect() or [[1]]
        lines_df, files_df = assign_line_ids(parse_and_store(raw_lines_df), first_id)
        self.append(lines_df, batch_id)
        self._wrong_headers.add(batch_id, wrong_headers(lines_df))
        next_id_expr = f"{first_id}L + coalesce(sum(n_lines), 0) AS next_id"
        self._next_ids.add(batch_id, files_df.selectExpr(next_id_expr))

    def totals(self) -> DataFrame:
        """Return the line counts per file, summed over all batches."""
        counts_df = self._counts.read(_LINE_COUNTS_SCHEMA)
        sum_exprs = {
            name: f"sum({name})" for name in counts_df.columns if name != "file_name"
        }
        return counts_df.groupBy("file_name").agg(*aliased_columns(**sum_exprs))


def load_export_stream(lines_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Load a stream of numbered lines into the typed table or quarantine, and return line counts."""
    sink = _ExportSink(output)

    def parse_and_append(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(checkpoint_as_parquet(parse_lines(batch_df), ["status"]), batch_id)

    process_batches(lines_df, output, parse_and_append)
    return sink.totals()


def load_new_exports(input_dir: str, output: OutputFolder) -> DataFrame:
    """Load the CSV files added to ``input_dir`` since the last run, and return total line counts."""
    sink = _ExportSink(output)
    process_batches(
        stream_export_lines(output.spark, input_dir), output, sink.number_and_append
    )
    return sink.totals()


def current_log(output: OutputFolder) -> KeyedTable:
    """Open the table of current transactions, each with the ``message_id`` of its last update, if any.

    The row with the highest ``message_id`` is kept, so out-of-order and duplicate messages are safe.
    """
    columns = {"txn_id": "bigint", "message_id": "bigint"} | TRANSACTION_COLUMNS
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return KeyedTable(output.child("current_log"), "txn_id", schema, newest_messages)


def upsert_feed(
    log_df: DataFrame, feed_df: DataFrame, output: OutputFolder
) -> DataFrame:
    """Upsert new transactions, late labels and corrections into a stored copy of the log."""
    table = current_log(output)
    table.add(0, log_df.selectExpr("*", "bigint(NULL) AS message_id"))
    process_batches(
        feed_df,
        output,
        lambda df, batch_id: table.add(batch_id + 1, newest_messages(df)),
    )
    return table.read()
