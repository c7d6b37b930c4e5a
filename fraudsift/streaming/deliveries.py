"""Deduplication of an at-least-once feed for exactly-once processing."""

from pyspark.sql import DataFrame

from fraudsift.sources.outputs import OutputFolder
from fraudsift.streaming.batches import BatchHandler, process_batches
from fraudsift.streaming.keyed import KeyedTable


def process_deduplicated_messages(
    feed_df: DataFrame, output: OutputFolder, handler: BatchHandler
) -> None:
    """Deduplicate messages within and across batches, and pass the new ones to ``handler``.

    Redeliveries can arrive arbitrarily late, so a state store would have to keep every id on the
    executors indefinitely. Ids are stored in a table instead, and each batch reads only the id
    ranges it touches.
    """
    schema = "message_id bigint, batch_id bigint"
    delivered_ids = KeyedTable(output.child("delivered"), "message_id", schema)

    def process_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = delivered_ids.read_around(batch_df).filter(f"batch_id < {batch_id}")
        new_df = batch_df.dropDuplicates(["message_id"]).join(
            seen_df, "message_id", "left_anti"
        )
        try:
            handler(new_df.persist(), batch_id)
            delivered_ids.add(
                batch_id, new_df.selectExpr("message_id", f"{batch_id}L AS batch_id")
            )
        finally:
            new_df.unpersist()

    process_batches(feed_df, output, process_new_messages)
