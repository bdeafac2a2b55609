"""Run a streaming query until it has processed all available data in the landing folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from syllabase.scratch import short_lived
from syllabase.sources.warehouse import Warehouse


def catch_up(
    store: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass each new micro-batch and its id to `process_batch`, resuming from the `name` checkpoint.

    Spark replays the last batch after an interruption, so `process_batch` must be idempotent. A
    batch's intermediate tables are removed once it has been processed.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            process_batch(batch_df, batch_id)

    query = (
        stream_df.writeStream.foreachBatch(process_and_clean_up)
        .outputMode("update")
        .option("checkpointLocation", f"{store.folder}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
