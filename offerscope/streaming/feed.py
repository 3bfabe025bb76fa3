"""Continuous feed upsert: landing files are merged into the history as they arrive.

Every micro-batch goes through the same merge as the one-off ingest. It resolves each ``send_id``
by the highest ``(batch_id, line_no)``, so a batch may arrive in several files, a file that lands
after a later batch still loses to it, and replays after a restart change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offerscope.plans.ingest import apply_feed


def start_feed_ingest(feed: DataFrame, history: DataFrame, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    spark = feed.sparkSession

    def apply(batch: DataFrame, epoch: int) -> None:
        apply_feed(spark, history, batch, table_dir)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
