"""Silver tables kept current while corrections stream in.

Every batch is first added to the table ``messages`` under the root, then the
customers that it names are recomputed from their raw rows and all messages so
far.  The result depends only on which messages have arrived, so their order
and the borders of the batches don't matter.  The number of the last applied
batch is stored in the same file that switches readers to the new buckets: a
batch that comes again after a stop is either skipped or done anew, and its
second copy in ``messages`` counts as a redelivery.

A root that a stream keeps belongs to that stream; other refreshes count
messages, not batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.plans.refresh import BUCKETS, recompute_customers, start_silver, touched_customers
from panelforge.session import stored
from panelforge.sources.buckets import current_version
from panelforge.streaming.updates import update_schema


def apply_batch(raw: DataFrame, batch: DataFrame, number: int, root: str) -> None:
    """Bring both stored tables up to date with one batch of corrections."""
    # The batch has a session of its own; everything after the write runs in that of the raw rows.
    spark = raw.sparkSession
    version = current_version(spark, root)
    applied = version[0]["applied_upto"]
    if applied is not None and applied >= number:
        return
    batch.withColumn("batch", F.lit(number)).write.mode("append").partitionBy("batch").parquet(f"{root}/messages")
    messages = spark.read.schema(update_schema().add("batch", "integer")).parquet(f"{root}/messages")
    touched = stored(touched_customers(messages.where(F.col("batch") == number).drop("batch")), "touched")
    if not touched.isEmpty():
        recompute_customers(raw, messages.drop("batch"), touched, root, version, number)


def refresh_from_stream(raw: DataFrame, stream: DataFrame, root: str, buckets: int = BUCKETS, available_now: bool = True) -> None:
    """Apply a stream of corrections to the silver tables under ``root``, which the first run fills from the raw rows.

    Stops after what has arrived, or goes on until it is stopped if ``available_now`` is false.
    """
    start_silver(raw, root, buckets)
    writer = stream.writeStream.option("checkpointLocation", f"{root}/_stream").foreachBatch(
        lambda batch, number: apply_batch(raw, batch, number, root))
    (writer.trigger(availableNow=True) if available_now else writer).start().awaitTermination()
