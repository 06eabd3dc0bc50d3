"""Extract files ingested as they land, into the stacked raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.sources.extracts import extract_schema, null_missing_tokens, raw_columns


def extract_stream(spark: SparkSession, landing: str, src: int, with_label: bool,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One landing folder of Parquet extract files, tagged with its source number."""
    reader = spark.readStream.schema(extract_schema(with_label))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).withColumn("src", F.lit(src).cast("int"))


def ingest_stream(spark: SparkSession, test_landing: str, train_landing: str) -> DataFrame:
    """Both landing folders as one stream of raw rows (tokens nulled, all text)."""
    test = extract_stream(spark, test_landing, 0, with_label=False)
    train = extract_stream(spark, train_landing, 1, with_label=True)
    return raw_columns(null_missing_tokens(test.unionByName(train, allowMissingColumns=True)))


def run_append(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Append new rows to a Parquet table; the file sink's log makes each file count once."""
    writer = (stream.writeStream.outputMode("append").format("parquet")
                    .option("path", out_path).option("checkpointLocation", checkpoint))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
