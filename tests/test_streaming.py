"""Streaming jobs equal their batch definitions, across batches and restarts."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from panelforge import jobs
from panelforge.compare import diff_frames
from panelforge.plans.sql_reference import REFERENCE_SQL
from panelforge.streaming import silver
from panelforge.streaming.extracts import ingest_stream, run_append

from conftest import duck_for


def split_feed(spark, folder, parts, target):
    """Write the feed as several files, in an order unlike update_id order."""
    feed = jobs.update_rows(spark, folder).withColumn("_part", F.abs(F.hash("update_id")) % parts)
    paths = []
    for i in range(parts):
        p = os.path.join(target, f"part{i}")
        feed.where(F.col("_part") == i).drop("_part").write.parquet(p)
        paths.append(p)
    return paths


def test_update_volume_matches_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = jobs.stream_update_volume(spark, folder).toPandas()
    want = duck_for(folder).execute(REFERENCE_SQL["stream_update_volume"]).df()
    assert diff_frames(got, want) == []


def test_file_stream_ingest_reads_each_file_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="ingest-")
    dirs = {}
    for name in ("credit_test", "credit_train"):
        dirs[name] = os.path.join(work, name)
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).repartition(2).write.parquet(dirs[name])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run_append(ingest_stream(spark, dirs["credit_test"], dirs["credit_train"]), out, ckpt)
    run_append(ingest_stream(spark, dirs["credit_test"], dirs["credit_train"]), out, ckpt)
    got = spark.read.parquet(out).toPandas()
    want = duck_for(folder).execute(REFERENCE_SQL["ingest_raw_extracts"]).df()
    assert diff_frames(got, want) == []


def test_silver_stream_survives_a_stop_within_a_batch(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="silver-")
    feed, root = os.path.join(work, "feed"), os.path.join(work, "tables")
    updates = jobs.update_rows(spark, folder)
    # Two files with mixed order of messages; some are in both.
    for other in (0, 1):
        updates.where(F.abs(F.hash("update_id")) % 3 != other).coalesce(1).write.mode("append").parquet(feed)
    real, calls = silver.recompute_customers, []

    def stop_at_the_second_batch(*args):
        calls.append(args[-1])
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return real(*args)
    monkeypatch.setattr(silver, "recompute_customers", stop_at_the_second_batch)
    with pytest.raises(StreamingQueryException):
        jobs.stream_silver_refresh(spark, folder, root, feed)
    got = jobs.stream_silver_refresh(spark, folder, root, feed).toPandas()
    assert calls == [0, 1, 1]
    assert diff_frames(got, duck_for(folder).execute(REFERENCE_SQL["stream_silver_refresh"]).df()) == []
    # A batch that was applied already is skipped.
    silver.apply_batch(jobs.raw_rows(spark, folder), updates, 1, root)
    assert len(calls) == 3
