"""Correction feed: upserts are idempotent and refreshes touch only named customers."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from panelforge import jobs
from panelforge.plans import refresh
from panelforge.plans.layers import BANKING_DDL
from panelforge.plans.refresh import personal_changes
from panelforge.sources.buckets import current_version, read_buckets


def test_change_set_classifies_rows(spark):
    # Made-up personal rows for the test.
    ddl = "Id_do_Cliente string, Nome string, Idade bigint, SSN string, Profissao string"
    a = spark.createDataFrame([("c1", "Ann", 30, "1", "Nurse"), ("c2", "Bo", 40, "2", None),
                               (None, "X", 1, None, None)], ddl)
    b = spark.createDataFrame([("c1", "Ann", 31, "1", "Nurse"), ("c3", "Cy", 20, "3", "Cook"),
                               (None, "X", 1, None, None)], ddl)
    got = {r[0]: (r[1], list(r[2])) for r in personal_changes(a, b).collect()}
    assert got == {"c1": ("changed", ["Idade"]), "c2": ("removed", []), "c3": ("added", [])}


def test_bucketed_refresh_survives_a_stop_and_rewrites_only_touched_buckets(spark, data_root, tmp_path, monkeypatch):
    folder, root = os.path.join(data_root, "sf0.001"), str(tmp_path)
    raw, feed = jobs.raw_rows(spark, folder), jobs.update_rows(spark, folder)
    one = feed.where(F.col("customer_id") == feed.where("month is not null").first()["customer_id"])

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    before = refresh.bucketed_banking(raw, one.limit(0), root, 8)
    assert before.where("rewritten").isEmpty() and before.count() == raw.count()
    before = rows(before.drop("rewritten"))

    # A stop after the first table's buckets were written, before the switch.
    with monkeypatch.context() as stop:
        stop.setattr(refresh, "personal_table", lambda bronze: bronze.select(F.raise_error(F.lit("stopped")).alias("Id_do_Cliente")))
        with pytest.raises(Exception):
            refresh.refresh_silver(raw, one, root)
    version = current_version(spark, root)
    assert rows(read_buckets(spark, root, "dados_bancarios", BANKING_DDL, version).drop("run")) == before

    after = refresh.bucketed_banking(raw, one, root)
    assert after.where("rewritten").select("bucket").distinct().count() == 1
    named = one.first()["customer_id"]
    assert rows(after.where(F.col("Id_do_Cliente") != named).drop("rewritten")) == [
        r for r in before if r[0] is not None and r[0] != named]
    again = refresh.bucketed_banking(raw, one, root)
    assert again.where("rewritten").isEmpty() and rows(again.drop("rewritten")) == rows(after.drop("rewritten"))
