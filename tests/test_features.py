"""Model inputs, relinked customers, distribution distances and repeated refreshes."""

import os

from pyspark.sql import functions as F

from panelforge import jobs
from panelforge.operators.distribution import largest_gaps
from panelforge.plans import features, identity, layers
from panelforge.session import stored


def test_later_months_never_change_a_history(spark, data_root):
    raw = jobs.raw_rows(spark, os.path.join(data_root, "sf0.001"))
    later = F.col("month").isin("June", "July", "August", "September", "October", "November", "December")
    changed = raw.withColumns({c: F.when(later, None).otherwise(F.col(c)) for c in ("credit_score", "num_of_delayed_payment", "delay_from_due_date")})
    history = ["src", "line_no", "history_months", "delay_mean", "late_mean", "last_label"]
    upto_june = [features.score_model_features(r).where("month_no <= 6").select(*history) for r in (raw, changed)]
    assert upto_june[0].exceptAll(upto_june[1]).isEmpty() and upto_june[0].where("last_label is not null").count() > 0


def test_relinking_again_relinks_nothing(spark, data_root):
    raw = jobs.raw_rows(spark, os.path.join(data_root, "sf0.001"))
    once = stored(identity.relink_lost_customers(raw), "relinked")
    links = {r["link"]: r["count"] for r in once.groupBy("link").count().collect()}
    assert links["relinked"] > 0 and sum(links.values()) == raw.count()
    assert identity.relink_lost_customers(once.drop("link")).where("link = 'relinked'").isEmpty()


def test_distances_by_hand(spark):
    rows = [(True, 1.0, 5.0, None), (True, 2.0, 5.0, None), (False, 2.0, 5.0, 1.0), (False, 3.0, 5.0, 1.0), (False, None, None, 1.0)]
    df = spark.createDataFrame(rows, "first boolean, a double, same double, one_sided double")
    got = {r[0]: tuple(r)[1:] for r in largest_gaps(df, "first", ["a", "same", "one_sided"]).collect()}
    assert got == {"a": (2, 2, 0.5, 1.0), "same": (2, 2, 0.0, 5.0), "one_sided": (0, 3, None, None)}


def test_refreshing_the_same_rows_changes_nothing(spark, data_root, tmp_path):
    raw = stored(jobs.raw_rows(spark, os.path.join(data_root, "sf0.001")).where("line_no <= 40"), "few-rows")
    first = {r["table"]: r for r in layers.refresh_changes(spark, raw, str(tmp_path)).collect()}
    assert all((r.rows_before, r.removed, r.added) == (0, 0, r.rows_after) for r in first.values())
    # A row that is there twice loses one copy.
    twice = layers.refresh_changes(spark, raw.unionByName(raw.withColumn("line_no", F.col("line_no") + 100)), str(tmp_path)).collect()
    assert all(r.rows_before - r.removed + r.added == r.rows_after for r in twice)
    again = layers.refresh_changes(spark, raw, str(tmp_path)).collect()
    assert {r["table"]: r.rows_after for r in again} == {t: r.rows_after for t, r in first.items()}
    assert next(r for r in again if r["table"] == "bronze").removed >= raw.count()


def test_compared_rows_are_kept_as_short_digests(spark):
    rows = spark.createDataFrame([(None, "a", 0.0), ("a", None, 0.0), ("a", None, -0.0), ("a" * 999, "", None)], "x string, y string, z double")
    found = [bytes(r[0]) for r in layers.row_digests(rows).collect()]
    assert [len(d) for d in found] == [16] * 4
    assert found[1] == found[2] and len(set(found)) == 3
