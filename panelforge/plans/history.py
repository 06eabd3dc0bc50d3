"""Every version of a customer-month with the time it was in force, and the tables as of a past day."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.blocks import attach_per_key, auto_block_rows, partition_by_block, with_block
from panelforge.operators.report import MONEY
from panelforge.operators.stats import group_modes
from panelforge.plans.credit import KEY, clean_panel, parse_fields
from panelforge.plans.layers import personal_banking_join
from panelforge.plans.updates import UPDATE_KEY, apply_raw_updates, distinct_messages
from panelforge.session import stored
from panelforge.sources.extracts import RAW_FIELDS

COLUMNS = ["src", "line_no", "version", "valid_from", "valid_to", *RAW_FIELDS]


def customer_month_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Raw rows as version 0 and each correction as the next one, in the order of sending.

    Of corrections sent at the same time the highest id counts.  The rows whose
    ``valid_to`` is null are the current state; a raw row without a customer or
    month can't be corrected and stays in force.
    """
    payload = F.struct("update_id", *[f for f in RAW_FIELDS if f not in UPDATE_KEY])
    sent = distinct_messages(updates).groupBy(*UPDATE_KEY, "sent_at").agg(F.max_by(payload, "update_id").alias("_p"))
    order = Window.partitionBy(*UPDATE_KEY).orderBy("sent_at")
    corrections = sent.select(
        *UPDATE_KEY, "_p.*", F.lit(2).alias("src"), F.col("_p.update_id").alias("line_no"),
        F.row_number().over(order).cast("long").alias("version"),
        F.col("sent_at").alias("valid_from"), F.lead("sent_at").over(order).alias("valid_to")).select(*COLUMNS)
    first = sent.groupBy(*UPDATE_KEY).agg(F.min("sent_at").alias("valid_to"))
    started = F.lit(None).cast(updates.schema["sent_at"].dataType)
    originals = raw.join(first, UPDATE_KEY, "left").withColumns({"version": F.lit(0).cast("long"), "valid_from": started})
    return originals.select(*COLUMNS).unionByName(corrections)


def silver_as_of(raw: DataFrame, updates: DataFrame, day: datetime.date) -> DataFrame:
    """Monthly facts with their customer's personal data as they were known at the end of ``day`` (UTC).

    The cleaning learns its fills, modes and medians from that day's rows alone, so later
    corrections never change the result.
    """
    known = updates.where(F.col("sent_at") < F.lit(day + datetime.timedelta(days=1)).cast("timestamp_ntz"))
    # Personal data and facts both read the cleaned rows.
    rows = stored(apply_raw_updates(raw, known).drop("update_id"), "known-rows")
    return personal_banking_join(stored(clean_panel(rows), "as-of"))


def _month_index(moment: str) -> Column:
    """Calendar months since year 0."""
    return F.year(moment) * 12 + F.month(moment) - 1


def _states(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows, settled score and settled income of each customer from month ``at`` on, until their next change.

    A customer's rows are counted once for each month in which a correction changed the
    customer, so those whom no correction names are counted once in all.
    """
    versions = parse_fields(customer_month_history(raw, updates).where(F.col(KEY).isNotNull())).select(
        "src", "line_no", KEY, "credit_score", "_v_income", F.coalesce(_month_index("valid_from"), F.lit(0)).alias("since"),
        _month_index("valid_to").alias("until"))
    # A version that was replaced in the month of its arrival is in no report.
    versions = stored(versions.where("until is null or since < until"), "versions")
    rows = partition_by_block(with_block(versions, "line_no", auto_block_rows(raw)))
    turns = versions.groupBy(KEY).agg(F.collect_set("since").alias("turns"))
    in_force = F.filter("turns", lambda t: (t >= F.col("since")) & (F.col("until").isNull() | (t < F.col("until"))))
    rows = attach_per_key(rows, turns, KEY).withColumn("at", F.explode(in_force)).withColumn("period", F.struct(KEY, "at"))
    settled = group_modes(rows, "period", text={"score": F.col("credit_score")}, numeric={"income": F.col("_v_income")})
    return rows.groupBy("period").agg(F.count(F.lit(1)).alias("n")).join(settled, "period", "left").select("period.*", "n", "score", "income")


def dashboard_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """The dashboard at the end of each calendar month (UTC) in which corrections were sent.

    A report knows only what had been sent by then.  Each change of a customer adds the new
    state and takes back the one before; a report is the sum of all changes up to its month.
    """
    # One number per calendar month of the feed, however many corrections it holds.
    reports = [r[0] for r in updates.select(_month_index("sent_at")).distinct().collect()]
    next_turn = F.lead("at").over(Window.partitionBy(KEY).orderBy("at"))
    turns = F.explode(F.array(F.struct("at", F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    changes = _states(raw, updates).withColumn("until", next_turn).select("score", "income", "n", turns.alias("_t")).select(
        "score", "income", F.col("_t.at").alias("at"), F.col("_t.sign").alias("sign"), (F.col("n") * F.col("_t.sign")).alias("n"))
    per_month = changes.where("at is not null").groupBy("at", "score").agg(
        F.sum("sign").alias("customers"), F.sum(F.col("income").cast(MONEY) * F.col("n")).alias("income"),
        F.sum(F.when(F.col("income").isNotNull(), F.col("n"))).alias("paid"))
    later = F.filter(F.array(*map(F.lit, reports)).cast("array<int>"), lambda r: r >= F.col("at"))
    sums = per_month.withColumn("report", F.explode(later)).groupBy("report", "score").agg(
        *[F.sum(c).alias(c) for c in ("customers", "income", "paid")]).where("customers > 0")
    total = F.sum("customers").over(Window.partitionBy("report"))
    return sums.select(F.make_date(F.floor(F.col("report") / 12).cast("int"), F.col("report") % 12 + 1, F.lit(1)).alias("month"), "score",
                       total.alias("total_customers"), "customers", (F.col("customers") / total).alias("share"),
                       F.try_divide(F.col("income").cast("double"), F.col("paid")).alias("mean_income"))
