"""A panel without gaps: one cleaned row for every customer and calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.codes import MONTHS
from panelforge.plans.credit import BRONZE_COLUMNS, KEY, bronze_columns
from panelforge.plans.identity import relink_lost_customers
from panelforge.session import stored
from panelforge.sources.extracts import RAW_FIELDS

# ``src`` of the rows added for months that no extract holds.
ADDED = 3


def complete_months(raw: DataFrame) -> DataFrame:
    """Exactly twelve raw rows per customer, empty ones (``delivered`` is false) for months that no extract holds.

    Lost rows are first given back to their customer.  Of several rows for one month a
    row that never lost its customer stays before others, then the one that arrived last.
    Rows without a known customer or a readable month are left out.
    """
    linked = relink_lost_customers(raw).where(F.col("link").isin("kept", "relinked") & F.col("month").isin(*MONTHS))
    # Ranked rows travel as they are; an aggregate would carry each one a second time as its value.
    latest = Window.partitionBy(KEY, "month").orderBy((F.col("link") == "kept").desc(), F.desc("src"), F.desc("line_no"))
    best = linked.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    rows = stored(best.select(KEY, "month", "src", "line_no", *[f for f in RAW_FIELDS if f not in (KEY, "month")],
                              F.lit(True).alias("delivered")), "customer-months")
    held = rows.groupBy(KEY).agg(F.collect_set("month").alias("held"), F.min("line_no").alias("line_no"))
    missing = F.array_except(F.array(*map(F.lit, MONTHS)), "held")
    added = held.select(KEY, F.explode(missing).alias("month"), "line_no", F.lit(ADDED).alias("src"), F.lit(False).alias("delivered"))
    return rows.unionByName(added, allowMissingColumns=True)


def gapless_customer_panel(raw: DataFrame) -> DataFrame:
    """The complete months, cleaned by the documented rules."""
    cleaned = bronze_columns(complete_months(raw), "as_documented")
    return cleaned.select(*[F.col(n).cast(t).alias(n) for n, t in BRONZE_COLUMNS if n not in ("src", "line_no")], "delivered")
