"""Identities by SSN: customer ids that share one, and rows that lost their customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions.text import scrub_digits
from panelforge.operators.graph import connected_components
from panelforge.operators.stats import group_modes
from panelforge.plans.credit import KEY
from panelforge.sources.extracts import RAW_FIELDS

# Stands in for the customer of rows whose link was lost.
PLACEHOLDER = "CL0000000000"


def shared_ssn_groups(raw: DataFrame) -> DataFrame:
    """Customers in a group of two or more linked directly or transitively by a 9-digit SSN."""
    ssn = scrub_digits("ssn")
    edges = (raw.where(F.col(KEY).isNotNull())
                .select(KEY, F.when(F.length(ssn) == 9, ssn).alias("_ssn")))
    comp = connected_components(edges, KEY, "_ssn")
    return (comp.where(F.col("size") >= 2)
                .select(F.col(KEY).alias("customer_id"), F.col("component").alias("group_id"),
                        F.col("size").cast("long").alias("group_size")))


def relink_lost_customers(raw: DataFrame) -> DataFrame:
    """Give rows without a customer back to the only customer whose settled SSN is theirs.

    ``link`` tells rows that were ``kept``, ``relinked``, ``ambiguous`` (several customers
    match) and ``unmatched``.  Only lost rows are joined, by SSN, so the placeholder's rows
    spread over all tasks.
    """
    lost = F.coalesce(F.col(KEY) == PLACEHOLDER, F.lit(True))
    settled = group_modes(raw.where(~lost), KEY, text={"settled": scrub_digits("ssn")})
    owners = settled.where(F.length("settled") == 9).groupBy("settled").agg(F.min(KEY).alias("owner"), F.count(F.lit(1)).alias("owners"))
    found = raw.where(lost).join(owners, scrub_digits("ssn") == F.col("settled"), "left")
    link = F.when(F.col("owners") == 1, "relinked").when(F.col("owners") > 1, "ambiguous").otherwise("unmatched")
    relinked = found.withColumn("link", link).withColumn(KEY, F.when(F.col("owners") == 1, F.col("owner")).otherwise(F.col(KEY)))
    columns = ["src", "line_no", "link", *RAW_FIELDS]
    return raw.where(~lost).withColumn("link", F.lit("kept")).select(*columns).unionByName(relinked.select(*columns))
