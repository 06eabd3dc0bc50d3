"""Incremental refresh from the correction feed.

Under the documented cleaning every fill stays inside the customer, so a
customer's silver rows depend only on that customer's raw rows.  A refresh
therefore recomputes just the customers named in corrections and keeps every
other customer's rows as stored.  Only the buckets of those customers are written
again (see ``sources.buckets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.model import dimension_fact_join
from panelforge.plans.credit import KEY, clean_panel
from panelforge.plans.layers import (
    BANKING_COLUMNS, BANKING_DDL, BANKING_TABLE, CUSTOMER, PERSONAL_COLUMNS, PERSONAL_DDL, PERSONAL_TABLE,
    banking_table, personal_table,
)
from panelforge.plans.updates import apply_customer_updates, distinct_messages
from panelforge.session import stored
from panelforge.sources.buckets import bucket_of, current_version, read_buckets, replace_buckets
from panelforge.sources.extracts import null_missing_tokens

PROFILE = "as_documented"
BUCKETS = 32


def touched_customers(updates: DataFrame) -> DataFrame:
    """Distinct customer ids named by any correction; corrections without one add a null."""
    return distinct_messages(updates).select(KEY).distinct()


def rows_of(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw rows of the given customers; a null stands for the rows without one."""
    return df.join(customers, df[KEY].eqNullSafe(customers[KEY]), "left_semi")


def corrected_rows(raw: DataFrame, updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw rows of the given customers with their corrections applied; other customers' rows take no part."""
    named = rows_of(null_missing_tokens(updates), customers)
    # The cleaning reads its rows several times.
    return stored(apply_customer_updates(raw, named, customers).drop("update_id"), "corrected")


def recompute_touched(raw: DataFrame, updates: DataFrame, block_rows: int | None = None):
    """(touched ids, bronze before the corrections, bronze after) for touched customers only."""
    touched = stored(touched_customers(updates), "touched")
    before = clean_panel(rows_of(raw, touched), PROFILE, block_rows)
    after = clean_panel(corrected_rows(raw, updates, touched), PROFILE, block_rows)
    return touched, before, after


def personal_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change set between two personal tables: added, removed or changed customers."""
    fields = [c for c in PERSONAL_COLUMNS if c != CUSTOMER]
    a = before.select(F.col(CUSTOMER).alias("_id_a"), *[F.col(c).alias(f"a_{c}") for c in fields],
                      F.lit(True).alias("_in_a"))
    b = after.select(F.col(CUSTOMER).alias("_id_b"), *[F.col(c).alias(f"b_{c}") for c in fields],
                     F.lit(True).alias("_in_b"))
    j = a.join(b, F.col("_id_a").eqNullSafe(F.col("_id_b")), "full")
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c))
                                      for c in fields]))
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    change = (F.when(F.col("_in_b").isNull(), F.lit("removed"))
               .when(F.col("_in_a").isNull(), F.lit("added"))
               .when(F.size(diffs) > 0, F.lit("changed")))
    out = j.select(F.coalesce(F.col("_id_a"), F.col("_id_b")).alias(CUSTOMER), change.alias("change"),
                   F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("changed_fields"))
    return out.where(F.col("change").isNotNull())


def personal_changes_after_updates(raw: DataFrame, updates: DataFrame,
                                   block_rows: int | None = None) -> DataFrame:
    """Personal-table rows the correction feed adds, removes or changes."""
    _, before, after = recompute_touched(raw, updates, block_rows)
    return personal_changes(personal_table(before), personal_table(after))


def _silver(bronze: DataFrame) -> dict[str, DataFrame]:
    return {BANKING_TABLE: banking_table(bronze), PERSONAL_TABLE: personal_table(bronze)}


def start_silver(raw: DataFrame, root: str, buckets: int = BUCKETS, block_rows: int | None = None) -> list[Row]:
    """The current version of the bucketed silver tables under ``root``, which the first call fills from the raw rows."""
    spark = raw.sparkSession
    version = current_version(spark, root)
    if not version:
        bronze = stored(clean_panel(raw, PROFILE, block_rows), "bronze")
        version = replace_buckets(spark, root, _silver(bronze), CUSTOMER, set(range(buckets)), [], buckets, None)
    return version


def recompute_customers(raw: DataFrame, updates: DataFrame, touched: DataFrame, root: str, version: list[Row], mark: int,
                        block_rows: int | None = None) -> tuple[list[Row], set[int]]:
    """Clean the touched customers again, with all their corrections, and replace their buckets.

    ``mark`` is kept with the new version: it says how far the feed has been applied.
    Returns that version and the buckets that were written again.
    """
    spark, buckets = raw.sparkSession, len(version)
    changed = {r[0] for r in touched.select(bucket_of(KEY, buckets)).distinct().collect()}
    after = _silver(stored(clean_panel(corrected_rows(raw, updates, touched), PROFILE, block_rows), "recomputed"))
    old = [v for v in version if v["bucket"] in changed]
    tables = {}
    for name, ddl in ((BANKING_TABLE, BANKING_DDL), (PERSONAL_TABLE, PERSONAL_DDL)):
        kept = read_buckets(spark, root, name, ddl, old).drop("run", "bucket")
        kept = kept.join(touched, kept[CUSTOMER].eqNullSafe(touched[KEY]), "left_anti")
        tables[name] = kept.unionByName(after[name])
    return replace_buckets(spark, root, tables, CUSTOMER, changed, version, buckets, mark), changed


def refresh_silver(raw: DataFrame, updates: DataFrame, root: str, buckets: int = BUCKETS,
                   block_rows: int | None = None) -> tuple[list[Row], set[int]]:
    """Bring the bucketed silver tables under ``root`` up to date with the corrections.

    The first run stores both tables from the raw rows.  Every run then takes the
    messages with a higher update_id than any applied before and recomputes the
    customers that they name.  A stopped run changes nothing that readers see, and
    the next one does its work again.  Returns the current version and the buckets
    that were written again.
    """
    version = start_silver(raw, root, buckets, block_rows)
    applied = version[0]["applied_upto"]
    fresh = updates if applied is None else updates.where(F.col("update_id") > applied)
    newest = fresh.agg(F.max("update_id")).first()[0]
    if newest is None:
        return version, set()
    touched = stored(touched_customers(fresh), "touched")
    return recompute_customers(raw, updates, touched, root, version, newest, block_rows)


def joined_silver(spark: SparkSession, root: str) -> DataFrame:
    """Every stored banking row of a known customer with the customer's personal data."""
    version = current_version(spark, root)
    facts, people = (read_buckets(spark, root, name, ddl, version).drop("run", "bucket")
                     for name, ddl in ((BANKING_TABLE, BANKING_DDL), (PERSONAL_TABLE, PERSONAL_DDL)))
    return dimension_fact_join(facts, people, CUSTOMER).select(*BANKING_COLUMNS, *[c for c in PERSONAL_COLUMNS if c != CUSTOMER])


def bucketed_banking(raw: DataFrame, updates: DataFrame, root: str, buckets: int = BUCKETS) -> DataFrame:
    """The refreshed banking table with each row's ``bucket`` and whether it was ``rewritten``."""
    version, changed = refresh_silver(raw, updates, root, buckets)
    rows = read_buckets(raw.sparkSession, root, BANKING_TABLE, BANKING_DDL, version)
    return rows.select(*BANKING_COLUMNS, "bucket", F.col("bucket").isin(changed).alias("rewritten"))
