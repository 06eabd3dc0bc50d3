"""Exact per-key mode and median, safe for keys of any size.

Both start from (key, value) counts, which Spark pre-aggregates on the map
side, so a key holding a third of the table ships one row per distinct value
and mapper instead of its rows.  Neither collects a group into one buffer:

* mode: the most frequent value (ties to the smallest) is a ``min`` over
  ``struct(-count, value)``, itself a partially aggregated reduction;
* median: distinct values are range-partitioned by (key, value), so a key
  with many distinct values spans many partitions; per-partition counts give
  each partition's rank offset, and only the one or two middle ranks are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import shuffle_partitions, stored


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_modes(df: DataFrame, key: str, text: dict[str, Column] | None = None,
                numeric: dict[str, Column] | None = None) -> DataFrame:
    """One row per non-null key with the mode of each given expression.

    Nulls do not vote; ties go to the smallest value (code-point order for
    text, numeric order for numbers); a key with no votes gets null.
    Numeric modes are returned as double.
    """
    text, numeric = dict(text or {}), dict(numeric or {})
    items = []
    for name, col in text.items():
        items.append(F.struct(F.lit(name).alias("_name"), F.lit(None).cast("double").alias("_n"),
                              _c(col).cast("string").alias("_s")))
    for name, col in numeric.items():
        items.append(F.struct(F.lit(name).alias("_name"), _c(col).cast("double").alias("_n"),
                              F.lit(None).cast("string").alias("_s")))
    long = (df.where(F.col(key).isNotNull())
              .select(F.col(key), F.explode(F.array(*items)).alias("_e"))
              .select(key, "_e.*")
              .where(F.col("_n").isNotNull() | F.col("_s").isNotNull()))
    counts = long.groupBy(key, "_name", "_n", "_s").agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(key, "_name").agg(
        F.min(F.struct((-F.col("_c")).alias("c"), F.col("_n").alias("n"), F.col("_s").alias("s"))).alias("_m"))
    out = [F.max(F.when(F.col("_name") == n, F.col("_m.s"))).alias(n) for n in text]
    out += [F.max(F.when(F.col("_name") == n, F.col("_m.n"))).alias(n) for n in numeric]
    return best.groupBy(key).agg(*out)


def group_medians(df: DataFrame, key: str, values: dict[str, Column],
                  partitions: int | None = None) -> DataFrame:
    """One row per non-null key with the exact median of each expression.

    Nulls are ignored; an even count gives the mean of the two middle values;
    a key with no values gets null.  Memory per task is bounded by the range
    partition size, not by the largest key.
    """
    parts = partitions or shuffle_partitions(df.sparkSession)
    items = [F.struct(F.lit(n).alias("_name"), _c(c).cast("double").alias("_v")) for n, c in values.items()]
    long = (df.where(F.col(key).isNotNull())
              .select(F.col(key), F.explode(F.array(*items)).alias("_e"))
              .select(key, "_e.*")
              .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    counts = long.groupBy(key, "_name", "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Both reads below must see the same ranges, so the ranged counts are written once.
    ranged = stored(counts.repartitionByRange(parts, key, "_name", "_v")
                          .withColumn("_b", F.spark_partition_id()), "median-counts")
    per_block = ranged.groupBy(key, "_name", "_b").agg(F.sum("_c").alias("_bc"))
    wk = Window.partitionBy(key, "_name")
    per_block = (per_block
                 .withColumn("_before", F.coalesce(
                     F.sum("_bc").over(wk.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .withColumn("_n", F.sum("_bc").over(wk))
                 .drop("_bc"))
    ranked = ranged.join(per_block, [key, "_name", "_b"], "inner")
    local = F.sum("_c").over(Window.partitionBy(key, "_name", "_b").orderBy("_v")
                             .rowsBetween(Window.unboundedPreceding, 0))
    ranked = ranked.withColumn("_end", F.col("_before") + local)
    start = F.col("_end") - F.col("_c") + 1
    r_lo = F.expr("(_n + 1) div 2")
    r_hi = F.expr("_n div 2 + 1")
    ranked = ranked.select(
        key, "_name",
        F.when((start <= r_lo) & (r_lo <= F.col("_end")), F.col("_v")).alias("_lo"),
        F.when((start <= r_hi) & (r_hi <= F.col("_end")), F.col("_v")).alias("_hi"))
    med = ranked.groupBy(key, "_name").agg(((F.max("_lo") + F.max("_hi")) / 2).alias("_med"))
    return med.groupBy(key).agg(*[F.max(F.when(F.col("_name") == n, F.col("_med"))).alias(n)
                                  for n in values])
