"""Aggregates for dashboards and profiling.

All are grouped aggregates with map-side partial aggregation; none keeps a
group's rows in memory.  Money is summed as exact decimals so results do not
depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c) -> Column:
    """Mean of money values (2 places) summed exactly, as double."""
    x = _c(c).cast(MONEY)
    return F.sum(x).cast("double") / F.count(x)


def exact_sum(c) -> Column:
    return F.sum(_c(c).cast(MONEY)).cast("double")


def distinct_entities(df: DataFrame, key: str, out: str = "customers") -> DataFrame:
    """Exact number of distinct non-null keys, one row."""
    return df.agg(F.count_distinct(F.col(key)).alias(out))


def class_distribution(df: DataFrame, key: str, cls: str, out_cls: str = "score",
                       with_total: bool = False) -> DataFrame:
    """Distinct keys per class and their share of all distinct keys.

    The total comes from the same grouping-sets aggregate as the classes,
    so no join or second scan is needed.
    """
    pairs = df.where(F.col(key).isNotNull()).select(key, cls).distinct()
    agg = (pairs.rollup(cls).agg(F.count_distinct(F.col(key)).alias("customers"),
                                 F.grouping_id().alias("_g")))
    total = F.max(F.when(F.col("_g") == 1, F.col("customers"))).over(Window.partitionBy(F.lit(1)))
    extra = [F.col("_total").cast("long").alias("total_customers")] if with_total else []
    return (agg.withColumn("_total", total).where(F.col("_g") == 0)
               .select(F.col(cls).alias(out_cls), *extra, F.col("customers").cast("long"),
                       (F.col("customers") / F.col("_total")).cast("double").alias("share")))


def mean_by_class(df: DataFrame, cls: str, value: str, out_cls: str = "score") -> DataFrame:
    """Row count and row-weighted mean of ``value`` per class (null class is a class)."""
    return df.groupBy(F.col(cls).alias(out_cls)).agg(
        F.count(F.lit(1)).alias("rows"), exact_mean(value).alias("mean_income"))


def grain_safe_rollup(df: DataFrame, key: str, cls: str, value: str, out_cls: str = "score") -> DataFrame:
    """Per class: naive row sum beside a per-key sum/mean that counts each key once.

    Each key contributes its largest value within the class.
    """
    per_key = (df.where(F.col(key).isNotNull())
                 .groupBy(cls, key)
                 .agg(F.max(value).alias("_one"), F.sum(F.col(value).cast(MONEY)).alias("_rows_sum")))
    return per_key.groupBy(F.col(cls).alias(out_cls)).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_rows_sum").cast("double").alias("row_sum"),
        exact_sum("_one").alias("customer_sum"),
        exact_mean("_one").alias("customer_mean"))


def binned_histogram(df: DataFrame, value, lo: int, hi: int, width: int) -> DataFrame:
    """Counts in bins [lo, lo+width), ..., the last bin closed at ``hi``; empty bins kept.

    The bin list is generated from the parameters (a fixed, tiny table), and
    values are bucketed and partially aggregated before any shuffle.
    """
    x = _c(value)
    nbins = (hi - lo) // width
    b = F.when(x == hi, F.lit(nbins - 1)).otherwise(F.floor((x - lo) / width)).cast("long")
    counts = (df.where(x.between(lo, hi)).groupBy(b.alias("_bin")).agg(F.count(F.lit(1)).alias("rows")))
    spark = df.sparkSession
    bins = spark.range(nbins).select(F.col("id").alias("_bin"))
    out = bins.join(F.broadcast(counts), "_bin", "left")
    return out.select((F.lit(lo) + F.col("_bin") * width).cast("long").alias("bin_lo"),
                      (F.lit(lo) + (F.col("_bin") + 1) * width).cast("long").alias("bin_hi"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def max_in_band(df: DataFrame, value, lo, hi) -> DataFrame:
    """Largest value within [lo, hi] and how many rows hold it (null and 0 if none)."""
    x = _c(value)
    per_value = df.where(x.between(lo, hi)).groupBy(x.alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.max("_x").cast("double").alias("max_value"),
                         F.coalesce(F.max_by("_n", "_x"), F.lit(0)).cast("long").alias("rows"))


def band_persistence(df: DataFrame, key: str, value, lo, hi) -> DataFrame:
    """Per key with any value in [lo, hi]: rows in band, rows valued, all rows."""
    x = _c(value)
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count_if(x.between(lo, hi)).alias("in_band"), F.count(x).alias("valued"),
                   F.count(F.lit(1)).alias("rows"))
              .where(F.col("in_band") > 0))


def approx_distinct(df: DataFrame, key: str, rsd: float = 0.01, out: str = "approx_customers") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys in fixed memory."""
    return df.agg(F.approx_count_distinct(F.col(key), rsd).cast("double").alias(out))


def approx_quantiles_by_class(df: DataFrame, cls: str, value: str, fractions=(0.25, 0.5, 0.75),
                              accuracy: int = 10000, out_cls: str = "score") -> DataFrame:
    """Exact row counts and approximate quantiles (rank error <= 1/accuracy) per class."""
    q = F.percentile_approx(F.col(value), list(fractions), accuracy)
    names = [f"q{int(round(f * 100))}" for f in fractions]
    agg = (df.where(F.col(value).isNotNull()).groupBy(F.col(cls).alias(out_cls))
             .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")))
    return agg.select(out_cls, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
