"""Compare the distributions of columns between two parts of a table, exactly and at any size.

Distinct values are counted first and spread over tasks by value ranges.  The counts of
the ranges before give each range its start, so no task sees a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import shuffle_partitions, stored


def largest_gaps(df: DataFrame, first: str, columns: list[str]) -> DataFrame:
    """(column, first_n, second_n, distance, at_value): the two-sample Kolmogorov-Smirnov distance of each column.

    ``first`` is a condition that tells the rows of the first part from those of the
    second.  ``distance`` is the largest difference between the shares of non-null
    values up to some value, and ``at_value`` the smallest value where it is reached.  Both are
    null if a part has no values.
    """
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])
    values = df.select(F.expr(first).alias("_in_first"), F.explode(items).alias("x")).select("_in_first", "x.*")
    counts = values.where("v is not null and not isnan(v)").groupBy("column", "v").agg(
        F.count_if("_in_first").alias("a"), F.count_if(~F.col("_in_first")).alias("b"))
    ranged = stored(counts.repartitionByRange(shuffle_partitions(df.sparkSession), "column", "v")
                          .withColumn("part", F.spark_partition_id()), "value-counts")
    column = Window.partitionBy("column")
    before = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("column", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "column", "part", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_start") for s in "ab"],
        *[F.sum(s).over(column).alias(f"{s}_all") for s in "ab"])
    upto = Window.partitionBy("column", "part").orderBy("v")
    running = ranged.join(starts, ["column", "part"]).withColumns({f"{s}_upto": F.col(f"{s}_start") + F.sum(s).over(upto) for s in "ab"})
    # Whole numbers in proportion to the difference of the shares, so that ties are exact.
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a_upto", "b_upto", "a_all", "b_all")}
    gap = F.abs(exact["a_upto"] * exact["b_all"] - exact["b_upto"] * exact["a_all"])
    shares = F.abs(F.try_divide("a_upto", "a_all") - F.try_divide("b_upto", "b_all"))
    largest = running.withColumns({"gap": gap, "distance": shares}).groupBy("column").agg(
        F.first("a_all").alias("a_all"), F.first("b_all").alias("b_all"),
        F.max_by(F.struct("distance", "v"), F.struct(F.col("gap"), -F.col("v"))).alias("at"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(largest, "column", "left").select(
        "column", F.coalesce("a_all", F.lit(0)).alias("first_n"), F.coalesce("b_all", F.lit(0)).alias("second_n"),
        "at.distance", F.when(F.col("at.distance").isNotNull(), F.col("at.v")).alias("at_value"))
