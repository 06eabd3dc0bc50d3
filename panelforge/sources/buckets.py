"""Tables stored in buckets of customers that are replaced as a set.

A refresh writes its buckets to a folder of its own (``run=...``) and then appends
one file to the ``versions`` table, which says which run holds each bucket.  That
file is the switch: readers see either all new buckets of all tables or none.  What
a stopped refresh left behind is in no version and never read, and buckets that a
refresh doesn't touch keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelforge.session import path_exists

VERSIONS_DDL = "version bigint, applied_upto bigint, bucket int, run string"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def current_version(spark: SparkSession, root: str) -> list[Row]:
    """One row per bucket of the newest complete version, none if there is no version yet."""
    path = f"{root}/versions"
    if not path_exists(spark, path):
        return []
    versions = spark.read.schema(VERSIONS_DDL).parquet(path)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).orderBy("bucket").collect()


def read_buckets(spark: SparkSession, root: str, table: str, ddl: str, version: list[Row]) -> DataFrame:
    """Rows of a table in the given buckets, with ``run`` and ``bucket``; other files are pruned."""
    rows = spark.read.schema(f"{ddl}, run string, bucket int").parquet(f"{root}/silver/{table}")
    return rows.where(F.concat_ws("/", "run", "bucket").isin([f"{v['run']}/{v['bucket']}" for v in version]))


def replace_buckets(spark: SparkSession, root: str, tables: dict[str, DataFrame], key: str, changed: set[int],
                    version: list[Row], buckets: int, applied_upto: int | None) -> list[Row]:
    """Write the changed buckets of all tables, then switch readers to them; returns the new version."""
    run = uuid.uuid4().hex
    for name, rows in tables.items():
        # A rebalance splits a bucket that one customer fills over several tasks and files.
        rows.withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", F.col("bucket")).write.partitionBy(
            "bucket").parquet(f"{root}/silver/{name}/run={run}")
    runs = {v["bucket"]: v["run"] for v in version} | dict.fromkeys(changed, run)
    number = version[0]["version"] + 1 if version else 0
    spark.createDataFrame([(number, applied_upto, b, r) for b, r in sorted(runs.items())], VERSIONS_DDL).coalesce(
        1).write.mode("append").parquet(f"{root}/versions")
    return current_version(spark, root)
