"""Settings that keep tasks small however large the tables are."""

from pyspark.sql import functions as F

from panelforge.jobs import prepare_session


def test_a_task_reads_no_more_when_a_table_grows(spark, tmp_path):
    prepare_session(spark)
    path = str(tmp_path / "rows")
    # Digests don't compress, so each of the three files takes about 12 MB.
    spark.range(0, 600_000, 1, 3).select(F.unhex(F.sha2(F.col("id").cast("string"), 512)).alias("digest")).write.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
