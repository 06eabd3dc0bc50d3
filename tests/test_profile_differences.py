"""The report on where the coded and the documented cleaning disagree."""

from pyspark.sql import functions as F

from panelforge.plans.audits import profile_differences
from panelforge.sources.extracts import RAW_FIELDS


def extract(spark, rows):
    """Made-up rows of (src, line_no, customer, month, age); the other fields are the same everywhere."""
    named = spark.createDataFrame(rows, "src int, line_no bigint, customer_id string, month string, age string")
    rest = [F.lit("7").alias(f) for f in RAW_FIELDS if f not in named.columns]
    return named.select("*", *rest).select("src", "line_no", *RAW_FIELDS)


def test_rows_are_compared_where_their_customer_is(spark):
    report = profile_differences(extract(spark, [(0, 1, "a", "May", "30"), (1, 1, "a", "June", "31")]))
    assert "hashpartitioning(src" not in report._jdf.queryExecution().executedPlan().toString()


def test_rows_of_small_large_and_missing_customers_count(spark):
    # The coded cleaning drops the sign of an age, the documented one finds none in range and takes 0.
    # Customer "b" has more rows than a block holds.
    rows = [(1, 1, "a", "May", "-30"), (1, 2, None, "May", "-30"), *[(1, n, "b", "May", "-30") for n in range(3, 8)]]
    report = profile_differences(extract(spark, rows), block_rows=3).collect()
    differing = {r["column"]: r["differing"] for r in report}
    assert len(report) == 28 and differing["Idade"] == 6 and differing["Nome"] == 0
