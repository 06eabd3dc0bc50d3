"""Raw rows that can't be placed in the panel: copies, lost customers, unreadable months."""

from pyspark.sql import functions as F

from panelforge.plans.audits import flag_raw_problems, quarantine
from panelforge.sources.extracts import RAW_FIELDS


def extract(spark, rows):
    """Made-up rows of (src, line_no, customer, month, name); the other fields are the same everywhere."""
    named = spark.createDataFrame(rows, "src int, line_no bigint, customer_id string, month string, name string")
    rest = [F.lit("7").alias(f) for f in RAW_FIELDS if f not in named.columns]
    return named.select("*", *rest).select("src", "line_no", *RAW_FIELDS)


def test_finding_copies_never_broadcasts_the_rows(spark):
    # Every row has a digest, so a broadcast of them would pass the whole table through the driver.
    flagged = flag_raw_problems(extract(spark, [(0, 1, "a", "May", "x")]))
    assert "Broadcast" not in flagged._jdf.queryExecution().sparkPlan().toString()


def test_quarantine_lists_every_reason_of_a_row(spark):
    rows = [(0, 1, "a", "May", "x"), (0, 2, None, "may", None), (1, 1, "a", "May", "x"), (1, 2, None, "may", None),
            (1, 3, "a", "May", None), (1, 4, "a", "May", "x")]
    bad, good = quarantine(flag_raw_problems(extract(spark, rows)))
    assert {(r["src"], r["line_no"]): r["reasons"] for r in bad.collect()} == {
        (0, 2): ["null_customer", "unknown_month"], (1, 1): ["repeated_line"],
        (1, 2): ["null_customer", "unknown_month", "repeated_line"], (1, 4): ["repeated_line"]}
    assert {(r["src"], r["line_no"]) for r in good.collect()} == {(0, 1), (1, 3)}
    assert "Broadcast" not in bad._jdf.queryExecution().sparkPlan().toString()
