"""Layer writes: repeatable refresh, exact CSV round trip, restart from bronze."""

import os
import tempfile

from pyspark.sql import functions as F

import pytest

from panelforge.plans.checks import InvariantViolation
from panelforge.session import stored
from panelforge import jobs
from panelforge.plans import layers


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up values chosen to break naive CSV handling.
    rows = [("a,b", 'say "hi"', " padded ", "tab\there", "line\nbreak", 0.1 + 0.2, 1.23456785e7, -0.0),
            ("", None, "x", "y", "z", 5e-324, 1e300, None)]
    ddl = "a string, b string, c string, d string, e string, x double, y double, z double"
    df = spark.createDataFrame(rows, ddl)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    back = layers.csv_roundtrip(spark, df, path, ddl).collect()
    want = [tuple(r) for r in df.collect()]
    want = [tuple(None if v == "" else v for v in r) for r in want]
    assert sorted(map(tuple, back), key=str) == sorted(want, key=str)


def test_banking_has_no_personal_field(spark, data_root):
    bronze = jobs._bronze(spark, os.path.join(data_root, "sf0.001"))
    cols = layers.banking_table(bronze).columns
    assert not {"Nome", "Idade", "SSN", "Profissao", "src", "line_no"} & set(cols)
    assert len(cols) == 24


def test_personal_table_unique_and_join_keeps_facts(spark, data_root):
    bronze = jobs._bronze(spark, os.path.join(data_root, "odd"))
    personal = layers.personal_table(bronze)
    assert personal.count() == personal.select("Id_do_Cliente").distinct().count()
    joined = layers.personal_banking_join(bronze, personal)
    assert joined.count() == bronze.where(F.col("Id_do_Cliente").isNotNull()).count()


def test_a_broken_rule_blocks_publication(spark, data_root, tmp_path):
    raw = jobs.raw_rows(spark, os.path.join(data_root, "sf0.001")).limit(60)
    bronze = stored(layers.clean_panel(raw), "bronze").withColumn("Idade", F.lit(99).cast("long"))
    with pytest.raises(InvariantViolation):
        layers.publish_silver(spark, bronze, str(tmp_path))
    assert not os.listdir(tmp_path)
