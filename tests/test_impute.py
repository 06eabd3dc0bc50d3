"""Per-entity operators: hand-worked cases and brute-force comparisons with pandas.

Blocks are made tiny (a few rows) so that almost every entity spans several
blocks and the carries between blocks are exercised.
"""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.operators import impute as I
from panelforge.operators.blocks import partition_by_block, with_block
from panelforge.operators.scan import Scan, scan_columns
from panelforge.operators.stats import group_medians, group_modes

TINY = 3


def frame(spark, values, key="a", dtype="double"):
    rows = [(1, i, key, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"src int, line_no long, k string, v {dtype}")


def col(df, c="v"):
    return [r[c] for r in df.orderBy("src", "line_no").select(c).collect()]


def test_mode_overwrite_cases(spark):
    assert col(I.mode_overwrite(frame(spark, ["b", "a", "b", "a"], dtype="string"), ["v"], "k", block_rows=TINY)) == ["a"] * 4
    assert col(I.mode_overwrite(frame(spark, ["", "x"], dtype="string"), ["v"], "k", block_rows=TINY)) == ["", ""]
    assert col(I.mode_overwrite(frame(spark, [None], dtype="string"), ["v"], "k", block_rows=TINY)) == [None]


def test_mode_fill_cases(spark):
    got = col(I.mode_fill(frame(spark, ["b", None, "a", "b"], dtype="string"), ["v"], "k", "dflt", block_rows=TINY))
    assert got == ["b", "b", "a", "b"]
    assert col(I.mode_fill(frame(spark, [None], dtype="string"), ["v"], "k", "dflt", block_rows=TINY)) == ["dflt"]


def test_median_fill_cases(spark):
    assert col(I.median_fill(frame(spark, [1.0, None, 4.0]), ["v"], "k", block_rows=TINY)) == [1.0, 2.5, 4.0]
    assert col(I.median_fill(frame(spark, [None]), ["v"], "k", block_rows=TINY)) == [0.0]


def test_interpolation_case(spark):
    got = col(I.interpolate_linear(frame(spark, [None, 10.0, None, None, 16.0, None]), ["v"], "k", block_rows=TINY))
    assert got == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]


def test_backfill_crosses_entities(spark):
    rows = [(1, 0, "A", None), (1, 1, "A", None), (1, 2, "B", 500.0), (1, 3, "B", None)]
    df = spark.createDataFrame(rows, "src int, line_no long, k string, v double")
    ff = I.forward_fill(df, ["v"], "k", block_rows=TINY)
    assert col(I.backfill_global(ff, ["v"], block_rows=TINY)) == [500.0, 500.0, 500.0, 500.0]
    assert col(I.fill_both_ways(df, ["v"], "k", block_rows=TINY)) == [None, None, 500.0, 500.0]


def test_masked_median_both_ways(spark):
    df = frame(spark, [100.0, None, 0.0, 300.0])
    faulty = F.col("v").isNull() | (F.col("v") == 0)
    assert col(I.masked_median_fill(df, "v", "k", faulty, block_rows=TINY)) == [100.0, 0.0, 0.0, 300.0]
    donors = F.col("v").isNotNull() & (F.col("v") != 0)
    got = col(I.masked_median_fill(df, "v", "k", faulty, donors, block_rows=TINY))
    assert got == [100.0, 200.0, 200.0, 300.0]


def test_outlier_repairs(spark):
    assert col(I.repair_outliers_median(frame(spark, [2.0, 920.0, 3.0]), "v", "k", 0, 10, block_rows=TINY)) == [2, 2, 3]
    ff = I.forward_fill(frame(spark, [4.0, 99.0, None, 6.0]), ["v"], "k", block_rows=TINY)
    assert col(I.repair_outliers_median(ff, "v", "k", 0, 28, block_rows=TINY)) == [4, 5, 5, 6]
    assert col(I.repair_outliers_carry(frame(spark, [1800.0, 30.0, None, 31.0]), "v", "k", 0, 56,
                                       block_rows=TINY)) == [30, 30, 30, 31]
    assert col(I.repair_outliers_carry(frame(spark, [57.0]), "v", "k", 0, 56, block_rows=TINY)) == [0]


def test_null_keys_are_left_out(spark):
    rows = [(1, 0, None, 1.0), (1, 1, None, None), (1, 2, "a", 2.0)]
    df = spark.createDataFrame(rows, "src int, line_no long, k string, v double")
    assert col(I.forward_fill(df, ["v"], "k", block_rows=TINY)) == [None, None, 2.0]
    assert col(I.median_fill(df, ["v"], "k", block_rows=TINY)) == [None, None, 2.0]


def random_panel(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        src = 0 if i < n // 3 else 1
        k = rnd.choice(["a", "b", "c", "d", "HOT", "HOT", "HOT", "HOT", None])
        v = None if rnd.random() < 0.45 else float(rnd.randint(0, 12))
        rows.append((src, i, k, v, rnd.choice([1, 2, 3, 4, None])))
    return pd.DataFrame(rows, columns=["src", "line_no", "k", "v", "mo"])


@pytest.mark.parametrize("seed,block", [(1, 2), (2, 5), (3, 64)])
def test_scans_match_pandas(spark, seed, block):
    pdf = random_panel(seed)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "src long, line_no long, k string, v double, mo long")
    df = partition_by_block(with_block(df, "line_no", block)).withColumn("_mo", F.coalesce("mo", F.lit(13)))
    arr = scan_columns(df, Scan("k"), ffill={"ff": "v"}, bfill={"bf": "v"}, rownum="rn", interp={"ip": "v"})
    cal = scan_columns(df, Scan("k", segment=("_mo", "src", "_blk")), ffill={"cf": "v"}, rownum="crn", tag="c")
    glob = scan_columns(df, Scan(None), bfill={"gb": "v"}, tag="g")
    got = arr.join(cal.select("line_no", "cf", "crn"), "line_no").join(glob.select("line_no", "gb"), "line_no")
    got = got.toPandas().set_index("line_no").sort_index()

    want = pd.DataFrame(index=pdf.line_no)
    for k, g in pdf[pdf.k.notna()].groupby("k"):
        g = g.sort_values(["src", "line_no"])
        want.loc[g.line_no, "ff"] = g.v.ffill().values
        want.loc[g.line_no, "bf"] = g.v.bfill().values
        want.loc[g.line_no, "rn"] = np.arange(1, len(g) + 1)
        want.loc[g.line_no, "ip"] = g.v.reset_index(drop=True).interpolate("linear").ffill().bfill().values
        c = g.assign(m=g.mo.fillna(13)).sort_values(["m", "src", "line_no"])
        want.loc[c.line_no, "cf"] = c.v.ffill().values
        want.loc[c.line_no, "crn"] = np.arange(1, len(c) + 1)
    want["gb"] = pdf.sort_values(["src", "line_no"]).v.bfill().values
    for c in ["ff", "bf", "rn", "ip", "cf", "crn", "gb"]:
        a = pd.to_numeric(got[c], errors="coerce").astype(float).values
        b = want[c].astype(float).values
        assert np.allclose(a, b, equal_nan=True), c
    assert len(got) == len(pdf)


def test_modes_and_medians_match_pandas(spark):
    pdf = random_panel(7, 500)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "src long, line_no long, k string, v double, mo long")
    modes = group_modes(df, "k", numeric={"m": F.col("v")}).toPandas().set_index("k")["m"]
    meds = group_medians(df, "k", {"d": F.col("v")}, partitions=7).toPandas().set_index("k")["d"]
    nn = pdf[pdf.k.notna()]
    for k, g in nn.groupby("k"):
        vals = g.v.dropna()
        assert modes.get(k) == (vals.mode().min() if len(vals) else None)
        assert meds.get(k) == (vals.median() if len(vals) else None)


def test_results_do_not_depend_on_partitioning(spark):
    pdf = random_panel(11)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "src long, line_no long, k string, v double, mo long")
    a = I.fill_both_ways(df, ["v"], "k", block_rows=2).orderBy("line_no").collect()
    b = I.fill_both_ways(df.repartition(5), ["v"], "k", block_rows=1000).orderBy("line_no").collect()
    assert a == b
