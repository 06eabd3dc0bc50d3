"""Scalar expressions against hand-worked values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge import functions as PF
from panelforge.plans.credit import NAME_CHARS


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {dtype}")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_name_scrub_and_title(spark):
    got = one_column(spark, ["ana j.smith-o'neil3", "José", "", None, "a\tb c", "MARY-ANN o'hara"],
                     lambda c: PF.title_case(PF.keep_chars(c, NAME_CHARS)))
    assert got == ["Ana J.Smithoneil", "Jos", "", None, "A\tB C", "Maryann Ohara"]


def test_title_case_breaks_at_any_non_letter(spark):
    got = one_column(spark, ["j.smith", "x2y", "  lead", "a..b"], PF.title_case)
    assert got == ["J.Smith", "X2Y", "  Lead", "A..B"]


def test_occupation_scrub(spark):
    def expr(c):
        return PF.sentinels_to_null(PF.strip_whitespace(PF.symbols_to_space(c)))
    got = one_column(spark, ["Data_Analyst", "____", "Valor ausente", " Nurse\t", "Media_Manager"], expr)
    assert got == ["Data Analyst", None, None, "Nurse", "Media Manager"]


def test_strip_removes_every_kind_of_whitespace(spark):
    got = one_column(spark, [" \t x y　\n", " "], PF.strip_whitespace)
    assert got == ["x y", ""]


@pytest.mark.parametrize("text,digits,decimal", [
    ("-31_", 31.0, 31.0), ("7.0", 70.0, 7.0), ("_", None, None), ("-6.5", 65.0, 6.5),
    ("7.5_", 75.0, 7.5), ("1.2.3", 123.0, None), (None, None, None),
])
def test_numeric_scrubs(spark, text, digits, decimal):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(PF.coerce_numeric(PF.scrub_digits("t")), PF.coerce_numeric(PF.scrub_decimal("t"))).first()
    assert (row[0], row[1]) == (digits, decimal)


def test_coerce_numeric_rejects_what_a_plain_cast_accepts(spark):
    got = one_column(spark, ["1d", "0x1p3", "NaN", "1_000", " 12 ", "-4.5", ".5", "1e3", "", "5.", "1e999"],
                     PF.coerce_numeric)
    assert got == [None, None, None, None, 12.0, -4.5, 0.5, 1000.0, None, 5.0, None]


def test_round_half_even_scales_like_numpy(spark):
    values = [1.015, -4.5, 2.675, 0.125, 1234.565, 0.005, 7.0]
    got = one_column(spark, values + [None], lambda c: PF.round_half_even(c, 2), "double")
    assert got == [float(np.round(v, 2)) for v in values] + [None]
    assert got[0] == 1.01
    got0 = one_column(spark, [2.5, 3.5, -2.5, None], lambda c: PF.to_nullable_int(c), "double")
    assert got0 == [2, 4, -2, None]


def test_duration_to_months(spark):
    got = one_column(spark, ["22 Years and 1 Months", "3 Years", "22 years and 1 months", None,
                             "0 Years and 11 Months"], PF.duration_to_months)
    assert got == [265.0, None, None, None, 11.0]


def test_month_number_and_labels(spark):
    got = one_column(spark, ["March", "march", " March", "13", None, "December"], PF.month_number)
    assert got == [3, None, None, None, None, 12]
    codes = one_column(spark, ["No", "Yes", "NM", "yes", "?", None, " No"], PF.encode_labels)
    assert codes == [0, 1, 2, None, None, None, None]


def test_cell_rules(spark):
    df = spark.createDataFrame([(-3, ""), (5, "Good"), (None, None)], "n long, s string")
    rows = df.select(PF.clamp_lower("n", 0), PF.null_out_of_range("n", 0, 4), PF.blank_to_label("s"),
                     PF.fill_constant("n", 0)).collect()
    assert [tuple(r) for r in rows] == [(0, None, "Not Specific", -3), (5, None, "Good", 5),
                                        (None, None, None, 0)]


def test_missing_tokens_are_exact(spark):
    got = one_column(spark, ["NA", "na", " NA", "N/A", "#N/A N/A", "", "None", "x"], PF.null_tokens)
    assert got == [None, "na", " NA", None, None, None, None, "x"]
