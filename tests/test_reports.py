"""Hand-worked results of reports and of the raw-row quarantine, on rows made up for the tests."""

import os

from panelforge import jobs
from panelforge.plans import audits, reports
from panelforge.sources.extracts import RAW_FIELDS


def raw_of(spark, rows):
    """Raw rows from (src, line_no, fields by name)."""
    ddl = "src int, line_no bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
    return spark.createDataFrame([(src, line, *(fields.get(f) for f in RAW_FIELDS)) for src, line, fields in rows], ddl)


def test_transitions_take_the_last_label_and_bridge_no_gap(spark):
    months = [("January", "Good"), ("January", "Poor"), ("February", "Poor"), ("March", None), ("April", "Good"),
              ("May", "Standard"), ("may", "Good"), ("December", "Good")]
    rows = [(1, i, {"customer_id": "c", "month": m, "credit_score": s}) for i, (m, s) in enumerate(months)]
    rows += [(1, 20, {"customer_id": "d", "month": "June", "credit_score": "Poor"}),
             (1, 21, {"customer_id": "d", "month": "July", "credit_score": "Good"})]
    got = {tuple(r) for r in audits.score_transition_matrix(raw_of(spark, rows)).collect()}
    assert got == {("Poor", "Poor", 1, 0.5), ("Poor", "Good", 1, 0.5), ("Good", "Standard", 1, 1.0)}


def test_loan_kinds_count_each_customer_once(spark):
    rows = [("a", "Good", "Auto Loan, Auto Loan, and Home Loan"), ("a", "Good", "Auto Loan"), ("b", "Good", None),
            ("c", None, "No Loan,, and  Auto Loan"), (None, "Good", "Auto Loan")]
    banking = spark.createDataFrame(rows, "Id_do_Cliente string, Pontuacao_de_Credito string, Tipo_de_Emprestimo string")
    got = {tuple(r) for r in reports.loan_kind_portfolio(banking).collect()}
    assert got == {("Good", "Auto Loan", 1, 0.5), ("Good", "Home Loan", 1, 0.5), (None, "No Loan", 1, 1.0), (None, "Auto Loan", 1, 1.0)}


def test_quarantine_lists_every_reason_and_keeps_the_rest(spark):
    good = {"id": "1", "customer_id": "c", "month": "May"}
    rows = [(0, 0, good), (0, 1, {"id": "2", "month": "may"}), (1, 0, good), (1, 1, {"id": "2", "month": "may"})]
    bad, accepted = audits.quarantine(audits.flag_raw_problems(raw_of(spark, rows)))
    assert {(r.src, r.line_no): r.reasons for r in bad.collect()} == {
        (0, 1): ["null_customer", "unknown_month"], (1, 0): ["repeated_line"],
        (1, 1): ["null_customer", "unknown_month", "repeated_line"]}
    assert [tuple(r)[:3] for r in accepted.collect()] == [(0, 0, "1")]


def test_validation_writes_both_halves(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    jobs.validate_raw_extracts(spark, folder, str(tmp_path))
    halves = [spark.read.parquet(str(tmp_path / name)).count() for name in ("raw_quarantine", "raw_accepted")]
    assert all(halves) and sum(halves) == jobs.raw_rows(spark, folder).count()
