"""Plan shape: the cleaning stays JVM-side and narrow reports read only their columns."""

import os

from panelforge import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_evaluation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (jobs.clean_panel_documented(spark, folder), jobs.parse_plain_fields(spark, folder),
               jobs.score_dashboard(spark, folder)):
        text = plan_text(df)
        for marker in ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
            assert marker not in text


def test_narrow_report_prunes_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan_text(jobs.late_payment_histogram(spark, folder))
    assert "ReadSchema: struct<num_of_delayed_payment:string>" in text
    assert "ReadSchema: struct<line_no" not in text
