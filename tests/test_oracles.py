"""Each job against its reference SQL in DuckDB, on the smallest tables and the odd copy."""

import os

import pytest

from panelforge import jobs
from panelforge.compare import diff_frames
from panelforge.plans.sql_reference import REFERENCE_SQL

from conftest import duck_for

SKIP_HERE = {"stream_ingest_extracts"}  # needs landing files; covered by the file-stream test
ODD = ["ingest_raw_extracts", "clean_panel", "clean_panel_documented", "chronological_panel",
       "personal_table", "duplicate_customer_months", "validate_raw_extracts", "apply_raw_updates",
       "out_of_order_updates", "stream_latest_updates", "cross_customer_fills", "panel_completeness",
       "dashboard_history", "gapless_customer_panel"]


def check(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duck_for(folder).execute(REFERENCE_SQL[name]).df()
    assert diff_frames(got, want) == []


@pytest.mark.parametrize("name", sorted(n for n in REFERENCE_SQL if n not in SKIP_HERE))
def test_smallest_tables(spark, data_root, name):
    check(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, data_root, name):
    check(spark, os.path.join(data_root, "odd"), name)
