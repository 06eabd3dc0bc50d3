"""Customers settled in windows and customers spread over arrival blocks follow the same rules."""

import os

import pytest

from panelforge import jobs
from panelforge.plans.credit import clean_panel
from panelforge.session import stored


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return stored(jobs.raw_rows(spark, os.path.join(data_root, "sf0.001")), "raw")


@pytest.mark.parametrize("profile", ["as_coded", "as_documented"])
def test_window_size_changes_nothing(raw, profile):
    windows = clean_panel(raw, profile, 10_000)
    # Customers with over nine rows, the placeholder among them, go through blocks of nine.
    blocks = clean_panel(raw, profile, 9)
    assert sorted(map(tuple, windows.collect()), key=lambda r: r[:2]) == sorted(map(tuple, blocks.collect()), key=lambda r: r[:2])


def test_ordinary_customers_need_no_stored_copy_of_their_rows(raw):
    known = raw.where("customer_id is not null")
    plan = clean_panel(known, "as_documented", 10_000)._jdf.queryExecution().sparkPlan().toString()
    assert "ExistingRDD" not in plan and plan.count("FileScan") == 1
