"""User functions over whole customers, compared with pandas."""

import pandas as pd
import pytest

from panelforge.operators.group_transform import group_transform, whole

SCHEMA = "src int, line_no long, customer string, balance double, out string"


@pytest.fixture
def rows(spark):
    # Customers with rows in both extracts, one much larger than a batch, and rows without a customer.
    made = [(src, 100 * src + i, f"c{i % 7}", float((i * 37 + src * 11) % 23), "clash") for src in (0, 1) for i in range(60)]
    made += [(i % 2, 1000 + i, "huge", float(i * i % 997), "clash") for i in range(5000)]
    made += [(0, 9000 + i, None, 1.0, "clash") for i in range(5)] + [(0, 9100, "single", None, "clash")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    yield spark.createDataFrame(made, SCHEMA).repartition(5)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


FUNCTIONS = {
    "median": lambda x: x.median(),
    "mode": lambda x: x.mode()[0] if len(x.mode()) else None,
    "rank": lambda x: x.rank(method="first"),
    "difference": lambda x: x.diff(),
}


@pytest.mark.parametrize("name", FUNCTIONS)
def test_functions_see_whole_customers(rows, name):
    got = group_transform(rows, "customer", "balance", "result", whole(FUNCTIONS[name])).toPandas()
    got = got.sort_values(["src", "line_no"]).reset_index(drop=True)
    want = got.groupby("customer")["balance"].transform(FUNCTIONS[name])
    assert len(got) == rows.count() and got["result"][got.customer.isna()].isna().all()
    pd.testing.assert_series_equal(got["result"], want.astype(float), check_names=False)


def test_streamed_function_carries_its_state_over_batches(rows):
    def running_total(batches):
        total = 0.0
        for values in batches:
            yield values.cumsum() + total
            total += values.sum()

    got = group_transform(rows, "customer", "balance", "result", running_total).where("customer = 'huge'").toPandas()
    got = got.sort_values(["src", "line_no"])
    assert (got["result"] == got["balance"].cumsum()).all()


def test_a_function_that_stops_early_fails(rows):
    with pytest.raises(Exception, match="ended before the rows"):
        group_transform(rows, "customer", "balance", "result", lambda batches: iter(())).count()


def test_empty_table(spark):
    assert group_transform(spark.createDataFrame([], SCHEMA), "customer", "balance", "result", whole(FUNCTIONS["rank"])).count() == 0
