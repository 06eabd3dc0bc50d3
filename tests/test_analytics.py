"""Jobs without an exact SQL statement: graph components, classifier, estimates, group transform."""

import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelforge import jobs
from panelforge.operators.graph import connected_components
from panelforge.operators.stats import group_medians
from panelforge.plans.credit_sql import RAW_SQL

from conftest import duck_for


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for v, a in edges:
        find(v)
        if a in by_attr:
            ra, rb = find(v), find(by_attr[a])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_attr[a] = v
    comp = {v: find(v) for v in parent}
    return {v: min(u for u in comp if comp[u] == c) for v, c in comp.items()}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"v{rnd.randint(0, 60):02d}", f"a{rnd.randint(0, 45)}") for _ in range(90)]
    edges += [("hub", f"a{i}") for i in range(0, 45, 4)]
    df = spark.createDataFrame(edges, "v string, a string")
    got = {r[0]: r[1] for r in connected_components(df, "v", "a").collect()}
    assert got == union_find(edges)


def test_shared_ssn_groups_match_union_find(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = duck_for(folder).execute(
        f"SELECT customer_id, regexp_replace(ssn, '[^0-9]', '', 'g') AS s FROM ({RAW_SQL}) "
        "WHERE customer_id IS NOT NULL").df()
    raw = raw[raw.s.str.len() == 9]
    comp = union_find(list(raw.itertuples(index=False, name=None)))
    sizes = pd.Series(comp).value_counts()
    want = {v: (g, sizes[g]) for v, g in comp.items() if sizes[g] >= 2}
    got = {r[0]: (r[1], r[2]) for r in jobs.shared_ssn_groups(spark, folder).collect()}
    assert got == want


def test_classifier_beats_the_majority_class(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ev = jobs.score_classifier_evaluation(spark, folder).first()
    assert ev["evaluated"] > 0
    assert ev["accuracy"] >= ev["majority"] + 0.10
    pred = jobs.credit_score_classifier(spark, folder)
    test_rows = jobs.raw_rows(spark, folder).where("src = 0").count()
    assert pred.count() == test_rows == pred.select("src", "line_no").distinct().count()
    labels = {r[0] for r in pred.select("predicted").distinct().collect()}
    assert labels <= {"Good", "Standard", "Poor"}


def test_estimates_are_within_their_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = jobs.distinct_customers(spark, folder).first()["customers"]
    approx = jobs.approx_distinct_customers(spark, folder).first()["approx_customers"]
    assert abs(approx - exact) <= 0.05 * exact
    banking = jobs.banking_table(spark, folder).where("Renda_Anual IS NOT NULL").toPandas()
    for row in jobs.approx_income_quantiles_by_score(spark, folder).collect():
        vals = banking[banking.Pontuacao_de_Credito.isna()] if row["score"] is None else \
            banking[banking.Pontuacao_de_Credito == row["score"]]
        vals = vals.Renda_Anual
        assert row["rows"] == len(vals)
        for f, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            by_rank = abs((vals <= q).sum() - f * len(vals)) <= 0.01 * len(vals)
            exact = float(np.quantile(vals, f, method="inverted_cdf"))
            by_value = abs(q - exact) <= 0.05 * abs(exact)
            assert by_rank or by_value


def test_group_transform_matches_pandas(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = jobs.group_transform(spark, folder).toPandas()
    assert len(got) == jobs.raw_rows(spark, folder).count()
    g = got[got.Id_do_Cliente.notna()]
    for _, grp in g.groupby("Id_do_Cliente"):
        x = grp.Saldo_Mensal.astype(float)
        if len(x) < 2 or x.std(ddof=0) == 0:
            continue
        want = (x - x.mean()) / x.std(ddof=0)
        assert ((grp.balance_z.astype(float) - want).abs() < 1e-6).all()


def test_long_chain_is_one_component(spark):
    links = [(f"c{i:03d}", f"s{j}") for i in range(300) for j in (i, i + 1)]
    got = connected_components(spark.createDataFrame(links, "v string, a string"), "v", "a").collect()
    assert len(got) == 300 and {(r["component"], r["size"]) for r in got} == {("c000", 300)}


def test_medians_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(40_000).selectExpr("concat('k', id % 37) AS k", "(id * 7919) % 10007 / 3.0 AS v")
    want = {r[0]: r[1] for r in rows.groupBy("k").agg(F.median("v")).collect()}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        assert {r["k"]: r["m"] for r in group_medians(rows, "k", {"m": F.col("v")}).collect()} == want
    spark.conf.unset("spark.sql.exchange.reuse")
