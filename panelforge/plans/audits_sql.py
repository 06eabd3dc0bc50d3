"""Reference SQL (DuckDB) for the raw-data and cleaning audits."""

from __future__ import annotations

from panelforge.functions.text import WHITESPACE
from panelforge.plans.credit import BRONZE_COLUMNS
from panelforge.plans.credit_sql import RAW_SQL, clean_ctes, with_bronze
from panelforge.sources.extracts import RAW_FIELDS

_MONTHS = ("'January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', "
           "'September', 'October', 'November', 'December'")
_ROW = "struct_pack(" + ", ".join(f"{f} := {f}" for f in RAW_FIELDS) + ")"

RAW_COLUMN_PROFILE_SQL = f"""
WITH raw AS ({RAW_SQL}),
v AS ({" UNION ALL ".join(f"SELECT src, '{f}' AS field, {f} AS v FROM raw" for f in RAW_FIELDS)})
SELECT CAST(src AS INTEGER) AS src, field, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(v) AS BIGINT) AS nulls, CAST(count(DISTINCT v) AS BIGINT) AS "distinct",
       CAST(count(*) FILTER (WHERE regexp_matches(v, '^[{WHITESPACE}]|[{WHITESPACE}]$')) AS BIGINT) AS padded,
       CAST(max(length(v)) AS BIGINT) AS max_chars
FROM v GROUP BY 1, 2"""
"""Per extract and raw field: nulls, distinct texts, padded texts, longest text."""

DUPLICATE_CUSTOMER_MONTHS_SQL = f"""
WITH raw AS ({RAW_SQL})
SELECT customer_id, month, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT id) AS BIGINT) AS ids,
       count(DISTINCT {_ROW}) = 1 AS identical
FROM raw WHERE customer_id IS NOT NULL AND month IN ({_MONTHS})
GROUP BY 1, 2 HAVING count(*) >= 2"""
"""Customer-months held by several rows, exact repeats told from conflicts."""

PANEL_COMPLETENESS_SQL = f"""
WITH raw AS ({RAW_SQL}),
g AS (SELECT customer_id, count(*) AS rows, list(DISTINCT month) FILTER (WHERE month IN ({_MONTHS})) AS present,
             count(*) FILTER (WHERE month IN ({_MONTHS})) AS valid,
             count(*) FILTER (WHERE month IS NULL OR month NOT IN ({_MONTHS})) AS unknown
      FROM raw WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, CAST(rows AS BIGINT) AS rows, CAST(length(coalesce(present, [])) AS BIGINT) AS months,
       list_filter([{_MONTHS}], lambda m: NOT list_contains(coalesce(present, []), m)) AS missing,
       CAST(valid - length(coalesce(present, [])) AS BIGINT) AS repeated, CAST(unknown AS BIGINT) AS unknown
FROM g"""
"""Per customer: months present, missing, repeated and unreadable."""

SCORE_LABEL_CHANGES_SQL = f"""
WITH raw AS ({RAW_SQL}),
g AS (SELECT customer_id, list_sort(list(DISTINCT credit_score) FILTER (WHERE credit_score IS NOT NULL)) AS labels,
             count(credit_score) AS labelled, count(*) - count(credit_score) AS unlabelled
      FROM raw WHERE src = 1 AND customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, coalesce(labels, []) AS labels, CAST(labelled AS BIGINT) AS labelled,
       CAST(unlabelled AS BIGINT) AS unlabelled
FROM g WHERE length(coalesce(labels, [])) >= 2 OR unlabelled >= 1"""
"""Customers whose raw label changes or is missing in January-August."""

PERSONAL_FIELD_CONFLICTS_SQL = with_bronze("""
SELECT customer_id, CAST(count(DISTINCT v_name) AS BIGINT) AS names, CAST(count(DISTINCT v_ssn) AS BIGINT) AS ssns,
       CAST(count(DISTINCT v_occ) AS BIGINT) AS occupations
FROM p WHERE customer_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT v_name) >= 2 OR count(DISTINCT v_ssn) >= 2 OR count(DISTINCT v_occ) >= 2""")
"""Customers whose scrubbed personal fields disagree across months."""

VALIDATE_RAW_EXTRACTS_SQL = f"""
WITH raw AS ({RAW_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(RAW_FIELDS)} ORDER BY src, line_no) AS copy_no FROM raw)
SELECT 'null_customer' AS reason, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS rows FROM r
UNION ALL SELECT 'unknown_month', CAST(count(*) FILTER (WHERE month IS NULL OR month NOT IN ({_MONTHS})) AS BIGINT) FROM r
UNION ALL SELECT 'repeated_line', CAST(count(*) FILTER (WHERE copy_no > 1) AS BIGINT) FROM r"""
"""Raw rows per problem: null customer, unknown month, repeated line."""

_MODE_COLS = [("Nome", "v_name", "m_name", "VARCHAR"), ("SSN", "v_ssn", "m_ssn", "VARCHAR"),
              ("Profissao", "v_occ", "m_occ", "VARCHAR"), ("Tipos_de_Creditos", "v_mix", "m_mix", "VARCHAR"),
              ("Pontuacao_de_Credito", "credit_score", "m_score", "VARCHAR"),
              ("Numero_de_Contas_Bancarias", "v_accounts", "m_accounts", "DOUBLE"),
              ("Taxa_de_Juros", "v_rate", "m_rate", "DOUBLE"), ("Numero_de_Emprestimos", "v_loans", "m_loans", "DOUBLE"),
              ("Renda_Anual", "v_income", "m_income", "DOUBLE")]
_JOINS = " ".join(f"LEFT JOIN {m} USING (customer_id)" for _, _, m, _ in _MODE_COLS)

MODE_OVERWRITE_AUDIT_SQL = with_bronze(
    f"SELECT * FROM (" + " UNION ALL ".join(
        f"""SELECT '{out}' AS "column",
               CAST(count(*) FILTER (WHERE {v} IS NULL AND {m} IS NOT NULL) AS BIGINT) AS filled,
               CAST(count(*) FILTER (WHERE {v} IS NOT NULL AND {v} IS DISTINCT FROM {m}) AS BIGINT) AS overwritten,
               CAST(count(DISTINCT customer_id) FILTER (WHERE ({v} IS NULL AND {m} IS NOT NULL)
                    OR ({v} IS NOT NULL AND {v} IS DISTINCT FROM {m})) AS BIGINT) AS customers
           FROM p {_JOINS} WHERE customer_id IS NOT NULL"""
        for out, v, m, _ in _MODE_COLS) + ")")
"""Cells each per-customer mode fills or overwrites."""

_FILL_COLS = [("Salario_Liquido_Mensal", "salary"), ("Quantidade_de_Mudancas_de_Limite", "limit"),
              ("Numero_de_Consultas_de_Credito", "inquiries"), ("Numero_de_Pagamentos_Atrasados", "late")]

CROSS_CUSTOMER_FILLS_SQL = with_bronze(
    "SELECT * FROM (" + " UNION ALL ".join(
        f"""SELECT '{out}' AS "column",
               CAST(count(*) FILTER (WHERE f_{k} IS NULL AND nk_{k} IS NOT NULL AND (customer_id IS NULL
                    OR nk_{k}.k IS NULL OR nk_{k}.k <> customer_id)) AS BIGINT) AS "foreign",
               CAST(count(DISTINCT customer_id) FILTER (WHERE f_{k} IS NULL AND nk_{k} IS NOT NULL AND (customer_id IS NULL
                    OR nk_{k}.k IS NULL OR nk_{k}.k <> customer_id)) AS BIGINT) AS customers,
               CAST(count(*) FILTER (WHERE f_{k} IS NULL AND nk_{k} IS NULL) AS BIGINT) AS unfilled
           FROM cf""" for out, k in _FILL_COLS) + ")",
    extra=["cf0 AS (SELECT *, " + ", ".join(
        f"CASE WHEN customer_id IS NOT NULL THEN last_value(v_{k} IGNORE NULLS) OVER (PARTITION BY customer_id "
        f"ORDER BY src, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS f_{k}" for _, k in _FILL_COLS)
           + " FROM p)",
           "cf AS (SELECT *, " + ", ".join(
               f"first_value(CASE WHEN f_{k} IS NOT NULL THEN struct_pack(k := customer_id) END IGNORE NULLS) OVER "
               f"(ORDER BY src, line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nk_{k}" for _, k in _FILL_COLS)
           + " FROM cf0)"])
"""Cells the table-wide backward fill takes from another customer's row."""

_COMPARE = [n for n, _ in BRONZE_COLUMNS if n not in ("src", "line_no")]
_DOC = [c.replace("bronze AS (", "bronze_doc AS (", 1) if c.startswith("bronze AS (") else c
        for c in clean_ctes("as_documented")]
PROFILE_DIFFERENCES_SQL = (
    "WITH coded AS (" + with_bronze("SELECT * FROM bronze") + "), documented AS ("
    + "WITH " + ",\n".join(_DOC) + "\nSELECT * FROM bronze_doc), j AS (SELECT "
    + ", ".join(f"a.{c} AS a_{c}, b.{c} AS b_{c}" for c in _COMPARE)
    + " FROM coded a FULL JOIN documented b USING (src, line_no))\n"
    + " UNION ALL ".join(f"""SELECT '{c}' AS "column", CAST(count(*) FILTER (WHERE a_{c} IS DISTINCT FROM b_{c}) AS BIGINT) AS differing FROM j"""
                         for c in _COMPARE))
"""Rows per bronze column where the coded and documented cleanings disagree."""
