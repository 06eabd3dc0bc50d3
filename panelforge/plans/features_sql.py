"""Reference SQL (DuckDB) for the inputs of a credit-score model."""

from __future__ import annotations

from panelforge.functions.codes import MONTHS
from panelforge.plans.credit_sql import RAW_SQL, clean_ctes, with_bronze
from panelforge.plans.features import NOT_COMPARED
from panelforge.plans.credit import BRONZE_COLUMNS

_MONTHS = ", ".join(f"'{m}'" for m in MONTHS)
_MEASURES = ("delay", "utilisation", "late")
_PARSED = ",\n".join(clean_ctes(raw_sql=RAW_SQL)[:2])

SCORE_MODEL_FEATURES_SQL = f"""
WITH {_PARSED},
r AS (SELECT src, line_no, customer_id, mo AS month_no, credit_score AS label,
             CASE WHEN delay0 < 0 THEN 0 ELSE delay0 END AS delay, util AS utilisation,
             CASE WHEN v_late BETWEEN 0 AND 28 THEN v_late END AS late
      FROM p0 WHERE customer_id IS NOT NULL AND month IN ({_MONTHS}))
SELECT CAST(src AS INTEGER) AS src, line_no, customer_id, CAST(month_no AS INTEGER) AS month_no, label,
       CAST(delay AS BIGINT) AS delay, utilisation, late,
       (SELECT count(DISTINCT h.month_no) FROM r h WHERE h.customer_id = r.customer_id AND h.month_no < r.month_no) AS history_months,
       {", ".join(f'''CAST((SELECT sum(CAST(h.{m} AS DECIMAL(28, 2))) / count(h.{m}) FROM r h
                            WHERE h.customer_id = r.customer_id AND h.month_no < r.month_no) AS DOUBLE) AS {m}_mean''' for m in _MEASURES)},
       (SELECT arg_max(h.label, struct_pack(m := h.month_no, s := h.src, l := h.line_no)) FROM r h
        WHERE h.customer_id = r.customer_id AND h.month_no < r.month_no AND h.label IS NOT NULL) AS last_label
FROM r"""
"""Monthly rows with their label and the customer's earlier months."""

_COMPARED = [c for c, kind in BRONZE_COLUMNS if kind in ("bigint", "double") and c not in NOT_COMPARED]

EXTRACT_DRIFT_SQL = with_bronze(f"""
SELECT name AS "column", unlabelled, labelled, CASE WHEN unlabelled > 0 AND labelled > 0 THEN distance END AS distance,
       CASE WHEN unlabelled > 0 AND labelled > 0 THEN at_value END AS at_value
FROM (SELECT name, max(a_all) AS unlabelled, max(b_all) AS labelled, max(abs(a / a_all - b / b_all)) AS distance,
             arg_max(v, struct_pack(g := abs(CAST(a AS HUGEINT) * b_all - CAST(b AS HUGEINT) * a_all), v := -v)) AS at_value
      FROM (SELECT DISTINCT name, v, count(*) FILTER (WHERE src = 0) OVER upto AS a, count(*) FILTER (WHERE src = 1) OVER upto AS b,
                   count(*) FILTER (WHERE src = 0) OVER whole AS a_all, count(*) FILTER (WHERE src = 1) OVER whole AS b_all
            FROM ({" UNION ALL ".join(f"SELECT '{c}' AS name, src, CAST({c} AS DOUBLE) AS v FROM bronze WHERE {c} IS NOT NULL" for c in _COMPARED)})
            WINDOW upto AS (PARTITION BY name ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), whole AS (PARTITION BY name))
      GROUP BY name)""")
"""Two-sample Kolmogorov-Smirnov distance of each numeric column between the two extracts."""
