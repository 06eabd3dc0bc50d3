"""Reference SQL (DuckDB) for the dashboard and profiling reports."""

from __future__ import annotations

from panelforge.plans.credit_sql import RAW_SQL, _keep, _num, with_bronze

_LATE = _num(_keep("num_of_delayed_payment", "0-9"))
_MONEY = "DECIMAL(38,2)"

DISTINCT_CUSTOMERS_SQL = with_bronze(
    "SELECT CAST(count(DISTINCT Id_do_Cliente) AS BIGINT) AS customers FROM bronze")
"""Distinct non-null customer ids of the banking table."""

SCORE_CLASS_DISTRIBUTION_SQL = with_bronze("""
SELECT Pontuacao_de_Credito AS score, CAST(count(DISTINCT Id_do_Cliente) AS BIGINT) AS customers,
       count(DISTINCT Id_do_Cliente) / (SELECT count(DISTINCT Id_do_Cliente) FROM bronze) AS share
FROM bronze WHERE Id_do_Cliente IS NOT NULL GROUP BY 1""")
"""Customers per score class and their share of all customers."""

MEAN_INCOME_BY_SCORE_SQL = with_bronze(f"""
SELECT Pontuacao_de_Credito AS score, CAST(count(*) AS BIGINT) AS rows,
       CAST(avg(CAST(Renda_Anual AS {_MONEY})) AS DOUBLE) AS mean_income
FROM bronze GROUP BY 1""")
"""Row-weighted mean annual income per score class."""

GRAIN_SAFE_INCOME_ROLLUP_SQL = with_bronze(f"""
SELECT score, CAST(count(*) AS BIGINT) AS customers, CAST(sum(rs) AS DOUBLE) AS row_sum,
       CAST(sum(CAST(one AS {_MONEY})) AS DOUBLE) AS customer_sum,
       CAST(avg(CAST(one AS {_MONEY})) AS DOUBLE) AS customer_mean
FROM (SELECT Pontuacao_de_Credito AS score, Id_do_Cliente, max(Renda_Anual) AS one,
             sum(CAST(Renda_Anual AS {_MONEY})) AS rs
      FROM bronze WHERE Id_do_Cliente IS NOT NULL GROUP BY 1, 2) GROUP BY 1""")
"""Naive monthly income sum beside a once-per-customer sum and mean, per class."""

SCORE_DASHBOARD_SQL = with_bronze(f"""
SELECT Pontuacao_de_Credito AS score,
       CAST((SELECT count(DISTINCT Id_do_Cliente) FROM bronze) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT Id_do_Cliente) AS BIGINT) AS customers,
       count(DISTINCT Id_do_Cliente) / (SELECT count(DISTINCT Id_do_Cliente) FROM bronze) AS share,
       CAST(avg(CAST(Renda_Anual AS {_MONEY})) AS DOUBLE) AS mean_income
FROM bronze WHERE Id_do_Cliente IS NOT NULL GROUP BY 1""")
"""The dashboard: total, per-class customers and share, and mean income."""

SCORE_BY_MONTH_SQL = with_bronze("""
SELECT Mes, CAST(mo AS INTEGER) AS month_no, Pontuacao_de_Credito AS score, CAST(count(*) AS BIGINT) AS rows
FROM bronze WHERE Mes IS NOT NULL GROUP BY 1, 2, 3""")
"""Bronze rows per calendar month and score class."""

LATE_PAYMENT_HISTOGRAM_SQL = f"""
WITH raw AS ({RAW_SQL}), x AS (SELECT {_LATE} AS x FROM raw),
bins AS (SELECT range AS b FROM range(20))
SELECT CAST(b * 5 AS BIGINT) AS bin_lo, CAST(b * 5 + 5 AS BIGINT) AS bin_hi,
       CAST((SELECT count(*) FROM x WHERE (x >= b * 5 AND x < b * 5 + 5) OR (b = 19 AND x = 100)) AS BIGINT) AS rows
FROM bins"""
"""Late-payment values in width-5 bins over 0-100, empty bins included."""

BAND_MAXIMUM_SQL = f"""
WITH raw AS ({RAW_SQL}), x AS (SELECT {_LATE} AS x FROM raw),
m AS (SELECT max(x) AS mx FROM x WHERE x BETWEEN 25 AND 30)
SELECT (SELECT mx FROM m) AS max_value, CAST((SELECT count(*) FROM x, m WHERE x = mx) AS BIGINT) AS rows"""
"""Largest late-payment value in 25-30 and its row count."""

BAND_PERSISTENCE_SQL = f"""
WITH raw AS ({RAW_SQL}), x AS (SELECT customer_id, {_LATE} AS x FROM raw WHERE customer_id IS NOT NULL)
SELECT customer_id, CAST(count(*) FILTER (WHERE x BETWEEN 25 AND 30) AS BIGINT) AS in_band,
       CAST(count(x) AS BIGINT) AS valued, CAST(count(*) AS BIGINT) AS rows
FROM x GROUP BY 1 HAVING count(*) FILTER (WHERE x BETWEEN 25 AND 30) > 0"""
"""Per customer: months in the 25-30 band, valued months, all months."""

OUTLIER_CUTOFF_PROFILE_SQL = f"""
WITH raw AS ({RAW_SQL}),
v AS (
  SELECT 'age' AS field, 0.0 AS lo, 56.0 AS hi, customer_id, {_num(_keep('age', '0-9'))} AS x FROM raw
  UNION ALL SELECT 'num_credit_card', 0.0, 10.0, customer_id, {_num('num_credit_card')} FROM raw
  UNION ALL SELECT 'num_of_delayed_payment', 0.0, 28.0, customer_id, {_LATE} FROM raw),
s AS (SELECT field, lo, hi, count(x) AS valued, count(*) FILTER (WHERE x < lo) AS below,
             count(*) FILTER (WHERE x > hi) AS above, max(x) FILTER (WHERE x BETWEEN lo AND hi) AS max_in_range,
             count(DISTINCT customer_id) FILTER (WHERE x < lo OR x > hi) AS customers_out
      FROM v GROUP BY 1, 2, 3)
SELECT field, lo, hi, CAST(valued AS BIGINT) AS valued, CAST(below AS BIGINT) AS below,
       CAST(above AS BIGINT) AS above, max_in_range,
       CAST((SELECT count(*) FROM v WHERE v.field = s.field AND v.x = s.max_in_range) AS BIGINT) AS at_max,
       CAST(customers_out AS BIGINT) AS customers_out
FROM s"""
"""Age, card and late-payment values against their ranges."""

INCONSISTENT_LOAN_ROWS_SQL = with_bronze("""
SELECT p.src, p.line_no, p.customer_id, p.month, CAST(m_loans AS BIGINT) AS loans, p.v_emi AS emi
FROM p LEFT JOIN m_loans USING (customer_id)
WHERE m_loans > 0 AND (p.v_emi IS NULL OR p.v_emi = 0)""")
"""Rows with loans but a missing or zero instalment, before repair."""

_WHOLE = [("age", _num(_keep("age", "0-9")), 56), ("num_of_loan", _num(_keep("num_of_loan", "0-9")), "NULL"),
          ("num_of_delayed_payment", _LATE, 28), ("num_bank_accounts", _num("num_bank_accounts"), "NULL"),
          ("num_credit_card", _num("num_credit_card"), 10), ("interest_rate", _num("interest_rate"), "NULL"),
          ("num_credit_inquiries", _num("num_credit_inquiries"), "NULL")]

OUTLIER_CUTOFF_SEARCH_SQL = f"""
WITH raw AS ({RAW_SQL}),
v0 AS ({" UNION ALL ".join(f"SELECT '{f}' AS field, CAST({coded} AS BIGINT) AS coded, {x} AS x FROM raw" for f, x, coded in _WHOLE)}),
v AS (SELECT field, coded, CASE WHEN x = round_even(x, 0) AND abs(x) <= 1e15 THEN CAST(x AS BIGINT) END AS x FROM v0),
common AS (SELECT field, x FROM v WHERE x IS NOT NULL GROUP BY field, x
           HAVING count(*) * 2000 >= (SELECT count(a.x) FROM v a WHERE a.field = v.field)),
c AS (SELECT field, min(x) AS cutoff FROM common a
      WHERE NOT EXISTS (SELECT 1 FROM common b WHERE b.field = a.field AND b.x BETWEEN a.x + 1 AND a.x + 5) GROUP BY field)
SELECT field, CAST(count(x) AS BIGINT) AS valued, cutoff,
       CASE WHEN cutoff IS NOT NULL THEN count(*) FILTER (WHERE x = cutoff) END AS at_cutoff,
       CASE WHEN cutoff IS NOT NULL THEN count(*) FILTER (WHERE x > cutoff) END AS above,
       min(x) FILTER (WHERE x > cutoff) AS next_value, coded,
       CASE WHEN cutoff IS NOT NULL AND coded IS NOT NULL
            THEN count(*) FILTER (WHERE x > least(cutoff, coded) AND x <= greatest(cutoff, coded)) END AS disputed
FROM v LEFT JOIN c USING (field) GROUP BY field, cutoff, coded"""
"""Upper cut-offs that the values of whole-number fields suggest."""
