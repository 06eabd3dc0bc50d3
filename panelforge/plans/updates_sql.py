"""Reference SQL (DuckDB) for the correction feed."""

from __future__ import annotations

from panelforge.functions.text import MISSING_TOKENS
from panelforge.plans.credit_sql import RAW_SQL, clean_ctes, with_bronze
from panelforge.plans.layers import BANKING_COLUMNS, PERSONAL_COLUMNS
from panelforge.plans.layers_sql import DIMENSION_FACT_JOIN_DOCUMENTED_SQL, DIMENSION_FACT_JOIN_SQL, daily_refresh_changes_sql
from panelforge.sources.extracts import RAW_FIELDS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_OTHER = [f for f in RAW_FIELDS if f not in ("customer_id", "month")]

MESSAGES_SQL = ("SELECT update_id, sent_at, " + ", ".join(
    f"CASE WHEN {f} IN ({_TOKENS}) THEN NULL ELSE {f} END AS {f}" for f in RAW_FIELDS)
    + " FROM (SELECT DISTINCT * FROM credit_updates)")
"""One row per message, missing-value tokens nulled."""

_WINNERS = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, month
                 ORDER BY sent_at DESC, update_id DESC) AS rn,
               count(*) OVER (PARTITION BY customer_id, month) AS messages FROM ({MESSAGES_SQL})) WHERE rn = 1"""

STREAM_LATEST_UPDATES_SQL = ("SELECT customer_id, month, update_id, sent_at, " + ", ".join(_OTHER)
                             + f", CAST(messages AS BIGINT) AS messages FROM ({_WINNERS})")
"""Winning correction and distinct message count per customer-month."""

STREAM_UPDATE_VOLUME_SQL = """
SELECT CAST(CAST(sent_at AS DATE) AS TIMESTAMP) AS day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT struct_pack(c := customer_id, m := month)) AS BIGINT) AS keys
FROM (SELECT DISTINCT * FROM credit_updates) GROUP BY 1"""
"""Messages and distinct customer-months per day of sending."""

OUT_OF_ORDER_UPDATES_SQL = """
SELECT update_id, customer_id, month, sent_at, newest_before FROM (
  SELECT *, max(sent_at) OVER (PARTITION BY customer_id, month ORDER BY update_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM (SELECT DISTINCT * FROM credit_updates)) WHERE sent_at < newest_before"""
"""Messages sent before a newer message of the same key that arrived earlier."""

APPLY_RAW_UPDATES_SQL = f"""
WITH raw AS ({RAW_SQL}),
w AS ({_WINNERS}),
firsts AS (SELECT customer_id, month, min(struct_pack(s := src, l := line_no)) AS f
           FROM raw WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2),
hits AS (SELECT r.*, w.update_id AS w_uid, f.f AS first,
                {", ".join(f"w.{x} AS w_{x}" for x in RAW_FIELDS)}
         FROM raw r LEFT JOIN w ON r.customer_id = w.customer_id AND r.month = w.month
                    LEFT JOIN firsts f ON r.customer_id = f.customer_id AND r.month = f.month)
SELECT CAST(src AS INTEGER) AS src, CAST(line_no AS BIGINT) AS line_no,
       {", ".join(f"CASE WHEN w_uid IS NOT NULL THEN w_{x} ELSE {x} END AS {x}" for x in RAW_FIELDS)},
       CAST(w_uid AS BIGINT) AS update_id
FROM hits WHERE w_uid IS NULL OR (first.s = src AND first.l = line_no)
UNION ALL
SELECT 2, update_id, {", ".join(f"w.{x}" for x in RAW_FIELDS)}, update_id
FROM w LEFT JOIN firsts f ON w.customer_id = f.customer_id AND w.month = f.month WHERE f.f IS NULL"""
"""Stacked raw rows with each key's winning correction upserted."""

_APPLIED = ("SELECT src, line_no, " + ", ".join(RAW_FIELDS) + f" FROM ({APPLY_RAW_UPDATES_SQL})")

INCREMENTAL_CUSTOMER_REFRESH_SQL = with_bronze(
    "SELECT " + ", ".join(BANKING_COLUMNS) + " FROM bronze", "as_documented", _APPLIED)
"""Banking table after the corrections, documented cleaning."""

_LATEST = "row_number() OVER (PARTITION BY Id_do_Cliente ORDER BY mo DESC, src DESC, line_no DESC)"
_PERSONAL = ", ".join(PERSONAL_COLUMNS)
_BEFORE = with_bronze(f"SELECT {_PERSONAL} FROM (SELECT *, {_LATEST} AS rn FROM bronze) WHERE rn = 1", "as_documented")
_AFTER = with_bronze(f"SELECT {_PERSONAL} FROM (SELECT *, {_LATEST} AS rn FROM bronze) WHERE rn = 1",
                     "as_documented", _APPLIED)
_FIELDS = [c for c in PERSONAL_COLUMNS if c != "Id_do_Cliente"]

PERSONAL_CHANGES_AFTER_UPDATES_SQL = f"""
WITH a AS ({_BEFORE}), b AS ({_AFTER}),
j AS (SELECT coalesce(a.Id_do_Cliente, b.Id_do_Cliente) AS Id_do_Cliente, a.Id_do_Cliente IS NOT NULL OR a.Nome IS NOT NULL AS _ina,
             {", ".join(f"a.{c} AS a_{c}, b.{c} AS b_{c}" for c in _FIELDS)},
             a._k AS ka, b._k AS kb
      FROM (SELECT *, 1 AS _k FROM a) a FULL JOIN (SELECT *, 1 AS _k FROM b) b
        ON a.Id_do_Cliente IS NOT DISTINCT FROM b.Id_do_Cliente)
SELECT Id_do_Cliente,
       CASE WHEN kb IS NULL THEN 'removed' WHEN ka IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN ka IS NOT NULL AND kb IS NOT NULL THEN list_filter([{", ".join(
           f"CASE WHEN a_{c} IS DISTINCT FROM b_{c} THEN '{c}' END" for c in _FIELDS)}], lambda x: x IS NOT NULL)
            ELSE CAST([] AS VARCHAR[]) END AS changed_fields
FROM j WHERE ka IS NULL OR kb IS NULL OR {" OR ".join(f"a_{c} IS DISTINCT FROM b_{c}" for c in _FIELDS)}"""
"""Personal-table rows added, removed or changed by the corrections."""

DAILY_REFRESH_CHANGES_SQL = daily_refresh_changes_sql(_APPLIED)
"""Rows that the corrections remove from and add to each table."""

SILVER_AS_OF_SQL = DIMENSION_FACT_JOIN_SQL.replace(
    RAW_SQL, _APPLIED.replace("FROM credit_updates", "FROM credit_updates WHERE sent_at < TIMESTAMP '2026-10-01'"))
"""Monthly facts with their personal data as known at the end of September 2026."""

STREAM_SILVER_REFRESH_SQL = DIMENSION_FACT_JOIN_DOCUMENTED_SQL.replace(RAW_SQL, _APPLIED)
"""Monthly facts with their personal data after all corrections, documented cleaning."""

_FIELDS_OF = {t: ", ".join(f"{t}.{f}" for f in RAW_FIELDS) for t in "rw"}
_STATES = f"""
WITH msg AS ({MESSAGES_SQL}), ends AS (SELECT DISTINCT date_trunc('month', sent_at) AS report FROM msg),
w AS (SELECT report, msg.* FROM ends JOIN msg ON sent_at < report + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY report, customer_id, month ORDER BY sent_at DESC, update_id DESC) = 1)
SELECT report, {_FIELDS_OF["w"]} FROM w
UNION ALL
SELECT ends.report, {_FIELDS_OF["r"]} FROM ends CROSS JOIN ({RAW_SQL}) r
LEFT JOIN w ON w.report = ends.report AND w.customer_id = r.customer_id AND w.month = r.month WHERE w.update_id IS NULL"""


def _settled(column: str, name: str) -> str:
    return f"""{name} AS (SELECT report, customer_id, {column} AS {name} FROM p0 WHERE {column} IS NOT NULL GROUP BY 1, 2, 3
             QUALIFY row_number() OVER (PARTITION BY report, customer_id ORDER BY count(*) DESC, {column}) = 1)"""


DASHBOARD_HISTORY_SQL = f"""
WITH {", ".join(clean_ctes(raw_sql=_STATES)[:2])}, {_settled("credit_score", "score")}, {_settled("v_income", "income")},
t AS (SELECT report, count(DISTINCT customer_id) AS total FROM p0 GROUP BY 1)
SELECT CAST(report AS DATE) AS month, score, CAST(any_value(total) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, count(DISTINCT customer_id) / any_value(total) AS share,
       CAST(avg(CAST(income AS DECIMAL(38, 2))) AS DOUBLE) AS mean_income
FROM p0 LEFT JOIN score USING (report, customer_id) LEFT JOIN income USING (report, customer_id) JOIN t USING (report)
WHERE customer_id IS NOT NULL GROUP BY report, score"""
"""The dashboard as it stood at the end of each month in which corrections were sent."""
