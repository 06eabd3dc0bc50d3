"""Reference SQL (DuckDB) for the panel without gaps."""

from __future__ import annotations

from panelforge.functions.codes import MONTHS
from panelforge.plans.credit import BRONZE_COLUMNS
from panelforge.plans.credit_sql import with_bronze
from panelforge.plans.gapless import ADDED
from panelforge.plans.identity_sql import RELINK_LOST_CUSTOMERS_SQL
from panelforge.sources.extracts import RAW_FIELDS

_MONTHS = ", ".join(f"'{m}'" for m in MONTHS)
_EMPTY = ", ".join(f if f in ("customer_id", "month") else f"CAST(NULL AS VARCHAR) AS {f}" for f in RAW_FIELDS)
_ROWS = f"""
WITH best AS (SELECT * FROM ({RELINK_LOST_CUSTOMERS_SQL}) WHERE link IN ('kept', 'relinked') AND month IN ({_MONTHS})
              QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY link, src DESC, line_no DESC) = 1)
SELECT src, line_no, {", ".join(RAW_FIELDS)} FROM best
UNION ALL
SELECT {ADDED}, 0, {_EMPTY} FROM (SELECT DISTINCT customer_id FROM best) CROSS JOIN (SELECT unnest([{_MONTHS}]) AS month)
WHERE (customer_id, month) NOT IN (SELECT (customer_id, month) FROM best)"""
_COLUMNS = ", ".join(n for n, _ in BRONZE_COLUMNS if n not in ("src", "line_no"))

GAPLESS_CUSTOMER_PANEL_SQL = with_bronze(f"SELECT {_COLUMNS}, src <> {ADDED} AS delivered FROM bronze", "as_documented", _ROWS).replace(
    ", 0.0) AS v_loans", f", CASE WHEN src <> {ADDED} THEN 0.0 END) AS v_loans")
"""One cleaned row for every customer and calendar month; the loan count of an added month has no vote."""
