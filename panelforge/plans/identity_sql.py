"""Reference SQL (DuckDB) for rows that lost their customer."""

from __future__ import annotations

from panelforge.plans.credit_sql import RAW_SQL, clean_ctes
from panelforge.plans.identity import PLACEHOLDER
from panelforge.sources.extracts import RAW_FIELDS

_MODE = next(cte for cte in clean_ctes() if cte.startswith("m_ssn AS"))
_DIGITS = "regexp_replace(ssn, '[^0-9]', '', 'g')"
_LOST = f"coalesce(r.customer_id, '{PLACEHOLDER}') = '{PLACEHOLDER}'"

RELINK_LOST_CUSTOMERS_SQL = f"""
WITH raw AS ({RAW_SQL}), p AS (SELECT customer_id, {_DIGITS} AS v_ssn FROM raw), {_MODE},
o AS (SELECT m_ssn, min(customer_id) AS owner, count(*) AS owners FROM m_ssn
      WHERE customer_id <> '{PLACEHOLDER}' AND length(m_ssn) = 9 GROUP BY m_ssn)
SELECT CAST(src AS INTEGER) AS src, line_no,
       CASE WHEN NOT {_LOST} THEN 'kept' WHEN owners = 1 THEN 'relinked' WHEN owners > 1 THEN 'ambiguous' ELSE 'unmatched' END AS link,
       {", ".join(f if f != "customer_id" else f"CASE WHEN {_LOST} AND owners = 1 THEN owner ELSE r.customer_id END AS customer_id" for f in RAW_FIELDS)}
FROM raw r LEFT JOIN o ON {_DIGITS} = m_ssn"""
"""Raw rows with lost ones given back to the only customer of their SSN."""
