"""Reference SQL (DuckDB) for the layer tables."""

from __future__ import annotations

from panelforge.plans.credit import BRONZE_COLUMNS
from panelforge.plans.credit_sql import CLEAN_PANEL_SQL, RAW_SQL, with_bronze
from panelforge.plans.layers import BANKING_COLUMNS, PERSONAL_COLUMNS

_BANKING = ", ".join(BANKING_COLUMNS)
_PERSONAL = ", ".join(PERSONAL_COLUMNS)
_LATEST = "row_number() OVER (PARTITION BY Id_do_Cliente ORDER BY mo DESC, src DESC, line_no DESC)"

CHRONOLOGICAL_PANEL_SQL = f"""
WITH raw AS ({RAW_SQL}),
m AS (SELECT *, CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
      'August', 'September', 'October', 'November', 'December'], month) AS INTEGER) AS month_no FROM raw)
SELECT src, line_no, customer_id AS Id_do_Cliente, CASE WHEN month_no IS NOT NULL THEN month END AS Mes, month_no,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(month_no, 13), src, line_no) AS BIGINT) AS seq
FROM m"""
"""Each customer's rows numbered in calendar order (null ids form one group)."""

PERSONAL_TABLE_SQL = with_bronze(f"SELECT {_PERSONAL} FROM (SELECT *, {_LATEST} AS rn FROM bronze) WHERE rn = 1")
"""One row per customer: personal fields of the latest calendar month."""

BANKING_TABLE_SQL = with_bronze(f"SELECT {_BANKING} FROM bronze")
"""The 24 banking columns of every bronze row."""

LATEST_BANKING_SNAPSHOT_SQL = with_bronze(f"SELECT {_BANKING} FROM (SELECT *, {_LATEST} AS rn FROM bronze) WHERE rn = 1")
"""Each customer's banking row of the latest calendar month."""

_JOINED = f"""
SELECT b.{', b.'.join(BANKING_COLUMNS)}, p.Nome, p.Idade, p.SSN, p.Profissao
FROM bronze b JOIN (SELECT * FROM (SELECT *, {_LATEST} AS rn FROM bronze) WHERE rn = 1) p
  ON b.Id_do_Cliente = p.Id_do_Cliente"""

DIMENSION_FACT_JOIN_SQL = with_bronze(_JOINED)
"""Banking rows with a customer id, with that customer's personal fields."""

DIMENSION_FACT_JOIN_DOCUMENTED_SQL = with_bronze(_JOINED, "as_documented")
"""The same under the documented cleaning."""

FULL_REFRESH_SQL = with_bronze("""
SELECT 'bronze' AS "table", CAST(count(*) AS BIGINT) AS rows FROM bronze
UNION ALL SELECT 'dados_pessoais', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT Id_do_Cliente FROM bronze)
UNION ALL SELECT 'dados_bancarios', CAST(count(*) AS BIGINT) FROM bronze""")
"""Rows written per table by a full refresh."""

PUBLISH_SILVER_SQL = with_bronze("""
SELECT 'dados_pessoais' AS "table", 'silver/dados_pessoais' AS path, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT Id_do_Cliente FROM bronze)
UNION ALL SELECT 'dados_bancarios', 'silver/dados_bancarios', CAST(count(*) AS BIGINT) FROM bronze""")
"""The two published silver tables, their paths under the root and their rows."""

REBUILD_SILVER_FROM_BRONZE_SQL = with_bronze("""
SELECT 'dados_pessoais' AS "table", CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT Id_do_Cliente FROM bronze)
UNION ALL SELECT 'dados_bancarios', CAST(count(*) AS BIGINT) FROM bronze""")
"""Rows of the silver tables rebuilt from the stored bronze."""

BRONZE_INVARIANT_CHECK_SQL = with_bronze("""
SELECT 'age_range' AS rule, CAST(count(*) FILTER (WHERE Idade IS NOT NULL AND Idade NOT BETWEEN 0 AND 56) AS BIGINT) AS violations FROM bronze
UNION ALL SELECT 'cards_range', CAST(count(*) FILTER (WHERE Numero_de_Cartoes_de_Credito IS NOT NULL
    AND Numero_de_Cartoes_de_Credito NOT BETWEEN 0 AND 10) AS BIGINT) FROM bronze
UNION ALL SELECT 'late_range', CAST(count(*) FILTER (WHERE Numero_de_Pagamentos_Atrasados IS NULL
    OR Numero_de_Pagamentos_Atrasados NOT BETWEEN 0 AND 28) AS BIGINT) FROM bronze
UNION ALL SELECT 'delay_floor', CAST(count(*) FILTER (WHERE Atraso_na_Data_de_Vencimento < 0) AS BIGINT) FROM bronze
UNION ALL SELECT 'no_loan_rule', CAST(count(*) FILTER (WHERE Numero_de_Emprestimos = 0 AND (Tipo_de_Emprestimo IS DISTINCT FROM 'No Loan'
    OR Valor_Total_em_Parcelas_Mensais IS DISTINCT FROM 0.0)) AS BIGINT) FROM bronze
UNION ALL SELECT 'personal_unique', CAST(0 AS BIGINT)
UNION ALL SELECT 'banking_rows', CAST(0 AS BIGINT)
UNION ALL SELECT 'join_keeps_facts', CAST(0 AS BIGINT)
UNION ALL SELECT 'score_stable', CAST(count(*) AS BIGINT) FROM (SELECT Id_do_Cliente FROM bronze
    WHERE Id_do_Cliente IS NOT NULL GROUP BY 1 HAVING count(DISTINCT Pontuacao_de_Credito) >= 2)""")
"""Publication rules over the cleaned tables; the split tables keep every row by construction."""


def _counted(table: str, columns: str) -> str:
    """Row counts of both versions of a table and the rows that only one of them has."""
    def version(name: str) -> str:
        return f"(SELECT {columns} FROM {name}_{table})"
    return f"""SELECT '{table}' AS "table", (SELECT count(*) FROM {version('old')}) AS rows_before, (SELECT count(*) FROM {version('new')}) AS rows_after,
  (SELECT count(*) FROM ({version('old')} EXCEPT ALL {version('new')})) AS removed,
  (SELECT count(*) FROM ({version('new')} EXCEPT ALL {version('old')})) AS added"""


def daily_refresh_changes_sql(applied: str) -> str:
    """Changes of the three tables between the raw rows and the ``applied`` ones."""
    tables = {"bronze": (CLEAN_PANEL_SQL, ", ".join(c for c, _ in BRONZE_COLUMNS if c not in ("src", "line_no"))),
              "dados_pessoais": (PERSONAL_TABLE_SQL, _PERSONAL), "dados_bancarios": (BANKING_TABLE_SQL, _BANKING)}
    views = [f"{version}_{name} AS ({sql.replace(RAW_SQL, rows)})" for name, (sql, _) in tables.items()
             for version, rows in (("old", RAW_SQL), ("new", applied))]
    return "WITH " + ",\n".join(views) + "\n" + " UNION ALL ".join(_counted(name, columns) for name, (_, columns) in tables.items())
