"""Reference SQL for the credit cleaning, written for DuckDB.

Each constant states what a credit query returns in plain single-node SQL
over views named ``credit_train``, ``credit_test`` and ``credit_updates``.
The test suite runs them and compares the Spark jobs with their results.
"""

from __future__ import annotations

from panelforge.functions.codes import MONTHS
from panelforge.functions.numeric import NUMBER_PATTERN
from panelforge.functions.text import MISSING_TOKENS, WHITESPACE
from panelforge.plans.credit import (
    BEHAVIOUR_CHARS, BRONZE_COLUMNS, DEFAULT_BEHAVIOUR, MIX_CHARS, NAME_CHARS, NO_LOAN, STAGES,
)
from panelforge.sources.extracts import RAW_FIELDS

_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{NUMBER_PATTERN}') THEN TRY_CAST({x} AS DOUBLE) END)"


def _keep(x: str, allowed: str) -> str:
    return f"regexp_replace({x}, '[^{allowed}]', '', 'g')"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


def _rint(x: str) -> str:
    return f"round_even({x}, 0)"


def _title(x: str) -> str:
    return (f"CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform(range(1, length({x}) + 1), "
            f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr({x}, i - 1, 1), '^[A-Za-z]$') "
            f"THEN upper(substr({x}, i, 1)) ELSE lower(substr({x}, i, 1)) END), '') END")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def _null_tokens(f: str) -> str:
    return f"CASE WHEN {f} IN ({_TOKENS}) THEN NULL ELSE {f} END AS {f}"


RAW_SQL = (
    "SELECT src, line_no, " + ", ".join(_null_tokens(f) for f in RAW_FIELDS) + " FROM ("
    " SELECT 0 AS src, line_no, " + ", ".join(
        f if f != "credit_score" else "CAST(NULL AS VARCHAR) AS credit_score" for f in RAW_FIELDS)
    + " FROM credit_test UNION ALL SELECT 1 AS src, line_no, " + ", ".join(RAW_FIELDS)
    + " FROM credit_train)"
)
"""ingest_raw_extracts: both extracts as text, tokens nulled, src 0 = test, 1 = train."""


def _signed_digits(x: str) -> str:
    return f"(CASE WHEN {x} LIKE '-%' THEN '-' ELSE '' END || {_keep(x, '0-9')})"


def _parsed(profile: str) -> str:
    documented = profile == "as_documented"
    late_txt = _signed_digits("num_of_delayed_payment") if documented else _keep("num_of_delayed_payment", "0-9")
    age_txt = _signed_digits("age") if documented else _keep("age", "0-9")
    occ = _strip(f"regexp_replace(occupation, '[^a-zA-Z{WHITESPACE}]', ' ', 'g')")
    credit = (f"(TRY_CAST(NULLIF(regexp_extract(credit_history_age, '([0-9]+)[{WHITESPACE}]+Year', 1), '') AS DOUBLE) * 12"
              f" + TRY_CAST(NULLIF(regexp_extract(credit_history_age, '([0-9]+)[{WHITESPACE}]+Month', 1), '') AS DOUBLE))")
    return f"""
  SELECT r.*,
    CASE WHEN month IN ({_MONTH_LIST[1:-1]}) THEN month END AS mes,
    coalesce(CASE WHEN month IN ({_MONTH_LIST[1:-1]}) THEN list_position({_MONTH_LIST}, month) END, 13) AS mo,
    {_rint(_num('delay_from_due_date'))} AS delay0,
    {_r2(_num(_keep('outstanding_debt', '0-9.')))} AS debt,
    {_r2(_num('credit_utilization_ratio'))} AS util,
    CASE payment_of_min_amount WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 WHEN 'NM' THEN 2 END AS minpay,
    {_keep('name', NAME_CHARS)} AS name_k,
    {_keep('ssn', '0-9')} AS v_ssn,
    CASE WHEN {occ} IN ('Valor ausente', '', ' ') THEN NULL ELSE {occ} END AS v_occ,
    {_strip(_keep('credit_mix', MIX_CHARS))} AS v_mix,
    CASE WHEN {_num('num_bank_accounts')} = round_even({_num('num_bank_accounts')}, 0) THEN {_num('num_bank_accounts')} END AS v_accounts,
    CASE WHEN {_num('interest_rate')} = round_even({_num('interest_rate')}, 0) THEN {_num('interest_rate')} END AS v_rate,
    coalesce({_num(_keep('num_of_loan', '0-9'))}, 0.0) AS v_loans,
    {_r2(_num(_keep('annual_income', '0-9.')))} AS v_income,
    {_r2(_num('monthly_inhand_salary'))} AS v_salary,
    {_rint(_num(_keep('changed_credit_limit', '0-9.')))} AS v_limit,
    {_rint(_num('num_credit_inquiries'))} AS v_inquiries,
    {_num(late_txt)} AS v_late,
    {credit} AS v_credit,
    CASE WHEN {_num('num_credit_card')} BETWEEN 0 AND 10 THEN {_num('num_credit_card')} END AS v_cards,
    CASE WHEN {_num(age_txt)} BETWEEN 0 AND 56 THEN {_num(age_txt)} END AS v_age,
    {_r2(_num(_keep('amount_invested_monthly', '0-9.')))} AS v_invest,
    {_r2(_num('monthly_balance'))} AS v_balance,
    NULLIF({_keep('payment_behaviour', BEHAVIOUR_CHARS)}, '') AS v_behaviour,
    {_r2(_num('total_emi_per_month'))} AS v_emi
  FROM raw r"""


def _mode(col: str, alias: str) -> str:
    return f"""{alias} AS (
  SELECT customer_id, v AS {alias} FROM (
    SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id ORDER BY cnt DESC, v ASC) AS rn
    FROM (SELECT customer_id, {col} AS v, count(*) AS cnt FROM p
          WHERE customer_id IS NOT NULL AND {col} IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1)"""


def _median(source: str, col: str, alias: str) -> str:
    return f"""{alias} AS (
  SELECT customer_id, (max(CASE WHEN rn = (n + 1) // 2 THEN v END) + max(CASE WHEN rn = n // 2 + 1 THEN v END)) / 2 AS {alias}
  FROM (SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id ORDER BY v) AS rn,
               count(*) OVER (PARTITION BY customer_id) AS n
        FROM (SELECT customer_id, {col} AS v FROM {source}) WHERE customer_id IS NOT NULL AND v IS NOT NULL)
  GROUP BY customer_id)"""


def _ff(col: str, order: str) -> str:
    return (f"CASE WHEN customer_id IS NOT NULL THEN last_value({col} IGNORE NULLS) OVER "
            f"(PARTITION BY customer_id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END")


def _bf(col: str, order: str) -> str:
    return (f"CASE WHEN customer_id IS NOT NULL THEN first_value({col} IGNORE NULLS) OVER "
            f"(PARTITION BY customer_id ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) END")


def _interp(col: str, order: str) -> str:
    w = f"PARTITION BY customer_id ORDER BY {order}"
    pre = f"OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    post = f"OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return f"""pos_{col} AS (SELECT *, row_number() OVER ({w}) AS pos FROM {{src}}),
ab_{col} AS (SELECT *,
    last_value(CASE WHEN {col} IS NOT NULL THEN pos END IGNORE NULLS) {pre} AS a_p,
    last_value({col} IGNORE NULLS) {pre} AS a_v,
    first_value(CASE WHEN {col} IS NOT NULL THEN pos END IGNORE NULLS) {post} AS b_p,
    first_value({col} IGNORE NULLS) {post} AS b_v
  FROM pos_{col})"""


def clean_ctes(profile: str = "as_coded", raw_sql: str = RAW_SQL) -> list[str]:
    """CTEs ending in ``bronze``: the cleaned table of one profile over ``raw_sql``.

    Intermediate CTEs: ``raw``, ``p`` (parsed values), the per-customer modes
    ``m_*`` and medians ``d_*``.
    """
    documented = profile == "as_documented"
    arrival = "src, line_no"
    calendar = "mo, src, line_no"
    fill_order = calendar if documented else arrival
    ctes = [f"raw AS ({raw_sql})", f"p0 AS ({_parsed(profile)})",
            f"p AS (SELECT *, {_title('name_k')} AS v_name FROM p0)"]
    for col, alias in [("v_name", "m_name"), ("v_ssn", "m_ssn"), ("v_occ", "m_occ"), ("v_mix", "m_mix"),
                       ("credit_score", "m_score"), ("v_accounts", "m_accounts"), ("v_rate", "m_rate"),
                       ("v_loans", "m_loans"), ("v_income", "m_income"), ("v_behaviour", "m_behaviour")]:
        ctes.append(_mode(col, alias))
    ctes.append(_median("p", "v_cards", "d_cards"))
    ctes.append(_median("p", "v_invest", "d_invest"))
    ctes.append(_median("p", "v_balance", "d_balance"))
    ctes.append(_median("p", "CASE WHEN v_emi <> 0 THEN v_emi END", "d_emi"))
    fills = ["v_salary", "v_limit", "v_inquiries", "v_late"]
    if documented:
        fcols = ", ".join(f"coalesce({_ff(c, fill_order)}, {_bf(c, fill_order)}) AS g_{c[2:]}" for c in fills)
        ctes.append(f"f AS (SELECT *, {fcols} FROM p)")
    else:
        fcols = ", ".join(f"{_ff(c, fill_order)} AS f_{c[2:]}" for c in fills)
        ctes.append(f"f0 AS (SELECT *, {fcols} FROM p)")
        gcols = ", ".join(
            f"first_value(f_{c[2:]} IGNORE NULLS) OVER (ORDER BY src, line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS g_{c[2:]}"
            for c in fills)
        ctes.append(f"f AS (SELECT *, {gcols} FROM f0)")
    ctes.append("fl AS (SELECT *, CASE WHEN g_late BETWEEN 0 AND 28 THEN g_late END AS r_late FROM f)")
    ctes.append(_median("fl", "r_late", "d_late"))
    ctes.append(_interp("v_credit", fill_order).replace("{src}", "fl"))
    ctes.append(f"ag AS (SELECT *, coalesce({_ff('v_age', calendar)}, {_bf('v_age', calendar)}) AS age_f FROM ab_v_credit)")
    joins = " ".join(f"LEFT JOIN {t} USING (customer_id)" for t in [
        "m_name", "m_ssn", "m_occ", "m_mix", "m_score", "m_accounts", "m_rate", "m_loans", "m_income",
        "m_behaviour", "d_cards", "d_invest", "d_balance", "d_emi", "d_late"])
    emi_fix = "coalesce(d_emi, 0.0)" if documented else "0.0"
    key_ok = "customer_id IS NOT NULL"
    interp = ("CASE WHEN v_credit IS NOT NULL THEN v_credit WHEN a_p IS NOT NULL AND b_p IS NOT NULL "
              "THEN (b_v - a_v) / (b_p - a_p) * (pos - a_p) + a_v ELSE coalesce(a_v, b_v) END")
    exprs = {
        "src": "src", "line_no": "line_no", "Id_do_Cliente": "customer_id", "ID": "id", "Mes": "mes",
        "Nome": "m_name", "Idade": f"CASE WHEN {key_ok} THEN coalesce(age_f, 0.0) END",
        "SSN": "m_ssn", "Profissao": "m_occ", "Renda_Anual": "m_income",
        "Salario_Liquido_Mensal": "g_salary",
        "Saldo_Mensal": f"CASE WHEN {key_ok} THEN coalesce(v_balance, d_balance, 0.0) END",
        "Taxa_de_Juros": "m_rate", "Numero_de_Emprestimos": "m_loans",
        "Tipo_de_Emprestimo": f"CASE WHEN m_loans = 0 THEN '{NO_LOAN}' ELSE type_of_loan END",
        "Atraso_na_Data_de_Vencimento": "CASE WHEN delay0 < 0 THEN 0 ELSE delay0 END",
        "Numero_de_Pagamentos_Atrasados": f"CASE WHEN {key_ok} THEN round_even(coalesce(r_late, d_late, 0.0), 0) ELSE 0 END",
        "Quantidade_de_Mudancas_de_Limite": "g_limit", "Numero_de_Consultas_de_Credito": "g_inquiries",
        "Tipos_de_Creditos": "CASE WHEN m_mix = '' THEN 'Not Specific' ELSE m_mix END",
        "Saldo_Devedor": "debt", "Taxa_de_Utilizacao_de_Credito": "util",
        "Tempo_de_Uso_de_Credito_em_Meses": f"CASE WHEN {key_ok} THEN round_even({interp}, 0) END",
        "Pagamento_do_Valor_Minimo": "minpay",
        "Valor_Total_em_Parcelas_Mensais": (f"CASE WHEN m_loans = 0 THEN 0.0 WHEN m_loans > 0 AND (v_emi IS NULL OR v_emi = 0) "
                                            f"THEN {emi_fix} ELSE v_emi END"),
        "Valor_Total_Investido_Mensalmente": f"CASE WHEN {key_ok} THEN coalesce(v_invest, d_invest, 0.0) END",
        "Comportamento_de_Pagamento": f"CASE WHEN {key_ok} THEN coalesce(v_behaviour, m_behaviour, '{DEFAULT_BEHAVIOUR}') END",
        "Pontuacao_de_Credito": "m_score", "Numero_de_Contas_Bancarias": "m_accounts",
        "Numero_de_Cartoes_de_Credito": f"CASE WHEN {key_ok} THEN round_even(coalesce(v_cards, d_cards, 0.0), 0) END",
    }
    types = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR"}
    select = ", ".join(f"CAST({exprs[n]} AS {types[t]}) AS {n}" for n, t in BRONZE_COLUMNS)
    ctes.append(f"bronze AS (SELECT {select}, mo FROM ag {joins})")
    return ctes


def with_bronze(select_sql: str, profile: str = "as_coded", raw_sql: str = RAW_SQL, extra: list[str] = ()) -> str:
    """A query over the cleaning's CTEs (``bronze``, ``p``, ``raw`` ...)."""
    return "WITH " + ",\n".join(clean_ctes(profile, raw_sql) + list(extra)) + "\n" + select_sql


_BRONZE_COLS = ", ".join(n for n, _ in BRONZE_COLUMNS)


def clean_panel_sql(profile: str = "as_coded", raw_sql: str = RAW_SQL) -> str:
    """The bronze table of one profile as a DuckDB query."""
    return with_bronze(f"SELECT {_BRONZE_COLS} FROM bronze", profile, raw_sql)


def stage_sql(columns: list[str], profile: str = "as_coded") -> str:
    """(src, line_no) and some bronze columns."""
    return with_bronze("SELECT src, line_no, " + ", ".join(columns) + " FROM bronze", profile)


CLEAN_PANEL_SQL = clean_panel_sql("as_coded")
"""clean_panel: the bronze table as the original code computes it."""

CLEAN_PANEL_DOCUMENTED_SQL = clean_panel_sql("as_documented")
"""clean_panel_documented: the bronze table following the written intent."""

STAGE_SQL = {stage: stage_sql(cols) for stage, cols in STAGES.items()}
"""Each cleaning stage's columns: plain, text, numbers, varying, credit, late,
cards, ages, balances, behaviour, loans."""
