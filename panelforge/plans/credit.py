"""The credit-score panel: stacked raw extracts to the 28-column bronze table.

Two profiles exist.  ``as_coded`` repeats the original cleaning exactly,
quirks included: fills run in arrival order (September-December first),
the backward fill crosses customers, digit scrubs drop minus signs, and the
instalment repair always yields 0.  ``as_documented`` follows the written
intent instead: calendar-order fills that stay inside the customer, signed
ages and late-payment counts, and instalments repaired from the customer's
other instalments.

Customers are settled in windows over their rows.  A customer with more rows
than a window should hold runs through bounded arrival blocks instead (see
``operators.blocks``), and its results arrive as small context tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.codes import encode_labels, month_label, month_number
from panelforge.functions.numeric import coerce_numeric, duration_to_months, round_half_even, to_nullable_int
from panelforge.functions.rules import blank_to_label, clamp_lower, null_out_of_range, sentinels_to_null
from panelforge.functions.text import (
    ASCII_LETTERS, WHITESPACE, WHITESPACE_CHARS, keep_chars, scrub_decimal, scrub_digits, scrub_signed_digits,
    strip_whitespace, symbols_to_space, title_case,
)
from panelforge.operators.blocks import (
    DEFAULT_BLOCK_ROWS, attach_per_key, auto_block_rows, join_context, partition_by_block, segments, with_block,
)
from panelforge.operators.scan import (
    Scan, ScanRequest, merge_contexts, scan_columns, scan_context, scan_finish, scan_local, scan_within,
)
from panelforge.operators.stats import group_medians, group_modes
from panelforge.session import ensure_checkpoint_dir, stored

KEY = "customer_id"
# Raw fields still needed after parsing; ``delivered`` is false for rows added for months that no extract holds.
KEEP_RAW = ("src", "line_no", "id", KEY, "month", "type_of_loan", "credit_score", "delivered")
PROFILES = ("as_coded", "as_documented")
BLOCK = ("src", "_blk")
# Customers with more rows are spread over arrival blocks.
WINDOW_ROWS = 50_000
ARRIVAL = Scan(KEY)
CALENDAR = Scan(KEY, segment=("_mo", "src", "_blk"))

# Character classes and labels of the cleaning rules.
NAME_CHARS = "a-zA-Z" + WHITESPACE + "."
NAME_LITERAL = ASCII_LETTERS + WHITESPACE_CHARS + "."
MIX_CHARS = "a-zA-Z" + WHITESPACE
MIX_LITERAL = ASCII_LETTERS + WHITESPACE_CHARS
BEHAVIOUR_CHARS = "a-zA-Z,_"
BEHAVIOUR_LITERAL = ASCII_LETTERS + ",_"
OCCUPATION_SENTINELS = ["Valor ausente", "", " "]
DEFAULT_BEHAVIOUR = "Low_spent_Small_value_payments"
NO_LOAN = "No Loan"
BLANK_MIX = "Not Specific"
AGE_RANGE = (0, 56)
CARD_RANGE = (0, 10)
LATE_RANGE = (0, 28)

# Bronze columns and types, in table order.
BRONZE_COLUMNS = [
    ("src", "int"), ("line_no", "bigint"), ("Id_do_Cliente", "string"), ("ID", "string"),
    ("Mes", "string"), ("Nome", "string"), ("Idade", "bigint"), ("SSN", "string"),
    ("Profissao", "string"), ("Renda_Anual", "double"), ("Salario_Liquido_Mensal", "double"),
    ("Saldo_Mensal", "double"), ("Taxa_de_Juros", "bigint"), ("Numero_de_Emprestimos", "bigint"),
    ("Tipo_de_Emprestimo", "string"), ("Atraso_na_Data_de_Vencimento", "bigint"),
    ("Numero_de_Pagamentos_Atrasados", "bigint"), ("Quantidade_de_Mudancas_de_Limite", "bigint"),
    ("Numero_de_Consultas_de_Credito", "bigint"), ("Tipos_de_Creditos", "string"),
    ("Saldo_Devedor", "double"), ("Taxa_de_Utilizacao_de_Credito", "double"),
    ("Tempo_de_Uso_de_Credito_em_Meses", "bigint"), ("Pagamento_do_Valor_Minimo", "bigint"),
    ("Valor_Total_em_Parcelas_Mensais", "double"), ("Valor_Total_Investido_Mensalmente", "double"),
    ("Comportamento_de_Pagamento", "string"), ("Pontuacao_de_Credito", "string"),
    ("Numero_de_Contas_Bancarias", "bigint"), ("Numero_de_Cartoes_de_Credito", "bigint"),
]
BRONZE_DDL = ", ".join(f"{n} {t}" for n, t in BRONZE_COLUMNS)

# Which output columns each stage of the cleaning defines.
STAGES = {
    "plain": ["ID", "Id_do_Cliente", "Mes", "Atraso_na_Data_de_Vencimento", "Saldo_Devedor",
              "Taxa_de_Utilizacao_de_Credito", "Pagamento_do_Valor_Minimo"],
    "text": ["Nome", "SSN", "Profissao", "Tipos_de_Creditos", "Pontuacao_de_Credito"],
    "numbers": ["Numero_de_Contas_Bancarias", "Taxa_de_Juros", "Numero_de_Emprestimos", "Renda_Anual"],
    "varying": ["Salario_Liquido_Mensal", "Quantidade_de_Mudancas_de_Limite", "Numero_de_Consultas_de_Credito"],
    "credit": ["Tempo_de_Uso_de_Credito_em_Meses"],
    "late": ["Numero_de_Pagamentos_Atrasados"],
    "cards": ["Numero_de_Cartoes_de_Credito"],
    "ages": ["Idade"],
    "balances": ["Valor_Total_Investido_Mensalmente", "Saldo_Mensal"],
    "behaviour": ["Comportamento_de_Pagamento"],
    "loans": ["Tipo_de_Emprestimo", "Valor_Total_em_Parcelas_Mensais"],
}

# Parsed values that each stage works on.
STAGE_VALUES = {
    "plain": [], "text": ["_v_name", "_v_ssn", "_v_occupation", "_v_mix"],
    "numbers": ["_v_accounts", "_v_rate", "_v_loans", "_v_income"], "varying": ["_v_salary", "_v_limit", "_v_inquiries"],
    "credit": ["_v_credit"], "late": ["_v_late"], "cards": ["_v_cards"], "ages": ["_v_age"],
    "balances": ["_v_invest", "_v_balance"], "behaviour": ["_v_behaviour"], "loans": ["_v_loans", "_v_emi"],
}

TEXT_MODES = {"Nome": "_v_name", "_m_ssn": "_v_ssn", "Profissao": "_v_occupation",
              "_m_mix": "_v_mix", "Pontuacao_de_Credito": "credit_score"}
NUMBER_MODES = {"_m_accounts": "_v_accounts", "_m_rate": "_v_rate", "_m_loans": "_v_loans",
                "Renda_Anual": "_v_income"}
VARYING = {"salary": "_v_salary", "limit": "_v_limit", "inquiries": "_v_inquiries"}


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")


def whole(c: Column) -> Column:
    """A double that is a whole number, else null."""
    return F.when(c == F.rint(c), c)


def placed(raw: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the arrival block and calendar ordinal."""
    return with_block(raw, "line_no", block_rows).withColumn("_mo", F.coalesce(month_number("month"), F.lit(13)))


def prepare(raw: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the arrival block and calendar ordinal; exchange once by block."""
    return partition_by_block(placed(raw, block_rows), BLOCK)


def parsed(raw: DataFrame, profile: str, parts: set[str], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The parsed values that some stages need, with the columns that place a row."""
    p = parse_fields(placed(raw, block_rows), profile)
    values = {v for part in parts for v in STAGE_VALUES[part]}
    return p.select(*[c for c in p.columns if c in KEEP_RAW or c in ("_blk", "_mo") or c in values or c in STAGES["plain"]])


def parsed_blocks(raw: DataFrame, profile: str, parts: set[str], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows parsed for some stages, exchanged once by block and checkpointed for the many branches.

    Every context table and the row chain read this one materialised copy,
    which keeps its (source, block) partitioning, so no branch parses or
    shuffles the rows again.  The checkpoint lives in the shared checkpoint
    folder, so a lost executor costs no recomputation from the raw files.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    # Persist first so the checkpoint writes what the count computed, instead
    # of computing the rows a second time.
    p = partition_by_block(parsed(raw, profile, parts, block_rows), BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
    stored = p.checkpoint(eager=True)
    p.unpersist()
    return stored


def parse_fields(df: DataFrame, profile: str = "as_coded") -> DataFrame:
    """Row-level scrubbing and parsing: the values that later vote, fill or pass through."""
    _check_profile(profile)
    documented = profile == "as_documented"
    signed = scrub_signed_digits if documented else scrub_digits
    num = coerce_numeric
    # A delivered row without a loan count has no loans; an added row says nothing about them.
    no_loans = F.when(F.col("delivered"), F.lit(0.0)) if "delivered" in df.columns else F.lit(0.0)
    return df.withColumns({
        "Id_do_Cliente": F.col(KEY),
        "Mes": month_label("month"),
        "Atraso_na_Data_de_Vencimento": clamp_lower(to_nullable_int(num("delay_from_due_date")), 0),
        "Saldo_Devedor": round_half_even(num(scrub_decimal("outstanding_debt")), 2),
        "Taxa_de_Utilizacao_de_Credito": round_half_even(num("credit_utilization_ratio"), 2),
        "Pagamento_do_Valor_Minimo": encode_labels("payment_of_min_amount"),
        "_v_name": keep_chars("name", NAME_CHARS, NAME_LITERAL),
        "_v_ssn": scrub_digits("ssn"),
        "_v_occupation": strip_whitespace(symbols_to_space("occupation", literal=MIX_LITERAL)),
        "_v_mix": strip_whitespace(keep_chars("credit_mix", MIX_CHARS, MIX_LITERAL)),
        "_v_accounts": whole(num("num_bank_accounts")),
        "_v_rate": whole(num("interest_rate")),
        "_v_loans": F.coalesce(num(scrub_digits("num_of_loan")), no_loans),
        "_v_income": round_half_even(num(scrub_decimal("annual_income")), 2),
        "_v_salary": round_half_even(num("monthly_inhand_salary"), 2),
        "_v_limit": F.rint(num(scrub_decimal("changed_credit_limit"))),
        "_v_inquiries": F.rint(num("num_credit_inquiries")),
        "_v_late": num(signed("num_of_delayed_payment")),
        "_v_credit": duration_to_months("credit_history_age"),
        "_v_cards": null_out_of_range(num("num_credit_card"), *CARD_RANGE),
        "_v_age": null_out_of_range(num(signed("age")), *AGE_RANGE),
        "_v_invest": round_half_even(num(scrub_decimal("amount_invested_monthly")), 2),
        "_v_balance": round_half_even(num("monthly_balance"), 2),
        "_v_behaviour": keep_chars("payment_behaviour", BEHAVIOUR_CHARS, BEHAVIOUR_LITERAL),
        "_v_emi": round_half_even(num("total_emi_per_month"), 2),
    }).withColumns({  # A second step, so that the scrubbed text is computed once.
        "_v_name": title_case("_v_name"),
        "_v_occupation": sentinels_to_null("_v_occupation", OCCUPATION_SENTINELS),
        "_v_behaviour": F.nullif("_v_behaviour", F.lit("")),
    })


def _needs(parts: set[str], *names: str) -> bool:
    return any(n in parts for n in names)


def _votes(parts: set[str], documented: bool) -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """What each customer's modes (text, then numbers) and medians are taken over."""
    text = {o: F.col(c) for o, c in TEXT_MODES.items() if _needs(parts, "text")}
    numeric = {}
    if _needs(parts, "numbers"):
        numeric.update({o: F.col(c) for o, c in NUMBER_MODES.items()})
    elif _needs(parts, "loans"):
        numeric["_m_loans"] = F.col("_v_loans")
    if _needs(parts, "behaviour"):
        text["_m_behaviour"] = F.col("_v_behaviour")
    medians = {}
    if _needs(parts, "cards"):
        medians["_d_cards"] = F.col("_v_cards")
    if _needs(parts, "balances"):
        medians["_d_invest"] = F.col("_v_invest")
        medians["_d_balance"] = F.col("_v_balance")
    if documented and _needs(parts, "loans"):
        medians["_d_emi"] = F.when(F.col("_v_emi") != 0, F.col("_v_emi"))
    return text, numeric, medians


def _fill_columns(parts: set[str]) -> dict[str, str]:
    return (VARYING if _needs(parts, "varying") else {}) | ({"late": "_v_late"} if _needs(parts, "late") else {})


def _scans(parts: set[str], documented: bool, arrival: Scan, calendar: Scan) -> list[ScanRequest]:
    """The ordered fills of the chosen stages."""
    fill_cols = _fill_columns(parts)
    ffill = {f"_f_{k}": v for k, v in fill_cols.items()}
    interp = {"_i_credit": "_v_credit"} if _needs(parts, "credit") else {}
    ages = ({"_f_age": "_v_age"}, {"_b_age": "_v_age"}) if _needs(parts, "ages") else ({}, {})
    if documented:
        bfill = {f"_b_{k}": v for k, v in fill_cols.items()}
        found = [ScanRequest(calendar, ffill=ffill | ages[0], bfill=bfill | ages[1], interp=interp, tag="c")]
    else:
        found = [ScanRequest(calendar, ffill=ages[0], bfill=ages[1], tag="c"), ScanRequest(arrival, ffill=ffill, interp=interp, tag="a")]
    return [r for r in found if r.ffill or r.interp]


def large_customers(raw: DataFrame, most: int) -> tuple[list[str], bool]:
    """Customers with over ``most`` rows, and whether some rows have no customer."""
    counts = raw.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    # At most one id for every ``most`` rows.
    found = [r[0] for r in counts.where((F.col("n") > most) | F.col(KEY).isNull()).select(KEY).collect()]
    return [k for k in found if k is not None], None in found


def _median(c: Column) -> Column:
    return F.median(F.when(~F.isnan(c), c + F.lit(0.0))).over(Window.partitionBy(KEY))


def _settle_by_customer(p: DataFrame, parts: set[str], documented: bool) -> DataFrame:
    """Modes, medians and ordered fills of customers whose rows fit into one window."""
    text, numeric, medians = _votes(parts, documented)
    for r in _scans(parts, documented, Scan(KEY, (), ("src", "line_no"), ()), Scan(KEY, (), ("_mo", "src", "line_no"), ())):
        p = scan_within(p, r)
    everyone = Window.partitionBy(KEY)
    # Adding zero makes one value of both signs of zero.
    modes = {o: F.mode(c, True).over(everyone) for o, c in text.items()} | {
        o: F.mode(c + F.lit(0.0), True).over(everyone) for o, c in numeric.items()}
    return p.withColumns(modes | {o: _median(c) for o, c in medians.items()})


def _settle_nameless(p: DataFrame, parts: set[str], documented: bool) -> DataFrame:
    """Rows without a customer have no modes, medians or fills of their own."""
    text, numeric, medians = _votes(parts, documented)
    outs = [o for r in _scans(parts, documented, ARRIVAL, CALENDAR) for o in (*r.ffill, *r.bfill, *r.interp)]
    none = F.lit(None)
    return p.withColumns({o: none.cast("string") for o in text} | {o: none.cast("double") for o in (*numeric, *medians, *outs)})


def _settle_by_block(p: DataFrame, parts: set[str], documented: bool) -> DataFrame:
    """Modes, medians and ordered fills of customers of any size, whose rows stay spread over arrival blocks.

    All per-customer context (scan carries and statistics) is merged into one table keyed
    by (customer, source, block): one join of the rows.
    """
    text, numeric, medians = _votes(parts, documented)
    per_key = group_modes(p, KEY, text=text, numeric=numeric) if text or numeric else None
    if medians:
        med = group_medians(p, KEY, medians)
        per_key = med if per_key is None else per_key.join(med, KEY, "full")
    requests = _scans(parts, documented, ARRIVAL, CALENDAR)
    local = p
    for r in requests:
        local = scan_local(local, r)
    seg = segments(p, KEY, BLOCK).select(KEY, *BLOCK)
    contexts = [seg] + [scan_context(local, r) for r in requests]
    if per_key is not None:
        contexts.append(seg.join(per_key, KEY, "inner"))
    df = join_context(local, merge_contexts(contexts, [KEY, *BLOCK]), KEY, BLOCK)
    for r in requests:
        df = scan_finish(df, r)
    return df


def _next_in_table(frames: list[DataFrame], fill_cols: dict[str, str]) -> DataFrame:
    """For each row with a gap left: the next values of the whole table, whichever customer they belong to."""
    carried = [f.select(KEY, *BLOCK, "line_no", *[f"_f_{k}" for k in fill_cols]) for f in frames]
    rows = stored(reduce(DataFrame.unionByName, carried), "carried")
    found = scan_columns(rows, Scan(None), bfill={f"_n_{k}": f"_f_{k}" for k in fill_cols}, tag="g")
    gap = reduce(Column.__or__, [F.col(f"_f_{k}").isNull() & F.col(f"_n_{k}").isNotNull() for k in fill_cols])
    return stored(found.where(gap).select(KEY, "src", "line_no", *[f"_n_{k}" for k in fill_cols]), "gaps")


def bronze_frames(raw: DataFrame, profile: str = "as_coded", parts=None,
                  block_rows: int | None = None) -> list[tuple[DataFrame, list[str]]]:
    """The cleaned rows in up to three frames, each with the columns that find one of its rows.

    The rows are exchanged once, by customer, and settled in windows.  Customers with too
    many rows for a window, such as a placeholder id, are settled through arrival blocks
    instead.  The same raw rows are split in the same way under both profiles.
    """
    _check_profile(profile)
    documented = profile == "as_documented"
    parts = set(STAGES) if parts is None else set(parts)
    block_rows = block_rows or auto_block_rows(raw, "line_no")
    large, nameless = large_customers(raw, min(block_rows, WINDOW_ROWS))
    known = F.col(KEY).isNotNull()
    small = _settle_by_customer(parsed(raw.where(known & ~F.col(KEY).isin(large)), profile, parts, block_rows), parts, documented)
    # Rows, the columns that find one of them, and how the late counts get their customer's median.
    frames = [(small, [KEY, "src", "line_no"], lambda df: df.withColumn("_d_late", _median(F.col("_r_late"))))]
    if nameless:
        frames.append((_settle_nameless(parsed(raw.where(~known), profile, parts, block_rows), parts, documented), ["src", "line_no"],
                       lambda df: df.withColumn("_d_late", F.lit(None).cast("double"))))
    if large:
        spread = parsed_blocks(raw.where(F.col(KEY).isin(large)), profile, parts, block_rows)
        frames.append((stored(_settle_by_block(spread, parts, documented), "settled"), ["src", "line_no"],
                       lambda df: attach_per_key(df, group_medians(df, KEY, {"_d_late": F.col("_r_late")}), KEY, BLOCK)))

    fill_cols = _fill_columns(parts)
    after = _next_in_table([f[0] for f in frames], fill_cols) if fill_cols and not documented else None
    done = []
    for df, place, medians_of in frames:
        if after is not None:
            # A compressed table looks small, so its size must not decide on a broadcast.
            df = df.join(after.select(*place, *[f"_n_{k}" for k in fill_cols]).hint("merge"), place, "left")
        rest = "_b" if documented else "_n"
        df = df.withColumns({f"_g_{k}": F.coalesce(F.col(f"_f_{k}"), F.col(f"{rest}_{k}")) for k in fill_cols}) if fill_cols else df
        if _needs(parts, "late"):
            df = df.withColumn("_r_late", null_out_of_range(F.col("_g_late"), *LATE_RANGE))
            df = medians_of(df)
        done.append((_outputs(df, parts, documented), place))
    return done


def bronze_columns(raw: DataFrame, profile: str = "as_coded", parts=None,
                   block_rows: int | None = None) -> DataFrame:
    """The cleaning, limited to the stages in ``parts`` (all by default).

    Returns the placing columns, the parsed values and the output columns of the chosen
    stages (see ``STAGES``).
    """
    frames = [df for df, _ in bronze_frames(raw, profile, parts, block_rows)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _outputs(df: DataFrame, parts: set[str], documented: bool) -> DataFrame:
    """Add the output columns of the chosen stages to settled rows."""
    key_ok = F.col(KEY).isNotNull()
    out: dict[str, Column] = {}
    if _needs(parts, "varying"):
        out["Salario_Liquido_Mensal"] = F.col("_g_salary")
        out["Quantidade_de_Mudancas_de_Limite"] = to_nullable_int(F.col("_g_limit"))
        out["Numero_de_Consultas_de_Credito"] = to_nullable_int(F.col("_g_inquiries"))
    if _needs(parts, "late"):
        out["Numero_de_Pagamentos_Atrasados"] = F.when(
            key_ok, to_nullable_int(F.coalesce(F.col("_r_late"), F.col("_d_late"), F.lit(0.0)))
        ).otherwise(F.lit(0).cast("long"))
    if _needs(parts, "text"):
        out["SSN"] = F.col("_m_ssn")
        out["Tipos_de_Creditos"] = blank_to_label(F.col("_m_mix"), BLANK_MIX)
    if _needs(parts, "numbers"):
        out["Numero_de_Contas_Bancarias"] = to_nullable_int(F.col("_m_accounts"))
        out["Taxa_de_Juros"] = to_nullable_int(F.col("_m_rate"))
        out["Numero_de_Emprestimos"] = to_nullable_int(F.col("_m_loans"))
    if _needs(parts, "credit"):
        out["Tempo_de_Uso_de_Credito_em_Meses"] = to_nullable_int(F.col("_i_credit"))
    if _needs(parts, "cards"):
        out["Numero_de_Cartoes_de_Credito"] = F.when(
            key_ok, to_nullable_int(F.coalesce(F.col("_v_cards"), F.col("_d_cards"), F.lit(0.0))))
    if _needs(parts, "ages"):
        out["Idade"] = F.when(key_ok, to_nullable_int(
            F.coalesce(F.col("_f_age"), F.col("_b_age"), F.lit(0.0))))
    if _needs(parts, "balances"):
        out["Valor_Total_Investido_Mensalmente"] = F.when(
            key_ok, F.coalesce(F.col("_v_invest"), F.col("_d_invest"), F.lit(0.0)))
        out["Saldo_Mensal"] = F.when(key_ok, F.coalesce(F.col("_v_balance"), F.col("_d_balance"), F.lit(0.0)))
    if _needs(parts, "behaviour"):
        out["Comportamento_de_Pagamento"] = F.when(
            key_ok, F.coalesce(F.col("_v_behaviour"), F.col("_m_behaviour"), F.lit(DEFAULT_BEHAVIOUR)))
    if _needs(parts, "loans"):
        loans = F.col("_m_loans")
        emi = F.col("_v_emi")
        faulty = (loans > 0) & (emi.isNull() | (emi == 0))
        repair = F.coalesce(F.col("_d_emi"), F.lit(0.0)) if documented else F.lit(0.0)
        out["Valor_Total_em_Parcelas_Mensais"] = (F.when(loans == 0, F.lit(0.0))
                                                   .when(faulty, repair).otherwise(emi))
        out["Tipo_de_Emprestimo"] = F.when(loans == 0, F.lit(NO_LOAN)).otherwise(F.col("type_of_loan"))
    return df.withColumns(out)


def stage_columns(raw: DataFrame, stages: list[str], profile: str = "as_coded",
                  block_rows: int | None = None) -> DataFrame:
    """(src, line_no) plus the output columns of the given stages."""
    df = bronze_columns(raw, profile, stages, block_rows)
    cols = [c for s in stages for c in STAGES[s]]
    types = dict(BRONZE_COLUMNS)
    return df.select(F.col("src").cast("int"), F.col("line_no").cast("long"),
                     *[F.col(c).cast(types[c]).alias(c) for c in cols])


def clean_panel(raw: DataFrame, profile: str = "as_coded",
                block_rows: int | None = None) -> DataFrame:
    """Stacked raw rows to the bronze table: one row per input row, 30 columns."""
    df = bronze_columns(raw, profile, None, block_rows)
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in BRONZE_COLUMNS])
