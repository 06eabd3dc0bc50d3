"""Audits of the raw extracts and of the cleaning itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.codes import MONTHS, month_label, month_number
from panelforge.functions.text import WHITESPACE
from panelforge.operators.blocks import DEFAULT_BLOCK_ROWS, attach_per_key, auto_block_rows, partition_by_block, with_block
from panelforge.operators.scan import Scan, scan_columns
from panelforge.plans.credit import (
    BRONZE_COLUMNS, KEY, PROFILES, VARYING, bronze_columns, bronze_frames, parse_fields, prepare,
)
from panelforge.sources.extracts import RAW_FIELDS

MODE_COLUMNS = {  # output column -> (voting value, mode column)
    "Nome": ("_v_name", "Nome"), "SSN": ("_v_ssn", "_m_ssn"), "Profissao": ("_v_occupation", "Profissao"),
    "Tipos_de_Creditos": ("_v_mix", "_m_mix"), "Pontuacao_de_Credito": ("credit_score", "Pontuacao_de_Credito"),
    "Numero_de_Contas_Bancarias": ("_v_accounts", "_m_accounts"), "Taxa_de_Juros": ("_v_rate", "_m_rate"),
    "Numero_de_Emprestimos": ("_v_loans", "_m_loans"), "Renda_Anual": ("_v_income", "Renda_Anual"),
}


def _unpivot(df: DataFrame, ids: list[str], values: list[str], name: str, value: str) -> DataFrame:
    return df.unpivot(ids, values, name, value)


def cross_customer_fills(raw: DataFrame, block_rows: int | None = None) -> DataFrame:
    """How many cells the table-wide backward fill takes from another customer's row."""
    p = parse_fields(prepare(raw, block_rows or auto_block_rows(raw)), "as_coded")
    cols = {**{k: v for k, v in VARYING.items()}, "late": "_v_late"}
    names = {"salary": "Salario_Liquido_Mensal", "limit": "Quantidade_de_Mudancas_de_Limite",
             "inquiries": "Numero_de_Consultas_de_Credito", "late": "Numero_de_Pagamentos_Atrasados"}
    df = scan_columns(p, Scan(KEY), ffill={f"_f_{k}": v for k, v in cols.items()}, tag="a")
    sources = {f"_s_{k}": F.when(F.col(f"_f_{k}").isNotNull(), F.struct(F.col(KEY).alias("k")))
               for k in cols}
    df = df.withColumns(sources)
    df = scan_columns(df, Scan(None), bfill={f"_n_{k}": f"_s_{k}" for k in cols}, tag="g")
    items = []
    for k in cols:
        gap = F.col(f"_f_{k}").isNull()
        src_row = F.col(f"_n_{k}")
        foreign = gap & src_row.isNotNull() & (F.col(KEY).isNull() | src_row.k.isNull()
                                               | (src_row.k != F.col(KEY)))
        items.append(F.struct(F.lit(names[k]).alias("column"), foreign.alias("foreign"),
                              (gap & src_row.isNull()).alias("unfilled")))
    long = df.select(KEY, F.explode(F.array(*items)).alias("_e")).select(KEY, "_e.*")
    return long.groupBy("column").agg(
        F.count_if("foreign").alias("foreign"),
        F.count_distinct(F.when(F.col("foreign"), F.col(KEY))).alias("customers"),
        F.count_if("unfilled").alias("unfilled"))


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per extract and raw field: nulls, exact distinct texts, padded texts, longest text."""
    long = raw.select("src", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("v")) for f in RAW_FIELDS])).alias("_e")).select("src", "_e.*")
    per_value = long.groupBy("src", "field", "v").agg(F.count(F.lit(1)).alias("_n"))
    padded = F.col("v").rlike(f"^[{WHITESPACE}]|[{WHITESPACE}]$")
    out = per_value.groupBy("src", "field").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.count("v").alias("distinct"),
        F.sum(F.when(padded, F.col("_n")).otherwise(0)).alias("padded"),
        F.max(F.length("v")).alias("max_chars"))
    return out.select(F.col("src").cast("int"), "field", *[F.col(c).cast("long").alias(c) for c in
                                                           ("rows", "nulls", "distinct", "padded", "max_chars")])


def profile_differences(raw: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Rows per bronze column where the two cleanings disagree (null-safe).

    Both cleanings leave a customer's rows in one place, so these are compared there and not exchanged again.
    """
    types = {n: t for n, t in BRONZE_COLUMNS if n not in ("src", "line_no")}
    counts = []
    for (coded, place), (documented, _) in zip(*[bronze_frames(raw, p, None, block_rows) for p in PROFILES]):
        a, b = (df.select(*place, *[F.col(c).cast(t).alias(f"{side}_{c}") for c, t in types.items()])
                for side, df in (("a", coded), ("b", documented)))
        counts.append(a.join(b, place, "full").agg(
            *[F.count_if(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).alias(c) for c in types]))
    total = reduce(DataFrame.unionByName, counts).agg(*[F.sum(c).alias(c) for c in types])
    return _unpivot(total, [], list(types), "column", "differing").select("column", F.col("differing").cast("long"))


def duplicate_customer_months(raw: DataFrame) -> DataFrame:
    """Customer-months held by several rows, with exact repeats told from conflicts.

    ``identical`` compares the smallest and largest row of the group, which
    are equal exactly when all copies are; both are combinable aggregates.
    """
    row = F.struct(*[F.col(f) for f in RAW_FIELDS])
    valid = raw.where(F.col(KEY).isNotNull() & month_label("month").isNotNull())
    g = valid.groupBy(KEY, "month").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("id").alias("ids"),
        F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return (g.where(F.col("copies") >= 2)
             .select(KEY, "month", "copies", "ids", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def panel_completeness(raw: DataFrame) -> DataFrame:
    """Per customer: valid months present, missing names, repeats and unreadable months."""
    mo = month_number("month")
    g = raw.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(mo).alias("_present"),
        F.count(mo).alias("_valid"),
        F.count_if(mo.isNull()).alias("unknown"))
    names = F.array(*[F.struct(F.lit(i + 1).alias("n"), F.lit(m).alias("m")) for i, m in enumerate(MONTHS)])
    missing = F.transform(F.filter(names, lambda x: ~F.array_contains(F.col("_present"), x.n)), lambda x: x.m)
    return g.select(KEY, "rows", F.size("_present").cast("long").alias("months"), missing.alias("missing"),
                    (F.col("_valid") - F.size("_present")).cast("long").alias("repeated"),
                    F.col("unknown").cast("long"))


def mode_overwrite_audit(raw: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Cells the per-customer mode fills or overwrites, per moded column."""
    df = bronze_columns(raw, "as_coded", ["text", "numbers"], block_rows).where(F.col(KEY).isNotNull())
    items = []
    for out, (vote, mode) in MODE_COLUMNS.items():
        v, m = F.col(vote), F.col(mode)
        if out in ("Nome", "SSN", "Profissao", "Tipos_de_Creditos", "Pontuacao_de_Credito"):
            v, m = v.cast("string"), m.cast("string")
        else:
            v, m = v.cast("double"), m.cast("double")
        items.append(F.struct(F.lit(out).alias("column"), (v.isNull() & m.isNotNull()).alias("filled"),
                              (v.isNotNull() & ~v.eqNullSafe(m)).alias("overwritten")))
    long = df.select(KEY, F.explode(F.array(*items)).alias("_e")).select(KEY, "_e.*")
    return long.groupBy("column").agg(
        F.count_if("filled").alias("filled"), F.count_if("overwritten").alias("overwritten"),
        F.count_distinct(F.when(F.col("filled") | F.col("overwritten"), F.col(KEY))).alias("customers"))


def personal_field_conflicts(raw: DataFrame) -> DataFrame:
    """Customers whose scrubbed name, SSN or occupation differs across months."""
    p = parse_fields(raw, "as_coded").where(F.col(KEY).isNotNull())
    g = p.groupBy(KEY).agg(F.count_distinct("_v_name").alias("names"),
                           F.count_distinct("_v_ssn").alias("ssns"),
                           F.count_distinct("_v_occupation").alias("occupations"))
    return g.where((F.col("names") >= 2) | (F.col("ssns") >= 2) | (F.col("occupations") >= 2))


def score_label_changes(raw: DataFrame) -> DataFrame:
    """Customers whose raw credit-score label changes between months or is missing."""
    g = (raw.where((F.col("src") == 1) & F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.array_sort(F.collect_set("credit_score")).alias("labels"),
                 F.count("credit_score").alias("labelled"),
                 F.count_if(F.col("credit_score").isNull()).alias("unlabelled")))
    return g.where((F.size("labels") >= 2) | (F.col("unlabelled") >= 1))


def score_transition_matrix(raw: DataFrame) -> DataFrame:
    """How often a customer's raw label is followed by each label in the next calendar month.

    A month's label is that of its last labelled row.  Months without a label are not bridged.
    """
    labelled = raw.where((F.col("src") == 1) & F.col(KEY).isNotNull() & F.col("credit_score").isNotNull())
    monthly = labelled.withColumn("mo", month_number("month")).where("mo is not null").groupBy(KEY, "mo").agg(
        F.max_by("credit_score", "line_no").alias("from_score"))
    # At most twelve rows per customer are left here.
    months = Window.partitionBy(KEY).orderBy("mo")
    steps = monthly.withColumn("next", F.lead(F.struct("mo", "from_score")).over(months)).where("next.mo = mo + 1")
    counts = steps.groupBy("from_score", F.col("next.from_score").alias("to_score")).agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_score")))


def flag_raw_problems(raw: DataFrame) -> DataFrame:
    """Raw rows with an array of problem reasons (empty when the row is fine).

    Copies are found by a digest of their fields.  Only digests that occur more than once
    are joined to the rows, and Spark splits the rows of a huge group of copies.
    """
    df = raw.withColumn("_fp", F.unhex(F.sha2(F.to_json(F.struct(*RAW_FIELDS)), 256)))
    copies = df.groupBy("_fp").agg(F.min(F.struct("src", "line_no")).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    # Every row has a digest, so the size of the compressed extracts must not decide on a broadcast.
    df = df.join(copies.hint("merge"), "_fp", "left")
    repeated = F.col("_first") != F.struct("src", "line_no")
    reasons = F.array_compact(F.array(
        F.when(F.col(KEY).isNull(), F.lit("null_customer")),
        F.when(month_label("month").isNull(), F.lit("unknown_month")),
        F.when(repeated, F.lit("repeated_line"))))
    return df.withColumn("reasons", reasons).drop("_fp", "_first", "_n")


def validate_raw_extracts(flagged: DataFrame) -> DataFrame:
    """Rows per problem reason; all three reasons are always reported."""
    counts = flagged.agg(*[F.count_if(F.array_contains("reasons", r)).alias(r)
                           for r in ("null_customer", "unknown_month", "repeated_line")])
    return _unpivot(counts, [], ["null_customer", "unknown_month", "repeated_line"], "reason", "rows").select(
        "reason", F.col("rows").cast("long"))


def quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flagged rows into (quarantined with reasons, passed on unchanged)."""
    bad = flagged.where(F.size("reasons") > 0).select("src", "line_no", "reasons", *RAW_FIELDS)
    good = flagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good
