"""Publication checks: rules the cleaned tables must satisfy (all counts zero)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.plans.credit import AGE_RANGE, CARD_RANGE, LATE_RANGE, NO_LOAN

CUSTOMER = "Id_do_Cliente"


class InvariantViolation(RuntimeError):
    """Raised to block publication when a rule is broken."""


def _one(name: str, df: DataFrame, expr) -> DataFrame:
    return df.agg(expr.cast("long").alias("violations")).select(F.lit(name).alias("rule"), "violations")


def invariant_violations(bronze: DataFrame, personal: DataFrame, banking: DataFrame, joined: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it."""
    age, cards = F.col("Idade"), F.col("Numero_de_Cartoes_de_Credito")
    late, delay = F.col("Numero_de_Pagamentos_Atrasados"), F.col("Atraso_na_Data_de_Vencimento")
    loans = F.col("Numero_de_Emprestimos")
    no_loan_bad = (loans == 0) & (~F.col("Tipo_de_Emprestimo").eqNullSafe(F.lit(NO_LOAN))
                                  | ~F.col("Valor_Total_em_Parcelas_Mensais").eqNullSafe(F.lit(0.0)))
    sizes = (bronze.agg(F.lit("n").alias("k"), F.count(F.lit(1)).alias("v"))
             .unionByName(banking.agg(F.lit("b").alias("k"), F.count(F.lit(1)).alias("v")))
             .unionByName(banking.agg(F.lit("bk").alias("k"), F.count(F.col(CUSTOMER)).alias("v")))
             .unionByName(joined.agg(F.lit("j").alias("k"), F.count(F.lit(1)).alias("v"))))
    counts = sizes.agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).alias(k) for k in ("n", "b", "bk", "j")])
    personal_groups = personal.groupBy(CUSTOMER).agg(F.count(F.lit(1)).alias("c"))
    scores = (bronze.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER)
                    .agg(F.count_distinct("Pontuacao_de_Credito").alias("k")))
    parts = [
        _one("age_range", bronze, F.count_if(age.isNotNull() & ~age.between(*AGE_RANGE))),
        _one("cards_range", bronze, F.count_if(cards.isNotNull() & ~cards.between(*CARD_RANGE))),
        _one("late_range", bronze, F.count_if(late.isNull() | ~late.between(*LATE_RANGE))),
        _one("delay_floor", bronze, F.count_if(delay < 0)),
        _one("no_loan_rule", bronze, F.count_if(no_loan_bad)),
        _one("personal_unique", personal_groups, F.sum(F.col("c") - 1)),
        counts.select(F.lit("banking_rows").alias("rule"), F.abs(F.col("b") - F.col("n")).cast("long").alias("violations")),
        counts.select(F.lit("join_keeps_facts").alias("rule"), F.abs(F.col("j") - F.col("bk")).cast("long").alias("violations")),
        _one("score_stable", scores, F.count_if(F.col("k") >= 2)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


def assert_no_violations(violations: DataFrame) -> None:
    """Raise ``InvariantViolation`` if any rule has violations (nine rows reach the driver)."""
    bad = [(r["rule"], r["violations"]) for r in violations.collect() if r["violations"]]
    if bad:
        raise InvariantViolation(f"publication blocked: {bad}")
