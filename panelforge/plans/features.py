"""Inputs of a credit-score model that know nothing of the month they describe or of later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.codes import month_number
from panelforge.functions.rules import null_out_of_range
from panelforge.operators.blocks import attach_per_key, auto_block_rows, partition_by_block, with_block
from panelforge.operators.distribution import largest_gaps
from panelforge.plans.credit import BRONZE_COLUMNS, KEY, LATE_RANGE, parse_fields

MEASURES = ("delay", "utilisation", "late")
# Columns that place a row or hold a code are no measures.
NOT_COMPARED = ("src", "line_no", "Pagamento_do_Valor_Minimo")


def _measured(raw: DataFrame) -> DataFrame:
    """Rows with a customer and a readable month, their label and their own measures."""
    known = raw.withColumn("month_no", month_number("month")).where(F.col(KEY).isNotNull() & F.col("month_no").isNotNull())
    return parse_fields(known).select(
        "src", "line_no", KEY, "month_no", F.col("credit_score").alias("label"),
        F.col("Atraso_na_Data_de_Vencimento").alias("delay"), F.col("Taxa_de_Utilizacao_de_Credito").alias("utilisation"),
        null_out_of_range(F.col("_v_late"), *LATE_RANGE).alias("late"))


def score_model_features(raw: DataFrame) -> DataFrame:
    """Each monthly row with its label and what was known of the customer before that month.

    A customer's rows are summed up by month first, so the history of a month runs over
    at most eleven sums, however many rows share one id.
    """
    rows = partition_by_block(with_block(_measured(raw), "line_no", auto_block_rows(raw)))
    rows = rows.withColumn("_month", F.struct(KEY, "month_no"))
    labelled = F.when(F.col("label").isNotNull(), F.struct("src", "line_no"))
    # Sums of decimals don't depend on the order of the rows.
    sums = [F.sum(F.col(m).cast("decimal(28,2)")).alias(f"{m}_sum") for m in MEASURES]
    months = rows.groupBy(KEY, "month_no").agg(F.max_by("label", labelled).alias("label"), *sums, *[F.count(m).alias(f"{m}_n") for m in MEASURES])
    earlier = Window.partitionBy(KEY).orderBy("month_no").rowsBetween(Window.unboundedPreceding, -1)
    means = [F.try_divide(F.sum(f"{m}_sum").over(earlier).cast("double"), F.sum(f"{m}_n").over(earlier)).alias(f"{m}_mean") for m in MEASURES]
    history = months.select(F.struct(KEY, "month_no").alias("_month"), F.count(F.lit(1)).over(earlier).alias("history_months"), *means,
                            F.last("label", ignorenulls=True).over(earlier).alias("last_label"))
    return attach_per_key(rows, history, "_month").select(
        "src", "line_no", KEY, "month_no", "label", *MEASURES, "history_months", *[f"{m}_mean" for m in MEASURES], "last_label")


def extract_drift(bronze: DataFrame) -> DataFrame:
    """How far each numeric column of the unlabelled months differs from the labelled ones."""
    columns = [c for c, kind in BRONZE_COLUMNS if kind in ("bigint", "double") and c not in NOT_COMPARED]
    return largest_gaps(bronze, "src = 0", columns).select(
        "column", F.col("first_n").alias("unlabelled"), F.col("second_n").alias("labelled"), "distance", "at_value")
