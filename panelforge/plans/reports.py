"""Dashboard figures and outlier profiling over the credit tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.codes import month_number
from panelforge.functions.numeric import coerce_numeric
from panelforge.functions.text import scrub_digits, strip_whitespace
from panelforge.operators import report as R
from panelforge.plans.credit import AGE_RANGE, CARD_RANGE, KEY, LATE_RANGE, bronze_columns
from panelforge.plans.layers import CUSTOMER
from panelforge.session import stored

SCORE = "Pontuacao_de_Credito"
INCOME = "Renda_Anual"


def late_payments(raw: DataFrame):
    """Parsed late-payment count as the cleaning first sees it (sign dropped)."""
    return coerce_numeric(scrub_digits("num_of_delayed_payment"))


def distinct_customers(banking: DataFrame) -> DataFrame:
    return R.distinct_entities(banking, CUSTOMER, "customers").select(F.col("customers").cast("long"))


def score_class_distribution(banking: DataFrame) -> DataFrame:
    return R.class_distribution(banking, CUSTOMER, SCORE)


def mean_income_by_score(banking: DataFrame) -> DataFrame:
    return R.mean_by_class(banking, SCORE, INCOME)


def grain_safe_income_rollup(banking: DataFrame) -> DataFrame:
    return R.grain_safe_rollup(banking, CUSTOMER, SCORE, INCOME).select(
        "score", F.col("customers").cast("long"), "row_sum", "customer_sum", "customer_mean")


def score_dashboard(joined: DataFrame) -> DataFrame:
    """Total customers, customers and share per class, and row-weighted mean income."""
    dist = R.class_distribution(joined, CUSTOMER, SCORE, with_total=True)
    means = (joined.groupBy(F.col(SCORE).alias("_score"))
                   .agg(R.exact_mean(INCOME).alias("mean_income")))
    out = dist.join(means, dist["score"].eqNullSafe(means["_score"]), "left")
    return out.select("score", "total_customers", "customers", "share", "mean_income")


def loan_kind_portfolio(banking: DataFrame) -> DataFrame:
    """Customers per score class that hold each kind of loan, and their share of the class.

    A customer with several kinds counts for each, so the shares of a class can exceed 1.
    """
    rows = banking.where(F.col(CUSTOMER).isNotNull()).select(F.col(SCORE).alias("score"), CUSTOMER, "Tipo_de_Emprestimo").distinct()
    kinds = F.transform(F.split("Tipo_de_Emprestimo", ","), lambda k: strip_whitespace(
        F.regexp_replace(strip_whitespace(k), "^and ", "")))
    held = rows.select("score", CUSTOMER, F.explode(kinds).alias("kind")).where("kind <> ''")
    per_kind = held.groupBy("score", "kind").agg(F.count_distinct(CUSTOMER).alias("customers"))
    sizes = rows.groupBy(F.col("score").alias("class")).agg(F.count_distinct(CUSTOMER).alias("all"))
    return per_kind.join(sizes, F.col("score").eqNullSafe(F.col("class"))).select(
        "score", "kind", "customers", (F.col("customers") / F.col("all")).alias("share"))


def score_by_month(bronze: DataFrame) -> DataFrame:
    return (bronze.where(F.col("Mes").isNotNull())
                  .groupBy("Mes", F.col(SCORE).alias("score"))
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .select("Mes", month_number("Mes").alias("month_no"), "score", "rows"))


def late_payment_histogram(raw: DataFrame) -> DataFrame:
    return R.binned_histogram(raw, late_payments(raw), 0, 100, 5)


def band_maximum(raw: DataFrame) -> DataFrame:
    return R.max_in_band(raw, late_payments(raw), 25, 30)


def band_persistence(raw: DataFrame) -> DataFrame:
    return R.band_persistence(raw, KEY, late_payments(raw), 25, 30).select(
        F.col(KEY).alias("customer_id"), "in_band", "valued", "rows")


def outlier_cutoff_profile(raw: DataFrame) -> DataFrame:
    """For age, cards and late payments: values below, above and at the top of their range."""
    fields = [
        ("age", coerce_numeric(scrub_digits("age")), AGE_RANGE),
        ("num_credit_card", coerce_numeric("num_credit_card"), CARD_RANGE),
        ("num_of_delayed_payment", coerce_numeric(scrub_digits("num_of_delayed_payment")), LATE_RANGE),
    ]
    items = [F.struct(F.lit(n).alias("field"), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"),
                      x.alias("x")) for n, x, (lo, hi) in fields]
    long = raw.select(KEY, F.explode(F.array(*items)).alias("_e")).select(KEY, "_e.*")
    x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
    per_value = long.groupBy("field", "lo", "hi", "x").agg(F.count(F.lit(1)).alias("_n"))
    inside = x.between(lo, hi)
    summary = per_value.groupBy("field", "lo", "hi").agg(
        F.sum(F.when(x.isNotNull(), F.col("_n")).otherwise(0)).alias("valued"),
        F.sum(F.when(x < lo, F.col("_n")).otherwise(0)).alias("below"),
        F.sum(F.when(x > hi, F.col("_n")).otherwise(0)).alias("above"),
        F.max(F.when(inside, x)).alias("max_in_range"),
        F.coalesce(F.max_by(F.col("_n"), F.when(inside, x)), F.lit(0)).alias("at_max"))
    out_customers = (long.where(F.col(KEY).isNotNull() & ~inside)
                         .groupBy("field").agg(F.count_distinct(F.col(KEY)).alias("customers_out")))
    res = summary.join(out_customers, "field", "left")
    return res.select("field", "lo", "hi", *[F.col(c).cast("long").alias(c) for c in ("valued", "below", "above")],
                      "max_in_range", F.col("at_max").cast("long"),
                      F.coalesce(F.col("customers_out"), F.lit(0)).cast("long").alias("customers_out"))


def outlier_cutoff_search(raw: DataFrame, common_share: int = 2000, gap: int = 5) -> DataFrame:
    """The upper cut-off of each whole-number field that its values suggest, beside the one in use.

    A number is common if at least one value in ``common_share`` equals it; the cut-off
    is the smallest common number that is followed by ``gap`` rare ones.  A field has at
    most ``common_share`` common numbers, so looking for gaps among them takes little memory.
    """
    scrubbed = {"age": AGE_RANGE, "num_of_loan": None, "num_of_delayed_payment": LATE_RANGE}
    plain = {"num_bank_accounts": None, "num_credit_card": CARD_RANGE, "interest_rate": None, "num_credit_inquiries": None}
    fields = [(f, coerce_numeric(scrub_digits(f)), r) for f, r in scrubbed.items()] + [(f, coerce_numeric(f), r) for f, r in plain.items()]
    items = [F.struct(F.lit(f).alias("field"), F.lit(r[1] if r else None).cast("long").alias("coded"),
                      F.when((x == F.rint(x)) & (F.abs(x) <= 1e15), x).cast("long").alias("x")) for f, x, r in fields]
    values = raw.select(F.explode(F.array(*items)).alias("e")).select("e.*")
    counts = stored(values.groupBy("field", "coded", "x").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    totals = counts.where("x is not null").groupBy("field").agg(F.sum("n").alias("valued"))
    following = F.lead("x").over(Window.partitionBy("field").orderBy("x"))
    common = counts.where("x is not null").join(totals, "field").where(F.col("n") * common_share >= F.col("valued")).select(
        "field", "x", following.alias("next"))
    cutoffs = common.where(F.col("next").isNull() | (F.col("next") - F.col("x") > gap)).groupBy("field").agg(F.min("x").alias("cutoff"))
    x, n, cutoff, coded = F.col("x"), F.col("n"), F.col("cutoff"), F.col("coded")

    def rows(where: Column) -> Column:
        return F.sum(F.when(where, n).otherwise(0))
    between = (x > F.least(cutoff, coded)) & (x <= F.greatest(cutoff, coded))
    return counts.join(cutoffs, "field", "left").groupBy("field", "coded", "cutoff").agg(
        rows(x.isNotNull()).alias("valued"), rows(x == cutoff).alias("at"), rows(x > cutoff).alias("over"),
        F.min(F.when(x > cutoff, x)).alias("next_value"), rows(between).alias("between")).select(
        "field", "valued", "cutoff", F.when(cutoff.isNotNull(), F.col("at")).alias("at_cutoff"),
        F.when(cutoff.isNotNull(), F.col("over")).alias("above"), "next_value", "coded",
        F.when(cutoff.isNotNull() & coded.isNotNull(), F.col("between")).alias("disputed"))


def approx_distinct_customers(raw: DataFrame) -> DataFrame:
    return R.approx_distinct(raw, KEY)


def approx_income_quantiles_by_score(banking: DataFrame) -> DataFrame:
    return R.approx_quantiles_by_class(banking, SCORE, INCOME)


def inconsistent_loan_rows(raw: DataFrame, block_rows=None) -> DataFrame:
    """Rows with loans (per-customer mode) but a missing or zero parsed instalment."""
    kw = {} if block_rows is None else {"block_rows": block_rows}
    df = bronze_columns(raw, "as_coded", ["loans"], **kw)
    loans, emi = F.col("_m_loans"), F.col("_v_emi")
    return (df.where((loans > 0) & (emi.isNull() | (emi == 0)))
              .select("src", "line_no", KEY, "month", loans.cast("long").alias("loans"), emi.alias("emi")))


