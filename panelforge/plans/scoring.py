"""Credit-score class prediction for unlabelled months, and its evaluation.

The method is a persistence model: scores change slowly, so a customer's
latest known label (calendar order) predicts their next months.  A customer
id whose history is not one person's (more rows than months, beyond a few
repeats) is treated as unknown.  Unknown customers fall back to the most
frequent label among training rows with the same scrubbed credit mix, and
then to the most frequent label overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.codes import MONTHS, month_number
from panelforge.functions.text import WHITESPACE, keep_chars, scrub_digits, strip_whitespace
from panelforge.operators.blocks import DEFAULT_BLOCK_ROWS, attach_per_key, partition_by_block, with_block
from panelforge.plans.credit import KEY

LABEL = "credit_score"


def _mix(c: str = "credit_mix") -> Column:
    return strip_whitespace(keep_chars(c, "a-zA-Z" + WHITESPACE))


def _rank() -> Column:
    return F.struct(F.coalesce(month_number("month"), F.lit(13)), F.col("src"), F.col("line_no"))


def _person() -> Column:
    digits = scrub_digits("ssn")
    return F.when(F.length(digits) == 9, digits)


def fit_persistence(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Learn the latest label per person and per customer, and the majorities per mix and overall.

    A person is a customer id with an SSN, which keeps apart the people who
    share the placeholder id.  A customer's own label serves rows without a
    readable SSN and exists only where the id stands for one person.
    """
    labelled = train.where(F.col(LABEL).isNotNull())
    per_customer = (labelled.where(F.col(KEY).isNotNull()).groupBy(KEY)
                    .agg(F.max_by(LABEL, _rank()).alias("_last"), F.min(_person()).alias("_lo"), F.max(_person()).alias("_hi"))
                    .where(F.col("_lo").eqNullSafe(F.col("_hi")))
                    .select(KEY, "_last"))
    per_person = (labelled.where(F.col(KEY).isNotNull()).groupBy(KEY, _person().alias("_person"))
                  .agg(F.max_by(LABEL, _rank()).alias("_own")).where(F.col("_person").isNotNull()))
    by_mix = (labelled.groupBy(_mix().alias("_m"), LABEL).agg(F.count(F.lit(1)).alias("_n"))
                      .groupBy("_m").agg(F.max_by(LABEL, F.struct("_n", F.col(LABEL))).alias("_mix_label")))
    overall = (labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n"))
                       .agg(F.max_by(LABEL, F.struct("_n", F.col(LABEL))).alias("_all_label")))
    return per_person, per_customer, by_mix, overall


def predict_persistence(rows: DataFrame, model, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``predicted`` to each row (no row dropped or repeated)."""
    per_person, per_customer, by_mix, overall = model
    df = partition_by_block(with_block(rows, "line_no", block_rows))
    df = attach_per_key(df, per_customer, KEY)
    df = df.withColumn("_person", _person()).join(per_person, [KEY, "_person"], "left")
    df = df.withColumn("_m", _mix())
    df = df.join(by_mix, df["_m"].eqNullSafe(by_mix["_m"]), "left").drop(by_mix["_m"])
    # ``overall`` is a global aggregate: exactly one row, so broadcasting it is safe.
    df = df.join(F.broadcast(overall.withColumn("_one", F.lit(1))), F.lit(1) == F.col("_one"), "left")
    pred = F.coalesce(F.col("_own"), F.col("_last"), F.col("_mix_label"), F.col("_all_label"))
    return df.withColumn("predicted", pred).drop("_own", "_person", "_last", "_m", "_mix_label", "_all_label", "_one", "_blk")


def credit_score_classifier(raw: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Predicted score class for every September-December row (src 0)."""
    model = fit_persistence(raw.where(F.col("src") == 1))
    pred = predict_persistence(raw.where(F.col("src") == 0), model, block_rows)
    return pred.select("src", "line_no", KEY, "predicted")


def score_classifier_evaluation(raw: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Train on January-June labels, score July-August, compare with the majority class."""
    train_months, eval_months = MONTHS[:6], MONTHS[6:8]
    base = raw.where((F.col("src") == 1) & F.col(LABEL).isNotNull())
    model = fit_persistence(base.where(F.col("month").isin(train_months)))
    ev = base.where(F.col("month").isin(eval_months) & F.col(KEY).isNotNull())
    pred = predict_persistence(ev, model, block_rows)
    per_label = (pred.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n"),
                                         F.count_if(F.col("predicted") == F.col(LABEL)).alias("_hit")))
    return per_label.agg(F.sum("_n").cast("long").alias("evaluated"),
                         (F.max("_n") / F.sum("_n")).cast("double").alias("majority"),
                         (F.sum("_hit") / F.sum("_n")).cast("double").alias("accuracy"))
