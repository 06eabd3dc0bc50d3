"""Runnable jobs: each takes a session and the folder holding the tables.

``data_dir`` holds ``credit_train.parquet``, ``credit_test.parquet`` and
``credit_updates.parquet``.  Jobs that write (bronze, silver, quarantine,
stream sinks) write under ``root`` and return what they wrote, read back.  A
second run at the same root replaces the tables there or goes on from where the
first one stopped; without a root, a fresh folder inside the session's shared
checkpoint folder is used.
"""

from __future__ import annotations

import datetime
import logging
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.group_transform import Streamed, group_transform as _group_transform, whole
from panelforge.plans import audits, features, gapless, history, identity, layers, refresh, reports, scoring, updates
from panelforge.plans.checks import invariant_violations
from panelforge.plans.credit import BRONZE_DDL, clean_panel as _clean_panel, stage_columns
from panelforge.session import LARGEST_METHOD, RECOMMENDED_CONF, TASK_SIZES, stored, work_root
from panelforge.sources.extracts import ingest_extracts
from panelforge.sources.layers import read_layer, write_layer
from panelforge.streaming import silver as stream_silver, updates as stream_updates
from panelforge.streaming.updates import update_schema

LOG = logging.getLogger("panelforge")


def prepare_session(spark: SparkSession) -> None:
    """Settings the credit plans are shaped for (co-partitioned context joins, tasks of bounded size)."""
    for name in ("spark.sql.requireAllClusterKeysForCoPartition", LARGEST_METHOD, *TASK_SIZES):
        spark.conf.set(name, RECOMMENDED_CONF[name])


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return ingest_extracts(spark, os.path.join(data_dir, "credit_test.parquet"),
                           os.path.join(data_dir, "credit_train.parquet"))


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(update_schema()).parquet(os.path.join(data_dir, "credit_updates.parquet"))


def _bronze(spark, data_dir, profile="as_coded") -> DataFrame:
    return _clean_panel(raw_rows(spark, data_dir), profile)


def _cleaned(spark: SparkSession, data_dir: str, *stages: str) -> DataFrame:
    """The cleaned columns of some stages only; the others are neither parsed into tables nor filled."""
    return stage_columns(raw_rows(spark, data_dir), ["plain", *stages])


# Ingest and cleaning stages -------------------------------------------------

def ingest_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_rows(spark, data_dir)


def _stage(name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return stage_columns(raw_rows(spark, data_dir), [name])
    job.__name__ = name
    return job


parse_plain_fields = _stage("plain")
impute_stable_text = _stage("text")
impute_stable_numbers = _stage("numbers")
fill_varying_fields = _stage("varying")
interpolate_credit_history = _stage("credit")
repair_late_payments = _stage("late")
repair_card_counts = _stage("cards")
repair_ages = _stage("ages")
median_fill_balances = _stage("balances")
behaviour_mode_fill = _stage("behaviour")
loan_consistency_rules = _stage("loans")


def clean_panel(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bronze as coded, written (replacing) to a bronze folder and read back."""
    root = root or work_root(spark, "clean_panel")
    path = os.path.join(root, "bronze")
    rows = layers.write_bronze(_bronze(spark, data_dir), path)
    LOG.info("bronze written to %s: %d rows", path, rows)
    return read_layer(spark, path, BRONZE_DDL)


def clean_panel_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir, "as_documented")


def chronological_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.chronological_panel(raw_rows(spark, data_dir))


# Layers ---------------------------------------------------------------------

def _refreshed(spark, data_dir, name, root=None) -> str:
    root = root or work_root(spark, name)
    raw = raw_rows(spark, data_dir)
    layers.full_refresh(spark, raw, root).collect()
    return root


def personal_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _refreshed(spark, data_dir, "personal_table", root)
    return read_layer(spark, os.path.join(root, "silver", layers.PERSONAL_TABLE), layers.PERSONAL_DDL)


def banking_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _refreshed(spark, data_dir, "banking_table", root)
    return read_layer(spark, os.path.join(root, "silver", layers.BANKING_TABLE), layers.BANKING_DDL)


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or work_root(spark, "full_refresh")
    return layers.full_refresh(spark, raw_rows(spark, data_dir), root)


def publish_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or work_root(spark, "publish_silver")
    return layers.publish_silver(spark, stored(_bronze(spark, data_dir), "bronze"), root)


def rebuild_silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _refreshed(spark, data_dir, "rebuild_silver")
    return layers.rebuild_silver_from_bronze(spark, root)


def layer_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(work_root(spark, "csv_roundtrip"), "dados_bancarios_csv")
    return layers.csv_roundtrip(spark, layers.banking_table(_bronze(spark, data_dir)), path, layers.BANKING_DDL)


def dimension_fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.personal_banking_join(stored(_bronze(spark, data_dir), "bronze"))


def latest_banking_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.latest_banking_snapshot(_bronze(spark, data_dir))


def bronze_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every rule reads the cleaned rows.
    bronze = stored(_bronze(spark, data_dir), "bronze")
    personal = layers.personal_table(bronze)
    return invariant_violations(bronze, personal, layers.banking_table(bronze),
                                layers.personal_banking_join(bronze, personal))


# Dashboard and profiling ----------------------------------------------------

def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    # The id passes through the cleaning unchanged, so one raw column answers this.
    return reports.distinct_customers(raw_rows(spark, data_dir).select(F.col("customer_id").alias("Id_do_Cliente")))


def score_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_class_distribution(_cleaned(spark, data_dir, "text"))


def mean_income_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_income_by_score(_cleaned(spark, data_dir, "text", "numbers"))


def grain_safe_income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grain_safe_income_rollup(_cleaned(spark, data_dir, "text", "numbers"))


def score_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_dashboard(_cleaned(spark, data_dir, "text", "numbers").where("Id_do_Cliente is not null"))


def loan_kind_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loan_kind_portfolio(_cleaned(spark, data_dir, "text", "loans"))


def score_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_by_month(_cleaned(spark, data_dir, "text"))


def approx_income_quantiles_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_income_quantiles_by_score(_cleaned(spark, data_dir, "text", "numbers"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_customers(raw_rows(spark, data_dir))


def late_payment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_payment_histogram(raw_rows(spark, data_dir))


def band_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.band_maximum(raw_rows(spark, data_dir))


def band_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.band_persistence(raw_rows(spark, data_dir))


def outlier_cutoff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outlier_cutoff_profile(raw_rows(spark, data_dir))


def outlier_cutoff_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outlier_cutoff_search(raw_rows(spark, data_dir))


def inconsistent_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inconsistent_loan_rows(raw_rows(spark, data_dir))


# Audits ---------------------------------------------------------------------

def cross_customer_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.cross_customer_fills(raw_rows(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.raw_column_profile(raw_rows(spark, data_dir))


def profile_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.profile_differences(raw_rows(spark, data_dir))


def duplicate_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_customer_months(raw_rows(spark, data_dir))


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.panel_completeness(raw_rows(spark, data_dir))


def mode_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.mode_overwrite_audit(raw_rows(spark, data_dir))


def personal_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.personal_field_conflicts(raw_rows(spark, data_dir))


def score_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.score_label_changes(raw_rows(spark, data_dir))


def validate_raw_extracts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Counts per reason; rejected and accepted rows are written to tables of their own under ``root``."""
    root = root or work_root(spark, "validated")
    flagged = stored(audits.flag_raw_problems(raw_rows(spark, data_dir)), "flagged")
    for name, rows in zip(("raw_quarantine", "raw_accepted"), audits.quarantine(flagged)):
        write_layer(rows, os.path.join(root, name))
    return audits.validate_raw_extracts(flagged)


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that can't be placed in the panel, with all their reasons."""
    return audits.quarantine(audits.flag_raw_problems(raw_rows(spark, data_dir)))[0]


def score_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.score_transition_matrix(raw_rows(spark, data_dir))


def shared_ssn_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.shared_ssn_groups(raw_rows(spark, data_dir))


def relink_lost_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.relink_lost_customers(raw_rows(spark, data_dir))


def gapless_customer_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row for every customer and calendar month, for monthly series and models."""
    return gapless.gapless_customer_panel(raw_rows(spark, data_dir))


def score_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.score_model_features(raw_rows(spark, data_dir))


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.extract_drift(stored(_bronze(spark, data_dir), "bronze"))


def credit_score_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.credit_score_classifier(raw_rows(spark, data_dir))


def score_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_classifier_evaluation(raw_rows(spark, data_dir))


def group_transform(spark: SparkSession, data_dir: str, fn: Streamed | None = None) -> DataFrame:
    """``fn`` over each customer's balances in arrival order; by default their z-scores among the customer's own months."""
    def zscore(values: pd.Series) -> pd.Series:
        if values.count() < 2:
            return pd.Series([None] * len(values))
        spread = values.std(ddof=0)
        return (values - values.mean()) / spread if spread else values * 0.0

    balances = stage_columns(raw_rows(spark, data_dir), ["plain", "balances"]).select(
        "src", "line_no", "Id_do_Cliente", "Mes", "Saldo_Mensal")
    return _group_transform(balances, "Id_do_Cliente", "Saldo_Mensal", "balance_z", fn or whole(zscore))


# Corrections ----------------------------------------------------------------

def apply_raw_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the corrections; the result and the last applied update_id are stored."""
    root = root or work_root(spark, "applied_updates")
    return updates.apply_raw_updates_stored(raw_rows(spark, data_dir), update_rows(spark, data_dir), root)


def customer_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer-month, to reproduce past reports."""
    return history.customer_month_history(raw_rows(spark, data_dir), update_rows(spark, data_dir))


def daily_refresh_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh all tables under ``root``, once more with the corrections, and report what these changed."""
    root = root or work_root(spark, "daily_refresh")
    raw = raw_rows(spark, data_dir)
    layers.full_refresh(spark, raw, root)
    corrected = stored(updates.apply_raw_updates(raw, update_rows(spark, data_dir)).drop("update_id"), "corrected")
    return layers.refresh_changes(spark, corrected, root)


def silver_as_of(spark: SparkSession, data_dir: str, day: datetime.date = datetime.date(2026, 9, 30)) -> DataFrame:
    """Monthly facts with personal data as they were known at the end of a past day."""
    return history.silver_as_of(raw_rows(spark, data_dir), update_rows(spark, data_dir), day)


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard as it stood at the end of each month in which corrections were sent."""
    return history.dashboard_history(raw_rows(spark, data_dir), update_rows(spark, data_dir))


def out_of_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.out_of_order_updates(update_rows(spark, data_dir))


def personal_changes_after_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    changes = refresh.personal_changes_after_updates(raw_rows(spark, data_dir), update_rows(spark, data_dir))
    path = os.path.join(root or work_root(spark, "personal_changes"), "silver", "dados_pessoais_changes")
    write_layer(changes, path)
    return read_layer(spark, path)


def silver_bucketed_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the silver tables under ``root`` bucket by bucket; a new folder is filled first."""
    root = root or work_root(spark, "bucketed_refresh")
    return refresh.bucketed_banking(raw_rows(spark, data_dir), update_rows(spark, data_dir), root)


def incremental_customer_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The banking table under ``root`` after recomputing the customers named in new corrections."""
    return silver_bucketed_refresh(spark, data_dir, root).drop("bucket", "rewritten")


def stream_latest_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or work_root(spark, "stream_latest_updates")
    stream = stream_updates.read_update_stream(spark, os.path.join(data_dir, "credit_updates*.parquet"))
    out = os.path.join(root, "latest_updates")
    stream_updates.run_complete(stream_updates.latest_updates(stream), out, os.path.join(root, "_checkpoint"))
    return spark.read.parquet(out)


def stream_update_volume(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or work_root(spark, "stream_update_volume")
    stream = stream_updates.read_update_stream(spark, os.path.join(data_dir, "credit_updates*.parquet"))
    out = os.path.join(root, "daily_keys")
    stream_updates.run_complete(stream_updates.daily_keys(stream), out, os.path.join(root, "_checkpoint"))
    return stream_updates.volume_by_day(spark.read.parquet(out))


def stream_silver_refresh(spark: SparkSession, data_dir: str, root: str | None = None, feed: str | None = None) -> DataFrame:
    """Keep both silver tables under ``root`` current with the files of ``feed``, one file a batch, and join them."""
    root = root or work_root(spark, "stream_silver_refresh")
    stream = stream_updates.read_update_stream(spark, feed or os.path.join(data_dir, "credit_updates*.parquet"), 1)
    stream_silver.refresh_from_stream(raw_rows(spark, data_dir), stream, root)
    return refresh.joined_silver(spark, root)
