"""Reference SQL by query name (DuckDB dialect), for the test suite.

Every statement reads views named after the tables (``credit_train``,
``credit_test``, ``credit_updates``) and states what the job of the same
name returns.
"""

from __future__ import annotations

from panelforge.plans import audits_sql as A
from panelforge.plans import layers_sql as L
from panelforge.plans import reports_sql as R
from panelforge.plans import updates_sql as U
from panelforge.plans import features_sql as M
from panelforge.plans import identity_sql as I
from panelforge.plans.credit_sql import CLEAN_PANEL_DOCUMENTED_SQL, CLEAN_PANEL_SQL, RAW_SQL, STAGE_SQL
from panelforge.plans.gapless_sql import GAPLESS_CUSTOMER_PANEL_SQL

REFERENCE_SQL = {
    "ingest_raw_extracts": RAW_SQL,
    "parse_plain_fields": STAGE_SQL["plain"],
    "impute_stable_text": STAGE_SQL["text"],
    "impute_stable_numbers": STAGE_SQL["numbers"],
    "fill_varying_fields": STAGE_SQL["varying"],
    "interpolate_credit_history": STAGE_SQL["credit"],
    "repair_late_payments": STAGE_SQL["late"],
    "repair_card_counts": STAGE_SQL["cards"],
    "repair_ages": STAGE_SQL["ages"],
    "median_fill_balances": STAGE_SQL["balances"],
    "behaviour_mode_fill": STAGE_SQL["behaviour"],
    "loan_consistency_rules": STAGE_SQL["loans"],
    "clean_panel": CLEAN_PANEL_SQL,
    "clean_panel_documented": CLEAN_PANEL_DOCUMENTED_SQL,
    "chronological_panel": L.CHRONOLOGICAL_PANEL_SQL,
    "personal_table": L.PERSONAL_TABLE_SQL,
    "banking_table": L.BANKING_TABLE_SQL,
    "full_refresh": L.FULL_REFRESH_SQL,
    "publish_silver": L.PUBLISH_SILVER_SQL,
    "rebuild_silver_from_bronze": L.REBUILD_SILVER_FROM_BRONZE_SQL,
    "bronze_invariant_check": L.BRONZE_INVARIANT_CHECK_SQL,
    "layer_csv_roundtrip": L.BANKING_TABLE_SQL,
    "dimension_fact_join": L.DIMENSION_FACT_JOIN_SQL,
    "latest_banking_snapshot": L.LATEST_BANKING_SNAPSHOT_SQL,
    "distinct_customers": R.DISTINCT_CUSTOMERS_SQL,
    "score_class_distribution": R.SCORE_CLASS_DISTRIBUTION_SQL,
    "mean_income_by_score": R.MEAN_INCOME_BY_SCORE_SQL,
    "grain_safe_income_rollup": R.GRAIN_SAFE_INCOME_ROLLUP_SQL,
    "score_dashboard": R.SCORE_DASHBOARD_SQL,
    "score_by_month": R.SCORE_BY_MONTH_SQL,
    "late_payment_histogram": R.LATE_PAYMENT_HISTOGRAM_SQL,
    "band_maximum": R.BAND_MAXIMUM_SQL,
    "band_persistence": R.BAND_PERSISTENCE_SQL,
    "outlier_cutoff_profile": R.OUTLIER_CUTOFF_PROFILE_SQL,
    "inconsistent_loan_rows": R.INCONSISTENT_LOAN_ROWS_SQL,
    "raw_column_profile": A.RAW_COLUMN_PROFILE_SQL,
    "duplicate_customer_months": A.DUPLICATE_CUSTOMER_MONTHS_SQL,
    "panel_completeness": A.PANEL_COMPLETENESS_SQL,
    "score_label_changes": A.SCORE_LABEL_CHANGES_SQL,
    "personal_field_conflicts": A.PERSONAL_FIELD_CONFLICTS_SQL,
    "validate_raw_extracts": A.VALIDATE_RAW_EXTRACTS_SQL,
    "mode_overwrite_audit": A.MODE_OVERWRITE_AUDIT_SQL,
    "cross_customer_fills": A.CROSS_CUSTOMER_FILLS_SQL,
    "profile_differences": A.PROFILE_DIFFERENCES_SQL,
    "apply_raw_updates": U.APPLY_RAW_UPDATES_SQL,
    "out_of_order_updates": U.OUT_OF_ORDER_UPDATES_SQL,
    "stream_latest_updates": U.STREAM_LATEST_UPDATES_SQL,
    "stream_update_volume": U.STREAM_UPDATE_VOLUME_SQL,
    "stream_ingest_extracts": RAW_SQL,
    "incremental_customer_refresh": U.INCREMENTAL_CUSTOMER_REFRESH_SQL,
    "personal_changes_after_updates": U.PERSONAL_CHANGES_AFTER_UPDATES_SQL,
    "daily_refresh_changes": U.DAILY_REFRESH_CHANGES_SQL,
    "silver_as_of": U.SILVER_AS_OF_SQL,
    "dashboard_history": U.DASHBOARD_HISTORY_SQL,
    "gapless_customer_panel": GAPLESS_CUSTOMER_PANEL_SQL,
    "stream_silver_refresh": U.STREAM_SILVER_REFRESH_SQL,
    "score_model_features": M.SCORE_MODEL_FEATURES_SQL,
    "extract_drift": M.EXTRACT_DRIFT_SQL,
    "relink_lost_customers": I.RELINK_LOST_CUSTOMERS_SQL,
    "outlier_cutoff_search": R.OUTLIER_CUTOFF_SEARCH_SQL,
}
