"""Names of the jobs that read a table folder and return one result.

Used by the command line (``python -m commispark``) to run a job by name.
Jobs that need extra inputs beyond the table folder (workbook folders,
report control tables, delivery lists) are called from Python instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commispark.plans import (clawback_jobs, clawback_review, closed_months, commission_jobs, management_reports, month_close, quality_jobs, report_jobs,
                              scorecard_jobs, table_jobs)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Clawbacks
    "clawbacks": clawback_jobs.clawbacks,
    "clawbacks_by_seller_month": clawback_jobs.clawbacks_by_seller_month,
    "clawbacks_by_band_month": clawback_jobs.clawbacks_by_band_month,
    "clawback_rule_match": clawback_jobs.clawback_rule_match,
    "tenure_bands": clawback_jobs.tenure_bands,
    "customer_contract_netting_levels": clawback_jobs.netting_level_counts,
    # Commission inputs
    "net_sales_movements": commission_jobs.net_sales_movements,
    "net_packages": commission_jobs.net_packages,
    "allocate_bundles": commission_jobs.allocate_bundles,
    "sum_addons": commission_jobs.sum_addons,
    "exclude_gross": commission_jobs.exclude_gross,
    "unit_commissions": commission_jobs.unit_commissions,
    "prepare_sales_facts": commission_jobs.prepare_sales_facts,
    "package_net_by_service_month": commission_jobs.package_net_by_service_month,
    "bundle_value_by_account": commission_jobs.bundle_value_by_account,
    "gross_exclusion_by_division": commission_jobs.gross_exclusion_by_division,
    "exclusion_rule_hits": commission_jobs.exclusion_rule_hits,
    "seller_commission_base": commission_jobs.seller_commission_base,
    "restate_closed_months": closed_months.restate_closed_months,
    "export_processed_sales": closed_months.export_processed_sales,
    "backfill_histories": closed_months.backfill_histories,
    "clawback_input_from_sales": clawback_review.clawback_input_from_sales,
    "clawback_provision": clawback_review.clawback_provision,
    "clawback_rule_effect": clawback_review.clawback_rule_effect,
    "sales_by_hierarchy": management_reports.sales_by_hierarchy,
    "customer_groups": management_reports.customer_groups,
    "check_panel_actuals": management_reports.check_panel_actuals,
    "scorecard_attainment": scorecard_jobs.scorecard_attainment,
    # Audits
    "check_missing_document": quality_jobs.check_missing_document,
    "check_missing_seller_zone": quality_jobs.check_missing_seller_zone,
    "check_seller_not_in_hierarchy": quality_jobs.check_seller_not_in_hierarchy,
    "check_voice_seller_data_plan": quality_jobs.check_voice_seller_data_plan,
    "check_terminated_seller": quality_jobs.check_terminated_seller,
    "audit_sales": quality_jobs.audit_sales,
    "check_terminated_still_active": quality_jobs.check_terminated_still_active,
    "check_org_mismatch": quality_jobs.check_org_mismatch,
    "check_missing_employee_code": quality_jobs.check_missing_employee_code,
    "check_position_mismatch": quality_jobs.check_position_mismatch,
    "audit_master_data": quality_jobs.audit_master_data,
    "scrub_company_names": quality_jobs.scrub_company_names,
    "export_audit_findings": quality_jobs.export_audit_findings,
    # Reports
    "parent_codes": report_jobs.parent_codes,
    "month_labels": report_jobs.month_labels,
    "owner_labels": report_jobs.owner_labels,
    "seller_month_gross": report_jobs.seller_month_gross,
    "top_sellers_by_month": report_jobs.top_sellers_by_month,
    "churn_by_seller_month": report_jobs.churn_by_seller_month,
    "late_rows_by_file": report_jobs.late_rows_by_file,
    "repeated_sales_rows": report_jobs.repeated_sales_rows,
    "addon_revenue_by_service_month": report_jobs.addon_revenue_by_service_month,
    "approx_customers_by_seller_month": report_jobs.approx_customers_by_seller_month,
    "approx_access_quantiles_by_plan": report_jobs.approx_access_quantiles_by_plan,
    "quarantine_bad_dates": table_jobs.quarantine_bad_dates,
    # History tables
    "load_sales_month": table_jobs.load_sales_month,
    "load_deactivations_month": table_jobs.load_deactivations_month,
    "load_packages_month": table_jobs.load_packages_month,
    "load_addons_month": table_jobs.load_addons_month,
    "sales_for_period": table_jobs.sales_for_period,
    "sales_since_period": table_jobs.sales_since_period,
    "append_late_sales": table_jobs.append_late_sales,
    "writeback_clawbacks": table_jobs.writeback_clawbacks,
    "writeback_sales_enrichment": table_jobs.writeback_sales_enrichment,
    "apply_termination_patch": table_jobs.apply_termination_patch,
    "snapshot_clawback_input": table_jobs.snapshot_clawback_input,
    "export_clawbacks_csv": table_jobs.export_clawbacks_csv,
    "month_close": month_close.month_close,
    "month_close_summary": month_close.month_close_summary,
    # Scorecards
    "legend_slots": scorecard_jobs.legend_slots,
    "panel_month_values": scorecard_jobs.panel_month_values,
    "panel_history": scorecard_jobs.panel_history,
    "panel_sections": scorecard_jobs.panel_sections,
    "scorecard_direct": scorecard_jobs.scorecard_direct,
    "scorecard_shared_metrics": scorecard_jobs.scorecard_shared_metrics,
    "scorecard_wide": scorecard_jobs.scorecard_wide,
    "scorecard_gaps": scorecard_jobs.scorecard_gaps,
    "export_scorecard_csv": scorecard_jobs.export_scorecard_csv,
    "headcount_kpi": scorecard_jobs.headcount_kpi,
    "kpi_label_classify": scorecard_jobs.kpi_label_classify,
    "combine_kpis": scorecard_jobs.combine_kpis,
}
