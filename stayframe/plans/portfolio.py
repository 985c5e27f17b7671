"""Portfolio, budget and extract-comparison queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayframe.operators import budget, market, portfolio, reforecast, reports, revenue_checks, snapshots
from stayframe.operators.current import newest_lines
from stayframe.plans.ledger import ledger_current_months
from stayframe.plans.stays import current, hotels, ingested, monthly_ratio_report, monthly_yoy_report
from stayframe.sources import report_workbooks
from stayframe.sources.extracts import ingest_extracts
from stayframe.sources.tables import new_folder, read_table


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_summary(current(spark, data_dir))


def revpar_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.revpar_monthly(current(spark, data_dir), hotels(spark, data_dir))


def revpar_top_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.revpar_top_hotels(revpar_monthly(spark, data_dir), 10)


def hotel_yoy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.hotel_yoy_ranking(current(spark, data_dir), 2024, 2025)


def portfolio_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_monthly_rollup(revpar_monthly(spark, data_dir), hotels(spark, data_dir))


def hotel_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's closed months relative to the other hotels of its country."""
    return market.hotel_market_index(revpar_monthly(spark, data_dir), hotels(spark, data_dir), ingested(spark, data_dir))


def rate_shopping_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's price per room against the rates that its competitors offered."""
    return market.rate_shopping_gap(current(spark, data_dir), read_table(spark, data_dir, "competitor_rates"))


def budget_history_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.history_mean(_monthly(spark, data_dir))


def budget_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.budget_prior_year(hotels(spark, data_dir), _monthly(spark, data_dir), 2026)


def budget_store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.latest_budgets(read_table(spark, data_dir, "stored_budgets")).lines


def budget_annual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.budget_annual_report(
        hotels(spark, data_dir), read_table(spark, data_dir, "stored_budgets"), _monthly(spark, data_dir), 2026, 0.05
    )


def budget_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.budget_totals(budget_annual_report(spark, data_dir))


def budget_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.budget_display(budget_annual_report(spark, data_dir))


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = budget.latest_budgets(read_table(spark, data_dir, "stored_budgets")).lines
    return budget.budget_vs_actual(latest, _monthly(spark, data_dir), 2025)


def forecast_scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget.forecast_scenario(_monthly(spark, data_dir), 3, 0.05, 0.05)


def budget_reforecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months left of 2025: nights sold, bookings and expected pick-up, beside the stored budget."""
    return reforecast.budget_reforecast(ingested(spark, data_dir), budget_store_latest(spark, data_dir), 2025)


def budget_reforecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reforecast's error on each hotel's last three final months, beside that of bookings alone."""
    return reforecast.reforecast_errors(ingested(spark, data_dir), 3)


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_checks.revenue_change_bridge(current(spark, data_dir), 2024, 2025)


def ledger_stay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = ingest_extracts(read_table(spark, data_dir, "extract_files"), read_table(spark, data_dir, "extract_rows"), ("ca_total",)).stays
    return revenue_checks.ledger_stay_reconciliation(ledger_current_months(spark, data_dir), newest_lines(lines))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_changes(ingested(spark, data_dir))


def pickup_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.pickup_pace(ingested(spark, data_dir))


def extract_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.extract_overlap_audit(ingested(spark, data_dir))


def redelivery_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.redelivery_detection(
        read_table(spark, data_dir, "extract_files"), read_table(spark, data_dir, "extract_rows")
    )


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.extract_quality_report(
        read_table(spark, data_dir, "extract_files"), read_table(spark, data_dir, "extract_rows")
    )


def booking_pace_to_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.booking_pace_to_actual(ingested(spark, data_dir))


def hotel_report_workbooks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each hotel's monthly report, ratios and budget as a workbook, and give the cells that the workbooks hold.

    They go to ``folder``, by default a new one in the session's shared checkpoint folder.
    """
    folder = folder or new_folder(spark, "reports")
    reports = {
        "Monthly": monthly_yoy_report(spark, data_dir),
        "Ratios": monthly_ratio_report(spark, data_dir),
        "Budget": budget_annual_report(spark, data_dir),
    }
    report_workbooks.write_workbooks(reports, folder)
    return report_workbooks.read_workbooks(spark, folder)
