"""Ledger queries over a data directory holding ledger_uploads and ledger_cells."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stayframe.operators import insights
from stayframe.operators import ledger_analysis as la
from stayframe.sources import ledger as src
from stayframe.sources.exports import csv_bytes, write_each
from stayframe.sources.tables import read_table


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_uploads")


def ingest(spark: SparkSession, data_dir: str) -> src.LedgerResult:
    return src.ingest_ledgers(_uploads(spark, data_dir), read_table(spark, data_dir, "ledger_cells"))


def ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, data_dir).rows


def ledger_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.header_mapping(_uploads(spark, data_dir))


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_rows(spark, data_dir)


def ledger_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.ledger_kpis(ledger_rows(spark, data_dir))


def ledger_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.ledger_growth(ledger_rows(spark, data_dir))


def ledger_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.ledger_trend(ledger_rows(spark, data_dir))


def ledger_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.ledger_series(ledger_rows(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.revenue_by_category(ledger_rows(spark, data_dir))


def cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.cost_by_category(ledger_rows(spark, data_dir))


def top_cost_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.top_cost_category(ledger_rows(spark, data_dir))


def top_revenue_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.top_revenue_category(ledger_rows(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.seasonal_profile(ledger_rows(spark, data_dir))


def peak_low_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.peak_low_month(ledger_rows(spark, data_dir))


def plan_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.plan_baseline(ledger_rows(spark, data_dir))


def ledger_plan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.budget_plan(ledger_rows(spark, data_dir), 12, 0.05)


def ledger_fill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.fill_dates(ledger_rows(spark, data_dir))


def ledger_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dated sheets, those without revenue or cost columns included, with placeholders for what they lack."""
    dated = src.ingest_ledgers(_uploads(spark, data_dir), read_table(spark, data_dir, "ledger_cells"), required=["date"])
    return la.fill_values(dated.rows)


def ledger_insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = _uploads(spark, data_dir)
    return insights.insight_report(ledger_rows(spark, data_dir), src.header_mapping(uploads))


def ledger_insight_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subject and percentage behind each finding of the insight report."""
    return insights.insight_figures(ledger_rows(spark, data_dir), src.header_mapping(_uploads(spark, data_dir)))


def ledger_upload_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.upload_duplicates(_uploads(spark, data_dir), read_table(spark, data_dir, "ledger_cells"))


def ledger_current_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.current_months(ledger_rows(spark, data_dir), _uploads(spark, data_dir))


def ledger_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.portfolio_summary(ledger_current_months(spark, data_dir))


def ledger_cost_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return la.cost_benchmark(ledger_rows(spark, data_dir), _uploads(spark, data_dir))


def export_plans(plan: DataFrame, out_dir: str, run_date: dt.date) -> int:
    """Write each upload's plan as ``upload_<id>/plan_yyyyMMdd.csv``, months in order; returns the number of files."""

    def to_file(months: pa.Table) -> tuple[str, bytes]:
        ordered = months.sort_by("date").to_pydict()
        content = csv_bytes([ordered, *zip(*ordered.values())])
        return f"upload_{ordered['upload_id'][0]}/plan_{run_date:%Y%m%d}.csv", content

    return write_each(plan, ["upload_id"], out_dir, to_file)
