"""Stay queries over a data directory holding the delivered tables.

Each function takes a SparkSession and the directory, reads the tables it
needs and returns the analysis as a DataFrame; nothing is collected. The
shared first steps are :func:`ingested` (accepted, typed lines of every
delivery) and :func:`current` (the newest delivery per hotel and stay day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayframe.operators import current as cur
from stayframe.operators import forecast_model, history
from stayframe.operators import reports, stay_metrics
from stayframe.sources import budget_input, deliveries, extracts
from stayframe.sources.tables import read_table


def ingest(spark: SparkSession, data_dir: str) -> extracts.IngestResult:
    return extracts.ingest_extracts(
        read_table(spark, data_dir, "extract_files"), read_table(spark, data_dir, "extract_rows")
    )


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, parseable lines of every delivery, with the delivery's received_at."""
    return ingest(spark, data_dir).stays


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.current_stays(ingested(spark, data_dir))


def hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotels")


def stay_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).select(*extracts.STAY_COLUMNS)


def stay_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir)


def stays_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    return cur.stays_as_of(ingested(spark, data_dir), as_of)


def stay_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.stay_conform(read_table(spark, data_dir, "extract_rows"))


def budget_input_load(spark: SparkSession, data_dir: str, separate_name: str = "2025_02_12_PU.xlsx") -> DataFrame:
    """Lines of all accepted deliveries, those of one named extract marked as a part of their own."""
    return budget_input.load_budget_input(
        read_table(spark, data_dir, "extract_files"), read_table(spark, data_dir, "extract_rows"), separate_name
    ).lines


def stay_parse_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.day_lookup(read_table(spark, data_dir, "extract_rows"))


def landing_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.landing_validate(read_table(spark, data_dir, "extract_files"))


def stay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.stay_totals(current(spark, data_dir))


def stay_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.stay_daily_averages(current(spark, data_dir))


def stay_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.stay_avg_price(current(spark, data_dir))


def stay_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.stay_occupancy(current(spark, data_dir), hotels(spark, data_dir))


def compare_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.compare_years(current(spark, data_dir), hotels(spark, data_dir), 2024, 2025)


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.revenue_daily(current(spark, data_dir))


def revenue_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.revenue_weekly(current(spark, data_dir))


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.revenue_monthly(current(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.weekday_profile(current(spark, data_dir))


def revenue_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.revenue_by_type(current(spark, data_dir))


def trailing_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.trailing_daily_mean(current(spark, data_dir), 30)


def forecast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.forecast_daily(current(spark, data_dir), 30, 30)


def segment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.segment_mix_monthly(current(spark, data_dir))


def adr_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_metrics.adr_percentiles(current(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_summary(current(spark, data_dir))


def monthly_yoy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_yoy_report(current(spark, data_dir), 2024, 2025)


def monthly_ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_ratio_report(current(spark, data_dir), hotels(spark, data_dir), (2023, 2024, 2025))


def daily_revenue_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_model.forecast(current(spark, data_dir), 30)


def stay_to_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.to_date_report(current(spark, data_dir), hotels(spark, data_dir))


def stay_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.version_history(ingested(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.forecast_backtest(ingested(spark, data_dir))
