"""Every query with a SQL statement of its result is compared with DuckDB on the same tables."""

import pytest
from frames import diff, duckdb_views, spark_rows, sql_rows

from stayframe.plans import history_sql as hsql
from stayframe.plans import ledger as lq
from stayframe.plans import ledger_sql as lsql
from stayframe.plans import portfolio as pq
from stayframe.plans import portfolio_sql as psql
from stayframe.plans import revenue_checks_sql as csql
from stayframe.plans import stays as sq
from stayframe.plans import stays_sql as ssql

CASES = [
    (sq.landing_validate, ssql.LANDING_VALIDATE),
    (sq.stay_parse_day, ssql.STAY_PARSE_DAY),
    (sq.stay_conform, ssql.STAY_CONFORM),
    (sq.stay_extract_ingest, ssql.STAY_EXTRACT_INGEST),
    (sq.budget_input_load, ssql.BUDGET_INPUT_LOAD),
    (sq.stay_current, ssql.STAY_CURRENT),
    (sq.stays_as_of, ssql.STAYS_AS_OF),
    (sq.stay_totals, ssql.STAY_TOTALS),
    (sq.stay_daily_averages, ssql.STAY_DAILY_AVERAGES),
    (sq.stay_avg_price, ssql.STAY_AVG_PRICE),
    (sq.stay_occupancy, ssql.STAY_OCCUPANCY),
    (sq.compare_years, ssql.COMPARE_YEARS),
    (sq.revenue_daily, ssql.REVENUE_DAILY),
    (sq.revenue_weekly, ssql.REVENUE_WEEKLY),
    (sq.revenue_monthly, ssql.REVENUE_MONTHLY),
    (sq.weekday_profile, ssql.WEEKDAY_PROFILE),
    (sq.revenue_by_type, ssql.REVENUE_BY_TYPE),
    (sq.trailing_daily_mean, ssql.TRAILING_DAILY_MEAN),
    (sq.forecast_daily, ssql.FORECAST_DAILY),
    (sq.segment_mix_monthly, ssql.SEGMENT_MIX_MONTHLY),
    (sq.monthly_summary, ssql.MONTHLY_SUMMARY),
    (sq.monthly_yoy_report, ssql.MONTHLY_YOY_REPORT),
    (sq.monthly_ratio_report, ssql.MONTHLY_RATIO_REPORT),
    (sq.stay_to_date_report, hsql.STAY_TO_DATE_REPORT),
    (sq.stay_version_history, hsql.STAY_VERSION_HISTORY),
    (sq.forecast_backtest, hsql.FORECAST_BACKTEST),
    (pq.revpar_monthly, psql.REVPAR_MONTHLY),
    (pq.revpar_top_hotels, psql.REVPAR_TOP_HOTELS),
    (pq.hotel_yoy_ranking, psql.HOTEL_YOY_RANKING),
    (pq.portfolio_monthly_rollup, psql.PORTFOLIO_MONTHLY_ROLLUP),
    (pq.budget_history_mean, psql.BUDGET_HISTORY_MEAN),
    (pq.budget_prior_year, psql.BUDGET_PRIOR_YEAR),
    (pq.budget_store_latest, psql.BUDGET_STORE_LATEST),
    (pq.budget_annual_report, psql.BUDGET_ANNUAL_REPORT),
    (pq.budget_totals, psql.BUDGET_TOTALS),
    (pq.budget_display, psql.BUDGET_DISPLAY),
    (pq.budget_vs_actual, psql.BUDGET_VS_ACTUAL),
    (pq.forecast_scenario_report, psql.FORECAST_SCENARIO_REPORT),
    (pq.hotel_report_workbooks, psql.HOTEL_REPORT_WORKBOOKS),
    (pq.revenue_change_bridge, csql.REVENUE_CHANGE_BRIDGE),
    (pq.ledger_stay_reconciliation, csql.LEDGER_STAY_RECONCILIATION),
    (pq.snapshot_changes, psql.SNAPSHOT_CHANGES),
    (pq.pickup_pace, psql.PICKUP_PACE),
    (pq.booking_pace_to_actual, psql.BOOKING_PACE_TO_ACTUAL),
    (pq.extract_overlap_audit, psql.EXTRACT_OVERLAP_AUDIT),
    (pq.redelivery_detection, psql.REDELIVERY_DETECTION),
    (pq.extract_quality_report, psql.EXTRACT_QUALITY_REPORT),
    (lq.ledger_header_mapping, lsql.LEDGER_HEADER_MAPPING),
    (lq.ledger_ingest, lsql.LEDGER_INGEST),
    (lq.ledger_kpis, lsql.LEDGER_KPIS),
    (lq.ledger_growth, lsql.LEDGER_GROWTH),
    (lq.ledger_trend, lsql.LEDGER_TREND),
    (lq.ledger_series, lsql.LEDGER_SERIES),
    (lq.revenue_by_category, lsql.REVENUE_BY_CATEGORY),
    (lq.cost_by_category, lsql.COST_BY_CATEGORY),
    (lq.top_cost_category, lsql.TOP_COST_CATEGORY),
    (lq.top_revenue_category, lsql.TOP_REVENUE_CATEGORY),
    (lq.seasonal_profile, lsql.SEASONAL_PROFILE),
    (lq.peak_low_month, lsql.PEAK_LOW_MONTH),
    (lq.plan_baseline, lsql.PLAN_BASELINE),
    (lq.ledger_plan_export, lsql.LEDGER_PLAN_EXPORT),
    (lq.ledger_fill_dates, lsql.LEDGER_FILL_DATES),
    (lq.ledger_insight_report, lsql.LEDGER_INSIGHT_REPORT),
    (lq.ledger_upload_duplicates, lsql.LEDGER_UPLOAD_DUPLICATES),
    (lq.ledger_current_months, lsql.LEDGER_CURRENT_MONTHS),
    (lq.ledger_portfolio_summary, lsql.LEDGER_PORTFOLIO_SUMMARY),
    (lq.ledger_cost_benchmark, lsql.LEDGER_COST_BENCHMARK),
]


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, table_set, query, sql):
    data_dir = f"{data_root}/{table_set}"
    con = duckdb_views(data_dir)
    problem = diff(spark_rows(query(spark, data_dir)), sql_rows(con, sql))
    assert problem is None, problem
