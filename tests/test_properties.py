"""Properties every portfolio analysis should have, checked on the delivered tables."""

import pytest
from frames import diff, spark_rows
from pyspark.sql import functions as F
from stayframe.operators.current import current_stays
from stayframe.plans import ledger as lq
from stayframe.plans import portfolio as pq
from stayframe.plans import stays as sq
from stayframe.sources.extracts import ingest_extracts
from stayframe.sources.tables import read_table


def _stays(spark, data_dir, files_filter=None, rows_filter=None, repartition=None):
    files = read_table(spark, data_dir, "extract_files")
    rows = read_table(spark, data_dir, "extract_rows")
    if files_filter is not None:
        files, rows = files.where(files_filter), rows.where(rows_filter)
    if repartition:
        rows = rows.repartition(repartition)
    return current_stays(ingest_extracts(files, rows).stays)


def test_total_row_sums_the_months(spark, data_root):
    report = sq.monthly_yoy_report(spark, f"{data_root}/sf0.01")
    months = report.where(F.col("month").isNotNull()).groupBy("hotel_id").agg(
        *[F.sum(c).alias(c) for c in ("n_rooms_2024", "n_rooms_2025", "ca_room_2024", "ca_room_2025")]
    )
    totals = report.where(F.col("month_name") == "Total").select(
        "hotel_id", "n_rooms_2024", "n_rooms_2025", "ca_room_2024", "ca_room_2025"
    )
    assert diff(spark_rows(totals), spark_rows(months.select(*totals.columns))) is None


QUERIES = [
    sq.stay_current, sq.compare_years, sq.monthly_yoy_report, sq.monthly_ratio_report, sq.trailing_daily_mean,
    sq.adr_percentiles, pq.revpar_top_hotels, pq.snapshot_changes, pq.pickup_pace, pq.budget_annual_report,
    pq.redelivery_detection, pq.extract_quality_report, pq.booking_pace_to_actual, lq.ledger_insight_report,
    lq.ledger_plan_export, lq.ledger_current_months,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plans_stay_in_the_jvm(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
