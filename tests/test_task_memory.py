"""Steps that see every extract line keep little of it in a task."""

import datetime as dt

from pyspark.sql import functions as F

from stayframe.operators import history
from stayframe.plans import portfolio as pq


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_quality_report_groups_by_numbers_only(spark, data_root):
    groupings = [line for line in _plan(pq.extract_quality_report(spark, f"{data_root}/sf0.001")).splitlines() if "Aggregate [" in line]
    assert len(groupings) == 2
    assert not any("source_file#" in line.split("Aggregate [")[1].split("]")[0] for line in groupings)


def test_overlap_audit_sums_lines_before_it_sorts_them(spark, data_root):
    for below in _plan(pq.extract_overlap_audit(spark, f"{data_root}/sf0.001")).split("Window [")[1:]:
        assert below.index("Aggregate [") < below.index("Join ")


def _rows_of_generators(plan):
    """How many rows each step that spreads rows gave in a finished run."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _rows_of_generators(plan.executedPlan())
    if "QueryStage" in plan.nodeName():
        return _rows_of_generators(plan.plan())
    own = [plan.metrics().apply("numOutputRows").value()] if plan.nodeName() == "Generate" else []
    below = plan.children()
    return own + [n for i in range(below.size()) for n in _rows_of_generators(below.apply(i))]


def test_backtest_does_not_spread_days_over_all_month_ends(spark):
    n_days = (dt.date(2025, 1, 1) - dt.date(2022, 1, 1)).days
    day = F.date_add(F.lit("2022-01-01").cast("date"), F.col("id").cast("int"))
    stays = spark.range(n_days).select(
        F.lit(1).cast("long").alias("hotel_id"), day.alias("day"), F.last_day(day).alias("snapshot_date"), F.last_day(day).cast("timestamp").alias("received_at"),
        F.date_format(day, "yyyyMM").cast("long").alias("file_id"), F.lit(1).cast("long").alias("n_rooms"), F.lit(1).cast("long").alias("n_customers"),
        F.lit(10).cast("decimal(18,2)").alias("ca_room"),
    )
    backtest = history.forecast_backtest(stays)
    daily = {r.horizon: (r.n_months, r.error_pct) for r in backtest.collect() if r.method == "daily"}
    assert daily == {1: (35, 0.0), 2: (34, 0.0), 3: (33, 0.0)}
    spread = _rows_of_generators(backtest._jdf.queryExecution().executedPlan())
    assert spread and max(spread) <= 3 * n_days
