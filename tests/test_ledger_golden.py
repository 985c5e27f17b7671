"""A twelve-month ledger with expected analyses worked out from the formulas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stayframe.operators import insights
from stayframe.operators import ledger_analysis as la
from stayframe.sources.ledger import header_mapping, ingest_ledgers

HEADERS = ["date", "revenue", "cost", "revenue_category", "cost_category"]
MONTHS = [
    ("2024-01-31", 80000, 60000, "Rooms", "Staff"),
    ("2024-02-29", 84000, 62000, "Rooms", "Energy"),
    ("2024-03-31", 90000, 64000, "Rooms", "Staff"),
    ("2024-04-30", 100000, 70000, "Events", "Marketing"),
    ("2024-05-31", 110000, 72000, "Rooms", "Staff"),
    ("2024-06-30", 130000, 80000, "Rooms", "Energy"),
    ("2024-07-31", 160000, 92000, "Rooms", "Staff"),
    ("2024-08-31", 160000, 94000, "Events", "Marketing"),
    ("2024-09-30", 120000, 78000, "Rooms", "Staff"),
    ("2024-10-31", 100000, 70000, "Rooms", "Energy"),
    ("2024-11-30", 90000, 66000, "Rooms", "Staff"),
    ("2024-12-31", 110000, 74000, "Events", "Marketing"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    uploads = spark.createDataFrame(
        [(1, 7, HEADERS, dt.datetime(2025, 1, 2))], "upload_id bigint, hotel_id bigint, headers array<string>, uploaded_at timestamp"
    )
    cells = [
        (1, i + 1, c + 1, str(v)) for i, row in enumerate(MONTHS) for c, v in enumerate(row)
    ]
    rows = ingest_ledgers(uploads, spark.createDataFrame(cells, "upload_id bigint, row_no int, col_no int, cell string"))
    return rows.rows.cache(), header_mapping(uploads)


def test_kpis(ledger):
    k = la.ledger_kpis(ledger[0]).first()
    assert k.n_rows == 12
    assert k.avg_revenue == pytest.approx(111166.6667, abs=1e-3)
    assert k.avg_cost == pytest.approx(73500.0)
    assert k.avg_ebitda == pytest.approx(37666.6667, abs=1e-3)
    assert k.avg_profit_margin == pytest.approx(0.326025, abs=1e-6)


def test_growth_and_trend(ledger):
    g = la.ledger_growth(ledger[0]).first()
    assert (g.revenue_growth_pct, g.cost_growth_pct, g.ebitda_growth_pct) == pytest.approx((37.5, 23.3333, 80.0), abs=1e-4)
    assert la.ledger_trend(ledger[0]).first().trend_pct == pytest.approx(4.0971, abs=1e-4)


def test_category_shares(ledger):
    rev = {r.category: (r.revenue_total, r.share_pct) for r in la.revenue_by_category(ledger[0]).collect()}
    assert rev["Rooms"] == pytest.approx((964000.0, 72.2639), abs=1e-4)
    assert rev["Events"] == pytest.approx((370000.0, 27.7361), abs=1e-4)
    cost = {r.category: r.share_pct for r in la.cost_by_category(ledger[0]).collect()}
    assert cost == pytest.approx({"Staff": 48.9796, "Marketing": 26.9841, "Energy": 24.0363}, abs=1e-4)


def test_plan_rows(ledger):
    plan = {r.date: r for r in la.budget_plan(ledger[0], 13, 0.05).collect()}
    expected = {
        dt.date(2025, 1, 31): (80000.00, 63000.00, 17000.00, 0.2125),
        dt.date(2025, 2, 28): (85346.30, 64961.97, 20384.33, 0.2388),
        dt.date(2025, 7, 31): (128086.88, 80309.56, 47777.33, 0.3730),
        dt.date(2026, 1, 31): (84000.00, 65520.00, 18480.00, 0.2200),
    }
    for day, values in expected.items():
        r = plan[day]
        assert (r.revenue, r.cost, r.ebitda, r.profit_margin) == pytest.approx(values, abs=1e-9)


def test_findings(ledger):
    report = insights.insight_report(*ledger).first()
    assert report.insights == ["trend_positive", "margin_above", "seasonality", "top_cost", "top_revenue"]
    assert report.recommendations == [
        "dynamic_pricing", "winter_packages", "staffing_review", "diversify_revenue",
        "crm", "booking_channels", "sustainability",
    ]
    peaks = la.peak_low_month(ledger[0]).first()
    assert (peaks.peak_month, peaks.peak_name, peaks.low_month) == (7, "July", 1)
