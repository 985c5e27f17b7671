"""Bridge, reconciliation and reforecast on small hand-worked cases, and the reforecast's error on delivered data."""

import datetime as dt
from decimal import Decimal

import pytest
from frames import diff, duckdb_views, spark_rows, sql_rows

from stayframe.operators.reforecast import budget_reforecast
from stayframe.operators.revenue_checks import ledger_stay_reconciliation, revenue_change_bridge
from stayframe.plans import portfolio as pq
from stayframe.plans import revenue_checks_sql as csql

STAYS = "hotel_id bigint, day date, sous_type string, n_rooms bigint, ca_room decimal(18,2), snapshot_date date, received_at timestamp, file_id bigint"


def _stays(spark, rows, snapshot=dt.date(2025, 3, 31)):
    now = dt.datetime(2025, 4, 1)
    made = [(h, day, s, n, None if v is None else Decimal(v), *(rest or (snapshot, now, 1))) for h, day, s, n, v, *rest in rows]
    return spark.createDataFrame(made, STAYS)


def test_bridge_by_hand(spark):
    d = dt.date
    rows = [
        # January: 10 rooms at 100 and 10 at 50 become 12 at 110, 4 at 50 and 2 at 90 of a new segment.
        (1, d(2024, 1, 5), "OTA", 10, 1000), (1, d(2024, 1, 6), None, 10, 500),
        (1, d(2025, 1, 5), "OTA", 12, 1320), (1, d(2025, 1, 6), None, 4, 200), (1, d(2025, 1, 7), "TOUR", 2, 180),
        # February: nothing sold in 2024. March: no stays in 2024. April: not over yet.
        (1, d(2024, 2, 1), "OTA", 0, 0), (1, d(2025, 2, 1), "OTA", 1, 70), (1, d(2025, 3, 1), "OTA", 1, 70),
        (1, d(2024, 4, 1), "OTA", 1, 70), (1, d(2025, 4, 1), "OTA", 1, 70),
    ]
    stays = _stays(spark, rows).selectExpr("*", "year(day) AS year", "month(day) AS month")
    found = {r.month: tuple(r)[2:] for r in revenue_change_bridge(stays).collect()}
    # Mean price 75: 2 rooms fewer; 12 * (100 - 75) + 4 * (50 - 75); 12 * 10 + 2 * (90 - 75).
    assert found == {1: (Decimal(1500), Decimal(1700), -150.0, 200.0, 150.0), 2: (Decimal(0), Decimal(70), None, None, None)}


def test_effects_add_up(spark, data_root):
    rows = pq.revenue_change_bridge(spark, f"{data_root}/sf0.01").where("volume_effect IS NOT NULL").collect()
    assert len(rows) > 50
    for r in rows:
        assert r.volume_effect + r.mix_effect + r.price_effect == pytest.approx(float(r.revenue_2025 - r.revenue_2024), abs=0.02)


def test_reconciliation_by_hand(spark):
    d = dt.date
    stays = _stays(spark, [(1, d(2025, 2, 3), "OTA", 1, 1), (1, d(2025, 4, 3), "OTA", 1, 1), (2, d(2025, 1, 1), "OTA", 1, 1)]).selectExpr(
        "*", "CAST(if(hotel_id = 2, 0, 200) AS DECIMAL(18,2)) AS ca_total"
    )
    ledger = spark.createDataFrame(
        [(1, d(2025, 2, 1), 250.0), (1, d(2025, 1, 1), 9.0), (2, d(2025, 1, 1), 5.0), (3, d(2025, 1, 1), None)], "hotel_id bigint, month_start date, revenue double"
    )
    found = {(r.hotel_id, r.month_start.month): tuple(r)[2:] for r in ledger_stay_reconciliation(ledger, stays).collect()}
    assert found == {
        (1, 1): ("ledger", True, 9.0, None, None, None),
        (1, 2): ("both", True, 250.0, Decimal(200), 50.0, 25.0),
        (1, 4): ("extracts", False, None, Decimal(200), None, None),
        (2, 1): ("both", True, 5.0, Decimal(0), 5.0, None),
        (3, 1): ("ledger", False, None, None, None, None),
    }


def test_pickup_by_hand(spark):
    """Each month brings 30 rooms at 10; a month ahead a third of them was booked every time."""
    d, rows = dt.date, []
    for i in range(1, 8):
        snapshot, later = d(2025, i, 28), d(2025, i + 1, 15)
        when = (snapshot, dt.datetime(2025, i, 28), i)
        rows += [(1, d(2025, i, 15), "OTA", 30, 300, *when), (1, later, "OTA", 10, 100, *when)]
    budgets = spark.createDataFrame([(1, 2025, 8, 500.0), (1, 2024, 9, 1.0)], "hotel_id bigint, year int, month int, budget_revenue double")
    found = {r.month: r for r in budget_reforecast(_stays(spark, rows), budgets).collect()}
    assert sorted(found) == [7, 8, 9, 10, 11, 12]
    assert (found[7].actual_rooms, found[7].otb_rooms, found[8].actual_rooms, found[8].otb_rooms, found[9].otb_rooms) == (30, 0, 0, 10, 0)
    assert found[8].forecast_rooms == pytest.approx(30, rel=0.1) and found[8].forecast_revenue == pytest.approx(300, rel=0.1)
    assert found[9].forecast_rooms == pytest.approx(30, rel=0.1)
    assert found[8].budget_revenue == 500.0 and found[9].budget_revenue is None
    assert all(None not in tuple(r)[:-1] for r in found.values())


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_reforecast_of_delivered_data(spark, data_root, table_set):
    data_dir = f"{data_root}/{table_set}"
    forecast = pq.budget_reforecast(spark, data_dir).cache()
    known = ["hotel_id", "month", "snapshot_date", "actual_rooms", "actual_revenue", "otb_rooms", "otb_revenue", "budget_revenue"]
    problem = diff(spark_rows(forecast.select(known)), sql_rows(duckdb_views(data_dir), csql.REFORECAST_KNOWN))
    assert problem is None, problem
    assert forecast.where("pickup_rooms IS NULL OR pickup_revenue IS NULL OR abs(forecast_rooms - actual_rooms - otb_rooms - pickup_rooms) > 1e-6").count() == 0


def test_forecast_beats_bookings_alone(spark, data_root):
    errors = {r.lead: r for r in pq.budget_reforecast_errors(spark, f"{data_root}/sf0.1").where("n_forecasts >= 20").collect()}
    assert len(errors) >= 6
    for r in errors.values():
        assert r.revenue_error < r.revenue_error_of_bookings and r.rooms_error < r.rooms_error_of_bookings
    assert all(errors[lead].revenue_error < 0.5 * errors[lead].revenue_error_of_bookings for lead in (2, 3, 4, 5))
