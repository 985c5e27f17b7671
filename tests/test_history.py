"""Versions of stay days against views of past dates, and forecasts worked by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from frames import diff, spark_rows
from pyspark.sql import functions as F

from stayframe.functions.numbers import money_sum0, sum0
from stayframe.operators import history
from stayframe.operators.current import stays_as_of
from stayframe.plans.stays import ingested

LINES = (
    "file_id LONG, hotel_id LONG, snapshot_date DATE, received_at TIMESTAMP, day DATE, type STRING, sous_type STRING, "
    "n_rooms LONG, n_customers LONG, ca_room DECIMAL(18,2), pm DOUBLE"
)


def line(file_id, snapshot, day, rooms, revenue, segment="OTA", hotel=1):
    at = dt.datetime.combine(snapshot, dt.time(file_id % 24))
    return file_id, hotel, snapshot, at, day, "INDIV", segment, rooms, rooms, None if revenue is None else Decimal(revenue), None


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
@pytest.mark.parametrize("date", ["2023-12-31", "2024-09-15", "2025-06-30", "2030-01-01"])
def test_history_gives_back_every_past_state(spark, data_root, table_set, date):
    stays = ingested(spark, f"{data_root}/{table_set}")
    segment = ["hotel_id", "day", "type", "sous_type"]
    expected = stays_as_of(stays, date).groupBy(*segment).agg(
        sum0(F.col("n_rooms")).alias("rooms"), sum0(F.col("n_customers")).alias("customers"), money_sum0(F.col("ca_room")).alias("revenue")
    )
    found = history.known_on(history.version_history(stays), date).drop("valid_from", "valid_to")
    assert diff(spark_rows(found), spark_rows(expected)) is None


def test_a_segment_that_returns_starts_anew_and_equal_figures_run_on(spark):
    day = dt.date(2025, 3, 1)
    at = lambda d: dt.date(2025, 2, d)
    stays = spark.createDataFrame(
        [
            line(1, at(1), day, 2, 200), line(1, at(1), day, 1, 90, None),
            line(2, at(2), day, 1, 100), line(2, at(2), day, 1, 100), line(2, at(2), day, 1, 90, None),  # the same sums in two lines
            line(3, at(3), day, 2, 200),
            line(4, at(4), day, 9, 999, None), line(5, at(4), day, 1, 90, None),  # only the later of two deliveries counts
        ],
        LINES,
    )
    found = {(r.sous_type, r.valid_from.day, r.valid_to and r.valid_to.day, r.rooms) for r in history.version_history(stays).collect()}
    assert found == {("OTA", 1, 4, 2), (None, 1, 3, 1), (None, 4, None, 1)}


def test_stored_history_is_replaced_hotel_by_hotel(spark, scratch_dir):
    day = dt.date(2025, 3, 1)
    first = [line(1, dt.date(2025, 2, 1), day, 2, 200), line(2, dt.date(2025, 2, 1), day, 5, 500, hotel=2)]
    history.write_history(spark.createDataFrame(first, LINES), scratch_dir)
    history.write_history(spark.createDataFrame([first[0], line(3, dt.date(2025, 2, 9), day, 3, 300)], LINES), scratch_dir)
    stored = history.history_table(scratch_dir).read(spark)
    assert {(r.hotel_id, r.rooms, r.valid_to) for r in stored.collect()} == {(1, 2, dt.date(2025, 2, 9)), (1, 3, None), (2, 5, None)}


def test_backtest_knows_only_what_was_known(spark):
    january, february = dt.date(2025, 1, 10), dt.date(2025, 2, 10)
    stays = spark.createDataFrame(
        [
            line(1, dt.date(2025, 1, 31), january, 1, 100),
            line(1, dt.date(2025, 1, 31), february, 1, 999),  # a booking at the end of January, not known history
            line(2, dt.date(2025, 2, 28), january, 1, 50),  # corrected later, unknown in January
            line(2, dt.date(2025, 2, 28), february, 2, 1400),
        ],
        LINES,
    )
    (found,) = history.forecast_backtest(stays).where("method = 'daily'").collect()
    assert (found.horizon, found.n_months, found.forecast_revenue, found.actual_revenue) == (1, 1, 2800.0, 1400)
    assert (found.error_pct, found.bias_pct) == (100.0, 100.0)
    (found,) = history.forecast_backtest(stays).where("method = 'monthly'").collect()
    assert (found.forecast_revenue, found.error_pct, found.bias_pct) == (0.0, 100.0, -100.0)


def test_backtest_finds_the_last_days_among_few_and_late_ones(spark):
    at = lambda month, day: dt.date(2025, month, day)
    stays = spark.createDataFrame(
        [
            line(1, at(1, 31), at(1, 5), 1, 31), line(1, at(1, 31), at(1, 9), 1, 62),
            line(2, at(4, 30), at(2, 3), 1, 280),  # delivered two months late
            line(3, at(3, 31), at(3, 8), 1, 310), line(4, at(4, 30), at(3, 8), 1, 620),  # corrected in April
            line(5, at(5, 31), at(5, 1), 1, 100),
        ],
        LINES,
    )
    found = {r.horizon: r for r in history.forecast_backtest(stays, trailing_days=2).where("method = 'daily'").collect()}
    # January's end knows 31 and 62; February's the same; March's 62 and 310; April's 280 and 620.
    assert {k: (r.n_months, r.forecast_revenue, r.actual_revenue) for k, r in found.items()} == {
        1: (3, 46.5 * 28 + 46.5 * 31 + 450 * 31, 280 + 620 + 100), 2: (2, 46.5 * 31 + 186 * 31, 620 + 100), 3: (1, 46.5 * 31, 100),
    }
