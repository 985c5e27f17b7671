"""Stay metrics, monthly reports and budgets on a few lines, with figures worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from stayframe.operators import  stay_metrics
from stayframe.operators.current import current_stays
from stayframe.sources.extracts import ingest_extracts
from stayframe.streaming.deliveries import LINES_SCHEMA, MANIFEST_SCHEMA

FILES = [  # delivery, hotel, name, arrival
    (1, 1, "2024_PU.xlsx", dt.datetime(2025, 1, 5)),
    (2, 1, "2025_02_10_PU.xlsx", dt.datetime(2025, 2, 11)),
    (3, 1, "2025_02_20_PU.xlsx", dt.datetime(2025, 2, 21)),
    (4, 2, "2024_PU.xlsx", dt.datetime(2025, 1, 6)),
]
LINES = [  # delivery, hotel, day, rooms, guests, revenue, price
    (1, 1, "2024-02-28 00:00:00", 4, 6, "400.00", 100.0),
    (1, 1, "29/02/2024", 6, 8, "660.50", 110.0),
    (1, 1, "29-02-2024", None, 1, "-60.00", None),
    (1, 1, "Total", 10, 15, "1000.50", None),
    (2, 1, "01-02-2025", 5, 5, "500.00", 100.0),
    (2, 1, "12-02-2025", 2, 2, "200.00", 100.0),  # replaced by the next extract
    (3, 1, "12-02-2025", 3, 4, "330.75", 110.25),
    (4, 2, "01-03-2024", -1, None, None, None),
]


@pytest.fixture(scope="module")
def stays(spark):
    files = [(f, h, name, at, 1, ["Data"]) for f, h, name, at in FILES]
    lines = [
        (h, None, day, "HEBERGEMENT", "INDIV", "OTA", rooms, guests, money and Decimal(money), price, None, None, None, None, f)
        for f, h, day, rooms, guests, money, price in LINES
    ]
    return current_stays(
        ingest_extracts(spark.createDataFrame(files, MANIFEST_SCHEMA), spark.createDataFrame(lines, f"{LINES_SCHEMA}, file_id BIGINT")).stays
    )


@pytest.fixture(scope="module")
def hotels(spark):
    return spark.createDataFrame([(1, 10), (2, None)], "hotel_id long, room_count int")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=lambda r: [(v is None, v) for v in r[:2]])


def test_headline_metrics(stays, hotels):
    assert rows(stay_metrics.stay_totals(stays), "hotel_id", "total_rooms", "total_customers", "total_revenue") == [
        (1, 18, 24, Decimal("1831.25")), (2, -1, 0, Decimal("0.00")),
    ]
    assert rows(stay_metrics.stay_avg_price(stays)) == [(1, 105.0625), (2, None)]
    # Four days with stays and ten rooms.
    assert rows(stay_metrics.stay_occupancy(stays, hotels), "hotel_id", "rooms_sold", "rooms_available", "occupancy_rate") == [
        (1, 18, 40, 45.0), (2, -1, None, None),
    ]
