"""Workbooks made of reports, and cost shares worked by hand. All rows are made up for the tests."""

import datetime as dt

from stayframe.operators.ledger_analysis import cost_benchmark


def test_cost_shares_leave_out_the_hotel_itself_and_superseded_uploads(spark):
    day = dt.date(2025, 1, 31)
    ledger = spark.createDataFrame(
        [
            (1, 10, day, "staff", 999.0),  # superseded by upload 11
            (1, 11, day, "STAFF", 30.0), (1, 11, day, "F&B", 10.0), (1, 11, day, None, 500.0),
            (2, 20, day, "Staff", 50.0), (2, 20, day, "Laundry", 50.0),
            (3, 30, day, "Staff", None),  # no costs: no shares
        ],
        "hotel_id LONG, upload_id LONG, date DATE, cost_category STRING, cost DOUBLE",
    )
    uploads = spark.createDataFrame([(i, dt.datetime(2025, 2, i // 3)) for i in (10, 11, 20, 30)], "upload_id LONG, uploaded_at TIMESTAMP")
    found = {(r.hotel_id, r.category): (r.cost, r.share_pct, r.n_others, r.others_share_pct) for r in cost_benchmark(ledger, uploads).collect()}
    assert found == {
        (1, "Staff"): (30.0, 75.0, 1, 50.0), (1, "Food & Beverage"): (10.0, 25.0, 1, 0.0),
        (2, "Staff"): (50.0, 50.0, 1, 75.0), (2, "Other"): (50.0, 50.0, 1, 0.0),
        (3, "Staff"): (0.0, None, 2, 62.5),
    }
