"""Discovery of ledger column roles and typing of sheet rows, on handmade sheets."""

import datetime as dt

from stayframe.sources.ledger import header_mapping, ingest_ledgers

UPLOADS_DDL = "upload_id bigint, hotel_id bigint, headers array<string>, uploaded_at timestamp"
CELLS_DDL = "upload_id bigint, row_no int, col_no int, cell string"

SHEETS = {
    1: ["Period", "Sales", "Expenses", "Segment"],
    2: ["Month", "Room Revenue", "Spa Income", "Staff Cost", "Energy Expense"],
    3: ["date", "revenue", "Other Income", "cost"],
    4: ["date", "Revenue", "Other Income", "cost"],
    5: ["date", "Sales", "Cost of Sales"],
    6: ["date", "revenue", "cost", "Net Profit"],
    7: ["date", "revenue", "cost", "profit_margin", "cost_category"],
    8: ["Notes"],
}


def _uploads(spark):
    rows = [(k, 1, v, dt.datetime(2025, 1, k)) for k, v in SHEETS.items()]
    return spark.createDataFrame(rows, UPLOADS_DDL)


def _roles(spark):
    got = {}
    for r in header_mapping(_uploads(spark)).collect():
        got.setdefault(r.upload_id, {}).setdefault(r.role, []).append(r.header)
    return got


def test_header_roles(spark):
    roles = _roles(spark)
    assert roles[1] == {"date": ["Period"], "revenue": ["Sales"], "cost": ["Expenses"], "revenue_category": ["Segment"]}
    assert sorted(roles[2]["revenue"]) == ["Room Revenue", "Spa Income"]
    assert sorted(roles[2]["cost"]) == ["Energy Expense", "Staff Cost"]
    assert roles[3]["revenue"] == ["revenue"]  # the exact name wins; Other Income is not added
    assert sorted(roles[4]["revenue"]) == ["Other Income", "Revenue"]
    assert sorted(roles[5]["revenue"]) == ["Cost of Sales", "Sales"] and roles[5]["cost"] == ["Cost of Sales"]
    assert roles[6]["ebitda"] == ["Net Profit"]
    assert roles[7]["profit_margin"] == ["profit_margin"] and roles[7]["cost_category"] == ["cost_category"]
    assert "ebitda" not in roles[7] and "revenue_category" not in roles[7]
    assert 8 not in roles


def test_rows_sum_several_columns_and_derive_ebitda(spark):
    cells = [
        (2, 1, 1, "2024-01"), (2, 1, 2, "1,000.50"), (2, 1, 3, None), (2, 1, 4, "300"), (2, 1, 5, "200"),
        (2, 2, 1, "February 2024"), (2, 2, 2, "n/a"), (2, 2, 3, "10 000,25"), (2, 2, 4, "#REF!"), (2, 2, 5, ""),
        # The same cell twice is one cell.
        (2, 2, 5, ""),
        (8, 1, 1, "a made-up comment line"),
    ]
    result = ingest_ledgers(_uploads(spark), spark.createDataFrame(cells, CELLS_DDL))
    rows = {r.row_no: r for r in result.rows.where("upload_id = 2").collect()}
    assert rows[1].date == dt.date(2024, 1, 1) and rows[1].revenue == 1000.5 and rows[1].cost == 500.0
    assert rows[1].ebitda == 500.5 and abs(rows[1].profit_margin - 500.5 / 1000.5) < 1e-12
    assert rows[2].date == dt.date(2024, 2, 1) and rows[2].revenue == 10000.25 and rows[2].cost == 0.0
    rejected = {r.upload_id: r.reason for r in result.rejected.collect()}
    assert rejected == {8: "missing_date_revenue_cost"}


def test_single_column_keeps_null(spark):
    cells = [(1, 1, 1, "2024-01-31"), (1, 1, 2, "n/a"), (1, 1, 3, "50"), (1, 1, 4, "Rooms ")]
    result = ingest_ledgers(_uploads(spark), spark.createDataFrame(cells, CELLS_DDL))
    row = result.rows.where("upload_id = 1").first()
    assert row.revenue is None and row.cost == 50.0 and row.ebitda is None and row.profit_margin is None
    assert row.revenue_category == "Rooms"
