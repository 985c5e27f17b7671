"""Approximate and placeholder outputs checked against exact computations and repeat runs."""

import math

from pyspark.sql import functions as F

from stayframe.operators import ledger_analysis as la
from stayframe.operators.stay_metrics import adr_percentiles
from stayframe.plans import ledger as lq
from stayframe.plans import stays as sq
from stayframe.sources.ledger import ingest_ledgers


def test_adr_percentiles_within_rank_tolerance(spark, data_root):
    cur = sq.current(spark, f"{data_root}/sf0.01")
    approx = {(r.year_month, r.sous_type): r for r in adr_percentiles(cur).collect()}
    priced = (
        cur.where((F.col("n_rooms") > 0) & F.col("ca_room").isNotNull() & F.col("sous_type").isNotNull())
        .select("year_month", "sous_type", (F.col("ca_room").cast("double") / F.col("n_rooms")).alias("p"))
        .groupBy("year_month", "sous_type")
        .agg(F.sort_array(F.collect_list("p")).alias("prices"))
        .collect()
    )
    assert len(priced) == len(approx)
    for r in priced:
        got, prices = approx[(r.year_month, r.sous_type)], r.prices
        n = len(prices)
        assert got.n_lines == n
        for q, value in ((0.5, got.p50), (0.9, got.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, (r.year_month, r.sous_type, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_placeholder_values_are_repeatable_and_only_fill_gaps(spark, data_root):
    rows = lq.ledger_rows(spark, f"{data_root}/odd")
    a = la.fill_values(rows, seed=7).orderBy("upload_id", "row_no").collect()
    b = la.fill_values(rows.repartition(3), seed=7).orderBy("upload_id", "row_no").collect()
    assert a == b
    original = {(r.upload_id, r.row_no): r for r in rows.collect()}
    for r in a:
        o = original[(r.upload_id, r.row_no)]
        assert r.revenue is not None and r.cost is not None
        if o.revenue is not None:
            assert r.revenue == o.revenue and not r.revenue_filled
        if o.cost is None:
            assert r.cost_filled and 0.6 * r.revenue - 1e-6 <= r.cost <= 0.8 * r.revenue + 1e-6


def test_sheet_with_dates_only_gets_every_figure(spark):
    uploads = spark.createDataFrame([(1, 7, ["Period"]), (2, 7, ["date", "Sales"])], "upload_id long, hotel_id long, headers array<string>")
    cells = spark.createDataFrame(
        [(1, row, 1, f"{2000 + row // 12}-{row % 12 + 1:02d}-01") for row in range(200)] + [(2, 1, 1, "2024-01-31"), (2, 1, 2, "5000")],
        "upload_id long, row_no int, col_no int, cell string",
    )
    assert ingest_ledgers(uploads, cells).rows.count() == 0
    rows = la.fill_values(ingest_ledgers(uploads, cells, required=["date"]).rows).collect()
    assert len(rows) == 201
    for r in rows:
        assert None not in (r.date, r.revenue, r.cost, r.revenue_category, r.cost_category)
        assert math.isclose(r.ebitda, r.revenue - r.cost) and math.isclose(r.profit_margin, r.ebitda / r.revenue)
    assert [(r.revenue, r.revenue_filled, r.cost_filled) for r in rows if r.upload_id == 2] == [(5000.0, False, True)]
    drawn = [r.revenue for r in rows if r.revenue_filled]
    assert 97_000 < sum(drawn) / len(drawn) < 103_000
