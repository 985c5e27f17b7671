"""Written tables read back as written; reruns replace instead of appending."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pathlib import Path

from frames import diff, spark_rows
from pyspark.sql import functions as F

from stayframe.operators import insights
from stayframe.operators import ledger_analysis as la
from stayframe.plans import ledger as lq
from stayframe.plans import stays as sq
from stayframe.sources import extracts


def test_stays_rerun_replaces(spark, data_root, scratch_dir):
    result = sq.ingest(spark, f"{data_root}/sf0.001")
    out, quarantine = f"{scratch_dir}/stays", f"{scratch_dir}/quarantine"
    extracts.write_stays(result, out, quarantine)
    extracts.write_stays(result, out, quarantine)
    back = spark.read.parquet(out).select(*extracts.STAY_COLUMNS)
    assert diff(spark_rows(back), spark_rows(result.stays.select(*extracts.STAY_COLUMNS))) is None
    assert {p.name.split("=")[0] for p in Path(out).iterdir() if p.is_dir()} == {"hotel_id"}


BUDGET_DDL = (
    "hotel_id bigint, year int, month int, save_id bigint, saved_at timestamp, "
    "budget_revenue double, budget_rooms double, budget_adr double"
)


def test_one_plan_file_for_each_upload(spark, data_root, scratch_dir):
    plan = lq.ledger_plan_export(spark, f"{data_root}/sf0.001").cache()
    uploads = plan.select("upload_id").distinct().count()
    for _ in range(2):  # a second run replaces the files of the first
        assert lq.export_plans(plan, scratch_dir, dt.date(2025, 3, 13)) == uploads
    files = [p for p in Path(scratch_dir).rglob("*") if p.is_file()]
    assert len(files) == uploads and {p.name for p in files} == {"plan_20250313.csv"}
    back = spark.read.option("header", True).schema(plan.schema).csv(f"{scratch_dir}/*/plan_20250313.csv")
    assert diff(spark_rows(back), spark_rows(plan)) is None
    header, *months = files[0].read_text(encoding="utf-8-sig").splitlines()
    assert header == ",".join(plan.columns) and len(months) == 12 and months == sorted(months)


def test_insight_json(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    report = lq.ledger_insight_report(spark, data_dir)
    insights.write_insights(report, f"{scratch_dir}/insights")
    docs = [json.loads(line) for f in Path(f"{scratch_dir}/insights").rglob("*.json") for line in f.read_text().splitlines()]
    assert len(docs) == report.count()
    assert all(d["recommendations"][-3:] == ["crm", "booking_channels", "sustainability"] for d in docs)


def test_current_months_upsert(spark, data_root, scratch_dir):
    months = lq.ledger_current_months(spark, f"{data_root}/sf0.001")
    path = f"{scratch_dir}/current_months"
    la.write_current_months(months, path)
    la.write_current_months(months, path)
    back = la.months_table(path).read(spark).select(*months.columns)
    assert diff(spark_rows(back), spark_rows(months)) is None
    # A new figure for one month leaves the hotel's other months in place.
    one = months.orderBy("hotel_id", "month_start").limit(1).withColumn("revenue", F.lit(1.5))
    la.write_current_months(one, path)
    back = la.months_table(path).read(spark)
    assert back.count() == months.count() and back.where("revenue = 1.5").count() == 1


def test_unreadable_table_is_not_taken_for_empty(spark, scratch_dir):
    from stayframe.sources.tables import read_if_exists

    assert read_if_exists(spark, f"{scratch_dir}/none", "a int").count() == 0
    with open(f"{scratch_dir}/part-0.parquet", "w", encoding="utf-8") as f:
        f.write("not a table")
    with pytest.raises(Exception, match="parquet|Parquet"):
        read_if_exists(spark, scratch_dir, "a int").count()


def test_as_of_ignores_later_snapshots(spark):
    files = spark.createDataFrame(
        [(1, 9, "2025_03_01_PU.xlsx", dt.datetime(2025, 3, 1)), (2, 9, "2025_07_01_PU.xlsx", dt.datetime(2025, 3, 2))],
        "file_id bigint, hotel_id bigint, file_name string, received_at timestamp",
    )
    line = "file_id bigint, hotel_id bigint, source_file string, day string, type_1 string, sous_type string, " \
           "nbre_ch bigint, nbre_clients bigint, ca_chambre decimal(18,2), room_pm double, pm_total_chambre double"
    rows = spark.createDataFrame(
        [(1, 9, "a", "2025-04-01", "INDIV", "OTA", 3, 4, Decimal("30.00"), None, None),
         (2, 9, "b", "2025-04-01", "INDIV", "OTA", 8, 9, Decimal("80.00"), None, None)],
        line,
    )
    from stayframe.operators.current import current_stays, stays_as_of

    stays = extracts.ingest_extracts(files, rows).stays
    assert [r.file_id for r in stays_as_of(stays, "2025-06-30").collect()] == [1]
    assert [r.file_id for r in current_stays(stays).collect()] == [2]


def test_second_delivery_of_a_snapshot_replaces_the_first(spark, scratch_dir):
    from stayframe.operators.current import current_from_snapshots, snapshot_table, write_snapshots

    files = spark.createDataFrame(
        [
            (1, 9, "2025_03_01_PU.xlsx", dt.datetime(2025, 3, 1)),
            (2, 9, "2025_03_01_PU_v2.xlsx", dt.datetime(2025, 3, 4)),
            (3, 9, "2025_02_01_PU.xlsx", dt.datetime(2025, 2, 1)),
        ],
        "file_id bigint, hotel_id bigint, file_name string, received_at timestamp",
    )
    line = "file_id bigint, hotel_id bigint, source_file string, day string, type_1 string, sous_type string, " \
           "nbre_ch bigint, nbre_clients bigint, ca_chambre decimal(18,2), room_pm double, pm_total_chambre double"
    rows = spark.createDataFrame(
        [(f, 9, "x", "2025-04-01", "INDIV", "OTA", f, f, Decimal(f), None, None) for f in (1, 2, 3)], line
    )
    stays = extracts.ingest_extracts(files, rows).stays
    path = f"{scratch_dir}/snapshots"
    write_snapshots(stays.where("file_id in (1, 3)"), path)
    write_snapshots(stays.where("file_id = 2"), path)
    back = snapshot_table(path).read(spark)
    assert sorted(r.file_id for r in back.collect()) == [2, 3]
    assert [r.file_id for r in current_from_snapshots(back).collect()] == [2]
    # The first delivery comes once more: the newer one stays.
    write_snapshots(stays.where("file_id = 1"), path)
    assert sorted(r.file_id for r in snapshot_table(path).read(spark).collect()) == [2, 3]
