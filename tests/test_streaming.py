"""Streaming ingest: restarts, replayed batches and out-of-order deliveries give the batch results."""

import datetime as dt
import unicodedata
from decimal import Decimal
from pathlib import Path

import pytest
from frames import diff, spark_rows
from pyspark.sql import functions as F

from stayframe.operators.current import current_stays
from stayframe.sources.extracts import STAY_COLUMNS, ingest_extracts
from stayframe.streaming import deliveries as ds
from stayframe.streaming import ledgers as ls

FILES_DDL = (
    "file_id BIGINT, hotel_id BIGINT, file_name STRING, received_at TIMESTAMP, byte_size BIGINT, sheet_names ARRAY<STRING>"
)
ROWS_DDL = (
    "file_id BIGINT, hotel_id BIGINT, source_file STRING, day STRING, type_0 STRING, type_1 STRING, sous_type STRING, "
    "nbre_ch BIGINT, nbre_clients BIGINT, ca_chambre DECIMAL(18,2), room_pm DOUBLE, pm_total_chambre DOUBLE, "
    "ca_total DECIMAL(18,2), nb_ch_facturees BIGINT, pct_ca DOUBLE"
)

SEMINAIRE_NFD = unicodedata.normalize("NFD", "séminaire ")


def _file(fid, name, received):
    return (fid, 1, name, dt.datetime(*received), 100, ["Statistiques"])


def _line(fid, name, day, seg, sub, rooms, revenue):
    money = Decimal(f"{revenue:.2f}")
    return (fid, 1, name, day, "HEBERGEMENT", seg, sub, rooms, rooms + 1, money, None, 100.0, money, rooms, 10.0)


# Wave 1: a year-end extract and a newer dated extract. Wave 2: an older dated
# extract that arrives late, a rejected name, and a new delivery of the same day.
WAVE_1_FILES = [
    _file(10, "2024_PU.xlsx", (2025, 1, 5)),
    _file(11, "2025_02_13_PU.xlsx", (2025, 2, 14)),
]
WAVE_1_LINES = [
    _line(10, "2024_PU.xlsx", "2024-12-30 00:00:00", "INDIV", "DIRECT", 10, 1000.00),
    _line(10, "2024_PU.xlsx", "30-12-2024", "GROUP", SEMINAIRE_NFD, 5, 400.00),
    _line(10, "2024_PU.xlsx", "Total", None, None, 15, 1400.00),
    _line(11, "2025_02_13_PU.xlsx", "2025-01-10 00:00:00", "indiv ", "OTA", 7, 700.00),
    _line(11, "2025_02_13_PU.xlsx", "2025-01-10 00:00:00", "indiv ", "OTA", 7, 700.00),
    _line(11, "2025_02_13_PU.xlsx", "2025-03-01 00:00:00", "CORP", "CONTRAT", 3, 330.00),
]
WAVE_2_FILES = [
    _file(12, "2025_02_01_PU.xlsx", (2025, 2, 20)),
    _file(13, "2025_02_13_PU.XLSX", (2025, 2, 21)),
    _file(14, "2025_2025_02_13_PU.xlsx", (2025, 2, 22)),
]
WAVE_2_LINES = [
    _line(12, "2025_02_01_PU.xlsx", "2025-01-10 00:00:00", "INDIV", "OTA", 99, 9900.00),
    _line(12, "2025_02_01_PU.xlsx", "2025-01-11 00:00:00", "INDIV", "OTA", 4, 400.00),
    _line(13, "2025_02_13_PU.XLSX", "2025-01-10 00:00:00", "INDIV", "OTA", 50, 5000.00),
    _line(14, "2025_2025_02_13_PU.xlsx", "2025-03-01 00:00:00", "CORP", "CONTRAT", 6, 600.00),
]


def _land(spark, paths, files, lines):
    spark.createDataFrame(lines, ROWS_DDL).write.mode("append").partitionBy("file_id").parquet(paths.lines)
    spark.createDataFrame(files, FILES_DDL).coalesce(1).write.mode("append").parquet(paths.manifests)


def _paths(root):
    return ds.DeliveryStreamPaths(
        landing=f"{root}/landing", stays=f"{root}/stays", quarantine=f"{root}/quarantine",
        checkpoint=f"{root}/checkpoint", current=f"{root}/current", summary=f"{root}/summary",
    )


def test_late_older_extract_does_not_replace_newer(spark, scratch_dir):
    paths = _paths(scratch_dir)
    _land(spark, paths, WAVE_1_FILES, WAVE_1_LINES)
    ds.start_delivery_stream(spark, paths).awaitTermination()
    _land(spark, paths, WAVE_2_FILES, WAVE_2_LINES)
    ds.start_delivery_stream(spark, paths).awaitTermination()
    cur = ds.read_current(spark, paths)
    jan10 = cur.where(F.col("day") == dt.date(2025, 1, 10)).select("file_id", "n_rooms").collect()
    # File 11 (taken 2025-02-13) wins over file 12 (taken 2025-02-01, arrived later);
    # file 13 is rejected for its upper-case suffix. Its repeated line stays repeated.
    assert sorted(tuple(r) for r in jan10) == [(11, 7), (11, 7)]
    mar1 = cur.where(F.col("day") == dt.date(2025, 3, 1)).select("file_id").collect()
    assert [r.file_id for r in mar1] == [14]
    labels = {r.sous_type for r in cur.select("sous_type").collect()}
    assert "SÉMINAIRE" in labels and unicodedata.normalize("NFC", "SÉMINAIRE") in labels
    rejected = spark.read.parquet(f"{paths.quarantine}/rejected_files").select("file_id", "reason").collect()
    assert [(r.file_id, r.reason) for r in rejected] == [(13, "bad_suffix")]
    bad = spark.read.parquet(f"{paths.quarantine}/bad_lines").select("file_id", "day_text").collect()
    assert [(r.file_id, r.day_text) for r in bad] == [(10, "Total")]


def test_replayed_batch_is_idempotent(spark, scratch_dir):
    paths = _paths(scratch_dir)
    _land(spark, paths, WAVE_1_FILES, WAVE_1_LINES)
    writer = ds.DeliveryBatchWriter(paths)
    manifests = spark.read.parquet(paths.manifests)
    writer(manifests, 0)
    first = (spark_rows(ds.read_stays(spark, paths)), spark_rows(ds.read_current(spark, paths)))
    # The same micro-batch runs again, as after a crash before its commit.
    writer(manifests, 0)
    again = (spark_rows(ds.read_stays(spark, paths)), spark_rows(ds.read_current(spark, paths)))
    assert diff(again[0], first[0]) is None
    assert diff(again[1], first[1]) is None


def test_deliveries_that_arrive_together_share_files(spark, scratch_dir):
    paths = _paths(scratch_dir)
    files = [(n, n, "2024_PU.xlsx", dt.datetime(2025, 1, 5), 100, ["Statistiques"]) for n in range(200)]
    lines = [(n, n, *_line(n, "2024_PU.xlsx", "2024-12-30", "INDIV", "OTA", 1, n)[2:]) for n in range(201)]
    ds.land_deliveries(spark.createDataFrame(files, FILES_DDL), spark.createDataFrame(lines, ROWS_DDL), paths)
    ds.start_delivery_stream(spark, paths).awaitTermination()
    assert sorted(r.file_id for r in ds.read_stays(spark, paths).collect()) == list(range(200))
    assert ds.read_summary(spark, paths).count() == 200
    assert all(len(list(Path(p).rglob("*.parquet"))) < 50 for p in (paths.lines, paths.stays))


def test_sheets_that_arrive_together_share_files(spark, scratch_dir):
    paths = ls.LedgerStreamPaths(*[f"{scratch_dir}/{name}" for name in ("landing", "ledger", "quarantine", "checkpoint")])
    uploads = [(n, n, "x.csv", dt.datetime(2025, 1, 5), "csv", ["Date", "Revenue", "Cost"]) for n in range(100)]
    cells = [(n, 1, c, text) for n in range(101) for c, text in enumerate(("2025-01-01", "10", "4"), 1)]
    ls.land_uploads(
        spark.createDataFrame(uploads, ls.UPLOAD_SCHEMA), spark.createDataFrame(cells, f"upload_id BIGINT, {ls.CELLS_SCHEMA}"), paths
    )
    ls.start_ledger_stream(spark, paths).awaitTermination()
    assert sorted((r.upload_id, r.ebitda) for r in ls.read_ledger(spark, paths).collect()) == [(n, 6.0) for n in range(100)]
    assert all(len(list(Path(p).rglob("*.parquet"))) < 50 for p in (paths.cells, paths.ledger))
