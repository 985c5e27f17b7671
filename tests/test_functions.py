"""Column expressions on small handmade values, odd ones included."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from stayframe.functions.dates import parse_day_text, parse_ledger_date
from stayframe.functions.formatting import euro
from stayframe.functions.labels import clean_label
from stayframe.functions.numbers import parse_number, round_half_even
from stayframe.sources.deliveries import classify_deliveries, landing_validate

D = dt.date

DAY_CASES = [
    ("2024-02-29 00:00:00", D(2024, 2, 29)),
    ("2024-02-29", D(2024, 2, 29)),
    ("  2023-01-01 00:00:00 ", D(2023, 1, 1)),
    ("1-2-2025", D(2025, 2, 1)),
    ("01-02-2025", D(2025, 2, 1)),
    ("31/12/2024", D(2024, 12, 31)),
    ("9/3/2024", D(2024, 3, 9)),
    ("31-02-2024", None),
    ("2023-02-29 00:00:00", None),
    ("Total", None),
    ("TOTAL GENERAL", None),
    ("#VALUE!", None),
    ("", None),
    ("2024/01/05", None),
    (None, None),
]


def test_parse_day_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in DAY_CASES], "t string")
    got = [r.d for r in df.select(parse_day_text(F.col("t")).alias("d")).collect()]
    assert got == [d for _, d in DAY_CASES]


LEDGER_DATE_CASES = [
    ("2024-03-31", D(2024, 3, 31)),
    ("2024-03-31 00:00:00", D(2024, 3, 31)),
    ("31/03/2024", D(2024, 3, 31)),
    ("2024-03", D(2024, 3, 1)),
    ("March 2024", D(2024, 3, 1)),
    ("march 2024", D(2024, 3, 1)),
    ("2024", D(2024, 1, 1)),
    ("Mars 2024", None),
    ("n/a", None),
    ("#REF!", None),
    ("Total", None),
    ("31/02/2024", None),
]


def test_parse_ledger_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in LEDGER_DATE_CASES], "t string")
    got = [r.d for r in df.select(parse_ledger_date(F.col("t")).alias("d")).collect()]
    assert got == [d for _, d in LEDGER_DATE_CASES]


NUMBER_CASES = [
    ("123456.78", 123456.78),
    ("123456", 123456.0),
    ("123,456.78", 123456.78),
    ("1,038,185.50", 1038185.5),
    ("123 456,78", 123456.78),
    ("3 064,91", 3064.91),
    ("123 456,78", 123456.78),
    (" 0.0572 ", 0.0572),
    ("-1,234.50", -1234.5),
    ("n/a", None),
    ("#REF!", None),
    ("", None),
    ("12.5%", None),
    ("Rooms", None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
    got = [r.n for r in df.select(parse_number(F.col("t")).alias("n")).collect()]
    assert got == [n for _, n in NUMBER_CASES]


def test_clean_label_unicode_case_padding(spark):
    nfd = unicodedata.normalize("NFD", " séminaire ")
    rows = [(nfd,), ("SÉMINAIRE",), ("Négocié",), ("  ",), (None,), ("house use",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.c for r in df.select(clean_label(F.col("t")).alias("c")).collect()]
    nfc = unicodedata.normalize("NFC", "SÉMINAIRE")
    assert got == [nfc, nfc, unicodedata.normalize("NFC", "NÉGOCIÉ"), None, None, "HOUSE USE"]


def test_round_half_even_scales_like_numpy(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (-65.05,), (2.5,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_even(F.col("x"), 1).alias("r")).collect()]
    assert got == [0.2, 0.4, round(-65.05 * 10) / 10, 2.5, None]


def test_euro_format(spark):
    df = spark.createDataFrame([(1234.5,), (0.0,), (-3.0,), (0.125,), (1234567.891,), (None,)], "x double")
    got = [r.e for r in df.select(euro(F.col("x")).alias("e")).collect()]
    assert got == ["€1,234.50", "€0.00", "€-3.00", "€0.12", "€1,234,567.89", None]


FILES = [
    (1, "2025_PU.xlsx"),
    (2, "2025_PU_v2.xlsx"),
    (3, None),
    (4, "2025_PU.csv"),
    (5, "2025_PU.XLSX"),
    (6, "2024_PU.xlsx"),
    (7, "2025_02_13_PU.xlsx"),
    (8, "2025_2025_03_13_PU.xlsx"),
    (9, "2025_02_30_PU.xlsx"),
    (10, "export_statistiques_segments_20241231.xlsx"),
    (11, "2025_03_10_PU - copie (2) - version corrigée du 10/03/2025.xlsx"),
]


def test_landing_validate_first_failure_wins(spark):
    df = spark.createDataFrame(FILES, "file_id bigint, file_name string")
    got = {r.file_id: (r.valid, r.reason) for r in landing_validate(df).collect()}
    assert got[1] == (True, "ok") and got[2] == (True, "ok")
    assert got[3] == (False, "missing")
    assert got[4] == (False, "bad_suffix") and got[5] == (False, "bad_suffix")
    assert got[6] == (False, "bad_prefix") and got[7] == (False, "bad_prefix")


def test_delivery_names_give_year_and_snapshot(spark):
    df = spark.createDataFrame(FILES, "file_id bigint, file_name string")
    got = {r.file_id: (r.accepted, r.extract_year, r.snapshot_date) for r in classify_deliveries(df).collect()}
    assert got[1] == (True, 2025, D(2025, 12, 31))
    assert got[2] == (True, 2025, D(2025, 12, 31))
    assert got[6] == (True, 2024, D(2024, 12, 31))
    assert got[7] == (True, 2025, D(2025, 2, 13))
    assert got[8] == (True, 2025, D(2025, 3, 13))
    assert got[11] == (True, 2025, D(2025, 3, 10))
    for rejected in (3, 4, 5, 9, 10):
        assert got[rejected][0] is False


@pytest.mark.parametrize("value,expected", [("2024-12-30", "2024-1"), ("2023-01-01", "2023-52"), ("2024-01-01", "2024-1")])
def test_week_key_mixes_calendar_year_and_iso_week(spark, value, expected):
    from stayframe.operators.stay_metrics import week_key

    df = spark.createDataFrame([(dt.date.fromisoformat(value),)], "day date")
    assert df.select(week_key(F.col("day")).alias("w")).first().w == expected
