"""Budget input: the named extract apart, a guard on columns, and a count taken in the same pass."""

import datetime as dt

import pytest

from stayframe.sources.budget_input import load_budget_input, require_columns

FILES = "file_id bigint, hotel_id bigint, file_name string, received_at timestamp"
ROWS = (
    "file_id bigint, hotel_id bigint, source_file string, day string, type_1 string, sous_type string, nbre_ch bigint, "
    "nbre_clients bigint, ca_chambre decimal(18,2), room_pm double, pm_total_chambre double"
)


def _input(spark, names, separate):
    now = dt.datetime(2025, 3, 1)
    files = spark.createDataFrame([(i, 1, name, now) for i, name in enumerate(names)], FILES)
    lines = [(i, 1, name, day, "INDIV", "OTA", 1, 1, None, None, None) for i, name in enumerate(names) for day in ("2025-01-05", "Total")]
    return load_budget_input(files, spark.createDataFrame(lines, ROWS), separate)


def test_named_extract_is_a_table_of_its_own(spark):
    names = ["2025_02_12_PU.xlsx", "2024_PU.xlsx", "2025_02_12_PU_v2.xlsx", "2025_02_12_PU.csv", "2025_02_12_PU.xlsx"]
    found = _input(spark, names, "2025_02_12_PU.xlsx")
    assert sorted((r.file_id, r.part, r.month) for r in found.lines.collect() if r.month) == [
        (0, "separate", 1), (1, "main", 1), (2, "main", 1), (4, "separate", 1),
    ]
    assert found.size() == (8, 16)
    assert {r.file_id for r in found.separate.collect()} == {0, 4} and {r.file_id for r in found.main.collect()} == {1, 2}


def test_nobody_delivered_it(spark):
    found = _input(spark, ["2024_PU.xlsx"], "2025_02_12_PU.xlsx")
    assert found.separate.collect() == [] and found.separate.columns == found.main.columns
    assert found.main.count() == 2


def test_missing_column_is_named(spark):
    with pytest.raises(ValueError, match="missing columns: month_name;"):
        require_columns(spark.createDataFrame([], "month int, year int, day date"))
