"""Tables replaced key by key: other keys stay, and only finished replacements are seen."""

from pathlib import Path

import pytest

from stayframe.sources.versioned import VersionedTable


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "hotel_id bigint, v int")


def test_replacement_covers_whole_keys(spark, scratch_dir, monkeypatch):
    table = VersionedTable(scratch_dir, "v INT")
    content = lambda df: sorted((r.hotel_id, r.v) for r in df.collect())
    assert content(table.read(spark)) == []
    first = _rows(spark, (1, 10), (1, 11), (2, 20), (3, 30))
    table.replace(first, first.select("hotel_id").distinct())
    # Hotel 1 gets what it had and one row more, hotel 2 is left with none.
    table.replace(table.read_few(spark, [1]).unionByName(_rows(spark, (1, 12))), _rows(spark, (1, 0), (2, 0)).select("hotel_id"))
    assert content(table.read(spark)) == [(1, 10), (1, 11), (1, 12), (3, 30)]
    assert content(table.read_few(spark, [2, 3, 4])) == [(3, 30)] and content(table.read_few(spark, [])) == []

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(VersionedTable, "_switch", stop)
    with pytest.raises(InterruptedError):
        table.replace(_rows(spark, (1, 99)), _rows(spark, (1, 0)).select("hotel_id"))
    assert content(table.read(spark)) == [(1, 10), (1, 11), (1, 12), (3, 30)]


def test_files_do_not_multiply_with_keys(spark, scratch_dir):
    table = VersionedTable(scratch_dir, "v INT")
    rows = spark.range(1000).selectExpr("id AS hotel_id", "1 AS v")
    table.replace(rows, rows.select("hotel_id"))
    assert table.read(spark).count() == 1000 and table.read_few(spark, [7, 8]).count() == 2
    assert len(list(Path(scratch_dir).glob("versions/**/*.parquet"))) < 200
