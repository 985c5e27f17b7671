"""Current and as-of views of overlapping extracts.

Extracts overlap: year-end files cover a year, dated files cover the year to date
plus bookings on the books. Stacking them counts a stay day once per extract
holding it. The current view keeps, for each hotel and stay day, only the lines
of the newest delivery holding that day, ranked by (snapshot_date, received_at,
file_id). Older extracts therefore never add to a day a newer one holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.dates import with_calendar
from stayframe.sources.extracts import STAY_COLUMNS
from stayframe.sources.versioned import VersionedTable

DELIVERY_ORDER = ("snapshot_date", "received_at", "file_id")


def newest_lines(stays: DataFrame, keys=("hotel_id", "day")) -> DataFrame:
    """Keep the lines of the newest delivery for each key.

    The window is keyed by hotel *and* day, so even a property holding a third
    of all lines spreads over as many tasks as it has stay days.
    """
    w = Window.partitionBy(*keys)
    newest = F.max(F.struct(*DELIVERY_ORDER)).over(w)
    return stays.withColumn("_newest", newest.getField("file_id")).where(
        F.col("file_id") == F.col("_newest")
    ).drop("_newest")


def current_stays(stays: DataFrame) -> DataFrame:
    """Current stays with calendar fields (the 'stays' every stay analysis reads)."""
    return with_calendar(newest_lines(stays)).select(
        *STAY_COLUMNS, "year", "month", "month_name", "year_month", "day_of_week"
    )


def stays_as_of(stays: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Stays as known on a date: only deliveries taken on or before it compete."""
    known = stays.where(F.col("snapshot_date") <= F.lit(as_of).cast("date"))
    return newest_lines(known).select(
        "file_id", "hotel_id", "snapshot_date", "day", "type", "sous_type",
        "n_rooms", "n_customers", "ca_room", "pm",
    )


def snapshot_table(path: str) -> VersionedTable:
    """The stored stays of every hotel and snapshot date."""
    schema = (
        "file_id BIGINT, source_file STRING, extract_year INT, day DATE, type STRING, sous_type STRING, n_rooms BIGINT, "
        "n_customers BIGINT, ca_room DECIMAL(18,2), pm DOUBLE, received_at TIMESTAMP"
    )
    return VersionedTable(path, schema, "hotel_id BIGINT, snapshot_date DATE")


def write_snapshots(stays: DataFrame, path: str) -> None:
    """Keep one dated version per hotel and snapshot date.

    Among deliveries of the same hotel and snapshot date, only the latest received (then
    largest id) is kept, and writing replaces just the (hotel, snapshot) pairs it covers:
    a second delivery of a snapshot replaces the first, and every other version stays as it
    was. A delivery older than the stored one changes nothing. Read the result with
    ``snapshot_table(path).read(spark)``.
    """
    table, version = snapshot_table(path), ["hotel_id", "snapshot_date"]
    newest = lambda rows: rows.groupBy(*version).agg(F.max(F.struct("received_at", "file_id")).alias("delivery"))
    stored = newest(table.read(stays.sparkSession)).withColumnRenamed("delivery", "stored")
    kept = (
        newest(stays).join(stored, version, "left")
        .where(F.col("stored").isNull() | (F.col("delivery") >= F.col("stored")))
        .select(*version, F.col("delivery.file_id").alias("file_id"))
    )
    table.replace(stays.join(kept, [*version, "file_id"], "left_semi"), kept.select(*version))


def current_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """The current view over a dated snapshot table written by :func:`write_snapshots`."""
    return current_stays(snapshots)
