"""Conforming delivered extract lines into the typed stays table.

An extract line keeps the export's headers in snake case. Conforming renames
them to the stays vocabulary (``nbre_ch`` -> ``n_rooms``, ``ca_chambre`` ->
``ca_room``, the two average-price headers -> ``pm``), parses the day text and
cleans the segment labels. Ingest then keeps the lines of accepted deliveries
whose day parses, and sets the rest aside with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.dates import parse_day_text, parse_stripped_day, strip_ws, with_calendar
from stayframe.functions.labels import clean_stripped_label
from stayframe.sources.deliveries import classify_deliveries
from stayframe.sources.tables import clustered_for_write

STAY_COLUMNS = [
    "file_id", "hotel_id", "source_file", "extract_year", "snapshot_date", "day", "type",
    "sous_type", "n_rooms", "n_customers", "ca_room", "pm",
]


def day_lookup(rows: DataFrame) -> DataFrame:
    """Each distinct day text of the extracts with the date it denotes (null when it does not parse)."""
    texts = rows.select(F.col("day").alias("day_text")).where(F.col("day_text").isNotNull()).distinct()
    return texts.select("day_text", parse_day_text(F.col("day_text")).alias("day"))


def conform_lines(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type every extract line; the day text is parsed, null when it does not parse.

    Output: file_id, hotel_id, source_file, day_text, day, type, sous_type,
    n_rooms, n_customers, ca_room, pm, and the ``extra`` columns as they are.

    One pass over the lines, without a join or shuffle. Parsed values come out of a
    one-element list: filters on them, such as a range of days, then stay above this
    step instead of being pushed below it as copies of the parsing.
    """
    parsed = F.struct(
        parse_stripped_day(F.col("_day")).alias("day"),
        clean_stripped_label(F.col("_type_1")).alias("type"),
        clean_stripped_label(F.col("_sous_type")).alias("sous_type"),
    )
    base = rows.select(
        "file_id",
        "hotel_id",
        "source_file",
        F.col("day").alias("day_text"),
        strip_ws(F.col("day")).alias("_day"),
        strip_ws(F.col("type_1")).alias("_type_1"),
        strip_ws(F.col("sous_type")).alias("_sous_type"),
        F.col("nbre_ch").cast("bigint").alias("n_rooms"),
        F.col("nbre_clients").cast("bigint").alias("n_customers"),
        F.col("ca_chambre").cast("decimal(18,2)").alias("ca_room"),
        F.coalesce(F.col("room_pm"), F.col("pm_total_chambre")).cast("double").alias("pm"),
        *extra,
    )
    return base.select("*", F.inline(F.array(parsed))).select(
        "file_id", "hotel_id", "source_file", "day_text", "day", "type", "sous_type",
        "n_rooms", "n_customers", "ca_room", "pm", *extra,
    )


def stay_conform(rows: DataFrame) -> DataFrame:
    """Every extract line, typed, with calendar fields; lines whose day does not parse are kept."""
    return with_calendar(conform_lines(rows).drop("day_text"))


@dataclass
class IngestResult:
    """Outcome of loading a set of deliveries."""

    stays: DataFrame
    rejected_files: DataFrame
    bad_lines: DataFrame


def ingest_extracts(files: DataFrame, rows: DataFrame, extra: tuple[str, ...] = ()) -> IngestResult:
    """Load accepted deliveries into stays; quarantine rejected files and unparseable lines.

    ``stays`` carries the stays columns plus ``received_at``, which ranks
    deliveries of the same snapshot when building the current view, and the
    ``extra`` columns of the lines.
    """
    classified = classify_deliveries(files)
    accepted = classified.where("accepted").select("file_id", "extract_year", "snapshot_date", "received_at")
    lines = conform_lines(rows, extra).join(accepted, "file_id")
    stays = lines.where(F.col("day").isNotNull()).select(*STAY_COLUMNS, "received_at", *extra)
    bad_lines = lines.where(F.col("day").isNull()).select(
        "file_id", "hotel_id", "source_file", "day_text", F.lit("bad_day").alias("reason")
    )
    rejected = classified.where(~F.col("accepted")).select("file_id", "hotel_id", "file_name", "reason")
    return IngestResult(stays=stays, rejected_files=rejected, bad_lines=bad_lines)


def write_stays(result: IngestResult, stays_path: str, quarantine_path: str) -> None:
    """Write the stays table partitioned by hotel and extract year, and the quarantine tables.

    Dynamic partition overwrite makes a rerun over the same deliveries replace
    the partitions it produces instead of appending to them.
    """
    (
        clustered_for_write(result.stays, ["hotel_id", "extract_year"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hotel_id", "extract_year")
        .parquet(stays_path)
    )
    result.rejected_files.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/rejected_files")
    result.bad_lines.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/bad_lines")
