"""Incremental loading of extract deliveries with Structured Streaming.

Landing layout (one folder per landing zone):

* ``<landing>/lines/`` holds the deliveries' lines (extract_rows columns), in a
  folder for each bundle or delivery (see :mod:`stayframe.streaming.landing`),
  written first;
* ``<landing>/deliveries/`` receives one manifest row per delivery
  (extract_files columns and ``bundle``) once its lines are complete.

The stream watches the manifest folder only. Each micro-batch reads the lines
of its own deliveries, by their folders' names, so a batch costs the size of
the batch, not of the history.

Outputs are written so that re-running a micro-batch (after a crash between
the write and the checkpoint commit) gives the same tables:

* the stays table is appended per batch into its own ``ingest_batch``
  folder, so a retried batch replaces itself. Folders for each hotel would give
  every batch a small file per hotel;
* the current view and the monthly summary are versioned tables: only the
  hotels a batch touches are read, recomputed from their previous content plus
  the batch, ignoring any lines the same deliveries left there before, and
  switched to the new rows in one step, so a stop at any point loses nothing.
  A hotel's current view holds one delivery's lines per stay day, so its size
  is bounded by the calendar, not by how many extracts the hotel sends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayframe.functions.dates import with_calendar
from stayframe.operators.current import newest_lines
from stayframe.operators.reports import monthly_summary
from stayframe.sources.extracts import STAY_COLUMNS, ingest_extracts
from stayframe.sources.versioned import VersionedTable
from stayframe.streaming.landing import BUNDLE, arrivals, land, read_landed

MANIFEST_SCHEMA = (
    "file_id BIGINT, hotel_id BIGINT, file_name STRING, received_at TIMESTAMP, byte_size BIGINT, "
    "sheet_names ARRAY<STRING>"
)
LINES_SCHEMA = (
    "hotel_id BIGINT, source_file STRING, day STRING, type_0 STRING, type_1 STRING, sous_type STRING, "
    "nbre_ch BIGINT, nbre_clients BIGINT, ca_chambre DECIMAL(18,2), room_pm DOUBLE, pm_total_chambre DOUBLE, "
    "ca_total DECIMAL(18,2), nb_ch_facturees BIGINT, pct_ca DOUBLE"
)
CURRENT_SCHEMA = (
    "file_id BIGINT, source_file STRING, snapshot_date DATE, day DATE, type STRING, sous_type STRING, "
    "n_rooms BIGINT, n_customers BIGINT, ca_room DECIMAL(18,2), pm DOUBLE, received_at TIMESTAMP, extract_year INT"
)
SUMMARY_SCHEMA = "year INT, month INT, n_rooms BIGINT, ca_room DECIMAL(28,2)"


@dataclass
class DeliveryStreamPaths:
    """Where a delivery stream reads from and writes to."""

    landing: str
    stays: str
    quarantine: str
    checkpoint: str
    current: str | None = None
    summary: str | None = None

    @property
    def manifests(self) -> str:
        return f"{self.landing.rstrip('/')}/deliveries"

    @property
    def lines(self) -> str:
        return f"{self.landing.rstrip('/')}/lines"

    @property
    def current_table(self) -> VersionedTable:
        return VersionedTable(self.current, CURRENT_SCHEMA)

    @property
    def summary_table(self) -> VersionedTable:
        return VersionedTable(self.summary, SUMMARY_SCHEMA)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Make ``df`` all that a table holds of one micro-batch; other batches stay as they are."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/ingest_batch={batch_id}")


def land_deliveries(files: DataFrame, rows: DataFrame, paths: DeliveryStreamPaths) -> None:
    """Hand deliveries that arrive together to the stream; of ``rows``, only their lines are taken."""
    land(files, rows, "file_id", paths.manifests, paths.lines)


class DeliveryBatchWriter:
    """foreachBatch handler: ingest a batch of deliveries and update the tables."""

    def __init__(self, paths: DeliveryStreamPaths):
        self.paths = paths

    def __call__(self, manifests: DataFrame, batch_id: int) -> None:
        spark = manifests.sparkSession
        # Once the manifests are held, their size is known and lines meet them without a shuffle.
        batch = arrivals(manifests, "file_id").persist()
        try:
            result = ingest_extracts(batch, read_landed(spark, self.paths.lines, "file_id", batch, LINES_SCHEMA))
            write_batch(result.stays, self.paths.stays, batch_id)
            if self.paths.current:
                # The typed lines are read back as written: nothing is parsed again.
                written = spark.read.schema(result.stays.schema).parquet(f"{self.paths.stays.rstrip('/')}/ingest_batch={batch_id}")
                self._update_current(spark, written, batch)
            q = self.paths.quarantine.rstrip("/")
            write_batch(result.rejected_files, f"{q}/rejected_files", batch_id)
            write_batch(result.bad_lines, f"{q}/bad_lines", batch_id)
        finally:
            batch.unpersist()

    def _update_current(self, spark: SparkSession, new_stays: DataFrame, batch: DataFrame) -> None:
        found = new_stays.select("hotel_id").distinct().toArrow()  # no more than the batch has deliveries
        hotels, touched = found.column("hotel_id").to_pylist(), spark.createDataFrame(found)
        if not hotels:
            return
        old = self.paths.current_table.read_few(spark, hotels).join(batch.select("file_id"), "file_id", "left_anti")
        cols = [*STAY_COLUMNS, "received_at"]
        self.paths.current_table.replace(newest_lines(old.select(*cols).unionByName(new_stays.select(*cols))), touched)
        if self.paths.summary:
            current = self.paths.current_table.read_few(spark, hotels)
            self.paths.summary_table.replace(monthly_summary(with_calendar(current)), touched)


def start_delivery_stream(
    spark: SparkSession,
    paths: DeliveryStreamPaths,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the delivery stream; with ``available_now`` it drains the backlog and stops."""
    manifests = (
        spark.readStream.schema(f"{MANIFEST_SCHEMA}, {BUNDLE}")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(paths.manifests)
    )
    writer = manifests.writeStream.foreachBatch(DeliveryBatchWriter(paths)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stays(spark: SparkSession, paths: DeliveryStreamPaths) -> DataFrame:
    """The streamed stays table with the batch column dropped."""
    return spark.read.parquet(paths.stays).select(*STAY_COLUMNS)


def read_current(spark: SparkSession, paths: DeliveryStreamPaths) -> DataFrame:
    """The streamed current view with calendar fields."""
    return with_calendar(paths.current_table.read(spark)).select(*STAY_COLUMNS, "year", "month", "month_name", "year_month", "day_of_week")


def read_summary(spark: SparkSession, paths: DeliveryStreamPaths) -> DataFrame:
    return paths.summary_table.read(spark).select("hotel_id", "year", "month", "n_rooms", "ca_room")
