"""Incremental normalisation of uploaded revenue/cost sheets with Structured Streaming.

Landing layout:

* ``<landing>/cells/`` holds the sheets' cells (ledger_cells columns), in a folder
  for each bundle or upload (see :mod:`stayframe.streaming.landing`), written first;
* ``<landing>/uploads/`` receives the upload's manifest row (ledger_uploads
  columns and ``bundle``) once its cells are complete.

Each micro-batch reads only its own uploads' folders of cells, types them, and writes the rows into its own ``ingest_batch``
folder of the ledger table, so a retried batch
replaces itself and nothing is loaded twice. A sheet uploaded twice under two
upload ids is loaded twice, as two uploads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayframe.sources.ledger import ingest_ledgers
from stayframe.streaming.deliveries import write_batch
from stayframe.streaming.landing import BUNDLE, arrivals, land, read_landed

UPLOAD_SCHEMA = (
    "upload_id BIGINT, hotel_id BIGINT, file_name STRING, uploaded_at TIMESTAMP, file_format STRING, "
    "headers ARRAY<STRING>"
)
CELLS_SCHEMA = "row_no INT, col_no INT, cell STRING"
LEDGER_COLUMNS = [
    "upload_id", "hotel_id", "row_no", "date", "revenue", "cost", "ebitda", "profit_margin",
    "revenue_category", "cost_category",
]


@dataclass
class LedgerStreamPaths:
    landing: str
    ledger: str
    quarantine: str
    checkpoint: str

    @property
    def uploads(self) -> str:
        return f"{self.landing.rstrip('/')}/uploads"

    @property
    def cells(self) -> str:
        return f"{self.landing.rstrip('/')}/cells"


def land_uploads(uploads: DataFrame, cells: DataFrame, paths: LedgerStreamPaths) -> None:
    """Hand sheets that arrive together to the stream; of ``cells``, only theirs are taken."""
    land(uploads, cells, "upload_id", paths.uploads, paths.cells)


class LedgerBatchWriter:
    """foreachBatch handler: type a batch of uploaded sheets and append them once."""

    def __init__(self, paths: LedgerStreamPaths):
        self.paths = paths

    def __call__(self, uploads: DataFrame, batch_id: int) -> None:
        spark = uploads.sparkSession
        batch = arrivals(uploads, "upload_id").persist()
        try:
            result = ingest_ledgers(batch, read_landed(spark, self.paths.cells, "upload_id", batch, CELLS_SCHEMA))
            write_batch(result.rows, self.paths.ledger, batch_id)
            write_batch(result.rejected, self.paths.quarantine, batch_id)
        finally:
            batch.unpersist()


def start_ledger_stream(
    spark: SparkSession, paths: LedgerStreamPaths, max_files_per_trigger: int = 100, available_now: bool = True
) -> StreamingQuery:
    """Start the upload stream; with ``available_now`` it drains the backlog and stops."""
    uploads = (
        spark.readStream.schema(f"{UPLOAD_SCHEMA}, {BUNDLE}").option("maxFilesPerTrigger", max_files_per_trigger).parquet(paths.uploads)
    )
    writer = uploads.writeStream.foreachBatch(LedgerBatchWriter(paths)).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ledger(spark: SparkSession, paths: LedgerStreamPaths) -> DataFrame:
    return spark.read.parquet(paths.ledger).select(*LEDGER_COLUMNS)
