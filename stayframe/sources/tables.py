"""Reading the delivered tables.

Every table is one Parquet dataset under a data directory, named after the table.
Timestamps are read as session-zone timestamps so that streaming watermarks and
date arithmetic behave the same for every table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

TABLES = ("hotels", "extract_files", "extract_rows", "ledger_uploads", "ledger_cells", "stored_budgets")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; TIMESTAMP_NTZ columns become TIMESTAMP."""
    df = spark.read.parquet(table_path(data_dir, name))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    return df


def clustered_for_write(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Cluster rows by the table's partition columns before a partitioned write.

    Without it every task writes a file into every partition it touches. The
    rebalance hint lets adaptive execution size the output: a partition that
    holds a third of all rows is split over as many tasks as its size needs,
    and small ones are merged, so files stay of a sensible size either way.
    """
    return df.hint("rebalance", *partition_cols)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one before its first write.

    Only a missing path counts as empty. Any other failure is raised: a table that
    merely can't be read just now must not be overwritten as if it had no rows.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_partitions(spark: SparkSession, path: str, column: str, values: list[int], schema: str) -> DataFrame:
    """The folders ``column=value`` of a partitioned table; values without a folder have no rows.

    Other folders are neither listed nor read, however many there are.
    """
    base = path.rstrip("/")
    reader = spark.read.schema(f"{schema}, {column} BIGINT").option("basePath", base)
    try:
        return reader.parquet(f"{base}/{column}={{{','.join(map(str, values))}}}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {column} BIGINT")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder not used before, in the checkpoint folder that all executors share.

    A local session that names none gets a temporary one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="stayframe-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
