"""The landing folders that streams read from: manifests, and the rows that each manifest row announces.

Rows are written first, manifests once their rows are complete. What arrives together
shares one folder ``bundle=<name>/``, which the manifests' ``bundle`` column names, so the
number of files follows the amount of data and not the number of arrivals. An arrival
without a bundle has its rows in a folder of its own, ``<id column>=<id>/``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.sources.tables import read_partitions

BUNDLE = "bundle STRING"


def land(manifests: DataFrame, rows: DataFrame, key: str, manifests_path: str, rows_path: str) -> None:
    """Put arrivals in place as one bundle: those of ``rows`` whose ``key`` is among the manifests, then the manifests."""
    bundle = uuid.uuid4().hex
    rows.join(manifests.select(key), key, "left_semi").write.parquet(f"{rows_path}/bundle={bundle}")
    manifests.withColumn("bundle", F.lit(bundle)).write.mode("append").parquet(manifests_path)


def arrivals(manifests: DataFrame, key: str) -> DataFrame:
    """One manifest row for each ``key``, with its bundle."""
    named = manifests if "bundle" in manifests.columns else manifests.withColumn("bundle", F.lit(None).cast("string"))
    return named.dropDuplicates([key])


def read_landed(spark: SparkSession, path: str, key: str, batch: DataFrame, schema: str) -> DataFrame:
    """The rows of a batch of :func:`arrivals`. Folders of other arrivals are neither listed nor read."""
    single = [r[key] for r in batch.where("bundle IS NULL").select(key).collect()]  # one number for each folder
    bundles = [r.bundle for r in batch.where("bundle IS NOT NULL").select("bundle").distinct().collect()]
    alone = read_partitions(spark, path, key, single, schema)
    if not bundles:
        return alone
    together = spark.read.schema(f"{schema}, {key} BIGINT, {BUNDLE}").option("basePath", path).parquet(*[f"{path}/bundle={b}" for b in bundles])
    together = together.join(batch.select(key, "bundle"), [key, "bundle"], "left_semi").select(*alone.columns)
    return alone.unionByName(together) if single else together
