"""Stored tables that are replaced key by key, each time in a single step.

A replacement is first written in full beside what it replaces, as a new version of its
keys. Then one small file lists the version that each key now has, and readers follow the
newest such list. A run that stops anywhere before that file appears changes nothing, and
whoever reads meanwhile sees the old rows, whole.

Layout: ``versions/version=<id>/part=<n>/`` holds rows, dealt by their first key into a fixed
number of parts, so that files don't multiply with the keys; ``lists/number=<n>/`` holds the
version of each key. Versions and lists that the newest list does not name are never read
again; they stay until the owner of the storage removes them. There is one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.sources.tables import clustered_for_write, read_if_exists

PARTS = 64


@dataclass
class VersionedTable:
    """A table under ``path`` whose rows are replaced for whole values of ``keys``."""

    path: str
    schema: str  # of all columns but the keys
    keys: str = "hotel_id BIGINT"

    @property
    def key_names(self) -> list[str]:
        return [key.split()[0] for key in self.keys.split(", ")]

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key_names[0]), F.lit(PARTS)).cast("int").alias("part")

    def _number(self, spark: SparkSession) -> int:
        lists = read_if_exists(spark, f"{self.path}/lists", f"{self.keys}, version STRING, number BIGINT")
        return lists.agg(F.max("number")).first()[0] or 0

    def _listed(self, spark: SparkSession, number: int) -> DataFrame:
        return read_if_exists(spark, f"{self.path}/lists/number={number}", f"{self.keys}, version STRING")

    def _load(self, spark: SparkSession, folders: Iterable[str], listed: DataFrame) -> DataFrame:
        """Of the rows in some folders, those that are of their key's listed version."""
        columns = f"{self.schema}, {self.keys}"
        if not folders:
            return spark.createDataFrame([], columns)
        base = f"{self.path}/versions"
        found = spark.read.schema(f"{columns}, version STRING, part INT").option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])
        return found.join(listed, [*self.key_names, "version"], "left_semi").drop("version", "part")

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows as of now."""
        listed = self._listed(spark, self._number(spark))
        # One name for each version still in use, as a listing of the table's folders would give.
        versions = [r.version for r in listed.select("version").distinct().collect()]
        return self._load(spark, [f"version={v}" for v in versions], listed)

    def read_few(self, spark: SparkSession, values: list[int]) -> DataFrame:
        """The rows with some values of the first key. Parts that hold none of them are neither listed nor read."""
        wanted = spark.createDataFrame(pa.table({self.key_names[0]: pa.array(values, pa.int64())}))
        listed = self._listed(spark, self._number(spark)).join(wanted, self.key_names[0], "left_semi")
        parts = listed.select("version", self._part()).distinct().collect()
        return self._load(spark, [f"version={r.version}/part={r.part}" for r in parts], listed)

    def replace(self, rows: DataFrame, keys: DataFrame) -> None:
        """Make ``rows`` the content of all ``keys``; a key without rows is left with none. Other keys stay as they are.

        ``rows`` may come from this table.
        """
        spark = rows.sparkSession
        version, number = uuid.uuid4().hex, self._number(spark)
        folder = f"{self.path}/versions/version={version}"
        columns = spark.createDataFrame([], f"{self.schema}, {self.keys}").columns
        clustered_for_write(rows.select(*columns, self._part()), ["part"]).write.partitionBy("part").parquet(folder)
        written = read_if_exists(spark, folder, f"{self.schema}, {self.keys}").select(*self.key_names).distinct()
        others = self._listed(spark, number).join(keys, self.key_names, "left_anti")
        self._switch(others.unionByName(written.withColumn("version", F.lit(version))), number + 1)

    def _switch(self, listed: DataFrame, number: int) -> None:
        # One file, which Spark moves into place when it is whole: readers see all of it or nothing.
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/lists/number={number}")
