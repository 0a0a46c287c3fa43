"""Read input tables with their declared schemas.

``Tables`` resolves a table name to a lazy DataFrame under one folder of
Parquet files (``<root>/<name>.parquet``) or a folder of part files
(``<root>/<name>``).  Reading with the declared schema means a drifted file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(root: str, name: str) -> str:
    p = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(p):
        return p
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(root, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Registry seed as CSV with a header row; ``enabled`` stays raw text."""
    return (spark.read.schema(schemas.REGISTRY_RAW)
            .option("header", True).option("mode", "FAILFAST").csv(path))


class Tables:
    """Named input tables under one root, read once per job."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._find(name)
        return self._cache[name]

    def in_catalog(self, name: str) -> bool:
        """Whether ``name`` is a catalog table or view and no table of the folder."""
        try:
            read_table(self.spark, self.root, name)
            return False
        except AnalysisException:
            return name not in schemas.TABLES and self.spark.catalog.tableExists(name)

    def _find(self, name: str) -> DataFrame:
        """The table in the folder, else the catalog table or view of that name."""
        return self.spark.table(name) if self.in_catalog(name) else read_table(self.spark, self.root, name)
