"""Read the warehouse tables of one folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vintagelake import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Giving the schema avoids a footer scan for inference and keeps column
    types stable; Parquet column pruning and filter pushdown still apply.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """The six tables of a warehouse folder, read lazily."""

    spark: SparkSession
    folder: str

    @cached_property
    def responses(self) -> DataFrame:
        return read_table(self.spark, self.folder, "api_responses")

    @cached_property
    def raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "raw_observations")

    @cached_property
    def facts(self) -> DataFrame:
        return read_table(self.spark, self.folder, "fact_observations")

    @cached_property
    def dim(self) -> DataFrame:
        return read_table(self.spark, self.folder, "dim_series")

    @cached_property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.folder, "series_catalog")

    @cached_property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "pipeline_runs")
