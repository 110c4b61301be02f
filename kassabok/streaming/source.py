"""The stream of submissions that arrive as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassabok.sources.schemas import ALL_TABLES
from kassabok.sources.tables import table_path


def submission_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, table: str = "tx_submissions"
) -> DataFrame:
    """Read a table of submissions under root as a stream with its declared schema. The table
    may be one Parquet file or a folder that keeps receiving files; a glob covers both."""
    path = table_path(root, table)
    reader = spark.readStream.schema(ALL_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
