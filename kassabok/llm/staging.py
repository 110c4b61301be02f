"""Intermediate tables, and Python steps in small batches.

Tables go to the folder that spark.checkpoint.dir names.

A written table cuts the lineage: if an executor is lost later, its work starts again from
the table and not from the corpus. Compressed Parquet takes less room than a checkpoint of
rows. Tables stay after the run; clear the folder like any checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from kassabok.session import work_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write df to a new folder under the shared checkpoint folder and read it back."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """mapInArrow with batches of at most 8 MB, so that long texts don't add up in a worker.

    The session keeps this batch size for later steps."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return df.mapInArrow(function, schema)
