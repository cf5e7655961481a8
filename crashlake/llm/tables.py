"""Reading the input tables of the training-data jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import crashlake


def share_package(spark: SparkSession) -> None:
    """Lets Python workers on this machine import the package from where this process did.

    A cluster gets the package with ``--py-files`` as usual.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(crashlake.__file__).parents[1]))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
