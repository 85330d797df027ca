"""Reading stored tables that may not exist yet, and writing a job's several results together."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelflow.session import fresh_path


def read_if_written(spark: SparkSession, path: str, schema: str | StructType | None = None, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure is raised: taking an unreadable table for an empty one would lose its rows
    with the next write.
    """
    reader = spark.read.options(**options)
    try:
        return (reader.schema(schema) if schema else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_outputs(spark: SparkSession, job: str, folder: str | None, **tables: DataFrame) -> DataFrame:
    """Writes each table as ``folder/name`` (default: a new folder for the job); returns the first."""
    folder = folder or fresh_path(spark, job)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{next(iter(tables))}")


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once as Parquet in the shared work folder and read back.

    Cuts the lineage: a lost executor costs no recomputation, and values that could differ between
    two computations are fixed from here on.
    """
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
