"""Readers for the movie-ratings tables, with declared column types.

Each table is read from ``{root}/{name}.parquet``.  Columns are selected by
name and cast to the declared types, so a file with extra columns or a
different integer width still yields the schema the operators expect, and
Parquet only decodes the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of each input table: column name -> Spark SQL type.
SCHEMAS: dict[str, dict[str, str]] = {
    "genres": {"genre_id": "bigint", "name": "string"},
    "movies": {"movie_id": "bigint", "title": "string", "genres": "string"},
    "links": {"movie_id": "bigint", "imdb_id": "string", "tmdb_id": "string"},
    "ratings": {"user_id": "bigint", "movie_id": "bigint", "rating": "double",
                "rated_at": "timestamp", "ingested_at": "timestamp"},
    "tags": {"user_id": "bigint", "movie_id": "bigint", "tag": "string",
             "tagged_at": "timestamp"},
    "rating_lines": {"source_file": "string", "line_no": "bigint", "line": "string"},
    "rec_requests": {"request_id": "bigint", "user_id": "bigint", "terms": "array<string>",
                     "n": "int", "requested_at": "timestamp"},
    "user_factors": {"user_id": "bigint", "features": "array<float>"},
    "item_factors": {"movie_id": "bigint", "features": "array<float>"},
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared columns and types."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS[name]
    return df.select([F.col(c).cast(t).alias(c) for c, t in schema.items()])


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream (new Parquet files become new rows)."""
    reader = spark.readStream.schema(spark.read.parquet(table_path(root, name)).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(table_path(root, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name].items()])


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).ratings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
