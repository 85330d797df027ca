"""CSV exchange files: read with inferred or declared types, write losslessly.

CSV is only the exchange format; tables are stored as Parquet.  Writing
keeps leading and trailing spaces (Spark's CSV writer trims them by
default), quotes fields that need it and doubles quotes inside fields, so a
file written here reads back value for value with :func:`read_csv_typed`.
Nulls are written as empty unquoted fields and empty strings as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header and let Spark infer column types from the text.

    Inference costs one extra pass over the files and types every column
    from all of its values, so a single stray value turns a column into
    strings; prefer :func:`read_csv_typed` for production reads.  Large files
    are split among tasks, unless ``multi_line`` says that quoted fields may
    hold line breaks: then one task reads each file.
    """
    return (spark.read.options(**_COMMON).option("inferSchema", "true")
            .option("multiLine", str(multi_line).lower()).csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header and a declared schema (column names must match the header)."""
    # an empty unquoted field is null and a quoted "" is the empty string; the
    # null marker is set to a character that never occurs so "" is not taken for it
    return (spark.read.options(**_COMMON).option("multiLine", "true")
            .option("nullValue", "\u0000")
            .option("enforceSchema", "false").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .schema(schema).csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header, replacing any earlier output at ``path``.

    Array columns must be converted to text first (see
    :func:`reelflow.functions.text.join_ids`).  ``single_file`` gathers the
    output into one file, for small exchange tables only.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").options(**_COMMON)
     .option("quoteAll", "false").option("escapeQuotes", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))
    return path


def with_text_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace array-of-id columns by their space-joined text."""
    from reelflow.functions.text import join_ids
    return df.select([join_ids(c).alias(c) if c in columns else F.col(c) for c in df.columns])
