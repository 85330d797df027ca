"""Global ranking without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
partition.  :func:`global_rank` numbers rows 1..n in a total order instead by
range-partitioning on the sort key, sorting within partitions, checkpointing
(range boundaries come from sampling, so the layout is pinned before it is
counted), and adding per-partition offsets: each task numbers only its own
rows, and the driver sees one count per partition.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``rank_col`` following ``order`` (a total order is the caller's job)."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    counts = dict(laid_out.groupBy("_pid").count().collect())
    offsets, running = {}, 0
    for pid in sorted(counts):
        offsets[pid] = running
        running += counts[pid]

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            base = offsets.get(int(pdf["_pid"].iloc[0]), 0) + seen
            pdf[rank_col] = range(base + 1, base + 1 + len(pdf))
            seen += len(pdf)
            yield pdf

    schema = T.StructType(laid_out.schema.fields + [T.StructField(rank_col, T.IntegerType())])
    return laid_out.mapInPandas(number, schema).drop("_pid")
