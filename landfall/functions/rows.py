"""Row selection that keeps wide parse projections intact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)``, evaluated after ``df``'s own projection.

    Catalyst pushes a filter below the projections that define its columns by
    substituting their expressions.  For the record parsers that would copy the
    whole JSON parse into the filter once per reference, re-parsing each line
    dozens of times and overflowing generated code.  Referencing a
    non-deterministic column (the partition id, always >= 0) in the condition
    keeps the filter above the projection, where it reads computed columns.
    """
    marker = "__partition"
    return (df.withColumn(marker, F.spark_partition_id())
              .where(condition & (F.col(marker) >= 0))
              .drop(marker))


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Spread an under-partitioned input over the cluster's cores before heavy row work.

    A large input arrives in at least as many partitions as there are cores and
    is returned unchanged, with no shuffle.  A small one (a single Parquet row
    group, say) would run its parsing or payload coding in one task, so it is
    dealt round-robin into ``per_core`` partitions per core.  So is every
    micro-batch of a stream, whose size is not known beforehand.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * per_core)
