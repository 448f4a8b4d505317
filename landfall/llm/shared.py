"""Shared working folders, stored intermediate tables and connected components."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder that the driver and all executors see.

    It lies under ``spark.checkpoint.dir``, or under the warehouse location in
    sessions that set no checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/_work"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and return it as read back, with its lineage cut."""
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has long columns ``a`` and ``b``; the result has one row
    ``(node, component)`` for each node that is not itself the smallest of its
    component.  Large-star and small-star steps alternate until nothing changes,
    so the number of rounds grows with the logarithm of the longest chain, and
    every round is two joins and aggregates over the edges.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), f"{folder}/edges-0")
    state, turn = _state(edges), 0
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, f"{folder}/large-{turn}")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest).distinct())
        turn += 1
        edges = stored(small, f"{folder}/edges-{turn}")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def deal_buckets(keyed: DataFrame, limit: int) -> DataFrame:
    """Cut every bucket of more than ``limit`` rows, so that no task gets a large one whole.

    ``keyed`` has a long ``bucket`` and a unique ``id`` in it.  A large bucket is
    dealt into chunks, and every pair of chunks becomes a bucket of its own.  The
    added column ``part`` is null for rows whose pairs all count, and the row's
    chunk where only pairs between the two chunks do.
    """
    large = keyed.groupBy("bucket").count().where(F.col("count") > limit) \
        .select("bucket", F.ceil(F.col("count") / limit).cast("long").alias("chunks"))
    own = F.pmod(F.xxhash64("id"), F.coalesce("chunks", F.lit(1)))
    split = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda other: F.struct(
        F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)).alias("bucket"),
        F.when(own != other, own).alias("part")))
    whole = F.array(F.struct("bucket", F.lit(None).cast("long").alias("part")))
    rest = [c for c in keyed.columns if c != "bucket"]
    return keyed.join(large, "bucket", "left") \
        .select(F.explode(F.when(F.col("chunks").isNull(), whole).otherwise(split)).alias("_to"), *rest) \
        .select("_to.bucket", *rest, "_to.part")


def merge_links(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union ``i`` and ``j`` pairwise; ``roots`` maps each position to the smallest of its set."""
    while True:
        a, b = roots[i], roots[j]
        apart = a != b
        if not apart.any():
            return roots
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up
