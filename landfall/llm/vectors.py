"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors at each node by a random direction; vectors near
the split go to both sides, so close neighbours seldom part.  Vectors are
compared only within the leaves, and a pair missed by one tree is found by
another.  The splits are fitted on a bounded sample; all vectors are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.shared import connected_components, deal_buckets, merge_links, stored, work_folder

TREES = 6
#: Vectors that the splits are fitted on at most.
FIT_VECTORS = 20_000
#: Vectors that a leaf should hold, over all labels.
LEAF_VECTORS = 500
#: How near a split a vector goes to both sides, as a share of the distance between two vectors at the least cosine.
SPILL = 0.375
#: Splits are fitted to the vectors in a node while the sample has this many there.
FITTED = 32
#: Leaves and components with more vectors than this are dealt to several tasks.
BUCKET_VECTORS = 8_000
#: Rows of a bucket that are compared at once.
BLOCK = 1_024


@dataclass
class Split:
    """A node that parts vectors by their projection on a direction."""

    direction: np.ndarray
    at: float
    spill: float
    below: Split | None
    above: Split | None


def grow(sample: np.ndarray, share: float, rng: np.random.Generator, least: float = 0.93) -> Split | None:
    """Split at random directions until a leaf holds at most ``share`` of the vectors.

    Where the sample runs out, all nodes of a level share one split, so that
    leaves stay small in tables of any size and the tree does too.
    """
    spill = SPILL * float(np.sqrt(2 - 2 * least))

    def split(own: np.ndarray, direction: np.ndarray, below: Split | None, above: Split | None) -> Split:
        return Split(direction, float(np.median(own @ direction)), spill, below, above)

    rest = None
    for _ in range(int(np.ceil(-np.log2(min(share * len(sample) / FITTED, 1))))):
        rest = split(sample, rng.standard_normal(sample.shape[1]), rest, rest)

    def fitted(own: np.ndarray, share: float) -> Split | None:
        if share >= 1:
            return None
        if len(own) < FITTED:
            return rest
        direction = rng.standard_normal(own.shape[1])
        seen = own @ direction
        if seen.min() == seen.max():
            return None
        low = seen < np.median(seen)
        return split(own, direction, fitted(own[low], share * 2), fitted(own[~low], share * 2))

    return fitted(sample, share)


def leaves(tree: Split | None, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each leaf reached, with the positions of the vectors in it."""
    todo = [(tree, 1, np.arange(len(vectors)))]
    while todo:
        node, number, rows = todo.pop()
        if node is None:
            yield number, rows
        elif len(rows):
            seen = vectors[rows] @ node.direction
            todo += [(node.below, 2 * number, rows[seen < node.at + node.spill]),
                     (node.above, 2 * number + 1, rows[seen >= node.at - node.spill])]


def unit_rows(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as unit vectors in double precision."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The whole buckets of a partition that is sorted by its first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        ends = [*(np.nonzero(np.diff(keys))[0] + 1), len(keys)]
        start = 0
        for end in ends:
            if end == start:
                continue
            if held and held[0].column(0)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _near(vectors: np.ndarray, parts: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``i < j`` of near vectors, block by block; with parts, only between the two."""
    for a in range(0, len(vectors), BLOCK):
        for b in range(a, len(vectors), BLOCK):
            i, j = np.nonzero(vectors[a:a + BLOCK] @ vectors[b:b + BLOCK].T >= least)
            i, j = i + a, j + b
            wanted = (i < j) & ((parts[i] < 0) | (parts[i] != parts[j]))
            yield i[wanted], j[wanted]


def _parts(column: pa.Array) -> np.ndarray:
    return column.fill_null(-1).to_numpy(zero_copy_only=False)


def near_vectors(table: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """``(id, n_links, component)`` of every vector, linked at a cosine of ``least`` or more.

    Only vectors with the same label and length are compared.  Vectors that are
    null, empty, zero or hold a null or non-finite value, and rows without a label
    or an id, link with nothing and are their own component.  Equal vectors all
    link; they are compared once.  An empty table gives an empty result.
    """
    folder = work_folder(table.sparkSession, "vectors")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    sound = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    sound = F.coalesce(sound, F.lit(False))
    nodes = stored(rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                   f"{folder}/nodes")
    by_leaf = stored(_indexed(nodes, least), f"{folder}/leaves")
    links = _sorted(deal_buckets(by_leaf, BUCKET_VECTORS)).mapInArrow(_links(least), "a long, b long")
    components = connected_components(links, folder)
    grouped = nodes.join(components, nodes.id == components.node, "left") \
        .select(F.coalesce("component", "id").alias("component"), "id", "label", "vector", "copies")
    grouped = stored(grouped, f"{folder}/components")
    linked = components.select("component").distinct()
    counts = _sorted(deal_buckets(grouped.join(linked, "component", "left_semi")
                                  .select(F.col("component").alias("bucket"), "id", "vector", "copies"), BUCKET_VECTORS)) \
        .mapInArrow(_counts(least), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = grouped.join(counts, "id", "left") \
        .select("label", "vector", "component", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.where(sound).join(found, ["label", "vector"]).select("id", "n_links", "component") \
        .union(rows.where(~sound).select("id", F.lit(0).cast("long"), "id"))


def _sorted(dealt: DataFrame) -> DataFrame:
    return dealt.repartition("bucket").sortWithinPartitions("bucket")


def _indexed(nodes: DataFrame, least: float) -> DataFrame:
    """``(bucket, id, vector)``: each vector under the leaves it reaches, apart by label and length."""
    sizes = {r.size: r["count"] for r in nodes.groupBy(F.size("vector").alias("size")).count().collect()}
    forest = {}
    for size, count in sizes.items():
        sample = nodes.where(F.size("vector") == size).orderBy(F.xxhash64("id")).limit(FIT_VECTORS).select("vector").toArrow()
        sample = unit_rows(sample.column(0).combine_chunks())
        forest[size] = [grow(sample, LEAF_VECTORS / count, np.random.default_rng(tree), least) for tree in range(TREES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(lengths):
                own = batch.filter(pa.array(lengths == size))
                vectors = unit_rows(own.column(1))
                for number, tree in enumerate(forest[int(size)]):
                    for leaf, rows in leaves(tree, vectors):
                        if len(rows):
                            part = own.take(pa.array(rows))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(rows), number, dtype=np.int64)), pa.array([str(leaf)] * len(rows)),
                                 *part.columns], ["tree", "leaf", "id", "vector", "label"])

    kind = nodes.schema["label"].dataType.simpleString()
    element = nodes.schema["vector"].dataType.simpleString()
    placed = nodes.select("id", "vector", "label").mapInArrow(run, f"tree long, leaf string, id long, vector {element}, label {kind}")
    return placed.select(F.xxhash64("tree", "leaf", F.size("vector"), "label").alias("bucket"), "id", "vector")


def _links(least: float):
    """The links inside each bucket, as a spanning forest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            ids = bucket.column(1).to_numpy()
            roots = np.arange(len(ids))
            if len(ids) > 1:
                for i, j in _near(unit_rows(bucket.column(2)), _parts(bucket.column(3)), least):
                    roots = merge_links(roots, i, j)
            linked = roots != np.arange(len(ids))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])

    return run


def _counts(least: float):
    """How many other vectors, copies included, each vector of a bucket links with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            ids, copies = bucket.column(1).to_numpy(), bucket.column(3).to_numpy()
            found = np.zeros(len(ids), dtype=np.int64)
            for i, j in _near(unit_rows(bucket.column(2)), _parts(bucket.column(4)), least):
                np.add.at(found, i, copies[j])
                np.add.at(found, j, copies[i])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], ["id", "n"])

    return run


def embeddings_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups among all embeddings of the same label, at a cosine of 0.93 or more."""
    found = near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
