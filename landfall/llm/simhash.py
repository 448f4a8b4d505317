"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that share two of ``max_bits + 2`` bit blocks meet in one bucket,
which every pair within ``max_bits`` does.  Inside a bucket the fingerprints
are stored vertically, one bit plane per fingerprint bit, and the distances of
64 fingerprints at a time are counted by carry-save adders on whole words.
Words whose distances have all passed the limit are abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.shared import connected_components, deal_buckets, merge_links, stored, work_folder

BITS = 64
ALL = np.uint64(2**64 - 1)
#: Rows that are compared with the rest of their bucket at once.
TILE = 256
#: Bit planes that are counted before words beyond the limit are dropped.
FIRST_PLANES = 24
#: Buckets with more fingerprints than this are dealt to several tasks.
BUCKET_ROWS = 20_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text's word shingles; A-Z are lower-cased, no words give zero.

    A bit is one if it is set in over half of the shingles' XXH64 hashes (seed 42).
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 50_000):
        part = tokens[at:min(at + 50_000, n) + words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words)))) if len(tokens) >= words else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every document, the 64 bits as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(compute, "id long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``b`` holds bit ``b`` of all values, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _count(counters: list[np.ndarray], over: np.ndarray, level: int, carry: np.ndarray) -> None:
    """Add one bit of weight ``2 ** level`` to each lane; lanes that overflow are marked in ``over``."""
    for counter in counters[level:]:
        rest = counter & carry
        counter ^= carry
        carry = rest
    over |= carry


def _count_planes(diffs: list[np.ndarray], counters: list[np.ndarray], over: np.ndarray) -> None:
    """Add up to three difference planes through one carry-save adder."""
    if len(diffs) < 3:
        for diff in diffs:
            _count(counters, over, 0, diff)
        return
    a, b, c = diffs
    half = a ^ b
    _count(counters, over, 0, half ^ c)
    _count(counters, over, 1, (a & b) | (half & c))


def near_pairs(queries: np.ndarray, others: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of all fingerprints that differ in at most ``max_bits`` bits."""
    planes = bit_planes(others)
    asked = np.where((queries[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1), ALL, np.uint64(0))
    shape, width = (len(queries), planes.shape[1]), max_bits.bit_length()
    start = 2**width - 1 - max_bits  # the counters overflow at the first bit beyond the limit
    counters = [np.full(shape, ALL if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
    over = np.zeros(shape, dtype=np.uint64)
    for b in range(0, FIRST_PLANES, 3):
        _count_planes([planes[k][None, :] ^ asked[k][:, None] for k in range(b, b + 3)], counters, over)
    i, w = np.nonzero(over != ALL)
    counters, over = [c[i, w] for c in counters], over[i, w]
    for b in range(FIRST_PLANES, BITS, 3):
        _count_planes([planes[k][w] ^ asked[k][i] for k in range(b, min(b + 3, BITS))], counters, over)
        if (over == ALL).all():
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    hit, lane = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    j = w[hit] * 64 + lane
    real = j < len(others)
    return i[hit][real], j[real]


def _link_buckets(max_bits: int):
    """Links inside the buckets of a partition that is sorted by bucket, as a spanning forest."""
    def links(keys: np.ndarray, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        roots = np.arange(len(ids))
        for at in range(0, len(ids), TILE):
            end = np.searchsorted(keys, keys[min(at + TILE, len(ids)) - 1], "right")
            i, j = near_pairs(values[at:at + TILE], values[at:end], max_bits)
            roots = merge_links(roots, at + i[i < j], at + j[i < j])
        linked = roots != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, dtype=np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            if len(held[0]):
                whole = np.searchsorted(held[0], held[0][-1], "left")  # the last bucket may go on
                yield links(held[0][:whole], held[1][:whole], held[2][:whole].view(np.uint64))
                held = [h[whole:] for h in held]
        yield links(held[0], held[1], held[2].view(np.uint64))

    return run


def _buckets(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``(bucket, id, fingerprint)``: each fingerprint under every pair of its bit blocks."""
    edges = [round(BITS * k / (max_bits + 2)) for k in range(max_bits + 3)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in pair) for pair in combinations(range(max_bits + 2), 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keyed = nodes.select("id", "fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for n, m in enumerate(signed)))).alias("bucket"))
    return deal_buckets(keyed, BUCKET_ROWS).drop("part")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component)``: documents linked, directly or not, by near fingerprints.

    ``component`` is the smallest id of the group.  A null or empty text has the
    fingerprint zero, and links like any other.  Rows with a null id keep a null
    component and link nothing.  Repeated ids give one row each.  An empty table
    gives an empty result.
    """
    folder = work_folder(docs.sparkSession, "simhash")
    prints = stored(fingerprints(docs, id_col, text_col, words), f"{folder}/fingerprints")
    nodes = stored(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), f"{folder}/nodes")
    links = _buckets(nodes, max_bits).repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(_link_buckets(max_bits), "a long, b long")
    # One id can stand for several fingerprints where ids repeat.
    components = connected_components(links, folder)
    groups = nodes.join(components, nodes.id == components.node, "left") \
        .select("fingerprint", F.coalesce("component", "id").alias("component"))
    return prints.join(groups, "fingerprint", "left") \
        .select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """The documents with one, that of the smallest id, left of each group of near copies."""
    dropped = near_copies(docs, id_col, text_col, words, max_bits).where("id <> component").select(F.col("id").alias("_id"))
    return docs.join(dropped, docs[id_col] == dropped["_id"], "left_anti")


def documents_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, at most three differing bits."""
    found = near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
