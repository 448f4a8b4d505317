"""Removal of passages that repeat across documents, by counting hashes of all word windows.

Documents are dealt into blocks.  Each block hashes every window of a fixed
number of words and sends its distinct hashes, each with the smallest document
id that has it there, to buckets by hash range.  A bucket finds the smallest id
over all blocks and answers each block with one bit per hash: whether a smaller
document elsewhere has the window.  The block then marks the words under
repeated windows, and marks that touch merge into intervals.

A hash comes at most once from each block, so a passage that stands in a third
of all documents is no heavier to count than any other.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text hashed at once, and windows counted at once; each sets how many tasks share the work.
BLOCK_BYTES = 8 << 20
BUCKET_WINDOWS = 2 << 20
#: The base of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
HASHED = "block long, bucket long, hashes binary, owners binary"
ANSWERED = "block long, bucket long, repeated binary"
CLEANED = "id long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, text string"
#: Stands for a null document id, which counts as larger than all others.
NO_ID = np.iinfo(np.int64).max


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of all windows of ``size`` words."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(BASE, len(words)), dtype=np.uint64)])
    hashes = (sums[size:] - sums[:count]) * _powers(INVERSE, count)
    # The low bits of the sum depend on few bits of the words; mix them into those that choose the bucket.
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _planes(values: np.ndarray) -> bytes:
    """Eight-byte integers with all first bytes first, then all second ones; shuffles compress these better."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(planes: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(dtype).ravel()


class Block:
    """The windows of a block's documents: each one's place among the sorted distinct hashes."""

    def __init__(self, table: pa.Table, size: int, buckets: int):
        self.ids = table["id"]
        owners = self.ids.fill_null(NO_ID).to_numpy()
        self.texts = [text.as_py() for text in table["text"]]
        hashes = [window_hashes(text.split(), size) for text in self.texts]
        self.counts = np.array([len(h) for h in hashes], dtype=np.int64)
        self.owner = np.repeat(owners, self.counts)
        self.distinct, self.place = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
        self.first = np.full(len(self.distinct), NO_ID, dtype=np.int64)
        np.minimum.at(self.first, self.place, self.owner)
        edges = np.array([(2**64 * b + buckets - 1) // buckets for b in range(1, buckets)], dtype=np.uint64)
        self.bounds = np.concatenate([[0], np.searchsorted(self.distinct, edges), [len(self.distinct)]])


def _hash_block(size: int, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        block = Block(table, size, buckets)
        parts = [(b, slice(*block.bounds[b:b + 2])) for b in np.flatnonzero(np.diff(block.bounds))]
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
            "bucket": pa.array([b for b, _ in parts], pa.int64()),
            "hashes": pa.array([_planes(np.diff(block.distinct[at], prepend=np.uint64(0))) for _, at in parts],
                               pa.binary()),
            "owners": pa.array([_planes(block.first[at]) for _, at in parts], pa.binary())})

    return run


def _find_repeats(table: pa.Table) -> pa.Table:
    """For every block's hashes, whether a document with a smaller id has them in another block."""
    parts = [np.cumsum(_from_planes(h.as_py(), np.uint64), dtype=np.uint64) for h in table["hashes"]]
    owners = np.concatenate([_from_planes(o.as_py(), np.int64) for o in table["owners"]])
    hashes = np.concatenate(parts)
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    lowest = np.repeat(np.minimum.reduceat(owners[order], starts), np.diff(np.append(starts, len(hashes))))
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[order] = lowest < owners[order]
    ends = np.cumsum([len(p) for p in parts])
    bits = [np.packbits(part).tobytes() for part in np.split(repeated, ends[:-1])]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "repeated": pa.array(bits, pa.binary())})


def _clean_block(size: int, buckets: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts, size, buckets)
        repeated = np.zeros(len(block.distinct), dtype=bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["repeated"]):
            low, high = block.bounds[bucket:bucket + 2]
            repeated[low:high] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=high - low)
        hits = repeated[block.place] | (block.first[block.place] < block.owner)
        rows: list[list] = [[] for _ in range(4)]
        for text, own in zip(block.texts, np.split(hits, np.cumsum(block.counts)[:-1])):
            words = text.split()
            # Each repeated window opens a removal at its first word and closes it after its last.
            change = np.zeros(len(words) + 1, dtype=np.int64)
            at = np.flatnonzero(own)
            change[at] += 1
            change[at + size] -= 1
            removed = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(-1, 2)
            kept = [words[i] for i in np.flatnonzero(~removed)] if len(at) else words
            spans = [{"start": a, "end": b} for a, b in edges.tolist()]
            for column, value in zip(rows, (len(words), len(words) - len(kept), spans, b" ".join(kept).decode())):
                column.append(value)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({"id": block.ids, "n_words": pa.array(rows[0], pa.int64()),
                         "n_removed": pa.array(rows[1], pa.int64()), "spans": pa.array(rows[2], pa.list_(span)),
                         "text": pa.array(rows[3], pa.string())})

    return run


def drop_repeated_passages(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text",
                           block_bytes: int = BLOCK_BYTES, bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """Documents without the passages that a document with a smaller id has too.

    Words are separated by ASCII white space.  A word goes if it lies in a
    window of ``size`` words that also stands in a document with a smaller id,
    as the table was given.  Returns one row per document: ``id, n_words,
    n_removed, spans`` (of removed words, from ``start`` to before ``end``) and
    ``text``, the kept words joined by spaces.  A null text has no words.  Rows
    with the same id don't remove each other's words; a null id counts as larger
    than all others.  An empty table gives an empty result.

    Windows are told apart by 64-bit hashes, so two different ones pass for the
    same with a chance of 1 in 2**64 for each pair compared.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # Words take four bytes or more on average in most languages; smaller buckets do no harm.
    buckets = total // 4 // bucket_windows + 1
    blocks = total // block_bytes + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    answers = dealt.groupBy("block").applyInArrow(_hash_block(size, buckets), HASHED) \
        .groupBy("bucket").applyInArrow(_find_repeats, ANSWERED)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_clean_block(size, buckets), CLEANED)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 or more words that an earlier one has."""
    cleaned = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
