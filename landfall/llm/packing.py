"""Packing of tokenized documents into sequences of fixed length, by concatenating and cutting.

The first pass encodes the documents and notes each one's place within its
partition.  Prefix sums over the partitions' token totals, one row each, then
give every document its place in the concatenation of all documents, and the
second pass cuts it at the sequence boundaries.  No document moves between
tasks, and only the last sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.shared import stored, work_folder
from landfall.llm.tokens import word_encoder

#: The id that ends each document.
END_ID = 2
PLACED = "id long, part int, start long, length long, tokens binary"
PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _place_tokens(path: str, end_id: int):
    """Encode documents and number their tokens through the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for batch in batches:
            tokens = [encoder.encode(text.as_py() or "") + end for text in batch.column(1)]
            lengths = np.array([len(t) for t in tokens], dtype=np.int64) // encoder.dtype.itemsize
            ends = start + np.cumsum(lengths)
            start = int(ends[-1]) if len(ends) else start
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(tokens), part, dtype=np.int32)), pa.array(ends - lengths),
                 pa.array(lengths), pa.array(tokens, pa.binary())], ["id", "part", "start", "length", "tokens"])

    return run


def _cut_pieces(path: str, size: int):
    """Cut each document where the concatenation passes a multiple of ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = word_encoder(path).dtype
        for batch in batches:
            rows: list[list] = [[] for _ in range(7)]
            for doc, first, length, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                ids, at = np.frombuffer(tokens, dtype=dtype).astype("<u4"), 0
                while at < length:
                    sequence, offset = divmod(first + at, size)
                    taken = min(size - offset, length - at)
                    piece = (doc, at, taken, ids[at:at + taken].tobytes(), length, sequence, offset)
                    for column, value in zip(rows, piece):
                        column.append(value)
                    at += taken
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(rows, types)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = END_ID, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """The pieces of all documents in sequences of ``size`` tokens.

    Each document is its text's ids by the ``tokenizer`` file, then ``end_id``.
    Returns one row per piece: ``id, start`` (of the piece in its document),
    ``length, ids`` (packed little-endian unsigned 32-bit), ``doc_tokens``, and
    ``sequence_id, offset`` of its place.  A null text counts as empty and packs
    as its end id; repeated rows are packed each; null ids stay null; an empty
    table gives no pieces.
    """
    folder = work_folder(docs.sparkSession, "packing")
    placed = stored(docs.select(F.col(id_col).cast("long").alias("id"), text_col)
                    .mapInArrow(_place_tokens(tokenizer, end_id), PLACED), f"{folder}/tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("length").alias("total")) \
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    # One row for each task of the first pass, whatever the size of the input.
    return placed.join(F.broadcast(totals), "part") \
        .select("id", (F.col("before") + F.col("start")).alias("first"), "length", "tokens") \
        .mapInArrow(_cut_pieces(tokenizer, size), PIECES)


def documents_packed(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's ids.

    ``tokenizers`` is the folder of the vocabulary files, by default that in ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
