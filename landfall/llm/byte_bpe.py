"""Byte-level BPE encoding by tiktoken with a local rank file, and decoding back to raw bytes.

Long texts are cut first where a split pattern match always ends, so that no
single call has to take a whole book; the ids are those of the uncut text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the parts that are merged on their own, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded in one call, up to the next safe boundary.
PART_CHARS = 100_000
#: A space after a letter, digit or common mark: whatever the pattern matches ends before it.
SAFE_BOUNDARY = re.compile(r"(?<=[\w.,;:!?)\"']) ")

_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once in each Python worker."""
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                             special_tokens={})
    return _encodings[path]


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries into parts of at least ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` of each text: its token ids as packed little-endian unsigned 32-bit integers.

    Strings of special tokens are ordinary text.  A null text counts as empty and
    has no ids; repeated rows and null ids give one row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            ids = [b"".join(np.array(encode(part), dtype="<u4").tobytes() for part in safe_parts(text.as_py() or ""))
                   for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, "id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``(id, ids, content)``: the raw bytes that each row's packed ids stand for, valid UTF-8 or not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(ranks).decode_bytes
        for batch in batches:
            content = [decode(np.frombuffer(ids.as_py() or b"", dtype="<u4").tolist()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content, pa.binary())], ["id", "ids", "content"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids binary, content binary")


def documents_byte_bpe(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of all documents' ids and of the bytes that these decode to.

    ``tokenizers`` is the folder of the vocabulary files, by default that in ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks), ranks)
    return decoded.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))
