"""Token ids on disk, compressed by a range coder that mixes predictions from the ids before.

Ids are coded in blocks that each start afresh and carry a checksum, so any
block can be read or found damaged on its own, given the tables before the first.
Within a block, the last id seen after the same two ids (order 2) and after the
same id (order 1) are predicted.  How far to trust a prediction is a mix of
estimates, by how often both have been right and by how the last ids went.  An
id that neither predicts is coded by how often such ids occur (order 0).
The likelihoods are counted over all blocks and stored once, as the tables.
All blocks of a segment are coded in step, one id of each at a time.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.shared import work_folder
from landfall.llm.tokens import word_encoder

#: Ids in a block.
BLOCK = 2_048
#: Ids after which a segment, which holds whole documents, is closed.
SEGMENT = 4_000_000
#: Contexts that a block remembers for each order.
SLOTS = 256
#: Ids, coded bytes and CRC-32 of the ids of a block.
HEADER = "<HII"
HEADER_SIZE = struct.calcsize(HEADER)
#: Version and bytes of the tables.
TABLES_HEADER = "<BI"
TABLES_HEADER_SIZE = struct.calcsize(TABLES_HEADER)
VERSION = 4
#: Likelihoods of which order is right are whole numbers out of 2 to this power, those of missed ids out of 2 to the next.
KIND_BITS, ID_BITS = 12, 18
SCALE_BITS = KIND_BITS + ID_BITS
#: What is known before an id: whether the guesses differ, how sure each is, and how the last four ids went.
CONTEXTS = 2 * 16 * 16
SEGMENTS = "part int, segment int, ids long, docs array<struct<id:long,length:long>>, content binary"


class BadBlock(ValueError):
    """A block whose ids do not match its checksum, or damaged tables."""


class Guesses:
    """What order 2 and order 1 predict for the next id of each block."""

    def __init__(self, blocks: int):
        # The id last seen in a slot, and above it how often in a row it was right.
        self.memory = np.zeros(2 * blocks * SLOTS, dtype=np.int32)
        self.own = np.arange(2 * blocks).reshape(2, blocks) * SLOTS
        self.slots = np.zeros((2, blocks), dtype=np.int64)
        self.last = self.before = np.zeros(blocks, dtype=np.int32)
        self.past = np.zeros(blocks, dtype=np.int64)

    def look(self) -> np.ndarray:
        """The context of the next ids; their predictions are in ``guess``."""
        self.slots[0] = self.last * 10_007 + self.before * 20_011 >> 3
        self.slots[1] = self.last
        self.slots &= SLOTS - 1
        self.slots += self.own
        self.known = self.memory[self.slots]
        self.guess = self.known & 65_535
        sure = self.known >> 16
        return ((self.guess[0] != self.guess[1]) * 16 + sure[0] * 4 + sure[1]) * 16 + self.past

    def learn(self, now: np.ndarray) -> np.ndarray:
        """Take in the next ids, and return which order was right."""
        right = self.guess == now
        self.memory[self.slots] = np.where(right, np.minimum(self.known + 65_536, self.known | 3 << 16), now)
        self.past = self.past * 2 & 15 | (right[0] | right[1])
        self.before, self.last = self.last, now
        return right


class Likelihoods:
    """Each symbol's share of the coder's scale.

    ``kinds`` has for each context the shares of order 2, of order 1 and of
    neither being right, and ``missed`` those of the ids that neither predicts.
    """

    def __init__(self, kinds: np.ndarray, missed: np.ndarray):
        self.kinds, self.missed = kinds.astype(np.int64), missed.astype(np.int64)
        self.kind_starts = (self.kinds.cumsum(axis=1) - self.kinds) << ID_BITS
        self.missed_starts = self.missed.cumsum() - self.missed

    @classmethod
    def counted(cls, kinds: np.ndarray, missed: np.ndarray) -> "Likelihoods":
        """From how often each kind came in each context, and each id among the missed ones."""
        grid = kinds.reshape(-1, 16, 3)
        by_trust, by_past = (grid.sum(axis=axis, keepdims=True) + 1 for axis in (1, 0))
        mixed = by_trust / by_trust.sum(axis=2, keepdims=True) + by_past / by_past.sum(axis=2, keepdims=True)
        # A context that was seen often speaks for itself.
        weights = grid + 4 * mixed
        return cls(_shares((weights / weights.sum(axis=2, keepdims=True)).reshape(-1, 3), np.ones((1, 3), dtype=np.int64), KIND_BITS),
                   _shares(missed[None] / max(missed.sum(), 1), np.sign(missed)[None], ID_BITS)[0])

    def pack(self) -> bytes:
        tables = zlib.compress(self.kinds.astype("<u2").tobytes() + self.missed.astype("<u4").tobytes())
        return struct.pack(TABLES_HEADER, VERSION, len(tables)) + tables

    @classmethod
    def unpack(cls, content: bytes) -> tuple["Likelihoods", int]:
        """The tables that ``content`` begins with, and where its blocks begin."""
        if len(content) < TABLES_HEADER_SIZE:
            raise BadBlock("the tables are cut off")
        version, size = struct.unpack_from(TABLES_HEADER, content)
        if version != VERSION:
            raise BadBlock("no tables of this version")
        end = TABLES_HEADER_SIZE + size
        try:
            tables = zlib.decompress(content[TABLES_HEADER_SIZE:end])
        except zlib.error as wrong:
            raise BadBlock("the tables are damaged") from wrong
        return cls(np.frombuffer(tables, "<u2", CONTEXTS * 3).reshape(-1, 3), np.frombuffer(tables, "<u4", offset=CONTEXTS * 6)), end


def _shares(likely: np.ndarray, least: np.ndarray, bits: int) -> np.ndarray:
    """Likelihoods as whole numbers of at least ``least``, with 2 to the power ``bits`` as the sum of each row."""
    shares = least + (likely * ((1 << bits) - least.sum())).astype(np.int64)
    shares[np.arange(len(shares)), shares.argmax(axis=1)] += (1 << bits) - shares.sum(axis=1)
    return shares


def _code(by_step: np.ndarray) -> tuple[Likelihoods, list[bytes]]:
    """The tables and the coded blocks for ids given as one row for each step, with a column for each block."""
    steps, blocks = by_step.shape
    guesses = Guesses(blocks)
    symbols, right = np.empty((steps, blocks), dtype=np.int16), np.empty((steps, 2, blocks), dtype=bool)
    for step in range(steps):
        symbols[step] = guesses.look()
        right[step] = guesses.learn(by_step[step].astype(np.int32))
    symbols *= 3
    symbols += np.where(right[:, 0], np.int16(0), np.int16(2) - right[:, 1])
    missed = ~right.any(axis=1)
    likely = Likelihoods.counted(np.bincount(symbols.ravel(), minlength=CONTEXTS * 3).reshape(-1, 3),
                                 np.bincount(by_step[missed], minlength=65_536))

    # An id that was predicted has the whole share of its kind.
    ids = np.where(missed, by_step, np.int32(65_536))
    id_shares, id_starts = np.append(likely.missed, 1 << ID_BITS), np.append(likely.missed_starts, 0)
    # The coder's number grows from the last id to the first, so that reading it gives the first id first.
    kinds, kind_starts = likely.kinds.ravel(), likely.kind_starts.ravel()
    number, words = np.full(blocks, 1 << 31, dtype=np.int64), np.zeros((blocks, steps + 2), dtype="<u4")
    at = np.arange(1, blocks + 1) * words.shape[1]
    for step in reversed(range(steps)):
        share, start = kinds[symbols[step]], kind_starts[symbols[step]]
        start += share * id_starts[ids[step]]
        share *= id_shares[ids[step]]
        full = np.nonzero(number >> 63 - SCALE_BITS >= share)[0]
        at[full] -= 1
        words.ravel()[at[full]] = number[full] & 0xFFFFFFFF
        number[full] >>= 32
        whole = number // share
        number += whole * ((1 << SCALE_BITS) - share) + start
    at -= 2
    words.ravel()[at], words.ravel()[at + 1] = number >> 32, number & 0xFFFFFFFF
    return likely, [words[k, begin:].tobytes() for k, begin in enumerate(at - np.arange(blocks) * words.shape[1])]


def _decode(likely: Likelihoods, coded: list[bytes], steps: int) -> np.ndarray:
    """The ids of coded blocks, with a row for each step; those of damaged blocks are wrong."""
    width = max(8, *map(len, coded)) + 3 & ~3
    words = np.frombuffer(b"".join(block.ljust(width, b"\0") for block in coded), dtype="<u4")
    at = np.arange(len(coded)) * (width // 4)
    number = (words[at].astype(np.int64) & 0x7FFFFFFF) << 32 | words[at + 1]
    at += 2
    kinds, kind_starts = likely.kinds.ravel(), likely.kind_starts.ravel()
    second, neither = (np.ascontiguousarray(likely.kind_starts[:, k]) for k in (1, 2))
    id_at = np.repeat(np.arange(65_536, dtype=np.uint16), likely.missed)
    guesses, by_step = Guesses(len(coded)), np.empty((steps, len(coded)), dtype=np.uint16)
    for step in range(steps):
        context = guesses.look()
        place = number & (1 << SCALE_BITS) - 1
        not_second = place >= second[context]
        missed = place >= neither[context]
        symbol = context * 3 + not_second + missed
        share, start = kinds[symbol], kind_starts[symbol]
        now = np.where(not_second, guesses.guess[1], guesses.guess[0])
        rows = np.nonzero(missed)[0]
        part, begin = share[rows], start[rows]
        ids = id_at[(place[rows] - begin) // part]
        now[rows] = ids
        share <<= ID_BITS
        share[rows] = part * likely.missed[ids]
        start[rows] = begin + part * likely.missed_starts[ids]
        number = share * (number >> SCALE_BITS) + place - start
        low = np.nonzero(number < 1 << 31)[0]
        number[low] = number[low] << 32 | words.take(at[low], mode="clip")
        at[low] += 1
        guesses.learn(now)
        by_step[step] = now
    return by_step


def compress_ids(ids: np.ndarray) -> bytes:
    """Ids below 65,536 as tables and a run of blocks."""
    if not len(ids):
        return b""
    if int(ids.max()) >= 2**16:
        raise ValueError("ids of more than 16 bits")
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, dtype=np.uint16)
    padded[:len(ids)] = ids
    likely, coded = _code(np.ascontiguousarray(padded.reshape(blocks, BLOCK)[:, :len(ids)].T))
    parts = [likely.pack()]
    for k, block in enumerate(coded):
        own = ids[k * BLOCK:(k + 1) * BLOCK].astype("<u2").tobytes()
        parts += [struct.pack(HEADER, len(own) // 2, len(block), zlib.crc32(own)), block]
    return b"".join(parts)


def expand_ids(content: bytes) -> np.ndarray:
    """The ids of a run of blocks; raises :class:`BadBlock` where one is damaged."""
    if not content:
        return np.zeros(0, dtype=np.uint16)
    likely, at = Likelihoods.unpack(content)
    headers, coded = [], []
    while at < len(content):
        if at + HEADER_SIZE > len(content):
            raise BadBlock("a block is cut off")
        header = struct.unpack_from(HEADER, content, at)
        if header[0] > BLOCK or at + HEADER_SIZE + header[1] > len(content):
            raise BadBlock(f"no block begins at byte {at}")
        at += HEADER_SIZE
        headers.append(header)
        coded.append(content[at:at + header[1]])
        at += header[1]
    if not headers:
        raise BadBlock("no block follows the tables")

    ids = np.ascontiguousarray(_decode(likely, coded, max(h[0] for h in headers)).T)
    for k, (size, _, checksum) in enumerate(headers):
        if zlib.crc32(ids[k, :size].astype("<u2").tobytes()) != checksum:
            raise BadBlock(f"block {k} does not match its checksum")
    return np.concatenate([ids[k, :h[0]] for k, h in enumerate(headers)])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write all documents' ids to ``folder`` in ascending order of their document ids.

    Each row of the written files is a segment: its whole documents with their
    lengths, and their ids as compressed blocks.  Every document ends with
    ``end_id``.  A null text counts as empty; null document ids come first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        held: list[dict] = []
        tokens: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(tokens), dtype=encoder.dtype)
            row = {"part": part, "segment": segment, "ids": len(ids), "docs": held, "content": compress_ids(ids)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("segment", pa.int32()), ("ids", pa.int64()),
                ("docs", pa.list_(pa.struct([("id", pa.int64()), ("length", pa.int64())]))), ("content", pa.binary())]))

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                tokens.append(ids)
                held.append({"id": doc, "length": len(ids) // encoder.dtype.itemsize})
                size += held[-1]["length"]
                if size >= SEGMENT:
                    yield close()
                    held, tokens, size, segment = [], [], 0, segment + 1
        if held:
            yield close()

    docs.select(F.col(id_col).cast("long").alias("id"), text_col).repartitionByRange("id").sortWithinPartitions("id") \
        .mapInArrow(run, SEGMENTS).write.option("compression", "uncompressed").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, start, ids)`` of every document in a written folder.

    ``start`` counts the ids of all documents before it; ``ids`` are packed
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each segment of some million ids.
    starts = segments.select("part", "segment", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, docs, content in zip(*(batch.column(k) for k in range(3))):
                ids, docs = expand_ids(content.as_py()).astype("<u4"), docs.as_py()
                ends = np.cumsum([d["length"] for d in docs])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d["id"] for d in docs], pa.int64()), pa.array([first.as_py() + int(e) - d["length"] for e, d in zip(ends, docs)], pa.int64()),
                     pa.array([ids[e - d["length"]:e].tobytes() for e, d in zip(ends, docs)], pa.binary())], ["id", "start", "ids"])

    return segments.join(starts, ["part", "segment"]).select("first", "docs", "content").mapInArrow(run, "id long, start long, ids binary")


def documents_token_files(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' ids as read back from compressed token files, with a checksum of each document's.

    ``tokenizers`` is the folder of the vocabulary files, by default that in ``TOKENIZER_DIR``.
    """
    folder = work_folder(spark, "token-files")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder,
                 os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, folder).select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                             F.crc32("ids").alias("ids_crc32"))
