"""Payload jobs: decode message bodies, encode text columns, audit round trips.

The bit-level work runs in Arrow UDFs over
:mod:`landfall.functions.codec`; everything around it (scheme detection, raw
UTF-8 decoding, sizes, aggregates) stays in the JVM.  Raw payloads never reach
Python: the UDF argument is masked to null for them, so only coded rows cross
the Arrow boundary.  The UDFs are marked non-deterministic so that Catalyst
evaluates each of them once per row even when several columns use the result.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import codec
from landfall.functions.rows import keep_rows
from landfall.functions.text import utf8_length, utf8_text

SCHEMES = (codec.RAW, codec.FIVE_BIT, codec.HUFFMAN, codec.GZIP)


def _coded(values: pa.Array, code: Callable, kind: pa.DataType) -> pa.Array:
    """``code`` of every value, of which only ten at a time are held as Python objects."""
    parts = [pa.array([code(v.as_py()) for v in values.slice(at, 10)], kind) for at in range(0, len(values), 10)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _decode_rows(payload: pa.Array) -> pa.Array:
    names = ("scheme", "text", "error")
    return _coded(payload, lambda p: dict(zip(names, codec.decode(p) if p is not None else (None, None, None))),
                  pa.struct([(name, pa.string()) for name in names]))


def _encode_shortest_rows(text: pa.Array) -> pa.Array:
    return _coded(text, lambda t: dict(zip(("scheme", "payload"), codec.encode_shortest(t) if t is not None else (None, None))),
                  pa.struct([("scheme", pa.string()), ("payload", pa.binary())]))


def _encoder(scheme: str):
    def run(text: pa.Array) -> pa.Array:
        return _coded(text, lambda t: codec.encode(t, scheme) if t is not None else None, pa.binary())
    return run


_DECODED = T.StructType([T.StructField("scheme", T.StringType()), T.StructField("text", T.StringType()),
                         T.StructField("error", T.StringType())])
_ENCODED = T.StructType([T.StructField("scheme", T.StringType()), T.StructField("payload", T.BinaryType())])
_udfs: dict = {}


def _udf(name: str):
    """Build each Arrow UDF once, on first use (types are given as objects, so
    building one needs no active session)."""
    if name not in _udfs:
        if name == "decode":
            f = F.arrow_udf(_decode_rows, _DECODED)
        elif name == "shortest":
            f = F.arrow_udf(_encode_shortest_rows, _ENCODED)
        else:
            f = F.arrow_udf(_encoder(name), T.BinaryType())
        _udfs[name] = f.asNondeterministic()
    return _udfs[name]


def payload_scheme(payload: Column) -> Column:
    """Scheme named by the first byte; 'none' for a null or empty payload."""
    first = F.conv(F.hex(F.substring(payload, 1, 1)), 16, 10).cast("int")
    return (
        F.when(payload.isNull() | (F.octet_length(payload) == 0), F.lit(codec.NONE))
        .when(first.between(0x80, 0x9F), F.lit(codec.FIVE_BIT))
        .when(first.between(0xA0, 0xAF), F.lit(codec.HUFFMAN))
        .when(first == 0xBF, F.lit(codec.GZIP))
        .otherwise(F.lit(codec.RAW))
    )


def decompress_payloads(df: DataFrame, payload: str = "payload", prefix: str = "") -> DataFrame:
    """Add ``scheme``, ``text`` and ``error`` columns decoded from a binary column.

    A null payload gives scheme 'none' and null text, an empty one '' ; raw
    bytes are read as UTF-8 with invalid sequences replaced by U+FFFD.  A coded
    body that breaks its layout gives null text and a non-null error.
    """
    p = F.col(payload)
    tmp = "__decoded"
    sch = F.col(prefix + "scheme")
    is_coded = sch.isin(codec.FIVE_BIT, codec.HUFFMAN, codec.GZIP)
    out = df.withColumn(prefix + "scheme", payload_scheme(p)).withColumn(
        tmp, _udf("decode")(F.when(is_coded, p)))
    text = (
        F.when(sch == codec.NONE, F.when(p.isNull(), F.lit(None)).otherwise(F.lit("")))
        .when(sch == codec.RAW, utf8_text(p))
        .otherwise(F.col(tmp + ".text"))
    )
    return (out.withColumn(prefix + "text", text)
               .withColumn(prefix + "error", F.when(is_coded, F.col(tmp + ".error")))
               .drop(tmp))


def compress_payloads(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``scheme``, ``payload``, ``text_bytes``, ``payload_bytes``: the shortest encoding.

    Raw, five_bit, huffman and gzip are tried, the earlier winning a tie; ``''``
    gives empty bytes with scheme 'raw'.  Null text gives nulls.
    """
    tmp = "__encoded"
    t = F.col(text)
    # Python sees text as Unicode, so a string holding invalid UTF-8 bytes is
    # encoded in its repaired form (and then fails an audit, as it should).
    return (df.withColumn(tmp, _udf("shortest")(F.make_valid_utf8(t)))
              .withColumn("scheme", F.col(tmp + ".scheme"))
              .withColumn("payload", F.col(tmp + ".payload"))
              .withColumn("text_bytes", utf8_length(t))
              .withColumn("payload_bytes", F.octet_length(F.col("payload")).cast("long"))
              .drop(tmp))


def encode_payload(text: Column, scheme: str) -> Column:
    """Encode a text column in one named scheme (five_bit, huffman or gzip)."""
    if scheme == codec.RAW:
        return F.encode(text, "UTF-8")
    return _udf(scheme)(F.make_valid_utf8(text))


def audit_payloads(df: DataFrame, text: str = "text", mode: str = "report") -> DataFrame:
    """Check that every non-null text survives compression and decompression.

    Returns one row ``checked, mismatches``.  With ``mode='fail'`` the job raises
    an error naming a mismatching text (cut to 100 characters) instead.
    """
    if mode not in ("report", "fail"):
        raise ValueError("mode must be 'report' or 'fail'")
    t = F.col(text)
    enc = compress_payloads(keep_rows(df.select(t.alias("__original")), F.col("__original").isNotNull()),
                            "__original")
    dec = decompress_payloads(enc.select("__original", "payload"), "payload", prefix="back_")
    bad = ~F.col("back_text").eqNullSafe(F.col("__original"))
    shown = F.when(F.length("__original") > 100,
                   F.concat(F.substring("__original", 1, 100), F.lit("..."))).otherwise(F.col("__original"))
    agg = dec.agg(F.count(F.lit(1)).alias("checked"), F.count_if(bad).alias("mismatches"),
                  F.first(F.when(bad, shown), ignorenulls=True).alias("__first_bad"))
    if mode == "fail":
        agg = agg.withColumn("mismatches", F.when(
            F.col("mismatches") > 0,
            F.raise_error(F.concat(F.lit("payload round trip changed the text '"),
                                   F.col("__first_bad"), F.lit("'")))).otherwise(F.col("mismatches")))
    return agg.select(F.col("checked").cast("long"), F.col("mismatches").cast("long"))


def payload_scheme_summary(messages: DataFrame) -> DataFrame:
    """Per scheme: messages, stored bytes, decoded text bytes and decode errors."""
    dec = decompress_payloads(messages.select("payload"))
    ok = F.col("error").isNull() & F.col("text").isNotNull()
    return dec.groupBy("scheme").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).cast("long").alias("payload_bytes"),
        F.sum(F.when(ok, F.octet_length("text")).otherwise(F.lit(0))).cast("long").alias("text_bytes"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
    )


def message_payload_roundtrip(messages: DataFrame) -> DataFrame:
    """Re-encode every decodable payload with the shortest scheme and decode it again."""
    dec = decompress_payloads(messages.select(F.col("payload").alias("__original_payload")),
                              "__original_payload")
    good = keep_rows(dec, F.col("error").isNull() & F.col("text").isNotNull()).select(
        "__original_payload", F.col("text").alias("__first"))
    enc = compress_payloads(good, "__first")
    back = decompress_payloads(enc.select("__original_payload", "__first", "payload",
                                          "payload_bytes"), "payload", prefix="back_")
    bad = ~F.col("back_text").eqNullSafe(F.col("__first"))
    return back.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(bad).alias("mismatches"),
        F.coalesce(F.sum(F.octet_length("__original_payload")), F.lit(0)).cast("long").alias("bytes_before"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).cast("long").alias("bytes_after"),
    )
