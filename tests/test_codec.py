"""Payload codec: hand-derived vectors, corrupt bodies and round trips."""

import gzip
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.functions import codec
from landfall.operators import payloads

FIVE_BIT_VECTORS = [
    ("abc", "808860"),
    ("hello", "84158C78"),
    ("Hi", "940120"),
    ("aBc", "80F42180"),
    ("a 1", "80EF9880"),
    ("é", "8F8752"),
    ("", "80"),
]

HUFFMAN_VECTORS = [("aaaa", "A2D87F"), ("ab", "A2EEC362"), ("aabb", "A014C358B3")]


@pytest.mark.parametrize("text,hexed", FIVE_BIT_VECTORS)
def test_five_bit_bytes_are_fixed(text, hexed):
    assert codec.encode_five_bit(text.encode()).hex().upper() == hexed
    assert codec.decode(bytes.fromhex(hexed)) == ("five_bit", text, None)


@pytest.mark.parametrize("text,hexed", HUFFMAN_VECTORS)
def test_huffman_vectors_decode(text, hexed):
    assert codec.decode(bytes.fromhex(hexed)) == ("huffman", text, None)
    assert codec.encode_huffman(text).hex().upper() == hexed


def test_raw_and_empty():
    assert codec.decode(bytes.fromhex("7B7D")) == ("raw", "{}", None)
    assert codec.decode(b"") == ("none", "", None)
    assert codec.decode(None) == ("none", None, None)


def test_gzip_marker_and_plain_gzip():
    body = gzip.compress("order line".encode())
    assert codec.decode(b"\xbf" + body) == ("gzip", "order line", None)
    scheme, text, error = codec.decode(body)
    assert scheme == "raw" and error is None and "\ufffd" in text
    scheme, text, error = codec.decode(b"\xbf\x00")
    assert scheme == "gzip" and text is None and error


def test_truncated_gzip_is_an_error():
    payload = codec.encode_gzip(("x" * 500).encode())
    scheme, text, error = codec.decode(payload[:-6])
    assert scheme == "gzip" and text is None and "truncated" in error


def test_gzip_is_repeatable_and_has_zero_mtime():
    a = codec.encode_gzip(b"same text")
    assert a == codec.encode_gzip(b"same text")
    assert a[0] == 0xBF and a[1:3] == b"\x1f\x8b" and a[5:9] == b"\x00\x00\x00\x00"


def test_corrupt_huffman_body_is_an_error():
    good = codec.encode_huffman("abracadabra")
    scheme, text, error = codec.decode(good[:2])
    assert scheme == "huffman" and text is None and error


def test_five_bit_truncated_literal_is_an_error():
    # header 100 0, then a literal marker 111 with one bit left for its byte
    scheme, text, error = codec.decode(bytes([0b10001110]))
    assert scheme == "five_bit" and text is None and "literal" in error


def test_five_bit_tail_token_yields_nothing():
    # header 100 0, letter "a" (00001), then seven zero bits of padding
    assert codec.decode(bytes([0b10000000, 0b10000000])) == ("five_bit", "a", None)


def test_shortest_of_ties_and_choice():
    assert codec.encode_shortest("abc") == ("raw", b"abc")
    assert codec.encode_shortest("hello")[0] == "five_bit"
    assert codec.encode_shortest("") == ("raw", b"")
    assert codec.encode_huffman("") == b""


def test_marker_bytes_never_start_text():
    for scheme in ("five_bit", "huffman", "gzip"):
        payload = codec.encode("Order SO-1", scheme)
        assert codec.scheme_of(payload) == scheme


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=200))
def test_every_scheme_round_trips(text):
    for scheme in ("raw", "five_bit", "gzip") + (("huffman",) if text else ()):
        assert codec.decode(codec.encode(text, scheme))[1] == text
    scheme, payload = codec.encode_shortest(text)
    assert codec.decode(payload)[1] == text
    assert len(payload) <= len(text.encode("utf-8"))


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdefgABCDEFG é€\U0001F600", max_size=60))
def test_case_switching_round_trips(text):
    assert codec.decode(codec.encode(text, "five_bit"))[1] == text


def test_audit_reports_and_fails_on_a_changed_text(spark):
    from pyspark.sql import functions as F

    from landfall.operators.payloads import audit_payloads

    # A made-up text column; the last row holds bytes that are not valid UTF-8.
    df = spark.createDataFrame([("ok text",), ("zebra",), (None,)], "text string").union(
        spark.range(1).select(F.unhex(F.lit("61C328")).cast("string").alias("text")))
    (row,) = audit_payloads(df, "text").collect()
    assert (row.checked, row.mismatches) == (3, 1)
    with pytest.raises(Exception, match="round trip changed the text"):
        audit_payloads(df, "text", mode="fail").collect()
    (clean,) = audit_payloads(df.where("text in ('ok text', 'zebra')"), "text", mode="fail").collect()
    assert (clean.checked, clean.mismatches) == (2, 0)


def test_huffman_table_with_very_long_codes():
    """A table made up for the test, whose codes are 1, 01, 001 and so on up to 3,000 bits."""
    table = "".join("01" + "0" * n + "1" + f"{65 + n % 26:08b}" for n in range(3000))
    bits = "1010" + "1" + table + "11" + "1" + "01" + "0" * 2999 + "1"
    bits = bits.ljust(-(-len(bits) // 8) * 8, "0")
    text, error = codec.decode(int(bits, 2).to_bytes(len(bits) // 8, "big"))[1:]
    assert (text is None) == (error is not None)


def test_long_texts_are_not_cut():
    text = "a" * (65 * 1024 * 1024)
    assert codec.decode(codec.encode(text, codec.GZIP))[1:] == (text, None)


def test_payloads_are_decoded_without_compiling_patterns(monkeypatch):
    # Every message has a code table of its own, and compiling a pattern takes longer than decoding.
    text = "Amount \u00e9\u20ac 12, amount 34; Home AND garden"
    payloads = [codec.encode(text, scheme) for scheme in (codec.FIVE_BIT, codec.HUFFMAN)]
    monkeypatch.setattr(codec.re, "compile", None)
    assert [codec.decode(payload)[1:] for payload in payloads] == [(text, None)] * 2


def test_coding_a_batch_holds_few_of_its_values_at_a_time():
    texts = pa.array(["a" * 100_000] * 200)
    tracemalloc.start()
    try:
        coded = payloads._encoder(codec.GZIP)(texts)
        assert payloads._decode_rows(coded).field("text") == texts
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()
