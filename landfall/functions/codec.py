"""Per-value payload codec: the four encodings a message body may use.

The first byte of a payload names its encoding:

========  ==========  ====================================================
byte      scheme      body
========  ==========  ====================================================
80-9F     five_bit    five-bit letters and spaces, literal UTF-8 otherwise
A0-AF     huffman     a per-message Huffman table, then the codes
BF        gzip        one gzip stream of the UTF-8 text
other     raw         the UTF-8 text itself
========  ==========  ====================================================

Bits are written most significant first.  These functions work on one value at a
time and are called from Arrow-batched UDFs in :mod:`landfall.operators.payloads`;
they hold no Spark logic.  Bit strings ("0101...") are used as the working form,
because Python slices and looks them up in C.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import Counter

FIVE_BIT, HUFFMAN, GZIP, RAW, NONE = "five_bit", "huffman", "gzip", "raw", "none"

# Fixed gzip header fields: compression level and modification time 0 keep the
# output the same from run to run.
GZIP_LEVEL = 9


class PayloadError(ValueError):
    """A payload whose body breaks the layout of its scheme."""


def scheme_of(payload: bytes | None) -> str:
    """Name the scheme a payload is written in, from its first byte."""
    if payload is None or len(payload) == 0:
        return NONE
    b = payload[0]
    if 0x80 <= b <= 0x9F:
        return FIVE_BIT
    if 0xA0 <= b <= 0xAF:
        return HUFFMAN
    if b == 0xBF:
        return GZIP
    return RAW


def _extra_bytes(lead: int) -> int:
    """Continuation bytes that follow a UTF-8 lead byte (0 for anything else)."""
    if lead < 0x80:
        return 0
    if lead & 0xE0 == 0xC0:
        return 1
    if lead & 0xF0 == 0xE0:
        return 2
    if lead & 0xF8 == 0xF0:
        return 3
    return 0


def _bits(data: bytes) -> str:
    if not data:
        return ""
    return format(int.from_bytes(data, "big"), "b").zfill(8 * len(data))


def _pack(bits: str) -> bytes:
    """Pack a bit string into bytes, zero-padding the last byte."""
    pad = (-len(bits)) % 8
    bits += "0" * pad
    if not bits:
        return b""
    return int(bits, 2).to_bytes(len(bits) // 8, "big")


_BYTE_BITS = [format(i, "08b") for i in range(256)]
_FIVE_BITS = [format(i, "05b") for i in range(32)]
_LITERAL = "111"
_TOGGLE = "00000"
_SPACE = "11011"


# ---------------------------------------------------------------- five_bit


def encode_five_bit(data: bytes) -> bytes:
    """Five-bit encoding of UTF-8 bytes.

    Header ``100`` and a case bit (set when the first ASCII letter is upper
    case).  Letters in the current case and the space take five bits, ``00000``
    toggles the case, and any other character is ``111`` plus its UTF-8 bytes.
    A letter of the other case is written literally when the byte after it is a
    letter of the current case, otherwise after a toggle.
    """
    n = len(data)
    caps = False
    i = 0
    while i < n:
        b = data[i]
        if 97 <= b <= 122:
            break
        if 65 <= b <= 90:
            caps = True
            break
        i += 1 + _extra_bytes(b)
    out = ["100", "1" if caps else "0"]
    i = 0
    while i < n:
        b = data[i]
        if 97 <= b <= 122 or 65 <= b <= 90:
            upper = b <= 90
            if upper != caps:
                nxt = data[i + 1] if i + 1 < n else -1
                if (65 <= nxt <= 90) if caps else (97 <= nxt <= 122):
                    out.append(_LITERAL)
                    out.append(_BYTE_BITS[b])
                    i += 1
                    continue
                out.append(_TOGGLE)
                caps = upper
            out.append(_FIVE_BITS[b - (64 if upper else 96)])
            i += 1
        elif b == 32:
            out.append(_SPACE)
            i += 1
        else:
            k = 1 + _extra_bytes(b)
            out.append(_LITERAL)
            for j in range(i, min(i + k, n)):
                out.append(_BYTE_BITS[data[j]])
            i += k
    return _pack("".join(out))


# The bits of one character in UTF-8; a damaged one counts as a single byte.
_CHARACTER = re.compile("0[01]{7}|110[01]{13}|1110[01]{20}|11110[01]{27}|[01]{8}")
_ASCII = {_BYTE_BITS[i]: bytes([i]) for i in range(128)}
# What five bits stand for while letters are small, and while they are capitals.
_FIVE_BIT_TEXT = [{_SPACE: b" "} | {_FIVE_BITS[i]: bytes([first + i]) for i in range(1, 27)} for first in (96, 64)]


def _character(bits: str, pos: int) -> bytes:
    """The character whose bits start at ``pos``; empty if they are cut short."""
    char = _ASCII.get(bits[pos:pos + 8])
    if char is not None:
        return char
    m = _CHARACTER.match(bits, pos)
    return int(m[0], 2).to_bytes(len(m[0]) // 8, "big") if m else b""


def decode_five_bit(payload: bytes) -> bytes:
    """Decode a five-bit body back to its UTF-8 bytes.

    The tail is zero padding: an incomplete five-bit token yields nothing.  A
    literal cut short by the end of the payload breaks the layout.
    """
    bits = _bits(payload)
    if len(bits) < 4:
        raise PayloadError("five_bit: header is incomplete")
    caps = bits[3] == "1"
    text = _FIVE_BIT_TEXT[caps]
    out = bytearray()
    pos = 4
    end = len(bits)
    while pos < end:
        token = bits[pos:pos + 5]
        char = text.get(token)
        if char is not None:
            out += char
            pos += 5
        elif token == _TOGGLE:
            caps = not caps
            text = _FIVE_BIT_TEXT[caps]
            pos += 5
        elif token.startswith(_LITERAL):
            literal = _character(bits, pos + 3)
            if not literal or len(literal) != 1 + _extra_bytes(literal[0]):
                raise PayloadError("five_bit: literal cut short at bit %d" % pos)
            out += literal
            pos += 3 + 8 * len(literal)
        else:
            break
    return bytes(out)


# ---------------------------------------------------------------- huffman

_ESCAPE = None  # symbol shared by all characters that occur once


def _code_lengths(weights: dict) -> dict:
    """Optimal prefix-code lengths for symbol weights (ties broken by order)."""
    symbols = list(weights)
    if len(symbols) == 1:
        return {symbols[0]: 1}
    heap = [(w, i, (s,)) for i, (s, w) in enumerate(weights.items())]
    heapq.heapify(heap)
    depth = dict.fromkeys(symbols, 0)
    counter = len(heap)
    while len(heap) > 1:
        w1, _, a = heapq.heappop(heap)
        w2, _, b = heapq.heappop(heap)
        for s in a + b:
            depth[s] += 1
        heapq.heappush(heap, (w1 + w2, counter, a + b))
        counter += 1
    return depth


def _canonical_codes(lengths: dict, order: dict) -> list:
    """(symbol, code) pairs with canonical codes, shortest first."""
    if len(lengths) == 1:
        (sym,) = lengths
        return [(sym, "1")]
    ranked = sorted(lengths, key=lambda s: (lengths[s], order[s]))
    codes = []
    code = 0
    prev = lengths[ranked[0]]
    for k, sym in enumerate(ranked):
        ln = lengths[sym]
        if k:
            code = (code + 1) << (ln - prev)
        prev = ln
        codes.append((sym, format(code, "b").zfill(ln)))
    return codes


def encode_huffman(text: str) -> bytes:
    """Huffman encoding of a text over whole characters.

    Characters that occur once share one escape symbol, weighted by their
    number, and are written as the escape code plus their UTF-8 bytes.  Layout:
    ``1010``, front padding of zeros, ``1``; the table, shortest code first,
    each entry opened by ``0``*d ``1`` (code length grows by d) or ``10``
    (same length), then the code, then ``10`` for the escape or the character's
    UTF-8 bytes; ``11``; then one code per character.  The front padding makes
    the body end on a byte boundary.  ``''`` gives empty bytes.
    """
    if not text:
        return b""
    counts = Counter(text)
    order = {}
    weights = {}
    singles = 0
    for ch, n in counts.items():
        if n == 1:
            singles += 1
        else:
            weights[ch] = n
            order[ch] = ord(ch)
    if singles:
        weights[_ESCAPE] = singles
        order[_ESCAPE] = -1
    codes = _canonical_codes(_code_lengths(weights), order)
    table = []
    length = 0
    for sym, code in codes:
        if len(code) > length:
            table.append("0" * (len(code) - length) + "1")
            length = len(code)
        else:
            table.append("10")
        table.append(code)
        if sym is _ESCAPE:
            table.append("10")
        else:
            table.append("".join(_BYTE_BITS[b] for b in sym.encode("utf-8")))
    code_of = dict(codes)
    escape = code_of.get(_ESCAPE)
    mapping = {}
    for ch, n in counts.items():
        if n == 1:
            mapping[ord(ch)] = escape + "".join(_BYTE_BITS[b] for b in ch.encode("utf-8"))
        else:
            mapping[ord(ch)] = code_of[ch]
    body = "".join(table) + "11" + text.translate(mapping)
    pad = (-(5 + len(body))) % 8
    return _pack("1010" + "0" * pad + "1" + body)


def decode_huffman(payload: bytes) -> bytes:
    """Decode a Huffman body back to its UTF-8 bytes."""
    bits = _bits(payload)
    end = len(bits)
    pos = 4
    while pos < end and bits[pos] == "0":
        pos += 1
    if pos >= end:
        raise PayloadError("huffman: no table after the header")
    pos += 1
    codes: dict[str, bytes] = {}
    escape = None
    length = 0
    closed = False
    while pos < end:
        if bits[pos] == "0":
            while pos < end and bits[pos] == "0":
                length += 1
                pos += 1
            if pos >= end:
                break
            pos += 1
        elif bits.startswith("10", pos):
            pos += 2
        elif bits.startswith("11", pos):
            pos += 2
            closed = True
            break
        else:
            break
        if length == 0 or pos + length > end:
            raise PayloadError("huffman: table entry cut short at bit %d" % pos)
        key = bits[pos:pos + length]
        pos += length
        if key in codes or key == escape:
            raise PayloadError("huffman: code %s listed twice" % key)
        if bits.startswith("10", pos):
            pos += 2
            escape = key
        else:
            if pos + 8 > end:
                raise PayloadError("huffman: table entry cut short at bit %d" % pos)
            lead = int(bits[pos:pos + 8], 2)
            width = 8 * (1 + _extra_bytes(lead))
            if pos + width > end:
                raise PayloadError("huffman: table entry cut short at bit %d" % pos)
            codes[key] = int(bits[pos:pos + width], 2).to_bytes(width // 8, "big")
            pos += width
    if not closed:
        raise PayloadError("huffman: table is not terminated")
    body = bits[pos:]
    if not body:
        return b""
    if not codes and escape is None:
        raise PayloadError("huffman: empty table")
    if escape is not None:
        codes[escape] = b""
    # Every message has a table of its own, so codes are looked up by length: a pattern would take longer to compile.
    lengths = sorted({len(code) for code in codes})
    out = bytearray()
    at, end = 0, len(body)
    while at < end:
        for length in lengths:
            symbol = codes.get(body[at:at + length])
            if symbol is not None:
                break
        else:
            raise PayloadError("huffman: body does not decode to whole codes")
        at += length
        if not symbol:
            symbol = _character(body, at)
            if not symbol:
                raise PayloadError("huffman: body does not decode to whole codes")
            at += 8 * len(symbol)
        out += symbol
    return bytes(out)


# ---------------------------------------------------------------- gzip


def encode_gzip(data: bytes) -> bytes:
    """Marker byte BF followed by one gzip stream with modification time 0."""
    c = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
    stream = c.compress(data) + c.flush()
    # zlib writes mtime 0 and OS byte 3; the OS byte is set to 255 (unknown).
    stream = stream[:9] + b"\xff" + stream[10:]
    return b"\xbf" + stream


def decode_gzip(payload: bytes) -> bytes:
    """Inflate the gzip members after the marker byte."""
    data = payload[1:]
    out = bytearray()
    first = True
    while data:
        if not first and not data.startswith(b"\x1f\x8b"):
            break
        d = zlib.decompressobj(31)
        try:
            chunk = d.decompress(data)
        except zlib.error as e:
            raise PayloadError("gzip: %s" % e) from None
        out += chunk
        if not d.eof:
            raise PayloadError("gzip: stream is truncated")
        data = d.unused_data
        first = False
    if first:
        raise PayloadError("gzip: stream is empty")
    return bytes(out)


# ---------------------------------------------------------------- dispatch


def decode(payload: bytes | None) -> tuple[str, str | None, str | None]:
    """Decode any payload: (scheme, text, error).  Text is null on error."""
    scheme = scheme_of(payload)
    if payload is None:
        return scheme, None, None
    if scheme == NONE:
        return scheme, "", None
    try:
        if scheme == FIVE_BIT:
            raw = decode_five_bit(payload)
        elif scheme == HUFFMAN:
            raw = decode_huffman(payload)
        elif scheme == GZIP:
            raw = decode_gzip(payload)
        else:
            raw = payload
    except PayloadError as e:
        return scheme, None, str(e)
    return scheme, raw.decode("utf-8", "replace"), None


def encode(text: str, scheme: str) -> bytes:
    """Encode a text in one named scheme."""
    data = text.encode("utf-8")
    if scheme == RAW:
        return data
    if scheme == FIVE_BIT:
        return encode_five_bit(data)
    if scheme == HUFFMAN:
        return encode_huffman(text)
    if scheme == GZIP:
        return encode_gzip(data)
    raise ValueError("unknown scheme %r" % scheme)


def encode_shortest(text: str) -> tuple[str, bytes]:
    """The shortest of the four encodings; raw, five_bit, huffman, gzip win ties in that order."""
    data = text.encode("utf-8")
    if not data:
        return RAW, b""
    best_scheme, best = RAW, data
    for scheme, payload in (
        (FIVE_BIT, encode_five_bit(data)),
        (HUFFMAN, encode_huffman(text)),
        (GZIP, encode_gzip(data)),
    ):
        if len(payload) < len(best):
            best_scheme, best = scheme, payload
    return best_scheme, best
