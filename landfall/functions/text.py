"""Column expressions shared by the parsers, loaders and reports.

Everything here is a plain ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks that end a record inside a message: "\n" or "\r\n"; a lone "\r" is data.
RECORD_BREAK = r"\r?\n"

# Java's String.trim() strips every character up to U+0020.
_JAVA_SPACE = r"[\x00-\x20]*"

# A decimal or exponent number as Java's parseDouble reads it, plus NaN and Infinity.
JAVA_DOUBLE_PATTERN = (
    r"^" + _JAVA_SPACE + r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    + _JAVA_SPACE + r"$"
)

# A plain decimal or exponent number, without NaN or Infinity.
NUMERIC_TEXT_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An optional sign followed by ASCII digits, as Integer.parseInt accepts them.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def java_double_text(c: Column) -> Column:
    """Render a double the way Java's ``Double.toString`` does, in shortest form.

    ``1275.0``, ``-0.5``, ``1.0E7`` at or above 10^7, ``1.0E-4`` below 10^-3,
    ``NaN`` and ``Infinity``.  Spark's own cast already uses that layout; on JDK 17
    it sometimes keeps a digit more than needed (``9.999999999999999E22`` for
    1e23, or 18 digits where 17 do).  Such renderings have 16 or more
    significant digits, and for those the 15-, 16- and 17-digit roundings are
    tried in turn, keeping the first that reads back to the same double.
    """
    s = c.cast("string")
    digits = F.length(F.regexp_replace(F.regexp_extract(s, r"^-?([0-9.]+)", 1), r"[.]", ""))
    rounded = F.filter(F.array(*[F.format_string(f"%.{n}e", c) for n in (14, 15, 16)]), lambda r: try_cast(r, "double") == c)

    def layout(kept: Column) -> Column:
        scientific = F.regexp_replace(kept, r"(\.[0-9]+?)0*e(?:\+|(-))0?([0-9]+)$", "$1E$2$3")
        plain = F.regexp_replace(kept.cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
        return F.when(digits < 16, s).when((F.abs(c) >= 1e7) | (F.abs(c) < 1e-3), scientific).otherwise(plain)

    # A short rendering needs no digits counted, which takes longer than all else here.  The long ones are laid out
    # in a function over an array: written out, it makes the generated code too long for the JVM to compile.
    return F.when(F.length(s) < 16, s).otherwise(F.coalesce(F.get(F.transform(rounded, layout), 0), s))


def record_lines(text: Column) -> Column:
    """Split a message body into its record lines.

    The break is ``\\r?\\n``.  Trailing empty lines are dropped, leading and inner
    ones kept; ``''`` gives one empty line and a body of only breaks gives none.
    Null stays null.
    """
    stripped = F.when(text.endswith("\n"), F.regexp_replace(text, r"(\r?\n)+\z", "")).otherwise(text)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, RECORD_BREAK, -1))
    )


def utf8_text(payload: Column) -> Column:
    """Read bytes as UTF-8 text, replacing each invalid sequence by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def utf8_length(text: Column) -> Column:
    """Number of bytes of a string in UTF-8."""
    return F.octet_length(text).cast("long")


def attribute_value(attributes: Column, key: str) -> Column:
    """Value of the first attribute whose key equals ``key`` exactly, else null."""
    hits = F.filter(attributes, lambda a: a["key"] == F.lit(key))
    return F.get(hits, 0)["value"]


def glob_regex(glob: str) -> str:
    """Translate a file glob to an anchored Java regex.

    ``*`` matches any run of characters except ``/``, ``?`` one such character;
    everything else matches itself, case-sensitively.
    """
    out = ["^"]
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch.isalnum() or ch in "_-/ ":
            out.append(ch)
        else:
            out.append("\\" + ch if ch in r".^$|()[]{}+\\" else ch)
    out.append("$")
    return "".join(out)


def try_cast(c: Column, data_type: str) -> Column:
    """Cast that gives null instead of failing."""
    return c.try_cast(data_type)
