"""Order record parsers for the two JSON dialects, and the steps after them.

*File dialect* (files dropped in the landing bucket)::

    {"orderID": str, "amount": num, "profit": num, "quantity": int,
     "category": str, "subCategory": str}

parsed leniently: absent values take defaults, numeric strings are read as
numbers, the last of repeated keys wins.

*Message dialect* (records inside subscription messages)::

    {"OrderID": str, "Amount": int, "Profit": int, "Quantity": int,
     "Category": str, "SubCategory": str}

parsed strictly: every field is required, numbers are truncated to 32-bit
integers and a repeated key is an error.

Both parsers return every input row with an ``error`` column (null when the line
was accepted) and their typed columns null on failure, so a caller can route
failures to a dead-letter table or stop the run.  All of it is built-in column
expressions; JSON is read with ``from_json`` into variant fields, which keeps
each value's JSON type for the checks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import INTEGER_TEXT_PATTERN, NUMERIC_TEXT_PATTERN, java_double_text, try_cast

# File-dialect keys, in record order, and the table column each one feeds.
FILE_FIELDS = ["orderID", "amount", "profit", "quantity", "category", "subCategory"]
# Message-dialect keys, in record order.
MESSAGE_FIELDS = ["OrderID", "Amount", "Profit", "Quantity", "Category", "SubCategory"]
# The order table's six columns.
TABLE_COLUMNS = ["Order_ID", "Amount", "Profit", "Quantity", "Category", "Sub_Category"]

_STRING_FIELDS = {"orderID", "category", "subCategory"}
_UNPARSED = "__unparsed_line"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


# A JSON line up to and including its next bare number, and that number: strings
# and words are passed over whole, so no digit inside them counts.
_NEXT_NUMBER = (r"""\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|[\p{L}_$][\p{L}\p{N}_$]*+|[^"'\p{L}_$0-9-]++)*+)"""
                r"(-?[0-9][0-9.eE+-]*+)")


def _first_error(*errors: Column) -> Column:
    return F.coalesce(*errors)


def _described(fields: dict[str, Column]) -> list[Column]:
    """For each variant field itself (``__v_``), its type (``__t_``) and its JSON text (``__j_``)."""
    return [c for f, v in fields.items() for c in (
        v.alias(f"__v_{f}"), F.schema_of_variant(v).alias(f"__t_{f}"), F.to_json(v).alias(f"__j_{f}"))]


def _string_value(field: str) -> Column:
    """The text of a described field that is a string.

    Without escapes it is the JSON text less its quotes, which is several times
    faster than a cast of the variant.
    """
    text = F.col(f"__j_{field}")
    return F.when(text.contains("\\"), F.variant_get(F.col(f"__v_{field}"), "$", "string")).otherwise(F.btrim(text, F.lit('"')))


def parse_orders_lenient(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse file-dialect lines leniently into ``orderID .. subCategory`` and ``error``.

    A line must be one JSON object (unquoted field names allowed, text after the
    closing brace ignored).  Keys match case-sensitively; the last repeated key
    wins; other keys are ignored.  String fields take a string, or a number's or
    boolean's text; amount and profit a number or numeric string (default 0.0);
    quantity an integral number or numeric string (default 0).

    The work is split over projections (parse, per-field JSON types, values,
    checks) so that every expression stays small enough for code generation.
    """
    options = {"allowUnquotedFieldNames": "true", "columnNameOfCorruptRecord": _UNPARSED, "mode": "PERMISSIVE"}
    schema = ", ".join(f"`{f}` variant" for f in FILE_FIELDS) + f", `{_UNPARSED}` string"
    parsed = df.withColumn("__p", F.from_json(F.col(line), schema, options))
    typed = parsed.select(
        *df.columns,
        *_described({f: F.col("__p")[f] for f in FILE_FIELDS}),
        F.when(F.col("__p").isNull(), F.lit("line: blank"))
         .when(F.col("__p")[_UNPARSED].isNotNull(), F.lit("line: not one JSON object"))
         .alias("__e_line"),
    )
    quoted = F.regexp_replace(F.col(line), _NEXT_NUMBER, '$1"$2"')
    values: dict[str, Column] = {}
    checks = []
    for f in FILE_FIELDS:
        v, t, text = F.col(f"__v_{f}"), F.col(f"__t_{f}"), _string_value(f)
        if f in _STRING_FIELDS:
            # A number keeps its source text (1.50 stays 1.50): lines that hold one are
            # parsed again with their numbers in quotes.
            values[f] = (F.when(t == "STRING", text)
                         .when(t.rlike(_NUMBER_TYPE), F.from_json(quoted, f"`{f}` string", options)[f])
                         .when(t == "BOOLEAN", v.cast("string")))
            checks.append(F.when(t.startswith("OBJECT") | t.startswith("ARRAY"),
                                 F.lit(f"{f}: object or array for a string")).alias(f"__e_{f}"))
            continue
        values[f] = (F.when(v.isNull() | (t == "VOID"), F.lit(0.0))
                     .when(t.startswith("DECIMAL") | (t == "BIGINT"), try_cast(F.col(f"__j_{f}"), "double"))
                     .when(t.rlike(_NUMBER_TYPE), F.try_variant_get(v, "$", "double"))
                     .when((t == "STRING") & text.rlike(NUMERIC_TEXT_PATTERN), try_cast(F.trim(text), "double")))
        checks.append(F.when(F.col(f"__x_{f}").isNull(), F.lit(f"{f}: not a number")).alias(f"__e_{f}"))
    # Values come before the checks that use them, so that each is worked out once.
    valued = typed.select(*df.columns, "__e_line", *[F.col(f"__t_{f}") for f in FILE_FIELDS],
                          *[values[f].alias(f"__x_{f}") for f in FILE_FIELDS])
    staged = valued.select(*df.columns, "__e_line", *checks, *[F.col(f"__x_{f}") for f in FILE_FIELDS])
    q = F.col("__x_quantity")
    integral = (q == F.floor(q)) & q.between(_INT_MIN, _INT_MAX)
    error = _first_error(F.col("__e_line"), *[F.col(f"__e_{f}") for f in FILE_FIELDS],
                         F.when(~integral, F.lit("quantity: not an integer")))
    checked = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    out = []
    for f in FILE_FIELDS:
        x = F.col(f"__x_{f}")
        if f == "quantity":
            x = x.cast("int")
        out.append(F.when(ok, x).alias(f))
    return checked.select(*df.columns, *out, "error")


def parse_orders_strict(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse message-dialect lines strictly into the six table columns and ``error``.

    A line must begin with one JSON object without repeated keys holding all six
    keys (case-sensitive); text after its closing brace is ignored.  OrderID, Category and SubCategory must be JSON strings;
    Amount, Profit and Quantity JSON numbers truncated toward zero, or strings of
    an integer, and must fit a signed 32-bit integer.
    """
    doc = df.withColumn("__d", F.try_parse_json(F.col(line)))
    fields = doc.select("*", *[F.try_variant_get(F.col("__d"), f"$.{k}", "variant").alias(f"__f_{k}") for k in MESSAGE_FIELDS])
    # The type of a whole document takes long to tell, and one that has a field is an object.
    has_no_field = reduce(and_, [F.col(f"__f_{k}").isNull() for k in MESSAGE_FIELDS])
    typed = fields.select(
        *df.columns,
        F.when(F.col("__d").isNull(), F.lit("line: not valid JSON or repeated key"))
         .when(has_no_field & ~F.schema_of_variant(F.col("__d")).startswith("OBJECT"), F.lit("line: not a JSON object"))
         .alias("__e_line"),
        *_described({k: F.col(f"__f_{k}") for k in MESSAGE_FIELDS}),
    )
    values, checks = [], []
    for key in MESSAGE_FIELDS:
        v, t, text, value = F.col(f"__v_{key}"), F.col(f"__t_{key}"), _string_value(key), F.col(f"__x_{key}")
        missing = F.when(t.isNull(), F.lit(f"{key}: missing")).when(t == "VOID", F.lit(f"{key}: null"))
        if key in ("OrderID", "Category", "SubCategory"):
            values.append(F.when(t == "STRING", text).alias(f"__x_{key}"))
            checks.append(missing.when(t != "STRING", F.lit(f"{key}: not a string")))
        else:
            integer_text = text.rlike(INTEGER_TEXT_PATTERN)
            values.append(F.when(t == "BIGINT", try_cast(F.col(f"__j_{key}"), "int"))
                          .when(t.rlike(_NUMBER_TYPE), F.try_variant_get(v, "$", "int"))
                          .when((t == "STRING") & integer_text, try_cast(text, "int")).alias(f"__x_{key}"))
            checks.append(F.when(value.isNull(), missing
                                 .when((t == "STRING") & ~integer_text, F.lit(f"{key}: not an integer string"))
                                 .when((t != "STRING") & ~t.rlike(_NUMBER_TYPE), F.lit(f"{key}: not a number"))
                                 .otherwise(F.lit(f"{key}: out of 32-bit range"))))
    # Only lines without all values are asked for the reason.  A function over an array does it: written out, the
    # checks make the generated code too long for the JVM to compile.
    has_all = reduce(and_, [F.col(f"__x_{k}").isNotNull() for k in MESSAGE_FIELDS])
    reasons = F.filter(F.array(F.col("__e_line"), *checks), lambda reason: reason.isNotNull())
    checked = typed.select("*", *values).select(
        *df.columns, *[F.col(f"__x_{k}") for k in MESSAGE_FIELDS], F.when(~has_all, F.get(reasons, 0)).alias("error"))
    ok = F.col("error").isNull()
    typed_out = [F.when(ok, F.col(f"__x_{k}")).alias(n) for k, n in zip(MESSAGE_FIELDS, TABLE_COLUMNS)]
    return checked.select(*df.columns, *typed_out, "error")


def project_order_columns(parsed: DataFrame) -> DataFrame:
    """Rename file-dialect fields to the table's column names, keeping their types."""
    keep = [c for c in parsed.columns if c not in FILE_FIELDS and c != "error"]
    return parsed.select(*keep, *[F.col(f).alias(n) for f, n in zip(FILE_FIELDS, TABLE_COLUMNS)])


def render_orders(parsed: DataFrame) -> DataFrame:
    """Render parsed file-dialect orders as ``OrderDetails(orderID=..., ...)`` text.

    Null strings print as ``null``, doubles in Java's shortest form, quantity
    as an integer; values are neither quoted nor escaped.
    """
    def show(f: str) -> Column:
        c = F.col(f)
        if f in ("amount", "profit"):
            c = java_double_text(c)
        return F.coalesce(c.cast("string"), F.lit("null"))

    parts = [F.lit("OrderDetails(")]
    for i, f in enumerate(FILE_FIELDS):
        parts.append(F.lit(("" if i == 0 else ", ") + f + "="))
        parts.append(show(f))
    parts.append(F.lit(")"))
    keep = [c for c in parsed.columns if c not in FILE_FIELDS and c != "error"]
    return parsed.select(*keep, F.concat(*parts).alias("text"))


def order_dialect_audit(lines: DataFrame, line: str = "line") -> DataFrame:
    """For every line: whether each dialect's parser accepts it, and if an order id was read."""
    keep = [c for c in lines.columns if c != line]
    lenient = parse_orders_lenient(lines, line).select(
        *lines.columns, F.col("error").isNull().alias("lenient_ok"),
        F.col("orderID").isNotNull().alias("has_order_id"))
    strict = parse_orders_strict(lenient, line)
    return strict.select(*keep, "lenient_ok", F.col("error").isNull().alias("strict_ok"), "has_order_id")
