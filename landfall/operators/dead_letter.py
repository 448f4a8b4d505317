"""Load outcomes: every input line either loads or becomes a dead letter.

An *outcome* frame has one row per record line (or one per undecodable
payload) with ``stage`` null for rows that load and 'decode', 'parse' or
'conform' for rows that fail, ``error`` the stable reason and ``detail`` the
decoder's own message.  Loaded rows and dead letters are two filters of the
same frame, so nothing is dropped silently: their counts always add up to the
input's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.rows import keep_rows
from landfall.functions.text import attribute_value, java_double_text, record_lines, utf8_text
from landfall.operators.orders import (FILE_FIELDS, TABLE_COLUMNS, parse_orders_lenient,
                                       parse_orders_strict)
from landfall.operators.payloads import decompress_payloads
from landfall.operators.schemas import FIXED_ORDER_SCHEMA, SchemaColumn, conform_columns

# Stages at which a delivery or line can fail.
DECODE, PARSE, CONFORM = "decode", "parse", "conform"


def _empty_attributes() -> Column:
    return F.array().cast("array<struct<key:string,value:string>>")


def message_outcomes(messages: DataFrame, decode: bool = True,
                     schema: list[SchemaColumn] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode (optionally), split, parse strictly and conform every delivery.

    Works on batch and streaming frames alike: it is one narrow projection and
    explode, with no shuffle.  ``decode=False`` reads payloads as UTF-8 text
    (the text-message load); a null payload then fails at stage 'decode' too.
    The declared columns of ``schema`` (default: six strings) are added as the
    struct ``record``, apart from the delivery's own columns of the same names.
    Columns named in ``carry`` are passed on to each of its lines.
    """
    schema = schema or FIXED_ORDER_SCHEMA
    p = F.col("payload")
    if decode:
        dec = decompress_payloads(messages)
        failed = p.isNull() | F.col("error").isNotNull()
        reason = F.when(p.isNull(), F.lit("payload: null")).otherwise(
            F.concat(F.lit("payload: cannot be decoded as "), F.col("scheme")))
        detail = F.col("error")
    else:
        dec = messages.withColumn("text", utf8_text(p))
        failed = p.isNull()
        reason = F.lit("payload: null")
        detail = F.lit(None).cast("string")
    lines = F.when(failed, F.array(F.lit(None).cast("string"))).otherwise(record_lines(F.col("text")))
    passed = [c for c in ("message_id", "publish_time", "delivery_attempt", "attributes", *carry)
              if c in messages.columns]
    base = dec.select(
        *passed,
        # Only a failed payload is needed downstream (in its dead letter); good
        # payloads are not copied onto each of their record lines.
        F.when(failed, p).alias("payload"),
        failed.alias("__failed"),
        F.when(failed, reason).alias("__reason"),
        F.when(failed, detail).alias("__detail"),
        F.posexplode(lines).alias("pos", "line"),
    )
    parsed = parse_orders_strict(base, "line")
    values, conform_error = conform_columns(parsed, schema, TABLE_COLUMNS)
    keep = [c for c in parsed.columns if c not in TABLE_COLUMNS and c != "error"]
    out = parsed.select(*keep, F.struct(*values).alias("record"), F.col("error").alias("__parse_error"),
                        conform_error.alias("__conform_error"))
    stage = (F.when(F.col("__failed"), F.lit(DECODE))
             .when(F.col("__parse_error").isNotNull(), F.lit(PARSE))
             .when(F.col("__conform_error").isNotNull(), F.lit(CONFORM)))
    error = (F.when(F.col("__failed"), F.col("__reason"))
             .otherwise(F.coalesce(F.col("__parse_error"), F.col("__conform_error"))))
    return (out.withColumn("stage", stage).withColumn("error", error)
               .withColumn("detail", F.col("__detail"))
               .drop("__failed", "__reason", "__detail", "__parse_error", "__conform_error"))


def file_line_outcomes(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lenient file-dialect parse of every line, conformed to six string columns in ``record``."""
    out = parse_orders_lenient(lines, line)
    out = out.select(*lines.columns, *[F.col(f).alias("__" + f) for f in FILE_FIELDS + ["error"]])
    rendered = []
    for f, name in zip(FILE_FIELDS, TABLE_COLUMNS):
        c = F.col("__" + f)
        rendered.append((java_double_text(c) if f in ("amount", "profit") else c.cast("string")).alias(name))
    return out.select(
        *lines.columns, F.struct(*rendered).alias("record"),
        F.when(F.col("__error").isNotNull(), F.lit(PARSE)).alias("stage"),
        F.col("__error").alias("error"),
        F.lit(None).cast("string").alias("detail"),
    )


def loaded_rows(outcomes: DataFrame) -> DataFrame:
    """The rows that load: declared columns of outcomes with a null stage."""
    return keep_rows(outcomes, F.col("stage").isNull()).select("record.*")


def dead_letter_rows(outcomes: DataFrame) -> DataFrame:
    """Dead-letter table rows for every failing outcome.

    A payload that fails to decode (or is null) keeps its bytes and their UTF-8
    reading ('' and empty bytes for null); a failing line keeps its text and
    UTF-8 bytes.  Attributes are copied (empty when there are none).
    """
    is_payload = F.col("stage") == DECODE
    attributes = (F.coalesce(F.col("attributes"), _empty_attributes())
                  if "attributes" in outcomes.columns else _empty_attributes())
    return keep_rows(outcomes, F.col("stage").isNotNull()).select(
        F.current_timestamp().alias("timestamp"),
        F.when(is_payload, F.coalesce(utf8_text(F.col("payload")), F.lit("")))
         .otherwise(F.col("line")).alias("payloadString"),
        F.when(is_payload, F.coalesce(F.col("payload"), F.lit(b"").cast("binary")))
         .otherwise(F.encode(F.col("line"), "UTF-8")).alias("payloadBytes"),
        attributes.alias("attributes"),
        F.col("error").alias("errorMessage"),
        F.col("detail").alias("stacktrace"),
    )


def file_dead_letter_rows(outcomes: DataFrame) -> DataFrame:
    """Dead-letter rows for failing file lines (no payload, no attributes)."""
    return keep_rows(outcomes, F.col("stage").isNotNull()).select(
        F.current_timestamp().alias("timestamp"),
        F.col("line").alias("payloadString"),
        F.encode(F.col("line"), "UTF-8").alias("payloadBytes"),
        _empty_attributes().alias("attributes"),
        F.col("error").alias("errorMessage"),
        F.col("detail").alias("stacktrace"),
    )


def letter_outcomes(letters: DataFrame, decode: bool = True, schema: list[SchemaColumn] | None = None) -> DataFrame:
    """Try dead letters again, each as a message of its own; the outcomes carry it as the struct ``letter``."""
    messages = letters.select(F.col("payloadBytes").alias("payload"), F.struct(*letters.columns).alias("letter"))
    return message_outcomes(messages, decode, schema, carry=("letter",))


def letters_kept(outcomes: DataFrame, columns: list[str]) -> DataFrame:
    """The dead letters that still fail, as they were.

    Of a letter that held several lines, each failing one becomes a letter with
    the same time and attributes.
    """
    letter, line = F.col("letter"), F.col("line")
    is_whole = (F.col("stage") == DECODE) | line.eqNullSafe(letter["payloadString"])
    own = {"payloadString": line, "payloadBytes": F.encode(line, "UTF-8"), "errorMessage": F.col("error"),
           "stacktrace": F.col("detail")}
    return keep_rows(outcomes, F.col("stage").isNotNull()).select(
        *[F.when(is_whole, letter[c]).otherwise(own.get(c, letter[c])).alias(c) for c in columns])


def dead_letter_summary(outcomes: DataFrame) -> DataFrame:
    """Dead letters per failing stage: ``stage, rows, messages``."""
    return (keep_rows(outcomes, F.col("stage").isNotNull()).groupBy("stage")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("message_id").alias("messages")))


def dead_letter_by_source(outcomes: DataFrame) -> DataFrame:
    """Dead letters per sender: the first ``source`` attribute (null in its own group)."""
    return (keep_rows(outcomes, F.col("stage").isNotNull())
            .withColumn("source", attribute_value(F.col("attributes"), "source"))
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("message_id").alias("messages")))


def fail_on_error(outcomes: DataFrame, what: Column) -> DataFrame:
    """Make any failing row stop the job, naming ``what`` and the reason."""
    return outcomes.withColumn("stage", F.when(
        F.col("stage").isNotNull(),
        F.raise_error(F.concat(F.lit("load failed at "), what, F.lit(": "), F.col("error"))))
        .otherwise(F.col("stage")))
