"""Message bodies to record lines, and record-line metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import record_lines, utf8_length


def split_messages(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per record line of each message, with its 0-based ``pos``.

    Lines end at ``\\n`` or ``\\r\\n``; a lone ``\\r`` is data.  Trailing empty
    lines are dropped, leading and inner ones kept; ``''`` gives one empty line,
    a body of only line breaks none.  A null body gives no rows.
    """
    keep = [c for c in df.columns if c != text]
    return df.select(*keep, F.posexplode(record_lines(F.col(text))).alias("pos", "line"))


def observe_records(df: DataFrame, name: str, line: str = "line") -> DataFrame:
    """Pass rows through unchanged while reporting record and byte counts.

    The counts are Spark observable metrics under ``name``: ``records`` (rows
    with a non-null ``line``) and ``bytes`` (their UTF-8 length), reported per batch or micro-batch
    through ``Observation`` or ``StreamingQueryListener.onQueryProgress``.
    """
    return df.observe(name, F.count(F.col(line)).alias("records"),
                      F.coalesce(F.sum(utf8_length(F.col(line))), F.lit(0)).cast("long").alias("bytes"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row for each ``message_id``: the delivery received first, of several the lowest attempt.

    Messages without an id can't be told apart from others and all stay.
    """
    rest = [c for c in messages.columns if c != "message_id"]
    first = F.min_by(F.struct(*rest), F.struct("received_at", "delivery_attempt")).alias("first")
    known = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(first).select("message_id", "first.*")
    return known.unionByName(messages.where("message_id IS NULL"))
