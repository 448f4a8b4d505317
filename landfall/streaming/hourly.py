"""Sales per hour and category, kept up to date from the order message stream.

A streaming aggregation decides which delivery of each message counts, and only
those are decoded.  Every micro-batch then stores what it adds to the totals, a few
rows for each hour it touches, as a load of its own.  :func:`hourly_sales` adds
these up, so late messages, replayed batches and restarts need no special case.

A message is counted in the micro-batch that brings it.  Should a delivery that was
received earlier arrive in a later one, the load holds a correction of that
message, which takes the place of its corrections before.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.rows import keep_rows
from landfall.operators.messages import split_messages
from landfall.operators.orders import parse_orders_strict
from landfall.operators.payloads import decompress_payloads
from landfall.sinks.tables import batch_load_id, compact_loads, ensure_table, read_table, stream_load_prefix, write_load
from landfall.sources.files import MAX_FILES_PER_TRIGGER
from landfall.sources.messages import stream_binary_messages
from landfall.streaming.loads import BATCHES_TO_MERGE, LOAD_TRIGGER, start_stream

_KEY = ["hour", "Category"]
_SUMS = ["lines", "quantity", "amount", "profit"]
# Rows that correct one message name it, with the number of its deliveries so far.
_CORRECTED = ["message_id", "deliveries"]
HOURLY_SALES_SCHEMA = [("hour", "timestamp"), ("Category", "string"), *[(name, "bigint") for name in _SUMS],
                       ("message_id", "string"), ("deliveries", "bigint")]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def counted_deliveries(messages: DataFrame) -> DataFrame:
    """Which deliveries of a stream count: ``message_id, deliveries, weight, published, payload``.

    Of the deliveries of one ``message_id`` the first received counts, of several
    the lowest attempt.  Messages without an id can't be told apart, so all count.
    A message that is new in a micro-batch gives one row of weight 1, without its
    id.  If another delivery counts from a later micro-batch on, that one has weight
    1 and the one counted at first -1; a row of weight 0 stands for the correction
    itself, as neither may hold a record.

    The state keeps both deliveries of every message without end, since a
    redelivery may come at any time.  Micro-batches are told apart by the times at
    which they start, so a restart must not take place on a machine whose clock is behind.
    """
    delivery = [F.coalesce(F.unix_micros("received_at"), F.lit(0)).alias("received"),
                F.coalesce(F.col("delivery_attempt").cast("long"), F.lit(0)).alias("attempt"),
                F.unix_micros("publish_time").alias("published"), F.col("payload")]
    started = F.current_timestamp()
    seen = messages.where("publish_time is not null").select(
        "message_id", F.when(F.col("message_id").isNull(), F.uuid()).alias("unnamed"),
        F.struct(*delivery).alias("delivery"), started.alias("started"))
    states = seen.groupBy("message_id", "unnamed").agg(
        F.count("*").alias("deliveries"), F.min("delivery").alias("counted"), F.min(F.struct("started", "delivery")).alias("first"))

    def row(weight: int, published, payload):
        return F.struct(F.lit(weight).cast("long").alias("weight"), published.alias("published"), payload.alias("payload"))

    counted, first = F.col("counted"), F.col("first.delivery")
    now = row(1, counted["published"], counted["payload"])
    corrected = F.array(now, row(-1, first["published"], first["payload"]), row(0, F.lit(None).cast("long"), F.lit(b"")))
    is_new = F.col("first.started") == started
    return states.select(
        *[F.when(~is_new, F.col(name)).alias(name) for name in _CORRECTED],
        F.inline(F.when(is_new, F.array(now)).when(counted != first, corrected)))


def _summed(changes: DataFrame, *keys: str) -> DataFrame:
    return changes.groupBy(*_KEY, *keys).agg(*[F.sum(name).alias(name) for name in _SUMS])


def _in_force(changes: DataFrame) -> DataFrame:
    """The changes without corrections that a later one of the same message has replaced."""
    latest = F.max("deliveries").over(Window.partitionBy("message_id"))
    corrections = changes.where("message_id is not null").withColumn("latest", latest).where("deliveries = latest").drop("latest")
    return changes.where("message_id is null").unionByName(corrections)


def sales_changes(counted: DataFrame) -> DataFrame:
    """What counted deliveries add to the totals of each hour (UTC) and category.

    Lines count that the strict parser accepts; other lines and payloads add nothing.
    """
    decoded = decompress_payloads(counted)
    texts = keep_rows(decoded, F.col("error").isNull() & F.col("text").isNotNull()).select(
        *_CORRECTED, "weight", "published", "text")
    orders = parse_orders_strict(split_messages(texts))
    seconds = F.unix_seconds(F.timestamp_micros("published"))
    weighted = [(F.col("weight") * F.col(name.capitalize())).alias(name) for name in _SUMS[1:]]
    return _summed(keep_rows(orders, F.col("error").isNull() | (F.col("weight") == 0)).select(
        F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"), "Category",
        F.col("weight").alias("lines"), *weighted, *_CORRECTED), *_CORRECTED)


def order_hourly_sales(spark: SparkSession, subscription: str | DataFrame, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                       available_now: bool = False) -> StreamingQuery:
    """Keep sales per hour and category up to date from order messages, each counted once.

    ``subscription`` is a drop folder of deliveries or a streaming DataFrame of
    them.  ``table`` receives the changes of each micro-batch; read the totals
    with :func:`hourly_sales`.  A message counts in the hour it was published,
    however late it arrives.
    """
    ensure_table(spark, table, HOURLY_SALES_SCHEMA)
    messages = (subscription if isinstance(subscription, DataFrame)
                else stream_binary_messages(spark, subscription, max_files_per_trigger))
    prefix = stream_load_prefix(checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        begun = time.time()
        write_load(sales_changes(batch), table, batch_load_id(batch, batch_id, prefix))
        if (batch_id + 1) % BATCHES_TO_MERGE == 0:
            compact_loads(batch.sparkSession, table, combine=lambda rows: _summed(_in_force(rows), *_CORRECTED))
        while time.time() <= begun:  # the clock has been set back, and the next micro-batch must start later than this one
            time.sleep(0.1)

    # The state of all messages outgrows the executors' memory, so it is kept on disk.  A stream takes over the
    # session's settings when it starts.
    session = messages.sparkSession
    before = session.conf.get(STATE_STORE)
    session.conf.set(STATE_STORE, ROCKSDB)
    try:
        return start_stream(counted_deliveries(messages), sink, checkpoint, LOAD_TRIGGER, available_now, mode="update")
    finally:
        session.conf.set(STATE_STORE, before)


def hourly_sales(spark: SparkSession, table: str) -> DataFrame:
    """The totals so far: ``hour, Category, lines, quantity, amount, profit``."""
    return _summed(_in_force(read_table(spark, table))).where("lines > 0")
