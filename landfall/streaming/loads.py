"""Streaming loads: watched folders and the order subscription into the order table.

Each stream is one Structured Streaming query whose whole transformation
(decode, split, parse, conform) is a single stateless plan.  The sink is a
``foreachBatch`` function that persists the micro-batch and writes it twice --
accepted rows to the order table, failures to the dead-letter table -- each as
partition ``<stream>-<batch id>``.  A batch replayed after a crash rewrites the
same partitions, so restarting from the checkpoint neither loses nor doubles a
row, and the order table may also be reloaded by batch jobs.

Triggers default to the production cadence (30 s polls for folders, 5 s bulk
loads for messages); pass ``available_now=True`` to drain what is there and stop.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from landfall.functions.rows import spread
from landfall.operators.archive import MOVED, archive_files
from landfall.operators.dead_letter import (
    dead_letter_rows, file_dead_letter_rows, file_line_outcomes, loaded_rows, message_outcomes)
from landfall.operators.schemas import SchemaColumn, read_schema_file
from landfall.sinks.tables import (
    DEAD_LETTER_SCHEMA, LOAD_ID, ORDER_TABLE_SCHEMA, batch_load_id, compact_loads, current_table,
    drop_load, ensure_table, loads, read_table, stream_load_prefix, write_load)
from landfall.sources.files import MAX_FILES_PER_TRIGGER, list_glob, scan_manifest, stream_files
from landfall.sources.messages import stream_binary_messages

FOLDER_POLL = "30 seconds"
LOAD_TRIGGER = "5 seconds"

# Micro-batches after which their small loads are merged.
BATCHES_TO_MERGE = 1000

# Archived micro-batches after which their records are merged.
ARCHIVES_TO_MERGE = 100

# Columns of a table of stream totals, which has one row for each micro-batch.
TOTALS_SCHEMA = [("records", "bigint"), ("bytes", "bigint")]

# Columns of the pending-archive and archive-log tables of a watched folder.
PENDING_SCHEMA = [("source_uri", "string"), ("batch_id", "bigint")]
ARCHIVE_LOG_SCHEMA = [("source_uri", "string"), ("target_uri", "string"), ("status", "string")]


def start_stream(stream: DataFrame, sink, checkpoint: str, trigger: str, available_now: bool,
                 name: str | None = None, mode: str = "append") -> StreamingQuery:
    """Start a stream whose micro-batches ``sink`` writes, at intervals or until all that is there has been read."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def append_stream(rows: DataFrame, table: str, columns: list[tuple[str, str]], checkpoint: str,
                  trigger: str | None = None, available_now: bool = False,
                  totals_table: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a table, creating it if missing; each batch lands once.

    ``trigger=None`` runs micro-batches back to back as data arrives; a
    processing-time trigger such as ``'5 seconds'`` gathers rows into one bulk
    load per interval.  The table's rows do not depend on the interval.  With
    ``totals_table``, the number and bytes of each batch's ``line`` values are
    stored there; see :func:`stream_totals`.
    """
    spark = rows.sparkSession
    ensure_table(spark, table, columns)
    if totals_table:
        ensure_table(spark, totals_table, TOTALS_SCHEMA)
    prefix = stream_load_prefix(checkpoint)
    names = [c for c, _ in columns]

    def sink(batch: DataFrame, batch_id: int) -> None:
        load = batch_load_id(batch, batch_id, prefix)
        if totals_table:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        write_load(batch.select(*names), table, load)
        if totals_table:
            write_load(batch.agg(*line_totals()), totals_table, load)
            batch.unpersist()
        _merge_settled(batch.sparkSession, batch_id, table, *([totals_table] if totals_table else []))

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _merge_settled(spark: SparkSession, batch_id: int, *tables: str) -> None:
    """Now and then, merge the small loads of earlier micro-batches."""
    if (batch_id + 1) % BATCHES_TO_MERGE == 0:
        for table in tables:
            compact_loads(spark, table)


def _message_sink(table: str, dead_letter_table: str, prefix: str, totals_table: str | None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        load = batch_load_id(batch, batch_id, prefix)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_load(loaded_rows(batch), table, load)
            write_load(dead_letter_rows(batch), dead_letter_table, load)
            if totals_table:
                write_load(batch.agg(*line_totals()), totals_table, load)
        finally:
            batch.unpersist()
        _merge_settled(batch.sparkSession, batch_id, table, dead_letter_table, *([totals_table] if totals_table else []))
    return sink


def line_totals() -> list[Column]:
    """``records`` and ``bytes`` of the record lines."""
    line = F.col("line")
    return [F.count(line).alias("records"),
            F.coalesce(F.sum(F.octet_length(line)), F.lit(0)).cast("long").alias("bytes")]


def stream_totals(spark: SparkSession, totals_table: str) -> DataFrame:
    """Records and bytes of all micro-batches of the streams that store their totals in this table.

    A batch's totals are counted from its rows and stored under its load id, so
    restarts lose none of them and a replayed batch counts once.
    """
    return read_table(spark, totals_table).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name, _ in TOTALS_SCHEMA])


def observed_outcomes(outcomes: DataFrame, name: str) -> DataFrame:
    """Report ``records`` and ``bytes`` of the record lines in every micro-batch."""
    return outcomes.observe(name, *line_totals())


def order_messages_to_table(spark: SparkSession, subscription: str | DataFrame, table: str,
                            dead_letter_table: str,
                            checkpoint: str, decode: bool = True,
                            schema: list[SchemaColumn] | str | None = None,
                            max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                            available_now: bool = False,
                            metrics_name: str = "order_records",
                            totals_table: str | None = None) -> StreamingQuery:
    """Stream order messages into the order table every 5 seconds, with dead letters.

    ``decode=True`` is the compressed-message load (payloads decoded by their
    first byte and conformed to ``schema``, read once by the caller at start);
    ``decode=False`` the text-message load (payloads read as UTF-8, six string
    columns).  Rows and bytes per batch are reported as observed metrics, and
    stored in ``totals_table`` if one is named (see :func:`stream_totals`).
    ``schema`` may be a schema file's path, read here once before the query
    starts, so an unreadable file stops the job before any row is written.
    ``subscription`` is a drop folder of captured deliveries, or a streaming
    DataFrame of deliveries (for example ``sources.messages.from_kafka(...)``).
    """
    if isinstance(schema, str):
        schema = read_schema_file(spark, schema)
    columns = [(c.name, c.data_type) for c in schema] if schema else ORDER_TABLE_SCHEMA
    ensure_table(spark, table, columns)
    ensure_table(spark, dead_letter_table, DEAD_LETTER_SCHEMA)
    if totals_table:
        ensure_table(spark, totals_table, TOTALS_SCHEMA)
    messages = (subscription if isinstance(subscription, DataFrame)
                else stream_binary_messages(spark, subscription, max_files_per_trigger))
    outcomes = observed_outcomes(message_outcomes(spread(messages), decode=decode, schema=schema), metrics_name)
    sink = _message_sink(table, dead_letter_table, stream_load_prefix(checkpoint), totals_table)
    return start_stream(outcomes, sink, checkpoint, LOAD_TRIGGER, available_now)


def committed_batches(spark: SparkSession, checkpoint: str) -> int:
    """One more than the last micro-batch that the stream's checkpoint records as committed."""
    try:
        commits = [path.rsplit("/", 1)[1] for path, _ in list_glob(spark, f"{checkpoint}/commits/*")]
    except FileNotFoundError:
        return 0
    return max((int(name) + 1 for name in commits if name.isdigit()), default=0)


def archive_pending(spark: SparkSession, root: str, pending_table: str, archive_log: str,
                    before_batch: int | None = None) -> None:
    """Move the files of committed batches, log the outcome and clear them from the pending table.

    The files of batch *k* are archived together and logged as load
    ``archive-k`` in the same job, so a failure leaves no record and the next
    call moves that batch's files again (moves are idempotent).  Files that had
    to stay in the folder stay in the pending table too, as load ``kept-k``.

    A batch's record is looked up only while its files are pending, so the
    records of settled batches are merged, and neither table's loads grow in
    number with the batches.
    """
    done = _archived_batches(spark, archive_log)
    pending = current_table(spark, pending_table).where(F.col(LOAD_ID).startswith("stream-"))
    if before_batch is not None:
        pending = pending.where(F.col("batch_id") < before_batch)
    for k, load in sorted(tuple(r) for r in pending.select("batch_id", LOAD_ID).distinct().collect()):
        log = f"archive-{k}"
        if k not in done:
            files = pending.where(F.col(LOAD_ID) == load).select(F.col("source_uri").alias("path"))
            write_load(archive_files(files, root), archive_log, log)
        stayed = current_table(spark, archive_log).where((F.col(LOAD_ID) == log) & (F.col("status") != MOVED))
        write_load(stayed.select("source_uri", F.lit(k).cast("long").alias("batch_id")), pending_table, f"kept-{k}")
        drop_load(spark, pending_table, load)
    for table, kind in ((archive_log, "archive-"), (pending_table, "kept-")):
        if sum(x.startswith(kind) for x in loads(spark, table)) >= ARCHIVES_TO_MERGE:
            compact_loads(spark, table, (kind,))


def _archived_batches(spark: SparkSession, archive_log: str) -> set[int]:
    return {int(x[len("archive-"):]) for x in loads(spark, archive_log) if x.startswith("archive-")}


def order_folder_watch(spark: SparkSession, root: str, glob: str, table: str, dead_letter_table: str,
                       checkpoint: str, pending_table: str, archive_log: str,
                       max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                       available_now: bool = False) -> StreamingQuery:
    """Watch ``root + glob`` forever, append each new file's rows, archive files after commit.

    The folder is polled every 30 seconds.  Which files make up a micro-batch is
    on record before it starts, so a batch that is run again after a crash loads
    the same files under the same load id and doubles nothing.  It writes its
    rows, its dead letters and the list of its files (``pending_table``); the
    files of earlier batches, which have committed, are archived at the start of
    the next batch, and the last batch's by :func:`finish_folder_watch` when the
    query stops.  Moves are idempotent and logged in ``archive_log``.
    """
    ensure_table(spark, table, ORDER_TABLE_SCHEMA)
    ensure_table(spark, dead_letter_table, DEAD_LETTER_SCHEMA)
    ensure_table(spark, pending_table, PENDING_SCHEMA)
    ensure_table(spark, archive_log, ARCHIVE_LOG_SCHEMA)
    prefix = stream_load_prefix(checkpoint)

    def sink(files: DataFrame, batch_id: int) -> None:
        session = files.sparkSession
        load = batch_load_id(files, batch_id, prefix)
        archive_pending(session, root, pending_table, archive_log, before_batch=batch_id)
        outcomes = file_line_outcomes(scan_manifest(session, files)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_load(loaded_rows(outcomes), table, load)
            write_load(file_dead_letter_rows(outcomes), dead_letter_table, load)
            write_load(files.select(F.col("path").alias("source_uri"), F.lit(batch_id).cast("long").alias("batch_id")),
                       pending_table, load)
        finally:
            outcomes.unpersist()
        _merge_settled(session, batch_id, table, dead_letter_table)

    return _start_watch(spark, root + glob, sink, checkpoint, max_files_per_trigger, available_now)


def _start_watch(spark: SparkSession, glob: str, sink, checkpoint: str, max_files_per_trigger: int | None,
                 available_now: bool) -> StreamingQuery:
    """Start a stream of new files, which are recorded beside its other checkpoint data."""
    # Only with this setting, which Spark reads while the stream runs, does a run that first repeats an
    # unfinished batch go on to drain the rest.  The caller's own session stays as it is.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    files = stream_files(session, glob, f"{checkpoint}/new_files", None if available_now else max_files_per_trigger)
    return start_stream(files, sink, checkpoint, FOLDER_POLL, available_now)


def finish_folder_watch(spark: SparkSession, query: StreamingQuery, root: str, pending_table: str,
                        archive_log: str, *, checkpoint: str) -> None:
    """Stop the watch and archive the files of its last committed batches.

    A batch that ``checkpoint`` does not record as committed is replayed when the
    watch starts again, so its files stay where they are.
    """
    query.stop()
    archive_pending(spark, root, pending_table, archive_log, before_batch=committed_batches(spark, checkpoint))


def archive_status(spark: SparkSession, archive_log: str) -> DataFrame:
    """Archive outcome of every watched file that has been archived."""
    return current_table(spark, archive_log).drop(LOAD_ID)


def watch_file_lines(spark: SparkSession, glob: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                     available_now: bool = False) -> StreamingQuery:
    """Append the lines (``path, line``) of every new file matching ``glob`` to a table, once.

    Polls every 30 seconds.  Names, modification times and order of arrival make
    no difference, and a restart from ``checkpoint`` reads no file twice.
    """
    ensure_table(spark, table, [("path", "string"), ("line", "string")])
    prefix = stream_load_prefix(checkpoint)

    def sink(files: DataFrame, batch_id: int) -> None:
        session = files.sparkSession
        write_load(scan_manifest(session, files), table, batch_load_id(files, batch_id, prefix))
        _merge_settled(session, batch_id, table)

    return _start_watch(spark, glob, sink, checkpoint, max_files_per_trigger, available_now)


class ObservedTotals(StreamingQueryListener):
    """Adds up one set of observed metrics over all micro-batches of the streams started after it.

    Spark itself keeps only the latest progress reports of a stream.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name = spark, name
        self._totals: dict[str, int] = {}
        self._ended: set[str] = set()
        self._news = threading.Condition()
        spark.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get(self._name)
        if metrics is not None:
            with self._news:
                for key, value in metrics.asDict().items():
                    self._totals[key] = self._totals.get(key, 0) + (value or 0)

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def so_far(self) -> dict[str, int]:
        """The totals of the micro-batches reported until now."""
        with self._news:
            return dict(self._totals)

    def of_ended(self, query: StreamingQuery, timeout: float = 60.0) -> dict[str, int]:
        """The totals once all reports of an ended query have come in; listens no longer."""
        with self._news:
            if not self._news.wait_for(lambda: str(query.runId) in self._ended, timeout):
                raise TimeoutError("the stream's last report has not come in")
        self._spark.streams.removeListener(self)
        return self.so_far()
