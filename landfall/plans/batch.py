"""Batch loads: files or captured messages into the order table, in one commit.

Every load has two outputs, the order table and the dead-letter table, and
takes ``on_error``:

* ``'dead_letter'`` -- failing lines go to the dead-letter table, good ones load;
* ``'fail'`` -- the first failing line stops the write job, so the table keeps
  its previous rows, no dead letters are written and no file is moved.

Loads that read a landing glob freeze the matching files as a manifest first,
read exactly those files, replace the table, and only after that commit
archive the same manifest.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.rows import keep_rows
from landfall.operators.archive import archive_files, archive_plan
from landfall.operators.dead_letter import (
    CONFORM, dead_letter_rows, fail_on_error, file_dead_letter_rows, file_line_outcomes, letter_outcomes, letters_kept,
    loaded_rows, message_outcomes)
from landfall.operators.messages import first_deliveries
from landfall.operators.orders import TABLE_COLUMNS
from landfall.operators.sales import sales_line_totals
from landfall.operators.schemas import SchemaColumn
from landfall.operators.words import count_lines, word_count
from landfall.sinks.tables import (
    DEAD_LETTER_SCHEMA, LOAD_ID, ORDER_TABLE_SCHEMA, current_table, drop_load, ensure_table, loads,
    move_rows, new_load_id, read_table, replace_table, settle_moves, settled_loads, write_load)
from landfall.sinks.text import write_text
from landfall.sources.files import distinct_files, file_manifest, scan_manifest

ON_ERROR = ("dead_letter", "fail")

# Columns of the archive log a glob load keeps of its moves.
ARCHIVE_LOG_SCHEMA = [("source_uri", "string"), ("target_uri", "string"), ("status", "string"),
                      ("rows_loaded", "bigint")]


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")


def load_file_lines(lines: DataFrame, table: str, dead_letter_table: str,
                    on_error: str = "dead_letter", load_id: str | None = None) -> str:
    """Replace the order table with the accepted file-dialect lines of ``lines``.

    ``lines`` holds ``path, line`` (or already their parse outcomes).  Returns the
    load id.  With ``on_error="fail"`` a failing line raises an error naming its
    file and reason.
    """
    _check_mode(on_error)
    spark = lines.sparkSession
    ensure_table(spark, table, ORDER_TABLE_SCHEMA)
    ensure_table(spark, dead_letter_table, DEAD_LETTER_SCHEMA)
    outcomes = file_line_outcomes(lines) if "stage" not in lines.columns else lines
    if on_error == "fail":
        outcomes = fail_on_error(outcomes, F.col("path"))
        return replace_table(loaded_rows(outcomes), table, load_id)
    return _replace_with_dead_letters(loaded_rows(outcomes), table, file_dead_letter_rows(outcomes),
                                      dead_letter_table, load_id)


def _replace_with_dead_letters(rows: DataFrame, table: str, dead_letters: DataFrame, dead_letter_table: str,
                               load_id: str | None = None) -> str:
    """Write the dead letters, then replace the table; if that fails, both are as they were."""
    load_id = load_id or new_load_id()
    write_load(dead_letters, dead_letter_table, load_id)
    try:
        return replace_table(rows, table, load_id)
    except Exception:
        drop_load(rows.sparkSession, dead_letter_table, load_id)
        raise


def order_file_to_table(spark: SparkSession, path: str, table: str, dead_letter_table: str,
                        on_error: str = "dead_letter") -> DataFrame:
    """Load one file of order JSON lines into the order table, replacing its rows."""
    manifest = file_manifest(spark, path, literal=True)
    outcomes = file_line_outcomes(scan_manifest(spark, manifest)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        load_file_lines(outcomes, table, dead_letter_table, on_error)
    finally:
        outcomes.unpersist()
    return read_table(spark, table)


def order_glob_to_table(spark: SparkSession, root: str, glob: str, table: str,
                        dead_letter_table: str, archive_log: str,
                        on_error: str = "dead_letter") -> DataFrame:
    """Load every file matching ``root + glob``, replace the table, then archive those files.

    The manifest is frozen at the start; a glob matching nothing raises before
    anything is written.  Archiving starts only after the table write has
    committed and covers exactly the manifest; its outcome per file, with the
    number of the file's rows now in the table, is appended to ``archive_log``.
    Returns this run's archive rows.

    If an earlier run of the same table, root and glob committed its table write
    but stopped while archiving, this call only finishes that run's archive step (over its own manifest,
    kept in the log) and returns its rows; the committed table is not reloaded
    from the files that were still in place.
    """
    _check_mode(on_error)
    kind = "batch-" + uuid.uuid5(uuid.NAMESPACE_URL, "\n".join((table, root, glob))).hex[:16]
    finished = _finish_interrupted_archive(spark, root, archive_log, kind)
    if finished is not None:
        return finished
    manifest = file_manifest(spark, root + glob)
    # The lines are parsed once: the table, the dead letters and the per-file
    # counts all read the same persisted outcomes.
    outcomes = file_line_outcomes(scan_manifest(spark, manifest)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _load_and_archive(spark, root, manifest, outcomes, table, dead_letter_table,
                                 archive_log, on_error, new_load_id(kind))
    finally:
        outcomes.unpersist()


def _load_and_archive(spark, root, manifest, outcomes, table, dead_letter_table, archive_log,
                      on_error, load_id):
    load_file_lines(outcomes, table, dead_letter_table, on_error, load_id)
    # Per-file counts are taken before any file moves, and kept in the log.
    loaded = (keep_rows(outcomes, F.col("stage").isNull())
              .groupBy(F.col("path").alias("source_uri")).agg(F.count(F.lit(1)).alias("rows_loaded")))
    counts = (manifest.select(F.col("path").alias("source_uri"))
              .join(loaded, "source_uri", "left")
              .select("source_uri", F.lit(None).cast("string").alias("target_uri"),
                      F.lit("loaded").alias("status"),
                      F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded")))
    ensure_table(spark, archive_log, ARCHIVE_LOG_SCHEMA)
    staged = _staged_counts(archive_log)
    ensure_table(spark, staged, ARCHIVE_LOG_SCHEMA)
    write_load(counts, staged, load_id)
    _archive_staged(spark, root, archive_log, load_id)
    return current_table(spark, archive_log).where(F.col(LOAD_ID) == load_id).drop(LOAD_ID)


def _staged_counts(archive_log: str) -> str:
    """Table holding, per committed load, its manifest and per-file row counts until archived."""
    return archive_log + "_counts"


def _archive_staged(spark: SparkSession, root: str, archive_log: str, load_id: str) -> None:
    """Move the staged manifest of one committed load, log the outcome, clear the stage."""
    staged = _staged_counts(archive_log)
    logged = (current_table(spark, staged).where(F.col(LOAD_ID) == load_id)
              .select("source_uri", "rows_loaded"))
    moves = archive_files(logged.select(F.col("source_uri").alias("path")), root)
    report = moves.join(logged, "source_uri", "left").select(
        "source_uri", "target_uri", "status", F.coalesce(F.col("rows_loaded"), F.lit(0)).alias("rows_loaded"))
    write_load(report, archive_log, load_id)
    drop_load(spark, staged, load_id)


def _finish_interrupted_archive(spark: SparkSession, root: str, archive_log: str, kind: str) -> DataFrame | None:
    staged = _staged_counts(archive_log)
    if not spark.catalog.tableExists(staged):
        return None
    pending = [x for x in loads(spark, staged) if x.startswith(kind)]
    if not pending:
        return None
    for load_id in pending:
        _archive_staged(spark, root, archive_log, load_id)
    return current_table(spark, archive_log).where(F.col(LOAD_ID).isin(pending)).drop(LOAD_ID)


def _load_messages(messages: DataFrame, table: str, dead_letter_table: str, decode: bool,
                   schema: list[SchemaColumn] | None, on_error: str) -> str:
    _check_mode(on_error)
    spark = messages.sparkSession
    outcomes = message_outcomes(messages, decode=decode, schema=schema)
    columns = [(c.name, c.data_type) for c in schema] if schema else ORDER_TABLE_SCHEMA
    ensure_table(spark, table, columns)
    ensure_table(spark, dead_letter_table, DEAD_LETTER_SCHEMA)
    if on_error == "fail":
        message = F.concat(F.lit("message "), F.coalesce("message_id", F.lit("without id")))
        return replace_table(loaded_rows(fail_on_error(outcomes, message)), table)
    outcomes = outcomes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _replace_with_dead_letters(loaded_rows(outcomes), table,
                                          dead_letter_rows(outcomes), dead_letter_table)
    finally:
        outcomes.unpersist()


def order_messages_backfill(messages: DataFrame, table: str, dead_letter_table: str,
                            schema: list[SchemaColumn] | None = None,
                            on_error: str = "dead_letter") -> DataFrame:
    """Replay captured deliveries through the compressed-message load as one batch.

    Each payload is decoded, split, parsed strictly and conformed to ``schema``
    (default: six strings); the table is replaced by the accepted rows, and
    failing payloads and lines go to the dead-letter table.  With
    ``on_error="fail"`` the first of them stops the run with an error that names
    its message, and nothing changes.
    """
    _load_messages(messages, table, dead_letter_table, True, schema, on_error)
    return read_table(messages.sparkSession, table)


def order_text_messages_backfill(messages: DataFrame, table: str, dead_letter_table: str,
                                 on_error: str = "dead_letter") -> DataFrame:
    """Replay captured deliveries through the text-message load (no decoding) as one batch."""
    _load_messages(messages, table, dead_letter_table, False, None, on_error)
    return read_table(messages.sparkSession, table)


def dead_letter_reload(spark: SparkSession, table: str, dead_letter_table: str, schema: list[SchemaColumn] | None = None,
                       decode: bool = True, streams_committed: bool = False) -> DataFrame:
    """Load the dead letters that pass by now into the order table, and keep the others.

    Run it after a schema or parser fix.  Each letter is handled as a message of
    the load that rejected it.  Its rows enter ``table`` in the same commit in
    which it leaves ``dead_letter_table``, so a run that stops anywhere, and any
    further run, loads nothing twice and loses no letter.

    The newest batch of each stream is left for a later run, because a restart of
    the stream may write its letters again.  ``streams_committed=True`` includes
    it: say so only of streams that are stopped with all their batches committed.
    """
    ensure_table(spark, table, [(c.name, c.data_type) for c in schema] if schema else ORDER_TABLE_SCHEMA)
    settle_moves(spark, table, dead_letter_table)
    taken = loads(spark, dead_letter_table)
    taken = taken if streams_committed else settled_loads(taken)
    letters = current_table(spark, dead_letter_table).where(F.col(LOAD_ID).isin(taken)).drop(LOAD_ID)
    outcomes = letter_outcomes(letters, decode, schema).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = loaded_rows(outcomes)
        if not rows.isEmpty():
            move_rows(rows, table, letters_kept(outcomes, letters.columns), dead_letter_table, taken)
    finally:
        outcomes.unpersist()
    return read_table(spark, table)


def dead_letter_replay(spark: SparkSession, dead_letter_table: str, schema: list[SchemaColumn] | None = None,
                       decode: bool = True) -> DataFrame:
    """Try the dead letters again and tell which would load by now; no table changes.

    Each letter is handled as a message of the load that rejected it.  One row
    per letter: ``payloadBytes`` and ``attributes`` as they are, ``loads`` if it has
    record lines and all of them pass, else ``error``, the first reason.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    letters = current_table(spark, dead_letter_table).select(place, "payloadBytes", "attributes")
    outcomes = message_outcomes(letters.select("place", F.col("payloadBytes").alias("payload")), decode, schema,
                                carry=("place",))
    reason = F.min(F.when(F.col("stage").isNotNull(), F.struct("pos", "error")))["error"]
    tried = outcomes.groupBy("place").agg(F.count("*").alias("lines"), reason.alias("reason"))
    error = F.when(F.col("lines").isNull(), F.lit("payload: no record line")).otherwise(F.col("reason"))
    return letters.join(tried, "place", "left").select(
        "payloadBytes", "attributes", error.isNull().alias("loads"), error.alias("error"))


def conform_messages(messages: DataFrame, schema: list[SchemaColumn], dead_letter_table: str) -> DataFrame:
    """The parsed records of captured deliveries in the columns of a schema file.

    Records that do not fit the file go to the dead-letter table.  Payloads and
    lines that are no records are left to the load that reports them.  The
    returned rows are read from persisted outcomes, so nothing is decoded twice.
    """
    ensure_table(messages.sparkSession, dead_letter_table, DEAD_LETTER_SCHEMA)
    outcomes = message_outcomes(messages, schema=schema).persist(StorageLevel.MEMORY_AND_DISK)
    write_load(dead_letter_rows(keep_rows(outcomes, F.col("stage") == CONFORM)), dead_letter_table, new_load_id(),
               fresh=True)
    return loaded_rows(outcomes)


def order_table_deduplicated(spark: SparkSession, glob: str, messages: DataFrame, table: str,
                             dead_letter_table: str) -> DataFrame:
    """Rebuild the order table from files and messages, counting each only once.

    Of deliveries with the same ``message_id`` the first counts, and of files with
    the same lines in the same order only one, whatever their names.  Equal lines
    within a file or message, and equal messages under different ids, all count.
    The table is replaced in one commit; what fails goes to the dead-letter table.
    """
    ensure_table(spark, table, ORDER_TABLE_SCHEMA)
    ensure_table(spark, dead_letter_table, DEAD_LETTER_SCHEMA)
    files = distinct_files(file_manifest(spark, glob)).persist()
    from_files = file_line_outcomes(scan_manifest(spark, files)).persist(StorageLevel.MEMORY_AND_DISK)
    from_messages = message_outcomes(first_deliveries(messages)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _replace_with_dead_letters(loaded_rows(from_files).unionByName(loaded_rows(from_messages)), table,
                                   file_dead_letter_rows(from_files).unionByName(dead_letter_rows(from_messages)),
                                   dead_letter_table)
    finally:
        for frame in (files, from_files, from_messages):
            frame.unpersist()
    return read_table(spark, table)


def order_table_rebuild(files: DataFrame, listing: DataFrame, root: str, table: str,
                        dead_letter_table: str) -> DataFrame:
    """Rebuild the order table from its files wherever an interrupted archive run has left them.

    ``files`` names them by the ``path`` they landed at, and ``listing`` holds the
    ``path, length`` of the objects that exist.  Each file is read once: where it
    landed if it is still there, else under its archive name.  The table is
    replaced in one commit, failing lines go to the dead-letter table, and no
    object is touched.  Returns the ``path`` of the files that exist in neither
    place, which give no rows.
    """
    spark = files.sparkSession
    planned = archive_plan(files.select("path").distinct(), root).select("path", "target_uri")
    archived = listing.select(F.col("path").alias("target_uri"), F.col("length").alias("archived_length"))
    placed = planned.join(listing.select("path", "length"), "path", "left").join(archived, "target_uri", "left").select(
        "path", F.when(F.col("length").isNotNull(), F.struct("path", "length"))
        .when(F.col("archived_length").isNotNull(), F.struct(F.col("target_uri").alias("path"), F.col("archived_length").alias("length")))
        .alias("place")).persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = file_line_outcomes(scan_manifest(spark, placed.where("place IS NOT NULL").select("place.*"))) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        load_file_lines(outcomes, table, dead_letter_table)
    finally:
        outcomes.unpersist()
    return placed.where("place IS NULL").select("path")


def sales_csv_to_text(spark: SparkSession, glob: str, out_dir: str, dead_letter_table: str,
                      on_error: str = "dead_letter") -> DataFrame:
    """Write ``product,total,detail`` text lines for every sales line of the matching files.

    Failing lines go to the dead-letter table with their reason; with
    ``on_error='fail'`` the first failing line stops the job and nothing is
    written.  Returns the written lines read back.
    """
    _check_mode(on_error)
    lines = scan_manifest(spark, file_manifest(spark, glob))
    # Parse once; the text output and the dead letters both read these rows.
    totals = sales_line_totals(lines.withColumn("__line", F.col("line")), "__line")
    if on_error == "fail":
        totals = totals.withColumn("value", F.when(
            F.col("error").isNotNull(),
            F.raise_error(F.concat(F.lit("sales line failed in "), F.col("path"), F.lit(": "),
                                   F.col("error")))).otherwise(F.col("value")))
    totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_text(keep_rows(totals, F.col("error").isNull()), out_dir)
        if on_error == "dead_letter":
            ensure_table(spark, dead_letter_table, DEAD_LETTER_SCHEMA)
            bad = keep_rows(totals, F.col("error").isNotNull())
            write_load(bad.select(
                F.current_timestamp().alias("timestamp"), F.col("line").alias("payloadString"),
                F.encode(F.col("line"), "UTF-8").alias("payloadBytes"),
                F.array().cast("array<struct<key:string,value:string>>").alias("attributes"),
                F.col("error").alias("errorMessage"), F.lit(None).cast("string").alias("stacktrace")),
                dead_letter_table, new_load_id(), fresh=True)
    finally:
        totals.unpersist()
    return spark.read.option("lineSep", "\n").text(out_dir)


def word_count_to_text(texts: DataFrame, out_dir: str, text: str = "text") -> DataFrame:
    """Count the words of a text column and write ``word: count`` lines to ``out_dir``.

    The returned counts are persisted; unpersist them when done.
    """
    counts = word_count(texts, text).persist(StorageLevel.MEMORY_AND_DISK)
    write_text(count_lines(counts), out_dir)
    return counts


def word_count_files(spark: SparkSession, input_glob: str, out_dir: str) -> DataFrame:
    """Count the words of every line of the matching text files into ``out_dir``."""
    return word_count_to_text(spark.read.text(input_glob), out_dir, "value")


def table_overwrite(rows: DataFrame, table: str) -> DataFrame:
    """Create the order table if needed and replace its rows with ``rows`` in one commit."""
    spark = rows.sparkSession
    ensure_table(spark, table, ORDER_TABLE_SCHEMA)
    replace_table(rows.select(*TABLE_COLUMNS), table)
    return read_table(spark, table)
