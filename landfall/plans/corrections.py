"""Corrections of an order table that loads have already filled."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.rows import keep_rows
from landfall.functions.text import try_cast
from landfall.operators.archive import MOVED
from landfall.operators.dead_letter import CONFORM, file_dead_letter_rows, file_line_outcomes, loaded_rows
from landfall.operators.schemas import SchemaColumn, conform_runtime_schema
from landfall.sinks.tables import (
    DEAD_LETTER_SCHEMA, LOAD_ID, current_table, drop_load, ensure_table, loads, move_rows, read_table, retype_table,
    settle_moves, store_columns, write_load)
from landfall.sources.files import scan_manifest

WITHDRAWN_SCHEMA = [("path", "string")]


def withdrawn_files(table: str) -> str:
    """Table that lists the files whose rows have been taken back from ``table``."""
    return table + "_withdrawn_files"


def order_files_withdraw(spark: SparkSession, files: DataFrame, listing: DataFrame, table: str, dead_letter_table: str,
                         pending_table: str, archive_log: str) -> DataFrame:
    """Take back what wrongly delivered files brought into the order and dead-letter tables of a folder watch.

    ``files`` names them by the ``path`` they landed at; files that the watch never
    loaded change nothing.  ``listing`` holds the ``path, length`` of the objects
    that exist, among them the files where the watch has archived them: they are
    read again, and as many equal rows leave the table as they hold.  Equal rows of
    other files stay.

    Each table changes in one commit that also records the files, so a run that
    stops anywhere can be repeated.  Stop the watch with ``finish_folder_watch``
    before; started again, it does not load the files a second time.  If a file
    is gone or no longer gives the rows and dead letters that were loaded, neither table changes.
    """
    if any(load.startswith("stream-") for load in loads(spark, pending_table)):
        raise RuntimeError("the folder watch has files that are not archived yet; finish it first")
    place = F.when(F.col("status") == MOVED, F.col("target_uri")).otherwise(F.col("source_uri"))
    loaded = current_table(spark, archive_log).select(F.col("source_uri").alias("path"), place.alias("place")).distinct()
    named = files.select("path").distinct().join(loaded, "path")
    placed = named.join(listing.select(F.col("path").alias("place"), "length"), "place", "left")
    # Both tables are compared with the files before either changes.
    with ExitStack() as stack:
        withdrawals = [_withdrawal(spark, placed, changed, rows_of, stack) for changed, rows_of in (
            (table, loaded_rows), (dead_letter_table, lambda outcomes: file_dead_letter_rows(outcomes).drop("timestamp")))]
        for withdraw in filter(None, withdrawals):
            withdraw()
    return read_table(spark, table)


def _withdrawal(spark: SparkSession, placed: DataFrame, table: str, rows_of: Callable[[DataFrame], DataFrame],
                stack: ExitStack) -> Callable[[], None] | None:
    """What takes the rows of those files that are not withdrawn yet out of one table; None if there are none.

    ``stack`` releases what has been persisted for it.
    """
    record = withdrawn_files(table)
    ensure_table(spark, record, WITHDRAWN_SCHEMA)
    settle_moves(spark, record, table)
    # Naming the loads keeps this list as it is when it is computed again after the files have been recorded.
    before = current_table(spark, record).where(F.col(LOAD_ID).isin(loads(spark, record)))
    placed = placed.join(before, "path", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    stack.callback(placed.unpersist)
    gone = placed.where("length IS NULL").first()
    if gone:
        raise FileNotFoundError(f"{gone.place} is gone, so its rows are not known; {table} is unchanged")
    if placed.isEmpty():
        return None
    manifest = placed.select(F.col("place").alias("path"), "length")
    removed = rows_of(file_line_outcomes(scan_manifest(spark, manifest))).persist(StorageLevel.MEMORY_AND_DISK)
    stack.callback(removed.unpersist)
    # Only loads that hold such rows are written anew.  A chance match of hashes adds one without harm.
    digest = F.xxhash64(*removed.columns).alias("digest")
    holding = current_table(spark, table).select(LOAD_ID, digest).join(removed.select(digest), "digest", "left_semi")
    taken = [r[0] for r in holding.select(LOAD_ID).distinct().collect()]
    rows = current_table(spark, table).where(F.col(LOAD_ID).isin(taken)).drop(LOAD_ID)
    if not removed.exceptAll(rows.select(*removed.columns)).isEmpty():
        raise ValueError(f"the files hold rows that {table} does not; it is unchanged")
    return lambda: move_rows(placed.select("path"), record, without_rows(rows, removed), table, taken)


def without_rows(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` less one for each row of ``removed`` that equals it in the columns of ``removed``.

    Of rows that differ only in other columns, those with the least values go first.
    Nulls are equal.  Copies are counted within the tasks before the shuffle.
    """
    same, other = removed.columns, [c for c in rows.columns if c not in removed.columns]
    if other:
        counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("held"), F.lit(0).alias("asked")).unionByName(
            removed.groupBy(*same).agg(F.lit(0).alias("held"), F.count("*").alias("asked")), allowMissingColumns=True)
        equal = Window.partitionBy(*same)
        asked, up_to = F.sum("asked").over(equal), F.sum("held").over(equal.orderBy(*other, "asked"))
        less = F.least("held", asked - up_to + F.col("held"))
        removed = counts.select(*rows.columns, less.alias("less"), "held").where("held > 0 AND less > 0") \
            .select(*rows.columns, F.explode(F.sequence(F.lit(1), "less"))).drop("col")
    return rows.exceptAll(removed.select(*rows.columns))


def _whole_number_text(text: Column) -> Column:
    """Texts of whole numbers such as '3.0' or '1.0E7' written with digits only; others as they are."""
    number = try_cast(text, "decimal(38,18)")
    is_whole = (number == F.floor(number)) & (number.cast("double") == try_cast(text, "double"))
    return F.when(is_whole, F.floor(number).cast("string")).otherwise(text)


def order_table_retype(spark: SparkSession, table: str, dead_letter_table: str, schema: list[SchemaColumn]) -> DataFrame:
    """Change the order table to the columns of a schema file, so that numbers compare as numbers.

    Texts become the values they denote.  Rows with a value that its column can't
    hold, or without a required one, go to the dead-letter table as JSON of their
    columns.  Types and rows change in one commit; a run that stops before it
    leaves the table as it was and can be repeated.  A table that has these
    columns stays as it is.

    Stop streams into the table with all batches committed before.  If another
    job writes to it meanwhile, the run fails and the table is unchanged.
    """
    taken = loads(spark, table)
    rows = current_table(spark, table).where(F.col(LOAD_ID).isin(taken)).drop(LOAD_ID)
    typed = rows.select(*[F.lit(None).cast(c.data_type).alias(c.name) for c in schema])
    if typed.dtypes == rows.dtypes:
        return read_table(spark, table)
    whole = {c.name for c in schema if c.data_type == "bigint" and dict(rows.dtypes).get(c.name) == "string"}
    original = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("__original")
    texts = rows.select(*[_whole_number_text(F.col(c)).alias(c) if c in whole else F.col(c) for c in rows.columns], original)
    store_columns(spark, table, typed.schema)
    conformed = conform_runtime_schema(texts, schema, rows.columns).persist(StorageLevel.MEMORY_AND_DISK)
    failed = keep_rows(conformed, F.col("conform_error").isNotNull()).select(
        F.lit(CONFORM).alias("stage"), F.col("__original").alias("line"), F.col("conform_error").alias("error"),
        F.lit(None).cast("string").alias("detail"))
    ensure_table(spark, dead_letter_table, DEAD_LETTER_SCHEMA)
    # A repeated run writes the same load again, so the letters of one that was stopped do not count twice.
    letters = "batch-" + uuid.uuid5(uuid.NAMESPACE_URL, "\n".join([table, typed.schema.simpleString(), *taken])).hex
    try:
        write_load(file_dead_letter_rows(failed), dead_letter_table, letters)
        if not retype_table(keep_rows(conformed, F.col("conform_error").isNull()).select("record.*"), table, taken):
            raise RuntimeError(f"another job has written to {table} meanwhile; it is unchanged")
    except Exception:
        drop_load(spark, dead_letter_table, letters)
        raise
    finally:
        conformed.unpersist()
    return read_table(spark, table)
