"""Catalog tables that batch loads and streams write safely.

Every table written here is a Parquet table partitioned by a hidden ``load_id``
column.  Each write goes to one partition named by its load (one partition per
micro-batch; :func:`compact_loads` merges settled ones so a long-running stream
does not accumulate them):

* a micro-batch writes partition ``<stream>-<batch id>`` with dynamic partition
  overwrite, so replaying the batch after a crash rewrites that partition
  instead of adding its rows again;
* a batch reload writes its partition while a table property hides it from
  readers.  One change of the table's properties then shows the new partition
  and hides the others, which are dropped afterwards.  Wherever the reload
  stops, readers see either all previous rows or all new ones.

Batch and streaming writers can therefore share one table, and readers see the
rows of both.  Only one job at a time may reload a table.  Read it with
:func:`read_table`, which leaves out hidden loads and ``load_id``, and see
:func:`table_history` for the loads that brought its rows.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_ID = "load_id"
# Table property, completed by a load id, that tells whether readers skip the load: "true", "false", or, while rows
# move between two tables, "until <table> <move>" or "after <table> <move>".
_HIDDEN = "hidden_load."
# Table property, completed by a load id, of a table that a move has brought rows to.
_MOVED = "moved_load."
# Table property, completed by a load id, with the time (microseconds) at which readers first saw a reload or move.
_SHOWN = "shown_load."
# Table property of a table whose column types have changed: its columns, as a JSON object of the names that readers
# see and the names under which the values are stored.
_COLUMNS = "stored_columns"

# Columns of the order table, all strings.
ORDER_TABLE_SCHEMA = [(c, "string") for c in
                      ("Order_ID", "Amount", "Profit", "Quantity", "Category", "Sub_Category")]

# Columns of the dead-letter table.
DEAD_LETTER_SCHEMA = [
    ("timestamp", "timestamp"),
    ("payloadString", "string"),
    ("payloadBytes", "binary"),
    ("attributes", "array<struct<key:string,value:string>>"),
    ("errorMessage", "string"),
    ("stacktrace", "string"),
]


def new_load_id(kind: str = "batch") -> str:
    """A fresh, unique load id for one batch write."""
    return f"{kind}-{uuid.uuid4().hex}"


def ensure_table(spark: SparkSession, table: str, columns: list[tuple[str, str]]) -> None:
    """Create the table with these columns (plus ``load_id``) if it does not exist."""
    cols = ", ".join(f"`{n}` {t}" for n, t in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, `{LOAD_ID}` string) "
              f"USING parquet PARTITIONED BY (`{LOAD_ID}`)")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _aligned(df: DataFrame, spark: SparkSession, table: str, columns: dict[str, str] | None) -> DataFrame:
    """The rows in the columns that the table stores; those no longer in use are null."""
    target = [f for f in spark.table(table).schema.fields if f.name != LOAD_ID]
    columns = columns or _stored_columns(_all_properties(spark, table)) or {f.name: f.name for f in target}
    source = {stored: F.col(_quoted(name)) for name, stored in columns.items()}
    return df.select(*[source.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in target])


def write_load(df: DataFrame, table: str, load_id: str, fresh: bool = False,
               columns: dict[str, str] | None = None) -> None:
    """Write ``df`` as the whole of partition ``load_id``; a repeat replaces it.

    The write is an ``INSERT OVERWRITE`` of that one static partition, so other
    loads are never touched, and Spark's commit protocol makes the new files
    visible only when every task has finished.  ``fresh=True`` marks a load id
    never used before: the rows are then appended into the new partition,
    which also lets ``df`` read from ``table`` itself.  ``columns`` names the
    stored column of each column, if not as readers see them now.
    """
    spark = df.sparkSession
    view = f"__load_{uuid.uuid4().hex}"
    _aligned(df, spark, table, columns).createOrReplaceTempView(view)
    verb = "INTO" if fresh else "OVERWRITE"
    try:
        spark.sql(f"INSERT {verb} TABLE {table} PARTITION (`{LOAD_ID}` = '{load_id}') "
                  f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _all_loads(spark: SparkSession, table: str) -> list[str]:
    return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def _all_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _of_kind(properties: dict[str, str], kind: str) -> dict[str, str]:
    return {key[len(kind):]: value for key, value in properties.items() if key.startswith(kind)}


def _properties(spark: SparkSession, table: str, kind: str) -> dict[str, str]:
    """Values of the table properties of one kind, by load id."""
    return _of_kind(_all_properties(spark, table), kind)


def _stored_columns(properties: dict[str, str]) -> dict[str, str] | None:
    return json.loads(properties[_COLUMNS]) if _COLUMNS in properties else None


def _hidden_loads(spark: SparkSession, table: str, properties: dict[str, str] | None = None) -> list[str]:
    """Loads that a reload or move has not shown yet, or has replaced and not dropped yet."""
    hidden = []
    for load, value in _of_kind(properties or _all_properties(spark, table), _HIDDEN).items():
        when, _, move = value.partition(" ")
        if value == "true" or move and _has_moved(spark, move) == (when == "after"):
            hidden.append(load)
    return hidden


def _has_moved(spark: SparkSession, move: str) -> bool:
    table, load_id = move.split(" ")
    return load_id in _properties(spark, table, _MOVED)


def loads(spark: SparkSession, table: str) -> list[str]:
    """Load ids that readers of the table see (catalog metadata, one entry per load)."""
    return sorted(set(_all_loads(spark, table)) - set(_hidden_loads(spark, table)))


def _set_properties(spark: SparkSession, table: str, values: dict[str, str]) -> None:
    """Set table properties, all in one change."""
    def text(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    pairs = ", ".join(f"{text(k)} = {text(v)}" for k, v in values.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({pairs})")


def _unset_properties(spark: SparkSession, table: str, *keys: str) -> None:
    if keys:
        names = ", ".join(f"'{k}'" for k in keys)
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({names})")


def _shown_now(load_id: str) -> dict[str, str]:
    return {_SHOWN + load_id: str(time.time_ns() // 1000)}


def _set_hidden(spark: SparkSession, table: str, hidden: dict[str, bool], columns: dict[str, str] | None = None) -> None:
    """Hide or show loads, and change the columns that readers see, all in one change of the table's properties."""
    values = {_HIDDEN + x: str(h).lower() for x, h in hidden.items()}
    for load_id in (x for x, h in hidden.items() if not h):
        values |= _shown_now(load_id)
    if columns:
        values[_COLUMNS] = json.dumps(columns)
    _set_properties(spark, table, values)


def _discard(spark: SparkSession, table: str, load_ids: list[str], shown: str | None = None) -> None:
    """Drop hidden loads, then the properties that tell of them and of ``shown``."""
    drop_load(spark, table, *load_ids)
    _unset_properties(spark, table, *[_HIDDEN + x for x in [*load_ids, *([shown] if shown else [])]],
                      *[_SHOWN + x for x in load_ids])


def _write_instead(df: DataFrame, table: str, load_id: str, replaced: list[str] | None,
                   columns: dict[str, str] | None = None) -> bool:
    """Write ``df`` as a new load that takes the place of ``replaced`` (None: of all loads) at once.

    Returns False, with the table unchanged, if ``replaced`` names loads that
    another job has replaced meanwhile.  New stored ``columns`` take effect with
    the load, and only if ``replaced`` still names all loads.
    """
    spark = df.sparkSession
    _set_hidden(spark, table, {load_id: True})
    try:
        write_load(df, table, load_id, fresh=True, columns=columns)
        if replaced is None:
            old = [x for x in {*_all_loads(spark, table), *_hidden_loads(spark, table)} if x != load_id]
        elif set(replaced) <= (now := set(loads(spark, table))) and not (columns and now.difference(replaced)):
            old = replaced
        else:
            _discard(spark, table, [load_id])
            return False
        _set_hidden(spark, table, {load_id: False} | dict.fromkeys(old, True), columns)
    except Exception:
        _discard(spark, table, [load_id])
        raise
    _discard(spark, table, old, shown=load_id)
    return True


def replace_table(df: DataFrame, table: str, load_id: str | None = None) -> str:
    """Replace all rows of the table by ``df`` at once, and return the load id.

    ``load_id`` must not have been used before.  ``df`` may read the table itself.
    """
    load_id = load_id or new_load_id()
    _write_instead(df, table, load_id, None)
    return load_id


def store_columns(spark: SparkSession, table: str, schema: T.StructType) -> dict[str, str]:
    """Give the table room for columns of these names and types, which readers do not see yet, and return where each is stored.

    Spark then drops all persisted rows that were read from the table, so persist such rows only afterwards.
    """
    there = {f.name: f.dataType for f in spark.table(table).schema.fields}
    columns, new = {}, []
    for field in schema.fields:
        kind = field.dataType.simpleString()
        stored = field.name if there.get(field.name) == field.dataType else f"{field.name}__{re.sub(r'\W+', '_', kind)}"
        if stored not in there:
            new.append(f"{_quoted(stored)} {kind}")
        columns[field.name] = stored
    if new:
        if not _stored_columns(_all_properties(spark, table)):  # readers must not see the new columns yet
            _set_properties(spark, table, {_COLUMNS: json.dumps({name: name for name in there if name != LOAD_ID})})
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
    return columns


def retype_table(rows: DataFrame, table: str, replaced: list[str]) -> bool:
    """Give the table the columns of ``rows``, names and types, and put these rows in the place of all others, at once.

    Catalog tables can't change the type of a column, so a column of a new type
    is stored under a name of its own, and one table property tells readers and
    writers which stored columns are in use.  ``replaced`` names all loads that
    ``rows`` was made from.  Returns False, with the table unchanged, if others
    have been written meanwhile.
    """
    return _write_instead(rows, table, new_load_id(), replaced, store_columns(rows.sparkSession, table, rows.schema))


def move_rows(rows: DataFrame, table: str, kept: DataFrame, source: str, taken: list[str]) -> None:
    """Add ``rows`` to ``table`` and put ``kept`` in the place of the loads ``taken`` of ``source``, both at once.

    Readers of either table see the state before or after the move: the loads'
    properties in ``source`` refer to a property of ``table``, and setting that
    one is the whole commit.  A move that stops before it has changed nothing;
    :func:`settle_moves` clears up after one that stops anywhere.
    """
    spark, load_id = rows.sparkSession, new_load_id("moved")
    move = f"{table} {load_id}"
    _set_hidden(spark, table, {load_id: True})
    _set_properties(spark, source, {_HIDDEN + load_id: f"until {move}"} | {_HIDDEN + x: f"after {move}" for x in taken})
    write_load(rows, table, load_id, fresh=True)
    write_load(kept, source, load_id, fresh=True)
    if not set(taken) <= set(loads(spark, source)):
        settle_moves(spark, table, source)
        raise RuntimeError(f"another job has changed {source} meanwhile; nothing was moved")
    _set_properties(spark, table, {_HIDDEN + load_id: "false", _MOVED + load_id: "true"} | _shown_now(load_id))
    settle_moves(spark, table, source)


def settle_moves(spark: SparkSession, table: str, source: str) -> None:
    """Complete committed moves from ``source`` to ``table`` and undo others.  None may be running."""
    state = {x: v.split(" ") for x, v in _properties(spark, source, _HIDDEN).items() if f" {table} " in v}
    moved = _properties(spark, table, _MOVED)
    gone = [x for x, (when, _, move) in state.items() if (when == "after") == (move in moved)]
    # What readers do not see goes: the loads that a committed move replaced, the copies that another one wrote.
    drop_load(spark, source, *gone)
    _unset_properties(spark, source, *[_HIDDEN + x for x in state])
    unfinished = [x for x, v in _properties(spark, table, _HIDDEN).items() if x.startswith("moved-") and v == "true"]
    _discard(spark, table, [x for x in unfinished if x not in moved])
    _unset_properties(spark, table, *[kind + x for x in moved for kind in (_HIDDEN, _MOVED)])


def drop_load(spark: SparkSession, table: str, *load_ids: str) -> None:
    """Remove whole loads from the table in one catalog operation."""
    if load_ids:
        specs = ", ".join(f"PARTITION (`{LOAD_ID}` = '{x}')" for x in load_ids)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's current rows, without the ``load_id`` column.

    The table is refreshed first: streams write from their own sessions, and
    a session's cached file listing would otherwise miss a rewritten load.
    """
    return current_table(spark, table).drop(LOAD_ID)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The table as it is now (with ``load_id``), its file listing refreshed."""
    # One look at the properties, so that hidden loads and columns belong together.
    properties = _all_properties(spark, table)
    rows, columns = _visible_rows(spark, table, properties), _stored_columns(properties)
    return rows.select(*[F.col(_quoted(stored)).alias(name) for name, stored in columns.items()], LOAD_ID) if columns else rows


def _visible_rows(spark: SparkSession, table: str, properties: dict[str, str]) -> DataFrame:
    """The rows that readers see, in all columns that the table stores."""
    spark.catalog.refreshTable(table)
    hidden = _hidden_loads(spark, table, properties)
    return spark.table(table).where(~F.col(LOAD_ID).isin(hidden)) if hidden else spark.table(table)


def stream_load_prefix(checkpoint: str) -> str:
    """Stable prefix for the loads of one stream, derived from its checkpoint path."""
    return "stream-" + uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:16]


def batch_load_id(batch: DataFrame, batch_id: int, fallback_prefix: str) -> str:
    """Load id of one micro-batch: the stream's query id and the batch id.

    The query id is kept in the checkpoint, so a batch replayed after a
    restart gets the same id and rewrites its own partition.
    """
    qid = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    prefix = f"stream-{qid.replace('-', '')}" if qid else fallback_prefix
    return f"{prefix}-{batch_id}"


# Loads that may be merged: stream batches, batch loads and moved rows.  Other loads (an
# archive log's per-batch records) keep their identity unless a caller names their kind.
_MERGEABLE = ("stream-", "batch-", "moved-")
# Merged loads of one size are merged again once there are so many, so a row is
# rewritten a few times at most, however long a stream runs.
MERGED_TO_MERGE = 10

# What is kept of each load that has been merged.
_HISTORY_SCHEMA = [("source_load", "string"), ("row_count", "bigint"), ("committed_at", "timestamp")]


def _stream_batch(load_id: str) -> tuple[str, int] | None:
    head, _, tail = load_id.rpartition("-")
    if load_id.startswith("stream-") and tail.isdigit():
        return head, int(tail)
    return None


def settled_loads(load_ids: list[str]) -> list[str]:
    """The loads without each stream's newest batch, which a restart may write again."""
    batches = {x: _stream_batch(x) for x in load_ids}
    newest: dict[str, int] = {}
    for stream, number in filter(None, batches.values()):
        newest[stream] = max(newest.get(stream, -1), number)
    return [x for x, batch in batches.items() if not (batch and batch[1] == newest[batch[0]])]


def _merged_history(table: str) -> str:
    """Table that keeps, under each merged load's id, the history of the loads it was made from."""
    return table + "_merged_loads"


def _history(spark: SparkSession, table: str, load_ids: list[str]) -> DataFrame:
    """``source_load, row_count, committed_at`` of these loads, or of those that they were merged from."""
    records = _merged_history(table)
    recorded = loads(spark, records) if spark.catalog.tableExists(records) else []
    merged = sorted(set(recorded).intersection(load_ids))
    # Counting rows without reading a column takes the files' footers only.
    history = _visible_rows(spark, table, _all_properties(spark, table)).where(F.col(LOAD_ID).isin(sorted(set(load_ids).difference(merged)))) \
        .groupBy(F.col(LOAD_ID).alias("source_load")).agg(
            F.count("*").alias("row_count"), F.max("_metadata.file_modification_time").alias("committed_at"))
    shown = _properties(spark, table, _SHOWN)
    if shown:
        times = spark.createDataFrame(pa.table({"source_load": list(shown), "shown": [int(t) for t in shown.values()]}))
        history = history.join(times, "source_load", "left").select(
            "source_load", "row_count", F.coalesce(F.timestamp_micros("shown"), "committed_at").alias("committed_at"))
    if merged:
        history = history.unionByName(
            current_table(spark, records).where(F.col(LOAD_ID).isin(merged)).drop(LOAD_ID))
    return history


def table_history(spark: SparkSession, table: str) -> DataFrame:
    """The loads whose rows the table holds: ``load_id, writer, row_count, committed_at``.

    ``writer`` is the kind of load: 'batch', 'stream' or 'moved'.  A load counts
    from when readers saw its rows: a micro-batch from when its files were
    written (again, if it was replayed), a reload from the change that showed it.
    Merging loads changes nothing here.  Loads without rows are left out.
    """
    writer = F.substring_index("source_load", "-", 1)
    return _history(spark, table, loads(spark, table)).select(
        F.col("source_load").alias(LOAD_ID), writer.alias("writer"), "row_count", "committed_at")


def _merge(spark: SparkSession, table: str, load_ids: list[str], level: int,
           combine: Callable[[DataFrame], DataFrame]) -> str | None:
    """Put one load in the place of several.  Its history is written first and counts once the load is there."""
    merged, records = new_load_id(f"compacted-{level}"), _merged_history(table)
    ensure_table(spark, records, _HISTORY_SCHEMA)
    write_load(_history(spark, table, load_ids), records, merged, fresh=True)
    rows = current_table(spark, table).where(F.col(LOAD_ID).isin(load_ids))
    done = _write_instead(combine(rows.drop(LOAD_ID)), table, merged, load_ids)
    # The history of merged loads that are gone, or that a stopped run never showed, goes too.
    drop_load(spark, records, *set(loads(spark, records)).difference(loads(spark, table)))
    return merged if done else None


def compact_loads(spark: SparkSession, table: str, kinds: tuple[str, ...] = _MERGEABLE,
                  combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str | None:
    """Merge the table's settled loads into one, keeping the row bag and :func:`table_history` unchanged.

    Every micro-batch adds a partition, so a long-running stream leaves many
    small ones.  This rewrites all loads of these ``kinds`` (prefixes of load
    ids) not merged before, except each stream's newest batch (which a restart
    may still replay), as a single new load that takes their place at once;
    loads written meanwhile are untouched.  Ten merged loads of one size become
    one of the next.  ``combine`` may reduce the rows that are merged, for example
    add up partial sums.  Returns the new load id, or None when there was nothing to
    merge.  Only one job at a time may merge a table's loads.
    """
    settled = settled_loads([x for x in loads(spark, table) if x.startswith(kinds)])
    merged = _merge(spark, table, settled, 1, combine) if len(settled) > 1 else None
    level = 1
    while len(alike := [x for x in loads(spark, table) if x.startswith(f"compacted-{level}-")]) >= MERGED_TO_MERGE:
        level += 1
        merged = _merge(spark, table, alike, level, combine) or merged
    return merged
