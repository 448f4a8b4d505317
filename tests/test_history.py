"""What tables and streams remember of their loads, on small rows made here."""

import pytest
from pyspark.sql import functions as F

from landfall.sinks import tables
from landfall.sinks.tables import compact_loads, ensure_table, read_table, replace_table, table_history, write_load
from landfall.streaming import loads

COLUMNS = [("line", "string")]


def _lines(spark, n):
    return spark.range(n).select(F.col("id").cast("string").alias("line"))


def _history(spark, table):
    return sorted(tuple(r) for r in table_history(spark, table).collect())


def test_history_survives_merging(spark, db, monkeypatch):
    t = f"{db}.rows"
    ensure_table(spark, t, COLUMNS)
    replace_table(_lines(spark, 9), t)
    batch = replace_table(_lines(spark, 5), t)
    for number, rows in enumerate((2, 0, 3, 1)):
        write_load(_lines(spark, rows), t, f"stream-a-{number}")
    before = _history(spark, t)
    assert [r[:3] for r in before] == [(batch, "batch", 5), ("stream-a-0", "stream", 2), ("stream-a-2", "stream", 3),
                                       ("stream-a-3", "stream", 1)]
    by_time = [r[0] for r in sorted(before, key=lambda r: r[3])]
    assert by_time == [r[0] for r in before]
    monkeypatch.setattr(tables, "MERGED_TO_MERGE", 2)
    assert compact_loads(spark, t)
    assert _history(spark, t) == before
    for number in (4, 5):
        write_load(_lines(spark, 1), t, f"stream-a-{number}")
    before = _history(spark, t)
    assert compact_loads(spark, t).startswith("compacted-2-")
    assert _history(spark, t) == before and len(tables.loads(spark, t)) == 2
    assert sum(r[2] for r in before) == read_table(spark, t).count() == 13
    replace_table(_lines(spark, 4), t)
    assert [r[1:3] for r in _history(spark, t)] == [("batch", 4)]


@pytest.mark.parametrize("step", [0, 1])
def test_history_after_a_merge_that_stopped(spark, db, monkeypatch, step):
    t = f"{db}.rows"
    ensure_table(spark, t, COLUMNS)
    for number in range(4):
        write_load(_lines(spark, number + 1), t, f"stream-a-{number}")
    before, real, calls = _history(spark, t), tables.write_load, []

    def stops(*args, **options):
        calls.append(args)
        if len(calls) > step:
            raise KeyboardInterrupt  # like a killed process, it leaves no time to clean up
        return real(*args, **options)

    monkeypatch.setattr(tables, "write_load", stops)
    with pytest.raises(KeyboardInterrupt):
        compact_loads(spark, t)
    monkeypatch.undo()
    assert _history(spark, t) == before
    assert compact_loads(spark, t) and _history(spark, t) == before


def test_totals_outlast_restarts_and_count_a_replayed_batch_once(spark, db, tmp_path):
    folder, checkpoint = str(tmp_path / "lines"), tmp_path / "checkpoint"

    def run():
        lines = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(folder)
        loads.append_stream(lines, f"{db}.rows", COLUMNS, str(checkpoint), available_now=True,
                            totals_table=f"{db}.totals").awaitTermination()
        return tuple(loads.stream_totals(spark, f"{db}.totals").first())

    _lines(spark, 6).repartition(2).write.parquet(folder)
    assert run() == (6, 6)
    spark.createDataFrame([("é",), (None,)], "line string").coalesce(1).write.mode("append").parquet(folder)
    assert run() == (7, 8)
    last = max((f for f in (checkpoint / "commits").iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    last.unlink()  # as if the stream had been killed before this commit
    (checkpoint / "commits" / f".{last.name}.crc").unlink(missing_ok=True)
    assert run() == (7, 8) and read_table(spark, f"{db}.rows").count() == 8


def test_archive_records_do_not_pile_up(spark, db, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "ARCHIVES_TO_MERGE", 3)
    monkeypatch.setattr(tables, "MERGED_TO_MERGE", 2)
    log, pending = f"{db}.archive_log", f"{db}.pending"
    ensure_table(spark, log, loads.ARCHIVE_LOG_SCHEMA)
    ensure_table(spark, pending, loads.PENDING_SCHEMA)
    (tmp_path / "input_data").mkdir()
    for number in range(9):
        path = tmp_path / "input_data" / f"{number}.json"
        path.write_text("{}\n")
        files = spark.createDataFrame([(f"file:{path}", number)], "source_uri string, batch_id bigint")
        write_load(files, pending, f"stream-a-{number}")
        loads.archive_pending(spark, f"file:{tmp_path}/", pending, log)
        assert len(tables.loads(spark, log)) <= 4 and len(tables.loads(spark, pending)) <= 4
    status = loads.archive_status(spark, log).collect()
    assert len(status) == 9 and {r.status for r in status} == {"moved"}
    assert read_table(spark, pending).count() == 0
