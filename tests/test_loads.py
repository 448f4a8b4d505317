"""Table sinks, batch loads and streams, on small files and messages made here."""

import os

import pytest
from pyspark.sql import functions as F

from landfall.functions import codec
from landfall.operators.dead_letter import message_outcomes
from landfall.plans import batch
from landfall.sinks import tables
from landfall.sinks.tables import ORDER_TABLE_SCHEMA, ensure_table, read_table, replace_table, write_load
from landfall.sources.files import qualify
from landfall.streaming import loads

ROW = ("A-1", "1.0", "2.0", "3", "Home", "Lamps")
GOOD = '{"orderID":"A-%d","amount":2.5,"profit":-1,"quantity":2,"category":"Home","subCategory":"Lamps"}'


def _rows(spark, n, tag="A"):
    return spark.createDataFrame([(f"{tag}-{i}",) + ROW[1:] for i in range(n)],
                                 ", ".join(f"{c} {t}" for c, t in ORDER_TABLE_SCHEMA))


def test_replace_is_all_or_nothing(spark, db):
    t = f"{db}.orders"
    ensure_table(spark, t, ORDER_TABLE_SCHEMA)
    replace_table(_rows(spark, 5), t)
    assert read_table(spark, t).count() == 5
    bad = _rows(spark, 3, "B").withColumn(
        "Order_ID", F.when(F.col("Order_ID") == "B-2", F.raise_error(F.lit("boom"))).otherwise(F.col("Order_ID")))
    with pytest.raises(Exception):
        replace_table(bad, t)
    assert sorted(r.Order_ID for r in read_table(spark, t).collect()) == [f"A-{i}" for i in range(5)]
    replace_table(_rows(spark, 2, "C"), t)
    assert sorted(r.Order_ID for r in read_table(spark, t).collect()) == ["C-0", "C-1"]


def test_repeated_load_is_written_once(spark, db):
    t = f"{db}.orders"
    ensure_table(spark, t, ORDER_TABLE_SCHEMA)
    write_load(_rows(spark, 4), t, "stream-x-7")
    write_load(_rows(spark, 4), t, "stream-x-7")
    write_load(_rows(spark, 1, "Z"), t, "batch-1")
    assert read_table(spark, t).count() == 5


def _bucket(tmp_path, files):
    root = str(tmp_path / "bucket") + "/"
    for name, lines in files.items():
        os.makedirs(os.path.dirname(root + name), exist_ok=True)
        with open(root + name, "w", encoding="utf-8") as f:
            f.writelines(line + "\n" for line in lines)
    return root


def test_glob_load_archives_after_commit(spark, db, tmp_path):
    # Made-up order lines: two good files, one with a bad line, one outside the glob.
    files = {
        "input_data/a.json": [GOOD % 1, GOOD % 2],
        "input_data/_tmp_b.json": [GOOD % 3, "", "[{}]"],
        "input_data/c.json": [],
        "staging/d.json": [GOOD % 4],
    }
    root = qualify(spark, _bucket(tmp_path, files)) + "/"
    report = batch.order_glob_to_table(spark, root, "input_data/*.json", f"{db}.orders", f"{db}.dead",
                                       f"{db}.archive_log")
    got = {os.path.basename(r.source_uri): (r.status, r.rows_loaded) for r in report.collect()}
    assert got == {"a.json": ("moved", 2), "_tmp_b.json": ("moved", 1), "c.json": ("moved", 0)}
    assert sorted(r.Order_ID for r in read_table(spark, f"{db}.orders").collect()) == ["A-1", "A-2", "A-3"]
    assert sorted(r.payloadString for r in read_table(spark, f"{db}.dead").collect()) == ["", "[{}]"]
    local = root[len("file:"):]
    assert os.path.exists(local + "archive/a.json") and not os.path.exists(local + "input_data/a.json")
    assert os.path.exists(local + "staging/d.json")
    with pytest.raises(FileNotFoundError):
        batch.order_glob_to_table(spark, root, "input_data/*.json", f"{db}.orders", f"{db}.dead",
                                  f"{db}.archive_log")
    assert read_table(spark, f"{db}.orders").count() == 3


def test_fail_fast_keeps_table_and_files(spark, db, tmp_path):
    files = {"input_data/a.json": [GOOD % 1], "input_data/b.json": [GOOD % 2, "not json"]}
    root = qualify(spark, _bucket(tmp_path, files)) + "/"
    ensure_table(spark, f"{db}.orders", ORDER_TABLE_SCHEMA)
    replace_table(_rows(spark, 2, "OLD"), f"{db}.orders")
    with pytest.raises(Exception, match="b.json"):
        batch.order_glob_to_table(spark, root, "input_data/*.json", f"{db}.orders", f"{db}.dead",
                                  f"{db}.archive_log", on_error="fail")
    assert sorted(r.Order_ID for r in read_table(spark, f"{db}.orders").collect()) == ["OLD-0", "OLD-1"]
    assert read_table(spark, f"{db}.dead").count() == 0
    local = root[len("file:"):]
    assert os.path.exists(local + "input_data/a.json") and os.path.exists(local + "input_data/b.json")


def test_folder_watch_loads_and_archives_each_file_once(spark, db, tmp_path):
    root = qualify(spark, _bucket(tmp_path, {"input_data/a.json": [GOOD % 1],
                                             "input_data/_b.json": [GOOD % 2]})) + "/"
    checkpoint = str(tmp_path / "checkpoint")
    args = (spark, root, "input_data/*.json", f"{db}.orders", f"{db}.dead", checkpoint,
            f"{db}.pending", f"{db}.archive_log")
    q = loads.order_folder_watch(*args, available_now=True)
    q.awaitTermination()
    loads.finish_folder_watch(spark, q, root, f"{db}.pending", f"{db}.archive_log",
                              checkpoint=args[5])
    _bucket(tmp_path, {"input_data/c.json": [GOOD % 3, "oops"]})
    q = loads.order_folder_watch(*args, available_now=True)
    q.awaitTermination()
    loads.finish_folder_watch(spark, q, root, f"{db}.pending", f"{db}.archive_log",
                              checkpoint=args[5])
    assert sorted(r.Order_ID for r in read_table(spark, f"{db}.orders").collect()) == ["A-1", "A-2", "A-3"]
    status = {os.path.basename(r.source_uri): r.status for r in loads.archive_status(spark, f"{db}.archive_log").collect()}
    assert status == {"a.json": "moved", "_b.json": "moved", "c.json": "moved"}
    assert read_table(spark, f"{db}.dead").count() == 1


def test_compaction_keeps_rows_and_the_newest_batch(spark, db):
    from landfall.sinks.tables import compact_loads, loads
    t = f"{db}.orders"
    ensure_table(spark, t, ORDER_TABLE_SCHEMA)
    for b in range(4):
        write_load(_rows(spark, 2, f"S{b}"), t, f"stream-abc-{b}")
    write_load(_rows(spark, 3, "B"), t, "batch-1")
    before = sorted(tuple(r) for r in read_table(spark, t).collect())
    merged = compact_loads(spark, t)
    assert sorted(loads(spark, t)) == sorted([merged, "stream-abc-3"])
    assert sorted(tuple(r) for r in read_table(spark, t).collect()) == before
    write_load(_rows(spark, 2, "S3"), t, "stream-abc-3")
    assert sorted(tuple(r) for r in read_table(spark, t).collect()) == before


def _forget_last_commit(checkpoint):
    """Make the stream replay its last micro-batch, as after a crash before commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(last)


def test_replayed_watch_batch_loads_and_moves_once(spark, db, tmp_path):
    root = qualify(spark, _bucket(tmp_path, {"input_data/a.json": [GOOD % 1, GOOD % 2]})) + "/"
    checkpoint = str(tmp_path / "checkpoint")
    args = (spark, root, "input_data/*.json", f"{db}.orders", f"{db}.dead", checkpoint,
            f"{db}.pending", f"{db}.archive_log")
    loads.order_folder_watch(*args, available_now=True).awaitTermination()
    _forget_last_commit(checkpoint)
    q = loads.order_folder_watch(*args, available_now=True)
    q.awaitTermination()
    loads.finish_folder_watch(spark, q, root, f"{db}.pending", f"{db}.archive_log",
                              checkpoint=args[5])
    assert read_table(spark, f"{db}.orders").count() == 2
    status = [(os.path.basename(r.source_uri), r.status)
              for r in loads.archive_status(spark, f"{db}.archive_log").collect()]
    assert status == [("a.json", "moved")]


def test_watch_takes_up_late_hidden_and_empty_files(spark, db, tmp_path):
    root = qualify(spark, _bucket(tmp_path, {"input_data/a.json": [GOOD % 1]})) + "/"
    checkpoint = str(tmp_path / "checkpoint")
    tables = (f"{db}.orders", f"{db}.dead")
    args = (spark, root, "input_data/*.json", *tables, checkpoint, f"{db}.pending", f"{db}.archive_log")
    q = loads.order_folder_watch(*args, available_now=True)
    q.awaitTermination()
    _bucket(tmp_path, {"input_data/_late.json": [GOOD % 2], "input_data/empty.json": []})
    q = loads.order_folder_watch(*args, available_now=True)
    q.awaitTermination()
    loads.finish_folder_watch(spark, q, root, f"{db}.pending", f"{db}.archive_log", checkpoint=args[5])
    assert sorted(r.Order_ID for r in read_table(spark, f"{db}.orders").collect()) == ["A-1", "A-2"]
    status = sorted((os.path.basename(r.source_uri), r.status)
                    for r in loads.archive_status(spark, f"{db}.archive_log").collect())
    assert status == [("_late.json", "moved"), ("a.json", "moved"), ("empty.json", "moved")]
    q = loads.order_folder_watch(*args, available_now=True)
    q.awaitTermination()
    loads.finish_folder_watch(spark, q, root, f"{db}.pending", f"{db}.archive_log", checkpoint=args[5])
    assert read_table(spark, f"{db}.orders").count() == 2


def test_sales_csv_to_text(spark, db, tmp_path):
    # Made-up sales lines: a header, good lines and a line with a bad price.
    root = qualify(spark, _bucket(tmp_path, {"input_data/s.csv": [
        "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address",
        '1,Cable,2,11.95,03/01/26 10:00,"1 Main St, Town"', "2,Lamp,3,$4,d", "3,Rack,10,1000000,d"]})) + "/"
    out = batch.sales_csv_to_text(spark, root + "input_data/*.csv", str(tmp_path / "out"), f"{db}.dead")
    assert sorted(r.value for r in out.collect()) == ["Cable,23.9,03/01/26 10:00", "Rack,1.0E7,d"]
    dead = sorted((r.payloadString, r.errorMessage) for r in read_table(spark, f"{db}.dead").collect())
    assert [e for _, e in dead] == ["bad_price", "bad_quantity"]
    with pytest.raises(Exception, match="s.csv"):
        batch.sales_csv_to_text(spark, root + "input_data/*.csv", str(tmp_path / "out2"), f"{db}.dead",
                                on_error="fail")
    assert not os.path.exists(str(tmp_path / "out2" / "_SUCCESS"))


def test_rerun_finishes_an_interrupted_archive(spark, db, tmp_path, monkeypatch):
    files = {"input_data/a.json": [GOOD % 1], "input_data/b.json": [GOOD % 2, GOOD % 3]}
    root = qualify(spark, _bucket(tmp_path, files)) + "/"
    args = (spark, root, "input_data/*.json", f"{db}.orders", f"{db}.dead", f"{db}.archive_log")
    real = batch.archive_files

    def broken(*a, **k):
        raise RuntimeError("storage went away")

    monkeypatch.setattr(batch, "archive_files", broken)
    with pytest.raises(RuntimeError):
        batch.order_glob_to_table(*args)
    assert read_table(spark, f"{db}.orders").count() == 3
    local = root[len("file:"):]
    assert os.path.exists(local + "input_data/a.json")
    monkeypatch.setattr(batch, "archive_files", real)
    report = {os.path.basename(r.source_uri): (r.status, r.rows_loaded)
              for r in batch.order_glob_to_table(*args).collect()}
    assert report == {"a.json": ("moved", 1), "b.json": ("moved", 2)}
    assert read_table(spark, f"{db}.orders").count() == 3
    assert not os.path.exists(local + "input_data/a.json")
    with pytest.raises(FileNotFoundError):
        batch.order_glob_to_table(*args)


def test_compaction_keeps_archive_records(spark, db):
    from landfall.sinks.tables import compact_loads, loads
    t = f"{db}.orders"
    ensure_table(spark, t, ORDER_TABLE_SCHEMA)
    for name in ("archive-0", "archive-1", "stream-q-0", "stream-q-1", "stream-q-2"):
        write_load(_rows(spark, 1, name), t, name)
    merged = compact_loads(spark, t)
    assert sorted(loads(spark, t)) == sorted(["archive-0", "archive-1", "stream-q-2", merged])
    assert read_table(spark, t).count() == 5
    assert compact_loads(spark, t) is None


def test_files_of_an_uncommitted_batch_stay_for_its_replay(spark, db, tmp_path):
    root, checkpoint = _bucket(tmp_path, {"input_data/a.json": [GOOD % 1, GOOD % 2]}), str(tmp_path / "cp")
    args = (spark, root, "input_data/*.json", f"{db}.orders", f"{db}.dead", checkpoint, f"{db}.pending", f"{db}.archive_log")
    q = loads.order_folder_watch(*args, available_now=True)
    q.awaitTermination()
    _forget_last_commit(checkpoint)
    loads.finish_folder_watch(spark, q, root, f"{db}.pending", f"{db}.archive_log", checkpoint=checkpoint)
    loads.order_folder_watch(*args, available_now=True).awaitTermination()
    assert read_table(spark, f"{db}.orders").count() == 2


@pytest.mark.parametrize("step", ["_set_hidden", "write_load", "swap", "drop_load"])
def test_replacement_stopped_anywhere_leaves_old_or_new_rows(spark, db, monkeypatch, step):
    t = f"{db}.orders"
    ensure_table(spark, t, ORDER_TABLE_SCHEMA)
    replace_table(_rows(spark, 5, "OLD"), t)
    name, calls_before = ("_set_hidden", 1) if step == "swap" else (step, 0)
    real, calls = getattr(tables, name), []

    def stops(*args, **options):
        calls.append(name)
        if len(calls) > calls_before:
            raise KeyboardInterrupt  # like a killed process, it leaves no time to clean up
        return real(*args, **options)

    monkeypatch.setattr(tables, name, stops)
    with pytest.raises(KeyboardInterrupt):
        replace_table(_rows(spark, 3, "NEW"), t)
    monkeypatch.undo()
    assert read_table(spark, t).count() == (3 if step == "drop_load" else 5)
    replace_table(_rows(spark, 2, "LAST"), t)
    assert read_table(spark, t).count() == 2 and len(tables.loads(spark, t)) == 1


def test_merge_gives_way_to_a_reload(spark, db, monkeypatch):
    t = f"{db}.orders"
    ensure_table(spark, t, ORDER_TABLE_SCHEMA)
    for b in range(3):
        write_load(_rows(spark, 1, f"S{b}"), t, f"stream-abc-{b}")
    real = tables.write_load

    def reload_meanwhile(*args, **options):
        real(*args, **options)
        monkeypatch.undo()
        replace_table(_rows(spark, 4, "NEW"), t)

    monkeypatch.setattr(tables, "write_load", reload_meanwhile)
    assert tables.compact_loads(spark, t) is None
    assert read_table(spark, t).count() == 4


def test_totals_cover_more_batches_than_spark_reports(spark, db, tmp_path):
    folder = str(tmp_path / "lines")
    spark.range(6).selectExpr("cast(id as string) as line").repartition(6).write.parquet(folder)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    try:
        totals = loads.ObservedTotals(spark, "lines")
        lines = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(folder)
        q = loads.append_stream(loads.observed_outcomes(lines, "lines"), f"{db}.rows", [("line", "string")],
                                str(tmp_path / "checkpoint"), available_now=True)
        q.awaitTermination()
        assert totals.of_ended(q) == {"records": 6, "bytes": 6} and len(q.recentProgress) <= 2
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_pending_table_keeps_only_files_still_in_the_folder(spark, db, tmp_path):
    # Another object already holds the archive name of _b.json.
    root = qualify(spark, _bucket(tmp_path, {"input_data/a.json": [GOOD % 1], "input_data/_b.json": [GOOD % 2],
                                             "archive/_b.json": ["another object"]})) + "/"
    checkpoint = str(tmp_path / "checkpoint")
    args = (spark, root, "input_data/*.json", f"{db}.orders", f"{db}.dead", checkpoint, f"{db}.pending", f"{db}.archive_log")
    for more in ({}, {"input_data/c.json": [GOOD % 3]}):
        _bucket(tmp_path, more)
        q = loads.order_folder_watch(*args, available_now=True)
        q.awaitTermination()
        loads.finish_folder_watch(spark, q, root, f"{db}.pending", f"{db}.archive_log", checkpoint=checkpoint)
        assert [os.path.basename(r.source_uri) for r in read_table(spark, f"{db}.pending").collect()] == ["_b.json"]
    assert sorted(r.Order_ID for r in read_table(spark, f"{db}.orders").collect()) == ["A-1", "A-2", "A-3"]


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_watch_stopped_between_its_writes_loads_each_file_once(spark, db, tmp_path, monkeypatch, stop_at):
    root = qualify(spark, _bucket(tmp_path, {"input_data/a.json": [GOOD % 1]})) + "/"
    checkpoint = str(tmp_path / "checkpoint")
    args = (spark, root, "input_data/*.json", f"{db}.orders", f"{db}.dead", checkpoint, f"{db}.pending", f"{db}.archive_log")
    loads.order_folder_watch(*args, available_now=True).awaitTermination()
    _bucket(tmp_path, {"input_data/_late.json": [GOOD % 2, "oops"], "input_data/empty.json": []})
    real, written = loads.write_load, []

    def stops(rows, table, load, **options):
        if ".archive_log" not in table and not load.startswith("kept-"):
            written.append(table)
            if len(written) == stop_at:
                raise RuntimeError("killed")
        real(rows, table, load, **options)

    monkeypatch.setattr(loads, "write_load", stops)
    with pytest.raises(Exception, match="killed"):
        loads.order_folder_watch(*args, available_now=True).awaitTermination()
    monkeypatch.undo()
    _bucket(tmp_path, {"input_data/c.json": [GOOD % 3]})
    q = loads.order_folder_watch(*args, available_now=True)
    q.awaitTermination()
    loads.finish_folder_watch(spark, q, root, f"{db}.pending", f"{db}.archive_log", checkpoint=checkpoint)
    assert sorted(r.Order_ID for r in read_table(spark, f"{db}.orders").collect()) == ["A-1", "A-2", "A-3"]
    assert [r.payloadString for r in read_table(spark, f"{db}.dead").collect()] == ["oops"]
    assert sorted(os.listdir(tmp_path / "bucket" / "archive")) == ["_late.json", "a.json", "c.json", "empty.json"]


def test_each_new_file_is_streamed_once(spark, db, tmp_path):
    glob = qualify(spark, _bucket(tmp_path, {"in/a.txt": ["1", "", "2"], "in/.b.txt": ["3"]})) + "/in/*.txt"
    checkpoint = str(tmp_path / "checkpoint")
    for more in ({}, {"in/_c.txt": ["4"]}, {"in/d.txt": []}, {"in/=e.txt": ["5"], "in/f.csv": ["6"]}, {}):
        _bucket(tmp_path, more)
        for name in more:  # the files carry old modification times
            os.utime(tmp_path / "bucket" / name, (1, 1))
        loads.watch_file_lines(spark, glob, f"{db}.rows", checkpoint, available_now=True).awaitTermination()
    rows = read_table(spark, f"{db}.rows").collect()
    assert sorted((os.path.basename(r.path), r.line) for r in rows) == [
        (".b.txt", "3"), ("=e.txt", "5"), ("_c.txt", "4"), ("a.txt", ""), ("a.txt", "1"), ("a.txt", "2")]


def test_polls_take_up_a_backlog_in_bounded_batches(spark, db, tmp_path, monkeypatch):
    glob = qualify(spark, _bucket(tmp_path, {f"in/{i}.txt": [str(i)] for i in range(5)})) + "/in/*.txt"
    monkeypatch.setattr(loads, "FOLDER_POLL", "1 second")
    q = loads.watch_file_lines(spark, glob, f"{db}.rows", str(tmp_path / "checkpoint"), max_files_per_trigger=2)
    while not q.exception() and read_table(spark, f"{db}.rows").count() < 5:
        q.awaitTermination(1)
    q.stop()
    assert len({p["batchId"] for p in q.recentProgress if p["numInputRows"]}) == 3
    assert sorted(r.line for r in read_table(spark, f"{db}.rows").collect()) == list("01234")


def _dead_letters(spark, db):
    """Made-up dead letters of a load whose schema file lacked a column, in two loads of three letters."""
    line = '{"OrderID":"M-%d","Amount":%d,"Profit":-2,"Quantity":1,"Category":"Home","SubCategory":"Rugs"}'
    bodies = [(line % (1, 10)).encode(), b"not json", (line % (2, 20) + "\n?\n" + line % (3, 30)).encode(),
              codec.encode(line % (4, 40), "gzip"), codec.encode(line % (4, 40), "gzip")[:-5], (line % (1, 10)).encode()]
    ensure_table(spark, f"{db}.dead", tables.DEAD_LETTER_SCHEMA)
    names = [c for c, _ in tables.DEAD_LETTER_SCHEMA]
    rows = spark.createDataFrame([(None, b.decode("utf-8", "replace"), b, [("source", "s")], "old reason", None) for b in bodies],
                                 ", ".join(f"{c} {t}" for c, t in tables.DEAD_LETTER_SCHEMA)).select(*names)
    for k, part in enumerate((rows.limit(3), rows.subtract(rows.limit(3)).union(rows.limit(1)))):
        write_load(part, f"{db}.dead", f"stream-abc-{k}")


LOADED = ["M-1", "M-1", "M-2", "M-3", "M-4"]


def test_dead_letters_that_pass_move_to_the_table(spark, db):
    _dead_letters(spark, db)
    args = (spark, f"{db}.orders", f"{db}.dead")
    # The newest batch of a stream waits, as its restart may write it again.
    assert sorted(r.Order_ID for r in batch.dead_letter_reload(*args).collect()) == ["M-1", "M-2", "M-3"]
    for _ in range(2):
        assert sorted(r.Order_ID for r in batch.dead_letter_reload(*args, streams_committed=True).collect()) == LOADED
        dead = sorted((r.payloadString[:8], r.errorMessage == "old reason") for r in read_table(spark, f"{db}.dead").collect())
        assert [d for d in dead if d[0].isascii()] == [("?", False), ("not json", True)] and len(dead) == 3


@pytest.mark.parametrize("step", ["_set_hidden", "_set_properties", "write_load", "settle_moves", "drop_load", "_unset_properties"])
def test_reload_of_dead_letters_stopped_anywhere(spark, db, monkeypatch, step):
    _dead_letters(spark, db)
    args = (spark, f"{db}.orders", f"{db}.dead")
    kept = {"M-1", "M-2", "M-3", "M-4"}
    real, calls = getattr(tables, step), []
    for stop_at in range(1, 4):
        def stops(*a, **options):
            if "moved-" in str(a) or step == "settle_moves":
                calls.append(step)
                if len(calls) == stop_at:
                    raise KeyboardInterrupt  # like a killed process, it leaves no time to clean up
            return real(*a, **options)

        calls.clear()
        monkeypatch.setattr(tables, step, stops)
        try:
            batch.dead_letter_reload(*args, streams_committed=True)
        except KeyboardInterrupt:
            pass
        monkeypatch.undo()
        # Each record is in exactly one of the two tables.
        loaded = [r.Order_ID for r in read_table(spark, f"{db}.orders").collect()] if spark.catalog.tableExists(f"{db}.orders") else []
        dead = read_table(spark, f"{db}.dead").count()
        assert (sorted(loaded), dead) in (([], 6), (LOADED, 3))
    assert sorted(r.Order_ID for r in batch.dead_letter_reload(*args, streams_committed=True).collect()) == LOADED
    assert read_table(spark, f"{db}.dead").count() == 3 and not tables._hidden_loads(spark, f"{db}.dead")


def test_rebuilt_table_counts_copies_once(spark, db, tmp_path):
    import datetime

    files = {"in/a.json": [GOOD % 1, GOOD % 1, "bad"], "in/_copy.json": [GOOD % 1, GOOD % 1, "bad"],
             "in/c.json": ["bad", GOOD % 1, GOOD % 1], "in/empty.json": []}
    glob = qualify(spark, _bucket(tmp_path, files)) + "/in/*.json"
    body = '{"OrderID":"%s","Amount":1,"Profit":-2,"Quantity":1,"Category":"Home","SubCategory":"Rugs"}'
    deliveries = [("1", 5, 2, "late"), ("1", 4, 2, "x"), ("1", 4, 1, "first"), ("1", 4, 1, "first"), ("2", 9, 1, "first"),
                  (None, 1, 1, "no id"), (None, 1, 1, "no id")]
    messages = spark.createDataFrame([(i, datetime.datetime(2026, 3, day), n, [], (body % order).encode()) for i, day, n, order in deliveries],
                                     "message_id string, received_at timestamp, delivery_attempt int,"
                                     "attributes array<struct<key:string,value:string>>, payload binary")
    for _ in range(2):
        rows = batch.order_table_deduplicated(spark, glob, messages, f"{db}.orders", f"{db}.dead").collect()
        assert sorted((r.Order_ID, r.Amount) for r in rows) == [("A-1", "2.5")] * 4 + [("first", "1")] * 2 + [("no id", "1")] * 2
    assert read_table(spark, f"{db}.dead").count() == 4
