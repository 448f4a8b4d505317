"""Reports over the order table and its dead letters, and its rebuild, on made-up rows and files."""

import os

from pyspark.sql import functions as F

from landfall.operators.reports import order_category_spellings, order_profit_report
from landfall.operators.schemas import FIXED_ORDER_SCHEMA, SchemaColumn
from landfall.plans import batch
from landfall.sinks.tables import DEAD_LETTER_SCHEMA, ORDER_TABLE_SCHEMA, ensure_table, read_table, write_load
from landfall.sources.files import file_manifest, qualify

LINE = '{"orderID":"%s","amount":2.5,"profit":-1,"quantity":2,"category":"Home","subCategory":"Lamps"}'
RECORD = '{"OrderID":"%s","Amount":2,"Profit":-1,"Quantity":2,"Category":"Home","SubCategory":"Lamps"}'


def _orders(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in ORDER_TABLE_SCHEMA))


def test_profit_report(spark):
    got = order_profit_report(_orders(spark, [
        ("A", "10.0", "2.5", "3", "Home", "Lamps"), ("A", "10.0", "2.5", "3", "Home", "Lamps"),
        (None, "5", "0", "1", "Home", "Lamps"), ("B", "1E1", "-5", None, "home", "Lamps"),
        ("A", "0.0", "1.0", "4", None, "Lamps"), ("C", "-0.0", None, "0", None, "Lamps"), ("A", None, None, None, None, None)]))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        ("Home", "Lamps", 1, 7, 25.0, 5.0, 0.2), ("home", "Lamps", 1, 0, 10.0, -5.0, -0.5),
        (None, "Lamps", 2, 4, 0.0, 1.0, None), (None, None, 1, 0, 0.0, 0.0, None)], key=str)
    assert order_profit_report(_orders(spark, [])).count() == 0


def test_category_spellings(spark):
    names = ["Straße", "STRASSE", "STRASSE", " strasse\n", "Café", "Cafe\u0301", "Cafe", "A  B", "A B", "", " ", None]
    rows = _orders(spark, [("x", "1", "1", "1", name, "Lamps") for name in names])
    got = {tuple(r) for r in order_category_spellings(rows).collect()}
    assert got == {("Category", "Straße", 1, "STRASSE"), ("Category", "STRASSE", 2, "STRASSE"),
                   ("Category", " strasse\n", 1, "STRASSE"), ("Category", "Café", 1, "Cafe\u0301"),
                   ("Category", "Cafe\u0301", 1, "Cafe\u0301"), ("Category", "", 1, ""), ("Category", " ", 1, "")}


def test_replay_tells_which_letters_would_load(spark, db):
    two_lines = (RECORD % "A" + "\n" + RECORD % "B").encode()
    bodies = [two_lines, two_lines, two_lines + b"\nno record\n[]", b"", b"\n\n"]
    letters = spark.createDataFrame([(bytearray(b),) for b in bodies], "payloadBytes binary").select(
        "payloadBytes", F.expr("array(struct('source' AS key, 'shop' AS value))").alias("attributes"),
        *[F.lit(None).alias(c) for c, _ in DEAD_LETTER_SCHEMA if c not in ("payloadBytes", "attributes")])
    ensure_table(spark, f"{db}.dead", DEAD_LETTER_SCHEMA)
    write_load(letters, f"{db}.dead", "batch-1")
    got = batch.dead_letter_replay(spark, f"{db}.dead").collect()
    assert sorted((bytes(r.payloadBytes), r.loads) for r in got) == sorted(zip(bodies, [True, True, False, False, False]))
    assert all(r.loads == (r.error is None) and r.attributes[0].value == "shop" for r in got)
    assert next(r.error for r in got if bytes(r.payloadBytes) == b"\n\n") == "payload: no record line"


def test_records_that_miss_the_schema_file_become_dead_letters(spark, db):
    body = "\n".join([RECORD % "7", RECORD % "seven", "no record"]).encode()
    messages = spark.createDataFrame([("m", bytearray(body))], "message_id string, payload binary")
    schema = [SchemaColumn("Order_ID", "bigint", True), *FIXED_ORDER_SCHEMA[1:]]
    rows = batch.conform_messages(messages, schema, f"{db}.dead")
    assert [r.Order_ID for r in rows.collect()] == [7]
    assert [r.payloadString for r in read_table(spark, f"{db}.dead").collect()] == [RECORD % "seven"]


def test_rebuild_reads_each_file_where_it_lies(spark, db, tmp_path):
    root = qualify(spark, str(tmp_path)) + "/"
    files = {"input_data/stays.json": [LINE % "A", "oops"], "input_data/copied.json": [LINE % "B"],
             "archive/copied.json": ["another object"], "archive/moved.json": [LINE % "C", LINE % "C"],
             "archive/old.json": [LINE % "X"]}
    for name, lines in files.items():
        os.makedirs(tmp_path / os.path.dirname(name), exist_ok=True)
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    named = spark.createDataFrame([(f"{root}input_data/{n}.json",) for n in ("stays", "copied", "moved", "gone")], "path string")
    for _ in range(2):
        missing = batch.order_table_rebuild(named, file_manifest(spark, root + "**/*.json"), root, f"{db}.orders", f"{db}.dead")
        assert [os.path.basename(r.path) for r in missing.collect()] == ["gone.json"]
        assert sorted(r.Order_ID for r in read_table(spark, f"{db}.orders").collect()) == ["A", "B", "C", "C"]
    assert {r.payloadString for r in read_table(spark, f"{db}.dead").collect()} == {"oops"}
    assert all((tmp_path / name).exists() for name in files)
