"""Corrections of filled order tables, on made-up files and rows."""

import os
from decimal import Decimal

import pytest

from landfall.operators.schemas import FIXED_ORDER_SCHEMA, SchemaColumn
from landfall.plans import corrections
from landfall.plans.corrections import order_files_withdraw, order_table_retype, without_rows
from landfall.sinks import tables
from landfall.sinks.tables import (
    ORDER_TABLE_SCHEMA, compact_loads, ensure_table, read_table, replace_table, table_history, write_load)
from landfall.sources.files import file_manifest, qualify
from landfall.streaming import loads

LINE = '{"orderID":"%s","amount":2.5,"profit":-1,"quantity":2,"category":"Home","subCategory":"Lamps"}'


def test_difference_counts_copies(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("a", None, 2), ("a", None, 3), ("b", "x", 1), (None, None, 1)],
                                 "k string, v string, t int")
    removed = spark.createDataFrame([("a", None), ("a", None), (None, None), ("c", "x")], "k string, v string")
    assert sorted(map(tuple, without_rows(rows, removed).collect())) == [("a", None, 2), ("a", None, 3), ("b", "x", 1)]
    assert sorted(map(tuple, without_rows(rows.drop("t"), removed).collect())) == [("a", None), ("a", None), ("b", "x")]
    assert without_rows(rows, removed.limit(0)).count() == 6


class Watched:
    """A folder watch that has loaded each group of files in a run of its own."""

    def __init__(self, spark, db, folder):
        self.spark, self.folder = spark, folder
        self.root, self.checkpoint = qualify(spark, str(folder)) + "/", str(folder / "checkpoint")
        self.orders, self.dead, self.pending, self.log = (f"{db}.{name}" for name in ("orders", "dead", "pending", "log"))

    def load(self, files, finish=True):
        os.makedirs(self.folder / "input_data", exist_ok=True)
        for name, lines in files.items():
            (self.folder / "input_data" / name).write_text("".join(line + "\n" for line in lines))
        query = loads.order_folder_watch(self.spark, self.root, "input_data/*.json", self.orders, self.dead, self.checkpoint,
                                         self.pending, self.log, available_now=True)
        query.awaitTermination()
        if finish:
            loads.finish_folder_watch(self.spark, query, self.root, self.pending, self.log, checkpoint=self.checkpoint)

    def withdraw(self, *names):
        files = self.spark.createDataFrame([(f"{self.root}input_data/{name}",) for name in names], "path string")
        order_files_withdraw(self.spark, files, file_manifest(self.spark, self.root + "**/*.json"), self.orders, self.dead,
                             self.pending, self.log)

    def ids(self):
        return "".join(sorted(r.Order_ID for r in read_table(self.spark, self.orders).collect()))

    def letters(self):
        return sorted(r.payloadString for r in read_table(self.spark, self.dead).collect())


@pytest.fixture()
def watched(spark, db, tmp_path):
    watch = Watched(spark, db, tmp_path)
    watch.load({"a.json": [LINE % "A", LINE % "A", "bad"], "b.json": [LINE % "A", LINE % "B", "bad", ""]})
    watch.load({"c.json": [LINE % "A", LINE % "C"], "bad.json": ["worse"], "empty.json": []})
    return watch


def test_withdrawn_files_leave_equal_rows_of_others(spark, watched):
    for _ in range(2):
        watched.withdraw("a.json", "a.json", "bad.json", "empty.json", "never.json")
        assert (watched.ids(), watched.letters()) == ("AABC", ["", "bad"])
    # The watch goes on: it leaves withdrawn files alone and loads corrected ones.
    watched.load({"corrected.json": [LINE % "D"]})
    assert watched.ids() == "AABCD"
    watched.withdraw("c.json", "corrected.json")
    assert (watched.ids(), watched.letters()) == ("AB", ["", "bad"])


def test_withdrawal_needs_settled_and_unchanged_files(spark, watched):
    (watched.folder / "archive" / "a.json").write_text(LINE % "X" + "\n")
    with pytest.raises(ValueError, match="unchanged"):
        watched.withdraw("a.json", "c.json")
    os.remove(watched.folder / "archive" / "a.json")
    with pytest.raises(FileNotFoundError, match="a.json"):
        watched.withdraw("a.json", "c.json")
    watched.load({"d.json": [LINE % "D"]}, finish=False)
    with pytest.raises(RuntimeError, match="finish"):
        watched.withdraw("c.json")
    assert (watched.ids(), watched.letters()) == ("AAAABCD", ["", "bad", "bad", "worse"])


def test_withdrawal_changes_both_tables_or_neither(spark, watched):
    archived = watched.folder / "archive" / "a.json"
    lines = archived.read_text()
    archived.write_text("never a dead letter\n")  # damaged for the test
    with pytest.raises(ValueError, match="unchanged"):
        watched.withdraw("a.json")
    archived.write_text(lines)
    watched.withdraw("a.json")
    assert (watched.ids(), watched.letters()) == ("AABC", ["", "bad", "worse"])


@pytest.mark.parametrize("step", ["write_load", "_set_properties", "drop_load"])
def test_withdrawal_stopped_anywhere(spark, watched, monkeypatch, step):
    real, calls = getattr(tables, step), []
    for stop_at in range(1, 5):
        def stops(*args, **options):
            calls.append(step)
            if len(calls) == stop_at:
                raise KeyboardInterrupt  # like a killed process, it leaves no time to clean up
            return real(*args, **options)

        calls.clear()
        monkeypatch.setattr(tables, step, stops)
        try:
            watched.withdraw("a.json")
        except KeyboardInterrupt:
            pass
        monkeypatch.setattr(tables, step, real)
        assert watched.ids() in ("AAAABC", "AABC") and len(watched.letters()) in (3, 4)
    watched.withdraw("a.json")
    assert (watched.ids(), watched.letters()) == ("AABC", ["", "bad", "worse"])
    assert spark.catalog.tableExists(corrections.withdrawn_files(watched.orders))


TYPED = [SchemaColumn("Order_ID", "string", True), SchemaColumn("Amount", "decimal(38,9)", False),
         SchemaColumn("Profit", "double", False), SchemaColumn("Quantity", "bigint", False),
         SchemaColumn("Category", "string", False), SchemaColumn("Sub_Category", "string", False)]


@pytest.fixture()
def orders(spark, db):
    def rows(*values):
        return spark.createDataFrame([(*v, "Home", None) for v in values], ", ".join(f"{c} {t}" for c, t in ORDER_TABLE_SCHEMA))

    table = f"{db}.orders"
    ensure_table(spark, table, ORDER_TABLE_SCHEMA)
    write_load(rows(("A", "1275.0", "1", "3"), ("A", "1275", "1.0", "3.0"), ("B", "1.0000000005", "-0.5", "1.0E7")), table, "batch-1")
    write_load(rows((None, "1", "1", "1"), ("C", "much", "1", "1"), ("D", "1", "1", "2.5"), ("E", None, None, None),
                    ("F", "1", "1", "99999999999999999999")), table, "stream-a-0")
    return table


NUMBERS = [("A", Decimal(1275), 1.0, 3), ("A", Decimal(1275), 1.0, 3), ("B", Decimal("1.000000001"), -0.5, 10000000),
           ("E", None, None, None)]


def _numbers(spark, table):
    return sorted((tuple(r[:4]) for r in read_table(spark, table).collect()), key=lambda r: r[0])


def test_retyped_table_holds_numbers_and_takes_typed_loads(spark, db, orders):
    for _ in range(2):
        order_table_retype(spark, orders, f"{db}.dead", TYPED)
        assert _numbers(spark, orders) == NUMBERS
        assert read_table(spark, orders).dtypes == [(c.name, c.data_type) for c in TYPED]
        assert sorted(r.errorMessage.split(":")[1] for r in read_table(spark, f"{db}.dead").collect()) \
            == [" Amount", " Order_ID", " Quantity", " Quantity"]
    more = spark.sql("SELECT 'G' Order_ID, 2.5 Amount, 1D Profit, 4L Quantity, 'Home' Category, 'Rugs' Sub_Category")
    write_load(more, orders, "batch-2")
    assert compact_loads(spark, orders) and sum(r.row_count for r in table_history(spark, orders).collect()) == 5
    assert _numbers(spark, orders) == [*NUMBERS, ("G", Decimal("2.5"), 1.0, 4)]
    order_table_retype(spark, orders, f"{db}.dead", FIXED_ORDER_SCHEMA)
    assert ("G", "2.500000000", "1.0", "4") in _numbers(spark, orders)
    replace_table(more, orders)
    assert _numbers(spark, orders) == [("G", "2.5", "1.0", "4")]


@pytest.mark.parametrize("step", ["write_load", "_set_hidden", "drop_load"])
def test_retype_stopped_anywhere(spark, db, orders, monkeypatch, step):
    before = sorted(map(str, read_table(spark, orders).collect()))
    real, calls = getattr(tables, step), []
    for stop_at in (1, 2):
        def stops(*args, **options):
            calls.append(step)
            if len(calls) == stop_at:
                raise KeyboardInterrupt  # like a killed process, it leaves no time to clean up
            return real(*args, **options)

        calls.clear()
        monkeypatch.setattr(tables, step, stops)
        try:
            order_table_retype(spark, orders, f"{db}.dead", TYPED)
        except KeyboardInterrupt:
            pass
        monkeypatch.setattr(tables, step, real)
        assert sorted(map(str, read_table(spark, orders).collect())) == before or _numbers(spark, orders) == NUMBERS
    order_table_retype(spark, orders, f"{db}.dead", TYPED)
    assert _numbers(spark, orders) == NUMBERS and read_table(spark, f"{db}.dead").count() == 4
    assert len(tables.loads(spark, orders)) == 1


def test_retype_gives_way_to_other_writers(spark, db, orders, monkeypatch):
    real = tables.write_load

    def write_meanwhile(rows, table, load_id, **options):
        real(rows, table, load_id, **options)
        real(read_table(spark, orders).limit(1), orders, "stream-a-1", fresh=True)

    monkeypatch.setattr(tables, "write_load", write_meanwhile)
    with pytest.raises(RuntimeError, match="unchanged"):
        order_table_retype(spark, orders, f"{db}.dead", TYPED)
    assert read_table(spark, orders).count() == 9 and read_table(spark, f"{db}.dead").count() == 0
