"""Sales lines, message splitting and the two order parsers, on rows built here."""

import re

import pytest
from pyspark.sql import functions as F

from landfall.functions.rows import spread
from landfall.functions.text import java_double_text, record_lines
from landfall.operators import orders, sales
from landfall.operators.dead_letter import file_line_outcomes, message_outcomes
from landfall.operators.messages import split_messages


def _totals(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id int, line string")
    return {r.id: (r.value, r.error) for r in sales.sales_line_totals(df).collect()}


def test_sales_line_rules(spark):
    lines = [
        "1,Cable,2,11.95,d1,extra",
        "2,Cable,3,11.95,d2",
        "3,Laptop,1,1700,d3",
        "4,Rack,10,1000000,d4",
        "5,Cable,2,3.0,,x",
        "6,Cable,2,3.0,",
        '7,"Cable, red",2,3.0,d7',
        "8,Cable, 2,3.0,d8",
        "id,product,qty,price,date",
        "",
        "9,Cable,2, 1e3 ,d9",
        "10,Cable,2,inf,d10",
        "11,Cable,2,$5,d11",
        "12,Cable,1,NaN,d12",
        "13,Cable,-2,Infinity,d13",
        "14,Cable,2147483648,1,d14",
        "15,Cable,+3,0.0005,d15",
    ]
    got = _totals(spark, lines)
    assert got[0] == ("Cable,23.9,d1", None)
    assert got[1] == ("Cable,35.849999999999994,d2", None)
    assert got[2] == ("Laptop,1700.0,d3", None)
    assert got[3] == ("Rack,1.0E7,d4", None)
    assert got[4] == ("Cable,6.0,", None)
    assert got[5] == (None, "too_few_fields")
    assert got[6] == (None, "bad_quantity")
    assert got[7] == (None, "bad_quantity")
    assert got[8] == (None, "bad_quantity")
    assert got[9] == (None, "too_few_fields")
    assert got[10] == ("Cable,2000.0,d9", None)
    assert got[11] == (None, "bad_price")
    assert got[12] == (None, "bad_price")
    assert got[13] == ("Cable,NaN,d12", None)
    assert got[14] == ("Cable,-Infinity,d13", None)
    assert got[15] == (None, "bad_quantity")
    assert got[16] == ("Cable,0.0015,d15", None)


def test_java_double_text(spark):
    values = [1275.0, -0.5, 1e7, 1e-4, 0.001, 35.849999999999994, 1e23, 2.82879384806159e17, 123456.789]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(java_double_text(F.col("v"))).collect()]
    assert got == ["1275.0", "-0.5", "1.0E7", "1.0E-4", "0.001", "35.849999999999994", "1.0E23",
                   "2.82879384806159E17", "123456.789"]


@pytest.mark.parametrize("text,lines", [
    ("a\nb\n", ["a", "b"]),
    ("a\r\nb", ["a", "b"]),
    ("a\n\nb", ["a", "", "b"]),
    ("\na", ["", "a"]),
    ("a\rb", ["a\rb"]),
    ("", [""]),
    ("\n", []),
    ("a\r\n\r\n", ["a"]),
    ("a\n\r", ["a", "\r"]),
])
def test_record_lines(spark, text, lines):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(record_lines(F.col("text"))).first()[0] == lines
    rows = split_messages(df.withColumn("id", F.lit(1))).orderBy("pos").collect()
    assert [r.line for r in rows] == lines
    assert [r.pos for r in rows] == list(range(len(lines)))


FILE_SAMPLE = ('{"orderID":"A-1","amount":1275.5,"profit":-48.9,"quantity":7,'
               '"category":"Home","subCategory":"Lamps"}')
MESSAGE_SAMPLE = ('{"OrderID":"A-1","Amount":1275,"Profit":-48,"Quantity":7,'
                  '"Category":"Home","SubCategory":"Lamps"}')


def _lenient(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id int, line string")
    out = orders.parse_orders_lenient(df).orderBy("id").collect()
    return [(r.orderID, r.amount, r.profit, r.quantity, r.category, r.subCategory, r.error) for r in out]


def test_lenient_parse(spark):
    got = _lenient(spark, [
        FILE_SAMPLE, "{}", MESSAGE_SAMPLE,
        '{"orderID":12,"amount":"1.5","quantity":2.0}',
        '{"orderID":"a","orderID":"b"}',
        '{orderID:"u","amount":1e3,"extra":[1]}',
        '{"orderID":"t"} trailing',
        '{"orderID":true,"category":" Home "}',
    ])
    assert got[0] == ("A-1", 1275.5, -48.9, 7, "Home", "Lamps", None)
    assert got[1] == (None, 0.0, 0.0, 0, None, None, None)
    assert got[2] == (None, 0.0, 0.0, 0, None, None, None)
    assert got[3] == ("12", 1.5, 0.0, 2, None, None, None)
    assert got[4] == ("b", 0.0, 0.0, 0, None, None, None)
    assert got[5] == ("u", 1000.0, 0.0, 0, None, None, None)
    assert got[6] == ("t", 0.0, 0.0, 0, None, None, None)
    assert got[7] == ("true", 0.0, 0.0, 0, " Home ", None, None)


@pytest.mark.parametrize("line", [
    '{"quantity":2.5}', '{"amount":"x"}', "[{}]", "null", "", "   ", '{"orderID":"t"',
    "key=value", '{"amount":true}', '{"category":{"a":1}}', '{"subCategory":[1]}',
    '{"quantity":"2.5"}', '{"quantity":3000000000}',
])
def test_lenient_failures(spark, line):
    (row,) = _lenient(spark, [line])
    assert row[:6] == (None,) * 6 and row[6] is not None


def _strict(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id int, line string")
    out = orders.parse_orders_strict(df).orderBy("id").collect()
    return [(r.Order_ID, r.Amount, r.Profit, r.Quantity, r.Category, r.Sub_Category, r.error) for r in out]


def test_strict_parse(spark):
    base = MESSAGE_SAMPLE
    got = _strict(spark, [
        base,
        base[:-1] + ',"Extra":1}',
        base.replace('"Amount":1275', '"Amount":12.9'),
        base.replace('"Amount":1275', '"Amount":-12.9'),
        base.replace('"Amount":1275', '"Amount":"12"'),
    ])
    assert got[0] == ("A-1", 1275, -48, 7, "Home", "Lamps", None)
    assert got[1] == ("A-1", 1275, -48, 7, "Home", "Lamps", None)
    assert got[2][1] == 12 and got[2][6] is None
    assert got[3][1] == -12 and got[3][6] is None
    assert got[4][1] == 12 and got[4][6] is None


@pytest.mark.parametrize("change", [
    ('"Amount":1275', '"Amount":"12.9"'),
    ('"Amount":1275', '"Amount":true'),
    ('"Amount":1275', '"Amount":null'),
    ('"Amount":1275,', ''),
    ('"OrderID":"A-1"', '"OrderID":12'),
    ('"Quantity":7', '"Quantity":7,"Quantity":8'),
    ('"Quantity":7', '"Quantity":4294967296'),
    ('"Category":"Home"', '"category":"Home"'),
])
def test_strict_failures(spark, change):
    line = MESSAGE_SAMPLE.replace(*change)
    (row,) = _strict(spark, [line])
    assert row[:6] == (None,) * 6 and row[6]


@pytest.mark.parametrize("line", [FILE_SAMPLE, "", "not json", "[1]", "null"])
def test_strict_rejects_other_lines(spark, line):
    (row,) = _strict(spark, [line])
    assert row[6] is not None


def test_dialect_audit(spark):
    df = spark.createDataFrame([(1, FILE_SAMPLE), (2, MESSAGE_SAMPLE), (3, "")], "id int, line string")
    got = {r.id: (r.lenient_ok, r.strict_ok, r.has_order_id)
           for r in orders.order_dialect_audit(df).collect()}
    assert got == {1: (True, False, True), 2: (True, True, False), 3: (False, False, False)}


def test_render_orders(spark):
    df = spark.createDataFrame([(1, FILE_SAMPLE), (2, '{"amount":1e7}')], "id int, line string")
    parsed = orders.parse_orders_lenient(df)
    got = {r.id: r.text for r in orders.render_orders(parsed).collect()}
    assert got[1] == ("OrderDetails(orderID=A-1, amount=1275.5, profit=-48.9, quantity=7, "
                      "category=Home, subCategory=Lamps)")
    assert got[2] == ("OrderDetails(orderID=null, amount=1.0E7, profit=0.0, quantity=0, "
                      "category=null, subCategory=null)")


def test_integers_end_where_the_text_ends(spark):
    from landfall.functions.text import INTEGER_TEXT_PATTERN
    rows = spark.createDataFrame([("12",), ("12\n",), ("5\r",), ("-3",)], "t string")
    assert [r[0] for r in rows.select(rows.t.rlike(INTEGER_TEXT_PATTERN)).collect()] == [True, False, False, True]


def test_number_in_a_string_field_keeps_its_own_text(spark):
    lines = ['{"orderID":5,"meta":{"orderID":7}}', '{"orderID":5,"note":"x, orderID: 7, y"}', '{"orderID":5} {"orderID":7}',
             '{"orderID":7,"orderID":5}', '{"orderID":1.50}', '{orderID:1e3}',
             '{"note":"a \\" 1 \\\\", \'k2\': [1, {"orderID": 2}], "orderID" : -0.50 , "amount":1}',
             '{"amount":1,"orderID":2.0,"category":"' + "\\u0430 1" * 5000 + '"}']
    df = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, line string")
    assert [r.orderID for r in orders.parse_orders_lenient(df).orderBy("k").collect()] == [
        "5", "5", "5", "5", "1.50", "1e3", "-0.50", "2.0"]


def test_sales_per_product_and_day(spark):
    lines = ["1,Cable,2,1.5,03/01/26 10:00", "2,Cable,-1,1.5,03/01/26 23:59,x", "3,Cable,1,NaN,03/01/26 00:00",
             "4,Cable,1,1,02/30/26 10:00", "5,Cable,1,Infinity,3/1/26 10:00", "6,Cable,x,1,03/01/26 10:00", "7,,1,2,12/31/99 24:00"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {(r.product, str(r.sale_date)): tuple(r)[2:] for r in sales.sales_daily_revenue(df).collect()}
    assert got == {("Cable", "2026-03-01"): (3, 2, 1.5, 1), ("Cable", "None"): (2, 2, 1.0, 1), ("", "None"): (1, 1, 2.0, 0)}


def test_a_micro_batch_of_one_file_is_spread_over_the_cores(spark, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(f"{tmp_path}/in")
    parts = []
    stream = spread(spark.readStream.schema("id long").parquet(f"{tmp_path}/in"))
    stream.writeStream.foreachBatch(lambda batch, _: parts.append(batch.groupBy(F.spark_partition_id()).count().count())) \
        .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert parts == [2 * spark.sparkContext.defaultParallelism]


def test_generated_code_of_the_loads_is_short_enough_to_be_compiled(spark, capsys):
    # The JVM interprets methods of more than 8,000 bytes, which takes several times as long.
    lines = spark.createDataFrame([("a.json", "{}")], "path string, line string")
    messages = spark.createDataFrame([("m", b"{}")], "message_id string, payload binary")
    for outcomes in (file_line_outcomes(lines), message_outcomes(messages)):
        outcomes.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= 8_000


def test_escaped_and_extreme_values_are_read(spark):
    lines = [r'{"orderID":"a\"\\\u00e9","amount":1e999,"profit":"1.50","quantity":3.0,"category":1.50,"subCategory":"\""}',
             r'{"OrderID":"a\"\\\u00e9","Amount":-3.99,"Profit":2147483648,"Quantity":1,"Category":"","SubCategory":"\""}',
             r'{"OrderID":"x","Amount":-3.99,"Profit":"+7","Quantity":2147483647,"Category":"","SubCategory":"\t"}']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    lenient = orders.parse_orders_lenient(df).orderBy("i").drop("i", "line").first()
    assert tuple(lenient) == ('a"\\é', float("inf"), 1.5, 3, "1.50", '"', None)
    strict = [tuple(r)[2:] for r in orders.parse_orders_strict(df).orderBy("i").collect()]
    assert strict[1] == (None,) * 6 + ("Profit: out of 32-bit range",)
    assert strict[2] == ("x", -3, 7, 2147483647, "", "\t", None)
