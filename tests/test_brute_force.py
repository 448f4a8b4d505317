"""Spark expressions against plain-Python versions of the same rules, on random rows."""

import json
import math
import random
import re

from pyspark.sql import functions as F

from landfall.functions.text import java_double_text, record_lines
from landfall.operators import sales


def java_double(x: float) -> str:
    """Java's Double.toString layout with the shortest round-trip digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mant, exp = f"{abs(x):.17e}".split("e")
    digits = None
    for p in range(1, 18):
        cand = f"{abs(x):.{p - 1}e}"
        if float(cand) == abs(x):
            mant, exp = cand.split("e")
            break
    digits = mant.replace(".", "").rstrip("0") or "0"
    e = int(exp)
    if 1e-3 <= abs(x) < 1e7:
        if e >= 0:
            whole = digits[:e + 1].ljust(e + 1, "0")
            frac = digits[e + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-e - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e}"


def java_record_lines(text: str) -> list[str]:
    if text == "":
        return [""]
    parts = re.split(r"\r?\n", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_sales(line: str):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if line == "":
        fields = [""]
    if len(fields) < 5:
        return None, "too_few_fields"
    q = fields[2]
    if not re.fullmatch(r"[+-]?[0-9]+", q) or not -(2 ** 31) <= int(q) < 2 ** 31:
        return None, "bad_quantity"
    p = fields[3].strip("".join(chr(c) for c in range(33)))
    if not re.fullmatch(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", p):
        return None, "bad_price"
    return f"{fields[1]},{java_double(int(q) * float(p))},{fields[4]}", None


def test_record_lines_match_python(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", "\n", "\r", "\r\n", " ", "é", ""]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: r.lines for r in df.select("id", record_lines(F.col("text")).alias("lines")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_record_lines(t), repr(t)


def test_doubles_match_python(spark):
    rng = random.Random(11)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 25) for _ in range(800)]
    values += [0.0, -0.0, 1e7, 9999999.999999998, 1e-3, 0.000999, 1e23, 2.5e-300, float("nan"),
               float("inf"), float("-inf"), 0.1 + 0.2, 100.0, 123456789.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.s for r in df.select("id", java_double_text(F.col("v")).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == java_double(v), (v, got[i])


def test_sales_lines_match_python(spark):
    rng = random.Random(3)
    pieces = ["1", "-2", "+3", " 4", "2147483648", "3.0", "7", "19.95", "1e3", "NaN", "Infinity",
              "-Infinity", "inf", "$5", " 2.5 ", ".5", "5.", "", "x", '"a', 'b"', "é"]

    def line():
        n = rng.randint(0, 7)
        return ",".join(rng.choice(pieces) for _ in range(n)) + ("," * rng.randint(0, 2))

    lines = [line() for _ in range(800)] + ["id,product,qty,price,date", ""]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id int, line string")
    got = {r.id: (r.value, r.error) for r in sales.sales_line_totals(df).collect()}
    for i, l in enumerate(lines):
        assert got[i] == java_sales(l), repr(l)


VALUES = [
    ("s", "Home"), ("s", " x "), ("s", "12.5"), ("s", "7"), ("s", "-3"), ("s", "1e2"), ("s", "abc"),
    ("n", "7"), ("n", "-2"), ("n", "2.0"), ("n", "2.5"), ("n", "-12.9"), ("n", "1e3"),
    ("n", "3000000000"), ("b", "true"), ("z", "null"), ("o", '{"a":1}'), ("a", "[1,2]"),
]
NUMBER_TEXT = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def _json_value(kind, text):
    return json.dumps(text) if kind == "s" else text


def _random_object(rng, keys):
    pairs = []
    for k in keys:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            pairs.append((k, rng.choice(VALUES)))
    if rng.random() < 0.3:
        pairs.append(("extra", rng.choice(VALUES)))
    rng.shuffle(pairs)
    line = "{" + ",".join(f'"{k}":{_json_value(*v)}' for k, v in pairs) + "}"
    return line, pairs


def lenient_expected(pairs):
    last = {}
    for k, v in pairs:
        last[k] = v
    out = {}
    for f in ("orderID", "category", "subCategory"):
        kind, text = last.get(f, ("z", "null"))
        if kind in "oa":
            return None
        out[f] = {"s": text, "n": text, "b": text, "z": None}[kind]
    for f in ("amount", "profit", "quantity"):
        kind, text = last.get(f, ("z", "null"))
        if kind == "z":
            out[f] = 0 if f == "quantity" else 0.0
            continue
        if kind not in "sn" or (kind == "s" and not NUMBER_TEXT.fullmatch(text)):
            return None
        x = float(text)
        if f == "quantity":
            if x != math.floor(x) or not -(2 ** 31) <= x < 2 ** 31:
                return None
            x = int(x)
        out[f] = x
    return out


def strict_expected(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        return None
    got = dict(pairs)
    out = {}
    for key, name in (("OrderID", "Order_ID"), ("Category", "Category"), ("SubCategory", "Sub_Category")):
        kind, text = got.get(key, ("z", "null"))
        if kind != "s":
            return None
        out[name] = text
    for key in ("Amount", "Profit", "Quantity"):
        kind, text = got.get(key, ("z", "null"))
        if kind == "n":
            x = math.trunc(float(text))
        elif kind == "s" and re.fullmatch(r"[+-]?[0-9]+", text):
            x = int(text)
        else:
            return None
        if not -(2 ** 31) <= x < 2 ** 31:
            return None
        out[key] = x
    return out


def test_lenient_parser_matches_python(spark):
    from landfall.operators import orders
    rng = random.Random(5)
    cases = [_random_object(rng, ["orderID", "amount", "profit", "quantity", "category", "subCategory"])
             for _ in range(700)]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "id int, line string")
    got = {r.id: r for r in orders.parse_orders_lenient(df).collect()}
    for i, (line, pairs) in enumerate(cases):
        want, r = lenient_expected(pairs), got[i]
        if want is None:
            assert r.error is not None, line
            continue
        assert r.error is None, (line, r.error)
        assert (r.orderID, r.category, r.subCategory) == (want["orderID"], want["category"],
                                                         want["subCategory"]), line
        assert (r.amount, r.profit, r.quantity) == (want["amount"], want["profit"], want["quantity"]), line


def test_strict_parser_matches_python(spark):
    from landfall.operators import orders
    rng = random.Random(9)
    cases = [_random_object(rng, ["OrderID", "Amount", "Profit", "Quantity", "Category", "SubCategory"])
             for _ in range(700)]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "id int, line string")
    got = {r.id: r for r in orders.parse_orders_strict(df).collect()}
    for i, (line, pairs) in enumerate(cases):
        want, r = strict_expected(pairs), got[i]
        if want is None:
            assert r.error is not None, line
            continue
        assert r.error is None, (line, r.error)
        assert (r.Order_ID, r.Category, r.Sub_Category, r.Amount, r.Profit, r.Quantity) == (
            want["Order_ID"], want["Category"], want["Sub_Category"], want["Amount"], want["Profit"],
            want["Quantity"]), line


def test_decoding_matches_the_codec(spark, sf001):
    import pyarrow.parquet as pq

    from landfall.functions import codec
    from landfall.plans import jobs

    table = pq.read_table(f"{sf001}/order_messages.parquet", columns=["payload"]).to_pylist()
    want = {}
    for row in table:
        scheme, text, error = codec.decode(row["payload"])
        if scheme == "raw":
            text = row["payload"].decode("utf-8", "replace")
        key = (scheme, text, error is not None)
        want[key] = want.get(key, 0) + 1
    got = {}
    for r in jobs.decompress_payloads(spark, sf001).collect():
        key = (r.scheme, r.text, r.error is not None)
        got[key] = got.get(key, 0) + 1
    assert got == want
    summary = {r.scheme: (r.messages, r.errors) for r in jobs.payload_scheme_summary(spark, sf001).collect()}
    for scheme, (messages, errors) in summary.items():
        assert messages == sum(n for (s, _, _), n in want.items() if s == scheme)
        assert errors == sum(n for (s, _, e), n in want.items() if s == scheme and e)
