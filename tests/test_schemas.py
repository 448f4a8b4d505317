"""Schema files: parsing, the catalog over every file, and conforming records."""

import pytest
from pyspark.sql import functions as F

from landfall.operators.schemas import (
    SchemaFileError, conform_runtime_schema, parse_schema_file, runtime_schema_catalog)

TYPED = ('[{"name": "Order_ID", "type": "STRING", "mode": "REQUIRED"}, {"name": "Amount", "type": "INTEGER"},'
         ' {"name": "Store", "type": "int64"}, {"name": "Gift", "type": "bool"},'
         ' {"name": "Day", "type": "DATE"}, {"name": "Price", "type": "NUMERIC"}]')


def test_parse_schema_file():
    cols = parse_schema_file(TYPED)
    assert [(c.name, c.data_type, c.required) for c in cols] == [
        ("Order_ID", "string", True), ("Amount", "bigint", False), ("Store", "bigint", False),
        ("Gift", "boolean", False), ("Day", "date", False), ("Price", "decimal(38,9)", False)]
    wrapped = parse_schema_file('{"fields": [{"name": "a", "type": "float64", "mode": "nullable"}]}')
    assert [(c.name, c.data_type) for c in wrapped] == [("a", "double")]
    nested = parse_schema_file('[{"name": "attributes", "type": "RECORD", "mode": "REPEATED", "fields": '
                               '[{"name": "key", "type": "STRING"}, {"name": "value", "type": "STRING"}]}]')
    assert nested[0].data_type == "array<struct<key:string,value:string>>"


@pytest.mark.parametrize("text", ['[{"name": "a", "type": "STRING"', '[{"name": "a", "type": "TEXT"}]',
                                  '[{"name": "a", "type": "STRING", "mode": "OFTEN"}]', '{}', '[]'])
def test_unreadable_schema_files(text):
    with pytest.raises(SchemaFileError):
        parse_schema_file(text)


def test_catalog_over_all_files(spark, sf001):
    cat = runtime_schema_catalog(spark.read.parquet(f"{sf001}/runtime_schemas.parquet"))
    rows = cat.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.schema_id, []).append(r)
    assert len(by_id) == 9
    broken = [sid for sid, rs in by_id.items() if rs[0].error is not None]
    assert len(broken) == 1 and len(by_id[broken[0]]) == 1
    for sid, rs in by_id.items():
        if sid not in broken:
            assert [r.position for r in sorted(rs, key=lambda r: r.position)] == list(range(1, len(rs) + 1))


def test_conform_runtime_schema(spark):
    schema = parse_schema_file('[{"name": "Order_ID", "type": "STRING", "mode": "REQUIRED"},'
                               ' {"name": "Amount", "type": "INTEGER"}, {"name": "Note", "type": "DATE"}]')
    rows = spark.createDataFrame([("a", 5), (None, 7)], "Order_ID string, Amount int")
    out = conform_runtime_schema(rows, schema, ["Order_ID", "Amount"]).select("record.*", "conform_error") \
        .orderBy("Amount").collect()
    assert (out[0].Order_ID, out[0].Amount, out[0].Note, out[0].conform_error) == ("a", 5, None, None)
    assert "required" in out[1].conform_error
    lacking = parse_schema_file('[{"name": "Order_ID", "type": "STRING"}]')
    out = conform_runtime_schema(rows, lacking, ["Order_ID", "Amount"]).collect()
    assert all("not declared" in r.conform_error for r in out)


def test_repeated_column_fails_rows_and_nameless_field_fails_its_file(spark):
    rows = spark.createDataFrame([("a",), (None,)], "Category string")
    repeated = parse_schema_file('[{"name": "Category", "type": "STRING", "mode": "REPEATED"}]')
    out = conform_runtime_schema(rows, repeated, ["Category"]).collect()
    assert [r.conform_error is None for r in out] == [False, True]
    with pytest.raises(SchemaFileError):
        parse_schema_file('[{"name": "r", "type": "RECORD", "fields": [{"type": "STRING"}]}]')
