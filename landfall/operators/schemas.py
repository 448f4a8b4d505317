"""Table schemas: the fixed all-string order schema and schema files read at run time.

A schema file is a JSON array of ``{name, type, mode, fields}`` objects, or an
object ``{"fields": [...]}`` holding that array.  Type and mode names are
case-insensitive; mode defaults to NULLABLE.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.text import java_double_text, try_cast
from landfall.operators.orders import TABLE_COLUMNS

# Schema-file type names and the Spark type each one loads as.
TYPE_NAMES = {
    "STRING": "string",
    "INTEGER": "bigint", "INT64": "bigint",
    "FLOAT": "double", "FLOAT64": "double",
    "NUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean", "BOOL": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "BYTES": "binary",
}
RECORD_TYPES = ("RECORD", "STRUCT")
MODES = ("NULLABLE", "REQUIRED", "REPEATED")


class SchemaFileError(ValueError):
    """A schema file that cannot be read as a table schema."""


@dataclass(frozen=True)
class SchemaColumn:
    name: str
    data_type: str
    required: bool


def _type_name(name: str) -> str:
    """A sub-field's name as a type string spells it: quoted unless it is a plain word."""
    return name if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) else "`" + name.replace("`", "``") + "`"


def _field_type(field: dict) -> str:
    if not isinstance(field, dict) or not isinstance(field.get("name"), str):
        raise SchemaFileError("a field lacks a name")
    kind = field.get("type")
    if not isinstance(kind, str):
        raise SchemaFileError(f"field {field['name']}: missing type")
    kind = kind.upper()
    mode = field.get("mode", "NULLABLE")
    if not isinstance(mode, str) or mode.upper() not in MODES:
        raise SchemaFileError(f"field {field['name']}: unknown mode {mode!r}")
    if kind in RECORD_TYPES:
        subs = field.get("fields")
        if not isinstance(subs, list) or not subs:
            raise SchemaFileError(f"field {field['name']}: RECORD without fields")
        types = [_field_type(s) for s in subs]
        base = "struct<" + ",".join(f"{_type_name(s['name'])}:{t}" for s, t in zip(subs, types)) + ">"
    elif kind in TYPE_NAMES:
        base = TYPE_NAMES[kind]
    else:
        raise SchemaFileError(f"field {field['name']}: unknown type {field.get('type')!r}")
    return f"array<{base}>" if mode.upper() == "REPEATED" else base


def parse_schema_file(text: str) -> list[SchemaColumn]:
    """Columns a schema file declares, in order; raises SchemaFileError if unreadable."""
    try:
        doc = json.loads(text)
    except (TypeError, ValueError) as e:
        raise SchemaFileError(f"not valid JSON: {e}") from None
    if isinstance(doc, dict):
        doc = doc.get("fields")
    if not isinstance(doc, list) or not doc:
        raise SchemaFileError("neither a field array nor an object with 'fields'")
    cols = []
    for f in doc:
        dt = _field_type(f)
        cols.append(SchemaColumn(f["name"], dt, str(f.get("mode", "NULLABLE")).upper() == "REQUIRED"))
    return cols


def read_schema_file(spark: SparkSession, path: str) -> list[SchemaColumn]:
    """Read and parse one schema file once, at the start of a job.

    The file is small configuration, read whole as text by Spark (so any
    Hadoop-supported location works).  An unreadable file stops the job.
    """
    rows = spark.read.option("wholetext", "true").text(path).collect()
    if not rows:
        raise SchemaFileError(f"schema file {path} is empty")
    return parse_schema_file(rows[0][0])


# The order table's fixed schema: six string columns.
FIXED_ORDER_SCHEMA = [SchemaColumn(c, "string", False) for c in TABLE_COLUMNS]


def conform_fixed_schema(df: DataFrame) -> DataFrame:
    """Cast the six order columns to strings; doubles print as Java doubles."""
    out = []
    for c in df.columns:
        if c in TABLE_COLUMNS:
            t = dict(df.dtypes)[c]
            col = F.col(c)
            out.append((java_double_text(col) if t in ("double", "float") else col.cast("string")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


# Casts from a record's column type that can never fail.
_SAFE_CASTS = {
    ("int", "bigint"), ("int", "double"), ("int", "decimal(38,9)"), ("bigint", "decimal(38,9)"),
    ("int", "string"), ("bigint", "string"),
}


def _cast(value: Column, source_type: str, target: str) -> tuple[Column, bool]:
    """Cast ``value`` to ``target``; also tell whether the cast can fail."""
    if source_type == target:
        return value, False
    if (source_type, target) in _SAFE_CASTS:
        return value.cast(target), False
    if target.startswith(("array<", "struct<")):  # no single value reads as a list or record
        return F.lit(None).cast(target), True
    text = java_double_text(value) if source_type in ("double", "float") else value.cast("string")
    return (text, False) if target == "string" else (try_cast(text, target), True)


def conform_columns(df: DataFrame, schema: list[SchemaColumn],
                    record_columns: list[str]) -> tuple[list[Column], Column]:
    """Expressions conforming ``record_columns`` of ``df`` to ``schema``.

    Returns the declared columns, in file order, and an error expression: a
    failed cast, a null REQUIRED value or a record column the file does not
    declare fails the row.  A declared column the record lacks is null.
    """
    types = dict(df.dtypes)
    declared = {c.name for c in schema}
    values = []
    errors = [F.when(F.lit(True), F.lit(f"conform: {c}: not declared by the schema"))
              for c in record_columns if c not in declared]
    for c in schema:
        if c.name in record_columns:
            src = F.col(c.name)
            v, can_fail = _cast(src, types[c.name], c.data_type)
            if can_fail:
                errors.append(F.when(src.isNotNull() & v.isNull(),
                                     F.lit(f"conform: {c.name}: cannot be read as {c.data_type}")))
        else:
            v = F.lit(None).cast(c.data_type)
        if c.required:
            errors.append(F.when(v.isNull(), F.lit(f"conform: {c.name}: required value is null")))
        values.append(v.alias(c.name))
    error = F.coalesce(*errors) if errors else F.lit(None).cast("string")
    return values, error


def conform_runtime_schema(df: DataFrame, schema: list[SchemaColumn],
                           record_columns: list[str] = TABLE_COLUMNS) -> DataFrame:
    """Conform record rows to a run-time schema; adds ``conform_error``.

    The output holds the other columns of ``df``, the declared columns in file
    order as the struct ``record``, since a file may declare any name, and
    ``conform_error`` (null for rows that conform).
    """
    values, error = conform_columns(df, schema, record_columns)
    keep = [c for c in df.columns if c not in record_columns]
    return df.select(*keep, F.struct(*values).alias("record"), error.alias("conform_error"))


def _catalog_rows(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        try:
            cols = parse_schema_file(text)
            out.append([{"position": i + 1, "name": c.name, "data_type": c.data_type,
                         "required": c.required, "error": None} for i, c in enumerate(cols)])
        except SchemaFileError as e:
            out.append([{"position": None, "name": None, "data_type": None,
                         "required": None, "error": str(e)}])
    return pd.Series(out)


_CATALOG_TYPE = T.ArrayType(T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("required", T.BooleanType()),
    T.StructField("error", T.StringType())]))


def runtime_schema_catalog(schemas: DataFrame) -> DataFrame:
    """One row per declared top-level column of every schema file, or one error row."""
    columns = F.pandas_udf(_catalog_rows, _CATALOG_TYPE)(F.make_valid_utf8(F.col("schema_json")))
    return (schemas.select("schema_id", F.explode(columns).alias("c"))
                   .select("schema_id", "c.position", "c.name", "c.data_type", "c.required", "c.error"))


def schema_compatibility(parsed: DataFrame, schema_files: list[tuple[int, str]],
                         record_columns: list[str] = TABLE_COLUMNS) -> DataFrame:
    """For every schema file, how many parsed records would conform to it.

    ``schema_files`` holds ``(schema_id, file text)`` pairs, read once at start
    like a load does.  All readable files are checked in one pass over the
    records, one conditional count per file, so the scan happens once and the
    aggregation is combined inside each task.
    """
    spark = parsed.sparkSession
    readable, broken = [], []
    for sid, text in schema_files:
        try:
            readable.append((sid, parse_schema_file(text)))
        except SchemaFileError as e:
            broken.append((sid, str(e)))
    rows = []
    if readable:
        aggs = []
        for sid, schema in readable:
            _, error = conform_columns(parsed, schema, record_columns)
            aggs.append(F.count_if(error.isNull()).alias(f"p{sid}"))
            aggs.append(F.count_if(error.isNotNull()).alias(f"f{sid}"))
        counts = parsed.agg(*aggs)
        stacked = ", ".join(f"{sid}L, p{sid}, f{sid}" for sid, _ in readable)
        rows.append(counts.selectExpr(
            f"stack({len(readable)}, {stacked}) as (schema_id, passing, failing)")
            .select("schema_id", F.col("passing").cast("long"), F.col("failing").cast("long"),
                    F.lit(None).cast("string").alias("error")))
    if broken:
        rows.append(spark.createDataFrame(
            [(sid, None, None, err) for sid, err in broken],
            "schema_id bigint, passing bigint, failing bigint, error string"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
