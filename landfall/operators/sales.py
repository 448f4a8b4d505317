"""Sales CSV lines to ``product,total,detail`` text.

A sales line is split on every comma; quotes mean nothing and a header line is
just a line that fails.  Trailing empty fields are dropped, at least five must
remain, field 2 is the quantity and field 3 the unit price.  The output is
``field1 + ',' + quantity * price + ',' + field4``, the total printed as a Java
double.  Failures carry the first failing check as a stable reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.rows import keep_rows
from landfall.functions.text import INTEGER_TEXT_PATTERN, JAVA_DOUBLE_PATTERN, java_double_text, try_cast

# Reasons a sales line is rejected, in the order they are checked.
TOO_FEW_FIELDS, BAD_QUANTITY, BAD_PRICE = "too_few_fields", "bad_quantity", "bad_price"


def sales_line_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``product, units, total, detail`` and ``error`` (or null) to every sales line."""
    keep = [c for c in lines.columns if c != line]
    split = lines.withColumn("__f", F.split(F.regexp_replace(F.col(line), r",+\z", ""), ",", -1))
    f = F.col("__f")
    qty_text, price_text = F.get(f, 2), F.get(f, 3)
    typed = split.select(
        "*",
        F.when(qty_text.rlike(INTEGER_TEXT_PATTERN), try_cast(qty_text, "int")).alias("__q"),
        F.when(price_text.rlike(JAVA_DOUBLE_PATTERN),
               try_cast(F.regexp_replace(price_text, r"^[\x00-\x20]+|[\x00-\x20]+$", ""), "double"))
         .alias("__p"),
    )
    error = (F.when(F.size(f) < 5, F.lit(TOO_FEW_FIELDS))
             .when(F.col("__q").isNull(), F.lit(BAD_QUANTITY))
             .when(F.col("__p").isNull(), F.lit(BAD_PRICE)))
    return typed.select(*keep, F.get(f, 1).alias("product"), F.col("__q").alias("units"),
                        (F.col("__q").cast("double") * F.col("__p")).alias("total"),
                        F.get(f, 4).alias("detail"), error.alias("error"))


def sales_line_totals(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``value`` (or null) and ``error`` (or null) to every sales line."""
    keep = [c for c in lines.columns if c != line]
    fields = sales_line_fields(lines.select(F.struct(*keep).alias("__kept"), F.col(line).alias("line")))
    value = F.when(F.col("error").isNull(), F.concat_ws(",", "product", java_double_text(F.col("total")), "detail"))
    return fields.select("__kept.*", value.alias("value"), "error")


def sales_daily_revenue(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines, units and revenue of every product and day, over the accepted sales lines.

    The day comes from a detail written ``MM/dd/yy HH:mm``, in the years 2000 to
    2099, and is null for others.  Revenue adds up the finite totals;
    ``unpriced`` counts the lines without one.
    """
    written = r"^([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{2}:[0-9]{2})\z"
    time = F.when(F.col("detail").rlike(written), F.regexp_replace("detail", written, "20$3-$1-$2 $4"))
    finite = F.abs("total") < float("inf")
    sold = keep_rows(sales_line_fields(lines.select(F.col(line).alias("line"))), F.col("error").isNull())
    return sold.groupBy("product", try_cast(time, "timestamp_ntz").cast("date").alias("sale_date")).agg(
        F.count("*").alias("lines"), F.sum("units").alias("units"),
        F.coalesce(F.sum(F.when(finite, F.col("total"))), F.lit(0.0)).alias("revenue"),
        F.count_if(~finite).alias("unpriced"))


def sales_csv_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Only the rejected lines, unchanged, with ``reason``."""
    out = sales_line_totals(lines.withColumn("__line", F.col(line)), "__line")
    return keep_rows(out, F.col("error").isNotNull()).drop("value").withColumnRenamed("error", "reason")
