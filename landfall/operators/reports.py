"""Reports over the order table, whose columns are all text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import try_cast

# All Unicode white space.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def order_profit_report(orders: DataFrame) -> DataFrame:
    """Orders, quantity, amount, profit and margin per ``Category`` and ``Sub_Category``.

    Names are compared exactly, and null is a name of its own.  ``orders`` counts
    distinct order ids; the sums take every row.  ``margin`` is profit divided by
    amount, null where the amount is 0.

    An order id that many rows share is reduced to one row for each pair inside
    the tasks, before anything is shuffled.
    """
    pair = ["Category", "Sub_Category"]
    sums = {"quantity": "bigint", "amount": "double", "profit": "double"}
    per_order = orders.groupBy(*pair, "Order_ID").agg(
        *[F.sum(try_cast(F.col(name.capitalize()), kind)).alias(name) for name, kind in sums.items()])
    return per_order.groupBy(*pair).agg(
        F.count("Order_ID").alias("orders"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in sums.items()]) \
        .withColumn("margin", F.try_divide("profit", "amount"))


def _folded(text: str) -> str:
    """The text's form that all its canonical caseless matches share."""
    text = unicodedata.normalize("NFD", text).casefold()
    return unicodedata.normalize("NFD", text)


def _name_keys(spellings: pd.Series) -> pd.Series:
    return spellings.map(lambda text: _folded(text.strip(WHITE_SPACE)))


def order_category_spellings(orders: DataFrame) -> DataFrame:
    """Names in ``Category`` and ``Sub_Category`` that are spelled in more than one way.

    Two spellings belong to one name if they differ only in case, outer white
    space or Unicode form.  One row per field and spelling, with the number of
    its ``rows`` and the name's ``usual`` spelling: the one with the most rows,
    or of several the first in code point order.  Nulls are left out.

    Rows are counted per spelling first, so only distinct spellings are compared.
    """
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling"))
                       for c in ("Category", "Sub_Category")])
    counts = orders.select(F.inline(fields)).where("spelling is not null").groupBy("field", "spelling").agg(
        F.count("*").alias("rows")).withColumn("name", F.pandas_udf(_name_keys, "string")("spelling"))
    most_rows_first = F.struct(-F.col("rows"), "spelling")
    names = counts.groupBy("field", "name").agg(
        F.count("*").alias("spellings"), F.min(most_rows_first)["spelling"].alias("usual")).where("spellings > 1")
    return counts.join(names, ["field", "name"]).select("field", "spelling", "rows", "usual")
